"""Threshold alerts: rule evaluation, alert log analysis and notification throttling."""
