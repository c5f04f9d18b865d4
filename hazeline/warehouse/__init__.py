"""Warehouse setup, data quality checks, maintenance and exports."""
