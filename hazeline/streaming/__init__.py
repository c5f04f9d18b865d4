"""Structured Streaming jobs for ingestion and for live views that stay correct with arbitrarily late data."""
