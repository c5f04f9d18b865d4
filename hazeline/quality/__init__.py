"""Data-quality checks for stored readings."""
