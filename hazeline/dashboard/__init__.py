"""The datasets behind the live dashboard."""
