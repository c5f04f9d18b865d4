"""Multi-job workflows: the end-to-end pipeline from poll log to dashboard, and failure recovery drills."""
