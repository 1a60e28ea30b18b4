"""Structured Streaming jobs that keep the current ratings and movie statistics up to date."""
