"""Structured Streaming jobs that update tables as prices, pages and trades arrive."""
