"""Structured Streaming jobs over the replicated transaction and log-in feeds."""
