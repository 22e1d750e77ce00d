"""Structured Streaming jobs over the order feeds."""
