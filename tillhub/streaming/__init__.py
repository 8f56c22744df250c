"""Structured Streaming jobs over landed files and polled catalog listings."""
