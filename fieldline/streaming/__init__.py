"""Structured Streaming jobs over landed documents and stored readings."""
