"""Structured Streaming jobs over landed polls and stored readings."""
