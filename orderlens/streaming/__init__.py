"""Structured Streaming jobs over landed order and review files."""
