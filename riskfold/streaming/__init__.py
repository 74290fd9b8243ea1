"""Structured Streaming jobs over incoming scoring requests."""
