"""Structured Streaming jobs over files that arrive in landing folders."""
