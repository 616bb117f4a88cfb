"""Readers of raw report files and registry records, and the raw-layer sinks."""
