"""Structured Streaming jobs over the notes log and the CSV uploads."""
