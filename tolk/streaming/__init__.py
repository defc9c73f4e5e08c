"""Structured Streaming jobs over delivered rows."""
