"""Structured Streaming jobs over delivered complaint records."""
