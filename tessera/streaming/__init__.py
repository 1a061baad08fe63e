"""Structured Streaming jobs over device readings."""
