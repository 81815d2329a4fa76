"""Structured Streaming jobs over arriving till lines."""
