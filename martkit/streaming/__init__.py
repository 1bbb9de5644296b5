"""Structured Streaming jobs over point-of-sale lines as they arrive."""
