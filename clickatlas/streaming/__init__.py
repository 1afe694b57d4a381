"""Structured Streaming jobs over the click topic: landing and running counts."""
