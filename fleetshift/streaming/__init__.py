"""Continuous copies with Structured Streaming."""
