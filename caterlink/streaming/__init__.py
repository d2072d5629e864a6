"""Continuous forms of the feeds, on Structured Streaming."""
