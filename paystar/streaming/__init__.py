"""Structured Streaming jobs over landed raw payment rows."""
