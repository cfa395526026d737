"""Structured Streaming jobs over landed responses and listing rows."""
