"""Structured Streaming jobs over ticket records as they are exported."""
