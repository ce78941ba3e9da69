"""Structured Streaming jobs over activity exports as they land."""
