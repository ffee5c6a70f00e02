"""Structured Streaming jobs driven by files arriving in the raw store."""
