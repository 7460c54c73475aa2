"""Structured Streaming jobs over panel deliveries."""
