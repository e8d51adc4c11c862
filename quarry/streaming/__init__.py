"""Structured Streaming jobs over the purchase event stream."""
