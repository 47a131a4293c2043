"""Structured Streaming jobs over the feed, rental and payment streams."""
