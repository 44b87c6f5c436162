"""Structured Streaming versions of the news and bar loads."""
