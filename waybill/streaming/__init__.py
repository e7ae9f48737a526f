"""Structured Streaming versions of the upload landing and the daily summary."""
