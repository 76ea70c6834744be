"""Structured Streaming jobs over the ratings feed and the daily deduplicating upsert."""
