"""Structured Streaming versions of the cleaning, de-duplication, daily
totals and upsert jobs over landing export files."""
