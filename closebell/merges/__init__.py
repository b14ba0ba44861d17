"""Incremental merges into stored tables. Every merge is idempotent and independent of input batching and order."""
