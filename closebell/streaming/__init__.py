"""Structured Streaming jobs that update tables incrementally as files arrive.

Arbitrarily late data is accepted, so a watermark could never evict state from Spark's state store. State is kept in
tables instead. The final result is independent of batch boundaries, batch order and restarts.
"""
