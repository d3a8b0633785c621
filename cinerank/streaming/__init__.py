"""Structured Streaming versions of the incremental jobs.

Each stream keeps per-key aggregates in Spark's state store (no
watermark, so rows are never dropped for lateness) and upserts the keys
that changed in every micro-batch into a ``KeyedTable``.
"""
