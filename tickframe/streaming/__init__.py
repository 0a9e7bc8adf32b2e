"""Structured Streaming versions of the loaders.

Every job reads a landing folder of Parquet files with the feed's declared
schema and keeps a table current.  Sinks are exactly once across restarts:
either Spark's file sink (append-only outputs) or ``foreachBatch`` with an
idempotent merge, so a replayed micro-batch leaves the same table.
"""
