"""Incremental ingestion and live views over arriving results.

Spark's streaming aggregations keep the per-key state in the checkpointed
state store and emit, per micro-batch, the full current values of the keys it
changed ("update" mode). A ``foreachBatch`` sink upserts those rows into a
``KeyedTable``: a bucketed, versioned Parquet table in which only the buckets a
batch touches are rewritten. Replacing a key's row by its current value is
idempotent, so a replayed batch after a restart changes nothing.
"""
