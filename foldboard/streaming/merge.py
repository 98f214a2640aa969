"""Merging batches of runs into a curated keyed results table.

The curated table keeps, per full run key, the latest run's values, the first
run_seq, and how many runs (and failed runs) the key has seen. A batch only
applies runs newer than the key's stored latest run_seq, so merging the same
rows again, or history cut into any batches in arrival order, gives the same
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldboard.functions.expr import lower_key, nan_to_null
from foldboard.schema import FULL_KEY
from foldboard.streaming.keyed_table import KeyedTable

CURATED = T.StructType(
    [
        T.StructField("task", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("framework", T.StringType()),
        T.StructField("constraint", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("run_seq", T.LongType()),
        T.StructField("first_run_seq", T.LongType()),
        T.StructField("versions", T.LongType()),
        T.StructField("failed_versions", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("result", T.DoubleType()),
        T.StructField("metric", T.StringType()),
        T.StructField("info", T.StringType()),
        T.StructField("utc", T.TimestampNTZType()),
    ]
)


def curated_table(spark, path: str) -> KeyedTable:
    return KeyedTable(spark, path, CURATED, FULL_KEY, bucket_by=["task"])


def merge_runs(table: KeyedTable, batch: DataFrame, batch_id: int) -> list[int]:
    """Merge one batch of raw runs as batch ``batch_id``; returns the buckets rewritten."""
    rows = batch.where(F.col("task").isNotNull() & F.col("framework").isNotNull() & F.col("fold").isNotNull()).select(
        lower_key(F.col("task")).alias("task"), "fold", lower_key(F.col("framework")).alias("framework"),
        "constraint", "mode", "run_seq", "id", nan_to_null(F.col("result")).alias("result"), "metric", "info", "utc",
    )
    current = table.read_before(batch_id)
    marks = current.select(*FULL_KEY, F.col("run_seq").alias("__hw"))
    fresh = rows.join(marks, list(FULL_KEY), "left").where(F.col("__hw").isNull() | (F.col("run_seq") > F.col("__hw")))
    agg = fresh.groupBy(*FULL_KEY).agg(
        F.max_by(F.struct("run_seq", "id", "result", "metric", "info", "utc"), "run_seq").alias("__l"),
        F.min("run_seq").alias("__first"),
        F.count_distinct("run_seq").alias("__n"),
        F.count_distinct(F.when(F.col("info").isNotNull(), F.col("run_seq"))).alias("__failed"),
    )
    old = current.select(
        *FULL_KEY, F.col("first_run_seq").alias("__old_first"), F.col("versions").alias("__old_n"),
        F.col("failed_versions").alias("__old_failed"),
    )
    combined = agg.join(old, list(FULL_KEY), "left").select(
        *FULL_KEY,
        F.col("__l.run_seq").alias("run_seq"),
        F.least(F.col("__first"), F.col("__old_first")).alias("first_run_seq"),
        (F.col("__n") + F.coalesce(F.col("__old_n"), F.lit(0))).alias("versions"),
        (F.col("__failed") + F.coalesce(F.col("__old_failed"), F.lit(0))).alias("failed_versions"),
        F.col("__l.id").alias("id"),
        F.col("__l.result").alias("result"),
        F.col("__l.metric").alias("metric"),
        F.col("__l.info").alias("info"),
        F.col("__l.utc").alias("utc"),
    )
    return table.merge(combined, batch_id)
