"""A keyed Parquet table updated in place by batches, with versioned buckets.

Layout below ``path``:

- ``data/batch_id=<n>/attempt=<id>/__bucket=<b>/`` -- bucket b's content as of batch n
- ``_commits/`` -- one row (batch_id, bucket, attempt, committed_at) per bucket a batch committed

A bucket's current content is the directory of its largest committed batch id
(the latest attempt of it). Data is written before its commit rows, so a batch
that fails halfway is invisible. A re-run batch reads only versions of earlier
batches and writes a new attempt, so its outcome is the same and files a
reader may still be scanning are never replaced.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("committed_at", T.LongType()),
    ]
)


class KeyedTable:
    """Rows keyed by ``key``, stored in ``buckets`` buckets of ``bucket_by`` (a key prefix).

    Bucketing by a coarser column (such as the task) keeps every row a derived
    view needs for one task in a single bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        key: Sequence[str],
        bucket_by: Sequence[str] | None = None,
        buckets: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.bucket_by = list(bucket_by or key)
        self.buckets = buckets

    def bucket_of(self, df: DataFrame) -> DataFrame:
        return df.withColumn("__bucket", F.pmod(F.xxhash64(*self.bucket_by), F.lit(self.buckets)).cast("int"))

    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(_COMMITS_SCHEMA).parquet(f"{self.path}/_commits")
        except Exception as err:  # no commit yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], _COMMITS_SCHEMA)
            raise

    def _versions(self, before: int | None = None, only: Sequence[int] | None = None) -> dict[int, str]:
        """Bucket -> folder of its current content; the commit table holds one row per committed bucket."""
        commits = self._commits()
        if before is not None:
            commits = commits.where(F.col("batch_id") < before)
        if only is not None:
            commits = commits.where(F.col("bucket").isin(list(only)))
        latest = commits.groupBy("bucket").agg(
            F.max_by(F.struct("batch_id", "attempt"), F.struct("batch_id", "committed_at")).alias("v")
        )
        return {
            r["bucket"]: f"{self.path}/data/batch_id={r['v']['batch_id']}/attempt={r['v']['attempt']}/__bucket={r['bucket']}"
            for r in latest.collect()
        }

    def _read_versions(self, versions: dict[int, str]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[versions[b] for b in sorted(versions)])

    def read(self) -> DataFrame:
        """The current content of the table."""
        return self._read_versions(self._versions())

    def read_before(self, batch_id: int, buckets: Sequence[int] | None = None) -> DataFrame:
        """The content as committed by batches before ``batch_id`` (optionally only some buckets)."""
        return self._read_versions(self._versions(before=batch_id, only=buckets))

    def read_buckets(self, buckets: Sequence[int]) -> DataFrame:
        """The current content of some buckets."""
        return self._read_versions(self._versions(only=buckets))

    def merge(
        self,
        changes: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> list[int]:
        """Apply ``changes`` as batch ``batch_id``; return the buckets it touched.

        By default a changed key's row replaces the stored one. ``combine(old,
        changes)`` may instead return the new content of the touched buckets
        from their old content (for example to replace every row of a task).
        """
        changes = self.bucket_of(changes.select(*self.schema.fieldNames()))
        touched = sorted(r["__bucket"] for r in changes.select("__bucket").distinct().collect())
        if not touched:
            return []
        old = self._read_versions(self._versions(before=batch_id, only=touched))
        old = self.bucket_of(old)
        if combine is None:
            kept = old.join(changes.select(*self.key), self.key, "left_anti")
            new = kept.unionByName(changes)
        else:
            new = self.bucket_of(combine(old.drop("__bucket"), changes.drop("__bucket")).select(*self.schema.fieldNames()))
        attempt = uuid.uuid4().hex
        (
            new.select(*self.schema.fieldNames(), "__bucket")
            .write.mode("errorifexists")
            .partitionBy("__bucket")
            .parquet(f"{self.path}/data/batch_id={batch_id}/attempt={attempt}")
        )
        now = time.time_ns()
        commits = self.spark.createDataFrame([(int(batch_id), int(b), attempt, now) for b in touched], _COMMITS_SCHEMA)
        commits.write.mode("append").parquet(f"{self.path}/_commits")
        return touched
