"""Global numbering, running totals and exact quantiles without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task, and a
window partitioned by a hot key moves that whole key into one task. Both grow
with the data, so positions and running totals are computed the distributed
way:

- running totals over a numeric order (line numbers, arrival sequence) use
  deterministic buckets of the order value: each bucket is a window partition
  of its own, and the totals of earlier buckets (one row per bucket) are
  joined back;
- positions in an arbitrary total order range-partition the rows, checkpoint
  that layout so every later reader sees the same partitions, number rows
  inside each partition and add the row counts of earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldboard.operators.common import join_null_safe

# Rows of one order-value bucket in running totals: a bucket is one window
# partition, and a group spanning many buckets is spread over many tasks.
BUCKET_SIZE = 1 << 14


def ordinal(df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (which must be a total order).

    The range-partitioned rows are checkpointed to the shared checkpoint folder:
    range bounds come from sampling, and two independent evaluations could
    otherwise place a row in different partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("__pid", F.spark_partition_id()).checkpoint(eager=True)
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy("__pid").orderBy(*order)))
    counts = ranged.groupBy("__pid").agg(F.count("*").alias("__n"))
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    )
    joined = local.join(F.broadcast(offsets), "__pid")
    return joined.withColumn(name, F.coalesce(F.col("__off"), F.lit(0)) + F.col("__local")).drop(
        "__pid", "__local", "__off"
    )


# Buckets per super-bucket when totals of earlier buckets are carried forward.
FANOUT = 4096


def exclusive_prefix(
    df: DataFrame, group: Sequence[str], order: str, value: str, name: str, how: str = "sum", fanout: int = FANOUT
) -> DataFrame:
    """Add ``name``: the sum or max of ``value`` over rows of the same group with a smaller integer ``order``.

    Meant for tables with one row per bucket. It works in two levels, windows
    inside super-buckets of ``fanout`` consecutive orders plus one window over
    the super-bucket totals, so even without a group no window holds more than
    ``fanout`` rows or one row per super-bucket.
    """
    agg = F.sum if how == "sum" else F.max
    d = df.withColumn("__super", F.floor(F.col(order) / F.lit(fanout)))
    inner = Window.partitionBy(*group, "__super").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("__in", agg(value).over(inner))
    supers = d.groupBy(*group, "__super").agg(agg(value).alias("__sv"))
    outer = Window.partitionBy(*group).orderBy("__super").rowsBetween(Window.unboundedPreceding, -1)
    supers = supers.select(*group, "__super", agg("__sv").over(outer).alias("__sp"))
    d = join_null_safe(d, supers, [*group, "__super"], "left")
    if how == "sum":
        both_null = F.col("__in").isNull() & F.col("__sp").isNull()
        combined = F.when(both_null, F.lit(None)).otherwise(F.coalesce("__in", F.lit(0)) + F.coalesce("__sp", F.lit(0)))
    else:
        combined = F.greatest(F.col("__in"), F.col("__sp"))
    return d.withColumn(name, combined).drop("__super", "__in", "__sp")


def prefix_within(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    value: str,
    name: str,
    how: str = "sum",
    inclusive: bool = False,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Running sum or max of ``value`` along numeric ``order`` inside each ``group`` (NULLs ignored).

    ``inclusive`` counts the row itself; otherwise only rows with a smaller
    order value count. Totals of earlier buckets come from a table with one row
    per (group, bucket); without a group, from ``exclusive_prefix`` in two levels.
    """
    agg = F.sum if how == "sum" else F.max
    keys = [*group, "__bucket"]
    b = df.withColumn("__bucket", F.floor(F.col(order) / F.lit(bucket_size)))
    end = 0 if inclusive else -1
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    local = b.withColumn("__local", agg(value).over(w))
    per_bucket = b.groupBy(*keys).agg(agg(value).alias("__part"))
    if group:
        earlier = Window.partitionBy(*group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
        before = per_bucket.select(*keys, agg("__part").over(earlier).alias("__prev"))
    else:
        # Without a group every bucket would meet in one window; carry totals in two levels instead.
        before = exclusive_prefix(per_bucket, group, "__bucket", "__part", "__prev", how).select(*keys, "__prev")
    joined = join_null_safe(local, before, keys)
    if how == "sum":
        combined = F.coalesce(F.col("__local"), F.lit(0)) + F.coalesce(F.col("__prev"), F.lit(0))
    else:
        combined = F.greatest(F.col("__local"), F.col("__prev"))
    return joined.withColumn(name, combined).drop("__bucket", "__local", "__prev")


def prefix_max_before(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` among rows with a smaller ``order`` (NULLs ignored)."""
    return prefix_within(df, [], order, value, name, how="max", inclusive=False)


def exact_quantiles(
    df: DataFrame, value: str, group: Sequence[str], quantiles: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Per group, the quantiles of ``value`` interpolated at position q x (N - 1) of the sorted list.

    Values are numbered with ``ordinal``, so no group is ever sorted inside one
    task; only the two neighbours of each quantile position are picked out.
    """
    grouped = list(group) or ["__all"]
    vals = df.where(F.col(value).isNotNull())
    if not group:
        vals = vals.withColumn("__all", F.lit(0))
    vals = vals.select(*grouped, value)
    order = [*[F.col(g).asc_nulls_first() for g in grouped], F.col(value).asc()]
    numbered = ordinal(vals, order, "__pos")
    firsts = numbered.groupBy(*grouped).agg(F.min("__pos").alias("__first"), F.count("*").alias("__n"))
    ranked = join_null_safe(numbered, firsts, grouped).withColumn("__idx", F.col("__pos") - F.col("__first"))
    aggs = []
    near = F.lit(False)
    for q, nm in zip(quantiles, names):
        h = (F.col("__n") - 1) * F.lit(q)
        lo, hi = F.floor(h), F.ceil(h)
        near = near | (F.col("__idx") == lo) | (F.col("__idx") == hi)
        aggs.append(F.max(F.when(F.col("__idx") == lo, F.col(value))).alias(f"__{nm}_lo"))
        aggs.append(F.max(F.when(F.col("__idx") == hi, F.col(value))).alias(f"__{nm}_hi"))
        aggs.append(F.max(h - lo).alias(f"__{nm}_w"))
    out = ranked.where(near).groupBy(*grouped).agg(*aggs)
    cols = [F.col(g) for g in group]
    for nm in names:
        lo, hi, w = F.col(f"__{nm}_lo"), F.col(f"__{nm}_hi"), F.col(f"__{nm}_w")
        cols.append((lo + (hi - lo) * w).alias(nm))
    return out.select(*cols)
