"""Replaying a stored table as arriving files, to drive and test streaming jobs.

A production deployment points the streaming jobs at the folder where results
land. To replay history, the table is cut into ``chunks`` ranges of an order
column and written chunk after chunk into a landing folder; after each chunk
the caller's callback runs the stream (``availableNow``), so every chunk is one
arrival, later chunks arrive later, and each run restarts from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chunk_bounds(df: DataFrame, order: str, chunks: int) -> list[float]:
    """Upper bounds of ``chunks`` roughly equal ranges of ``order`` (approximate quantiles)."""
    if chunks <= 1:
        return []
    qs = [i / chunks for i in range(1, chunks)]
    row = df.agg(F.percentile_approx(order, qs, 1000).alias("q")).first()
    return sorted(set(row["q"] or []))


def replay_in_order(
    df: DataFrame,
    order: str,
    landing: str,
    chunks: int,
    after_chunk: Callable[[int], None],
) -> None:
    """Write ``df`` to ``landing`` in ``chunks`` ascending ranges of ``order``, calling back after each."""
    bounds = chunk_bounds(df, order, chunks)
    edges = [None, *bounds, None]
    for k in range(len(edges) - 1):
        lo, hi = edges[k], edges[k + 1]
        part = df
        if lo is not None:
            part = part.where(F.col(order) > F.lit(lo))
        if hi is not None:
            part = part.where(F.col(order) <= F.lit(hi))
        part.write.mode("append").parquet(landing)
        after_chunk(k)


def replay_groups(df: DataFrame, group_col: str, landing: str, groups: int, after_group: Callable[[int], None]) -> None:
    """Write all of ``df`` to ``landing`` as ``groups`` arrivals, each holding whole ``group_col`` groups
    (every file's lines arrive together); together the arrivals hold every row."""
    for g in range(groups):
        part = df.where(F.pmod(F.xxhash64(group_col), F.lit(groups)) == g)
        part.write.mode("append").parquet(landing)
        after_group(g)
