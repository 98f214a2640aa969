"""Approximate aggregates for catalogs too large to count or sort exactly.

Sketches merge on the map side, so each group ships one small sketch per
partition instead of its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldboard.functions.expr import lower_key

# Log2 of the HLL sketch's register count: about 0.8% relative standard error.
HLL_LG_K = 14
# Rank accuracy of percentile_approx: rank error at most n / ACCURACY.
ACCURACY = 10000


def approx_distinct_tasks(runs: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact run count and estimated distinct task count per framework.

    The HLL sketch keeps exact coupons while a group is small, so small counts
    come out exact and large ones within a fraction of a percent.
    """
    return runs.groupBy(lower_key(F.col("framework")).alias("framework")).agg(
        F.count("*").alias("runs"),
        F.hll_sketch_estimate(F.hll_sketch_agg(lower_key(F.col("task")), lg_k)).alias("tasks_estimate"),
    )


def approx_score_quantiles(prepared: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate quartiles of the score per (type, framework); n is exact."""
    rows = prepared.where(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    grouped = rows.groupBy("type", "framework").agg(F.count("*").alias("n"), q.alias("__q"))
    return grouped.select(
        "type", "framework", "n", *[F.col("__q")[i].alias(nm) for i, nm in enumerate(("q25", "q50", "q75"))]
    )


def approx_heatmap_limits(summary: DataFrame, low: float = 0.02, high: float = 0.98, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate colour limits per task type from the cell means; the cell count is exact."""
    cells = summary.where(F.col("mean_score").isNotNull())
    grouped = cells.groupBy("type").agg(
        F.count("*").alias("cells"), F.percentile_approx("mean_score", [low, high], accuracy).alias("__q")
    )
    return grouped.select("type", "cells", F.col("__q")[0].alias("vmin"), F.col("__q")[1].alias("vmax"))
