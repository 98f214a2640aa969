"""The tables charts draw: strips, intervals, bars, heatmaps and parallel coordinates.

Each chart is reduced to the rows and statistics it would plot; drawing is
left to the caller.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldboard.functions.expr import task_label
from foldboard.operators.common import join_null_safe
from foldboard.operators.frameworks import order_frameworks
from foldboard.operators.ordering import order_tasks_by
from foldboard.operators.positions import exact_quantiles

GROUP = ["type", "task", "framework"]


def strip_data(prepared: DataFrame, task_order: DataFrame, frameworks: DataFrame, task_type: str = "all") -> DataFrame:
    """Every scored fold beside its (task, framework) mean, with axis positions and labels."""
    rows = prepared.where(F.col("score").isNotNull())
    if task_type != "all":
        rows = rows.where(F.col("type") == task_type)
    means = rows.groupBy(*GROUP).agg(F.avg("score").alias("mean"))
    out = join_null_safe(rows.select(*GROUP, "fold", F.col("score").alias("value")), means, GROUP)
    out = join_null_safe(out, task_order.select("type", "task", F.col("position").alias("task_position")),
                         ["type", "task"], "left")
    out = out.join(frameworks.select("framework", F.col("position").alias("framework_position")), "framework", "left")
    return out.select(
        "task", "fold", "framework", "value", "mean",
        task_label(F.col("task")).alias("label"), "task_position", "framework_position",
    )


def bar_data(summary: DataFrame, task_order: DataFrame, frameworks: DataFrame, task_type: str) -> DataFrame:
    """Mean per (task, framework) of one task type in chart order, without intervals."""
    cells = summary.where((F.col("type") == task_type) & F.col("mean_score").isNotNull())
    out = cells.join(task_order.select("type", "task", F.col("position").alias("task_position")), ["type", "task"], "left")
    out = out.join(frameworks.select("framework", F.col("position").alias("framework_position")), "framework", "left")
    return out.select(
        "task", "framework", F.col("mean_score").alias("mean"),
        task_label(F.col("task")).alias("label"), "task_position", "framework_position",
    )


def heatmap_data(summary: DataFrame, task_type: str, low: float = 0.02, high: float = 0.98) -> DataFrame:
    """Task x framework means of one type with robust colour limits from exact cell quantiles."""
    cells = summary.where((F.col("type") == task_type) & F.col("mean_score").isNotNull())
    limits = exact_quantiles(cells, "mean_score", ["type"], [low, high], ["vmin", "vmax"])
    return cells.join(limits, "type").select("task", "framework", F.col("mean_score").alias("mean"), "vmin", "vmax")


def parallel_coord_data(summary: DataFrame, task_positions: DataFrame, task_type: str) -> DataFrame:
    """One series per framework across the ordered tasks of one type (NULL means kept)."""
    rows = summary.where(F.col("type") == task_type)
    out = rows.join(task_positions.select("type", "task", "position"), ["type", "task"], "left")
    return out.select("framework", "position", "task", "mean_score")


def _bootstrap_udf(resamples: int, seed: int, level: float, places: int):
    """Arrow-batched bootstrap bounds for a column of per-group value arrays.

    Draw j of resample b takes index h(b, j) mod n, h being the integer value of
    the first eight hex digits of md5('<seed>:<b>:<j>'); the draw matrix depends
    only on n and is built once per n in each Python worker. Bounds interpolate
    at q x (resamples - 1) of the sorted resample means and are rounded half to
    even after scaling.
    """
    alpha = (1.0 - level) / 2.0
    cache: dict[int, np.ndarray] = {}

    def draws(n: int) -> np.ndarray:
        if n not in cache:
            h = [
                [int(hashlib.md5(f"{seed}:{b}:{j}".encode()).hexdigest()[:8], 16) % n for j in range(n)]
                for b in range(resamples)
            ]
            cache[n] = np.asarray(h, dtype=np.int64)
        return cache[n]

    scale = 10.0**places

    @F.pandas_udf("struct<lower: double, upper: double>")
    def bounds(values: pd.Series) -> pd.DataFrame:
        lower, upper = [], []
        for v in values:
            arr = np.asarray(v, dtype=float)
            means = arr[draws(len(arr))].mean(axis=1)
            lo, hi = np.quantile(means, [alpha, 1.0 - alpha])
            lower.append(np.rint(lo * scale) / scale + 0.0)
            upper.append(np.rint(hi * scale) / scale + 0.0)
        return pd.DataFrame({"lower": lower, "upper": upper})

    return bounds


def point_ci_data(
    prepared: DataFrame, level: float = 0.95, resamples: int = 1000, seed: int = 0, places: int = 5
) -> DataFrame:
    """Mean per (type, task, framework) with a reproducible percentile bootstrap interval.

    Each group's values are sorted by fold into one array (bounded by the number
    of folds); the resampling runs vectorised in numpy over Arrow batches of
    groups.
    """
    rows = prepared.where(F.col("score").isNotNull())
    groups = rows.groupBy(*GROUP).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("fold", "score"))), lambda s: s["score"]).alias("vals"),
        F.count("*").alias("n"),
        F.avg("score").alias("mean"),
    )
    ci = _bootstrap_udf(resamples, seed, level, places)(F.col("vals"))
    return groups.select(*GROUP, "n", "mean", ci["lower"].alias("lower"), ci["upper"].alias("upper"))


def combined_charts(scored: DataFrame, tasks: DataFrame, defs: DataFrame) -> DataFrame:
    """One row per task and framework for bar, heatmap and parallel-coordinate charts of all task types.

    ``scored`` holds ``type, task, framework, fold, score, source``, one source per framework, and
    ``tasks`` has ``nrows`` and ``nfeatures``. Colour limits span all rows; tasks are ordered by
    the size of their data.
    """
    sources = scored.select("framework", "source").distinct()
    # The limits, the task order and the rows themselves all read the intervals.
    cells = point_ci_data(scored).drop("n").join(sources, "framework").withColumn("all", F.lit(0)).checkpoint(eager=True)
    limits = exact_quantiles(cells, "mean", ["all"], [0.02, 0.98], ["vmin", "vmax"])
    sized = cells.select("type", "task").distinct().join(tasks.select("task", "nrows", "nfeatures"), "task")
    positions = order_tasks_by(sized, F.col("nrows") * F.col("nfeatures")).select("type", "task", F.col("position").alias("task_position"))
    labels = order_frameworks(cells, defs).select("framework", F.col("label").alias("framework_label"))
    rows = join_null_safe(cells.join(limits, "all").join(labels, "framework"), positions, ["type", "task"])
    return rows.select(
        "type", "task", "framework", "source", "mean", "lower", "upper", "vmin", "vmax", "framework_label",
        task_label(F.col("task")).alias("task_label"), "task_position",
    )
