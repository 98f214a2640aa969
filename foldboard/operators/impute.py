"""Imputation of missing or failed fold results from a donor framework or a constant.

A framework with no value at all on a task is never filled (the guard); a
present value never changes. ``result`` and ``score`` are filled separately,
each with its own guard, so the two fills may come from different folds.
The guard is a window over one (task, framework), which holds at most one row
per fold after preparation.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AGGREGATIONS: dict[str, Callable[[Column], Column]] = {
    "mean": F.avg,
    "median": F.median,
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
    "std": F.stddev_samp,
}

OUTPUT = ("task", "fold", "framework", "result", "score", "imp_result", "imp_score", "imputed")


def aggregation(agg: str | Callable[[Column], Column]) -> Callable[[Column], Column]:
    """A Column aggregate from its name, or the caller's own as it is."""
    return AGGREGATIONS[agg] if isinstance(agg, str) else agg


def own_aggregate(estimate: Callable[[np.ndarray], float]) -> Callable[[Column], Column]:
    """A Column aggregate from a function of an array, for estimates that Spark lacks.

    ``estimate`` gets the non-null values of a group, in no fixed order; a group without values
    gives null. A group passes through one task whole, which suits the folds of a task.
    """

    @F.pandas_udf("double")
    def aggregate(values: pd.Series) -> float:
        known = values.dropna().to_numpy()
        return float(estimate(known)) if len(known) else None

    return aggregate


def hodges_lehmann(values: np.ndarray) -> float:
    """The median of the means of all pairs of values, each value with itself included."""
    i, j = np.triu_indices(len(values))
    return float(np.median((values[i] + values[j]) / 2))


def _fill(prepared: DataFrame, fill_result: Column, fill_score: Column) -> DataFrame:
    w = Window.partitionBy("task", "framework")
    has_result = F.count("result").over(w) > 0
    has_score = F.count("score").over(w) > 0
    out = prepared.withColumn("imp_result", F.coalesce(F.col("result"), F.when(has_result, fill_result)))
    out = out.withColumn("imp_score", F.coalesce(F.col("score"), F.when(has_score, fill_score)))
    return out.withColumn("imputed", F.col("result").isNull() & F.col("imp_result").isNotNull())


def impute_by_fold(prepared: DataFrame, donor: str, donors: DataFrame | None = None) -> DataFrame:
    """Fill from the donor framework's own (never imputed) value on the same task and fold.

    ``donors`` are prepared rows to take the donor from, by default ``prepared`` itself.
    """
    d = (prepared if donors is None else donors).where(F.col("framework") == donor).select(
        "task", "fold", F.col("result").alias("__d_result"), F.col("score").alias("__d_score")
    )
    joined = prepared.join(d, ["task", "fold"], "left")
    return _fill(joined, F.col("__d_result"), F.col("__d_score")).drop("__d_result", "__d_score")


def impute_by_aggregate(
    prepared: DataFrame, donor: str, agg: str | Callable[[Column], Column] = "mean", donors: DataFrame | None = None
) -> DataFrame:
    """Fill with an aggregate (a name or a Column function) of the donor's values over the task's folds.

    ``donors`` are prepared rows to take the donor from, by default ``prepared`` itself.
    """
    fn = aggregation(agg)
    d = (
        (prepared if donors is None else donors).where(F.col("framework") == donor)
        .groupBy("task")
        .agg(fn(F.col("result")).alias("__d_result"), fn(F.col("score")).alias("__d_score"))
    )
    joined = prepared.join(d, "task", "left")
    return _fill(joined, F.col("__d_result"), F.col("__d_score")).drop("__d_result", "__d_score")


def impute_constant(prepared: DataFrame, value: float) -> DataFrame:
    """Fill with a constant; the same constant goes into result and score, not negated for losses."""
    c = F.lit(float(value))
    return _fill(prepared, c, c)
