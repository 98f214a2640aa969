"""Normalisation of scores against a weak ("zero") and a strong ("one") baseline.

norm = (s - zero) / (one - zero), negated when the metric is a loss and
one < 0 <= zero, never clipped, NULL when any input is NULL or one == zero.
Both anchors come from one conditional aggregation and one join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldboard.operators.impute import aggregation


def norm_score(s: Column, zero: Column, one: Column, kind: Column) -> Column:
    scaled = F.when(one != zero, (s - zero) / (one - zero))
    flip = (kind == "loss") & (one < 0) & (zero >= 0)
    return F.when(flip, -scaled).otherwise(scaled)


def anchor_values(
    prepared: DataFrame,
    anchors: dict[str, str],
    value: str = "score",
    per: str = "fold",
    agg: str | Callable[[Column], Column] = "mean",
) -> DataFrame:
    """One row per (task, fold), or per task, with the value of each anchor's framework in a column of its name.

    ``anchors`` maps ``zero`` and ``one`` to frameworks. The table can be stored and used to
    scale any later result set.
    """
    keys = ["task", "fold"] if per == "fold" else ["task"]
    fn = F.max if per == "fold" else aggregation(agg)
    rows = prepared.where(F.col("framework").isin(*anchors.values()))
    return rows.groupBy(*keys).agg(*[fn(F.when(F.col("framework") == f, F.col(value))).alias(name) for name, f in anchors.items()])


def normalize(
    prepared: DataFrame,
    zero: str | float,
    one: str | float,
    value: str = "score",
    per: str = "fold",
    agg: str | Callable[[Column], Column] = "mean",
    reference: DataFrame | None = None,
) -> DataFrame:
    """Add anchors ``zero`` and ``one`` and ``norm_score`` to prepared rows.

    An anchor is a framework or a number. ``per='fold'`` takes a framework's value on the same
    task and fold; ``per='task'`` aggregates its values over the task's folds. The frameworks'
    values come from ``value`` of the rows themselves or, if given, from ``score`` of the
    prepared rows ``reference``, such as stored results.
    """
    given = {"one": one, "zero": zero}
    frameworks = {name: anchor for name, anchor in given.items() if isinstance(anchor, str)}
    joined = prepared
    if frameworks:
        rows, column = (prepared, value) if reference is None else (reference, "score")
        keys = ["task", "fold"] if per == "fold" else ["task"]
        joined = prepared.join(anchor_values(rows, frameworks, column, per, agg), keys, "left")
    joined = joined.withColumns({name: F.lit(float(anchor)) for name, anchor in given.items() if name not in frameworks})
    return joined.withColumn(
        "norm_score", norm_score(F.col(value), F.col("zero"), F.col("one"), F.col("metric_type"))
    )
