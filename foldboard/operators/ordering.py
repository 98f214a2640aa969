"""Task and framework orderings for chart axes and tables, and task labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldboard.functions.expr import task_label
from foldboard.operators.common import join_null_safe
from foldboard.operators.positions import ordinal

TASK_PROPERTIES = ("nrows", "nfeatures", "name")


def _numbered(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Positions of tasks, which are few, as plain integers."""
    return ordinal(df, order, name).withColumn(name, F.col(name).cast("int"))


def tie_break():
    """Ties in any task order are broken by type (NULL first), then task, by code point."""
    return [F.col("type").asc_nulls_first(), F.col("task").asc()]


def task_facts(prepared: DataFrame, task_ids: DataFrame, meta: DataFrame) -> DataFrame:
    """Distinct (type, task) of prepared results with the task's catalog facts (NULL when unknown).

    ``task_ids`` maps a task name to the task id its results refer to; facts
    are then looked up by id, so two catalog names for one task never clash.
    """
    pairs = prepared.select("type", "task").distinct()
    with_id = pairs.join(task_ids.select("task", "task_id"), "task", "left")
    facts = meta.select("task_id", "nrows", "nfeatures", "name")
    return with_id.join(facts, "task_id", "left").drop("task_id")


def order_tasks_by_property(facts: DataFrame, prop: str = "nrows") -> DataFrame:
    """Position of each (type, task) by a catalog property ascending, NULLs last."""
    if prop not in TASK_PROPERTIES:
        raise ValueError(f"unknown task property {prop!r}; expected one of {TASK_PROPERTIES}")
    return _numbered(facts, [F.col(prop).asc_nulls_last(), *tie_break()])


def order_tasks_by_reference_score(prepared: DataFrame, summary: DataFrame, reference: str) -> DataFrame:
    """Position of each (type, task) by the reference framework's mean score ascending, NULLs last."""
    pairs = prepared.select("type", "task").distinct()
    ref = summary.where(F.col("framework") == reference).select("type", "task", F.col("mean_score").alias("ref_score"))
    joined = join_null_safe(pairs, ref, ["type", "task"], "left")
    return _numbered(joined, [F.col("ref_score").asc_nulls_last(), *tie_break()])


def task_labels(prepared: DataFrame, width: int = 16) -> DataFrame:
    """Each distinct task with its shortened chart label."""
    return prepared.select("task").distinct().withColumn("label", task_label(F.col("task"), width))


def renumber(ordered: DataFrame, position: str = "position") -> DataFrame:
    """Renumber a filtered ordering 1..n, keeping its order."""
    return _numbered(ordered.withColumnRenamed(position, "__old"), [F.col("__old").asc()], position).drop("__old")


def order_tasks_by(facts: DataFrame, key: Column, ascending: bool = True) -> DataFrame:
    """Position of each (type, task) by a caller's sort key (any Column over the facts), NULLs last."""
    k = key.asc_nulls_last() if ascending else key.desc_nulls_last()
    return _numbered(facts, [k, *tie_break()])


def framework_labels(frameworks: DataFrame, labels, column: str = "framework") -> DataFrame:
    """Display labels for frameworks: a list (by 1-based ``position``), a mapping (by name) or a
    function from the framework Column to a label Column; unmatched frameworks keep their name."""
    if callable(labels):
        label = labels(F.col(column))
    elif isinstance(labels, dict):
        mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
        label = F.try_element_at(mapping, F.col(column))
    else:
        label = F.try_element_at(F.array(*[F.lit(x) for x in labels]), F.col("position"))
    return frameworks.withColumn("label", F.coalesce(label, F.col(column)))
