"""Framework renaming, exclusion, display labels and display order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rename_frameworks(runs: DataFrame, defs: DataFrame, column: str = "framework") -> DataFrame:
    """Replace an aliased framework name by its canonical name (exact, case-sensitive match).

    ``defs`` is the framework definition table, a fixed dimension of a few dozen
    rows; Catalyst sizes it from the scan and broadcasts it.
    """
    aliases = defs.where(F.col("rename_to").isNotNull()).select(
        F.col("framework").alias("__alias"), F.col("rename_to").alias("__canonical")
    )
    joined = runs.join(aliases, runs[column] == aliases["__alias"], "left")
    return joined.withColumn(column, F.coalesce(F.col("__canonical"), F.col(column))).drop("__alias", "__canonical")


def exclude_frameworks(runs: DataFrame, defs: DataFrame, column: str = "framework") -> DataFrame:
    """Drop runs of frameworks the definitions mark excluded (matched after renaming)."""
    excluded = defs.where(F.col("excluded")).select(F.col("framework").alias("__excluded"))
    return runs.join(excluded, runs[column] == excluded["__excluded"], "left_anti")


def rename_exclude(runs: DataFrame, defs: DataFrame) -> DataFrame:
    """Renaming, then exclusion; every other column is left as it is."""
    return exclude_frameworks(rename_frameworks(runs, defs), defs)


def rename_exclude_report(runs: DataFrame, defs: DataFrame) -> DataFrame:
    """Each kept run with its original and its resulting framework name."""
    kept = rename_exclude(runs.withColumn("raw_framework", F.col("framework")), defs)
    return kept.select("run_seq", "raw_framework", "framework")


def order_frameworks(frameworks: DataFrame, defs: DataFrame) -> DataFrame:
    """Display label, sort key and 1-based position of each (lower-cased) framework.

    The definition row of a framework is the one whose name lower-cased equals
    it; among several, the smallest sort key (nulls last), then the name. The
    framework dimension is small, so the final numbering is a single window.
    """
    fw = frameworks.select("framework").distinct()
    d = defs.select(
        F.lower("framework").alias("__lname"),
        F.struct(
            F.col("sort_key").isNull().alias("k0"),
            F.col("sort_key").alias("k1"),
            F.col("framework").alias("k2"),
        ).alias("__order"),
        F.struct("label", "sort_key").alias("__def"),
    )
    best = d.groupBy("__lname").agg(F.min_by("__def", "__order").alias("__def"))
    joined = fw.join(best, fw["framework"] == best["__lname"], "left")
    labelled = joined.select(
        "framework",
        F.coalesce(F.col("__def.label"), F.col("framework")).alias("label"),
        F.col("__def.sort_key").cast("int").alias("sort_key"),
    )
    w = Window.orderBy(F.col("sort_key").asc_nulls_last(), F.col("framework").asc())
    return labelled.withColumn("position", F.row_number().over(w).cast("int"))
