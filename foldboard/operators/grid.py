"""The task x fold x framework grid: missing runs and the run audit.

A grid is the set of tasks seen under a budget and platform times the folds
0..nfolds-1 times the frameworks seen there. It is built as an equi-join of
the distinct tasks with the distinct frameworks on (constraint, mode) -- the
framework side is a small dimension Spark broadcasts -- and an ``explode`` of
the fold numbers; present keys are then removed with an anti-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldboard.functions.expr import lower_key
from foldboard.operators.common import folds_upto
from foldboard.schema import NFOLDS, RUN_KEY

SCOPE = ("constraint", "mode")


def keyed_runs(runs: DataFrame) -> DataFrame:
    return runs.select(
        *SCOPE,
        lower_key(F.col("task")).alias("task"),
        "fold",
        lower_key(F.col("framework")).alias("framework"),
        *[c for c in ("run_seq", "info") if c in runs.columns],
    )


def _global_pairs(keys: DataFrame) -> DataFrame:
    """Every task seen in a scope x every framework seen there."""
    tasks = keys.select(*SCOPE, "task").distinct()
    frameworks = keys.select(*SCOPE, "framework").distinct()
    return tasks.join(frameworks, list(SCOPE)).select(*SCOPE, "task", "framework")


def _framework_pairs(keys: DataFrame) -> DataFrame:
    """For each framework only the tasks it ran in a scope."""
    return keys.select(*SCOPE, "task", "framework").distinct()


def global_grid(keys: DataFrame, nfolds: int = NFOLDS) -> DataFrame:
    """Every task seen in a scope x every framework seen there x folds 0..nfolds-1."""
    return _global_pairs(keys).select(*SCOPE, "task", F.explode(folds_upto(nfolds)).alias("fold"), "framework")


def per_framework_grid(keys: DataFrame, nfolds: int = NFOLDS) -> DataFrame:
    """For each framework only the tasks it ran in a scope, x folds 0..nfolds-1."""
    return _framework_pairs(keys).select(*SCOPE, "task", F.explode(folds_upto(nfolds)).alias("fold"), "framework")


def absent_folds(
    keys: DataFrame, nfolds: int = NFOLDS, grid: str = "global", facts: DataFrame | None = None
) -> DataFrame:
    """Run keys of the grid that no row of ``keys`` has.

    Present folds are gathered per task and framework first, so that the grid is joined
    with one row per pair and only absent folds become rows. Columns of ``facts`` (by task) are added.
    """
    pairs = _global_pairs(keys) if grid == "global" else _framework_pairs(keys)
    seen = [F.coalesce(F.bool_or(F.col("fold") == k), F.lit(False)) for k in range(nfolds)]
    present = keys.groupBy("task", "framework").agg(F.array(*seen).alias("__seen"))
    joined = pairs.join(present, ["task", "framework"], "left")
    if facts is not None:
        joined = joined.join(facts, "task", "left")
    added = [c for c in facts.columns if c != "task"] if facts is not None else []
    absent = F.filter(folds_upto(nfolds), lambda k: ~F.coalesce(F.get("__seen", k), F.lit(False)))
    return joined.select("task", F.explode(absent).alias("fold"), "framework", *added)


def missing_runs(runs: DataFrame, nfolds: int = NFOLDS, per_framework: bool = False) -> DataFrame:
    """Grid keys of each (constraint, mode) with no run at all; failed runs count as present."""
    keys = keyed_runs(runs)
    grid = per_framework_grid(keys, nfolds) if per_framework else global_grid(keys, nfolds)
    present = keys.select(*SCOPE, *RUN_KEY)
    absent = grid.join(present, [*SCOPE, *RUN_KEY], "left_anti")
    return absent.select(*SCOPE, "task", "fold", "framework", F.lit("missing").alias("info"))


def run_audit(runs: DataFrame, constraint: str = "1h8c", mode: str = "aws", nfolds: int = NFOLDS) -> DataFrame:
    """Status of every grid key (plus observed keys with other folds): done, failed or missing."""
    keys = keyed_runs(runs.where((F.col("constraint") == constraint) & (F.col("mode") == mode)))
    failed = F.col("info").isNotNull()
    per_key = keys.groupBy(*RUN_KEY).agg(
        F.count("*").alias("source_rows"),
        F.count_if(failed).alias("failed_rows"),
        F.max_by(failed, "run_seq").alias("__last_failed"),
    )
    grid = global_grid(keys, nfolds).select(*RUN_KEY)
    full = grid.join(per_key, list(RUN_KEY), "full")
    return full.select(
        *RUN_KEY,
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce("failed_rows", F.lit(0)).cast("bigint").alias("failed_rows"),
        F.when(F.col("source_rows").isNull(), "missing")
        .when(F.col("__last_failed"), "failed")
        .otherwise("done")
        .alias("status"),
    )
