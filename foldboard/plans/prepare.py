"""Preparation: select, rename, de-duplicate, complete and score fold results.

The output has one row per run key (task, fold, framework) of one budget and
platform, with a placeholder row (info 'missing') for every grid key nobody
ran, the task's problem type from the catalog, the metric direction and a
higher-is-better score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldboard.functions.expr import lower_key, metric_type, nan_to_null, parse_task_id, quality_long, score, task_type
from foldboard.operators.frameworks import rename_exclude
from foldboard.operators.grid import SCOPE, absent_folds
from foldboard.schema import FIT_METRICS, NFOLDS, RUN_KEY

DUPLICATE_POLICIES = ("keep_last", "keep_first", "keep_none", "keep_all", "fail")

PREPARED_COLUMNS = (
    "task",
    "fold",
    "framework",
    "run_seq",
    "id",
    "result",
    "metric",
    "info",
    "type",
    "metric_type",
    "score",
)

_SOURCE_COLUMNS = ("run_seq", "id", "result", "metric", "info", *FIT_METRICS)


def select_runs(
    runs: DataFrame, defs: DataFrame | None, constraint: str | None = "1h8c", mode: str | None = "aws"
) -> DataFrame:
    """Runs of one budget and platform, renamed and filtered by the framework definitions,
    with task and framework lower-cased and NaN numbers turned into NULL.

    A results file's own ``type`` column is stale and never authoritative, so it
    is dropped; the catalog supplies the type.
    """
    sel = runs.drop("type")
    if constraint is not None:
        sel = sel.where(F.col("constraint") == constraint)
    if mode is not None:
        sel = sel.where(F.col("mode") == mode)
    if defs is not None:
        sel = rename_exclude(sel, defs)
    sel = sel.withColumn("task", lower_key(F.col("task"))).withColumn("framework", lower_key(F.col("framework")))
    for c in ("result", *FIT_METRICS):
        sel = sel.withColumn(c, nan_to_null(F.col(c)))
    return sel


def task_ids(selected: DataFrame) -> DataFrame:
    """Per task name, the task id of its last-arrived run with a parsable id."""
    ids = selected.select("task", parse_task_id(F.col("id")).alias("task_id"), "run_seq").where(
        F.col("task_id").isNotNull()
    )
    return ids.groupBy("task").agg(F.max_by("task_id", "run_seq").alias("task_id"))


def task_types(selected: DataFrame, qualities: DataFrame) -> DataFrame:
    """Per task name, the catalog type of the task id of its last-arrived run with a parsable id."""
    latest = task_ids(selected)
    types = qualities.select("task_id", task_type(quality_long(F.col("qualities"), "NumberOfClasses")).alias("type"))
    return latest.join(types, "task_id", "left").select("task", "type")


def complete_grid(latest: DataFrame, types: DataFrame, nfolds: int = NFOLDS, grid: str = "global") -> DataFrame:
    """Add a placeholder (info 'missing') for every grid key without a run.

    The grid's tasks and frameworks are taken from the de-duplicated rows
    themselves, so the run table is not scanned again for them. ``types`` gives each task's type.
    """
    keys = latest.select(*SCOPE, *RUN_KEY)
    absent = absent_folds(keys, nfolds, grid, types)
    placeholders = absent.withColumn("info", F.lit("missing"))
    return latest.drop(*SCOPE, "__ids").join(types, "task", "left").unionByName(placeholders, allowMissingColumns=True)


def score_rows(rows: DataFrame) -> DataFrame:
    """Metric direction inferred from values, and the higher-is-better score."""
    kind = metric_type(F.col("result"), F.col("auc"), F.col("acc"), F.col("r2"))
    return rows.withColumn("metric_type", kind).withColumn("score", score(F.col("result"), F.col("metric_type")))


def prepare_selected(
    selected: DataFrame,
    qualities: DataFrame,
    extra: Sequence[str] = (),
    nfolds: int = NFOLDS,
    grid: str = "global",
    duplicates: str = "keep_last",
) -> DataFrame:
    """Prepare already selected runs (see ``select_runs``); ``extra`` source columns ride along.

    ``run_seq`` gives the order of arrival and may be of any type that sorts. ``copies`` among
    the extra columns is the number of runs that a key had before de-duplicating.

    One aggregation per run key yields the kept run and the key's latest run
    with a parsable task id; the grid and the task types are derived from it.
    ``duplicates`` chooses what a repeated run key keeps: ``keep_last`` (the
    default, last arrival), ``keep_first``, ``keep_none`` (the key then counts
    as missing), ``keep_all`` (every copy stays) or ``fail`` (raise when any
    key repeats).
    """
    carried = [*_SOURCE_COLUMNS, *[c for c in extra if c not in _SOURCE_COLUMNS and c != "copies"]]
    if duplicates not in DUPLICATE_POLICIES:
        raise ValueError(f"unknown duplicate policy {duplicates!r}; expected one of {DUPLICATE_POLICIES}")
    if duplicates == "fail" and not duplicate_keys(selected).isEmpty():
        raise ValueError("duplicate run keys found; list them with duplicate_keys() or choose a keep_* policy")
    keyed = selected.withColumn("__task_id", parse_task_id(F.col("id")))
    if duplicates == "keep_none":
        keyed = keyed.join(duplicate_keys(selected).select(*RUN_KEY), list(RUN_KEY), "left_anti")
    if duplicates == "keep_all":
        keyed = keyed.withColumn("__copy", F.col("run_seq"))
    group = [*SCOPE, *RUN_KEY, *(["__copy"] if duplicates == "keep_all" else [])]
    pick = F.min_by if duplicates == "keep_first" else F.max_by
    latest = keyed.groupBy(*group).agg(
        pick(F.struct(*carried), "run_seq").alias("__row"),
        F.max_by(
            F.struct(F.col("run_seq").alias("seq"), F.col("__task_id").alias("task_id")),
            F.when(F.col("__task_id").isNotNull(), F.col("run_seq")),
        ).alias("__ids"),
        F.count("*").alias("copies"),
    )
    latest = latest.select(*SCOPE, *RUN_KEY, *[F.col(f"__row.{c}").alias(c) for c in carried], "__ids", "copies")
    if duplicates == "keep_all":
        latest = latest.drop("__copy")
    ids = latest.where(F.col("__ids").isNotNull()).groupBy("task").agg(
        F.max_by(F.col("__ids.task_id"), F.col("__ids.seq")).alias("task_id")
    )
    types = qualities.select("task_id", task_type(quality_long(F.col("qualities"), "NumberOfClasses")).alias("type"))
    task_type_of = ids.join(types, "task_id").select("task", "type")
    scored = score_rows(complete_grid(latest, task_type_of, nfolds, grid))
    return scored.select(*PREPARED_COLUMNS, *[c for c in extra if c not in PREPARED_COLUMNS])


def prepare_results(
    runs: DataFrame,
    qualities: DataFrame,
    defs: DataFrame | None,
    constraint: str = "1h8c",
    mode: str = "aws",
    extra: Sequence[str] = (),
    nfolds: int = NFOLDS,
    grid: str = "global",
    duplicates: str = "keep_last",
) -> DataFrame:
    """Clean, rename, de-duplicate (last arrival wins by default), complete and score fold results."""
    selected = select_runs(runs, defs, constraint, mode)
    return prepare_selected(selected, qualities, extra, nfolds, grid, duplicates)


@dataclass(frozen=True)
class PreparedBundle:
    """Prepared results with the views a user checks before comparing frameworks (all lazy)."""

    results: DataFrame
    duplicates: DataFrame
    choices: DataFrame
    done: DataFrame
    missing: DataFrame
    failed: DataFrame


def prepare_bundle(
    runs: DataFrame,
    qualities: DataFrame,
    defs: DataFrame | None,
    constraint: str = "1h8c",
    mode: str = "aws",
    duplicates: str = "keep_last",
) -> PreparedBundle:
    """Prepared results, the repeated run keys found before de-duplication, the distinct frameworks,
    tasks and folds, and the done, missing and failed keys."""
    selected = select_runs(runs, defs, constraint, mode)
    results = prepare_selected(selected, qualities, duplicates=duplicates)
    return PreparedBundle(
        results=results,
        duplicates=duplicate_keys(selected),
        choices=distinct_choices(results),
        done=results.where(F.col("run_seq").isNotNull()).select(*RUN_KEY),
        missing=results.where(F.col("run_seq").isNull()).select(*RUN_KEY, "info"),
        failed=results.where(F.col("info").isNotNull() & F.col("run_seq").isNotNull()).select(*RUN_KEY, "info"),
    )


def duplicate_keys(selected: DataFrame) -> DataFrame:
    """Run keys that occur more than once in a selection, checked before de-duplicating."""
    return selected.groupBy(*RUN_KEY).agg(F.count("*").alias("copies")).where(F.col("copies") > 1)


def distinct_choices(prepared: DataFrame) -> DataFrame:
    """The distinct frameworks, tasks and folds of a prepared frame, as (dimension, value)."""
    return (
        prepared.select(
            F.explode(
                F.array(
                    F.struct(F.lit("framework").alias("dimension"), F.col("framework").alias("value")),
                    F.struct(F.lit("task").alias("dimension"), F.col("task").alias("value")),
                    F.struct(F.lit("fold").alias("dimension"), F.col("fold").cast("string").alias("value")),
                )
            ).alias("d")
        )
        .select("d.*")
        .distinct()
    )
