"""Task metadata from the dataset catalog, and catalog-side checks.

The catalog (task_qualities) holds one row per task with a sparse map of
dataset qualities. An absent key and a NaN value mean different things for the
maximum nominal cardinality, so the map is kept as a map and read with
``try_element_at`` / ``map_contains_key``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldboard.functions.expr import (
    class_imbalance,
    dataset_name_key,
    max_cardinality,
    parse_task_id,
    quality_long,
    task_type,
)
from foldboard.schema import CATALOG_HOST

METADATA_COLUMNS = (
    "task_id",
    "id",
    "task",
    "dataset",
    "name",
    "type",
    "nrows",
    "nfeatures",
    "nclasses",
    "max_cardinality",
    "class_imbalance",
)


def task_names(runs: DataFrame) -> DataFrame:
    """Per parsable task id, the lower-cased task name of its last-arrived run."""
    keyed = runs.select(parse_task_id(F.col("id")).alias("task_id"), F.lower("task").alias("task"), "run_seq")
    keyed = keyed.where(F.col("task_id").isNotNull())
    # Text picked per row makes Spark sort all runs; a number per name does not.
    last = keyed.groupBy("task_id", "task").agg(F.max("run_seq").alias("run_seq"))
    return last.groupBy("task_id").agg(F.max_by("task", "run_seq").alias("task"))


def catalog_facts(qualities: DataFrame) -> DataFrame:
    """Typed facts of every catalog task: type, size, features, classes, cardinality, imbalance."""
    q = F.col("qualities")
    nclasses = quality_long(q, "NumberOfClasses")
    return qualities.select(
        "task_id",
        "dataset_id",
        "name",
        task_type(nclasses).alias("type"),
        quality_long(q, "NumberOfInstances").alias("nrows"),
        quality_long(q, "NumberOfFeatures").alias("nfeatures"),
        nclasses.alias("nclasses"),
        max_cardinality(q).alias("max_cardinality"),
        class_imbalance(q).alias("class_imbalance"),
    )


def build_task_metadata(runs: DataFrame, qualities: DataFrame, host: str = CATALOG_HOST) -> DataFrame:
    """One metadata record per task id seen in the results that the catalog knows."""
    return describe_tasks(task_names(runs), qualities, host).select(*METADATA_COLUMNS)


def describe_tasks(tasks: DataFrame, qualities: DataFrame, host: str = CATALOG_HOST) -> DataFrame:
    """``tasks`` (``task, task_id``) that the catalog knows, with their metadata; further columns stay."""
    joined = tasks.join(catalog_facts(qualities), "task_id")
    return joined.select(
        *[c for c in tasks.columns if c not in METADATA_COLUMNS],
        "task_id",
        F.concat(F.lit(f"{host}/t/"), F.col("task_id").cast("string")).alias("id"),
        "task",
        F.concat(F.lit(f"{host}/d/"), F.col("dataset_id").cast("string")).alias("dataset"),
        "name",
        "type",
        "nrows",
        "nfeatures",
        "nclasses",
        "max_cardinality",
        "class_imbalance",
    )


# Default dataset bounds of a report: cardinality from 0 inclusive, rows and
# features strictly above 1, no upper bounds.
DEFAULT_BOUNDS: dict[str, float | None] = {
    "max_cardinality_min": 0.0,
    "max_cardinality_max": None,
    "nrows_min": 1.0,
    "nrows_max": None,
    "nfeatures_min": 1.0,
    "nfeatures_max": None,
}


def bounds_predicate(meta: DataFrame, bounds: Mapping[str, float | None] | None = None):
    """Row predicate for dataset bounds given as numbers (None means unbounded).

    The cardinality minimum is inclusive, every other bound strict. Unbounded
    sides are left out of the predicate rather than compared with infinity.
    """
    b = dict(DEFAULT_BOUNDS)
    b.update(bounds or {})
    cond = F.lit(True)
    if b["max_cardinality_min"] is not None:
        cond = cond & (meta["max_cardinality"] >= F.lit(b["max_cardinality_min"]))
    if b["max_cardinality_max"] is not None:
        cond = cond & (meta["max_cardinality"] < F.lit(b["max_cardinality_max"]))
    for field in ("nrows", "nfeatures"):
        if b[f"{field}_min"] is not None:
            cond = cond & (meta[field] > F.lit(b[f"{field}_min"]))
        if b[f"{field}_max"] is not None:
            cond = cond & (meta[field] < F.lit(b[f"{field}_max"]))
    return F.coalesce(cond, F.lit(False))


def filter_tasks_by_metadata(meta: DataFrame, bounds: Mapping[str, float | None] | None = None) -> DataFrame:
    """Task ids whose metadata lies within the bounds; a NULL in a bounded field fails."""
    return meta.where(bounds_predicate(meta, bounds)).select("task_id", "id", "name")


def dataset_name_keys(qualities: DataFrame, runs: DataFrame) -> DataFrame:
    """Each catalog name in task-name form, and whether some run uses exactly that task name."""
    tasks = runs.select(F.lower("task").alias("__task")).distinct()
    keyed = qualities.select("task_id", "name", dataset_name_key(F.col("name")).alias("name_key"))
    joined = keyed.join(tasks, keyed["name_key"] == tasks["__task"], "left")
    return joined.select("task_id", "name", "name_key", F.col("__task").isNotNull().alias("matched"))


def task_name_conflicts(runs: DataFrame) -> DataFrame:
    """Task ids carrying several task names, and task names carrying several task ids.

    Pairs are counted first, so the variant lists hold distinct values only.
    """
    pairs = runs.select(parse_task_id(F.col("id")).alias("task_id"), F.lower("task").alias("task"))
    pairs = pairs.where(F.col("task_id").isNotNull()).groupBy("task_id", "task").agg(F.count("*").alias("__rows"))
    by_id = pairs.groupBy("task_id").agg(
        F.count("*").alias("__k"),
        F.sort_array(F.collect_list("task")).alias("variants"),
        F.sum("__rows").alias("rows"),
    )
    by_name = pairs.groupBy("task").agg(
        F.count("*").alias("__k"),
        F.sort_array(F.collect_list(F.col("task_id").cast("string"))).alias("variants"),
        F.sum("__rows").alias("rows"),
    )
    ids = by_id.where(F.col("__k") >= 2).select(
        F.lit("id").alias("kind"), F.col("task_id").cast("string").alias("key"), "variants", "rows"
    )
    names = by_name.where(F.col("__k") >= 2).select(
        F.lit("task").alias("kind"), F.col("task").alias("key"), "variants", "rows"
    )
    return ids.unionByName(names)


def known_task_ids(runs: DataFrame, qualities: DataFrame) -> DataFrame:
    """Per task name, the task id of its last-arrived run among those whose id the catalog knows.

    ``run_seq`` gives the order of arrival and may be of any type that sorts. Tasks without such a
    run are absent. Runs are first reduced to one row per name and id.
    """
    named = runs.select(F.lower("task").alias("task"), parse_task_id(F.col("id")).alias("task_id"), "run_seq")
    last = named.where("task IS NOT NULL AND task_id IS NOT NULL").groupBy("task", "task_id").agg(F.max("run_seq").alias("run_seq"))
    known = last.join(qualities.select("task_id"), "task_id", "left_semi")
    return known.groupBy("task").agg(F.max_by("task_id", "run_seq").alias("task_id"))


def merge_metadata(metas: list[DataFrame], key: str = "task") -> DataFrame:
    """Merge the metadata of several result sets; for each task the earliest set's row wins.

    Sets are tagged with their position and reduced with ``min_by`` per task,
    an aggregation that combines on the map side.
    """
    tagged = [m.withColumn("__set", F.lit(i)) for i, m in enumerate(metas)]
    stacked = tagged[0]
    for t in tagged[1:]:
        stacked = stacked.unionByName(t, allowMissingColumns=True)
    cols = [c for c in stacked.columns if c not in (key, "__set")]
    best = stacked.groupBy(key).agg(F.min_by(F.struct(*cols), "__set").alias("__row"))
    return best.select(key, *[F.col(f"__row.{c}").alias(c) for c in cols])
