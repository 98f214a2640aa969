"""Profiles of the raw run table: dimensions, failures, durations, direction checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldboard.functions.expr import error_class, lower_key, metric_type, nan_to_null
from foldboard.operators.common import join_null_safe
from foldboard.operators.positions import exact_quantiles, prefix_max_before
from foldboard.schema import FIT_METRICS

DIMENSIONS = ("framework", "constraint", "mode", "task", "fold", "metric")


def distinct_dimensions(runs: DataFrame) -> DataFrame:
    """Row count of every raw value of the choice dimensions a user is offered."""
    pairs = F.array(
        *[
            F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
            for d in DIMENSIONS
        ]
    )
    exploded = runs.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("value").isNotNull())
    return exploded.groupBy("dimension", "value").agg(F.count("*").alias("rows"))


def failure_rate_by_framework(runs: DataFrame) -> DataFrame:
    """Attempts, failures and result-less attempts per framework and budget, over every row."""
    grouped = runs.groupBy(lower_key(F.col("framework")).alias("framework"), "constraint").agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("info").isNotNull()).alias("failed"),
        F.count_if(nan_to_null(F.col("result")).isNull()).alias("no_result"),
    )
    return grouped.withColumn("failure_rate", F.col("failed") / F.col("runs"))


def failure_reasons(runs: DataFrame) -> DataFrame:
    """Failures per framework and error class, with the latest message as the example."""
    failed = runs.where(F.col("info").isNotNull()).select(
        lower_key(F.col("framework")).alias("framework"),
        error_class(F.col("info")).alias("error_class"),
        lower_key(F.col("task")).alias("task"),
        "run_seq",
        "info",
    )
    return failed.groupBy("framework", "error_class").agg(
        F.count("*").alias("failures"),
        F.count_distinct("task").alias("tasks"),
        F.max("run_seq").alias("latest_run_seq"),
        F.max_by("info", "run_seq").alias("example"),
    )


def duration_summary(runs: DataFrame) -> DataFrame:
    """Training and prediction time per framework and budget over successful runs.

    The median comes from globally numbered values, so no group is held in one task.
    """
    group = ["framework", "constraint"]
    ok = runs.where(F.col("info").isNull() & nan_to_null(F.col("training_duration")).isNotNull())
    ok = ok.withColumn("framework", lower_key(F.col("framework")))
    medians = exact_quantiles(ok, "training_duration", group, [0.5], ["median_training"])
    sums = ok.groupBy(*group).agg(
        F.count("*").alias("runs"),
        F.avg("training_duration").alias("mean_training"),
        F.min("training_duration").alias("min_training"),
        F.max("training_duration").alias("max_training"),
        F.avg(nan_to_null(F.col("predict_duration"))).alias("mean_predict"),
        (F.sum(nan_to_null(F.col("duration"))) / F.lit(3600.0)).alias("total_hours"),
    )
    return join_null_safe(sums, medians, group).select(
        *group, "runs", "mean_training", "min_training", "max_training", "median_training", "mean_predict", "total_hours"
    )


def metric_direction_check(runs: DataFrame) -> DataFrame:
    """Runs whose value-inferred direction disagrees with their metric's name."""
    r = nan_to_null(F.col("result"))
    rows = runs.where(r.isNotNull()).select(
        "run_seq",
        "metric",
        "result",
        metric_type(r, *[nan_to_null(F.col(m)) for m in ("auc", "acc", "r2")]).alias("by_value"),
        F.when(F.col("metric").isin(*FIT_METRICS), "fit").otherwise("loss").alias("by_name"),
    )
    return rows.where(F.col("by_value") != F.col("by_name"))


def late_arrivals(runs: DataFrame, limit_hours: float = 24.0) -> DataFrame:
    """Runs that finished more than ``limit_hours`` before the newest run already seen."""
    seen = prefix_max_before(runs.select("run_seq", "utc"), "run_seq", "utc", "max_seen")
    late = seen.where(
        F.col("utc").isNotNull() & (F.col("utc") < F.col("max_seen") - F.expr(f"INTERVAL {int(limit_hours * 3600)} SECONDS"))
    )
    seconds = F.expr("timestampdiff(SECOND, utc, max_seen)")
    return late.select("run_seq", "utc", "max_seen", seconds.cast("bigint").alias("lateness_seconds"))
