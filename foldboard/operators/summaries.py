"""Summary tables, fold matrices, leaderboards and outliers over prepared results.

Prepared results hold one row per (task, fold, framework), so any group at
(task, framework) or (task, fold) grain is bounded by the number of folds or
frameworks; windows over such groups never hold more than a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldboard.functions.expr import format_g6
from foldboard.operators.common import dense_rank_desc, join_null_safe

GROUP = ("type", "task", "framework")


def score_summary(prepared: DataFrame, value: str = "score") -> DataFrame:
    """Mean of the non-null values per (type, task, framework); a NULL type is its own group."""
    return prepared.groupBy(*GROUP).agg(F.avg(value).alias("mean_score"))


def score_mean_std(prepared: DataFrame, value: str = "score") -> DataFrame:
    """Mean and sample standard deviation per (type, task, framework)."""
    return prepared.groupBy(*GROUP).agg(F.avg(value).alias("mean_score"), F.stddev_samp(value).alias("std_score"))


def summary_wide(summary: DataFrame, frameworks: list[str]) -> DataFrame:
    """The summary presented with one column per framework (values listed explicitly)."""
    return summary.groupBy("type", "task").pivot("framework", frameworks).agg(F.first("mean_score"))


def fold_matrix(scored_runs: DataFrame, types: DataFrame, value: str = "score") -> DataFrame:
    """Mean and count of the non-null values per (type, task, fold, framework), repeats averaged.

    ``types`` has the ``type`` of each ``task``; it is attached after averaging, so the runs of
    a task never meet in one place.
    """
    present = scored_runs.where(F.col(value).isNotNull())
    means = present.groupBy("task", "fold", "framework").agg(F.avg(value).alias("value"), F.count("*").alias("runs"))
    return means.join(types, "task", "left").select("type", "task", "fold", "framework", "value", "runs")


def fold_lists(prepared: DataFrame) -> DataFrame:
    """Sorted folds per (task, framework) that produced a result, failed, or were never run."""
    placeholder = F.col("run_seq").isNull()
    return prepared.groupBy("task", "framework").agg(
        F.sort_array(F.collect_set(F.when(F.col("result").isNotNull(), F.col("fold")))).alias("done_folds"),
        F.sort_array(
            F.collect_set(F.when(F.col("info").isNotNull() & (F.col("info") != "missing"), F.col("fold")))
        ).alias("failed_folds"),
        F.sort_array(F.collect_set(F.when(placeholder, F.col("fold")))).alias("missing_folds"),
        F.count_if(~placeholder).alias("runs"),
    )


def leaderboard_by_fold(prepared: DataFrame, matrix: DataFrame) -> DataFrame:
    """Dense rank, best first, of every framework on every task fold; no value gives no rank."""
    keys = prepared.select("type", "task", "fold", "framework")
    joined = join_null_safe(keys, matrix.select("type", "task", "fold", "framework", "value"),
                            ["type", "task", "fold", "framework"], "left")
    return joined.withColumn("rank", dense_rank_desc("value", ["type", "task", "fold"]))


def leaderboard_by_task(summary: DataFrame, value: str = "mean_score") -> DataFrame:
    """Dense rank, best first, of the frameworks on each task by their mean."""
    return summary.withColumn("rank", dense_rank_desc(value, ["type", "task"]))


def outlier_folds(matrix: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Folds whose value lies more than ``threshold`` sample deviations from their group mean."""
    w = Window.partitionBy(*GROUP)
    stats = matrix.withColumn("__m", F.avg("value").over(w)).withColumn("__s", F.stddev_samp("value").over(w))
    z = F.abs(F.col("value") - F.col("__m")) / F.col("__s")
    scored = stats.where(F.col("__s").isNotNull() & (F.col("__s") != 0)).withColumn("z", z)
    return scored.where(F.col("z") > threshold).select(*GROUP, "fold", "value", "z")


def imputed_fold_counts(imputed: DataFrame) -> DataFrame:
    """Per (type, task, framework): folds filled by imputation, folds without a result, mean imputed score."""
    return imputed.groupBy(*GROUP).agg(
        F.count_if(F.col("imputed")).alias("imputed_folds"),
        F.count_if(F.col("result").isNull()).alias("missing_folds"),
        F.avg("imp_score").alias("mean_imp_score"),
    )


def mark(text, count):
    """Append ' (n)' to a cell when n > 0 folds of it were imputed; a NULL cell stays NULL."""
    return F.when(text.isNull(), F.lit(None)).when(
        count > 0, F.concat(text, F.lit(" ("), count.cast("string"), F.lit(")"))
    ).otherwise(text)


def summary_marked(imputed: DataFrame) -> DataFrame:
    """The summary as displayed text: each mean in %.6g form, marked with its imputed folds."""
    grouped = imputed.groupBy(*GROUP).agg(
        F.avg("score").alias("mean_score"), F.count_if(F.col("imputed")).alias("imputed_folds")
    )
    return grouped.withColumn("cell", mark(format_g6(F.col("mean_score")), F.col("imputed_folds")))


def leaderboard_marked(counts: DataFrame) -> DataFrame:
    """Task leaderboard over mean imputed scores, each rank marked with its imputed folds."""
    ranked = counts.withColumn("rank", dense_rank_desc("mean_imp_score", ["type", "task"]))
    return ranked.select(
        *GROUP, "rank", "imputed_folds", mark(F.col("rank").cast("string"), F.col("imputed_folds")).alias("cell")
    )


def mean_rank_by_framework(board: DataFrame) -> DataFrame:
    """Average task rank, ranked task count and first places per (type, framework)."""
    ranked = board.where(F.col("rank").isNotNull())
    return ranked.groupBy("type", "framework").agg(
        F.count("*").alias("tasks"),
        F.avg("rank").alias("mean_rank"),
        F.count_if(F.col("rank") == 1).alias("first_places"),
    )
