"""Head-to-head and cross-task comparisons of frameworks.

Pairwise operators work on prepared results, which hold at most one row per
framework for each (task, fold); the pairs formed inside one (task, fold) are
therefore bounded by the framework dimension (a few dozen), never by the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldboard.functions.expr import nan_to_null, version_sort_key
from foldboard.operators.common import join_null_safe

GROUP = ["type", "task", "framework"]


def fold_pairs(prepared: DataFrame) -> DataFrame:
    """Both scores of every ordered framework pair on the (task, fold) keys both completed."""
    s = prepared.where(F.col("score").isNotNull()).select("task", "fold", "framework", "score")
    o = s.select("task", "fold", F.col("framework").alias("opponent"), F.col("score").alias("opp_score"))
    return s.join(o, ["task", "fold"]).where(F.col("framework") != F.col("opponent"))


def win_matrix(prepared: DataFrame) -> DataFrame:
    """Folds won, lost and tied by each framework against each other framework."""
    return fold_pairs(prepared).groupBy("framework", "opponent").agg(
        F.count_if(F.col("score") > F.col("opp_score")).alias("wins"),
        F.count_if(F.col("score") < F.col("opp_score")).alias("losses"),
        F.count_if(F.col("score") == F.col("opp_score")).alias("ties"),
    )


_RATING_SCHEMA = T.StructType(
    [
        T.StructField("framework", T.StringType()),
        T.StructField("comparisons", T.LongType()),
        T.StructField("rating", T.DoubleType()),
    ]
)


def _largest_component(names: list[str], beat: np.ndarray) -> set[int]:
    """Largest strongly connected component of the 'beat or tied' graph."""
    n = len(names)
    reach = beat.copy().astype(bool)
    np.fill_diagonal(reach, True)
    for k in range(n):
        reach |= reach[:, [k]] & reach[[k], :]
    best: set[int] = set()
    seen: set[int] = set()
    for i in range(n):
        if i in seen:
            continue
        comp = {j for j in range(n) if reach[i, j] and reach[j, i]}
        seen |= comp
        if len(comp) > len(best) or (len(comp) == len(best) and min(comp) < min(best, default=n)):
            best = comp
    return best


def _log_likelihood(theta: np.ndarray, W: np.ndarray, N: np.ndarray) -> float:
    diff = theta[:, None] - theta[None, :]
    return float((W * -np.logaddexp(0.0, -diff)).sum())


def _newton_bradley_terry(W: np.ndarray, N: np.ndarray) -> np.ndarray:
    """Maximise sum_ij W_ij log sigma(theta_i - theta_j) with damped Newton steps; ratings sum to 0."""
    theta = np.zeros(W.shape[0])
    ll = _log_likelihood(theta, W, N)
    for _ in range(500):
        p = 1.0 / (1.0 + np.exp(theta[None, :] - theta[:, None]))
        grad = W.sum(axis=1) - (N * p).sum(axis=1)
        M = N * p * (1.0 - p)
        lap = np.diag(M.sum(axis=1)) - M
        step = np.linalg.lstsq(lap, grad, rcond=None)[0]
        t = 1.0
        while t > 1e-8:
            cand = theta + t * step
            cand -= cand.mean()
            cand_ll = _log_likelihood(cand, W, N)
            if cand_ll >= ll - 1e-15:
                break
            t /= 2.0
        theta, ll = cand, cand_ll
        if np.max(np.abs(t * step)) < 1e-13:
            break
    return theta


def _fit_bradley_terry(pdf: pd.DataFrame) -> pd.DataFrame:
    """Fit on one aggregated table of ordered framework pairs (ties count half a win each way)."""
    names = sorted({x for x in pdf["framework"] if x is not None})
    idx = {nm: i for i, nm in enumerate(names)}
    n = len(names)
    W = np.zeros((n, n))
    N = np.zeros((n, n))
    for a, b, w, t, c in pdf[["framework", "opponent", "wins", "ties", "games"]].itertuples(index=False):
        if b is None or (isinstance(b, float) and np.isnan(b)):
            continue
        i, j = idx[a], idx[b]
        W[i, j] += w + 0.5 * t
        N[i, j] += c
    comp = sorted(_largest_component(names, W > 0)) if n else []
    rating = np.full(n, np.nan)
    if len(comp) >= 2:
        rating[comp] = _newton_bradley_terry(W[np.ix_(comp, comp)], N[np.ix_(comp, comp)])
    comparisons = N.sum(axis=1)
    rows = [
        (nm, int(comparisons[i]), None if np.isnan(rating[i]) else float(rating[i]))
        for nm, i in idx.items()
    ]
    return pd.DataFrame(rows, columns=["framework", "comparisons", "rating"])


def strength_ratings(prepared: DataFrame) -> DataFrame:
    """Bradley-Terry strength of every framework from all fold-level head-to-head results.

    The pair table is aggregated in Spark to one row per ordered framework pair
    (bounded by the framework dimension, squared); only that table meets in one
    Python task for the Newton iterations. Ratings sum to zero over the largest
    set of frameworks connected by wins in both directions; others get NULL.
    """
    pairs = win_matrix(prepared).select(
        "framework", "opponent", "wins", "ties", (F.col("wins") + F.col("losses") + F.col("ties")).alias("games")
    )
    everyone = prepared.select("framework").distinct().select(
        "framework",
        F.lit(None).cast("string").alias("opponent"),
        F.lit(0).cast("bigint").alias("wins"),
        F.lit(0).cast("bigint").alias("ties"),
        F.lit(0).cast("bigint").alias("games"),
    )
    table = pairs.unionByName(everyone).withColumn("__all", F.lit(0))
    return table.groupBy("__all").applyInPandas(lambda pdf: _fit_bradley_terry(pdf.drop(columns="__all")), _RATING_SCHEMA)


def normalized_score_by_framework(normalized: DataFrame) -> DataFrame:
    """Mean, min and max over tasks of each framework's per-task mean normalised score."""
    per_task = normalized.groupBy(*GROUP).agg(F.avg("norm_score").alias("__m"))
    return per_task.groupBy("type", "framework").agg(
        F.count("__m").alias("tasks"),
        F.avg("__m").alias("mean_norm_score"),
        F.min("__m").alias("min_norm_score"),
        F.max("__m").alias("max_norm_score"),
    )


def pareto_time_score(scored: DataFrame) -> DataFrame:
    """Frameworks per task not beaten on both mean score and mean training time.

    Dominance is decided per (type, task) against the frameworks of that task
    only, a group bounded by the framework dimension.
    """
    means = (
        scored.where(F.col("score").isNotNull())
        .groupBy(*GROUP)
        .agg(F.avg("score").alias("mean_score"), F.avg(nan_to_null(F.col("training_duration"))).alias("mean_training"))
        .where(F.col("mean_training").isNotNull() & F.col("mean_score").isNotNull())
    )
    other = means.select(
        "type", "task", F.col("framework").alias("__f"), F.col("mean_score").alias("__s"), F.col("mean_training").alias("__t")
    )
    dominated = join_null_safe(means, other, ["type", "task"]).where(
        (F.col("__f") != F.col("framework"))
        & (F.col("__s") >= F.col("mean_score"))
        & (F.col("__t") <= F.col("mean_training"))
        & ((F.col("__s") > F.col("mean_score")) | (F.col("__t") < F.col("mean_training")))
    ).select(*GROUP).distinct()
    return join_null_safe(means, dominated, GROUP, "left_anti")


def budget_gain(runs_1h: DataFrame, runs_4h: DataFrame) -> DataFrame:
    """Mean score change per (task, framework) from a one-hour to a four-hour budget."""
    def means(prepared_like: DataFrame, name: str) -> DataFrame:
        return prepared_like.groupBy("task", "framework").agg(F.avg("score").alias(name))

    out = means(runs_1h, "score_1h").join(means(runs_4h, "score_4h"), ["task", "framework"])
    out = out.where(F.col("score_1h").isNotNull() & F.col("score_4h").isNotNull())
    return out.withColumn("gain", F.col("score_4h") - F.col("score_1h"))


def coverage_by_framework(lists: DataFrame, nfolds: int = 10) -> DataFrame:
    """Tasks each framework covered completely, partly or not at all, and folds done."""
    grid = F.sequence(F.lit(0), F.lit(nfolds - 1))
    inside = F.size(F.array_intersect(F.col("done_folds"), grid))
    return lists.withColumn("__k", inside).groupBy("framework").agg(
        F.count_if(F.col("__k") == nfolds).alias("complete"),
        F.count_if((F.col("__k") > 0) & (F.col("__k") < nfolds)).alias("partial"),
        F.count_if(F.col("__k") == 0).alias("empty"),
        F.sum("__k").cast("bigint").alias("done_folds"),
    )


def version_regressions(scored: DataFrame) -> DataFrame:
    """Each framework's latest version against its previous one on the tasks both versions ran.

    Runs are averaged per version and task first, so no framework's runs meet in one task.
    """
    means = scored.groupBy("framework", "version", "task").agg(F.avg("score").alias("mean"))
    versions = scored.select("framework", "version").distinct().withColumn("__key", version_sort_key(F.col("version")))
    w = Window.partitionBy("framework").orderBy(F.col("__key").desc(), F.col("version").desc())
    ranked = versions.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= 2)
    of_rank = lambda column, rank: F.max(F.when(F.col("__r") == rank, F.col(column)))
    per_task = means.join(ranked.select("framework", "version", "__r"), ["framework", "version"]).groupBy("framework", "task").agg(
        of_rank("version", 1).alias("latest"), of_rank("version", 2).alias("previous"),
        of_rank("mean", 1).alias("mean_latest"), of_rank("mean", 2).alias("mean_previous"),
    )
    out = per_task.where(F.col("mean_latest").isNotNull() & F.col("mean_previous").isNotNull())
    return out.withColumn("delta", F.col("mean_latest") - F.col("mean_previous"))


def rank_significance(summary: DataFrame, reference: str, alpha: float = 0.05) -> DataFrame:
    """Average ranks per task type and the Bonferroni-Dunn critical difference against a reference.

    Only tasks where every framework of the type has a mean score count (complete
    blocks). Ranks are 1 for the best mean, ties sharing the average of their
    positions. With k frameworks and N tasks the critical difference is
    z(1 - alpha / (2 (k - 1))) * sqrt(k (k + 1) / (6 N)); a framework whose mean
    rank differs from the reference's by more than that differs significantly.
    All windows are over one task's frameworks.
    """
    from statistics import NormalDist

    cells = summary.where(F.col("mean_score").isNotNull())
    k_type = cells.groupBy("type").agg(F.count_distinct("framework").alias("k"))
    per_task = cells.groupBy("type", "task").agg(F.count("*").alias("__n"))
    complete = per_task.join(k_type, "type").where(F.col("__n") == F.col("k")).select("type", "task", "k")
    blocks = cells.join(complete, ["type", "task"])
    by_value = Window.partitionBy("type", "task", "mean_score")
    order = Window.partitionBy("type", "task").orderBy(F.col("mean_score").desc())
    ranked = blocks.withColumn(
        "__rank", F.rank().over(order) + (F.count("*").over(by_value) - 1) / 2.0
    )
    means = ranked.groupBy("type", "framework", "k").agg(
        F.count("*").alias("tasks"), F.avg("__rank").alias("mean_rank")
    )
    ref = means.where(F.col("framework") == reference).select("type", F.col("mean_rank").alias("reference_rank"))
    out = means.join(ref, "type", "left")
    # Upper z quantiles for k - 1 comparisons, k up to the number of frameworks (a small dimension).
    ks = [r["k"] for r in k_type.select("k").distinct().collect()]
    z = {k: NormalDist().inv_cdf(1 - alpha / (2 * max(k - 1, 1))) for k in ks}
    z_col = F.create_map(*[x for k, v in z.items() for x in (F.lit(k), F.lit(v))]) if z else F.create_map()
    cd = F.element_at(z_col, F.col("k")) * F.sqrt(F.col("k") * (F.col("k") + 1) / (6.0 * F.col("tasks")))
    out = out.withColumn("critical_difference", cd)
    return out.select(
        "type", "framework", "tasks", "mean_rank", "critical_difference",
        F.coalesce(F.abs(F.col("mean_rank") - F.col("reference_rank")) > F.col("critical_difference"), F.lit(False)).alias(
            "differs_from_reference"
        ),
    )
