"""Bootstrap intervals, exact and approximate quantiles, ratings and models against brute force."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from foldboard import jobs
from foldboard.operators import comparisons


def bootstrap_bounds(values, resamples=1000, seed=0, level=0.95):
    n = len(values)
    means = []
    for b in range(resamples):
        idx = [int(hashlib.md5(f"{seed}:{b}:{j}".encode()).hexdigest()[:8], 16) % n for j in range(n)]
        means.append(np.mean([values[i] for i in idx]))
    lo, hi = np.quantile(means, [(1 - level) / 2, 1 - (1 - level) / 2])
    return np.rint(lo * 1e5) / 1e5, np.rint(hi * 1e5) / 1e5


def test_point_ci_matches_brute_force(spark, sf001):
    prep = jobs.prepared(spark, sf001).where(F.col("score").isNotNull()).toPandas()
    got = {(r.type, r.task, r.framework): r for r in jobs.point_ci_data(spark, sf001).collect()}
    groups = list(prep.groupby(["type", "task", "framework"], dropna=False))[:40]
    for (typ, task, fw), g in groups:
        vals = g.sort_values("fold")["score"].tolist()
        lo, hi = bootstrap_bounds(vals)
        row = got[(None if pd.isna(typ) else typ, task, fw)]
        assert row.n == len(vals) and abs(row.mean - np.mean(vals)) < 1e-9
        assert abs(row.lower - lo) < 1.5e-5 and abs(row.upper - hi) < 1.5e-5


def test_approx_quantiles_within_rank_error(spark, sf001):
    prep = jobs.prepared(spark, sf001).where(F.col("score").isNotNull()).toPandas()
    for r in jobs.approx_score_quantiles(spark, sf001).collect():
        vals = np.sort(prep[(prep.framework == r.framework) & ((prep.type == r.type) if r.type else prep.type.isna())].score)
        assert len(vals) == r.n
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            exact = int(np.ceil(q * len(vals)))
            ranks = np.nonzero(vals == v)[0] + 1
            assert len(ranks) and min(abs(ranks - exact)) <= 0.01 * len(vals) + 1


def test_approx_distinct_tasks(spark, sf001):
    runs = pd.read_parquet(f"{sf001}/run_results.parquet")
    exact = runs.assign(f=runs.framework.str.lower(), t=runs.task.str.lower()).groupby("f").t.nunique()
    for r in jobs.approx_distinct_tasks(spark, sf001).collect():
        e = exact[r.framework]
        assert (r.tasks_estimate == e) if e < 100 else abs(r.tasks_estimate - e) <= 0.05 * e


def test_bradley_terry_is_a_stationary_point(spark, sf001):
    wins = jobs.framework_win_matrix(spark, sf001).toPandas()
    ratings = {r.framework: r.rating for r in jobs.framework_strength_ratings(spark, sf001).collect()}
    rated = {k: v for k, v in ratings.items() if v is not None}
    assert abs(sum(rated.values())) < 1e-6
    for f in rated:
        grad = 0.0
        for row in wins[(wins.framework == f) & wins.opponent.isin(list(rated))].itertuples():
            games = row.wins + row.losses + row.ties
            p = 1.0 / (1.0 + np.exp(rated[row.opponent] - rated[f]))
            grad += row.wins + 0.5 * row.ties - games * p
        assert abs(grad) < 1e-4


def test_strongly_connected_component():
    names = ["a", "b", "c", "d"]
    beat = np.array([[0, 1, 0, 0], [1, 0, 1, 0], [0, 1, 0, 1], [0, 0, 0, 0]], dtype=bool)
    assert comparisons._largest_component(names, beat) == {0, 1, 2}


def test_failure_risk_quality(spark, sf001):
    scored = jobs.failure_risk_model(spark, sf001).toPandas()
    runs = pd.read_parquet(f"{sf001}/run_results.parquet")
    labels = runs.set_index("run_seq")["info"].notna()
    y = labels.loc[scored.run_seq].to_numpy()
    p = scored.p_fail.to_numpy()
    order = np.argsort(p)
    ranks = np.empty(len(p))
    ranks[order] = np.arange(1, len(p) + 1)
    pos = y.sum()
    auc = (ranks[y].sum() - pos * (pos + 1) / 2) / (pos * (len(y) - pos))
    assert auc >= 0.70 and abs(p.mean() - y.mean()) <= 0.05
    assert len(scored) == (runs.utc >= "2026-01-01").sum()


def test_expected_scores_hold_out(spark, sf001):
    rows = jobs.expected_score_model(spark, sf001).toPandas()
    held = rows[rows.holdout]
    assert len(held) > 0 and rows.expected.notna().all()
    corr = np.corrcoef(held.norm_score, held.expected)[0, 1]
    assert corr > 0.5


def test_recommender_covers_tasks_and_reports_holdout(spark, sf001):
    rows = jobs.framework_recommender(spark, sf001).toPandas()
    assert rows.task.is_unique and rows.holdout.any() and (~rows.holdout).any()
    assert rows.recommended.notna().all() and ((rows.confidence > 0) & (rows.confidence <= 1)).all()
    train = rows[~rows.holdout]
    assert train.correct.mean() > (train.best_known.value_counts().iloc[0] / len(train))


def test_rank_significance_matches_brute_force(spark, sf001):
    from statistics import NormalDist

    summary = jobs.score_summary(spark, sf001).toPandas().dropna(subset=["mean_score"])
    got = {(r.type, r.framework): r for r in jobs.rank_significance(spark, sf001).collect()}
    for typ, cells in summary.groupby("type"):
        k = cells.framework.nunique()
        full = cells.groupby("task").filter(lambda g: len(g) == k)
        if full.empty:
            continue
        ranks = full.assign(r=full.groupby("task").mean_score.rank(ascending=False, method="average"))
        n = full.task.nunique()
        cd = NormalDist().inv_cdf(1 - 0.05 / (2 * (k - 1))) * np.sqrt(k * (k + 1) / (6 * n))
        for fw, m in ranks.groupby("framework").r.mean().items():
            row = got[(typ, fw)]
            assert row.tasks == n and abs(row.mean_rank - m) < 1e-9 and abs(row.critical_difference - cd) < 1e-9
