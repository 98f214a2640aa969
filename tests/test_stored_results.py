"""New runs beside stored results, against plain pandas over the same prepared rows."""

from __future__ import annotations

import math
from statistics import fmean, median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldboard import jobs
from foldboard.operators import impute, metadata, normalize
from foldboard.plans import prepare
from foldboard.sources import tables

DONOR, ZERO, ONE = jobs.DONOR, jobs.ZERO_ANCHOR, jobs.ONE_ANCHOR
PREPARED = "task string, fold int, framework string, result double, score double, metric_type string"


@pytest.fixture(scope="module", params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def suite(spark, base):
    return [r.asDict() for r in jobs._suite_prepared(spark, base).collect()]


def _norm(value, zero, one, kind):
    if value is None or zero is None or one is None or zero == one:
        return None
    scaled = (value - zero) / (one - zero)
    return -scaled if kind == "loss" and one < 0 <= zero else scaled


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _compare(got: dict, expected: dict) -> None:
    assert set(got) == set(expected)
    bad = [(k, got[k], expected[k]) for k in got if not all(_same(*x) for x in zip(got[k], expected[k], strict=True))]
    assert not bad, bad[:3]


def test_uploads_are_measured_by_stored_results(spark, base, suite):
    new: dict = {}
    runs = prepare.select_runs(jobs._uploaded_runs(spark, base), tables.framework_defs(spark, base)).collect()
    for r in sorted(runs, key=lambda r: r.run_seq):
        fit = r.result is not None and r.result in (r.auc, r.acc, r.r2)
        new[r.task, r.fold, r.framework] = (r.result if fit or r.result is None else -r.result, "fit" if fit else "loss")
    for task, framework in {(t, f) for t, _, f in new}:
        for fold in range(10):
            new.setdefault((task, fold, framework), (None, "loss"))
    stored = {(r["task"], r["fold"], r["framework"]): r["score"] for r in suite}
    scored = {(t, f) for (t, _, f), (score, _) in new.items() if score is not None}
    expected = {}
    for (task, fold, framework), (score, kind) in new.items():
        known = stored.get((task, fold, DONOR)) if (task, framework) in scored else None
        value = known if score is None else score
        norm = _norm(value, stored.get((task, fold, ZERO)), stored.get((task, fold, ONE)), kind)
        expected[task, fold, framework] = (score, value, score is None and value is not None, norm)
    got = {tuple(r[:1]) + (r[1], r[2]): tuple(r[3:]) for r in jobs.compare_uploads_to_baselines(spark, base).collect()}
    _compare(got, expected)


def test_uploaded_donors_and_baselines_never_serve_as_such(spark):
    new = [("t", 0, f, s, s, "fit") for f, s in (("x", None), (DONOR, 9.0), (ZERO, 8.0), (ONE, 7.0))] + [("t", 1, "x", 0.5, 0.5, "fit")]
    stored = [("t", 0, f, s, s, "fit") for f, s in ((DONOR, 0.6), (ZERO, 0.2), (ONE, 1.0))]
    new, stored = spark.createDataFrame(new, PREPARED), spark.createDataFrame(stored, PREPARED)
    filled = impute.impute_by_fold(new, DONOR, donors=stored)
    got = {(r.framework, r.fold): (r.imp_score, r.norm_score) for r in normalize.normalize(filled, ZERO, ONE, "imp_score", reference=stored).collect()}
    assert got["x", 0] == (0.6, pytest.approx(0.5)) and got[DONOR, 0] == (9.0, pytest.approx(11.0)) and got["x", 1] == (0.5, None)
    mean = impute.impute_by_aggregate(new, DONOR, donors=stored).where("framework = 'x' AND fold = 0").first()
    assert mean.imp_score == 0.6


def test_both_anchors_may_be_numbers(spark):
    rows = spark.createDataFrame([("t", 0, "x", 3.0, 3.0, "fit"), ("t", 1, "x", None, None, "loss")], PREPARED)
    assert [r.norm_score for r in normalize.normalize(rows, 1.0, 5.0).orderBy("fold").collect()] == [0.5, None]
    anchored = spark.createDataFrame([("t", 0, ZERO, 1.0, 1.0, "fit")], PREPARED)
    assert normalize.normalize(rows, ZERO, 5, reference=anchored).orderBy("fold").first().norm_score == 0.5


def _pairwise_median(values: list[float]) -> float | None:
    return median((a + b) / 2 for i, a in enumerate(values) for b in values[i:]) if values else None


def test_own_aggregate_fills_and_scales(spark, base, suite):
    of = lambda rows, column: [r[column] for r in rows if r[column] is not None]
    by_task: dict = {}
    for r in suite:
        by_task.setdefault(r["task"], {}).setdefault(r["framework"], []).append(r)
    expected = {}
    for task, frameworks in by_task.items():
        donor = _pairwise_median(of(frameworks.get(DONOR, []), "score"))
        for rows in frameworks.values():
            for r in rows:
                r["imp"] = r["score"] if r["score"] is not None or not of(rows, "score") else donor
        zero, one = (_pairwise_median(of(frameworks.get(f, []), "imp")) for f in (ZERO, ONE))
        for rows in frameworks.values():
            for r in rows:
                norm = _norm(r["imp"], zero, one, r["metric_type"])
                expected[task, r["fold"], r["framework"]] = (r["score"], r["imp"], r["score"] is None and r["imp"] is not None, zero, one, norm)
    _compare({tuple(r[:3]): tuple(r[3:]) for r in jobs.custom_aggregation(spark, base).collect()}, expected)


def test_own_aggregate_gets_known_values_only(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 4.0), ("b", None)], "k string, v double")
    spread = impute.own_aggregate(lambda v: v.max() - v.min() + len(v))
    assert dict(rows.groupBy("k").agg(spread(F.col("v"))).collect()) == {"a": 5.0, "b": None}
    assert impute.hodges_lehmann(np.array([1.0, 2.0, 9.0])) == 3.5


def test_merged_catalog(spark, base):
    facts = {r.task_id: r for r in jobs.task_metadata(spark, base).collect()}
    known = {r.task_id for r in tables.task_qualities(spark, base).collect()}
    expected: dict = {}
    sets = {"suite": jobs._suite_runs(spark, base), "runs": tables.run_results(spark, base), "uploads": jobs._uploaded_runs(spark, base)}
    for name, runs in sets.items():
        own = {}
        for r in sorted(runs.select("task", "id", "run_seq").collect(), key=lambda r: r.run_seq):
            number = (r.id or "").removeprefix("bench.example/t/")
            if r.task is not None and number.isdecimal() and int(number) in known:
                own[r.task.lower()] = (name, int(number))
        expected = own | expected
    got = {r.task: r for r in jobs.merge_metadata(spark, base).collect()}
    assert {task: (r.source, r.task_id) for task, r in got.items()} == expected
    assert all(r.id.endswith(f"/t/{r.task_id}") for r in got.values())
    same = [(r, facts[r.task_id]) for r in got.values() if r.task_id in facts]
    assert same and all(r[c] == f[c] for r, f in same for c in ("dataset", "name", "type", "nrows", "nclasses", "max_cardinality"))


def test_last_arrival_decides_inside_one_set(spark):
    runs = [(1, "A", "1"), (3, "a", "2"), (5, "a", "77"), (7, "a", None), (4, None, "1"), (2, "b", "x")]
    qualities = spark.createDataFrame([(1,), (2,)], "task_id long")
    ids = metadata.known_task_ids(spark.createDataFrame(runs, "run_seq long, task string, id string"), qualities)
    assert [tuple(r) for r in ids.collect()] == [("a", 2)]


def test_comparison_charts(spark, base):
    got = jobs.compare_frameworks_charts(spark, base).toPandas()
    report = jobs.compare_frameworks(spark, base).toPandas().set_index(["task", "framework"])
    assert not got.duplicated(["task", "fold", "framework"]).any() and got.score.notna().all()
    for (task, framework), g in got.groupby(["task", "framework"]):
        assert (g.n == len(g)).all() and np.allclose(g["mean"], fmean(g.score))
        assert np.isclose(report.mean_score[task, framework], g["mean"].iloc[0], atol=1e-5)
        assert (g.lower <= g["mean"] + 1e-5).all() and (g.upper >= g["mean"] - 1e-5).all()
    ref = got[got.framework == jobs.REFERENCE].groupby("task").score.mean()
    order = sorted(got.task.unique(), key=lambda t: (t not in ref.index, ref.get(t, 0.0), t))
    assert {t: i + 1 for i, t in enumerate(order)} == dict(zip(got.task, got.task_position))
    assert {f: i + 1 for i, f in enumerate(sorted(got.framework.unique()))} == dict(zip(got.framework, got.framework_position))


def test_charts_of_both_sets(spark, base, suite):
    defs = tables.framework_defs(spark, base).toPandas()
    baselines = set(defs.framework[defs.is_baseline].str.lower())
    new = [r.asDict() for r in jobs.prepared(spark, base).collect()]
    types = {r["task"]: r["type"] for rows in (new, suite) for r in rows}
    rows = [(types[r["task"]], r["task"], r["framework"], name, r["score"]) for name, part in (("stored", suite), ("new", new))
            for r in part if r["score"] is not None and (r["framework"] in baselines) == (name == "stored")]
    table = pd.DataFrame(rows, columns=["type", "task", "framework", "source", "score"]).fillna({"type": "?"})
    means = table.groupby(["type", "task", "framework", "source"]).score.mean()
    got = jobs.combined_chart_tables(spark, base).toPandas().fillna({"type": "?"})
    mine = got.set_index(["type", "task", "framework", "source"])["mean"]
    assert set(mine.index) == set(means.index) and np.allclose(mine.reindex(means.index), means)
    assert np.allclose(got.vmin, np.quantile(means, 0.02)) and np.allclose(got.vmax, np.quantile(means, 0.98))
    facts = {r.task: (r.nrows, r.nfeatures) for r in jobs.merge_metadata(spark, base).collect()}
    positions = got.groupby(["type", "task"]).task_position.agg(["min", "max"]).sort_values("min")
    assert (positions["min"] == positions["max"]).all() and positions["min"].tolist() == list(range(1, len(positions) + 1))
    sizes = [math.prod(facts[task]) for kind, task in positions.index if kind != "?" and None not in facts.get(task, (None,))]
    assert sizes == sorted(sizes)


def test_tables_beside_prepared_results(spark, sf001):
    results = jobs.prepare_results(spark, sf001)
    folder = results.inputFiles()[0].rsplit("/", 2)[0]
    selected = prepare.select_runs(tables.run_results(spark, sf001), tables.framework_defs(spark, sf001))
    repeated = spark.read.parquet(f"{folder}/duplicate_keys")
    assert sorted(repeated.collect()) == sorted(prepare.duplicate_keys(selected).collect()) and repeated.count()
    choices = {tuple(r) for r in spark.read.parquet(f"{folder}/choices").collect()}
    assert choices == {(c, str(r[c])) for r in results.select("task", "fold", "framework").collect() for c in ("task", "fold", "framework")}
