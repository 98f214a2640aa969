"""Suite comparisons against plain pandas over the same prepared results."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest

from foldboard import jobs
from foldboard.operators import suite

ZERO, ONE = jobs.ZERO_ANCHOR, jobs.ONE_ANCHOR


@pytest.fixture(scope="module", params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def prepared(spark, base):
    return jobs._suite_prepared(spark, base).toPandas()


@pytest.fixture(scope="module")
def table(prepared):
    return prepared.pivot_table(index="task", columns="framework", values="score", aggfunc="mean", dropna=False)


@pytest.fixture(scope="module")
def scaled(table):
    usable = table[table[ZERO].notna() & table[ONE].notna() & (table[ZERO] != table[ONE])]
    return usable.sub(usable[ZERO], axis=0).div((usable[ONE] - usable[ZERO]).abs(), axis=0)


def test_range_of_normal_values():
    assert suite.studentized_range(10) / np.sqrt(2) == pytest.approx(3.163684, abs=2e-6)
    assert suite.studentized_range(2) / np.sqrt(2) == pytest.approx(1.959964, abs=2e-6)


def test_critical_difference(spark, base, table):
    full = table.dropna()
    got = jobs.critical_difference(spark, base).toPandas().set_index("framework")
    if full.empty:
        assert got.empty
        return
    ranks = full.rank(axis=1, ascending=False).mean()
    assert got.mean_rank.to_dict() == pytest.approx(ranks.to_dict())
    assert (got.tasks == len(full)).all()
    for name, row in got.iterrows():
        near = [o for o in ranks.index if o != name and abs(ranks[o] - ranks[name]) < row.critical_difference]
        assert list(row.peers) == sorted(near)


def test_pairwise_tests(spark, base, scaled):
    want = {}
    for a, b in itertools.combinations(sorted(scaled.columns), 2):
        d = (scaled[a] - scaled[b]).dropna().round(9)
        if len(d):
            moved = d[d != 0]
            want[a, b] = len(d), float(moved.abs().rank()[moved > 0].sum())
    got = jobs.framework_pairwise_tests(spark, base).toPandas()
    assert {(r.framework, r.opponent): (r.tasks, r.w_plus) for r in got.itertuples()} == want
    p = got.sort_values("p_value").p_value.to_numpy()
    holm = np.minimum(1, np.maximum.accumulate(p * np.arange(len(p), 0, -1)))
    assert np.sort(got.p_holm) == pytest.approx(holm)


def test_headroom(spark, base, prepared, table):
    defs = pd.read_parquet(f"{base}/framework_defs.parquet")
    rivals = table.drop(columns=set(defs[defs.is_baseline.fillna(False)].framework.str.lower()) & set(table.columns))
    metric = prepared.dropna(subset="run_seq").sort_values("run_seq").groupby("task").metric.last()
    got = jobs.task_headroom(spark, base).toPandas().set_index("task")
    one = metric.isin(["auc", "acc", "r2"]).astype(float).reindex(table.index)
    assert set(got.index) == set(table.index[table[ZERO].notna() & (table[ZERO] != one)])
    for task, row in got.iterrows():
        v = ((rivals.loc[task] - table[ZERO][task]) / (one[task] - table[ZERO][task])).dropna()
        assert row.metric == metric[task] and row.frameworks == len(v)
        if len(v):
            assert (row.headroom, row.spread) == pytest.approx((1 - v.max(), v.max() - v.min()))
            assert v.idxmax() in row.best


def test_portfolio(spark, base, scaled):
    filled, chosen, value, want = scaled.fillna(0), [], None, []
    while len(filled):
        options = {f: filled[[*chosen, f]].max(axis=1).mean() for f in filled.columns if f not in chosen}
        if not options or (value is not None and max(options.values()) <= value + 1e-9):
            break
        chosen.append(min(f for f in options if options[f] >= max(options.values()) - 1e-9))
        value = options[chosen[-1]]
        want.append(value)
    got = jobs.framework_portfolio(spark, base).orderBy("position").toPandas()
    assert list(got.framework) == chosen and list(got.value) == pytest.approx(want)


def test_profile_subtotals_and_budgets(spark, base, table):
    slices = jobs.strengths_by_dataset_profile(spark, base).toPandas()
    everything = slices[(slices.type == "all") & (slices["size"] == 0)].set_index("framework")
    usable = table[table[ZERO].notna() & table[ONE].notna() & (table[ZERO] != table[ONE])]
    wins = usable.eq(usable.max(axis=1), axis=0).sum()
    for name, row in everything.iterrows():
        assert row.tasks == usable[name].count() and row.wins == wins[name]
    curve = jobs.time_budget_curve(spark, base).toPandas()
    assert not curve.duplicated(["framework", "constraint"]).any()
    at_base = curve[(curve.constraint == "1h8c") & curve.mean_norm_score.notna()]
    assert (at_base.gain == 0).all() and (at_base.minutes == 60).all()
