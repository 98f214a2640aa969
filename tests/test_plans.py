"""Plan checks and properties: pushdown, no Python in core plans, invariants over made-up runs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldboard import jobs
from foldboard.operators import grid, impute
from foldboard.plans import prepare
from foldboard.sources import tables


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_prepare_plan_pushes_filters_and_prunes_columns(spark, sf001):
    plan = physical(jobs.prepared(spark, sf001))
    assert "PushedFilters: [IsNotNull(constraint), IsNotNull(mode), EqualTo(constraint,1h8c), EqualTo(mode,aws)" in plan
    assert "params" not in plan and "models_ensemble_count" not in plan
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_core_plans_have_no_python(spark, sf001):
    for name in ("benchmark_report", "leaderboard_by_fold", "impute_then_normalize", "compare_frameworks_batch",
                 "duplicate_runs", "run_audit", "load_result_uploads"):
        plan = physical(getattr(jobs, name)(spark, sf001))
        assert "EvalPython" not in plan and "InPandas" not in plan, name


RUN_SCHEMA = "run_seq bigint, id string, task string, framework string, constraint string, mode string, fold int, info string"

runs_strategy = st.lists(
    st.tuples(
        st.sampled_from(["T1", "t1", "T2 ", "t3"]),
        st.sampled_from(["A", "a", "B", "C"]),
        st.integers(min_value=0, max_value=11),
        st.sampled_from([None, None, "Error: x"]),
    ),
    min_size=1,
    max_size=40,
)


def made_up_runs(spark, rows):
    """Runs invented for the property tests: a few tasks and frameworks in mixed case, some failures."""
    data = [(i + 1, f"bench.example/t/{i % 3}", t, f, "1h8c", "aws", fold, info) for i, (t, f, fold, info) in enumerate(rows)]
    return spark.createDataFrame(data, RUN_SCHEMA)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=runs_strategy)
def test_audit_statuses_partition_the_grid(spark, rows):
    runs = made_up_runs(spark, rows)
    audit = grid.run_audit(runs).collect()
    keys = [(r.task, r.fold, r.framework) for r in audit]
    assert len(keys) == len(set(keys))
    tasks = {t.lower() for t, _, _, _ in rows}
    frameworks = {f.lower() for _, f, _, _ in rows}
    observed = {(t.lower(), fold, f.lower()) for t, f, fold, _ in rows}
    expected = {(t, fold, f) for t in tasks for f in frameworks for fold in range(10)} | observed
    assert set(keys) == expected
    assert all((r.status == "missing") == ((r.task, r.fold, r.framework) not in observed) for r in audit)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(min_value=0, max_value=10_000))
def test_imputation_never_changes_present_values(spark, sf001, seed):
    prep = jobs.prepared(spark, sf001).where(F.pmod(F.xxhash64("task", F.lit(seed)), F.lit(4)) == 0)
    out = impute.impute_by_fold(prep, "forestbaseline")
    changed = out.where(F.col("result").isNotNull() & ~F.col("result").eqNullSafe(F.col("imp_result")))
    assert changed.count() == 0


def test_repartitioning_changes_nothing(spark, sf001):
    runs = tables.run_results(spark, sf001)
    qualities = tables.task_qualities(spark, sf001)
    defs = tables.framework_defs(spark, sf001)
    a = prepare.prepare_results(runs, qualities, defs)
    b = prepare.prepare_results(runs.repartition(13, "framework"), qualities.repartition(3), defs)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_duplicate_policies(spark):
    # Two copies of one key and one single run, made up for the test.
    runs = spark.createDataFrame(
        [(1, "bench.example/t/1", "T", "A", "1h8c", "aws", 0, 0.5, "auc", None, 0.5, None, None),
         (2, "bench.example/t/1", "t", "a", "1h8c", "aws", 0, 0.7, "auc", None, 0.7, None, None),
         (3, "bench.example/t/1", "t", "a", "1h8c", "aws", 1, 0.6, "auc", None, 0.6, None, None)],
        "run_seq bigint, id string, task string, framework string, constraint string, mode string, fold int, "
        "result double, metric string, info string, auc double, acc double, r2 double",
    )
    qualities = spark.createDataFrame([(1, {"NumberOfClasses": 2.0})], "task_id bigint, qualities map<string,double>")

    def kept(policy):
        rows = prepare.prepare_results(runs, qualities, None, duplicates=policy).where(F.col("fold") == 0).collect()
        return sorted((r.run_seq, r.info) for r in rows)

    assert kept("keep_last") == [(2, None)]
    assert kept("keep_first") == [(1, None)]
    assert kept("keep_none") == [(None, "missing")]
    assert kept("keep_all") == [(1, None), (2, None)]
    try:
        kept("fail")
    except ValueError:
        pass
    else:
        raise AssertionError("the fail policy must raise on repeated keys")
    bundle = prepare.prepare_bundle(runs, qualities, None)
    assert [tuple(r) for r in bundle.duplicates.collect()] == [("t", 0, "a", 2)]
    assert bundle.missing.count() == 8 and bundle.done.count() == 2
