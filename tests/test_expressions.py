"""Hand-computed cases for scalar expressions and small operators, on rows made up for the test."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldboard.functions import expr as E
from foldboard.operators import impute, normalize, summaries
from foldboard.operators.common import dense_rank_desc
from foldboard.operators.metadata import filter_tasks_by_metadata


def one(spark, value, dtype):
    return spark.createDataFrame([(value,)], T.StructType([T.StructField("v", dtype)]))


def test_parse_task_id(spark):
    df = spark.createDataFrame([("bench.example/t/59",), ("59",), ("x59",), (None,), ("bench.example/t/",)], ["id"])
    got = [r[0] for r in df.select(E.parse_task_id(F.col("id"))).collect()]
    assert got == [59, 59, None, None, None]


def test_task_type(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (3,), (None,)], "n bigint")
    got = [r[0] for r in df.select(E.task_type(F.col("n"))).collect()]
    assert got == ["regression", "unknown", "binary", "multiclass", "unknown"]


def test_max_cardinality_branches(spark):
    schema = "q map<string,double>"
    rows = [
        ({"NumberOfSymbolicFeatures": 2.0, "NumberOfClasses": 2.0},),  # key absent, symbolic -> unknown marker
        ({"NumberOfSymbolicFeatures": 2.0, "MaxNominalAttDistinctValues": float("nan")},),  # NaN -> 0
        ({"NumberOfSymbolicFeatures": 1.0, "NumberOfClasses": 3.0, "MaxNominalAttDistinctValues": 7.0},),  # target only
        ({"NumberOfSymbolicFeatures": 3.0, "NumberOfClasses": 3.0, "MaxNominalAttDistinctValues": 7.9},),
        ({"NumberOfSymbolicFeatures": 0.0},),
    ]
    got = [r[0] for r in spark.createDataFrame(rows, schema).select(E.max_cardinality(F.col("q"))).collect()]
    assert got == [999999, 0, 0, 7, 0]


def test_class_imbalance_guards(spark):
    rows = [({"MajorityClassPercentage": 60.0, "MinorityClassPercentage": 20.0},),
            ({"MajorityClassPercentage": 60.0, "MinorityClassPercentage": 0.0},),
            ({"MajorityClassPercentage": 60.0},)]
    got = [r[0] for r in spark.createDataFrame(rows, "q map<string,double>").select(E.class_imbalance(F.col("q"))).collect()]
    assert got == [3.0, None, None]


def test_metric_type_by_value(spark):
    df = spark.createDataFrame([(0.5, None, 0.5, None), (0.5, None, None, None), (None, 0.5, None, None)],
                               "result double, auc double, acc double, r2 double")
    out = df.select(E.metric_type(F.col("result"), F.col("auc"), F.col("acc"), F.col("r2")).alias("k"), "result")
    out = out.select("k", E.score(F.col("result"), F.col("k")).alias("s")).collect()
    assert [(r.k, r.s) for r in out] == [("fit", 0.5), ("loss", -0.5), ("loss", None)]


def test_dataset_name_key(spark):
    df = spark.createDataFrame([("Numerai28.6",), ("Café Data-set",)], ["name"])
    assert [r[0] for r in df.select(E.dataset_name_key(F.col("name"))).collect()] == ["numerai28_6", "café_data-set"]


def test_task_label(spark):
    df = spark.createDataFrame([("a" * 16,), ("b" * 17,)], ["t"])
    assert [r[0] for r in df.select(E.task_label(F.col("t"))).collect()] == ["a" * 16, "b" * 15 + "…"]


def test_format_g6(spark):
    vals = [0.5, 1e-05, -0.934295123, 123456789.0, 100000.0, 0.0001, 2.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(E.format_g6(F.col("v"))).collect()]
    assert got == ["0.5", "1e-05", "-0.934295", "1.23457e+08", "100000", "0.0001", "2", None]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125, 2), (67.25, 1), (-0.000001, 5)], "v double, p int")
    got = [
        df.where(F.col("p") == p).select(E.round_half_even(F.col("v"), p)).first()[0] for p in (2, 1, 5)
    ]
    assert got[0] == 0.12 and got[1] == 67.2
    assert got[2] == 0.0 and math.copysign(1.0, got[2]) == 1.0


def test_error_class(spark):
    df = spark.createDataFrame([("Traceback\n  at x\nMemoryError: big",), ("plain message",), ("a: b: c",)], ["info"])
    assert [r[0] for r in df.select(E.error_class(F.col("info"))).collect()] == ["MemoryError", "plain message", "a"]


def test_filter_bounds_are_strict_except_cardinality_minimum(spark):
    meta = spark.createDataFrame(
        [(1, "a", "n1", 1, 5, 0), (2, "b", "n2", 5, 5, 0), (3, "c", "n3", 5, None, 0)],
        "task_id bigint, id string, name string, nrows bigint, nfeatures bigint, max_cardinality bigint",
    )
    got = sorted(r.task_id for r in filter_tasks_by_metadata(meta).collect())
    assert got == [2]


PREPARED = "task string, fold int, framework string, result double, score double, metric_type string, type string, run_seq bigint, info string"


def test_impute_by_fold_guard_and_fill(spark):
    rows = [("t", 0, "a", 0.8, 0.8, "fit", "binary", 1, None), ("t", 1, "a", None, None, "loss", "binary", None, "missing"),
            ("t", 0, "d", 0.6, 0.6, "fit", "binary", 2, None), ("t", 1, "d", 0.7, 0.7, "fit", "binary", 3, None),
            ("t", 0, "z", None, None, "loss", "binary", 4, "err"), ("t", 1, "z", None, None, "loss", "binary", None, "missing")]
    out = impute.impute_by_fold(spark.createDataFrame(rows, PREPARED), "d")
    got = {(r.framework, r.fold): (r.imp_result, r.imputed) for r in out.collect()}
    assert got[("a", 0)] == (0.8, False) and got[("a", 1)] == (0.7, True)
    assert got[("z", 0)] == (None, False) and got[("z", 1)] == (None, False)


def test_impute_constant_is_not_negated(spark):
    rows = [("t", 0, "a", 2.0, -2.0, "loss", "binary", 1, None), ("t", 1, "a", None, None, "loss", "binary", None, "missing")]
    out = impute.impute_constant(spark.createDataFrame(rows, PREPARED), 9.0).orderBy("fold").collect()
    assert [(r.imp_result, r.imp_score) for r in out] == [(2.0, -2.0), (9.0, 9.0)]


def test_normalize_cases(spark):
    rows = [("t", 0, "x", 1.25, 1.25, "fit", "binary", 1, None), ("t", 0, "zero", 0.5, 0.5, "fit", "binary", 2, None),
            ("t", 0, "one", 1.0, 1.0, "fit", "binary", 3, None),
            ("u", 0, "x", 0.25, -0.25, "loss", "binary", 4, None), ("u", 0, "one", 0.5, -0.5, "loss", "binary", 5, None),
            ("v", 0, "x", 1.0, 1.0, "fit", "binary", 6, None), ("v", 0, "zero", 0.5, 0.5, "fit", "binary", 7, None),
            ("v", 0, "one", 0.5, 0.5, "fit", "binary", 8, None)]
    df = spark.createDataFrame(rows, PREPARED)
    by_fold = {(r.task, r.framework): r.norm_score for r in normalize.normalize(df, "zero", "one").collect()}
    assert by_fold[("t", "x")] == 1.5 and by_fold[("t", "zero")] == 0.0 and by_fold[("t", "one")] == 1.0
    assert by_fold[("v", "x")] is None
    const = {(r.task, r.framework): r.norm_score for r in normalize.normalize(df, 0.0, "one").collect()}
    assert const[("u", "x")] == -0.5 and const[("u", "one")] == -1.0


def test_dense_rank_with_ties_and_nulls(spark):
    df = spark.createDataFrame([("t", "a", 0.9), ("t", "b", 0.9), ("t", "c", 0.7), ("t", "d", None)],
                               "task string, framework string, v double")
    got = {r.framework: r.rank for r in df.withColumn("rank", dense_rank_desc("v", ["task"])).collect()}
    assert got == {"a": 1, "b": 1, "c": 2, "d": None}


def test_outlier_threshold(spark):
    rows = [("binary", "t", i, "a", 1.0 if i == 9 else 0.0, 1) for i in range(10)]
    m = spark.createDataFrame(rows, "type string, task string, fold int, framework string, value double, runs bigint")
    assert summaries.outlier_folds(m, 3.0).count() == 0
    z = summaries.outlier_folds(m, 2.0).collect()
    assert len(z) == 1 and abs(z[0].z - 2.846049894) < 1e-6
