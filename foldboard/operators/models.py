"""Learned models over benchmark history, trained and applied with Spark MLlib.

Features are assembled from columns with built-in expressions and MLlib
transformers, so training and scoring run on the executors; no rows pass
through the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldboard.functions.expr import lower_key, parse_task_id

NUMERIC_FACTS = ("nrows", "nfeatures", "nclasses", "max_cardinality", "class_imbalance")


def _log_facts(prefix: str = "") -> list[Column]:
    """Dataset facts on a log scale, with missing values as -1 and a missing flag."""
    cols = []
    for c in NUMERIC_FACTS:
        v = F.col(prefix + c).cast("double")
        cols.append(F.coalesce(F.log1p(F.greatest(v, F.lit(0.0))), F.lit(-1.0)).alias(f"f_{c}"))
    cols.append(F.col(prefix + "nrows").isNull().cast("double").alias("f_unknown"))
    return cols


def _categorical(columns: list[str]) -> list:
    stages = []
    for c in columns:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_ix", outputCol=f"{c}_oh", handleInvalid="keep"))
    return stages


def _kept(data: DataFrame) -> DataFrame:
    """``data`` stored in the checkpoint folder: fitting and scoring read it many times."""
    return data.checkpoint(eager=True)


def _training_rows(data: DataFrame) -> DataFrame | None:
    """Rows not held out, or None when there are none to learn from."""
    train = data.where(~F.col("holdout"))
    return None if train.isEmpty() else train


def _empty_like(data: DataFrame, keep: list[str], extra: dict[str, str]) -> DataFrame:
    """An empty result with the model's output columns."""
    cols = [F.col(c) for c in keep] + [F.lit(None).cast(t).alias(n) for n, t in extra.items()]
    return data.select(*cols).where(F.lit(False))


def failure_features(runs: DataFrame, meta: DataFrame) -> DataFrame:
    """Per run: label (failed), framework, budget, platform and the task's dataset facts."""
    rows = runs.select(
        "run_seq",
        "utc",
        F.col("info").isNotNull().cast("double").alias("label"),
        lower_key(F.col("framework")).alias("framework"),
        "constraint",
        "mode",
        parse_task_id(F.col("id")).alias("task_id"),
    )
    facts = meta.select("task_id", "type", *NUMERIC_FACTS)
    joined = rows.join(facts, "task_id", "left")
    return joined.select(
        "run_seq", "utc", "label", "framework", "constraint", "mode",
        F.coalesce(F.col("type"), F.lit("none")).alias("type"), *_log_facts(),
    )


def failure_risk(runs: DataFrame, meta: DataFrame, split_at: str = "2026-01-01", model: str = "logistic") -> DataFrame:
    """Train on runs finished before ``split_at``, score later runs with a failure probability.

    Only the framework, budget, platform and dataset facts are features; the
    outcome columns (info, result, metrics, durations, models) are never used.
    """
    data = failure_features(runs, meta)
    cut = F.lit(split_at).cast("timestamp_ntz")
    train = data.where(F.col("utc") < cut)
    later = data.where(F.col("utc") >= cut)
    cats = ["framework", "constraint", "mode", "type"]
    numeric = [f"f_{c}" for c in NUMERIC_FACTS] + ["f_unknown"]
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + numeric, outputCol="features")
    if model == "gbt":
        learner = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=7)
    else:
        learner = LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=0.001)
    fitted = Pipeline(stages=[*_categorical(cats), assembler, learner]).fit(train)
    scored = fitted.transform(later)
    return scored.select("run_seq", vector_to_array("probability")[1].alias("p_fail"), "label")


def best_framework_per_task(prepared: DataFrame, value: str = "score") -> DataFrame:
    """The framework with the highest mean score on each task (ties broken by a hash of the name)."""
    per_task = prepared.where(F.col(value).isNotNull()).groupBy("task", "framework").agg(F.avg(value).alias("m"))
    return per_task.groupBy("task").agg(
        F.max_by("framework", F.struct(F.col("m"), F.lit(0) - F.hash("framework"))).alias("best"),
        F.max("m").alias("best_score"),
    )


def _is_holdout(key: Column, fraction: float) -> Column:
    return (F.pmod(F.xxhash64(key), F.lit(1000)) < F.lit(int(fraction * 1000)))


def framework_recommender(best: DataFrame, facts: DataFrame, holdout: float = 0.2) -> DataFrame:
    """Learn which framework wins from a dataset's qualities; recommend one per task.

    Tasks are split by a hash of their id into training and held-out tasks;
    each row says whether the task was held out, so held-out accuracy is
    ``avg(correct)`` over held-out rows.
    """
    data = best.join(facts, "task").select(
        "task_id", "task", "best", F.coalesce("type", F.lit("none")).alias("type"), *_log_facts()
    )
    data = _kept(data.withColumn("holdout", _is_holdout(F.col("task_id"), holdout)))
    numeric = [f"f_{c}" for c in NUMERIC_FACTS] + ["f_unknown"]
    label_ix = StringIndexer(inputCol="best", outputCol="label", handleInvalid="keep")
    type_ix = StringIndexer(inputCol="type", outputCol="type_ix", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["type_ix", *numeric], outputCol="features")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=60, maxDepth=6, seed=11)
    train = _training_rows(data)
    if train is None:
        return _empty_like(data, ["task_id", "task"], {
            "recommended": "string", "confidence": "double", "best_known": "string", "holdout": "boolean",
            "correct": "boolean"})
    fitted = Pipeline(stages=[label_ix, type_ix, assembler, forest]).fit(train)
    labels = fitted.stages[0].labels
    scored = fitted.transform(data)
    names = F.array(*[F.lit(x) for x in labels])
    pick = F.col("prediction").cast("int")
    probs = vector_to_array("probability")
    return scored.select(
        "task_id",
        "task",
        F.when(pick < F.size(names), F.element_at(names, pick + 1)).alias("recommended"),
        F.array_max(probs).alias("confidence"),
        F.col("best").alias("best_known"),
        "holdout",
        (F.element_at(names, pick + 1) == F.col("best")).alias("correct"),
    )


def expected_scores(normalized: DataFrame, facts: DataFrame, z: float = 2.0, holdout: float = 0.2) -> DataFrame:
    """Predict each framework's mean normalised score on a task from dataset qualities.

    A gradient-boosted regression on (framework, task type, dataset facts) is
    fitted to the task means of the training tasks (a hash of the task id keeps
    ``holdout`` of the tasks out); every task is then scored, and a result is
    flagged surprising when its residual exceeds ``z`` training-residual
    standard deviations of its framework.
    """
    means = normalized.where(F.col("norm_score").isNotNull()).groupBy("task", "framework").agg(
        F.avg("norm_score").alias("norm_score")
    )
    data = means.join(facts, "task").select(
        "task_id", "task", "framework", "norm_score", F.coalesce("type", F.lit("none")).alias("type"), *_log_facts()
    )
    data = _kept(data.withColumn("holdout", _is_holdout(F.col("task_id"), holdout)))
    numeric = [f"f_{c}" for c in NUMERIC_FACTS] + ["f_unknown"]
    assembler = VectorAssembler(inputCols=["framework_oh", "type_oh", *numeric], outputCol="features")
    gbt = GBTRegressor(labelCol="norm_score", featuresCol="features", maxIter=40, maxDepth=4, seed=5)
    train = _training_rows(data)
    if train is None:
        return _empty_like(data, ["type", "task", "framework", "norm_score"], {
            "expected": "double", "residual": "double", "surprising": "boolean", "holdout": "boolean"})
    fitted = Pipeline(stages=[*_categorical(["framework", "type"]), assembler, gbt]).fit(train)
    scored = fitted.transform(data).withColumn("residual", F.col("norm_score") - F.col("prediction"))
    spread = scored.where(~F.col("holdout")).groupBy("framework").agg(F.stddev_samp("residual").alias("__s"))
    out = scored.join(spread, "framework", "left")
    return out.select(
        "type", "task", "framework", "norm_score",
        F.col("prediction").alias("expected"),
        "residual",
        F.coalesce(F.abs(F.col("residual")) > F.lit(z) * F.col("__s"), F.lit(False)).alias("surprising"),
        "holdout",
    )
