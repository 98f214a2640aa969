"""Rows, requests and fields that must not be mistaken for each other."""

from __future__ import annotations

from pyspark.sql import functions as F

from foldboard.operators import models
from foldboard.sources import tables


def test_nothing_is_learned_from_held_out_rows(spark):
    rows = spark.createDataFrame([(1, True), (2, True)], "x int, holdout boolean")
    assert models._training_rows(rows) is None
    assert models._training_rows(rows.withColumn("holdout", F.col("x") == 1)).count() == 1


def test_models_read_their_input_once(spark, tmp_path):
    rows = [(f"t{i}", i, fw, i / 40 + k) for i in range(40) for k, fw in enumerate(["a", "b"])]
    means = spark.createDataFrame(rows, "task string, task_id long, framework string, norm_score double")
    means.write.parquet(f"{tmp_path}/means")
    stored = spark.read.parquet(f"{tmp_path}/means")
    facts = stored.select("task", "task_id").distinct().withColumns({"type": F.lit("binary"), **{
        c: F.col("task_id").cast("double") for c in models.NUMERIC_FACTS}})
    scored = models.expected_scores(stored.drop("task_id"), facts)
    assert scored.inputFiles() == [] and scored.count() == 80
