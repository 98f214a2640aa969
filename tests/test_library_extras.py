"""CSV scanning by header, metadata merging, caller sort keys and framework labels."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from foldboard.operators import comparisons, metadata, ordering, profile


def test_merge_metadata_earliest_set_wins(spark):
    first = spark.createDataFrame([("t1", 10), ("t2", 20)], "task string, nrows bigint")
    second = spark.createDataFrame([("t1", 99), ("t3", 30)], "task string, nrows bigint")
    got = {r.task: r.nrows for r in metadata.merge_metadata([first, second]).collect()}
    assert got == {"t1": 10, "t2": 20, "t3": 30}


def test_order_tasks_by_custom_key(spark):
    facts = spark.createDataFrame([("binary", "a", 5), ("binary", "b", 1), (None, "c", None)],
                                  "type string, task string, nrows bigint")
    got = {r.task: r.position for r in ordering.order_tasks_by(facts, -F.col("nrows")).collect()}
    assert got == {"a": 1, "b": 2, "c": 3}


def test_framework_labels(spark):
    fw = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "framework string, position int")
    by_pos = {r.framework: r.label for r in ordering.framework_labels(fw, ["A", "B"]).collect()}
    by_map = {r.framework: r.label for r in ordering.framework_labels(fw, {"c": "Cee"}).collect()}
    by_fn = {r.framework: r.label for r in ordering.framework_labels(fw, lambda c: F.upper(c)).collect()}
    assert by_pos == {"a": "A", "b": "B", "c": "c"}
    assert by_map == {"a": "a", "b": "b", "c": "Cee"}
    assert by_fn == {"a": "A", "b": "B", "c": "C"}


def test_version_regressions_compare_the_two_latest_versions(spark):
    rows = [
        ("a", "1.9", "t", 0.1), ("a", "1.9", "t", 0.3), ("a", "1.10", "t", 0.5), ("a", "1.2", "t", 0.9),
        ("a", "1.10", "only new", 0.5), ("a", "1.9", "no score", None), ("a", "1.10", "no score", 0.5), ("b", "2.0", "t", 0.7),
    ]
    scored = spark.createDataFrame(rows, "framework string, version string, task string, score double")
    (row,) = comparisons.version_regressions(scored).collect()
    assert (row.framework, row.task, row.latest, row.previous) == ("a", "t", "1.10", "1.9")
    assert abs(row.delta - 0.3) < 1e-12


def test_late_arrivals_are_measured_against_the_newest_earlier_run(spark):
    at = lambda day, hour=0: datetime(2024, 1, day, hour)
    rows = [(0, at(5)), (1, at(3)), (2, None), (3, at(4, 1)), (4, at(9)), (20_000, at(5))]
    got = profile.late_arrivals(spark.createDataFrame(rows, "run_seq long, utc timestamp")).collect()
    assert sorted((r.run_seq, r.lateness_seconds) for r in got) == [(1, 2 * 86400), (20_000, 4 * 86400)]
