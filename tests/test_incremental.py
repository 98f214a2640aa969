"""Keyed tables, merges and replays: re-applied batches change nothing."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from foldboard import jobs
from foldboard.session import shared_dir
from foldboard.sources import tables
from foldboard.streaming import jobs as streams
from foldboard.streaming.merge import curated_table, merge_runs
from helpers import assert_same


def test_merge_is_idempotent_and_batch_independent(spark, sf001):
    runs = tables.run_results(spark, sf001)
    one = curated_table(spark, f"{shared_dir(spark)}/t/{uuid.uuid4().hex}")
    merge_runs(one, runs, 0)
    merge_runs(one, runs, 1)
    merge_runs(one, runs.where(F.col("run_seq") % 2 == 0), 2)
    split = curated_table(spark, f"{shared_dir(spark)}/t/{uuid.uuid4().hex}")
    merge_runs(split, runs.where(F.col("run_seq") <= 3000), 0)
    merge_runs(split, runs.where(F.col("run_seq") > 3000), 1)
    a, b = one.read(), split.read()
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_replayed_batch_id_gives_same_table(spark, sf001):
    runs = tables.run_results(spark, sf001)
    t = curated_table(spark, f"{shared_dir(spark)}/t/{uuid.uuid4().hex}")
    merge_runs(t, runs.where(F.col("run_seq") <= 4000), 0)
    merge_runs(t, runs.where(F.col("run_seq") > 4000), 1)
    before = t.read()
    merge_runs(t, runs.where(F.col("run_seq") > 4000), 1)
    assert before.exceptAll(t.read()).count() == 0 and t.read().exceptAll(before).count() == 0


def test_live_leaderboard_equals_batch(spark, sf001):
    live = jobs.live_leaderboard_stream(spark, sf001)
    batch = jobs.leaderboard_by_task(spark, sf001).select(*live.columns)
    assert_same(live, batch.toPandas())


def test_files_delivered_again_are_not_parsed_again(spark, tmp_path, monkeypatch):
    # Made-up uploads; the second one holds an unreadable number.
    lines = spark.createDataFrame(
        [("a.csv", 1, "task,fold,framework"), ("a.csv", 2, "t,1,fw"), ("a.csv", 3, "t,x,fw")],
        "file_path string, line_no long, line string")
    calls = []
    load = streams.load_result_uploads
    monkeypatch.setattr(streams, "load_result_uploads", lambda new: calls.append(1) or load(new))
    for _ in range(2):
        lines.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        kept = streams.watch_uploads(spark, f"{tmp_path}/landing", f"{tmp_path}/out")
    assert len(calls) == 1
    assert [(r.task, r.fold) for r in kept["accepted"].read().collect()] == [("t", 1)]
    assert [(r.line_no, r.reason) for r in kept["quarantined"].read().collect()] == [(3, "unreadable_number")]
