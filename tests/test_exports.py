"""CSV exports round-trip and carry the specified cell formats."""

from __future__ import annotations

from pyspark.sql import functions as F

from foldboard import jobs
from foldboard.operators import grid, metadata
from foldboard.sources import sinks, tables


def test_write_runs_by_framework_round_trip(spark, sf001, tmp_path):
    runs = tables.run_results(spark, sf001)
    selected = runs.where((F.col("constraint") == "1h8c") & (F.col("mode") == "aws"))
    out = str(tmp_path / "runs")
    sinks.write_runs_by_framework(selected, out)
    back = sinks.read_runs_csv(spark, out, runs.schema).select(*runs.columns)
    assert back.count() == selected.count()
    assert back.exceptAll(selected).count() == 0 and selected.exceptAll(back).count() == 0


def test_write_runs_by_framework_summary(spark, sf001):
    got = {r.framework: r for r in jobs.write_runs_by_framework(spark, sf001).collect()}
    runs = tables.run_results(spark, sf001)
    meta = metadata.build_task_metadata(runs, tables.task_qualities(spark, sf001))
    ids = metadata.filter_tasks_by_metadata(meta).select("task_id")
    sel = runs.where((F.col("constraint") == "1h8c") & (F.col("mode") == "aws")).join(
        ids, F.expr("try_cast(CASE WHEN startswith(id, 'bench.example') THEN split_part(id, '/', 3) ELSE id END AS BIGINT)")
        == ids["task_id"], "left_semi")
    want = {r.framework: r for r in sinks.staged_summary(sel).collect()}
    assert got == want


def test_export_cells(spark, sf001):
    cells = jobs.export_report_tables(spark, sf001)
    rows = cells.where(F.col("sheet") == "summary").collect()
    assert all("e" not in r.cell or "e-" in r.cell or "e+" in r.cell for r in rows)
    board = cells.where(F.col("sheet") == "leaderboard").where(F.col("cell") != "").collect()
    assert all(r.cell.isdigit() for r in board)
    assert cells.where(F.col("type").isNull()).count() == 0


def test_each_stored_report_is_one_file(spark, sf001):
    from pathlib import Path

    answers = jobs.compare_frameworks_batch(spark, sf001)
    files = [Path(f).parent.name for f in answers.inputFiles()]
    assert files and len(files) == len(set(files))


def test_staging_bounds_the_runs_of_a_task(spark, sf001, monkeypatch):
    folders = []
    write = jobs.sinks.write_runs_by_framework
    monkeypatch.setattr(jobs.sinks, "write_runs_by_framework", lambda runs, out: folders.append(runs) or write(runs, out))
    monkeypatch.setattr(jobs, "STAGED_ROWS", 100)
    total = sum(r["rows"] for r in jobs.write_runs_by_framework(spark, sf001).collect())
    assert folders[0].rdd.getNumPartitions() >= total // 100


def test_exported_cells_are_worked_out_once(spark, sf001):
    files = jobs.export_report_tables(spark, sf001).inputFiles()
    assert files and all("/cells/" in f for f in files)


def test_absent_folds_of_made_up_runs(spark):
    rows = [("1h", "aws", "t", 0, "a"), ("1h", "aws", "t", 2, "a"), ("1h", "aws", "t", 7, "b"), ("1h", "aws", None, 1, "a")]
    keys = spark.createDataFrame(rows, "constraint string, mode string, task string, fold int, framework string")
    want = {"global": grid.global_grid, "per_framework": grid.per_framework_grid}
    for name, full in want.items():
        plain = full(keys, 3).select("task", "fold", "framework").join(keys.drop("constraint", "mode"), ["task", "fold", "framework"], "left_anti")
        got = grid.absent_folds(keys, 3, name)
        assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0
