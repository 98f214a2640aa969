"""Streaming jobs: ingestion, live leaderboard, fold progress, failure alerts, upload watching.

Each ``*_stream`` function builds the streaming plan and a ``foreachBatch``
sink writing into tables below ``out_dir``; ``run_*`` helpers replay stored
tables through them with restarts between arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldboard.functions.expr import lower_key, metric_type, nan_to_null, parse_task_id, quality_long, score, task_type
from foldboard.operators.common import dense_rank_desc
from foldboard.operators.positions import prefix_max_before
from foldboard.plans.prepare import select_runs
from foldboard.schema import FIT_METRICS, FULL_KEY, RUN_KEY
from foldboard.sources.uploads import load_result_uploads, split_parsed
from foldboard.streaming.keyed_table import KeyedTable


def _start(stream: DataFrame, sink, checkpoint: str, mode: str = "update"):
    """Run every available input once (``availableNow``) and wait; a later call resumes from the checkpoint."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


# --- current results per full run key -------------------------------------------------------

CURRENT_COLUMNS = T.StructType(
    [
        T.StructField("task", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("framework", T.StringType()),
        T.StructField("constraint", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("run_seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("result", T.DoubleType()),
        T.StructField("metric", T.StringType()),
        T.StructField("info", T.StringType()),
        T.StructField("utc", T.TimestampNTZType()),
        T.StructField("runs_seen", T.LongType()),
    ]
)


def current_results_stream(runs: DataFrame) -> DataFrame:
    """Latest run and number of runs seen per full run key, as a streaming aggregation."""
    rows = runs.where(F.col("task").isNotNull() & F.col("framework").isNotNull() & F.col("fold").isNotNull())
    rows = rows.select(
        lower_key(F.col("task")).alias("task"), "fold", lower_key(F.col("framework")).alias("framework"),
        "constraint", "mode", "run_seq", "id", nan_to_null(F.col("result")).alias("result"), "metric", "info", "utc",
    )
    agg = rows.groupBy(*FULL_KEY).agg(
        F.max_by(F.struct("run_seq", "id", "result", "metric", "info", "utc"), "run_seq").alias("__l"),
        F.count("*").alias("runs_seen"),
    )
    return agg.select(*FULL_KEY, "__l.*", "runs_seen")


def ingest_results(spark: SparkSession, source: str, out_dir: str) -> KeyedTable:
    """Upsert the latest run per full key from the files under ``source`` into a keyed table."""
    table = KeyedTable(spark, f"{out_dir}/current", CURRENT_COLUMNS, FULL_KEY, bucket_by=["task"])
    stream = spark.readStream.schema(_run_schema(spark, source)).parquet(source)
    _start(current_results_stream(stream), lambda df, bid: table.merge(df, bid), f"{out_dir}/_checkpoint/current")
    return table


def _run_schema(spark: SparkSession, source: str) -> T.StructType:
    return spark.read.parquet(source).schema


# --- live task leaderboard ------------------------------------------------------------------

LATEST_RUNS = T.StructType(
    [
        T.StructField("constraint", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("framework", T.StringType()),
        T.StructField("run_seq", T.LongType()),
        T.StructField("result", T.DoubleType()),
        T.StructField("auc", T.DoubleType()),
        T.StructField("acc", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("id_seq", T.LongType()),
        T.StructField("task_id", T.LongType()),
    ]
)

BOARD = T.StructType(
    [
        T.StructField("constraint", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("framework", T.StringType()),
        T.StructField("mean_score", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
    ]
)


def latest_runs_stream(runs: DataFrame, defs: DataFrame, constraint: str, mode: str) -> DataFrame:
    """Latest run per run key of one budget and platform, plus its latest run with a parsable task id."""
    sel = select_runs(runs, defs, constraint, mode).withColumn("task_id", parse_task_id(F.col("id")))
    agg = sel.groupBy("constraint", "mode", *RUN_KEY).agg(
        F.max_by(F.struct("run_seq", "result", *FIT_METRICS), "run_seq").alias("__l"),
        F.max_by(
            F.struct(F.col("run_seq").alias("id_seq"), "task_id"), F.when(F.col("task_id").isNotNull(), F.col("run_seq"))
        ).alias("__i"),
    )
    return agg.select("constraint", "mode", *RUN_KEY, "__l.*", "__i.*")


def task_board(latest: DataFrame, qualities: DataFrame) -> DataFrame:
    """Mean score and dense rank per (task, framework) from the latest run of each key."""
    kind = metric_type(F.col("result"), F.col("auc"), F.col("acc"), F.col("r2"))
    scored = latest.withColumn("score", score(F.col("result"), kind))
    ids = latest.where(F.col("task_id").isNotNull()).groupBy("task").agg(F.max_by("task_id", "id_seq").alias("task_id"))
    types = qualities.select("task_id", task_type(quality_long(F.col("qualities"), "NumberOfClasses")).alias("type"))
    typed = ids.join(types, "task_id").select("task", "type")
    means = scored.groupBy("constraint", "mode", "task", "framework").agg(F.avg("score").alias("mean_score"))
    board = means.join(typed, "task", "left")
    return board.withColumn("rank", dense_rank_desc("mean_score", ["constraint", "mode", "task"]))


def live_leaderboard(
    spark: SparkSession, source: str, defs: DataFrame, qualities: DataFrame, out_dir: str,
    constraint: str = "1h8c", mode: str = "aws",
) -> tuple[KeyedTable, KeyedTable]:
    """Keep latest runs and the task leaderboard current; each batch re-ranks only the tasks it touched."""
    runs_table = KeyedTable(spark, f"{out_dir}/latest", LATEST_RUNS, ["constraint", "mode", *RUN_KEY], bucket_by=["task"])
    board_table = KeyedTable(spark, f"{out_dir}/board", BOARD, ["constraint", "mode", "task", "framework"], bucket_by=["task"])

    def sink(changes: DataFrame, batch_id: int) -> None:
        buckets = runs_table.merge(changes, batch_id)
        if not buckets:
            return
        touched = changes.select("task").distinct()
        rows = runs_table.read_buckets(buckets).join(touched, "task", "left_semi")
        fresh = task_board(rows, qualities)

        def replace_tasks(old: DataFrame, new: DataFrame) -> DataFrame:
            return old.join(new.select("task").distinct(), "task", "left_anti").unionByName(new)

        board_table.merge(fresh, batch_id, combine=replace_tasks)

    stream = spark.readStream.schema(_run_schema(spark, source)).parquet(source)
    _start(latest_runs_stream(stream, defs, constraint, mode), sink, f"{out_dir}/_checkpoint/latest")
    return runs_table, board_table


def leaderboard_view(runs_table: KeyedTable, board_table: KeyedTable) -> DataFrame:
    """The current leaderboard with a NULL row for every framework that has not run a task."""
    board = board_table.read()
    frameworks = runs_table.read().select("constraint", "mode", "framework").distinct()
    tasks = board.select("constraint", "mode", "type", "task").distinct()
    grid = tasks.join(frameworks, ["constraint", "mode"])
    absent = grid.join(board.select("constraint", "mode", "task", "framework"), ["constraint", "mode", "task", "framework"], "left_anti")
    filler = absent.select("type", "task", "framework", F.lit(None).cast("double").alias("mean_score"), F.lit(None).cast("int").alias("rank"))
    return board.select("type", "task", "framework", "mean_score", "rank").unionByName(filler)


# --- fold progress --------------------------------------------------------------------------

PROGRESS = T.StructType(
    [
        T.StructField("task", T.StringType()),
        T.StructField("framework", T.StringType()),
        T.StructField("constraint", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("folds_done", T.LongType()),
        T.StructField("folds_failed", T.LongType()),
        T.StructField("last_utc", T.TimestampNTZType()),
    ]
)


def fold_progress_stream(runs: DataFrame) -> DataFrame:
    """Distinct folds finished and failed, and the latest finishing time, per task, framework, budget, platform."""
    rows = runs.select(
        lower_key(F.col("task")).alias("task"), lower_key(F.col("framework")).alias("framework"),
        "constraint", "mode", "fold", nan_to_null(F.col("result")).alias("result"), "info", "utc",
    )
    agg = rows.groupBy("task", "framework", "constraint", "mode").agg(
        F.collect_set(F.when(F.col("result").isNotNull(), F.col("fold"))).alias("__done"),
        F.collect_set(F.when(F.col("info").isNotNull(), F.col("fold"))).alias("__failed"),
        F.max("utc").alias("last_utc"),
    )
    return agg.select(
        "task", "framework", "constraint", "mode",
        F.size("__done").cast("bigint").alias("folds_done"),
        F.size("__failed").cast("bigint").alias("folds_failed"),
        "last_utc",
    )


def fold_progress(spark: SparkSession, source: str, out_dir: str) -> KeyedTable:
    table = KeyedTable(spark, f"{out_dir}/progress", PROGRESS, ["task", "framework", "constraint", "mode"], bucket_by=["task"])
    stream = spark.readStream.schema(_run_schema(spark, source)).parquet(source)
    _start(fold_progress_stream(stream), lambda df, bid: table.merge(df, bid), f"{out_dir}/_checkpoint/progress")
    return table


# --- failure alerts -------------------------------------------------------------------------

ALERTS = T.StructType(
    [
        T.StructField("framework", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("runs", T.LongType()),
        T.StructField("failures", T.LongType()),
    ]
)
HIGH_WATER = T.StructType([T.StructField("scope", T.StringType()), T.StructField("max_utc", T.TimestampNTZType())])


def failure_alerts(spark: SparkSession, source: str, out_dir: str, late_hours: int = 24) -> KeyedTable:
    """Failures per framework and hour of finishing time, dropping runs more than ``late_hours`` late.

    A run is late when it finished more than ``late_hours`` before the newest
    finishing time among runs that arrived before it. The newest time seen so
    far is kept in a one-row table; within a batch, runs are compared with the
    earlier arrivals of the same batch by a running maximum. Spark's watermark
    is advanced per batch only, which would make the outcome depend on batching.
    """
    counts = KeyedTable(spark, f"{out_dir}/alerts", ALERTS, ["framework", "window_start"], buckets=8)
    mark = KeyedTable(spark, f"{out_dir}/high_water", HIGH_WATER, ["scope"], buckets=1)

    def sink(batch: DataFrame, batch_id: int) -> None:
        prev = mark.read_before(batch_id).first()
        before = prev["max_utc"] if prev else None
        rows = batch.select("run_seq", "utc", "framework", "info")
        seen = prefix_max_before(rows, "run_seq", "utc", "__seen")
        if before is not None:
            seen = seen.withColumn("__seen", F.greatest(F.col("__seen"), F.lit(before.isoformat(" ")).cast("timestamp_ntz")))
        limit = F.expr(f"INTERVAL {int(late_hours)} HOURS")
        # date_trunc would pass through the session's time zone.
        hour_start = F.expr("utc - make_dt_interval(0, 0, minute(utc), extract(SECOND FROM utc))")
        kept = seen.where(F.col("utc").isNotNull() & ~F.coalesce(F.col("utc") < F.col("__seen") - limit, F.lit(False)))
        fresh = kept.groupBy(
            lower_key(F.col("framework")).alias("framework"), hour_start.alias("window_start")
        ).agg(F.count("*").alias("runs"), F.count_if(F.col("info").isNotNull()).alias("failures"))

        def add(old: DataFrame, new: DataFrame) -> DataFrame:
            both = old.unionByName(new)
            return both.groupBy("framework", "window_start").agg(
                F.sum("runs").cast("bigint").alias("runs"), F.sum("failures").cast("bigint").alias("failures")
            )

        counts.merge(fresh, batch_id, combine=add)
        newest = batch.agg(F.max("utc").alias("m")).first()["m"]
        top = max([t for t in (before, newest) if t is not None], default=None)
        mark.merge(spark.createDataFrame([("all", top)], HIGH_WATER), batch_id)

    stream = spark.readStream.schema(_run_schema(spark, source)).parquet(source)
    _start(stream, sink, f"{out_dir}/_checkpoint/alerts", mode="append")
    return counts


# --- upload folder watching -----------------------------------------------------------------


def watch_uploads(spark: SparkSession, source: str, out_dir: str) -> dict[str, KeyedTable]:
    """Load result files landing under ``source`` exactly once each.

    A file's lines arrive together. Files already recorded as processed are
    skipped, so a file delivered again adds nothing; accepted rows, quarantined
    records and rejected files go to their own keyed tables.
    """
    from foldboard.schema import RESULT_COLUMNS

    accepted_schema = T.StructType(
        [T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType())]
        + [T.StructField(n, t) for n, t in RESULT_COLUMNS]
    )
    tables = {
        "accepted": KeyedTable(spark, f"{out_dir}/accepted", accepted_schema, ["file_path", "line_no"], bucket_by=["file_path"]),
        "quarantined": KeyedTable(
            spark, f"{out_dir}/quarantined",
            T.StructType([T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType()),
                          T.StructField("reason", T.StringType())]),
            ["file_path", "line_no"], bucket_by=["file_path"]),
        "rejected": KeyedTable(
            spark, f"{out_dir}/rejected",
            T.StructType([T.StructField("file_path", T.StringType()), T.StructField("unknown", T.ArrayType(T.StringType()))]),
            ["file_path"]),
        "processed": KeyedTable(
            spark, f"{out_dir}/processed",
            T.StructType([T.StructField("file_path", T.StringType()), T.StructField("batch_id", T.LongType())]),
            ["file_path"]),
    }

    def sink(lines: DataFrame, batch_id: int) -> None:
        processed = tables["processed"]
        done = processed.read_before(batch_id).select("file_path")
        new_lines = lines.join(done, "file_path", "left_anti")
        if new_lines.isEmpty():
            return
        files = new_lines.select("file_path").distinct().withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        loaded = load_result_uploads(new_lines)
        # Merging reads its rows several times; records are parsed once.
        accepted, quarantined = split_parsed(loaded.parsed.checkpoint(), loaded.malformed.checkpoint())
        tables["accepted"].merge(accepted, batch_id)
        tables["quarantined"].merge(quarantined, batch_id)
        tables["rejected"].merge(loaded.rejected_files, batch_id)
        processed.merge(files, batch_id)

    stream = spark.readStream.schema(_run_schema(spark, source)).parquet(source)
    _start(stream, sink, f"{out_dir}/_checkpoint/uploads", mode="append")
    return tables
