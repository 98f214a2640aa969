"""CSV exports: staged runs per framework, and the report's summary, leaderboard and catalog sheets.

CSV is written RFC 4180 style (double-quote quoting, doubled quotes), with
microsecond timestamps and white space kept (task names may end in a space), so reading a folder back with ``read_runs_csv`` gives
exactly the rows written. ``maxRecordsPerFile`` bounds every file, so a
framework that holds a large share of all runs is still spread over many files
(multi-line CSV is read one task per file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldboard.functions.expr import format_g6
from foldboard.operators.common import dense_rank_desc

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": "1000000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_runs_by_framework(runs: DataFrame, out_dir: str) -> None:
    """Write runs as CSV with header, one folder per exact framework value."""
    runs.write.mode("errorifexists").options(**CSV_OPTIONS).partitionBy("framework").csv(out_dir)


def read_runs_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read staged runs back with their declared schema (the framework comes from the folder names)."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def staged_summary(staged: DataFrame) -> DataFrame:
    """What each framework folder holds: rows, distinct exact tasks, earliest and latest finishing time."""
    return staged.groupBy("framework").agg(
        F.count("*").alias("rows"),
        F.count_distinct("task").alias("tasks"),
        F.min("utc").alias("first_utc"),
        F.max("utc").alias("last_utc"),
    )


def report_cells(prepared: DataFrame) -> DataFrame:
    """Exported cells in long form: the %.6g summary means and the dense task ranks."""
    means = prepared.groupBy("type", "task", "framework").agg(F.avg("score").alias("__m"))
    ranked = means.withColumn("__r", dense_rank_desc("__m", ["type", "task"]))
    base = ranked.withColumn("type", F.coalesce(F.col("type"), F.lit("")))
    summary = base.select(
        F.lit("summary").alias("sheet"), "type", "task", "framework",
        F.coalesce(format_g6(F.col("__m")), F.lit("")).alias("cell"),
    )
    board = base.select(
        F.lit("leaderboard").alias("sheet"), "type", "task", "framework",
        F.coalesce(F.col("__r").cast("string"), F.lit("")).alias("cell"),
    )
    return summary.unionByName(board)


def export_report_tables(cells: DataFrame, catalog: DataFrame, out_dir: str) -> None:
    """Write summary.csv and leaderboard.csv wide by framework, and metadata.csv sorted by name."""
    for sheet in ("summary", "leaderboard"):
        wide = cells.where(F.col("sheet") == sheet).groupBy("type", "task").pivot("framework").agg(F.first("cell"))
        wide.orderBy("type", "task").write.mode("errorifexists").options(**CSV_OPTIONS).csv(f"{out_dir}/{sheet}.csv")
    catalog.orderBy("name").write.mode("errorifexists").options(**CSV_OPTIONS).csv(f"{out_dir}/metadata.csv")
