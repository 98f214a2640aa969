"""Parquet tables of the benchmark store, read by name below a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("run_results", "result_lines", "task_qualities", "framework_defs", "report_requests")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst pushes later filters and projections into the scan."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def run_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "run_results")


def result_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "result_lines")


def task_qualities(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "task_qualities")


def framework_defs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "framework_defs")


def report_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "report_requests")
