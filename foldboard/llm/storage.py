"""Intermediate tables and column helpers shared by the corpus operators."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldboard.session import run_dir

#: A word: a run of characters that are neither a space nor ASCII control white space.
WORD = r"[^\x20\x09-\x0D]+"
WHITE = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str, by: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back; with ``by``, each value of that column can be read alone.

    This cuts the lineage, survives lost executors, and gives the planner the
    measured size, so that later joins broadcast the table only while it is small.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    (df.write.partitionBy(by) if by else df.write).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let executors delete the files of finished shuffles whose results are stored.

    Spark does so once the driver has collected its garbage, which on its own may be long after a
    job that shuffles its data many times has filled the disks. It keeps the last query
    until another has run, and what Python has let go of for up to a second more.
    """
    spark.range(1).collect()
    time.sleep(1.5)
    spark.sparkContext._jvm.System.gc()


def stored_in_parts(part: Callable[[int], DataFrame], parts: int, job: str) -> DataFrame:
    """Like ``stored`` for the union of ``part(0)``, ``part(1)`` and so on.

    Parts are made one after another, and disks hold the shuffles of about one at a time.
    """
    for i in range(parts):
        df = part(i)
        if not i:
            spark, schema, path = df.sparkSession, df.schema, run_dir(df.sparkSession, job)
        df.write.mode("append").parquet(path)
        del df
        release_shuffles(spark)
    return spark.read.schema(schema).parquet(path)


def set_aside(docs: DataFrame, *needed: str) -> DataFrame:
    """``docs`` with only the ``needed`` columns by name and the others in a struct ``rest``.

    Operators can then add columns of any name; ``restored`` brings the old columns back.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in needed]
    return docs.select(*needed, (F.struct(*others) if others else F.struct(F.lit(True))).alias("rest"))


def restored(result: DataFrame, columns: list[str], *needed: str) -> DataFrame:
    """The ``columns`` that a table had before ``set_aside`` put all but ``needed`` into ``rest``."""
    return result.select(*[F.col(c) if c in needed else F.col("rest").getField(c).alias(c) for c in columns])


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, also where lambdas in ``body`` use it."""
    return F.element_at(F.transform(F.array(value), body), 1)
