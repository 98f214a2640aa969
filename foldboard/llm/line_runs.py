"""Line deduplication with levelled, sorted runs of line hashes.

The index is a set of runs: tables of line hashes, sorted, in which every line stands
once in all, with the newest document that holds it. Documents arrive in batches,
newest first. Each batch is merge-joined with the runs: lines that no run holds (the
anti-join) form a new run, lines already known add to a small table of recurrences.
When a level has ``FANOUT`` runs, they are merged into one run of the next level, so a
batch meets few runs however many came before it.

Lines are compared without white space at both ends and without regard to ASCII case.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldboard.llm.storage import WHITE, stored
from foldboard.llm.words import slices

FANOUT = 2
LINE = ["h1", "h2"]
_WHITE = WHITE.encode()
_LINES = "doc_id long, of long, line int, h1 long, h2 long"


def line_key(line: bytes) -> bytes:
    """The form in which lines are compared; in bytes, only ASCII letters have another case."""
    return line.strip(_WHITE).lower()


def _hash_lines(min_chars: int):
    """A row with a 128-bit hash for each line whose key has at least ``min_chars`` characters."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows, numbers, digests = [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    for n, line in enumerate(text.encode().split(b"\n")):
                        key = line_key(line)
                        if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                            rows.append(row)
                            numbers.append(n)
                            digests.append(blake2b(key, digest_size=16).digest())
                h = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(pa.array(rows, pa.int64())) for c in ("doc_id", "of")), pa.array(numbers, pa.int32()), pa.array(h[:, 0].copy()), pa.array(h[:, 1].copy())],
                    names=["doc_id", "of", "line", *LINE],
                )

    return hashes


class LineRuns:
    """The levelled runs; each holds ``h1, h2, newest, n_docs`` sorted by hash."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.levels: list[list[DataFrame]] = []
        self.again: list[DataFrame] = []

    def runs(self) -> DataFrame | None:
        every = [run for level in self.levels for run in level]
        return functools.reduce(DataFrame.unionAll, every) if every else None

    def _sorted(self, df: DataFrame) -> DataFrame:
        return stored(df.sortWithinPartitions(*LINE), "line_runs")

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``h1, h2, doc_id``, whose documents are older than all before."""
        batch = self._sorted(lines.groupBy(*LINE).agg(F.max("doc_id").alias("newest"), F.countDistinct("doc_id").alias("n_docs")))
        known = self.runs()
        if known is not None:
            self.again.append(stored(batch.join(known.select(*LINE), LINE, "left_semi").select(*LINE, "n_docs"), "line_runs"))
            batch = self._sorted(batch.join(known.select(*LINE), LINE, "left_anti"))
        self._place(batch, 0)

    def _place(self, run: DataFrame, level: int) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) > FANOUT:
            full, self.levels[level] = self.levels[level], []
            self._place(self._sorted(functools.reduce(DataFrame.unionAll, full).repartition(*LINE)), level + 1)

    def recurring(self, min_docs: int) -> DataFrame:
        """Lines found in at least ``min_docs`` documents: ``h1, h2, newest``."""
        seen = self.runs().select(*LINE, "newest", "n_docs")
        for more in self.again:
            seen = seen.unionAll(more.select(*LINE, F.lit(None).cast("long").alias("newest"), "n_docs"))
        return seen.groupBy(*LINE).agg(F.max("newest").alias("newest"), F.sum("n_docs").alias("n")).where(F.col("n") >= min_docs).drop("n")


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the listed line numbers from each text; ``dropped`` is null or a list."""
    for batch in batches:
        text = batch.column("text").to_pylist()
        for i, numbers in enumerate(batch.column("dropped").to_pylist()):
            if numbers:
                gone = set(numbers)
                text[i] = "\n".join(line for n, line in enumerate(text[i].split("\n")) if n not in gone)
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, batch.schema.field(at), pa.array(text, batch.schema.field(at).type))


def drop_recurring_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4) -> DataFrame:
    """``docs`` without recurring lines, and with ``n_lines`` (before) and ``n_dropped``.

    A line whose key has at least ``min_chars`` characters and is found in at least
    ``min_docs`` documents stays only in the document with the largest id. Texts are split at
    line feeds; an empty text is one empty line, and a null text becomes an empty one. Rows
    with the same id count as one document; rows without an id count as none and stay whole. Columns of ``docs`` with the names
    of results or of the helpers ``of`` and ``dropped`` are left out.
    """
    docs = docs.drop("of", "dropped", "n_lines", "n_dropped").withColumn("text", F.coalesce("text", F.lit("")))
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("of"), "text")
    lines = stored(texts.mapInArrow(_hash_lines(min_chars), _LINES), "line_runs")

    index = LineRuns(docs.sparkSession)
    first, last = lines.agg(F.min("doc_id"), F.max("doc_id")).first()
    bounds = [] if first is None else sorted({first + (last + 1 - first) * i // batches for i in range(batches + 1)}, reverse=True)
    for upper, lower in zip(bounds, bounds[1:]):
        index.add(lines.where((F.col("doc_id") < upper) & (F.col("doc_id") >= lower)))

    if index.levels:
        dropped = (
            lines.join(index.recurring(min_docs), LINE).where(F.col("doc_id") < F.col("newest"))
            .groupBy("doc_id", "of").agg(F.collect_set("line").alias("dropped"))
        )
    else:
        dropped = lines.select("doc_id", "of", F.array("line").alias("dropped"))
    marked = (
        docs.withColumn("of", F.xxhash64("text")).join(dropped, ["doc_id", "of"], "left")
        .select(*docs.columns, F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
                F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"), "dropped")
    )
    return marked.mapInArrow(_without, marked.schema).drop("dropped")
