"""Prepare a training corpus: filter, deduplicate, decontaminate and mix the documents table.

Each stage takes (spark, docs, base_dir) and returns the documents it keeps; ``run`` writes
every result to the shared folder and reads it back before the next stage starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldboard.llm import contamination, line_runs, near_duplicates, quality_rules, source_mix
from foldboard.llm.storage import restored, set_aside, stored, table


def _only(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id and text hash are in ``wanted`` (``id, of``)."""
    return docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["id"]) & (F.xxhash64(docs["text"]) == wanted["of"]), "left_semi")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the base rules or the certified cutoffs reject."""
    judged = quality_rules.judge_documents(docs.select("doc_id", "lang", "text"), table(spark, base_dir, "labels"))
    return _only(docs, judged.where("kept").select(F.col("doc_id").alias("id"), F.col("text_hash").alias("of")))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop lines that newer documents hold too, if at least three documents have them."""
    kept = restored(line_runs.drop_recurring_lines(set_aside(docs, "doc_id", "text")), docs.columns, "doc_id", "text")
    return kept.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates."""
    found = near_duplicates.find_near_duplicates(docs.select("doc_id", "text"))
    firsts = found.where("first").select(F.col("doc_id").alias("id"), "of")
    kept = _only(set_aside(docs, "doc_id", "text"), firsts).withColumn("of", F.xxhash64("text"))
    one = kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "of"]).unionAll(kept.where("doc_id IS NULL"))
    return restored(one, docs.columns, "doc_id", "text")


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of which benchmark items make up a twentieth or more."""
    found = contamination.find_benchmark_text(set_aside(docs, "doc_id", "text"), table(spark, base_dir, "benchmark"))
    return restored(found.where("NOT contaminated"), docs.columns, "doc_id", "text")


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The final mix: every document as often as its source's target asks for, in rows of its own."""
    needed = "doc_id", "text", "source"
    sized = source_mix.with_sizes(set_aside(docs, *needed))
    small = stored(sized.select("source", "size", "ticket"), "source_mix")
    plan = source_mix.thresholds(small, source_mix.source_targets(small))
    mixed = source_mix.mix_sources(sized, plan).where("taken_copies > 0")
    return restored(mixed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "taken_copies"))), docs.columns, *needed)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_recurring_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table below ``base_dir``."""
    docs = table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), "corpus_pipeline")
    return docs
