"""Corpus jobs over the tables of one folder: (spark, base_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldboard.llm import (
    chat_format,
    contamination,
    disclosure,
    line_runs,
    near_duplicates,
    phrases,
    pitman_yor,
    quality_rules,
    repeated_windows,
    source_mix,
    token_alignment,
    token_counts,
    web_archives,
)
from foldboard.llm.storage import stored, table
from foldboard.session import run_dir


def source_mix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes.

    Returns ``doc_id, size, source_size, target`` (its source's), ``taken`` and ``source``.
    """
    docs = source_mix.with_sizes(table(spark, base_dir, "documents")).select("doc_id", "source", "size", "ticket")
    sized = stored(docs, "source_mix")
    plan = source_mix.thresholds(sized, source_mix.source_targets(sized))
    return source_mix.mix_sources(sized, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("taken_copies")).alias("taken"), "source"
    )


def recurring_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, dropped lines and the digest of what is left of every document."""
    return line_runs.drop_recurring_lines(table(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    return quality_rules.judge_documents(docs.select("doc_id", "lang", "text"), labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *quality_rules.CUTOFFS
    )


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that every document shares with the benchmark items, and whether that is too much."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    found = contamination.find_benchmark_text(docs, table(spark, base_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matched_items", lambda i: i.cast("string"))))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), "contaminated", "matches",
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from their formatted text."""
    return chat_format.read_back(chat_format.format_chats(conversations))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of addresses, numbers and disclosing terms in every document."""
    found = disclosure.find_personal_data(table(spark, base_dir, "documents").select("doc_id", "text"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    listed = lambda spans: F.concat_ws(",", F.transform(spans, place))
    return found.select(
        "doc_id",
        *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in disclosure.KINDS],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def token_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens.

    The vocabulary is byte_bpe_50k.json in the folder that ``TOKENIZER_DIR`` names.
    """
    docs = table(spark, base_dir, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that repeat passages of earlier ones, and the digest of the rest."""
    return repeated_windows.remove_repeated_passages(table(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates that every document is in, by sets of word pairs."""
    found = near_duplicates.find_near_duplicates(table(spark, base_dir, "documents").select("doc_id", "text"), shingle_words=2)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model learned from about six sevenths of them."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return pitman_yor.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the archives of all pages say about each: its payload, and whether the record repeats another page's.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to, error``.
    """
    path = run_dir(spark, "web_archives")
    web_archives.write_archives(table(spark, base_dir, "pages"), path)
    return web_archives.read_archives(spark, path, payloads=False).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"), "error"
    )


def tokenizer_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their links are.

    The tokenizers are byte_bpe_50k.json and piece_bpe_32k.model in the folder that ``TOKENIZER_DIR`` names.
    """
    folder = os.environ["TOKENIZER_DIR"]
    aligner = token_alignment.Aligner(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    aligned = aligner.align(table(spark, base_dir, "documents").select("doc_id", "text"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    small = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "token_alignment")
    return aligner.weigh(small).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def common_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together, with the counts behind their scores."""
    found = phrases.find_phrases(table(spark, base_dir, "documents"))
    return found.select(
        "lang", "rank", "phrase", F.col("times").alias("a"), F.col("first").alias("l"), F.col("rest").alias("r"),
        F.col("words").alias("n"), "score",
    )
