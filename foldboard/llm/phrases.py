"""Word collocations from a weighted de Bruijn graph of each language.

Five words in a row are an edge between two overlapping nodes, its first and its last four
words, and its weight is how often they occur. A node's flow is what leaves it plus how often
a piece of text ends with it, so the counts of four words follow from those of five, those of
three from those of four, and so on: texts are cut into grams of one length. Edges that begin with the same
two words meet in one task, sorted, so that it adds up all these counts as the edges pass.

No common phrase holds a rare word, so text is cut at words too rare for one. The common ones
are sent to the tasks as a bitmap of fixed size. A rare word that shares a bit with a common one
makes the graph larger, never a count wrong. Most text consists of common words in a small corpus
as in a large one, so the graph grows little faster than the texts. Cutting at rare pairs of words
would leave a smaller graph, but one that grows much faster than the texts.

A phrase that all its occurrences continue with the same word, before or after it, lies on an
unbranched path. The path is compacted: only its longest phrase stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldboard.llm.storage import release_shuffles, stored, stored_in_parts
from foldboard.llm.words import Words, byte_table, hash_words, mixed, slices, split_words

MAX_WORDS = 5
#: Bits of the map of common words.
BITS = 1 << 26
_BLOCK_BITS = 1 << 15
_SLICE_BYTES = 8 << 20
_EDGES = 1 << 20  # that a task holds to add up those of several slices
_ROWS = 1 << 16  # sent at once
_KEY_BITS = (20, 14, 12, 10, 8)  # of each word of an edge, to sort edges by one number
_SHARES = 3  # of the graph, made one after another so that disks hold the edges of one
_WORD = byte_table(b" \t.,;:!?\n\x0b\x0c\r")
_ENDS = np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)
_W = [f"w{i}" for i in range(1, MAX_WORDS + 1)]


def _hashed(part: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of all texts, their hashes within their language, and which words the next one follows in the same piece."""
    words = split_words(part.column("text"), _WORD)
    language = part.column("lang_hash").to_numpy().view(np.uint64)
    h = mixed(hash_words(words, lower=True) ^ language[words.row_of_word()])
    h[h == 0] = 1  # 0 stands for no word
    ends = np.flatnonzero(np.isin(words.text, _ENDS))
    same = np.searchsorted(ends, words.first[1:]) == np.searchsorted(ends, words.first[:-1])
    followed = np.append(same, False)[: len(h)]
    last = words.rows[1:] - 1
    followed[last[last >= 0]] = False
    return words, h, followed


def _in(bitmap: np.ndarray, h: np.ndarray) -> np.ndarray:
    at = h & np.uint64(BITS - 1)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _bitmap(common: DataFrame, column: str) -> np.ndarray:
    """A bit for each hash in ``column``, at its last bits; ``BITS`` / 8 bytes whatever the table's size."""
    bit = F.col(column).bitwiseAND(BITS - 1) + 1  # Spark numbers bits from 1
    blocks = common.groupBy(F.bitmap_bucket_number(bit).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bitmap = np.zeros(BITS // 8, np.uint8)
    for block, bits in blocks.collect():
        at = (block - 1) * _BLOCK_BITS // 8
        bitmap[at : at + len(bits)] |= np.frombuffer(bits, np.uint8)
    return bitmap


def _unique(h: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    values, at, n = np.unique(h, return_index=True, return_counts=True)
    return values, at, pa.array(n)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, size=_SLICE_BYTES):
            words, h, _ = _hashed(part)
            values, at, n = _unique(h)
            sizes = words.end[at] - words.first[at]
            offsets = np.append(0, np.cumsum(sizes))
            text = words.text[np.repeat(words.first[at] - offsets[:-1], sizes) + np.arange(offsets[-1])]
            text = text + 32 * ((text >= 65) & (text <= 90)).astype(np.uint8)
            spelled = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())
            language = part.column("lang").take(pa.array(np.searchsorted(words.rows, at, "right") - 1))
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), language, spelled, n], names=["w1", "lang", "word", "n"])


def _edges(part: pa.RecordBatch, common_words: np.ndarray, share: int, shares: int) -> np.ndarray:
    """The edges of the texts, a column each with the hashes of its words; 0 stands for no word.

    Of ``shares`` parts of the graph only ``share`` is made; an edge's first two words decide on its part.
    """
    _, h, followed = _hashed(part)
    common = _in(common_words, h)
    followed[:-1] &= common[:-1] & common[1:]
    wanted = followed.copy()
    if shares > 1:
        wanted[:-1] &= (h[:-1] + h[1:] >> np.uint64(32)) % np.uint64(shares) == share
    start = np.flatnonzero(wanted)
    h, followed = np.append(h, np.zeros(MAX_WORDS, h.dtype)), np.append(followed, np.zeros(MAX_WORDS, bool))
    edges, goes_on = np.empty((MAX_WORDS, len(start)), h.dtype), np.ones(len(start), bool)
    edges[0] = h[start]
    for i in range(1, MAX_WORDS):
        goes_on &= followed[start + i - 1]
        edges[i] = h[start + i] * goes_on
    return edges


def _added(parts: list[np.ndarray]) -> list[pa.RecordBatch]:
    """One row for each edge of several slices, nearly sorted.

    Neighbours that begin alike take little room once compressed for the shuffle, and little time to sort after it.
    """
    edges = np.concatenate(parts, axis=1)
    key = np.zeros(edges.shape[1], np.uint64)
    for word, bits in zip(edges, _KEY_BITS, strict=True):
        key = key << np.uint64(bits) | (word ^ np.uint64(1 << 63)) >> np.uint64(64 - bits)  # in the order of signed numbers
    order = np.argsort(key)
    words = [word[order] for word in edges]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([word[1:] != word[:-1] for word in words])
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(order)))
    return pa.table([*[word[first].view(np.int64) for word in words], n], names=[*_W, "n"]).to_batches(max_chunksize=_ROWS)


def _count_edges(common_words, share: int = 0, shares: int = 1):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for part in slices(batch, size=_SLICE_BYTES):
                held.append(_edges(part, common_words.value, share, shares))
                if sum(e.shape[1] for e in held) > _EDGES:
                    yield from _added(held)
                    held = []
        if held:
            yield from _added(held)

    return count


def _flows(min_count: int):
    """Count phrases of two or more words in sorted edges, and how often each goes on with its most common next word.

    A row of edges that are alike so far stays open for each length of phrase, so a task holds
    little more than a batch however many edges begin alike.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        still_open = {k: np.empty((MAX_WORDS + 2, 0), np.int64) for k in range(2, MAX_WORDS + 1)}

        def found(rows: np.ndarray, at_end: bool) -> Iterator[pa.RecordBatch]:
            for k in range(MAX_WORDS, 1, -1):
                rows = np.concatenate([still_open[k], rows], axis=1)
                new = np.ones(rows.shape[1], bool)
                new[1:] = np.logical_or.reduce([word[1:] != word[:-1] for word in rows[:k]])
                first = np.flatnonzero(new)
                if len(first):
                    rows = np.stack([*[word[first] for word in rows[:-2]], np.add.reduceat(rows[-2], first), np.maximum.reduceat(rows[-1], first)])
                if not at_end:
                    still_open[k], rows = rows[:, -1:], rows[:, :-1]
                whole = rows[k - 1] != 0
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows[:, whole & (rows[-2] >= min_count)]], names=[*_W, "n", "onward"])
                rows[-1] = np.where(whole, rows[-2], 0)
                rows[k - 1] = 0

        for batch in batches:
            edges = [batch.column(c).to_numpy() for c in [*_W, "n"]]
            yield from found(np.stack([*edges, np.zeros(batch.num_rows, np.int64)]), False)
        yield from found(np.empty((MAX_WORDS + 2, 0), np.int64), True)

    return count


def _longest_only(phrases: DataFrame) -> DataFrame:
    """``phrases`` without those that always go on, or always follow, the same way."""
    longer = phrases.where(F.size("phrase") > 2)
    before = longer.groupBy(F.expr("slice(phrase, 2, size(phrase) - 1)").alias("phrase")).agg(F.max("n").alias("inward"))
    return phrases.where("onward < n").join(before, "phrase", "left").where("inward IS NULL OR inward < n").select("phrase", "n")


def _weakest_cuts(phrases: DataFrame, parts: DataFrame, totals: DataFrame) -> DataFrame:
    """``phrases`` with language, score and counts at the cut where their parts belong together least."""
    cut = phrases.select("phrase", "n", F.explode(F.expr("sequence(1, size(phrase) - 1)")).alias("cut"))
    sides = cut.withColumns({"head": F.expr("slice(phrase, 1, cut)"), "tail": F.expr("slice(phrase, cut + 1, size(phrase))")})
    found = (
        sides.join(parts.select(F.col("phrase").alias("head"), F.col("n").alias("first")), "head")
        .join(parts.select(F.col("phrase").alias("tail"), F.col("n").alias("rest")), "tail")
        .join(totals.select(F.col("phrase").alias("start"), "lang", "words"), F.expr("phrase[0] = start"))
    )
    # Products of three counts need more than 64 bits.
    wide = lambda c: F.col(c).cast("decimal(18,0)")
    found = found.withColumns({"above": wide("n") * wide("words") * F.lit(1000).cast("decimal(4,0)"), "below": wide("first") * wide("rest")})
    weakest = F.min(F.struct(F.expr("above div below").alias("score"), "cut", "first", "rest")).alias("at")
    return found.groupBy("phrase", "n", "lang", "words").agg(weakest).select("phrase", "lang", F.col("n").alias("times"), "words", "at.*")


def find_phrases(docs: DataFrame, min_count: int = 100, limit: int = 2000) -> DataFrame:
    """The ``limit`` phrases of each language whose words most belong together.

    Takes ``text`` and ``lang`` of ``docs`` (null: ``und``); other columns and null texts have no
    part in it. Pieces of text end at ``. , ; : ! ?`` and line breaks, words at blanks and tabs,
    ASCII capitals count as small letters. Phrases are two to five words of one piece with
    ``min_count`` or more occurrences, overlapping ones included. A phrase is left out if it only
    ever occurs inside one longer phrase.

    Returns ``lang, rank, phrase, times``, the times of its ``first`` words and of the ``rest`` at
    its weakest cut, the number of ``words`` in the language and ``score``, which is
    1000 * times * words / (first * rest) there, rounded down. Equal scores rank by ``times``, then
    by the phrase. Repeated documents count as often as they occur.
    """
    spark = docs.sparkSession
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"))
    counted = texts.mapInArrow(_count_words, "w1 long, lang string, word string, n long")
    words = stored(counted.groupBy("w1", "lang", "word").agg(F.sum("n").alias("n")), "phrases")
    common_words = words.where(F.col("n") >= min_count)

    sent = spark.sparkContext.broadcast(_bitmap(common_words, "w1"))
    release_shuffles(spark)

    def counts(share: int) -> DataFrame:
        edges = texts.mapInArrow(_count_edges(sent, share, _SHARES), ", ".join(f"{c} long" for c in [*_W, "n"]))
        together = edges.repartition("w1", "w2").sortWithinPartitions(*_W)
        flows = together.mapInArrow(_flows(min_count), ", ".join(f"{c} long" for c in [*_W, "n", "onward"]))
        return flows.select(F.array_remove(F.array(*_W), 0).alias("phrase"), "n", "onward")

    phrases = stored_in_parts(counts, _SHARES, "phrases")

    totals = words.groupBy("lang").agg(F.sum("n").alias("words"))
    single = common_words.select(F.array("w1").alias("phrase"), "n")
    starts = common_words.select(F.col("w1").alias("phrase"), "lang").join(totals, "lang")
    scored = _weakest_cuts(_longest_only(phrases), phrases.select("phrase", "n").unionByName(single), starts)

    # Phrases are spelled out once few are left: those that can still reach the limit.
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("times"))
    top = scored.withColumn("rank", F.rank().over(by_score)).where(F.col("rank") <= limit)
    spelled = (
        top.select("*", F.posexplode("phrase").alias("place", "w1")).join(common_words.select("w1", "word"), "w1")
        .groupBy("phrase", "lang", "times", "first", "rest", "words", "score")
        .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled"))
        .withColumn("phrase", F.concat_ws(" ", F.col("spelled.word")))
    )
    rank = F.row_number().over(by_score.orderBy(F.desc("score"), F.desc("times"), "phrase")).cast("long")
    return spelled.withColumn("rank", rank).where(F.col("rank") <= limit).select(
        "lang", "rank", "phrase", "times", "first", "rest", "words", "score"
    )
