"""Near-duplicate documents by MinHash, odd sketches and exact confirmation.

1. Each text becomes its set of word shingles. Texts with equal sets form one class.
2. A class gets ``BANDS * ROWS`` MinHash samples. Bands of samples are bucket keys, and all
   samples are folded into an odd sketch: a bitmap in which each sample flips one bit. The
   bits in which two sketches differ tell how many samples differ.
3. In each bucket, every class is compared with one leader. Pairs whose sketches agree are
   confirmed on the full sets. This joins most of a large group without forming its pairs.
4. Buckets that still hold classes of several components are read as streams: classes apart
   from the leader's component are held, and all others pass by and are compared with them.
   A large bucket is cut into parts, and every two parts are compared in a task of their own.

Two sets with similarity 0.8 share no bucket with a chance of 5e-8. A sketch rules out a
pair only if it puts the similarity ``SLACK`` below the limit, six standard deviations.
Before a pair of a stream is confirmed, bitmaps in which every shingle flips one bit are
compared too. They differ in at most as many bits as the sets in shingles, so a pair that
differs in too many is below the limit for certain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldboard.llm.storage import stored
from foldboard.llm.words import hash_words, mixed, rolling, slices, split_words

BANDS, ROWS = 32, 4
SKETCH_BITS = 1024
SLACK = 0.22
#: Shingles and classes that a part of a bucket has on average, at most.
PART_SHINGLES, PART_CLASSES = 1 << 23, 1 << 14
_random = np.random.default_rng(42)
_FACTOR = _random.integers(1, 2**31, (BANDS * ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _random.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32)
_SAMPLE = np.arange(BANDS * ROWS, dtype=np.uint64) << np.uint64(32)
_SIGNED = "doc_id long, of long, n_shingles long, set_1 long, set_2 long, bands array<long>, sketch binary"


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words is one shingle."""
    words = split_words(texts)
    h = hash_words(words, lower=True)
    every = rolling(h, size)
    for a, b in zip(words.rows.tolist(), words.rows[1:].tolist()):
        yield np.unique(every[a : b - size + 1]) if b - a >= size else rolling(h[a:b], b - a) if b > a else every[:0]


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """For each hash function, the smallest value over the set."""
    low, high = (shingles & np.uint64(0xFFFFFFFF)).astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTOR), 2**32 - 1, np.uint32)
    for i in range(0, len(low), 4096):
        values = (low[i : i + 4096] ^ _SHIFT) * _FACTOR
        values ^= values >> np.uint32(15)
        values = (values + high[i : i + 4096]) * np.uint32(0x2C1B3C6D)
        least = np.minimum(least, values.min(axis=1))
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """The bitmap in which every (hash function, value) has flipped one bit."""
    places = mixed(_SAMPLE | samples.astype(np.uint64)) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) % 2 == 1)


def sketch_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity from the number of bits in which sketches differ."""
    odd = np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64)
    differing = -SKETCH_BITS / 2 * np.log(np.maximum(1 - 2 * odd / SKETCH_BITS, 1e-9))
    return 1 - differing / (2 * BANDS * ROWS)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the exact similarity of two sorted sets is at least ``percent``."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _sign(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                for s in shingle_sets(part.column("text"), size):
                    if len(s):
                        samples = min_hashes(s)
                        bands = rolling(samples.astype(np.uint64), 1).reshape(BANDS, ROWS)
                        keys = mixed((bands * np.arange(1, 2 * ROWS, 2, dtype=np.uint64)).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
                        ids = (np.bitwise_xor.reduce(s), s.sum(dtype=np.uint64))
                        rows.append((len(s), *(int(x.view(np.int64)) for x in ids), keys.view(np.int64), odd_sketch(samples).tobytes()))
                    else:
                        rows.append((0, 0, 0, None, None))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("of"), *columns], names=[c.split()[0] for c in _SIGNED.split(", ")])

    return sign


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                packed = [s.tobytes() for s in shingle_sets(part.column("text"), size)]
                yield pa.RecordBatch.from_arrays([part.column("class"), pa.array(packed, pa.binary())], names=["class", "shingles"])

    return sets


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(c).to_pylist() for c in ("shingles", "other_shingles"))
            yield batch.select(["a", "b"]).filter(
                pa.array([similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent) for x, y in zip(a, b)], pa.bool_())
            )

    return confirm


def _likely(percent: int):
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64) for c in ("sketch", "other_sketch"))
            yield batch.select(["a", "b"]).filter(pa.array(sketch_similarity(a, b) >= percent / 100 - SLACK))

    return likely


def set_bitmap(shingles: np.ndarray, level: int) -> np.ndarray:
    """The bitmap of ``2**level`` bits in which every shingle has flipped one bit."""
    places = (shingles & np.uint64(2**level - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=2**level) % 2 == 1).view(np.uint64)


def folded(bitmaps: np.ndarray) -> np.ndarray:
    """The bitmaps that the same sets have one level below."""
    half = bitmaps.shape[-1] // 2
    return bitmaps[..., :half] ^ bitmaps[..., half:]


class _Held:
    """Sets of one level that others are compared with, one row each: place, size, part, label, sketch, bitmap."""

    SKETCH = 4
    BITMAP = SKETCH + SKETCH_BITS // 64

    def __init__(self, level: int):
        self.table, self.used = np.empty((64, self.BITMAP + 2**level // 64), np.uint64), 0

    @property
    def rows(self) -> np.ndarray:
        return self.table[: self.used]

    def add(self, *columns) -> None:
        if self.used == len(self.table):
            self.table = np.concatenate((self.table, np.empty_like(self.table)))
        self.table[self.used] = np.hstack(columns)
        self.used += 1

    def alike(self, size: int, sketch: np.ndarray, bitmap: np.ndarray, percent: int) -> np.ndarray:
        """Numbers of the rows that may be similar to a set."""
        near = np.flatnonzero(sketch_similarity(self.rows[:, self.SKETCH : self.BITMAP], sketch) >= percent / 100 - SLACK)
        bitmaps = self.rows[near, self.BITMAP :]
        if bitmaps.shape[1] > len(bitmap):
            bitmaps = folded(bitmaps)
        elif bitmaps.shape[1] < len(bitmap):
            bitmap = folded(bitmap)
        differing = np.bitwise_count(bitmaps ^ bitmap).sum(axis=1, dtype=np.int64)
        return near[differing * (100 + percent) <= (100 - percent) * (self.rows[near, 1].astype(np.int64) + size)]


def _compare(percent: int):
    """Links between components inside each pair of parts of a bucket; rows come by pair, those to hold first."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        task = None
        for batch in batches:
            for bucket, low, high, part, passing, one, component, sketch, shingles in zip(*(c.to_pylist() for c in batch.columns)):
                if (bucket, low, high) != task:
                    task, levels, held, label_of = (bucket, low, high), {}, [], {}
                own_sketch, own_set = np.frombuffer(sketch, np.uint64), np.frombuffer(shingles, np.uint64)
                level = max(8, len(own_set).bit_length())  # similar sets are at most one level apart
                bitmap, label = set_bitmap(own_set, level), label_of.setdefault(component, len(label_of))
                for rows in [levels[n] for n in (level - 1, level, level + 1) if n in levels]:
                    near = rows.alike(len(own_set), own_sketch, bitmap, percent)
                    if low != high:  # pairs within a part have a task of their own
                        near = near[rows.rows[near, 2] != part]
                    while len(near := near[rows.rows[near, 3] != label]):
                        other, its_set = held[int(rows.rows[near[0], 0])]
                        if similar(own_set, its_set, percent):
                            yield one, other
                            joined = int(rows.rows[near[0], 3])
                            for table in levels.values():
                                table.rows[table.rows[:, 3] == joined, 3] = label
                            label_of = {c: label if n == joined else n for c, n in label_of.items()}
                        near = near[1:]
                if not passing:
                    levels.setdefault(level, _Held(level)).add(np.array([len(held), len(own_set), part, label], np.uint64), own_sketch, bitmap)
                    held.append((one, own_set))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(zip(*links(batches))) or [(), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names=["a", "b"])

    return compare


def components(links: DataFrame) -> DataFrame:
    """``class, component`` for every end of ``links``: the smallest class that can be reached.

    Each round, every node points its neighbours to the smallest node it knows of, which halves
    long chains; the rounds end when nothing changes.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "near_duplicates")
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = wide.unionAll(least.select("a", F.col("m").alias("b"))).where("a != b").distinct()
        lowest = down.groupBy("a").agg(F.min("b").alias("m"))
        new = stored(
            down.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a != b").distinct(), "near_duplicates",
        )
        if new.exceptAll(edges).isEmpty() and edges.exceptAll(new).isEmpty():
            return new.select(F.col("a").alias("class"), F.col("b").alias("component"))
        edges = new


def find_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, of, n_shingles, component_id, first`` for every row of ``docs``.

    Documents are linked if their sets of ``shingle_words``-word shingles share at least
    ``percent`` of their union; ``component_id`` is the smallest id that links lead to. ``of`` is
    ``xxhash64(text)``. Words are compared without regard to ASCII case. Documents without words
    have no shingles and no links. Rows without an id are in no group and have no component.
    Different texts with the same id are documents of their own. ``first`` marks the one document of
    each group that has the smallest id, then text hash, and all rows outside of groups.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("of"), "text")
    signed = stored(texts.mapInArrow(_sign(shingle_words), _SIGNED), "near_duplicates")
    grouped = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    named = signed.withColumn("class", F.when(grouped, F.xxhash64("n_shingles", "set_1", "set_2")))
    smallest = F.min(F.struct("doc_id", "of")).alias("smallest")
    firsts = stored(named.where(grouped).groupBy("class").agg(smallest).select("class", "smallest.*"), "near_duplicates")
    sketched = signed.join(firsts, ["doc_id", "of"]).dropDuplicates(["class"])

    keyed = sketched.select("class", "n_shingles", F.explode("bands").alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.min("class").alias("leader"), F.max("class").alias("last")).where("leader != last")
    buckets = stored(keyed.join(shared.drop("last"), "bucket"), "near_duplicates")
    wanted = stored(buckets.select("class").distinct(), "near_duplicates")
    owners = sketched.select("doc_id", "of", "class", "sketch").join(wanted, "class")
    sets = stored(
        texts.join(owners.select("doc_id", "of", "class"), ["doc_id", "of"]).dropDuplicates(["class"]).select("class", "text")
        .mapInArrow(_sets(shingle_words), "class long, shingles binary").join(owners.select("class", "sketch"), "class"),
        "near_duplicates",
    )

    pairs = buckets.where("class != leader").select(F.col("class").alias("a"), F.col("leader").alias("b")).distinct()
    sketches = sets.select(F.col("class").alias("a"), "sketch")
    pairs = pairs.join(sketches, "a").join(sketches.toDF("b", "other_sketch"), "b").mapInArrow(_likely(percent), "a long, b long")
    first = pairs.join(sets.select(F.col("class").alias("a"), "shingles"), "a").join(
        sets.select(F.col("class").alias("b"), F.col("shingles").alias("other_shingles")), "b"
    )
    links = stored(first.mapInArrow(_confirm(percent), "a long, b long"), "near_duplicates")

    joined = components(links)
    component = F.coalesce("component", "class")
    placed = buckets.join(joined, "class", "left").withColumn("component", component)
    n_parts = F.ceil(F.greatest(F.sum("n_shingles") / PART_SHINGLES, F.count("*") / PART_CLASSES))
    apart = placed.groupBy("bucket").agg(
        F.min("component").alias("lowest"), F.max("component").alias("highest"), F.min_by("component", "class").alias("main"), n_parts.alias("parts")
    )
    mixed_buckets = (
        placed.join(apart.where("lowest != highest").select("bucket", "main", "parts"), "bucket")
        .withColumn("part", F.pmod(F.xxhash64("class"), "parts")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part",
                (F.col("component") == F.col("main")).alias("passing"), "class", "component")
        .join(sets, "class").select("bucket", "low", "high", "part", "passing", "class", "component", "sketch", "shingles")
        .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "passing", "class")
    )
    more = mixed_buckets.mapInArrow(_compare(percent), "a long, b long")
    final = components(links.unionAll(more))
    placed_firsts = stored(firsts.join(final, "class", "left").withColumn("component", component), "near_duplicates")
    groups = stored(placed_firsts.groupBy("component").agg(smallest), "near_duplicates")
    found = stored(placed_firsts.select("class", "component").join(groups, "component").select("class", "smallest"), "near_duplicates")
    return named.join(found, "class", "left").select(
        "doc_id", "of", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce(F.struct("doc_id", "of") == F.col("smallest"), F.lit(True)).alias("first"),
    )
