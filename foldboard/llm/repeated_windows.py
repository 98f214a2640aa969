"""Removal of passages that an earlier document already holds, by super-k-mers.

A window is ``WINDOW`` consecutive words. Its minimiser is the word with the smallest hash,
long words before short ones. Consecutive windows with the same minimiser overlap in all but
their ends, so they travel as one packed string to the bucket of the minimiser, about 2.7
times the text instead of 13 times. Equal windows have equal minimisers and meet in one
bucket, where sorting their hashes finds the smallest document id that holds each.

A task sends one compressed parcel per bucket, and unpacks one bucket at a time. A bucket that
outgrows an average partition, because many documents share its passage, is unpacked in parts.
Each part marks what a smaller document of its own holds; for the windows left, the smallest
documents of all parts are compared by hash.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldboard.llm.storage import stored
from foldboard.llm.words import hash_words, mixed, rolling, slices, split_words

WINDOW = 13
#: Buckets for each shuffle partition, so that a task unpacks a small part of its data at a time.
PER_PARTITION = 8
_LONG_WORD = 6
_PARCEL = "bucket int, text binary, sizes binary, holder binary, of binary, word binary"
#: ``one`` and ``two`` are the hashes of a window that other parts of its bucket may hold too, else null.
_SPANS = "holder long, of long, first int, end int, one long, two long"


def super_windows(h: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end word and minimiser of each stretch of windows that share a minimiser."""
    n = len(h) - WINDOW + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    key = (h >> np.uint64(1)) | ((sizes < _LONG_WORD).astype(np.uint64) << np.uint64(63))
    for step in (1, 2, 4, WINDOW - 8):
        key = np.minimum(key[: len(key) - step], key[step:])
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    whole = row[:n] == row[WINDOW - 1 :]
    new = np.ones(n, bool)
    new[1:] = (key[1:] != key[:-1]) | (row[1:n] != row[: n - 1])
    first = np.flatnonzero(new & whole)
    last = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True))
    return first, last + WINDOW, key[first]


def _stretches(texts: pa.Array, buckets: int) -> tuple:
    """The words of ``texts``, and first word, end word, first byte, end byte and bucket of every stretch."""
    words = split_words(texts)
    first, end, minimiser = super_windows(hash_words(words), words.end - words.first, words.rows)
    return words, first, end, words.first[first], words.end[end - 1], (mixed(minimiser) % np.uint64(buckets)).astype(np.int32)


def _measure(buckets: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, size=8 << 20):
                _, _, _, start, stop, bucket = _stretches(part.column("text"), buckets)
                total += np.bincount(bucket, stop - start, minlength=buckets).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["bucket", "size"])

    return measure


def parts_of_buckets(docs: DataFrame, buckets: int) -> np.ndarray:
    """In how many parts each bucket is unpacked: one, unless it is larger than an average partition."""
    sizes = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInArrow(_measure(buckets), "bucket int, size long").groupBy("bucket").agg(F.sum("size").alias("size")).collect():
        sizes[row.bucket] = row["size"]
    mean = max(1, sizes.sum() // buckets)
    return np.where(sizes > PER_PARTITION * mean, -(-sizes // mean), 1)


def _pack(parts: np.ndarray):
    """Parcels for the parts of all buckets, which are numbered through."""
    before = np.cumsum(parts) - parts

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            for part in slices(batch, size=8 << 20):
                words, *stretches = _stretches(part.column("text"), len(parts))
                if not len(stretches[0]):
                    continue
                order = np.argsort(stretches[-1], kind="stable")
                first, end, start, stop, bucket = (x[order] for x in stretches)
                bucket = before[bucket] + hash((part.column("holder")[0].as_py(), part.column("of")[0].as_py())) % parts[bucket]
                row = np.searchsorted(words.rows, first, "right") - 1
                holder, of = (part.column(c).to_numpy()[row] for c in ("holder", "of"))
                word = (first - words.rows[row]).astype(np.int32)
                edges = np.flatnonzero(np.diff(np.concatenate(([-1], bucket, [-1]))))
                text, out = words.text.tobytes(), []
                for a, b in zip(edges.tolist(), edges[1:].tolist()):
                    packed = b"".join([text[i:j] for i, j in zip(start[a:b].tolist(), stop[a:b].tolist())])
                    own = ((stop - start)[a:b].astype(np.int32), holder[a:b], of[a:b], word[a:b])
                    out.append((int(bucket[a]), squeeze(packed), *(squeeze(x.tobytes()) for x in own)))
                kinds = (pa.int32(), *[pa.binary()] * 5)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=[c.split()[0] for c in _PARCEL.split(", ")])

    return pack


def held_before(texts: pa.Array, holder: np.ndarray, others: bool) -> tuple[np.ndarray, ...]:
    """Stretches of words whose windows a smaller holder has too: index of the text, first word, end.

    With ``others``, all other windows follow. Two more arrays hold their hashes, and 0 for stretches.
    """
    words = split_words(texts)
    h, row = hash_words(words), words.row_of_word()
    n = len(h) - WINDOW + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 5
    at = np.flatnonzero(row[:n] == row[WINDOW - 1 :])
    one, two = rolling(h, WINDOW)[at], rolling(mixed(h), WINDOW, 0xD6E8FEB86659FD93)[at]
    order = np.argsort(one)
    if np.any((np.diff(one[order]) == 0) & (np.diff(two[order].view(np.int64)) != 0)):
        order = np.lexsort((two, one))
    new = np.ones(len(at), bool)
    new[1:] = (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1])
    starts = np.flatnonzero(new)
    own = holder[row[at]]
    smallest = np.repeat(np.minimum.reduceat(own[order], starts), np.diff(np.append(starts, len(at))))
    hit = np.zeros(len(at), bool)
    hit[order] = smallest < own[order]
    left = np.flatnonzero(~hit) if others else np.empty(0, np.int64)
    alone, at = at[left], at[hit]
    apart = np.ones(len(at) + 1, bool)
    apart[1:-1] = (np.diff(at) > 1) | (row[at[1:]] != row[at[:-1]])
    first = np.concatenate((at[apart[:-1]], alone))
    end = np.concatenate((at[apart[1:]], alone)) + WINDOW
    hashes = (np.concatenate((np.zeros(len(first) - len(left), np.int64), h[left].view(np.int64))) for h in (one, two))
    return row[first], first - words.rows[row[first]], end - words.rows[row[first]], *hashes


def _match(parts: np.ndarray):
    divided = np.repeat(parts > 1, parts)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parcels: dict[int, list[list[bytes]]] = defaultdict(list)
        for batch in batches:
            for bucket, *parts in zip(*(c.to_pylist() for c in batch.columns)):
                parcels[bucket].append(parts)
        open_ = zstandard.ZstdDecompressor().decompress
        for bucket in list(parcels):
            text, sizes, holder, of, word = (b"".join(map(open_, c)) for c in zip(*parcels.pop(bucket)))
            sizes, word = np.frombuffer(sizes, np.int32), np.frombuffer(word, np.int32)
            holder, of = np.frombuffer(holder, np.int64), np.frombuffer(of, np.int64)
            offsets = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
            texts = pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(text)])
            piece, first, end, *hashes = held_before(texts, holder, bool(divided[bucket]))
            known = (hashes[0] == 0) & (hashes[1] == 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(holder[piece]), pa.array(of[piece]), *(pa.array((word[piece] + x).astype(np.int32)) for x in (first, end)), *(pa.array(h, mask=known) for h in hashes)],
                names=[c.split()[0] for c in _SPANS.split(", ")],
            )

    return match


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the words that no span covers by single blanks."""
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"))
            spans = part.column("spans")
            bounds = np.concatenate(([0], np.cumsum([0 if s is None else s for s in pa.compute.list_value_length(spans).to_pylist()])))
            flat = spans.flatten()
            shift = np.repeat(words.rows[:-1], np.diff(bounds))
            depth = np.zeros(len(words.first) + 1, np.int64)
            np.add.at(depth, flat.field("first").to_numpy() + shift, 1)
            np.add.at(depth, flat.field("end").to_numpy() + shift, -1)
            kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
            text, rows = words.text.tobytes(), np.searchsorted(kept, words.rows)
            pieces = [text[a:b] for a, b in zip(words.first[kept].tolist(), words.end[kept].tolist())]
            new = {
                "text": [b" ".join(pieces[a:b]).decode() for a, b in zip(rows.tolist(), rows[1:].tolist())],
                "n_words": np.diff(words.rows),
                "n_removed": np.diff(words.rows) - np.diff(rows),
            }
            yield pa.RecordBatch.from_arrays([pa.array(new[f.name], f.type) if f.name in new else part.column(f.name) for f in part.schema], schema=part.schema)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without words in windows that also start in a document with a smaller id.

    The words left are joined by single blanks; ``n_words`` counts them before, ``n_removed`` those
    removed. Words are compared as they are. A null text has none. Rows with the same id do not
    remove each other's words; a null id counts as larger than all others. Columns of ``docs`` with the
    names of results or of the helpers ``holder``, ``of`` and ``spans`` are left out.
    """
    spark, docs = docs.sparkSession, docs.drop("holder", "of", "spans", "n_words", "n_removed")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = {"holder": F.coalesce("doc_id", F.lit(2**63 - 1)), "of": F.coalesce(F.xxhash64("text"), F.lit(0))}
    parts = parts_of_buckets(docs, partitions * PER_PARTITION)
    matched = stored(
        docs.select("text", *[v.alias(k) for k, v in keys.items()]).mapInArrow(_pack(parts), _PARCEL)
        .repartition(partitions, "bucket").mapInArrow(_match(parts), _SPANS),
        "repeated_windows",
    )
    left = matched.where("one IS NOT NULL")
    least = left.groupBy("one", "two").agg(F.min("holder").alias("least"))
    repeated = matched.where("one IS NULL").unionByName(left.join(least, ["one", "two"]).where("holder > least").drop("least"))
    spans = repeated.groupBy("holder", "of").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    found = (
        docs.withColumns(keys).join(spans, ["holder", "of"], "left").select(*docs.columns, "spans")
        .withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")})
    )
    return found.mapInArrow(_cut, found.schema).drop("spans")
