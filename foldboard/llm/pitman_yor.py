"""Scores of texts under a hierarchical Pitman-Yor language model.

Each word is a customer in the restaurant of the word before it. New tables of all these
restaurants order their dish from one shared parent, the restaurant of words without context,
and its new tables draw a word from a spelling model: letter by letter, each in the restaurant
of the two letters before it, then of the last letter, then without context. So the model also
scores words that it has never seen. Seatings are sampled by Gibbs sweeps: all customers are
seated anew, given the tables of everybody else. Predictive probabilities are averaged over the
seatings of all sweeps but the first, which only starts the others.

The corpus is cut into blocks of texts. Each block sends one parcel per bucket of words, with
its distinct words, the contexts they stand in, and how often in which texts. A bucket thus sees
all counts of its words. It first merges them into a lexicon and then scores one parcel after
another, so that a frequent word never fills a task. Contexts are told apart by 48 bits
of the word's hash, which of a hundred million words some twenty pairs share. Counts of words in contexts stay in the buckets, and each bucket lists the contexts
in which its words stand. The totals of a context over all buckets are added up at its place, a
range of hashes, and go back to the buckets that list it. Only the spelling model, whose size is
fixed, goes to all tasks.

Parcels take more room than the texts. They are stored once, and sent to their buckets in parts, a
share of the buckets at a time, so that the disks never hold all of them a second time.
"""

from __future__ import annotations

import functools
import itertools
import random
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldboard.llm.storage import release_shuffles, stored, stored_in_parts
from foldboard.llm.words import hash_words, slices, split_words

DISCOUNT, STRENGTH = 0.7, 10.0  # of words without context, and of letters
CONTEXT_DISCOUNT, CONTEXT_STRENGTH = 0.8, 1.0
SWEEPS = 4
_COUNTS = "bucket int, block long, words binary, pairs binary, contexts binary, trained binary"
_PARCEL = f"{_COUNTS}, texts binary, text binary, times binary"
_LEXICON = f"{_COUNTS}, sizes binary, listed binary"
_TOTALS = "place long, bucket int, data binary"  # of a place's contexts in a bucket, or of a segment of letters in bucket -1
_SEGMENT = 1 << 16  # totals that travel together
_LETTERS = 1 << 24  # totals of letters after two others; the number of tables in all contexts stands behind them
_SUMS = "block long, bucket int, text binary, known binary, base binary, score binary"
_FINE = float(1 << 28)  # sums of logarithms travel as multiples of its inverse
_PARTS = 4  # in which parcels go to their buckets
_MERGE_BYTES = 32 << 20
_PLACE_BYTES = 8 << 20  # packed contexts of all parcels for one place, on average
_CONTEXT = np.uint64(2**64 - 2**16)  # the bits of a word's hash that name its restaurant
_EDGE = 32  # white space, which no word holds, stands before and after the letters of a word


class Spelling(NamedTuple):
    """``log_p[a, b, x]`` of letter x after a and b; ``code`` numbers the letters."""

    code: np.ndarray
    log_p: np.ndarray

    def score(self, joined: bytes) -> np.ndarray:
        """Natural log probability of each of the words joined by blanks."""
        letters = np.frombuffer(joined + b" ", np.uint8)
        ends = np.flatnonzero(letters == _EDGE)
        starts = np.concatenate(([0], ends[:-1] + 1))
        x = self.code[letters]
        b = np.concatenate(([self.code[_EDGE]], x[:-1]))
        a = np.concatenate(([self.code[_EDGE]], b[:-1]))
        a[starts] = self.code[_EDGE]
        return np.add.reduceat(self.log_p[a, b, x].astype(np.float64), starts)


def seat(customers: np.ndarray, mass: np.ndarray, rng: np.random.Generator, discount: float = DISCOUNT) -> np.ndarray:
    """Tables of each dish after seating its customers; ``mass`` is the weight of a new table.

    The first customer opens a table. The others come in groups that double in size, and
    within a group the odds stay as they were when it came.
    """
    tables = np.minimum(customers, 1)
    seated = tables.copy()
    while (open_ := np.nonzero(seated < customers))[0].size:
        group = np.minimum(seated[open_], (customers - seated)[open_])
        chance = mass[open_] / (mass[open_] + seated[open_] - discount * tables[open_])
        tables[open_] += rng.binomial(group, np.clip(chance, 0, 1))
        seated[open_] += group
    return tables


def _restaurant(customers: np.ndarray, tables: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Predictive probabilities; the last axis has the dishes, those before it the contexts."""
    c, t = customers.sum(-1, keepdims=True), tables.sum(-1, keepdims=True)
    return (customers - DISCOUNT * tables + (STRENGTH + DISCOUNT * t) * parent) / (STRENGTH + c)


def learn_spelling(code: np.ndarray, counts: np.ndarray, before: Spelling | None, rng: np.random.Generator) -> Spelling:
    """One Gibbs sweep over the letter restaurants, given how often each letter follows two others."""
    size = counts.shape[0]
    even = np.full(size, 1 / size)
    guess = np.exp(before.log_p) if before else np.broadcast_to(even, counts.shape)
    pairs = seat(counts, (STRENGTH + DISCOUNT * (counts > 0).sum(-1, keepdims=True)) * guess, rng)
    singles_c = pairs.sum(0)
    singles = seat(singles_c, (STRENGTH + DISCOUNT * (singles_c > 0).sum(-1, keepdims=True)) * even, rng)
    root_c = singles.sum(0)
    root = seat(root_c, (STRENGTH + DISCOUNT * (root_c > 0).sum()) * even, rng)
    p = _restaurant(counts, pairs, _restaurant(singles_c, singles, _restaurant(root_c, root, even)))
    return Spelling(code, np.log(p).astype(np.float32))


class State(NamedTuple):
    """What a sweep leaves for all tasks: the spelling model, and customers and tables of the shared parent."""

    spelling: Spelling
    customers: int
    tables: int

    def new_words(self, joined: bytes) -> np.ndarray:
        """The weight of each of the joined words at a new table of the shared parent."""
        return (STRENGTH + DISCOUNT * self.tables) * np.exp(self.spelling.score(joined))


def _squeeze(values: np.ndarray) -> bytes:
    """Compressed non-negative integers, the first bytes of all values first."""
    planes = np.ascontiguousarray(values, np.int64).view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 3)


def _integers(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def _squeeze_repeated(values: np.ndarray) -> bytes:
    """Like ``_squeeze`` for values that repeat: the distinct ones by their steps, then the place of each."""
    distinct, at = np.unique(values, return_inverse=True)
    steps = _squeeze(np.diff(distinct, prepend=0))
    return len(steps).to_bytes(8, "little") + steps + _squeeze(at)


def _repeated(data: bytes) -> np.ndarray:
    end = 8 + int.from_bytes(data[:8], "little")
    return np.cumsum(_integers(data[8:end]))[_integers(data[end:])]


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows), types)], names=list(names))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(c[i].as_py() for c in batch.columns)


def _pack(buckets: int):
    """Parcels of every block of texts; that of bucket -1 has the keys of the block's rows and their numbers of words."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                hashes = hash_words(words, lower=True)
                if not len(hashes):
                    continue
                h, first, which = np.unique(hashes, return_index=True, return_inverse=True)
                context = np.concatenate(([0], which[:-1] + 1))
                context[words.rows[:-1][np.diff(words.rows) > 0]] = 0
                contexts = np.concatenate((np.zeros(1, np.uint64), h & _CONTEXT))
                bucket = (h % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                found, times = np.unique((place[which] * len(contexts) + context) * part.num_rows + words.row_of_word(), return_counts=True)
                pair, text = np.divmod(found, part.num_rows)
                new = np.flatnonzero(np.diff(pair, prepend=-1))
                train = ~part.column("held_out").to_numpy(zero_copy_only=False)
                trained = np.add.reduceat(times * train[text], new)
                texts = np.diff(new, append=len(pair))
                pairs = np.bincount(pair[new] // len(contexts), minlength=len(h))
                joined = words.text.tobytes().lower()
                a, b = words.first[first[order]].tolist(), words.end[first[order]].tolist()
                edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1)).tolist()
                to_pair = np.concatenate(([0], np.cumsum(pairs)))
                to_text = np.append(new, len(pair))
                block = random.getrandbits(62)  # parcels are stored before anybody reads this
                out = [(-1, block, part.column("row").to_numpy().tobytes(), _squeeze(np.diff(words.rows)), *[None] * 5)]
                for i, j in zip(edges, edges[1:]):
                    p = slice(int(to_pair[i]), int(to_pair[j]))
                    t = slice(int(to_text[p.start]), int(to_text[p.stop]))
                    own = zstandard.compress(b" ".join([joined[x:y] for x, y in zip(a[i:j], b[i:j])]), 3)
                    before = _squeeze_repeated(contexts[pair[new[p]] % len(contexts)].view(np.int64))
                    numbers = map(_squeeze, (trained[p], texts[p], text[t], times[t]))
                    out.append((int(bucket[order[i]]), block, own, _squeeze(pairs[i:j]), before, *numbers))
                yield _batch(out, _PARCEL)

    return pack


class Lexicon(NamedTuple):
    """Words joined by blanks in the order of their hashes, with contexts per word and counts per context.

    Contexts are hashes in parcels, and positions in the bucket's list of contexts after that.
    """

    joined: bytes
    pairs: np.ndarray
    contexts: np.ndarray
    counts: np.ndarray


def _open(words: bytes, pairs: bytes, contexts: bytes, trained: bytes) -> Lexicon:
    return Lexicon(zstandard.decompress(words), _integers(pairs), _repeated(contexts), _integers(trained))


def _hashes(joined: bytes) -> np.ndarray:
    return hash_words(split_words(pa.array([joined], pa.large_binary()).cast(pa.large_string())))


def _merge(parts: list[Lexicon]) -> Lexicon:
    """One lexicon of what occurs in training texts."""
    joined, pairs, contexts, counts = zip(*parts)
    words = b" ".join(joined).split(b" ")
    _, first, which = np.unique(_hashes(b" ".join(words)), return_index=True, return_inverse=True)
    listed, at = np.unique(np.concatenate(contexts).view(np.uint64), return_inverse=True)
    keys = np.repeat(which, np.concatenate(pairs)) * len(listed) + at
    counts = np.concatenate(counts)
    keys, at = np.unique(keys[counts > 0], return_inverse=True)
    pairs = np.bincount(keys // len(listed), minlength=len(first))
    joined = b" ".join([words[i] for i in first[pairs > 0].tolist()])
    return Lexicon(joined, pairs[pairs > 0], listed[keys % len(listed)].view(np.int64), np.bincount(at, counts[counts > 0]).astype(np.int64))


def _learned(places: int):
    """The lexicon of each bucket and its list of contexts, from parcels sorted by bucket; ``places`` is a power of two."""

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, parcels in itertools.groupby(_rows(batches), lambda r: r[0]):
            parts, size, listed = [], 0, np.empty(0, np.uint64)
            for parcel in parcels:
                parts.append(_open(*parcel[2:]))
                size += sum(len(x) for x in parcel[2:])
                if size > _MERGE_BYTES:
                    listed = _listed(listed, parts)
                    parts, size = [m for m in [_merge(parts)] if m.joined], 0
            listed = _listed(listed, parts)
            lexicon = _merge(parts) if parts else Lexicon(b"", *[np.empty(0, np.int64)] * 3)
            at = np.searchsorted(listed, lexicon.contexts.view(np.uint64))
            sizes = np.diff(np.searchsorted(listed, np.arange(places, dtype=np.uint64) * np.uint64(2**64 // places)), append=len(listed))
            numbers = _squeeze(lexicon.pairs), _squeeze_repeated(at), _squeeze(lexicon.counts), _squeeze(sizes), _squeeze_repeated(listed.view(np.int64))
            row = bucket, -1, zstandard.compress(lexicon.joined, 3), *numbers, int(lexicon.counts.sum()), len(lexicon.pairs)
            yield _batch([row], f"{_LEXICON}, n long, distinct long")

    return learned


def _listed(listed: np.ndarray, parts: list[Lexicon]) -> np.ndarray:
    """All contexts so far, also those in which no training text has a word of the bucket."""
    return np.unique(np.concatenate([listed, *[part.contexts.view(np.uint64) for part in parts]]))


def _by_place(bucket: int, sizes: bytes, *values: np.ndarray) -> list[tuple]:
    """Rows with the values of a bucket's contexts, for every place that has any."""
    sizes = _integers(sizes)
    ends = np.cumsum(sizes)
    return [(i, bucket, *[_squeeze(v[ends[i] - sizes[i] : ends[i]]) for v in values]) for i in np.flatnonzero(sizes).tolist()]


def _customers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The listed contexts of each bucket by place, with their customers there."""
    for bucket, contexts, counts, sizes, listed in _rows(batches):
        listed = _repeated(listed)
        customers = np.bincount(_repeated(contexts), _integers(counts), len(listed)).astype(np.int64)
        yield _batch(_by_place(bucket, sizes, listed, customers), "place long, bucket int, contexts binary, data binary")


def _number(parts: pa.Table) -> pa.Table:
    """Numbers in place of the hashes of one place's contexts."""
    hashes = [_integers(x.as_py()) for x in parts["contexts"]]
    number = np.unique(np.concatenate(hashes), return_inverse=True)[1]
    numbers = np.split(number, np.cumsum([len(h) for h in hashes])[:-1])
    return parts.set_column(parts.schema.get_field_index("contexts"), "contexts", pa.array([_squeeze(n) for n in numbers], pa.binary()))


def _add_contexts(parts: pa.Table) -> pa.Table:
    """Totals over all buckets of the contexts that each bucket lists, for one place."""
    numbers = [_integers(x.as_py()) for x in parts["contexts"]]
    total = np.bincount(np.concatenate(numbers), np.concatenate([_integers(x.as_py()) for x in parts["data"]])).astype(np.int64)
    return pa.table({"place": parts["place"], "bucket": parts["bucket"], "data": pa.array([_squeeze(total[n]) for n in numbers], pa.binary())})


def _totals(numbered: DataFrame) -> DataFrame:
    """``bucket`` and ``totals``, those of all its contexts, by place."""
    added = numbered.select("place", "bucket", "contexts", "data").groupBy("place").applyInArrow(_add_contexts, _TOTALS)
    return stored(added.groupBy("bucket").agg(F.array_sort(F.collect_list(F.struct("place", "data")))["data"].alias("totals")), "pitman_yor")


def _gathered(parts: list[bytes]) -> np.ndarray:
    return np.concatenate([_integers(x) for x in parts])


def _seated(lexicon: Lexicon, state: State | None, open_: np.ndarray | None, seed: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables of each word in each context, and the customers and tables these make at the shared parent.

    ``open_`` has the tables that the sweep before left in each of the bucket's contexts.
    """
    rng = np.random.default_rng(seed)
    word = np.repeat(np.arange(len(lexicon.pairs)), lexicon.pairs)
    mass, new = np.zeros(len(word)), np.zeros(len(lexicon.pairs))
    if state:
        new = state.new_words(lexicon.joined)
        shared = (lexicon.pairs - DISCOUNT + new) / (STRENGTH + state.customers)
        mass = (CONTEXT_STRENGTH + CONTEXT_DISCOUNT * open_[lexicon.contexts]) * shared[word]
    tables = seat(lexicon.counts, mass, rng, CONTEXT_DISCOUNT)
    customers = np.bincount(word, tables).astype(np.int64)
    return tables, customers, seat(customers, new, rng)


def _sweep(state, number: int):
    """Seat all words anew; count letters after two others, then tables per context."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_LETTERS + _SEGMENT, np.int64)
        for bucket, *data, sizes, open_ in _rows(batches):
            lexicon, n = _open(*data), int(_integers(sizes).sum())
            if not lexicon.joined:
                yield _batch(_by_place(bucket, sizes, np.zeros(n, np.int64)), _TOTALS)
                continue
            tables, _, spelled = _seated(lexicon, state and state.value, open_ and _gathered(open_), (bucket, number))
            yield _batch(_by_place(bucket, sizes, np.bincount(lexicon.contexts, tables, n).astype(np.int64)), _TOTALS)
            totals[_LETTERS] += int(tables.sum())
            x = np.frombuffer(lexicon.joined + b" ", np.uint8).astype(np.int64)
            ends = np.flatnonzero(x == _EDGE)
            starts = np.concatenate(([0], ends[:-1] + 1))
            b = np.concatenate(([_EDGE], x[:-1]))
            a = np.concatenate(([_EDGE], b[:-1]))
            a[starts] = _EDGE
            keys, at = np.unique((a << 16) | (b << 8) | x, return_inverse=True)
            totals[keys] += np.bincount(at, np.repeat(spelled, ends - starts + 1)).astype(np.int64)
        segments = totals.reshape(-1, _SEGMENT)
        rows = [(int(i), -1, _squeeze(segments[i])) for i in np.flatnonzero(segments.any(1))]
        if rows:
            yield _batch(rows, _TOTALS)

    return count


def _add_segments(parts: pa.Table) -> pa.Table:
    total = sum(_integers(data.as_py()) for data in parts["data"])
    return pa.table({"place": parts["place"][:1], "bucket": parts["bucket"][:1], "data": pa.array([_squeeze(total)])})


class _Scorer:
    """Averaged probabilities of words in contexts, from the lexicon of one bucket."""

    def __init__(self, states: list[State], bucket: int, lexicon: Lexicon, listed: np.ndarray, customers: np.ndarray, open_: list[np.ndarray]):
        """``open_`` has the tables per listed context that each sweep but the last left."""
        self.states, self.listed, self.customers, self.open = states, listed, customers, open_
        self.hashes, self.totals, self.keys = (np.empty(0, t) for t in (np.uint64, np.int64, np.int64))
        self.seated = [(np.empty(0), np.empty(0))] * (len(states) - 1)
        if lexicon.joined:
            word = np.repeat(np.arange(len(lexicon.pairs)), lexicon.pairs)
            self.hashes = _hashes(lexicon.joined)
            self.totals = np.bincount(word, lexicon.counts).astype(np.int64)
            self.keys = word * len(listed) + lexicon.contexts
            seatings = [_seated(lexicon, state, o, (bucket, i)) for i, (state, o) in enumerate(zip(states[:-1], open_), 1)]
            self.seated = [(lexicon.counts - CONTEXT_DISCOUNT * t, c - DISCOUNT * s) for t, c, s in seatings]

    def score(self, joined: bytes, pairs: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each word occurs in training texts, and the log10 probability of each word in each of its contexts."""
        word = np.repeat(np.arange(len(pairs)), pairs)
        contexts = np.searchsorted(self.listed, contexts.view(np.uint64))
        at, known = _find(self.hashes, _hashes(joined))
        pair, seen = _find(self.keys, at[word] * len(self.listed) + contexts)
        seen &= known[word]
        p = np.zeros(len(word))
        for state, open_, (in_context, shared) in zip(self.states[1:], self.open[1:], self.seated):
            parent = state.new_words(joined)
            parent[known] += shared[at[known]]
            parent /= STRENGTH + state.customers
            p += (CONTEXT_STRENGTH + CONTEXT_DISCOUNT * open_[contexts]) * parent[word]
            p[seen] += in_context[pair[seen]]
        count = np.zeros(len(pairs), np.int64)
        count[known] = self.totals[at[known]]
        return count, np.log10(np.maximum(p / len(self.seated) / (CONTEXT_STRENGTH + self.customers[contexts]), 1e-300))


def _find(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands in an ordered array, and whether it does."""
    if not len(ordered):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return at, ordered[at] == wanted


def _score(model):
    """Sums per text of each parcel; totals of a bucket's contexts come first, then its lexicon, then its parcels."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, parcels in itertools.groupby(_rows(batches), lambda r: r[0]):
            totals = []
            for _, block, *counts, texts, text, times, listed, data in parcels:
                if block < -1:
                    totals.append(_gathered(data))
                    continue
                part = _open(*counts)
                if block == -1:
                    scorer = _Scorer(model.value, bucket, part, _repeated(listed).view(np.uint64), totals[0], totals[1:])
                    continue
                count, log_p = scorer.score(part.joined, part.pairs, part.contexts)
                pair = np.repeat(np.arange(len(log_p)), _integers(texts))
                word = np.repeat(np.arange(len(count)), part.pairs)[pair]
                rows, at = np.unique(_integers(text), return_inverse=True)
                times = _integers(times)
                known, base, own = (np.bincount(at, times * v) for v in ((count > 0)[word], np.log10(count + 1)[word], -log_p[pair]))
                yield _batch([(block, bucket, *map(_squeeze, (rows, known.astype(np.int64), np.rint(base * _FINE), np.rint(own * _FINE))))], _SUMS)

    return score


def _add_buckets(sums: pa.Table) -> pa.Table:
    """One row for one block of texts, in place of one from each bucket."""
    parts = [[_integers(x) for x in (text, *values)] for _, _, text, *values in _rows(sums.to_batches())]
    rows = np.unique(np.concatenate([text for text, *_ in parts]))
    total = np.zeros((3, len(rows)), np.int64)
    for text, *values in parts:
        total[:, np.searchsorted(rows, text)] += np.stack(values)
    return pa.Table.from_batches([_batch([(sums["block"][0].as_py(), 0, *map(_squeeze, (rows, *total)))], _SUMS)])


def _add_up(sums: pa.Table) -> pa.Table:
    """The sums of all buckets for each text of one block."""
    for _, bucket, text, *values, n_words in sorted(_rows(sums.to_batches()), key=lambda r: r[1]):
        if bucket == -1:
            rows, words = np.frombuffer(text, np.int64), _integers(n_words)
            total = np.zeros((3, len(rows)), np.int64)
        else:
            total[:, _integers(text)] += np.stack([_integers(v) for v in values])
    return pa.table({"row": rows, "n_words": words, "n_known": total[0], "base": total[1] / _FINE, "score": -total[2] / _FINE})


def _learn(lexicon: DataFrame) -> tuple[list[State], DataFrame]:
    """The states that all sweeps leave, and for each bucket the ``totals`` of its contexts: customers, then open tables by sweep.

    The rows of a bucket are in the order of ``block``, which is below -1.
    """
    sc, rng = lexicon.sparkSession.sparkContext, np.random.default_rng(1)
    listed = lexicon.select("bucket", "contexts", "trained", "sizes", "listed").mapInArrow(_customers, "place long, bucket int, contexts binary, data binary")
    numbered = stored(listed.groupBy("place").applyInArrow(_number, listed.schema), "pitman_yor")
    per_context, seats = [_totals(numbered)], lexicon.select("bucket", "words", "pairs", "contexts", "trained", "sizes")
    states: list[State] = []
    for sweep in range(SWEEPS):
        before = sc.broadcast(states[-1]) if states else None
        known = seats.join(per_context[-1], "bucket") if states else seats.withColumn("totals", F.lit(None).cast("array<binary>"))
        found = stored(known.mapInArrow(_sweep(before, sweep), _TOTALS), "pitman_yor")
        totals = np.zeros(_LETTERS + _SEGMENT, np.int64)
        for segment, _, data in _rows(found.where("bucket = -1").groupBy("place").applyInArrow(_add_segments, _TOTALS).toArrow().to_batches()):
            totals[segment * _SEGMENT : (segment + 1) * _SEGMENT] = _integers(data)
        letters = np.flatnonzero(totals[:_LETTERS])
        count = totals[letters]
        present = np.union1d(letters & 255, [_EDGE])
        code = np.full(256, len(present))  # one place for all bytes that no training word has
        code[present] = np.arange(len(present))
        counts = np.zeros((len(present) + 1,) * 3, np.int64)
        counts[code[letters >> 16], code[(letters >> 8) & 255], code[letters & 255]] = count
        spelling = learn_spelling(code, counts, states[-1].spelling if states else None, rng)
        states.append(State(spelling, int(totals[_LETTERS]), int(count[(letters & 255) == _EDGE].sum())))
        per_context.append(_totals(numbered.drop("data").join(found, ["place", "bucket"])))
        release_shuffles(lexicon.sparkSession)
    ordered = [t.withColumn("block", F.lit(i - len(per_context) - 1).cast("long")) for i, t in enumerate(per_context)]
    return states, functools.reduce(DataFrame.unionByName, ordered)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id`` and scores of every text, under a model of the texts that are not held out.

    ``n_tokens`` counts words and one end; ``n_known`` those that occur in training texts;
    ``train_tokens`` all tokens in these. ``score`` is the model's log10 probability of the text,
    ``base_score`` that of single words with one added to each count. Words are compared without
    regard to ASCII case. A null text is empty and has only its end. After every word, the text
    ends with the share that ends have among training tokens.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    held = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts = docs.select("doc_id", held, F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("row"))
    part = F.col("bucket") % _PARTS
    packed = texts.select("row", "held_out", "text").mapInArrow(_pack(4 * partitions), _PARCEL)
    parcels = stored(packed.withColumn("part", part), "pitman_yor", by="part")
    texts = stored(texts.drop("text"), "pitman_yor")

    counts = [c.split()[0] for c in _COUNTS.split(", ")]
    in_buckets = parcels.where("part >= 0")
    size = in_buckets.agg(F.coalesce(F.sum(F.octet_length("contexts")), F.lit(0))).first()[0]
    places = 1 << max(1, min((partitions - 1).bit_length(), (size // _PLACE_BYTES).bit_length()))
    lexicon = stored_in_parts(
        lambda i: in_buckets.where(F.col("part") == i).select(*counts).repartition(partitions, "bucket").sortWithinPartitions("bucket")
        .mapInArrow(_learned(places), f"{_LEXICON}, n long, distinct long"),
        _PARTS, "pitman_yor",
    )
    n, distinct = lexicon.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    ends = texts.where("not held_out").count()
    total, distinct = n + ends, distinct + (ends > 0)

    states, per_context = _learn(lexicon)
    model = spark.sparkContext.broadcast(states)
    learned = lexicon.select(*counts, "listed").unionByName(per_context, allowMissingColumns=True)
    sums = stored_in_parts(
        lambda i: in_buckets.where(F.col("part") == i).drop("part").unionByName(learned.where(part == i), allowMissingColumns=True)
        .repartition(partitions, "bucket").sortWithinPartitions("bucket", "block").mapInArrow(_score(model), _SUMS)
        .groupBy("block").applyInArrow(_add_buckets, _SUMS),
        _PARTS, "pitman_yor",
    )
    rows = parcels.where("part = -1").select("block", "bucket", F.col("words").alias("text"), F.col("pairs").alias("n_words"))
    sums = sums.unionByName(rows, allowMissingColumns=True)
    by_text = sums.groupBy("block").applyInArrow(_add_up, "row long, n_words long, n_known long, base double, score double")
    by_text = by_text.groupBy("row").agg(*[F.max(c).alias(c) for c in ("n_words", "n_known", "base", "score")])  # repeated rows are alike
    end = (ends + 0.5) / (total + 1)
    words, zero = F.coalesce("n_words", F.lit(0)), F.lit(0.0)
    tokens = words + 1
    return texts.join(by_text, "row", "left").select(
        "doc_id", "held_out", tokens.alias("n_tokens"),
        (F.coalesce("n_known", F.lit(0)) + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.coalesce("base", zero) + float(np.log10(ends + 1)) - tokens * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.coalesce("score", zero) + words * float(np.log10(1 - end)) + float(np.log10(end))).alias("score"),
    )
