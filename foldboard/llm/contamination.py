"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton holds every run of words of the normalised items. A document's words are
streamed through it while the length of the longest match that ends at each word is
tracked. Where it reaches ``WINDOW`` words, or a whole item that is shorter, the matched
words are hits. Only stretches whose word pairs all occur in the items are streamed; no
match can contain another pair.

The items are read in blocks of at most ``BLOCK_WORDS`` words. Each block has an
automaton of its own and meets all documents, which is exact because no match spans items.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldboard.llm.storage import stored
from foldboard.llm.words import ALPHANUMERIC, hash_words, rolling, slices, split_words

WINDOW = 13
BLOCK_WORDS = 200_000
_BITS = 22


class ItemAutomaton:
    """Suffix automaton over word hashes; state 0 is the empty match."""

    def __init__(self, items: list[tuple[int | None, np.ndarray]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(i, words.tolist()) for i, words in items if len(words)]
        for _, words in items:
            last = 0
            for w in words:
                last = self._extend(last, w)
        self.windows: dict[int, set] = defaultdict(set)
        self.short: dict[int, list] = defaultdict(list)
        self.shortest = min((min(len(words), WINDOW) for _, words in items), default=WINDOW)
        for item, words in items:
            state = 0
            for n, w in enumerate(words, 1):
                state = self.next[state][w]
                if n >= WINDOW:
                    self.windows[self.suffix(state, WINDOW)].add(item)
            if n < WINDOW:
                self.short[state].append((n, item))
        hashes = [np.array(words, np.uint64) for _, words in items]
        self.seen = np.zeros(1 << _BITS, bool)
        for h in hashes:
            self.seen[rolling(h, min(2, self.shortest)) >> np.uint64(64 - _BITS)] = True

    def _extend(self, last: int, w: int) -> int:
        if w in self.next[last]:
            to = self.next[last][w]
            return to if self.length[to] == self.length[last] + 1 else self._clone(last, w, to)
        new = self._state(self.length[last] + 1, {}, 0)
        while last != -1 and w not in self.next[last]:
            self.next[last][w] = new
            last = self.link[last]
        if last != -1:
            to = self.next[last][w]
            self.link[new] = to if self.length[to] == self.length[last] + 1 else self._clone(last, w, to)
        return new

    def _clone(self, last: int, w: int, to: int) -> int:
        copy = self._state(self.length[last] + 1, dict(self.next[to]), self.link[to])
        self.link[to] = copy
        while last != -1 and self.next[last].get(w) == to:
            self.next[last][w] = copy
            last = self.link[last]
        return copy

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a match that ends in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set]]:
        """(first word, end, items) of every window or short item that occurs."""
        state = length = 0
        for end, w in enumerate(words, 1):
            while state and w not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if w in self.next[state]:
                state = self.next[state][w]
                length += 1
            if length >= WINDOW:
                yield end - WINDOW, end, self.windows[self.suffix(state, WINDOW)]
            above = state if self.short else 0
            while above > 0:
                for size, item in self.short.get(above, ()):
                    if size <= length:
                        yield end - size, end, {item}
                above = self.link[above]

    def stretches(self, h: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(row, first word, end) of stretches in which a match is possible."""
        pair = min(2, self.shortest)
        known = self.seen[rolling(h, pair) >> np.uint64(64 - _BITS)]
        if pair == 2 and len(known):
            ends = rows[(rows > 0) & (rows < len(h))] - 1
            known[ends] = False
        edges = np.flatnonzero(np.diff(np.concatenate(([0], known.view(np.int8), [0]))))
        first, end = edges[::2], edges[1::2] + pair - 1
        for a, b in zip(first.tolist(), end.tolist()):
            if b - a >= self.shortest:
                row = int(np.searchsorted(rows, a, "right")) - 1
                while a < b:  # single words may run on into the next rows
                    stop = min(b, int(rows[row + 1]))
                    if stop > a:
                        yield row, a, stop
                    a, row = max(a, stop), row + 1


def _blocks(benchmark: DataFrame) -> Iterator[ItemAutomaton]:
    items, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        words = hash_words(split_words(pa.array([row.text], pa.string()), ALPHANUMERIC), lower=True)
        if items and size + len(words) > BLOCK_WORDS:
            yield ItemAutomaton(items)
            items, size = [], 0
        items.append((row.item_id, words))
        size += len(words)
    yield ItemAutomaton(items)


def _search(automaton):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = automaton.value
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), ALPHANUMERIC)
                hits = [set(map(tuple, map(dict.values, x))) for x in part.column("matches").to_pylist()]
                items = [set(x) for x in part.column("matched_items").to_pylist()]
                h = hash_words(words, lower=True)
                for row, a, b in own.stretches(h, words.rows):
                    start = a - int(words.rows[row])
                    for first, end, of in own.matches(h[a:b].tolist()):
                        hits[row].add((start + first, start + end))
                        items[row] |= of
                new = {
                    "n_words": np.diff(words.rows),
                    "matches": [[{"first": a, "end": b} for a, b in _merged(x)] for x in hits],
                    "matched_items": [sorted(i for i in x if i is not None) for x in items],
                }
                yield pa.RecordBatch.from_arrays(
                    [pa.array(new[f.name], f.type) if f.name in new else part.column(f.name) for f in part.schema], schema=part.schema
                )

    return search


def _merged(spans: set[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, max_coverage: float = 0.05) -> DataFrame:
    """``docs`` with what each whole text shares with the benchmark items.

    Adds ``n_words``, ``matches`` (spans of word numbers, end exclusive), ``matched_items`` (their
    ids, sorted; items without an id match but are not listed), ``n_hit`` (words in matches) and
    ``contaminated``: hits are at least ``max_coverage`` of the words. Words are runs of letters,
    digits and non-ASCII characters without regard to ASCII case. Null texts and items have none.
    """
    added = docs.withColumns({
        "n_words": F.lit(0).cast("long"),
        "matches": F.expr("cast(array() as array<struct<first:bigint,end:bigint>>)"),
        "matched_items": F.expr("cast(array() as array<bigint>)"),
    })
    before = None
    for automaton in _blocks(benchmark):
        added = added if before is None else stored(before, "contamination")
        before = added.mapInArrow(_search(docs.sparkSession.sparkContext.broadcast(automaton)), added.schema)
    hit = F.aggregate("matches", F.lit(0).cast("long"), lambda n, m: n + m["end"] - m["first"])
    return before.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(max_coverage))
    )
