"""Token counts by a finite-state transducer compiled from a byte-pair vocabulary.

Reading a piece of text (a word with its leading space, a number, a run of signs or white
space) character by character, the transducer keeps the longest suffix that can still grow
into a token, and for each place in it the last token of the text up to there. That is
finite and fixes the next step, so every transition carries a count: by how many tokens the
encoding grows or shrinks. States are compiled when a text first reaches them.

Every piece starts in the first state, so a piece's map from entry state to exit state and
count comes down to one number, and a prefix sum over the pieces composes them for all
texts of a batch at once.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldboard.llm.words import mixed, slices

#: States and pieces kept at a time; beyond that they are compiled or counted anew when met.
MAX_STATES = 200_000
MAX_PIECES = 500_000
_LETTER, _NUMBER, _SIGN, _SPACE = range(4)
_PLACE = np.random.default_rng(7).integers(1, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point: letter, number, other sign or white space."""
    kinds = np.full(sys.maxunicode + 1, _SIGN, np.uint8)
    for c in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(c))[0]
        if kind in "LN":
            kinds[c] = _LETTER if kind == "L" else _NUMBER
    kinds[[9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _SPACE
    return kinds


def piece_starts(text: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where pieces start in the code points of texts laid end to end; ``rows`` are the texts' bounds."""
    n = len(text)
    kind = _kinds()[text]
    first = np.zeros(n, bool)
    first[rows[:-1][rows[:-1] < n]] = True
    last = np.zeros(n, bool)
    last[rows[1:][rows[1:] > 0] - 1] = True
    before = np.concatenate(([_SIGN], kind[:-1]))
    after = np.concatenate((kind[1:], [_SIGN]))
    space, was_space = kind == _SPACE, before == _SPACE
    after_blank = np.concatenate(([False], text[:-1] == 32))
    # White space up to the last character is one piece; the last is its own, or leads the next word if it is a blank.
    start = first | np.where(space, ~was_space | (~last & (after != _SPACE)), np.where(was_space, ~after_blank, kind != before))
    # 's 't 'm 'd 're 've 'll are pieces where no sign or blank stands before them.
    at = np.flatnonzero((text == 39) & start)
    if len(at):
        end = rows[np.searchsorted(rows, at, "right")]
        one = np.where(at + 1 < end, text[np.minimum(at + 1, n - 1)], 0)
        two = np.where(at + 2 < end, text[np.minimum(at + 2, n - 1)], 0)
        size = np.where(np.isin(one, [ord(c) for c in "stmd"]), 2, 0)
        for a, b in ("re", "ve", "ll"):
            size = np.where((one == ord(a)) & (two == ord(b)), 3, size)
        at, size = at[size > 0], size[size > 0]
        start[at + 1] = False
        ends = at + size
        start[ends[ends < n]] = True
    return np.flatnonzero(start)


def byte_letters() -> str:
    """The letter that stands for each byte in byte-level vocabularies: itself if it is visible."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return "".join(chr(b if b in visible else next(hidden)) for b in range(256))


class TokenTransducer:
    """Counts the tokens of one piece by walking transitions ``(state, letter) -> (state, count)``."""

    def __init__(self, vocabulary: dict):
        model = vocabulary["model"]
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.rank = {pair: i for i, pair in enumerate(pairs)}
        self.tokens = set(model["vocab"])
        self.special = [t["content"] for t in vocabulary["added_tokens"]]
        self.growing = {t[:i] for t in self.tokens for i in range(1, len(t))}
        self.letters = byte_letters()
        self.fits: dict[tuple[str, str], bool] = {}
        self.pieces: dict[int, int] = {}
        self._reset()

    def _reset(self) -> None:
        self.states = [("", (("", 0),))]
        self.number = {self.states[0]: 0}
        self.steps: dict[tuple[int, str], tuple[int, int]] = {}

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether the merges turn the text of two tokens into just these two."""
        known = self.fits.get((left, right))
        if known is None:
            parts = list(left + right)
            while len(parts) > 1:
                best = min(zip(parts, parts[1:]), key=lambda p: self.rank.get(p, len(self.rank)))
                if best not in self.rank:
                    break
                out, i = [], 0
                while i < len(parts):
                    both = tuple(parts[i : i + 2]) == best
                    out.append(parts[i] + parts[i + 1] if both else parts[i])
                    i += 1 + both
                parts = out
            known = self.fits[left, right] = parts == ([left, right] if left else [right])
        return known

    def _compile(self, state: int, letter: str) -> tuple[int, int]:
        suffix, ends = self.states[state]
        suffix += letter
        for i, (token_before, count) in enumerate(ends):
            token = suffix[i:]
            if token in self.tokens and self._stay_apart(token_before, token):
                break
        grown = count + 1
        ends = (*ends, (token, grown))
        keep = next(i for i in range(len(suffix) + 1) if suffix[i:] in self.growing or i == len(suffix))
        new = (suffix[keep:], tuple((t, c - grown) for t, c in ends[keep:]))
        to = self.number.get(new)
        if to is None:
            to = self.number[new] = len(self.states)
            self.states.append(new)
        self.steps[state, letter] = to, grown
        return to, grown

    def count(self, piece: str) -> int:
        if len(self.states) > MAX_STATES:
            self._reset()
        if len(self.fits) > MAX_PIECES:
            self.fits.clear()
        state = total = 0
        for letter in piece.encode().decode("latin-1").translate(self.letters):
            state, more = self.steps.get((state, letter)) or self._compile(state, letter)
            total += more
        return total


@lru_cache(1)
def _compiled(vocabulary: str) -> TokenTransducer:
    """One transducer for all tasks of a worker process."""
    return TokenTransducer(json.loads(vocabulary))


def _count(vocabulary):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _compiled(vocabulary.value)
        known = transducer.pieces
        for batch in batches:
            for part in slices(batch):
                texts, owner, counts = [], [], np.zeros(part.num_rows, np.int64)
                for row, text in enumerate(part.column("text").to_pylist()):
                    pieces = [text or ""]
                    for special in transducer.special:
                        pieces = [p for piece in pieces for p in piece.split(special)]
                    counts[row] = len(pieces) - 1
                    texts += pieces
                    owner += [row] * len(pieces)
                joined = "".join(texts)
                if joined:
                    rows = np.cumsum([0, *map(len, texts)])
                    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
                    start = piece_starts(points, rows)
                    size = np.diff(np.append(start, len(points)))
                    place = np.arange(len(points)) - np.repeat(start, size)
                    factor = _PLACE[place & 4095] * (2 * (place >> 12) + 1).astype(np.uint64)  # one for every place
                    h = mixed(np.add.reduceat((points + np.uint64(1)) * factor, start) + size.astype(np.uint64))
                    pieces, at, which = np.unique(h, return_index=True, return_inverse=True)
                    number = [known.get(p) for p in pieces.tolist()]
                    for i in [i for i, n in enumerate(number) if n is None]:
                        a = int(start[at[i]])
                        number[i] = known[int(pieces[i])] = transducer.count(joined[a : a + int(size[at[i]])])
                    if len(known) > MAX_PIECES:
                        known.clear()
                    so_far = np.concatenate(([0], np.cumsum(np.array(number)[which])))
                    bounds = np.searchsorted(start, rows)
                    np.add.at(counts, owner, so_far[bounds[1:]] - so_far[bounds[:-1]])
                fields = [f for f in part.schema if f.name != "text"]
                yield pa.RecordBatch.from_arrays([*[part.column(f.name) for f in fields], pa.array(counts)], names=[*[f.name for f in fields], "n_tokens"])

    return count


def count_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``docs`` with ``n_tokens`` in place of the text, counted over whole texts.

    ``vocabulary_file`` is a byte-level BPE vocabulary in JSON form with merges, on the machine
    that starts the job. Special tokens written out in a text count as one. A null text has none.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    rest = docs.drop("text", "n_tokens").withColumn("n_tokens", F.lit(0).cast("long")).schema
    return docs.select(*[c for c in docs.columns if c != "n_tokens"]).mapInArrow(_count(vocabulary), rest)
