"""Words of whole texts as numpy arrays, cut from Arrow batches without Python strings.

Texts are handled as UTF-8 bytes. The bytes of a non-ASCII character are never ASCII
bytes, so a set of ASCII separators can be looked up byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_AT_ONCE = 1 << 16  # words hashed together, as this takes some 40 bytes for each of theirs


def byte_table(separators: bytes) -> np.ndarray:
    """Which bytes belong to words that ``separators`` part."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Bytes of words between white space, and of runs of letters, digits and non-ASCII characters.
VISIBLE = byte_table(b"\x20\x09\x0a\x0b\x0c\x0d")
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))

_random = np.random.default_rng(20_11)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(1, 2**63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_BYTE = _BYTE.copy()
_LOWER_BYTE[65:91] = _BYTE[97:123]


class Words(NamedTuple):
    """``first`` and ``end`` are byte positions in ``text``; row i has words ``rows[i]`` to ``rows[i + 1]``."""

    text: np.ndarray
    first: np.ndarray
    end: np.ndarray
    rows: np.ndarray

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with about ``size`` bytes of text each; a longer row is a part of its own."""
    start, so_far = 0, 0
    for i, n in enumerate(np.diff(_bytes(batch.column(column))[1])):
        if so_far and so_far + n > size:
            yield batch.slice(start, i - start)
            start, so_far = i, 0
        so_far += int(n)
    if start < batch.num_rows:
        yield batch.slice(start)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins; a null is empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    text = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return text, offsets - offsets[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray = VISIBLE) -> Words:
    text, offsets = _bytes(texts)
    if not len(text):
        return Words(text, np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64))
    inside = word_bytes[text]
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    after[-1], after[:-1] = False, inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(text))]
    before[edges] = False
    after[edges - 1] = False
    first = np.flatnonzero(inside & ~before)
    return Words(text, first, np.flatnonzero(inside & ~after) + 1, np.searchsorted(first, offsets))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_words(words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of every word; with ``lower``, ASCII capitals count as small letters."""
    parts = [_hash(words.text, words.first[i : i + _AT_ONCE], words.end[i : i + _AT_ONCE], lower) for i in range(0, len(words.first), _AT_ONCE)]
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def _hash(text: np.ndarray, first: np.ndarray, end: np.ndarray, lower: bool) -> np.ndarray:
    sizes = end - first
    starts = np.cumsum(sizes) - sizes
    within = np.arange(int(sizes.sum())) - np.repeat(starts, sizes)
    at = np.repeat(first, sizes) + within
    values = (_LOWER_BYTE if lower else _BYTE)[text[at]] * _PLACE[within & 0xFFFF]
    if sizes.max() > 1 << 16:
        values *= (2 * (within >> 16) + 1).astype(np.uint64)
    return mixed(np.add.reduceat(values, starts) + sizes.astype(np.uint64))


def rolling(h: np.ndarray, size: int, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A hash of every ``size`` consecutive values of ``h``."""
    n = len(h) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(factor) + h[i : i + n]
    return mixed(out)
