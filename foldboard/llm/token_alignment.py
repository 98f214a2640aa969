"""Alignment of two tokenizers over the same texts.

Both token lists of a text end at byte offsets in the same bytes. Where a token of each ends
at one offset, the two are linked and the text is cut; between cuts lie the smallest groups of
tokens that stand for the same bytes. Finding the cuts is a merge of two sorted lists. One
state vector holds a place in both lists for every text of a batch, each step moves all of
them, and finished ones are dropped from the vector. Long texts take several places, one for
each stretch of bytes, so that they don't keep the vector going alone.

The shorter token of a link is the end of the longer one. The possible links follow from the
two vocabularies alone, so their counts over all texts stay small enough to send to every task.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldboard.llm.token_counts import byte_letters
from foldboard.llm.words import slices

#: Bytes of text that one place in the state vector covers.
STRETCH = 1024
#: Bytes of text encoded at a time; token lists take about 50 times as much.
_SLICE_BYTES = 1 << 20


class Vocabulary(NamedTuple):
    """How one tokenizer encodes texts, and the bytes of each of its tokens."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]


#: How byte-level tokenizers of this kind cut texts before they merge bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_BLANK = re.compile(r"\s{9999}")


@lru_cache(1)
def _tokenizer(model: bytes):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.encode_special_tokens = True
    return tokenizer


@lru_cache(4)
def byte_level(model: bytes) -> Vocabulary:
    """A byte-level tokenizer from the content of its JSON file; special strings in a text are plain text.

    tiktoken gives the same ids as the file's own library in a fifth of its time if the ids rise
    with the order of merges. It can't read very long white space, which goes to that library.
    """
    from tiktoken import Encoding

    content = json.loads(model)
    vocabulary, special = content["model"]["vocab"], {t["content"] for t in content["added_tokens"]}
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in content["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("token ids must rise with the order of merges")
    byte_of = {letter: b for b, letter in enumerate(byte_letters())}
    ids = {bytes(byte_of[c] for c in name): i for name, i in vocabulary.items() if name not in special}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in ids.items():
        tokens[i] = token
    fast = Encoding("byte-level", pat_str=_PATTERN, mergeable_ranks=ids, special_tokens={})

    def encode(texts: list[str]) -> list[list[int]]:
        long = [len(t) > 9999 and _LONG_BLANK.search(t) for t in texts]
        return [_tokenizer(model).encode(t, add_special_tokens=False).ids if x else fast.encode_ordinary(t) for t, x in zip(texts, long)]

    return Vocabulary(encode, tokens)


@lru_cache(4)
def pieces(model: bytes) -> Vocabulary:
    """A sentence-piece tokenizer from the content of its model file."""
    from sentencepiece import SentencePieceProcessor

    tokenizer = SentencePieceProcessor(model_proto=model)
    names = [tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size())]
    tokens = [bytes([int(n[3:-1], 16)]) if tokenizer.is_byte(i) else n.replace("\u2581", " ").encode() for i, n in enumerate(names)]
    return Vocabulary(lambda texts: tokenizer.encode(texts, num_threads=1), tokens)


def possible_links(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """All pairs of tokens of which one ends with the other, as sorted codes: place in ``a`` << 32 | place in ``b``."""
    codes = set()
    for longer, shorter, high, low in ((a, b, 32, 0), (b, a, 0, 32)):
        places: dict[bytes, list[int]] = {}
        for j, token in enumerate(shorter):
            places.setdefault(token, []).append(j)
        for i, token in enumerate(longer):
            codes.update(i << high | j << low for k in range(len(token)) for j in places.get(token[k:], ()))
    return np.array(sorted(codes), np.int64)


def common_ends(a: np.ndarray, b: np.ndarray, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the rising lists ``a`` and ``b`` of the values they share.

    ``stretches`` are the values at which one place in the state vector takes over from another.
    """
    in_a, in_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    i, j = np.searchsorted(a, stretches, "right"), np.searchsorted(b, stretches, "right")
    state = np.stack([i[:-1], j[:-1], i[1:], j[1:]])
    while True:
        state = state[:, (state[0] < state[2]) & (state[1] < state[3])]
        if not state.size:
            return np.flatnonzero(in_a), np.flatnonzero(in_b)
        i, j = state[:2]
        end_a, end_b = a[i], b[j]
        in_a[i[end_a == end_b]] = True
        in_b[j[end_a == end_b]] = True
        i += end_a <= end_b
        j += end_b <= end_a


class _Tokens:
    """The tokens of one tokenizer for all texts of a batch, one text after another."""

    def __init__(self, vocabulary: Vocabulary, ids: list[list[int]]):
        self.counts = np.array(list(map(len, ids)), np.int64)
        self.ids = np.concatenate([np.array(text, np.int64) for text in ids])
        self.ends = np.cumsum(np.array(list(map(len, vocabulary.tokens)), np.int64)[self.ids])


def _spelled(vocabulary: Vocabulary, ids: list[int], text: bytes) -> bool:
    return b"".join(map(vocabulary.tokens.__getitem__, ids)) == text


def _written(tokens: _Tokens, cuts: np.ndarray, at: np.ndarray, end: str, out: np.ndarray) -> None:
    """Write ids into the rows ``at`` of ``out``, each followed by a comma or, at a cut, by ``end``."""
    highest = int(tokens.ids.max(initial=0))
    width = len(str(highest))
    names = np.arange(highest + 1).astype(f"S{width}")
    out[at, :width] = names.view(np.uint8).reshape(-1, width)[tokens.ids]
    out[at, -1] = ord(",")
    out[at[cuts], -1] = ord(end)


def _groups(a: _Tokens, b: _Tokens, cut_a: np.ndarray, cut_b: np.ndarray) -> pa.Array:
    """The groups of every text as a string."""
    before_a, before_b = np.append(0, cut_a + 1), np.append(0, cut_b + 1)
    group_a = np.repeat(np.arange(len(cut_a)), np.diff(before_a))
    group_b = np.repeat(np.arange(len(cut_b)), np.diff(before_b))
    highest = max(int(a.ids.max(initial=0)), int(b.ids.max(initial=0)))
    out = np.zeros((len(a.ids) + len(b.ids), len(str(highest)) + 1), np.uint8)
    _written(a, cut_a, np.arange(len(a.ids)) + before_b[group_a], "|", out)
    _written(b, cut_b, np.arange(len(b.ids)) + before_a[group_b + 1], ";", out)
    rows = np.cumsum(a.counts + b.counts)
    out[rows[rows > 0] - 1, -1] = 0
    sizes = np.append(0, np.cumsum(np.count_nonzero(out, axis=1)))
    offsets = sizes[np.append(0, rows)].astype(np.int64)
    text = out[out != 0]
    return pa.LargeStringArray.from_buffers(len(rows), pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())


def _aligned(texts: list[str | None], a: Vocabulary, b: Vocabulary, links: np.ndarray) -> dict[str, pa.Array]:
    whole = [" " + text if text else "" for text in texts]
    ids_a, ids_b = a.encode(whole), b.encode([text or "" for text in texts])
    for row, text in enumerate(whole):
        spelled = text.encode()
        if not (text and _spelled(a, ids_a[row], spelled) and _spelled(b, ids_b[row], spelled)):
            ids_a[row], ids_b[row], whole[row] = [], [], ""
    of_a, of_b = _Tokens(a, ids_a), _Tokens(b, ids_b)
    last = int(of_a.ends[-1]) if len(of_a.ends) else 0
    cut_a, cut_b = common_ends(of_a.ends, of_b.ends, np.append(np.arange(0, last, STRETCH), last))
    rows = np.append(0, np.cumsum(of_a.counts))
    bounds = np.searchsorted(cut_a, rows)
    places = np.searchsorted(links, of_a.ids[cut_a] << 32 | of_b.ids[cut_b]).astype(np.int32)
    cuts = pa.array(np.diff(bounds))
    return {
        "n_a": pa.array(of_a.counts), "n_b": pa.array(of_b.counts), "n_groups": cuts, "n_links": cuts,
        "groups": _groups(of_a, of_b, cut_a, cut_b), "links": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(places)),
    }


class Aligner:
    """Aligns the tokens of a byte-level tokenizer (A, a JSON file) and a sentence-piece model (B).

    The files are read where the job starts and sent to the tasks, as is the list of links that
    their vocabularies allow.
    """

    def __init__(self, a_file: str, b_file: str):
        self.models = []
        for path in (a_file, b_file):
            with open(path, "rb") as f:
                self.models.append(f.read())
        self.possible = possible_links(byte_level(self.models[0]).tokens, pieces(self.models[1]).tokens)

    def align(self, docs: DataFrame) -> DataFrame:
        """``docs`` with the aligned tokens of each whole ``text`` in place of the text.

        - ``n_a, n_b, n_groups, n_links``: tokens of A, which reads the text after a space, and of
          B, which adds that space itself; groups between cuts; pairs of tokens that end together
        - ``groups``: the token ids of every group, as in ``a1,a2|b1;a3|b2,b3``
        - ``links``: the place of every linked pair in ``possible``, in text order

        Null and empty texts, and those that either tokenizer's tokens don't spell byte by byte,
        have no tokens. Columns named like the new ones are replaced, all others stay.
        """
        new = {c: F.lit(0).cast("long") for c in ("n_a", "n_b", "n_groups", "n_links")}
        new |= {"groups": F.lit(""), "links": F.expr("cast(array() as array<int>)")}
        old = [c for c in docs.columns if c not in new]
        schema = docs.select(*[F.col(f"`{c}`") for c in old if c != "text"]).withColumns(new).schema
        sent = docs.sparkSession.sparkContext.broadcast((*self.models, self.possible))

        def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            a, b, links = sent.value
            for batch in batches:
                for part in slices(batch, size=_SLICE_BYTES):
                    found = _aligned(part.column("text").to_pylist(), byte_level(a), pieces(b), links)
                    columns = [found[f.name] if f.name in found else part.column(f.name) for f in schema]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        return docs.select(*[F.col(f"`{c}`") for c in old]).mapInArrow(align, schema)

    def weigh(self, aligned: DataFrame) -> DataFrame:
        """``aligned`` with how common its links are, in place of ``links``.

        A pair of token ids counts as often as it is linked anywhere in ``aligned``, which is read
        twice. ``count_sum`` adds up the counts of a text's links; ``n_best`` are links whose pair is
        the most common one of its B id, ties included. At most ``len(possible)`` counts, a few
        numbers per vocabulary entry, pass through the driver.
        """
        totals = np.zeros(len(self.possible), np.int64)
        counted = aligned.select(F.explode("links").alias("place")).groupBy("place").count().toArrow()
        totals[counted["place"].to_numpy()] = counted["count"].to_numpy()
        id_b = self.possible & 0xFFFFFFFF
        highest = np.zeros(int(id_b.max(initial=0)) + 1, np.int64)
        np.maximum.at(highest, id_b, totals)
        sent = aligned.sparkSession.sparkContext.broadcast((totals, totals == highest[id_b]))
        old = [c for c in aligned.columns if c not in ("n_best", "count_sum")]
        kept = aligned.select(*[F.col(f"`{c}`") for c in old if c != "links"])
        schema = kept.withColumns({c: F.lit(0).cast("long") for c in ("n_best", "count_sum")}).schema

        def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, best = sent.value
            for batch in batches:
                links = batch.column("links")
                rows = np.append(0, np.cumsum(links.value_lengths().to_numpy()))
                places = links.flatten().to_numpy()
                sums = [np.append(0, np.cumsum(of[places]))[rows] for of in (best, total)]
                columns = [batch.column(c) for c in schema.names[:-2]]
                yield pa.RecordBatch.from_arrays([*columns, *[pa.array(np.diff(s)) for s in sums]], names=schema.names)

        return aligned.select(*[F.col(f"`{c}`") for c in old]).mapInArrow(weigh, schema)
