"""Aligned tokens of two tokenizers against a plain merge of both token lists."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from foldboard.llm import token_alignment
from foldboard.llm.token_counts import byte_letters

TEXTS = [
    "An unhappily tokenised sentence, isn't it?", "  two  blanks\n\ttab ", "naïve façade 123456 €", "你好 😀 world", None, "", " ",
    "<|endoftext|> and <s> are text here", "a ▁ sign that one tokenizer reads as a blank", "w" * 30_000,
    "the cat " * 5_000, " \n" * 40_000 + "x", "\x00 zero", "An unhappily tokenised sentence, isn't it?",
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _plain(files) -> list[tuple]:
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    letters = byte_letters()
    rows, linked = [], Counter()
    for text in TEXTS:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        spelled_a = [bytes(letters.index(c) for c in a.id_to_token(i)) for i in ids_a]
        names = [(i, b.id_to_piece(i)) for i in ids_b]
        spelled_b = [bytes([int(n[3:5], 16)]) if b.is_byte(i) else n.replace("▁", " ").encode() for i, n in names]
        if not text or {b"".join(spelled_a), b"".join(spelled_b)} != {f" {text}".encode()}:
            rows.append((0, 0, "", []))
            continue
        ends_a, ends_b = np.cumsum(list(map(len, spelled_a))).tolist(), np.cumsum(list(map(len, spelled_b))).tolist()
        place_a, place_b = {e: i for i, e in enumerate(ends_a)}, {e: i for i, e in enumerate(ends_b)}
        groups, links, i, j = [], [], 0, 0
        for end in sorted(place_a.keys() & place_b.keys()):
            x, y = place_a[end] + 1, place_b[end] + 1
            groups.append(",".join(map(str, ids_a[i:x])) + "|" + ",".join(map(str, ids_b[j:y])))
            links.append((ids_a[x - 1], ids_b[y - 1]))
            i, j = x, y
        linked.update(links)
        rows.append((len(ids_a), len(ids_b), ";".join(groups), links))
    highest = {}
    for (_, y), n in linked.items():
        highest[y] = max(n, highest.get(y, 0))
    return [(a, b, len(k), g, sum(linked[x] == highest[x[1]] for x in k), sum(linked[x] for x in k)) for a, b, g, k in rows]


def test_equals_a_plain_merge(spark, files):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `n_a` string").repartition(3)
    aligner = token_alignment.Aligner(*files)
    got = aligner.weigh(aligner.align(docs)).orderBy("doc_id").collect()
    assert [(r.n_a, r.n_b, r.n_links, r.groups, r.n_best, r.count_sum) for r in got] == _plain(files)
    assert all(r.n_groups == r.n_links for r in got)


def test_an_empty_table_stays_empty(spark, files):
    aligner = token_alignment.Aligner(*files)
    aligned = aligner.weigh(aligner.align(spark.createDataFrame([], "text string, `odd name` int")))
    assert aligned.count() == 0 and "odd name" in aligned.columns


def test_common_ends_do_not_depend_on_stretches():
    rng = np.random.default_rng(3)
    a, b = (np.unique(rng.integers(1, 5000, 2000)) for _ in "ab")
    for step in (1, 7, 999, 5000):
        in_a, in_b = token_alignment.common_ends(a, b, np.append(np.arange(0, 5000, step), 5000))
        assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()
