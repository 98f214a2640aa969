"""Collocations against counts of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from foldboard.llm import phrases

LOWER = {i: i + 32 for i in range(65, 91)}


def _rows() -> list[tuple]:
    rng = random.Random(4)
    rows = []
    for i in range(400):
        words = rng.choices(["of", "the", "Sea", "of the", "new york city", "É", "la la la la la la la", "rare%d" % i], k=30)
        rows.append((i, "".join(w + rng.choice([" ", " ", "\t ", ", ", "\n", ". "]) for w in words), rng.choice(["en", "de", None])))
    odd = [(1, None, "en"), (1, "", "en"), (2, " ,. ", "xx"), (3, "the sea " * 20_000, "fr"), (3, "z" * 50_000, "en"), rows[0], rows[0]]
    return rows + odd + [(9, "end of the", "und")]


def _expected(rows: list[tuple], min_count: int, limit: int) -> list[tuple]:
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        total = sum(n for phrase, n in f.items() if len(phrase) == 1)
        common = {phrase: n for phrase, n in f.items() if len(phrase) > 1 and n >= min_count}
        inside = {p[i : i + k] for p, n in common.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if n >= f[p[i : i + k]]}
        ranked = []
        for p in common.keys() - inside:
            score, k = min((1000 * f[p] * total // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -n, a, b, total, -s) for i, (s, n, p, a, b) in enumerate(sorted(ranked)[:limit], 1)]
    return sorted(out)


def test_equals_counts_of_every_phrase(spark):
    rows = _rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, w1 string, n int").repartition(3)
    for min_count, limit in ((20, 7), (3, 2000)):
        assert sorted(map(tuple, phrases.find_phrases(docs, min_count, limit).collect())) == _expected(rows, min_count, limit)


def test_products_beyond_64_bits_are_exact(spark):
    n = 3_000_000_000_000
    phrase = spark.createDataFrame([([1, 2], n - 1)], "phrase array<long>, n long")
    parts = spark.createDataFrame([([1], n), ([2], n + 7)], "phrase array<long>, n long")
    totals = spark.createDataFrame([(1, "en", 10**14 + 1)], "phrase long, lang string, words long")
    assert phrases._weakest_cuts(phrase, parts, totals).first().score == 1000 * (n - 1) * (10**14 + 1) // (n * (n + 7))


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.find_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_a_task_sends_an_edge_of_several_slices_once(monkeypatch):
    monkeypatch.setattr(phrases, "_SLICE_BYTES", 100)
    texts = pa.RecordBatch.from_pydict({"text": ["a b c d e f " * 5] * 20, "lang_hash": [1] * 20})
    all_pairs = SimpleNamespace(value=np.full(phrases.BITS // 8, 255, np.uint8))
    edges = pa.Table.from_batches(phrases._count_edges(all_pairs)(iter([texts, texts])))
    assert edges.num_rows == 6 + 3  # the last three edges of a text are shorter
    assert sum(edges["n"].to_pylist()) == 40 * 29


def test_an_edge_of_common_words_is_sent_however_rare_its_pairs():
    """So edges grow about as the texts do, not with the number of pairs that become common."""
    texts = pa.RecordBatch.from_pydict({"text": ["a b c", "c a rare b a"], "lang_hash": [1, 1]})
    _, h, _ = phrases._hashed(texts)
    common = np.zeros(phrases.BITS, bool)
    common[(np.delete(h, 5) & np.uint64(phrases.BITS - 1)).astype(np.int64)] = True
    words = SimpleNamespace(value=np.packbits(common, bitorder="little"))
    sent = [batch for share in range(3) for batch in phrases._count_edges(words, share, 3)(iter([texts]))]
    a, b, c = h[:3].view(np.int64).tolist()
    assert {tuple(e.values()) for e in pa.Table.from_batches(sent).to_pylist()} == {(a, b, c, 0, 0, 1), (b, c, 0, 0, 0, 1), (c, a, 0, 0, 0, 1), (b, a, 0, 0, 0, 1)}


def test_counts_carry_over_from_batch_to_batch():
    rows = [(1, 2, 0, 0, 0, 2), (1, 2, 3, 0, 0, 1), (1, 2, 3, 4, 5, 1), (1, 2, 3, 4, 5, 2), (1, 2, 3, 4, 6, 1), (2, 1, 0, 0, 0, 1)]
    batches = [pa.RecordBatch.from_pylist([dict(zip([*phrases._W, "n"], r, strict=True))]) for r in rows]
    found = pa.Table.from_batches(phrases._flows(3)(iter(batches))).to_pylist()
    assert {tuple(r.values()) for r in found} == {(1, 2, 3, 4, 5, 3, 0), (1, 2, 3, 4, 0, 4, 3), (1, 2, 3, 0, 0, 5, 4), (1, 2, 0, 0, 0, 7, 5)}
