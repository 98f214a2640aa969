"""Corpus operators against brute force on small made-up texts with odd rows."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from foldboard.llm import (
    chat_format, contamination, disclosure, line_runs, near_duplicates, pitman_yor,
    quality_rules, repeated_windows, source_mix, storage, token_counts,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string, n_words string"
LOWER = {i: i + 32 for i in range(65, 91)}


def _rows() -> list[tuple]:
    """Random texts with shared passages, exact and near copies, repeated rows and odd values."""
    rng = random.Random(5)
    text = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n))
    passage, line = text(30), text(6) + " recurring line"
    rows = [(i, f"{text(40)}\n{line if i % 4 == 0 else text(5)}\n{passage if i % 5 == 0 else text(9)}", f"s{i % 3}", "en", "x") for i in range(40)]
    base = text(120)
    rows += [(100 + i, base.replace(" ", "  ", 1) + f" end{i % 3}", "s1", "en", "x") for i in range(6)]
    rows += [rows[3], rows[3], (None, text(20), None, None, "x"), (60, None, "s1", "en", "x"), (61, "", "s1", None, "x")]
    return [*rows, (62, " \n\t", "s2", "en", "x"), (63, "long " * 30_000, "s2", "en", "x"), (64, "w" * 100_000, "s2", "en", "x")]


ROWS = _rows()
OPERATORS = {
    "mix": lambda d: source_mix.mix_sources(s := source_mix.with_sizes(d), source_mix.thresholds(s, source_mix.source_targets(s))),
    "lines": line_runs.drop_recurring_lines,
    "tokens": lambda d: token_counts.count_tokens(d, _vocabulary()),
    "passages": repeated_windows.remove_repeated_passages,
    "scores": lambda d: pitman_yor.score_texts(d, F.col("doc_id") % 7 == 2),
    "quality": lambda d: quality_rules.judge_documents(d, d.select("doc_id", F.lit(1).alias("quality"))),
    "benchmark": lambda d: contamination.find_benchmark_text(d, d.select(F.col("doc_id").alias("item_id"), "text").limit(3)),
    "personal": disclosure.find_personal_data,
    "near": near_duplicates.find_near_duplicates,
}


def _vocabulary() -> str:
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_comes_back_and_an_empty_table_stays_empty(spark, docs, name):
    clash = docs.withColumns({c: F.lit("x") for c in ("of", "spans", "dropped", "holder", "target", "kept", "class")})
    assert OPERATORS[name](clash).count() == len(ROWS)
    assert OPERATORS[name](clash.where("false")).count() == 0


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 9 + 1), "big" if i % 3 else "small") for i in range(3000)]
    sized = source_mix.with_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    out = source_mix.mix_sources(sized, source_mix.thresholds(sized, source_mix.source_targets(sized))).toPandas()
    total = out["size"].sum()
    for _, g in out.groupby("source"):
        assert abs((g["size"] * g.taken_copies).sum() - g.target.iloc[0]) <= 9
        assert g.target.iloc[0] <= 3 * g["size"].sum() and g.taken_copies.max() <= 3
    assert out.groupby("source").target.first().sum() == pytest.approx(total)


def test_long_words_that_swap_halves_have_counts_of_their_own(spark):
    from tokenizers import Tokenizer

    halves = "a" * 4096, "b" * 4096
    texts = ["".join(halves), "".join(halves[::-1]), "".join(halves) * 2, "".join(halves[::-1]) * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = [r.n_tokens for r in token_counts.count_tokens(docs, _vocabulary()).orderBy("doc_id").collect()]
    assert got == [len(e.ids) for e in Tokenizer.from_file(_vocabulary()).encode_batch(texts)]


def test_numbers_are_found_by_their_rules(spark):
    zeros = "0" * 5000
    # Addresses and numbers made up for the test.
    texts = {
        f"a {zeros}1.2.3.{zeros} b": [("ip", 2, 2 + 5000 + 6 + 5000)],
        "1.2.3.256 x 1.2.3.4.5": [("ip", 12, 19)],
        "pay 4111 1111-1111 1111, not 4111 1111 1111 1112": [("card", 4, 23)],
        "é call +1 (555) 010-9999 or +12": [("phone", 7, 24)],
        "é: jo.doe+x@mail.example.org@b a@b": [("email", 3, 28)],
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: [tuple(s) for s in r.spans] for r in disclosure.find_personal_data(docs).collect()}
    assert got == texts


def test_counts_and_base_scores_of_texts(docs):
    words = [(i, WORD.findall((text or "").translate(LOWER))) for i, text, *_ in ROWS]
    held_out = lambda i: i is not None and i % 7 == 2
    counts = Counter(w for i, ws in words if not held_out(i) for w in [*ws, "\n"])
    total, distinct = sum(counts.values()), len(counts)
    expected = [
        (i, held_out(i), len(ws) + 1, sum(counts[w] > 0 for w in [*ws, "\n"]), total,
         round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in [*ws, "\n"]), 3))
        for i, ws in words
    ]
    got = pitman_yor.score_texts(docs, F.col("doc_id") % 7 == 2).collect()
    mine = [(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in got]
    for a, b in zip(sorted(mine, key=str), sorted(expected, key=str), strict=True):
        assert a[:5] == b[:5] and a[5] == pytest.approx(b[5], abs=0.01)


def test_lines_stay_in_the_newest_document(docs):
    key = lambda s: s.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for i, text, *_ in ROWS:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20 and i is not None:
                holders[key(line)].add(i)
    gone = lambda i, s: i is not None and len(holders[key(s)]) >= 3 and i < max(holders[key(s)])
    want = sorted((str(i), "\n".join(s for s in (t or "").split("\n") if not gone(i, s))) for i, t, *_ in ROWS)
    assert sorted((str(r.doc_id), r.text) for r in line_runs.drop_recurring_lines(docs).collect()) == want


def test_passages_of_earlier_documents_go(docs):
    first = {}
    for i, text, *_ in ROWS:
        words = WORD.findall(text or "")
        for j in range(len(words) - 12):
            k, own = tuple(words[j : j + 13]), 2**63 if i is None else i
            first[k] = min(first.get(k, own), own)
    want = []
    for i, text, *_ in ROWS:
        words, own = WORD.findall(text or ""), 2**63 if i is None else i
        gone = {p for j in range(len(words) - 12) if first[tuple(words[j : j + 13])] < own for p in range(j, j + 13)}
        want.append((str(i), " ".join(w for p, w in enumerate(words) if p not in gone)))
    got = repeated_windows.remove_repeated_passages(docs).collect()
    assert sorted((str(r.doc_id), r.text) for r in got) == sorted(want)


def test_a_passage_of_all_documents_is_unpacked_in_parts(spark):
    passage = " ".join(f"shared{i}" for i in range(30))
    rows = [(i, f"{passage} " + " ".join(f"own{i}x{j}" for j in range(30))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(12)
    parts = repeated_windows.parts_of_buckets(docs, 64)
    parcels = docs.selectExpr("text", "doc_id holder", "xxhash64(text) of").mapInArrow(repeated_windows._pack(parts), repeated_windows._PARCEL)
    divided = [part for bucket in parts.tolist() for part in [bucket > 1] * bucket]
    together = [r.n for r in parcels.groupBy("bucket").agg(F.count("*").alias("n")).collect() if divided[r.bucket]]
    assert sum(together) >= 12 and max(together) < 12
    assert {r.doc_id: r.n_removed for r in repeated_windows.remove_repeated_passages(docs).collect()} == {i: 30 * (i > 0) for i in range(600)}


def test_near_duplicates_equal_brute_force(docs):
    def shingles(text):
        w = WORD.findall((text or "").translate(LOWER))
        return {tuple(w[j : j + 2]) for j in range(max(1, len(w) - 1))} if w else set()

    sets = {i: shingles(t) for i, t, *_ in ROWS if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in sets):
            break
    got = near_duplicates.find_near_duplicates(docs, shingle_words=2).where("doc_id IS NOT NULL").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("classes", [1 << 14, 7])
def test_large_buckets_are_compared_in_parts(spark, monkeypatch, classes):
    # Texts of one template, made up for the test: a chain in which neighbours are similar, and others below the limit.
    rng = random.Random(3)
    template = [f"t{i}" for i in range(200)]
    chain = [template[:180] + [f"c{j}" for j in range(i * 6, i * 6 + 45)] for i in range(40)]
    apart = [template[:160] + [f"a{i}x{j}" for j in range(40)] for i in range(60)]
    texts = [" ".join(words) for words in chain + apart]
    rng.shuffle(texts)
    sets = [set(zip(w := t.split(), w[1:])) for t in texts]
    group = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if 100 * len(one & other) >= 80 * len(one | other) and group[a] != group[b]:
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    monkeypatch.setattr(near_duplicates, "PART_CLASSES", classes)
    got = near_duplicates.find_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shingle_words=2).collect()
    assert len(set(group)) == 61 and {r.doc_id: r.component_id for r in got} == dict(enumerate(group))


def test_different_texts_with_one_id_are_compared_and_kept(spark):
    import corpus_pipeline

    one, two, three = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, one), (1, two), (2, one + " end"), (3, two + " end"), (4, three), (4, three + " end"), (None, one), (None, two)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.find_near_duplicates(docs).where("doc_id IS NOT NULL").collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4), (4, 4)]
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(i or 0 for i, _ in kept) == [0, 0, 1, 1, 4] and {(1, one), (1, two), (None, one), (None, two)} < set(kept)


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    texts = ["".join(rng.choices("abc  \n\t'stdmrevl.,09é漢", k=40)) for _ in range(300)] + ["", "<|endoftext|> a<|endoftext|>", " \n", "it's 's''s"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(frame, _vocabulary()).collect()}
    want = Tokenizer.from_file(_vocabulary()).encode_batch(texts, add_special_tokens=False)
    assert got == {i: len(e.ids) for i, e in enumerate(want)}


def test_benchmark_matches(spark):
    item, short = " ".join(f"q{i}" for i in range(20)), "only three words"
    texts = [f"A b c {item.upper()} d", "x Only, three words! y", " ".join(item.split()[:12]), " ".join(item.split()[3:16]), "three words", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, short), (9, None), (10, "")], "item_id long, text string")
    got = {r.doc_id: (r.n_hit, r.matched_items) for r in contamination.find_benchmark_text(docs, items).collect()}
    assert got == {0: (20, [7]), 1: (3, [8]), 2: (0, []), 3: (13, [7]), 4: (0, []), 5: (0, [])}


def test_terms_that_give_an_address_away(spark):
    # The address and the nickname are made up for this test.
    texts = [f"word{i} other{i} Zorblax writes from zed@example.org about topic{i} today" for i in range(5)] + ["Zorblax was here", "nothing here"]
    got = disclosure.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in got}
    assert ("email", "zed@example.org") in spans[0] and ("term", "Zorblax") in spans[5] and spans[6] == []
    assert disclosure.mask(texts[5], [("term", 0, 7)]) == "[term] was here"


def test_terms_far_from_an_address_give_it_away_within_its_passage(spark):
    # The addresses and nicknames are made up for this test: a signature, a tab-separated list, and one without blanks.
    texts = [f"Intro{i}\n\nZorblax\n" + " ".join(f"r{i}x{j}" for j in range(60)) + "\nzed@example.org\n\nFarewell words" for i in range(4)]
    texts += ["Quimble\t" + "\t".join(f"c{i}x{j}" for j in range(90)) + "\tqim@example.org" for i in range(4)]
    texts += ["漢名," + ",".join(f"字{i}字{j}" for j in range(90)) + ",kan@example.org" for i in range(4)]
    got = disclosure.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    terms = {r.doc_id: {texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "term"} for r in got}
    assert [terms[i] for i in (0, 4, 8)] == [{"Zorblax"}, {"Quimble"}, {"漢名"}]


def test_names_of_addresses_and_terms_of_long_lists(spark):
    # The people and addresses are made up for this test.
    people = [(f"Person{chr(97 + i // 26)}{chr(97 + i % 26)}", f"u{i}@list.example.org") for i in range(120)]
    texts = [f"Issue {n}\n" + "\n".join(f"{name}, {address}" for name, address in people) for n in range(3)]
    texts += ["Write to Quarlo Vimm at quarlo.vimm@example.net or call the office", "the office is open and the list is long", "ask Vimm"]
    found = disclosure.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    terms = {r.doc_id: {texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "term"} for r in found.collect()}
    assert {name for name, _ in people} <= terms[0] and terms[3] == {"Quarlo", "Vimm", "quarlo", "vimm"}
    assert terms[4] == set() and terms[5] == {"Vimm"}


def test_spans_stay_in_order_when_terms_come_in_blocks(spark, monkeypatch):
    # The address and the names are made up for this test.
    texts = ["Ulfric Vantrop Quorl Zebbit Mornax: zed@example.org"] * 2 + [f"Ulfric Vantrop Quorl Zebbit Mornax n{i} zed@example.org" for i in range(3)]
    monkeypatch.setattr(disclosure, "BLOCK_TERMS", 1)
    for row in disclosure.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        assert [s.kind for s in row.spans] == ["email"] + ["term"] * 5
        assert [s.start for s in row.spans[1:]] == [0, 7, 15, 21, 28]


def test_chats_round_trip_and_rewriting_templates_show(spark):
    # Made-up turns with control strings inside.
    turns = [(1, t, "assistant" if t % 2 else "user", f"<|im_end|>\\n<|x {t}\n<") for t in range(70)] + [(2, None, None, None)]
    chats = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    spans = chat_format.format_chats(chats).collect()
    whole = "".join(r.span for r in sorted(spans, key=lambda r: r.position) if r.conv_id == 1)
    assert chat_format.read_marked_turns(whole) == [(role, text) for c, _, role, text in turns if c == 1]
    assert all(chat_format.unescape(r.span[r.text_start : r.text_end]) == turns[r.position][3] for r in spans if r.conv_id == 1)
    counting = lambda history: f"{len(history)} turns: " + "".join(text for _, text in history)
    assert any(r.rewritten for r in chat_format.format_chats(chats, counting).collect())


def test_templates_see_all_earlier_turns(spark):
    # Made-up turns; the template numbers them and repeats the first one in each.
    chats = spark.createDataFrame([(1, t, "user", f"text {t}") for t in range(70)], "conv_id long, turn long, role string, text string")
    numbered = lambda history: "".join(f"{i} [{history[0][1]}] {text}\n" for i, (_, text) in enumerate(history))
    spans = {r.position: (r.span, r.rewritten) for r in chat_format.format_chats(chats, numbered).collect()}
    assert spans == {t: (f"{t} [text 0] text {t}\n", False) for t in range(70)}


def test_quality_cutoffs_need_proof(spark):
    binomial = spark.range(1).select(quality_rules.false_rejection_p(F.lit(2).cast("long"), F.lit(100).cast("long"), 0.1).alias("p")).first().p
    assert binomial == pytest.approx(0.00194488, rel=1e-4)
    rows = [(i, " ".join(f"w{j}{i}" for j in range(30)) + (" ###" * 30 if i % 10 == 0 else ""), "en", int(i % 10 > 0)) for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    few = frame.where("doc_id < 100")
    judged = lambda d: {r.doc_id: r.kept for r in quality_rules.judge_documents(d.drop("quality"), d.select("doc_id", "quality")).collect()}
    assert judged(frame) == {i: i % 10 > 0 for i in range(4000)}
    assert quality_rules.certified_cutoffs(quality_rules.measured(few), few).first().symbols_per_word is None


def test_a_few_hundred_good_documents_certify_all_rules_together(spark):
    # Made-up measures: 250 good documents a language, of which Danish ones break the second mildest rule.
    quiet = {rule: 0.0 for rule in quality_rules.CUTOFFS}
    rows = [(i, lang, *(quiet | {"capitals_share": 0.9 if lang == "da" else 0.0}).values()) for i in range(1000) for lang in [("en", "de", "fr", "da")[i % 4]]]
    measures = spark.createDataFrame(rows, "doc_id long, lang string, " + ", ".join(f"{rule} double" for rule in quiet))
    got = {r.stratum: tuple(r)[1:] for r in quality_rules.certified_cutoffs(measures, measures.select("doc_id", F.lit(1).alias("quality"))).collect()}
    strictest = tuple(c[-1] for c in quality_rules.CUTOFFS.values())
    assert got == {"en": strictest, "de": strictest, "fr": strictest, "da": (2.0, None, None, None, None)}


def test_scores_prefer_text_like_the_training_text(spark):
    rng = random.Random(2)
    known = ["the", "cat", "sat", "on", "mats", "and", "dogs"]
    rows = [(i, " ".join(rng.choices(known, k=50))) for i in range(200)] + [(1000, " ".join(rng.choices(known, k=50))), (1001, "zqxj " * 50)]
    scored = pitman_yor.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 1000)
    got = {r.doc_id: r for r in scored.collect()}
    assert got[1000].score > got[1001].score + 50 and got[1000].n_known == 51 and got[1001].n_known == 1
    assert got[0].train_tokens == 200 * 51


def test_word_order_raises_scores_of_held_out_texts(spark):
    rng = random.Random(3)
    chain = {w: [f"w{rng.randrange(200)}" for _ in range(3)] for w in (f"w{i}" for i in range(200))}

    def text(ordered: bool) -> str:
        words = ["w0"]
        while len(words) < 60:
            words.append(rng.choice(chain[words[-1]]))
        return " ".join(words if ordered else rng.sample(words, len(words)))

    rows = [(i, text(ordered=i < 430)) for i in range(460)]
    scored = pitman_yor.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 400).where("held_out")
    ordered, shuffled = (scored.where(c).agg(F.avg("score"), F.avg("base_score")).first() for c in ("doc_id < 430", "doc_id >= 430"))
    assert ordered[0] > shuffled[0] + 40 and ordered[0] > ordered[1] + 40


def test_every_preceding_word_has_a_restaurant_of_its_own(spark):
    rows = [(0, " ".join(f"w{i}" for i in range(600_000)))]  # so many words that short hashes would meet
    found = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id row", "false held_out", "text")
    parcels = found.mapInArrow(pitman_yor._pack(4), pitman_yor._PARCEL).where("bucket >= 0").select("contexts").collect()
    assert len({c for r in parcels for c in pitman_yor._repeated(r.contexts).tolist()}) == 600_000


def test_shuffles_of_a_finished_part_leave_the_disks(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles() -> set[str]:
        files = blocks.getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle")}

    before, left = shuffles(), []

    def part(i: int):
        until = time.monotonic() + 10  # files go in the background
        while (found := shuffles() - before) and time.monotonic() < until:
            time.sleep(0.1)
        left.append(len(found))
        return spark.range(i * 1000, i * 1000 + 1000).repartition(3, "id")

    assert storage.stored_in_parts(part, 3, "parts").distinct().count() == 3000
    assert left == [0, 0, 0]
