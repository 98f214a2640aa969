"""Personal data: entities found by pattern, and terms that give them away.

Addresses and numbers are found by pattern. A term discloses an entity when reading it leaves
little doubt about the entity: ``-log2 P(entity | term)`` is at most ``MAX_DOUBT`` bits. The
probability is the share of the term's occurrences in the corpus that stand in a passage with
the entity; those inside addresses and numbers do not count. Blank lines part passages, so a signature or a list is whole. For most terms this takes
``MIN_CONTEXTS`` different passages (so copies of one prove nothing). A term that is also a name
in an e-mail address, before its @, needs one, so people who are mentioned once are covered
too. Such terms are marked wherever they occur, and can be masked together with the entities.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from foldboard.llm.storage import stored
from foldboard.llm.words import ALPHANUMERIC, hash_words, slices, split_words

KINDS = ("email", "ip", "card", "phone", "term")
MIN_CONTEXTS = 3
MAX_DOUBT = 1.0
#: Letters, or bytes of other characters, that a name in an address has at least.
MIN_NAME = 3
#: Disclosing terms that a task holds at a time.
BLOCK_TERMS = 200_000

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_BLANK_LINE = re.compile(r"\n[^\S\n]*\n")
_NEAR = "kind long, passage long, entity long, term long, n long"
_TERM, _INSIDE, _ENTITY, _NAME = range(4)  # a term of a passage outside of entities, one inside any, an entity, and a name in its address
_SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        else:
            free = max(free, at)
        at = text.find("@", max(free, at + 1))


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _without_zeros(address: str) -> list[str]:
    """The parts of an address without leading zeros; Python refuses to read thousands of digits."""
    return [part.lstrip("0") for part in address.split(".")]


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def entities(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of addresses and numbers, by kind and start; ends are exclusive."""
    found = [("email", *span) for span in _emails(text)]
    if re.search("[0-9]", text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in _without_zeros(m[0]))]
        for m in _CARD.finditer(text):
            if 13 <= m.end() - m.start() <= 37 and 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _find_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the entities and terms of every passage that holds an entity, and how often they occur."""
    for batch in batches:
        for part in slices(batch):
            texts = [(t, found) for t in part.column("text").to_pylist() if (found := entities(t))]
            inner = split_words(pa.array([t[a:b] for t, found in texts for _, a, b in found], pa.string()), ALPHANUMERIC)
            h = hash_words(inner, lower=True).view(np.int64)
            keys = iter([hash(tuple(h[a:b].tolist())) for a, b in zip(inner.rows, inner.rows[1:])])
            words = split_words(pa.array([t for t, _ in texts], pa.string()), ALPHANUMERIC)
            h, offset, out = hash_words(words, lower=True).view(np.int64), 0, [np.empty((5, 0), np.int64)]
            for text, found in texts:
                size = len(text.encode())
                at = offset + np.append(np.flatnonzero(words.text[offset : offset + size] & 0xC0 != 0x80), size)  # byte of each character
                offset += size
                edges = [0, *[m.end() for m in _BLANK_LINE.finditer(text)], len(text)]
                passages = defaultdict(lambda: (set(), defaultdict(set)))  # words inside entities, and names of each entity
                for kind, start, end in found:
                    inner_words = range(np.searchsorted(words.end, at[start], "right"), np.searchsorted(words.first, at[end]))
                    inside, names = passages[bisect_right(edges, start) - 1]
                    inside.update(inner_words)
                    sign = at[text.index("@", start)] if kind == "email" else 0
                    names[next(keys)].update(int(h[w]) for w in inner_words if words.end[w] <= sign and _is_name(words.text[words.first[w] : words.end[w]]))
                for i, (inside, names) in passages.items():
                    a, b = np.searchsorted(words.first, at[edges[i : i + 2]]).tolist()
                    passage = hash((*h[a:b].tolist(), *sorted(w - a for w in inside), *sorted(names)))
                    inside = np.array(sorted(inside), np.int64)
                    out += [_counted(_TERM, passage, 0, np.delete(h[a:b], inside - a)), _counted(_INSIDE, passage, 0, h[inside])]
                    for entity, own in names.items():
                        out += [np.array([[_ENTITY], [passage], [entity], [0], [1]]), _counted(_NAME, passage, entity, np.array([*own], np.int64))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.hstack(out)], names=[c.split()[0] for c in _NEAR.split(", ")])


def _is_name(word: np.ndarray) -> bool:
    return len(word) >= MIN_NAME and not ((word >= 48) & (word < 58)).any()


def _counted(kind: int, passage: int, entity: int, terms: np.ndarray) -> np.ndarray:
    terms, n = np.unique(terms, return_counts=True)
    return np.stack([np.full(len(terms), kind), np.full(len(terms), passage), np.full(len(terms), entity), terms, n])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        every = [hash_words(split_words(part.column("text"), ALPHANUMERIC), lower=True) for part in slices(batch)]
        terms, counts = np.unique(np.concatenate(every), return_counts=True) if every else (np.empty(0, np.uint64), np.empty(0, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts.astype(np.int64))], names=["term", "n"])


def disclosing_terms(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Hashes of terms that give an entity away, from entities' passages and the whole corpus.

    Entities that stand in the same passages, like those of a list, are counted as one group, and
    only terms that are mostly found beside entities are paired with groups. So a long list gives
    about one pair for each of its terms, not one for each term and entity.
    """
    near = stored(found.groupBy("kind", "passage", "entity", "term").agg(F.sum("n").alias("n")), "disclosure")
    of_kind = lambda kind: near.where(F.col("kind") == kind).drop("kind")
    terms, holders = of_kind(_TERM).drop("entity"), of_kind(_ENTITY).select("passage", "entity")

    same = F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64("passage")), F.bit_xor(F.xxhash64("passage", F.lit(1)))).alias("group")
    members = holders.groupBy("entity").agg(same, F.count("*").alias("passages")).where(F.col("passages") >= MIN_CONTEXTS)
    places = stored(holders.join(members, "entity").select("passage", "group").distinct(), "disclosure")
    often = F.count("*") >= MIN_CONTEXTS
    seen = terms.join(places.select("passage").distinct(), "passage").groupBy("term").agg(F.sum("n").alias("seen"), often.alias("often"))
    names = of_kind(_NAME).drop("n").join(terms, ["passage", "term"]).groupBy("term", "entity").agg(F.sum("n").alias("together"))
    wanted = seen.where("often").select("term", "seen").unionByName(names.select("term", F.lit(0).cast("long").alias("seen")))
    wanted = stored(wanted.groupBy("term").agg(F.max("seen").alias("seen")), "disclosure")

    counts = docs.select("text").mapInArrow(_count_terms, "term long, n long").unionByName(of_kind(_INSIDE).select("term", (-F.col("n")).alias("n")))
    total = counts.join(wanted.select("term"), "term", "left_semi").groupBy("term").agg(F.sum("n").alias("total"))
    total = stored(total.join(wanted, "term"), "disclosure")
    certain = lambda together: -F.log2(F.col(together) / F.col("total")) <= MAX_DOUBT

    likely = terms.join(total.where((F.col("seen") > 0) & certain("seen")).select("term", "total"), "term").join(places, "passage")
    linked = likely.groupBy("term", "group", "total").agg(F.sum("n").alias("together"), often.alias("often")).where(F.col("often") & certain("together"))
    return linked.select("term").unionAll(names.join(total, "term").where(certain("together")).select("term")).distinct()


def _mark(terms, first_pass: bool):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = terms.value
        for batch in batches:
            for part in slices(batch):
                texts, spans = part.column("text").to_pylist(), part.column("spans").to_pylist()
                if first_pass:
                    spans = [[dict(zip(("kind", "start", "end"), s)) for s in entities(t)] for t in texts]
                if len(wanted):
                    words = split_words(part.column("text"), ALPHANUMERIC)
                    hits = np.flatnonzero(np.isin(hash_words(words, lower=True), wanted))
                    offsets = np.cumsum([0] + [len(t.encode()) for t in texts])
                    characters = np.append(0, np.cumsum(words.text & 0xC0 != 0x80))  # before each byte
                    for word, row in zip(hits.tolist(), (np.searchsorted(words.rows, hits, "right") - 1).tolist()):
                        a, b = int(words.first[word]), int(words.end[word])
                        start, end = (characters[[a, b]] - characters[offsets[row]]).tolist()
                        spans[row].append({"kind": "term", "start": start, "end": end})
                if not first_pass:  # earlier blocks have left terms of their own
                    spans = [sorted(found, key=lambda s: (KINDS.index(s["kind"]), s["start"])) for found in spans]
                at = part.schema.get_field_index("spans")
                yield part.set_column(at, part.schema.field(at), pa.array(spans, part.schema.field(at).type))

    return mark


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: kind, start and end (characters, exclusive) of what identifies people.

    Spans stand by kind in the order of ``KINDS``; those of one kind do not overlap, those of
    different kinds may. A null text becomes an empty one and has no spans.
    """
    docs = docs.drop("spans").withColumn("text", F.coalesce("text", F.lit("")))
    found = docs.select("text").where(F.col("text").rlike("[0-9@]")).mapInArrow(_find_entities, _NEAR)
    terms = stored(disclosing_terms(found, docs), "disclosure")
    sc, held, marked = docs.sparkSession.sparkContext, [], None

    def with_block() -> DataFrame:
        df = docs.withColumn("spans", F.expr(f"cast(array() as {_SPANS})")) if marked is None else stored(marked, "disclosure")
        return df.mapInArrow(_mark(sc.broadcast(np.array(held, np.int64).view(np.uint64)), marked is None), df.schema)

    for row in terms.toLocalIterator():
        held.append(row.term)
        if len(held) == BLOCK_TERMS:
            marked, held = with_block(), []
    return with_block() if held or marked is None else marked


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


@F.udf(StringType())
def masked(text, spans):
    """Column form of ``mask``, for the texts and spans of ``find_personal_data``."""
    return mask(text, [tuple(s) for s in spans])
