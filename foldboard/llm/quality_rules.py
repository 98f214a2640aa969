"""Quality rules whose cutoffs are certified on labelled documents.

Every rule rejects documents whose measure exceeds a cutoff. Cutoffs are used only
where labelled good documents prove, by an exact binomial test, that all rules
together wrongly reject at most a set share of good documents. The error level is
divided by the number of strata (Bonferroni). Within a stratum, one fixed sequence
of steps tightens one rule at a time, from the mildest cutoffs on, and the first
step that fails ends the search, so trying several costs no further correction.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldboard.llm.storage import WHITE, WORD, let, stored

#: Words in a window whose repetition counts.
WINDOW = 8
#: Cutoffs of each rule, mildest first.
CUTOFFS = {
    "symbols_per_word": (2.0, 1.0, 0.5, 0.3, 0.2, 0.1, 0.05, 0.02),
    "capitals_share": (0.8, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2),
    "repeated_line_share": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.35),
    "repeated_word_share": (0.9, 0.7, 0.5, 0.3, 0.2, 0.1),
    "stutter_share": (0.9, 0.7, 0.5, 0.3, 0.2, 0.1),
}
#: The rule that each step tightens, and its new cutoff: first all mildest cutoffs, then all second ones, and so on.
STEPS = [(rule, c) for cutoffs in zip_longest(*CUTOFFS.values()) for rule, c in zip(CUTOFFS, cutoffs) if c is not None]

MEASURES = {
    "text", "text_hash", "word_chars", "n_symbols", "capitals", "by_line", "by_word", "lines", "n_dup_lines",
    "n_words", "stutters", "n_repeat_words", "of", "limits", "base_failed", "kept", *CUTOFFS,
}


def _covered(windows: Column) -> Column:
    """Words inside windows whose hash occurs twice or more in ``windows``, by position."""
    paired = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        last = F.size(s) - 1
        twin = lambda e, j: ((j > 0) & (F.get(s, F.greatest(j - 1, F.lit(0)))["h"] == e["h"])) | (
            (j < last) & (F.get(s, F.least(j + 1, last))["h"] == e["h"])
        )
        return F.sort_array(F.transform(F.filter(s, twin), lambda e: e["i"]))

    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    add = lambda a, i: F.struct(
        (a["words"] + i + WINDOW - F.greatest(i, a["end"])).alias("words"), (i + WINDOW).alias("end")
    )
    return F.aggregate(let(paired, repeated), start, add, lambda a: a["words"])


def _word_measures(hashes: Column) -> Column:
    """Measures of one document's word hashes."""

    def measure(h: Column) -> Column:
        n = F.size(h)
        windows = F.when(
            n > WINDOW,
            F.transform(F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])),
        ).otherwise(F.array().cast("array<bigint>"))
        return F.struct(
            n.cast("long").alias("n_words"),
            F.size(F.filter(h, lambda x, i: (i > 0) & (x == F.get(h, F.greatest(i - 1, F.lit(0)))))).alias("stutters"),
            let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered(w)).otherwise(0))
            .cast("long").alias("n_repeat_words"),
        )

    return let(hashes, measure)


def measured(docs: DataFrame) -> DataFrame:
    """Measures of every whole text beside the columns of ``docs`` but its text.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and one
    column for each rule in ``CUTOFFS``. A null text counts as empty; its measures are 0. Columns of
    ``docs`` with the names in ``MEASURES`` are left out.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(WHITE))) > 0)
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return (
        docs.select(
            *[c for c in docs.columns if c not in MEASURES],
            F.xxhash64("text").alias("text_hash"),
            (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
            count("[#*$%&|<>]").alias("n_symbols"),
            count("[A-Z]").alias("capitals"),
            let(lines, lambda x: F.struct(F.size(x).alias("lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("by_line"),
            _word_measures(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))).alias("by_word"),
        )
        .select("*", "by_line.*", "by_word.*").drop("by_line", "by_word")
        .withColumns({
            "symbols_per_word": share("n_symbols", "n_words"),
            "capitals_share": share("capitals", "word_chars"),
            "repeated_line_share": share("n_dup_lines", "lines"),
            "repeated_word_share": share("n_repeat_words", "n_words"),
            "stutter_share": share("stutters", "n_words"),
        })
        .drop("capitals", "lines", "stutters")
    )


def false_rejection_p(rejected: Column, good: Column, risk: float) -> Column:
    """Chance of so few rejections among ``good`` documents if the true share were ``risk``."""
    odds = F.lit(risk / (1 - risk))
    first = good * F.log(F.lit(1 - risk))
    start = F.struct(first.alias("term"), first.alias("total"))

    def add(a: Column, i: Column) -> Column:
        term = a["term"] + F.log((good - i + 1) / i * odds)
        total = F.greatest(a["total"], term) + F.log1p(F.exp(-F.abs(a["total"] - term)))
        return F.struct(term.alias("term"), total.alias("total"))

    steps = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(F.array().cast("array<bigint>"))
    tail = F.aggregate(steps, start, add, lambda a: F.exp(a["total"]))
    return F.when((good > 0) & (rejected < good * risk), tail).otherwise(1.0)


def certified_cutoffs(measures: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.02, level: float = 0.05) -> DataFrame:
    """The strictest certified cutoffs per stratum: ``stratum``, then a column per rule.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). ``risk`` is the largest share of good
    documents that all rules of a stratum may reject together, ``level`` the chance that any
    certificate is wrong. A rule without a certified cutoff is null and rejects nothing.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    first = F.least(*[F.when(F.col(rule) > c, F.lit(i)) for i, (rule, c) in enumerate(STEPS)])
    counts = (
        measures.join(good, "doc_id", "left_semi").select(F.col(stratum).alias("stratum"), first.alias("first")).groupBy("stratum")
        .agg(F.count("*").alias("good"), F.array(*[F.count_if(F.col("first") <= i) for i in range(len(STEPS))]).alias("rejected"))
    )
    each = level / F.count("*").over(Window.partitionBy())
    passed = F.transform("rejected", lambda k: false_rejection_p(k, F.col("good"), risk) <= F.col("each"))
    certified = F.coalesce(F.nullif(F.array_position("passed", False), F.lit(0)) - 1, F.size("passed"))
    strictest = lambda rule: F.least(*[F.when(F.col("certified") > i, F.lit(c)) for i, (r, c) in enumerate(STEPS) if r == rule])
    steps = counts.withColumn("each", each).withColumn("passed", passed).withColumn("certified", certified)
    return steps.select("stratum", *[strictest(rule).alias(rule) for rule in CUTOFFS])


def judged(measures: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``measures`` with ``base_failed`` (too short or repetitive) and ``kept``."""
    limits = cutoffs.select(F.col("stratum").alias("of"), F.struct(*CUTOFFS).alias("limits"))
    over = F.lit(False)
    for rule in CUTOFFS:
        over = over | F.coalesce(F.col(rule) > F.col("limits")[rule], F.lit(False))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        measures.join(limits, F.col(stratum).eqNullSafe(F.col("of")), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~over)
        .drop("of", "limits")
    )


def judge_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Measure all documents once, certify the cutoffs on the labelled ones, and judge all."""
    measures = stored(measured(docs), "quality_rules")
    return judged(measures, stored(certified_cutoffs(measures, labels, stratum), "quality_rules"), stratum)
