"""Mixing sources to target weights with hash-threshold histograms.

Each source gets a budget of words. A document is taken ``floor(target / size
of the source)`` times, and once more where a hash of its id and text lies below
its source's threshold. The thresholds come from histograms: words are summed by
source and hash bucket, the bucket in which the budget ends is split into finer
buckets, and only the rows of that bucket are summed again. Nothing is sorted but
histogram rows, of which a source has at most 65,536.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldboard.llm.storage import WORD, stored

#: Right shifts of the 63-bit hash, from coarse to single values.
SHIFTS = (47, 31, 15, 0)


def with_sizes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, its number of words, and ``ticket``, its hash in [0, 2^63).

    A null text has no words. Repeated rows share a ticket and are taken together.
    """
    return docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "ticket": F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1),
    })


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Words that each source should give: ``source, source_size, target``.

    Sources in code point order, null last, take ``weights`` in turn and share the
    words of the whole table by weight. A target stops at ``most`` times the size of
    its source; what is left over goes to the others by weight until none is above.
    Works on one row per source.
    """
    by_ratio = Window.orderBy("ratio", F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (rank % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * float(most))
        .withColumn("ratio", F.col("most") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything).cast("double"))
    )
    # With the sources of smaller ratio at their limit, the rest share what is left at this rate.
    left = F.col("total") - F.coalesce(F.sum("most").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rate = left / F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("rate", rate)
        .withColumn("rate", F.min(F.when(F.col("rate") <= F.col("ratio"), F.struct("ratio", "rate"))).over(everything)["rate"])
        .select("source", "source_size", F.least("most", F.coalesce(F.col("rate") * F.col("weight"), "most")).alias("target"))
    )


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``copies`` for every document and ``threshold`` for one copy more.

    Tickets below the threshold get the extra copy. The documents at the last
    boundary share one ticket; they are in if that brings the source nearer to its target.
    """
    sized = sized.select("source", "size", "ticket")
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = stored(
        targets.withColumn("copies", copies.cast("long"))
        .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumns({"bucket": F.lit(0).cast("long"), "below": F.lit(0).cast("long"), "inside": F.col("source_size")}),
        "source_mix",
    )
    in_order = Window.partitionBy("source").orderBy("bucket")
    for before, shift in zip((63, *SHIFTS), SHIFTS):
        kept = state.select(F.col("source").alias("of"), F.col("bucket").alias("within"), "below", "rest")
        words = (
            sized.join(kept, F.col("source").eqNullSafe(F.col("of")) & (F.shiftrightunsigned("ticket", before) == F.col("within")))
            .groupBy("source", F.shiftrightunsigned("ticket", shift).alias("bucket"), "below", "rest")
            .agg(F.sum("size").alias("inside"))
            .withColumn("below", F.col("below") + F.sum("inside").over(in_order) - F.col("inside"))
        )
        ends_here = F.col("below") + F.col("inside") > F.col("rest")
        found = words.groupBy(F.col("source").alias("of")).agg(
            F.coalesce(
                F.min(F.when(ends_here, F.struct("bucket", "below", "inside"))),
                F.max(F.struct("bucket", "below", "inside")),
            ).alias("at")
        )
        state = stored(
            state.drop("bucket", "below", "inside").join(found, F.col("source").eqNullSafe(F.col("of"))).select("*", "at.*").drop("of", "at"),
            "source_mix",
        )
    nearer = F.abs(F.col("below") + F.col("inside") - F.col("rest")) < F.abs(F.col("below") - F.col("rest"))
    return state.select(
        "source", "source_size", "target", "copies", (F.col("bucket") + nearer.cast("long")).alias("threshold")
    )


def mix_sources(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` (with sizes and tickets) beside their source's target and ``taken_copies``.

    Every row stays; rows with no copies are not in the mix. Columns of ``docs`` with the names of
    results, or of those of ``plan``, are left out.
    """
    docs = docs.drop("of", "source_size", "target", "copies", "threshold", "taken_copies")
    plan = plan.withColumnRenamed("source", "of")
    extra = (F.col("ticket") < F.col("threshold")).cast("long")
    return (
        docs.join(plan, F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("taken_copies", F.col("copies") + extra)
        .drop("of", "copies", "threshold")
    )
