"""Small relational helpers shared by operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where NULL matches NULL, keeping one copy of the key columns.

    Spark plans ``<=>`` keys as ordinary hash/sort-merge join keys, so this costs
    the same as a plain equi-join.
    """
    tagged = right.select(*[F.col(c).alias(f"__r_{c}") for c in on], *[c for c in right.columns if c not in on])
    cond = None
    for c in on:
        term = left[c].eqNullSafe(tagged[f"__r_{c}"])
        cond = term if cond is None else cond & term
    joined = left.join(tagged, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    if how in ("right", "right_outer"):
        keys = [F.col(f"__r_{c}").alias(c) for c in on]
    elif how in ("full", "outer", "full_outer"):
        keys = [F.coalesce(left[c], F.col(f"__r_{c}")).alias(c) for c in on]
    else:
        keys = [left[c] for c in on]
    rest = [F.col(c) for c in joined.columns if c not in on and not c.startswith("__r_")]
    return joined.select(*keys, *rest)


def folds_upto(nfolds: int) -> Column:
    """The fold numbers 0..nfolds-1 as an array column, to explode into a grid."""
    return F.sequence(F.lit(0), F.lit(nfolds - 1))


def dense_rank_desc(value: str, partition: Sequence[str]) -> Column:
    """Dense rank of ``value`` within ``partition``, highest first; NULL values get NULL."""
    from pyspark.sql import Window

    w = Window.partitionBy(*partition).orderBy(F.col(value).desc_nulls_last())
    return F.when(F.col(value).isNotNull(), F.dense_rank().over(w)).cast("int")
