"""Scalar column expressions of the results data model.

They are written with built-in ``pyspark.sql.functions`` only, so they stay
inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldboard.schema import CATALOG_HOST, UNKNOWN_CARDINALITY


def nan_to_null(c: Column) -> Column:
    """NaN is how a missing number arrives; treat it as SQL NULL."""
    return F.nanvl(c, F.lit(None).cast("double"))


def lower_key(c: Column) -> Column:
    """Task and framework names compare lower-cased, white space kept."""
    return F.lower(c)


def parse_task_id(id_col: Column, host: str = CATALOG_HOST) -> Column:
    """Integer task id from an id text: '<host>/t/<n>' gives n, a bare '<n>' gives n.

    Anything that is not an integer gives NULL.
    """
    raw = F.when(id_col.startswith(host), F.split_part(id_col, F.lit("/"), F.lit(3))).otherwise(id_col)
    return raw.try_cast("bigint")


def task_type(nclasses: Column) -> Column:
    """Problem type from the number of classes: 0 regression, 2 binary, more multiclass."""
    return (
        F.when(nclasses == 0, "regression")
        .when(nclasses == 2, "binary")
        .when(nclasses > 2, "multiclass")
        .otherwise("unknown")
    )


def _quality(q: Column, key: str) -> Column:
    return nan_to_null(F.try_element_at(q, F.lit(key)))


def quality_long(q: Column, key: str) -> Column:
    """A dataset quality truncated to an integer; NULL when absent or NaN."""
    return _quality(q, key).cast("bigint")


def max_cardinality(q: Column) -> Column:
    """Largest number of distinct values of a nominal feature, with catalog fallbacks.

    First match wins: symbolic features but no recorded value gives the unknown
    marker; no usable value gives 0; a classification dataset whose only symbolic
    feature is its target gives 0; otherwise the recorded value.
    """
    key = "MaxNominalAttDistinctValues"
    symbolic = _quality(q, "NumberOfSymbolicFeatures")
    nclasses = quality_long(q, "NumberOfClasses")
    value = _quality(q, key)
    return (
        F.when((symbolic > 0) & ~F.map_contains_key(q, key), F.lit(UNKNOWN_CARDINALITY).cast("bigint"))
        .when(value.isNull(), F.lit(0).cast("bigint"))
        .when((nclasses > 0) & (symbolic == 1), F.lit(0).cast("bigint"))
        .otherwise(value.cast("bigint"))
    )


def class_imbalance(q: Column) -> Column:
    """Majority over minority class percentage; NULL when unknown or the minority is 0."""
    return F.try_divide(_quality(q, "MajorityClassPercentage"), _quality(q, "MinorityClassPercentage"))


def metric_type(result: Column, auc: Column, acc: Column, r2: Column) -> Column:
    """'fit' when the result equals one of the row's higher-is-better metrics, else 'loss'.

    Direction is inferred from values, as result files carry no direction flag.
    """
    same = F.coalesce(result == auc, F.lit(False)) | F.coalesce(result == acc, F.lit(False)) | F.coalesce(
        result == r2, F.lit(False)
    )
    return F.when(result.isNotNull() & same, "fit").otherwise("loss")


def score(result: Column, kind: Column) -> Column:
    """Higher-is-better score: the result for fit metrics, its negation for losses."""
    return F.when(kind == "fit", result).otherwise(-result)


def round_half_even(c: Column, places: int) -> Column:
    """Round to ``places`` decimals by scaling and rounding half to even.

    Scaling first matches how array libraries round, which differs from rounding
    the exact decimal expansion; adding 0.0 turns -0.0 into 0.0.
    """
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def task_label(task: Column, width: int = 16) -> Column:
    """Chart label: names longer than ``width`` code points keep ``width - 1`` and an ellipsis."""
    return F.when(F.char_length(task) > width, F.concat(F.substring(task, 1, width - 1), F.lit("…"))).otherwise(
        task
    )


def dataset_name_key(name: Column) -> Column:
    """Dataset name in the identifier form task names use: lower case, other characters as '_'."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}_-]", "_")


def error_class(info: Column) -> Column:
    """Error class of a failure message: its last line up to the first ':'."""
    last = F.element_at(F.split(info, "\n"), -1)
    return F.split_part(last, F.lit(":"), F.lit(1))


def format_g6(x: Column) -> Column:
    """Format like C's ``%.6g``: six significant digits without trailing zeros."""
    raw = F.format_string("%.6g", x)
    # Drop trailing zeros of the mantissa, then a dangling decimal point.
    no_zeros = F.regexp_replace(raw, r"(\.[0-9]*?)0+(e|$)", "$1$2")
    return F.when(x.isNull(), F.lit(None)).otherwise(F.regexp_replace(no_zeros, r"\.(e|$)", "$1"))


def version_sort_key(version: Column) -> Column:
    """Array of a dotted version's integer parts, so versions compare numerically."""
    return F.transform(F.split(version, r"\."), lambda p: p.try_cast("bigint"))
