"""Column expressions used across operators; all are built-in Spark functions."""

from foldboard.functions.expr import (
    class_imbalance,
    dataset_name_key,
    error_class,
    format_g6,
    lower_key,
    max_cardinality,
    metric_type,
    nan_to_null,
    parse_task_id,
    round_half_even,
    score,
    task_label,
    task_type,
    version_sort_key,
)

__all__ = [
    "class_imbalance",
    "dataset_name_key",
    "error_class",
    "format_g6",
    "lower_key",
    "max_cardinality",
    "metric_type",
    "nan_to_null",
    "parse_task_id",
    "round_half_even",
    "score",
    "task_label",
    "task_type",
    "version_sort_key",
]
