"""Column names, types and keys of the results data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 column names an uploaded results file may carry, in the order of a
# typical results header, with their declared Spark types.
RESULT_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("id", T.StringType()),
    ("task", T.StringType()),
    ("framework", T.StringType()),
    ("constraint", T.StringType()),
    ("fold", T.IntegerType()),
    ("result", T.DoubleType()),
    ("metric", T.StringType()),
    ("mode", T.StringType()),
    ("version", T.StringType()),
    ("params", T.StringType()),
    ("app_version", T.StringType()),
    ("utc", T.TimestampNTZType()),
    ("duration", T.DoubleType()),
    ("training_duration", T.DoubleType()),
    ("predict_duration", T.DoubleType()),
    ("models_count", T.LongType()),
    ("seed", T.LongType()),
    ("info", T.StringType()),
    ("acc", T.DoubleType()),
    ("auc", T.DoubleType()),
    ("balacc", T.DoubleType()),
    ("logloss", T.DoubleType()),
    ("mae", T.DoubleType()),
    ("models", T.StringType()),
    ("models_ensemble_count", T.LongType()),
    ("r2", T.DoubleType()),
    ("rmse", T.DoubleType()),
    ("tag", T.StringType()),
    ("type", T.StringType()),
)

ALLOWED_COLUMNS: tuple[str, ...] = tuple(name for name, _ in RESULT_COLUMNS)
COLUMN_TYPES: dict[str, T.DataType] = dict(RESULT_COLUMNS)

# Metrics whose value is higher-is-better; a result equal to one of them is a "fit".
FIT_METRICS: tuple[str, ...] = ("auc", "acc", "r2")
# Every metric column a results row may carry.
METRIC_COLUMNS: tuple[str, ...] = ("acc", "auc", "balacc", "logloss", "mae", "r2", "rmse")

# A run's identity once budget and platform are fixed, and with them.
RUN_KEY: tuple[str, ...] = ("task", "fold", "framework")
FULL_KEY: tuple[str, ...] = ("task", "fold", "framework", "constraint", "mode")

# Folds of the cross-validation grid a complete benchmark run covers.
NFOLDS = 10

# Task ids in results look like "<host>/t/<n>"; the catalog host of this benchmark.
CATALOG_HOST = "bench.example"

# Main metric per problem type, as the dashboard selects runs.
PROBLEM_METRIC = {"binary": "auc", "multiclass": "logloss", "regression": "rmse"}

# Value written for max_cardinality when a dataset has symbolic features but no
# recorded nominal cardinality.
UNKNOWN_CARDINALITY = 999999
