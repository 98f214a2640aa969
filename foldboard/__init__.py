"""foldboard: compare machine-learning frameworks from their cross-validation results on Spark.

Every operator is a plain function over DataFrames, so a caller composes them
into one lazy plan and Catalyst/AQE choose the physical strategy. The package is
organised as:

- ``sources``   readers for the result tables and for uploaded result CSV text
- ``functions`` column expressions (task ids, task types, scores, formatting)
- ``operators`` de-duplication, grids, imputation, normalisation, tables, charts
- ``plans``     composite pipelines (prepare, report, batch report)
- ``streaming`` incremental ingestion and live views with checkpointed state
- ``jobs``      one function per named job, taking ``(spark, base_dir)``
"""

__version__ = "0.1.0"
