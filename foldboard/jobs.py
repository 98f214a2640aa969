"""Named jobs: each takes ``(spark, base_dir)``, reads the benchmark tables below
``base_dir`` and returns the job's result as a lazy DataFrame.

Jobs fix the parameters a dashboard would pass (budget '1h8c', platform 'aws',
baseline and donor frameworks, chart task types); the operators they call take
those as arguments.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldboard.functions.expr import parse_task_id
from foldboard.operators import (
    approx,
    charts,
    comparisons,
    dedupe,
    grid,
    impute,
    metadata,
    models,
    normalize,
    ordering,
    profile,
    suite,
    summaries,
)
from foldboard.operators.frameworks import order_frameworks as order_framework_labels
from foldboard.operators.frameworks import rename_exclude_report
from foldboard.plans import prepare, report
from foldboard.schema import RUN_KEY
from foldboard.session import run_dir
from foldboard.sources import csv_files, sinks, tables, uploads
from foldboard.streaming import jobs as sj
from foldboard.streaming.merge import curated_table, merge_runs
from foldboard.streaming.replay import chunk_bounds, replay_groups, replay_in_order


def _runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.run_results(spark, base_dir)


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, for results that several tables are drawn from."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepared(spark: SparkSession, base_dir: str, extra=()) -> DataFrame:
    """Prepared fold results of the default budget and platform."""
    return prepare.prepare_results(
        _runs(spark, base_dir),
        tables.task_qualities(spark, base_dir),
        tables.framework_defs(spark, base_dir),
        extra=extra,
    )


def task_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    return metadata.build_task_metadata(_runs(spark, base_dir), tables.task_qualities(spark, base_dir))


# --- selection, renaming, de-duplication -------------------------------------------------


def rename_exclude_frameworks(spark: SparkSession, base_dir: str) -> DataFrame:
    return rename_exclude_report(_runs(spark, base_dir), tables.framework_defs(spark, base_dir))


def dedupe_keep_first(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedupe.keep_first(_runs(spark, base_dir))


def dedupe_keep_last(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedupe.keep_last(_runs(spark, base_dir))


def dedupe_keep_none(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedupe.keep_none(_runs(spark, base_dir))


def duplicate_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedupe.duplicate_runs(_runs(spark, base_dir))


def failed_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedupe.failed_runs(_runs(spark, base_dir))


def missing_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return grid.missing_runs(_runs(spark, base_dir))


def missing_runs_per_framework(spark: SparkSession, base_dir: str) -> DataFrame:
    return grid.missing_runs(_runs(spark, base_dir), per_framework=True)


def run_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return grid.run_audit(_runs(spark, base_dir))


def distinct_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.distinct_dimensions(_runs(spark, base_dir))


# --- metadata ------------------------------------------------------------------------------


def build_task_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the task metadata, write it as a table and a catalog CSV sorted by name, and return it."""

    return build_task_metadata_export(spark, base_dir, run_dir(spark, "build_task_metadata"))


def filter_tasks_by_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    bounds = {
        "max_cardinality_min": 0.0,
        "max_cardinality_max": 100.0,
        "nrows_min": 1000.0,
        "nrows_max": None,
        "nfeatures_min": 1.0,
        "nfeatures_max": 500.0,
    }
    return metadata.filter_tasks_by_metadata(task_metadata(spark, base_dir), bounds)


def dataset_name_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return metadata.dataset_name_keys(tables.task_qualities(spark, base_dir), _runs(spark, base_dir))


def task_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return metadata.task_name_conflicts(_runs(spark, base_dir))


# --- preparation ---------------------------------------------------------------------------


def prepare_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared results, with the repeated run keys and the choices a user has written beside them."""
    out = run_dir(spark, "prepare_results")
    results = _written(prepared(spark, base_dir, extra=["copies"]), f"{out}/prepared")
    results.where("copies > 1").select(*RUN_KEY, "copies").write.parquet(f"{out}/duplicate_keys")
    results = results.drop("copies")
    prepare.distinct_choices(results).write.parquet(f"{out}/choices")
    return results


# --- run-table profiles --------------------------------------------------------------------


def failure_rate_by_framework(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.failure_rate_by_framework(_runs(spark, base_dir))


def failure_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.failure_reasons(_runs(spark, base_dir))


def duration_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.duration_summary(_runs(spark, base_dir))


def metric_direction_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.metric_direction_check(_runs(spark, base_dir))


# --- tables over prepared results ----------------------------------------------------------


# Frameworks the library's examples use as donor, weak and strong baselines and reference.
DONOR = "forestbaseline"
ZERO_ANCHOR = "constbaseline"
ONE_ANCHOR = "tunedforest"
REFERENCE = "glideml"


def score_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.score_summary(prepared(spark, base_dir))


def score_mean_std(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.score_mean_std(prepared(spark, base_dir))


def fold_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    selected = prepare.select_runs(_runs(spark, base_dir), tables.framework_defs(spark, base_dir))
    types = prepare.task_types(selected, tables.task_qualities(spark, base_dir))
    return summaries.fold_matrix(prepare.score_rows(selected), types)


def fold_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.fold_lists(prepared(spark, base_dir))


def leaderboard_by_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.leaderboard_by_fold(prepared(spark, base_dir), fold_matrix(spark, base_dir))


def leaderboard_by_task(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.leaderboard_by_task(score_summary(spark, base_dir))


def outlier_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.outlier_folds(fold_matrix(spark, base_dir), threshold=3.0)


def mean_rank_by_framework(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.mean_rank_by_framework(leaderboard_by_task(spark, base_dir))


# --- imputation and normalisation ----------------------------------------------------------


def _imputed_out(df: DataFrame) -> DataFrame:
    return df.select(*impute.OUTPUT)


def impute_by_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    return _imputed_out(impute.impute_by_fold(prepared(spark, base_dir), DONOR))


def impute_by_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    return _imputed_out(impute.impute_by_aggregate(prepared(spark, base_dir), DONOR, "mean"))


def impute_by_median(spark: SparkSession, base_dir: str) -> DataFrame:
    return _imputed_out(impute.impute_by_aggregate(prepared(spark, base_dir), DONOR, "median"))


def impute_constant(spark: SparkSession, base_dir: str) -> DataFrame:
    return _imputed_out(impute.impute_constant(prepared(spark, base_dir), 0.0))


def _imputed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return impute.impute_by_fold(prepared(spark, base_dir), DONOR)


def imputed_fold_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.imputed_fold_counts(_imputed_rows(spark, base_dir))


def summary_marked(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.summary_marked(_imputed_rows(spark, base_dir))


def leaderboard_marked(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.leaderboard_marked(imputed_fold_counts(spark, base_dir))


def normalize_by_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    out = normalize.normalize(prepared(spark, base_dir), ZERO_ANCHOR, ONE_ANCHOR, per="fold")
    return out.select("task", "fold", "framework", "score", "zero", "one", "norm_score")


def normalize_by_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    out = normalize.normalize(prepared(spark, base_dir), ZERO_ANCHOR, ONE_ANCHOR, per="task")
    return out.select("task", "fold", "framework", "score", "zero", "one", "norm_score")


def normalize_constant(spark: SparkSession, base_dir: str) -> DataFrame:
    out = normalize.normalize(prepared(spark, base_dir), 0.0, ONE_ANCHOR, per="fold")
    return out.select("task", "fold", "framework", "score", "one", "norm_score")


def impute_then_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    out = normalize.normalize(_imputed_rows(spark, base_dir), ZERO_ANCHOR, ONE_ANCHOR, value="imp_score", per="fold")
    return out.select("task", "fold", "framework", "imp_score", "imputed", "norm_score")


def normalized_score_by_framework(spark: SparkSession, base_dir: str) -> DataFrame:
    out = normalize.normalize(prepared(spark, base_dir), ZERO_ANCHOR, ONE_ANCHOR, per="task")
    return comparisons.normalized_score_by_framework(out)


# --- orderings and charts ------------------------------------------------------------------


def _task_facts(spark: SparkSession, base_dir: str, prep: DataFrame) -> DataFrame:
    runs = _runs(spark, base_dir)
    qualities = tables.task_qualities(spark, base_dir)
    selected = prepare.select_runs(runs, tables.framework_defs(spark, base_dir))
    return ordering.task_facts(prep, prepare.task_ids(selected), metadata.build_task_metadata(runs, qualities))


def order_tasks_by_property(spark: SparkSession, base_dir: str) -> DataFrame:
    prep = prepared(spark, base_dir)
    out = ordering.order_tasks_by_property(_task_facts(spark, base_dir, prep), "nrows")
    return out.select("type", "task", "nrows", "nfeatures", "position")


def order_tasks_by_reference_score(spark: SparkSession, base_dir: str) -> DataFrame:
    prep = prepared(spark, base_dir)
    out = ordering.order_tasks_by_reference_score(prep, summaries.score_summary(prep), REFERENCE)
    return out.select("type", "task", "ref_score", "position")


def _framework_order(spark: SparkSession, base_dir: str, prep: DataFrame) -> DataFrame:

    return order_framework_labels(prep.select("framework"), tables.framework_defs(spark, base_dir))


def order_frameworks(spark: SparkSession, base_dir: str) -> DataFrame:
    return _framework_order(spark, base_dir, prepared(spark, base_dir))


def task_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return ordering.task_labels(prepared(spark, base_dir))


def strip_data(spark: SparkSession, base_dir: str) -> DataFrame:
    prep = prepared(spark, base_dir)
    order = ordering.order_tasks_by_reference_score(prep, summaries.score_summary(prep), REFERENCE)
    return charts.strip_data(prep, order, _framework_order(spark, base_dir, prep), "binary")


def point_ci_data(spark: SparkSession, base_dir: str) -> DataFrame:
    return charts.point_ci_data(prepared(spark, base_dir), level=0.95, resamples=1000, seed=0)


def bar_data(spark: SparkSession, base_dir: str) -> DataFrame:
    prep = prepared(spark, base_dir)
    order = ordering.order_tasks_by_property(_task_facts(spark, base_dir, prep), "nrows")
    return charts.bar_data(summaries.score_summary(prep), order, _framework_order(spark, base_dir, prep), "multiclass")


def heatmap_data(spark: SparkSession, base_dir: str) -> DataFrame:
    return charts.heatmap_data(score_summary(spark, base_dir), "regression")


def parallel_coord_data(spark: SparkSession, base_dir: str) -> DataFrame:
    prep = prepared(spark, base_dir)
    order = ordering.order_tasks_by_property(_task_facts(spark, base_dir, prep), "nrows")
    positions = ordering.renumber(order.where(order["type"] == "binary"))
    return charts.parallel_coord_data(summaries.score_summary(prep), positions, "binary")


# --- comparisons ---------------------------------------------------------------------------


def framework_win_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return comparisons.win_matrix(prepared(spark, base_dir))


def framework_strength_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return comparisons.strength_ratings(prepared(spark, base_dir))


def pareto_time_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return comparisons.pareto_time_score(prepared(spark, base_dir, extra=("training_duration",)))


def _budget_runs(spark: SparkSession, base_dir: str, constraint: str) -> DataFrame:
    runs = _runs(spark, base_dir)
    selected = prepare.select_runs(runs, tables.framework_defs(spark, base_dir), constraint, "aws")
    latest = dedupe.keep_last_rows(selected, ["task", "fold", "framework"], ["result", "auc", "acc", "r2"])
    return prepare.score_rows(latest)


def budget_gain(spark: SparkSession, base_dir: str) -> DataFrame:
    return comparisons.budget_gain(_budget_runs(spark, base_dir, "1h8c"), _budget_runs(spark, base_dir, "4h8c"))


def coverage_by_framework(spark: SparkSession, base_dir: str) -> DataFrame:
    return comparisons.coverage_by_framework(fold_lists(spark, base_dir))


def version_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    selected = prepare.select_runs(_runs(spark, base_dir), None).where(F.col("version").isNotNull())
    return comparisons.version_regressions(prepare.score_rows(selected))


# --- approximate aggregates and arrival order ----------------------------------------------


def approx_distinct_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_tasks(_runs(spark, base_dir))


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_score_quantiles(prepared(spark, base_dir))


def approx_heatmap_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_heatmap_limits(score_summary(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.late_arrivals(_runs(spark, base_dir))


# --- reports -------------------------------------------------------------------------------

# The comparison the library's example report runs: the first framework is the reference.
EXAMPLE_COMPARISON = {
    "frameworks": ["GlideML", "Kestrel", "OrchardAuto", "TunedForest"],
    "constraint": "1h8c",
    "mode": "aws",
    "problem_type": "binary",
}


def benchmark_report(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = _runs(spark, base_dir)
    qualities = tables.task_qualities(spark, base_dir)
    selected = prepare.select_runs(runs, tables.framework_defs(spark, base_dir))
    prep = prepare.prepare_selected(selected, qualities)
    models = runs.select("run_seq", "models_count")
    meta = metadata.build_task_metadata(runs, qualities)
    return report.benchmark_report(prep, models, prepare.task_ids(selected), meta, "binary")


def compare_frameworks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report of the example comparison, with its chart tables written beside it."""
    return _comparison(spark, base_dir)[0].report


def _comparison(spark: SparkSession, base_dir: str) -> tuple[report.Comparison, DataFrame, DataFrame]:
    """The example comparison and its strip and interval tables, both written and read back."""
    runs = _runs(spark, base_dir)
    meta = metadata.build_task_metadata(runs, tables.task_qualities(spark, base_dir))
    out = run_dir(spark, "compare_frameworks")
    compared = report.compare_frameworks(runs, meta, **EXAMPLE_COMPARISON)
    drawn = replace(compared, rows=_written(compared.rows.where("score IS NOT NULL"), f"{out}/scored"))
    return compared, _written(drawn.strip(), f"{out}/strip"), _written(drawn.intervals(), f"{out}/intervals")


def compare_frameworks_charts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every scored fold of the example comparison beside its mean, interval, label and chart positions."""
    _, strip, intervals = _comparison(spark, base_dir)
    joined = strip.drop("mean").withColumnRenamed("value", "score").join(intervals.drop("type"), ["task", "framework"])
    return joined.select(
        "task", "fold", "framework", "score", "n", "mean", "lower", "upper", "label", "task_position", "framework_position"
    )


def compare_frameworks_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer every stored request: reports written per request id, rejected requests listed with reasons."""
    runs = _runs(spark, base_dir)
    requests = tables.report_requests(spark, base_dir)
    meta = metadata.build_task_metadata(runs, tables.task_qualities(spark, base_dir))
    out = run_dir(spark, "compare_frameworks_batch")
    rejected = report.validate_report_requests(requests, runs).where(~F.col("valid"))
    rejected.write.mode("errorifexists").parquet(f"{out}/rejected")
    answers = report.compare_frameworks_batch(runs, requests, _written(meta, f"{out}/metadata"))
    # Each report is written by one task, sorted: many small files take more room than the reports.
    whole = answers.repartition("request_id").sortWithinPartitions("request_id", "framework", "task")
    whole.write.mode("errorifexists").partitionBy("request_id").parquet(f"{out}/reports")
    return spark.read.schema(answers.schema).parquet(f"{out}/reports").select(*answers.columns)


def validate_report_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check every stored request; invalid ones are written to a quarantine table with their reasons."""
    checked = report.validate_report_requests(tables.report_requests(spark, base_dir), _runs(spark, base_dir))
    out = run_dir(spark, "validate_report_requests")
    checked.write.mode("errorifexists").parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    checked.where(~F.col("valid")).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return checked


def combine_result_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    per_framework = prepare.prepare_results(
        _runs(spark, base_dir),
        tables.task_qualities(spark, base_dir),
        tables.framework_defs(spark, base_dir),
        grid="per_framework",
    )
    return report.combine_result_sets(per_framework, F.col("fold").between(0, 9))


# --- uploaded files ------------------------------------------------------------------------

# Path patterns of the example tree scan.
TREE_INCLUDE = ["*/results/2025-*/*/results.csv", "*/team_1?/*"]
TREE_EXCLUDE = ["*/team_0*"]


def audit_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return uploads.audit_headers(tables.result_lines(spark, base_dir))


def scan_results_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    return uploads.scan_results_tree(tables.result_lines(spark, base_dir), TREE_INCLUDE, TREE_EXCLUDE)


def load_result_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate uploads; write accepted rows, quarantined records, rejected files and per-file counts."""
    loaded = uploads.load_result_uploads(tables.result_lines(spark, base_dir))
    out = run_dir(spark, "load_result_uploads")
    loaded.parsed.write.mode("errorifexists").parquet(f"{out}/parsed")
    loaded.malformed.write.mode("errorifexists").parquet(f"{out}/malformed")
    accepted, quarantined = uploads.split_parsed(spark.read.parquet(f"{out}/parsed"), spark.read.parquet(f"{out}/malformed"))
    accepted.write.mode("errorifexists").parquet(f"{out}/results")
    quarantined.write.mode("errorifexists").parquet(f"{out}/quarantined")
    loaded.rejected_files.write.mode("errorifexists").parquet(f"{out}/rejected_files")
    results = spark.read.parquet(f"{out}/results")
    counts = uploads.file_counts(results, spark.read.parquet(f"{out}/quarantined"), loaded.audit)
    counts.write.mode("errorifexists").parquet(f"{out}/file_counts")
    return results


def scan_results(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all result CSV files below ``folder``, numbered in file order; unreadable ones are quarantined."""
    scanned = csv_files.scan_results(spark, folder)
    out = run_dir(spark, "scan_results")
    parsed = _written(scanned.parsed, f"{out}/parsed")
    records, quarantined = uploads.split_parsed(parsed, scanned.malformed)
    quarantined.write.parquet(f"{out}/quarantined")
    return csv_files.in_file_order(records).select(
        "row_index", "file_path", "line_no", "id", "task", "framework", "constraint", "fold", "result", "metric", "mode",
        "utc", "info", "acc", "auc", "r2",
    )


def _uploaded_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted uploads, which arrived in the order of their paths and lines."""
    return load_result_uploads(spark, base_dir).withColumn("run_seq", F.struct("file_path", "line_no"))


# --- streams and incremental tables ------------------------------------------------------

# Arrivals a stored table is replayed in; every arrival restarts the stream from its checkpoint.
REPLAY_CHUNKS = 4


def _replay_runs(spark: SparkSession, base_dir: str, name: str, run_stream) -> str:

    out = run_dir(spark, name)
    landing = f"{out}/landing"
    replay_in_order(_runs(spark, base_dir), "run_seq", landing, REPLAY_CHUNKS, lambda k: run_stream(landing, out))
    return out


def ingest_results_stream(spark: SparkSession, base_dir: str) -> DataFrame:

    holder = {}

    def run(landing, out):
        holder["table"] = sj.ingest_results(spark, landing, out)

    _replay_runs(spark, base_dir, "ingest_results_stream", run)
    return holder["table"].read().select(*[f.name for f in sj.CURRENT_COLUMNS])


def live_leaderboard_stream(spark: SparkSession, base_dir: str) -> DataFrame:

    holder = {}
    defs = tables.framework_defs(spark, base_dir)
    qualities = tables.task_qualities(spark, base_dir)

    def run(landing, out):
        holder["tables"] = sj.live_leaderboard(spark, landing, defs, qualities, out)

    _replay_runs(spark, base_dir, "live_leaderboard_stream", run)
    return sj.leaderboard_view(*holder["tables"])


def stream_fold_progress(spark: SparkSession, base_dir: str) -> DataFrame:

    holder = {}

    def run(landing, out):
        holder["table"] = sj.fold_progress(spark, landing, out)

    _replay_runs(spark, base_dir, "stream_fold_progress", run)
    return holder["table"].read()


def failure_alerts_stream(spark: SparkSession, base_dir: str) -> DataFrame:

    holder = {}

    def run(landing, out):
        holder["table"] = sj.failure_alerts(spark, landing, out)

    _replay_runs(spark, base_dir, "failure_alerts_stream", run)
    return holder["table"].read()


def watch_result_uploads(spark: SparkSession, base_dir: str) -> DataFrame:

    out = run_dir(spark, "watch_result_uploads")
    landing = f"{out}/landing"
    lines = tables.result_lines(spark, base_dir)
    holder = {}

    def run(_group):
        holder["tables"] = sj.watch_uploads(spark, landing, out)

    replay_groups(lines, "file_path", landing, 3, run)
    # Every file arrives a second time; all are recognised as processed and skipped.
    replay_groups(lines, "file_path", landing, 1, run)
    accepted = holder["tables"]["accepted"].read()
    return accepted.select("file_path", "line_no", "task", "framework", "fold", "result", "info")


def merge_results_upsert(spark: SparkSession, base_dir: str) -> DataFrame:

    runs = _runs(spark, base_dir)
    table = curated_table(spark, f"{run_dir(spark, 'merge_results_upsert')}/curated")
    bounds = chunk_bounds(runs, "run_seq", 3)
    edges = [None, *bounds, None]
    batch_id = 0
    for lo, hi in zip(edges[:-1], edges[1:]):
        part = runs
        if lo is not None:
            part = part.where(F.col("run_seq") > F.lit(lo))
        if hi is not None:
            part = part.where(F.col("run_seq") <= F.lit(hi))
        merge_runs(table, part, batch_id)
        batch_id += 1
    # Merging the whole history again changes nothing.
    merge_runs(table, runs, batch_id)
    return table.read()


# --- learned models -------------------------------------------------------------------------


def failure_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:

    runs = _runs(spark, base_dir)
    return models.failure_risk(runs, task_metadata(spark, base_dir), split_at="2026-01-01").select("run_seq", "p_fail")


def _task_level(spark: SparkSession, base_dir: str):
    runs = _runs(spark, base_dir)
    qualities = tables.task_qualities(spark, base_dir)
    selected = prepare.select_runs(runs, tables.framework_defs(spark, base_dir))
    prep = prepare.prepare_selected(selected, qualities)
    meta = metadata.build_task_metadata(runs, qualities).drop("task", "type")
    facts = prepare.task_ids(selected).join(meta, "task_id").join(prepare.task_types(selected, qualities), "task", "left")
    return prep, facts


def framework_recommender(spark: SparkSession, base_dir: str) -> DataFrame:

    prep, facts = _task_level(spark, base_dir)
    return models.framework_recommender(models.best_framework_per_task(prep), facts)


def expected_score_model(spark: SparkSession, base_dir: str) -> DataFrame:

    prep, facts = _task_level(spark, base_dir)
    normalized = normalize.normalize(prep, ZERO_ANCHOR, ONE_ANCHOR, per="task")
    return models.expected_scores(normalized, facts)


# --- exports --------------------------------------------------------------------------------

# Runs that one task stages, on average.
STAGED_ROWS = 100_000


def write_runs_by_framework(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the runs a default report selects as CSV per framework, and summarise what was written."""

    runs = _runs(spark, base_dir)
    meta = task_metadata(spark, base_dir)
    chosen = metadata.filter_tasks_by_metadata(meta).select("task_id")
    selected = runs.where((F.col("constraint") == "1h8c") & (F.col("mode") == "aws"))
    # Whole runs are sorted in memory to write them, so the rows of a writing task are bounded.
    tasks = selected.count() // STAGED_ROWS + 1
    selected = selected.withColumn("__task_id", parse_task_id(F.col("id")))
    selected = selected.join(chosen, selected["__task_id"] == chosen["task_id"], "left_semi").drop("__task_id")
    selected = selected.repartition(tasks, "run_seq")
    out = f"{run_dir(spark, 'write_runs_by_framework')}/runs"
    sinks.write_runs_by_framework(selected, out)
    staged = sinks.read_runs_csv(spark, out, runs.schema)
    return sinks.staged_summary(staged)


def build_task_metadata_export(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the metadata table (Parquet) and its catalog CSV sorted by name; return the table."""
    meta = task_metadata(spark, base_dir)
    meta.write.mode("errorifexists").parquet(f"{out_dir}/task_metadata")
    meta.orderBy("name").write.mode("errorifexists").option("header", "true").csv(f"{out_dir}/metadata.csv")
    return spark.read.parquet(f"{out_dir}/task_metadata")


def export_report_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the summary, leaderboard and metadata sheets; return the exported cells in long form."""

    out = run_dir(spark, "export_report_tables")
    cells = _written(sinks.report_cells(prepared(spark, base_dir)), f"{out}/cells")
    sinks.export_report_tables(cells, task_metadata(spark, base_dir), out)
    return cells


# --- added analyses -------------------------------------------------------------------------


def rank_significance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average ranks per task type with the critical difference against the reference framework."""
    return comparisons.rank_significance(score_summary(spark, base_dir), REFERENCE)


# --- the benchmark suite -------------------------------------------------------------------


def _suite_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, "suite_runs")


def _suite_prepared(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.prepare_results(
        _suite_runs(spark, base_dir), tables.task_qualities(spark, base_dir), tables.framework_defs(spark, base_dir)
    )


def critical_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which frameworks differ significantly in their average rank over the suite."""
    return suite.critical_difference(suite.task_means(_suite_prepared(spark, base_dir)))


def framework_pairwise_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed-rank test of every pair of frameworks over the suite tasks that both completed."""
    return suite.pairwise_tests(suite.task_means(_suite_prepared(spark, base_dir)), ZERO_ANCHOR, ONE_ANCHOR)


def task_headroom(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the best framework of each suite task is from a perfect score."""
    return suite.task_headroom(_suite_prepared(spark, base_dir), tables.framework_defs(spark, base_dir), ZERO_ANCHOR)


def strengths_by_dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean normalised score and wins of each framework by problem type and dataset size."""
    selected = prepare.select_runs(_suite_runs(spark, base_dir), tables.framework_defs(spark, base_dir))
    normalized = normalize.normalize(_suite_prepared(spark, base_dir), ZERO_ANCHOR, ONE_ANCHOR, per="task")
    return suite.strengths_by_profile(normalized, prepare.task_ids(selected), tables.task_qualities(spark, base_dir))


def time_budget_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each framework's mean normalised score changes with the time it is given."""
    selected = prepare.select_runs(_suite_runs(spark, base_dir), tables.framework_defs(spark, base_dir), constraint=None)
    last = F.max_by(F.struct("result", "auc", "acc", "r2"), "run_seq").alias("last")
    latest = selected.groupBy("constraint", "task", "fold", "framework").agg(last).select("constraint", "task", "fold", "framework", "last.*")
    return suite.time_budget_curve(prepare.score_rows(latest), ZERO_ANCHOR, ONE_ANCHOR, "1h8c")


def framework_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    """The few frameworks that together reach the best scores over the suite."""
    scaled = suite.scaled_means(suite.task_means(_suite_prepared(spark, base_dir)), ZERO_ANCHOR, ONE_ANCHOR)
    v = F.coalesce((F.col("m") - F.col("zero")) / F.col("width"), F.lit(0.0))
    path = run_dir(spark, "framework_portfolio")
    scaled.groupBy("task").agg(F.map_from_entries(F.collect_list(F.struct("framework", v))).alias("v")).write.parquet(path)
    chosen = suite.portfolio(spark.read.schema("task string, v map<string, double>").parquet(path))
    return spark.createDataFrame(chosen, "position int, framework string, value double, gain double")


# --- new runs beside stored results ---------------------------------------------------------


def compare_uploads_to_baselines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded runs with gaps filled from a stored donor, on the scale of the stored baselines.

    Uploaded runs of the donor and the baselines are results like any other. Run keys that were
    uploaded more than once are written to a table.
    """
    selected = prepare.select_runs(_uploaded_runs(spark, base_dir), tables.framework_defs(spark, base_dir))
    prepare.duplicate_keys(selected).write.parquet(f"{run_dir(spark, 'compare_uploads_to_baselines')}/duplicate_keys")
    new = prepare.prepare_selected(selected, tables.task_qualities(spark, base_dir), grid="per_framework")
    stored = _suite_prepared(spark, base_dir)
    filled = impute.impute_by_fold(new, DONOR, donors=stored)
    scaled = normalize.normalize(filled, ZERO_ANCHOR, ONE_ANCHOR, value="imp_score", reference=stored)
    return scaled.select("task", "fold", "framework", "score", "imp_score", "imputed", "norm_score")


def custom_aggregation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suite results filled and scaled by the Hodges-Lehmann estimate, which a few odd folds hardly move."""
    estimate = impute.own_aggregate(impute.hodges_lehmann)
    filled = impute.impute_by_aggregate(_suite_prepared(spark, base_dir), DONOR, estimate)
    scaled = normalize.normalize(filled, ZERO_ANCHOR, ONE_ANCHOR, value="imp_score", per="task", agg=estimate)
    return scaled.select("task", "fold", "framework", "score", "imp_score", "imputed", "zero", "one", "norm_score")


def merge_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """One catalog of the tasks of all result sets; stored suite results come before collected runs and uploads."""
    qualities = tables.task_qualities(spark, base_dir)
    sets = {"suite": _suite_runs(spark, base_dir), "runs": _runs(spark, base_dir), "uploads": _uploaded_runs(spark, base_dir)}
    known = [metadata.known_task_ids(runs, qualities).withColumn("source", F.lit(name)) for name, runs in sets.items()]
    merged = metadata.describe_tasks(metadata.merge_metadata(known), qualities)
    first = ["task", "source", "task_id"]
    return merged.select(*first, *[c for c in metadata.METADATA_COLUMNS if c not in first])


def combined_chart_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of all charts that set collected runs beside the stored results of the baselines.

    A stored set's task id decides on a task's type and size where both sets have the task.
    """
    defs, qualities = tables.framework_defs(spark, base_dir), tables.task_qualities(spark, base_dir)
    baselines = defs.where("is_baseline").select(F.lower("framework").alias("framework")).distinct()
    selected = [prepare.select_runs(runs, defs) for runs in (_suite_runs(spark, base_dir), _runs(spark, base_dir))]
    stored, new = [prepare.prepare_selected(runs, qualities) for runs in selected]
    rows = stored.join(baselines, "framework", "left_semi").withColumn("source", F.lit("stored")).unionByName(
        new.join(baselines, "framework", "left_anti").withColumn("source", F.lit("new"))
    )
    ids = [runs.select("task").distinct().join(prepare.task_ids(runs), "task", "left") for runs in selected]
    facts = metadata.catalog_facts(qualities).select("task_id", "type", "nrows", "nfeatures")
    tasks = metadata.merge_metadata(ids).join(facts, "task_id", "left").drop("task_id")
    return _written(
        charts.combined_charts(rows.drop("type").join(tasks.select("task", "type"), "task"), tasks, defs),
        f"{run_dir(spark, 'combined_chart_tables')}/charts",
    )
