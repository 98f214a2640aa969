"""Comparisons over a benchmark suite: significance, headroom, strengths, budgets and portfolios.

All start from prepared results and first reduce them to one mean per (task, framework).
Windows and lists then hold the frameworks of one task or one row per framework (pair),
which the framework dimension bounds; only the signed ranks of a pair span its tasks.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldboard.functions.expr import quality_long
from foldboard.operators.normalize import norm_score

GAIN_METRICS = ("auc", "acc", "r2")  # a perfect score is 1; that of a loss is 0


def task_means(prepared: DataFrame) -> DataFrame:
    """Mean score ``m`` of every framework on every task, null where it has none."""
    return prepared.groupBy("task", "framework").agg(F.avg("score").alias("m"))


def _of(framework: str, column: str = "m") -> Column:
    return F.max(F.when(F.col("framework") == framework, F.col(column)))


def studentized_range(k: int, alpha: float = 0.05) -> float:
    """Upper ``alpha`` point of the range of ``k`` standard normal values."""
    z = np.linspace(-8, 8, 3201)
    cdf = np.vectorize(NormalDist().cdf)
    density, below = np.exp(-z * z / 2) / math.sqrt(2 * math.pi), cdf(z)
    low, high = 0.0, 20.0
    for _ in range(50):
        q = (low + high) / 2
        inside = k * np.sum(density * (below - cdf(z - q)) ** (k - 1)) * (z[1] - z[0])
        low, high = (q, high) if inside < 1 - alpha else (low, q)
    return (low + high) / 2


def _nemenyi(k: Column) -> Column:
    def points(ks: pd.Series) -> pd.Series:
        return ks.map({n: studentized_range(int(n)) / math.sqrt(2) for n in ks.unique()}).astype(float)

    return F.pandas_udf(points, "double")(k)


def critical_difference(means: DataFrame) -> DataFrame:
    """Mean rank of each framework over the tasks that all completed, with the Nemenyi critical difference.

    ``means`` holds a row for every framework on every task. ``peers`` do not differ significantly.
    """
    task = Window.partitionBy("task")
    ranks = F.rank().over(task.orderBy(F.desc("m"))) + (F.count("*").over(Window.partitionBy("task", "m")) - 1) / 2
    complete = means.withColumns({"k": F.count("*").over(task), "n": F.count("m").over(task)}).where("n = k AND k > 1")
    ranked = complete.withColumn("rank", ranks).groupBy("framework", "k").agg(F.count("*").alias("tasks"), F.avg("rank").alias("mean_rank"))
    k = F.col("k")
    out = ranked.withColumn("critical_difference", _nemenyi(k) * F.sqrt(k * (k + 1) / (6 * F.col("tasks"))))
    everyone = F.collect_list(F.struct("framework", "mean_rank")).over(Window.partitionBy("k"))
    near = F.filter(
        "everyone",
        lambda o: (o["framework"] != F.col("framework")) & (F.abs(o["mean_rank"] - F.col("mean_rank")) < F.col("critical_difference")),
    )
    peers = F.array_sort(F.transform(near, lambda o: o["framework"]))
    return out.withColumn("everyone", everyone).select("framework", "tasks", "mean_rank", "critical_difference", peers.alias("peers"))


def scaled_means(means: DataFrame, zero: str, one: str) -> DataFrame:
    """``v``: means on a scale from the weak (0) to the strong baseline's distance, on tasks where both differ."""
    anchors = means.groupBy("task").agg(_of(zero).alias("zero"), _of(one).alias("one")).where("zero != one")
    return means.join(anchors, "task").withColumn("width", F.abs(F.col("one") - F.col("zero")))


def _two_sided(z: Column) -> Column:
    def p_values(zs: pd.Series) -> pd.Series:
        p = zs.map(lambda x: math.erfc(abs(x) / math.sqrt(2))).astype(float)
        return p.where(p >= 1e-9, 0.0)

    return F.pandas_udf(p_values, "double")(z)


def pairwise_tests(means: DataFrame, zero: str, one: str) -> DataFrame:
    """Wilcoxon signed-rank test of each pair of frameworks over their common tasks, adjusted by Holm's method."""
    own = scaled_means(means, zero, one).where("m IS NOT NULL").select("task", "framework", "m", "width")
    other = own.select("task", F.col("framework").alias("opponent"), F.col("m").alias("other"))
    d = F.round((F.col("m") - F.col("other")) / F.col("width"), 9)
    pairs = own.join(other, "task").where("framework < opponent").select("framework", "opponent", d.alias("d"))
    pair = ["framework", "opponent"]
    # Tasks with equal differences are counted first, so that a window holds one row per distinct size.
    sizes = pairs.groupBy(*pair, F.abs("d").alias("size")).agg(F.count("*").alias("t"), F.count_if(F.col("d") > 0).alias("up"))
    moved = F.col("size") > 0
    before = F.sum(F.when(moved, F.col("t")).otherwise(0)).over(Window.partitionBy(*pair).orderBy("size")) - F.col("t")
    t = F.col("t").cast("double")
    sums = sizes.withColumn("rank", before + (t + 1) / 2).groupBy(*pair).agg(
        F.sum("t").alias("tasks"),
        F.sum(F.when(moved, t).otherwise(0.0)).alias("r"),
        F.sum(F.when(moved, F.col("up") * F.col("rank")).otherwise(0.0)).alias("w_plus"),
        F.sum(F.when(moved, t * t * t - t).otherwise(0.0)).alias("ties"),
    )
    r = F.col("r")
    z = (F.col("w_plus") - r * (r + 1) / 4) / F.sqrt(r * (r + 1) * (2 * r + 1) / 24 - F.col("ties") / 48)
    tested = sums.withColumn("p_value", _two_sided(F.when(r > 0, z).otherwise(0.0)))
    rising = Window.orderBy("p_value", *pair)  # one row per pair of frameworks
    left = F.count("*").over(Window.partitionBy()) - F.row_number().over(rising) + 1
    steps = tested.withColumn("step", F.col("p_value") * left)
    return steps.select(*pair, "tasks", "w_plus", "p_value", F.least(F.lit(1.0), F.max("step").over(rising)).alias("p_holm"))


def task_headroom(prepared: DataFrame, defs: DataFrame, zero: str) -> DataFrame:
    """Distance of the best framework of each task from a perfect score, and the spread between frameworks.

    Frameworks that the definitions mark as baselines do not take part.
    """
    means = prepared.groupBy("task", "framework").agg(F.avg("score").alias("m"), F.max(F.struct("run_seq", "metric")).alias("last"))
    facts = means.groupBy("task").agg(_of(zero).alias("zero"), F.max("last")["metric"].alias("metric"))
    facts = facts.withColumn("one", F.when(F.col("metric").isin(*GAIN_METRICS), 1.0).otherwise(0.0)).where("zero != one")
    baselines = defs.where("is_baseline").select(F.lower("framework").alias("framework")).distinct()
    rivals = means.where("m IS NOT NULL").join(baselines, "framework", "left_anti").select("task", "framework", "m")
    v = ((F.col("m") - F.col("zero")) / (F.col("one") - F.col("zero"))).alias("v")
    scaled = facts.join(rivals, "task", "left").select("task", "metric", "framework", v)
    out = scaled.groupBy("task", "metric").agg(
        F.count("v").alias("frameworks"), F.max("v").alias("top"), F.min("v").alias("low"),
        F.collect_list(F.when(F.col("v").isNotNull(), F.struct("framework", "v"))).alias("all"),
    )
    best = F.array_sort(F.transform(F.filter("all", lambda x: x["v"] == F.col("top")), lambda x: x["framework"]))
    return out.select("task", "metric", "frameworks", best.alias("best"), (1 - F.col("top")).alias("headroom"), (F.col("top") - F.col("low")).alias("spread"))


def strengths_by_profile(normalized: DataFrame, ids: DataFrame, qualities: DataFrame) -> DataFrame:
    """Mean normalised score and wins per problem type and dataset size, with subtotals ('all', 0).

    ``ids`` names the task id of each task. The size is the number of digits of the row count.
    """
    rows = qualities.select("task_id", quality_long(F.col("qualities"), "NumberOfInstances").alias("nrows"))
    digits = ids.join(rows, "task_id").select("task", F.length(F.col("nrows").cast("long").cast("string")).alias("size"))
    v = normalized.groupBy("task", "framework").agg(F.max("type").alias("type"), F.avg("score").alias("m"), F.avg("norm_score").alias("v"))
    won = (F.col("m") == F.max("m").over(Window.partitionBy("task"))).alias("won")
    cells = v.select("task", "framework", "type", "v", won).where("v IS NOT NULL").join(digits, "task", "left")
    types, sizes = F.array_compact(F.array("type", F.lit("all"))), F.array_compact(F.array("size", F.lit(0)))
    slices = cells.withColumn("type", F.explode(types)).withColumn("size", F.explode(sizes))
    return slices.groupBy("type", "size", "framework").agg(
        F.count("*").alias("tasks"), F.round(F.avg("v"), 9).alias("mean_norm_score"), F.count_if("won").alias("wins")
    )


def time_budget_curve(scored: DataFrame, zero: str, one: str, base: str) -> DataFrame:
    """Mean normalised score per framework and time budget, all on the scale of the ``base`` budget.

    ``scored`` has one row per (constraint, task, fold, framework). A task counts for a framework
    if it has a normalised score under every budget that the framework was run with.
    """
    at_base = lambda name: F.avg(F.when((F.col("framework") == name) & (F.col("constraint") == base), F.col("score")))
    anchors = scored.where(F.col("framework").isin(zero, one)).groupBy("task").agg(at_base(zero).alias("zero"), at_base(one).alias("one"))
    norm = norm_score(F.col("score"), F.col("zero"), F.col("one"), F.col("metric_type"))
    v = scored.join(anchors, "task", "left").groupBy("framework", "task", "constraint").agg(F.avg(norm).alias("v"))
    tasks = v.groupBy("framework", "task").agg(F.count("v").alias("scored"), F.collect_list(F.struct("constraint", "v")).alias("points"))
    budgets = v.select("framework", "constraint").distinct()
    full = tasks.join(budgets.groupBy("framework").agg(F.count("*").alias("budgets")), "framework").where("scored = budgets")
    curve = full.select("framework", F.inline("points")).groupBy("framework", "constraint").agg(F.count("*").alias("tasks"), F.avg("v").alias("mean"))
    out = budgets.join(curve, ["framework", "constraint"], "left")
    own = F.max(F.when(F.col("constraint") == base, F.col("mean"))).over(Window.partitionBy("framework"))
    number, unit = (F.regexp_extract("constraint", r"^([0-9]+)([mh])", i) for i in (1, 2))
    minutes = F.when(unit != "", number.try_cast("int") * F.when(unit == "h", 60).otherwise(1))
    return out.select(
        "framework", "constraint", minutes.alias("minutes"), F.coalesce("tasks", F.lit(0)).alias("tasks"),
        F.round("mean", 9).alias("mean_norm_score"), F.round(F.col("mean") - own, 9).alias("gain"),
    )


def portfolio(values: DataFrame) -> list[tuple[int, str, float, float]]:
    """(position, framework, value, gain) of frameworks chosen one by one for the best mean of top scores.

    ``values`` has per task a map ``v`` from every framework to its score. Each step aggregates
    over all tasks to one number per framework.
    """
    chosen: list[tuple[int, str, float, float]] = []
    while True:
        names = F.array(*[F.lit(c[1]) for c in chosen]).cast("array<string>")
        reached = F.array_max(F.transform(names, lambda n: F.element_at("v", n)))
        pairs = values.select(reached.alias("reached"), F.explode("v").alias("framework", "score"))
        found = pairs.groupBy("framework").agg(F.avg(F.greatest("reached", "score")).alias("value")).collect()
        taken, before = {c[1] for c in chosen}, chosen[-1][2] if chosen else None
        options = {r.framework: r.value for r in found if r.framework not in taken}
        top = max(options.values(), default=-math.inf)
        if not options or (before is not None and top <= before + 1e-9):
            return chosen
        name = min(n for n, value in options.items() if value >= top - 1e-9)
        chosen.append((len(chosen) + 1, name, options[name], options[name] - (before or 0.0)))
