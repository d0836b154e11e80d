"""Analyses of the full run history, including reruns.

The log may be heavily skewed towards one label or cluster, so these functions never sort a whole
label or cluster in a single task. Ranks and running totals come from ``operators.ordering``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrun.functions.labels import split_label
from tallyrun.functions.numbers import divide_down, to_fixed_point, nan_to_null
from tallyrun.functions.plumbing import evaluate_once
from tallyrun.functions.times import add_micros
from tallyrun.operators.ordering import with_rank, with_running_totals
from tallyrun.operators.sketches import aggregate_in_two_stages, quantiles, row_count
from tallyrun.runs.selection import ENTRY_RECENCY_COLUMNS, distinct_runs
from tallyrun.sources.workspace import materialize

RUNS_PER_BLOCK = 1024


def find_bottleneck_steps(runs_df: DataFrame) -> DataFrame:
    """Return how often each step is slowest and its time share, per planned size and variant."""
    # Negate durations so that array_min picks the slowest step, breaking ties by smallest name.
    step_timings = F.transform(
        F.map_entries("checkpoints"),
        lambda step: F.struct(
            (-nan_to_null(step["value"]["elapsed_s"])).alias("negated_s"),
            step["key"].alias("step"),
        ),
    )
    timed_steps = F.filter(step_timings, lambda step: step["negated_s"] < 0)
    slowest_step = F.array_min("used")
    negated_sum = F.aggregate(
        "used", F.lit(0.0), lambda acc, step: acc + step["negated_s"]
    )
    total_runs = F.sum("n_runs").over(Window.partitionBy("size", "variant"))
    return (
        runs_df.withColumn("used", evaluate_once(timed_steps))
        .filter(F.size("used") > 0)
        .groupBy("size", "variant", slowest_step["step"].alias("step"))
        .agg(
            F.count("*").alias("n_runs"),
            F.avg(slowest_step["negated_s"] / negated_sum).alias("mean_share"),
        )
        .withColumn("run_share", F.col("n_runs") / total_runs)
    )


def estimate_step_time_percentiles(
    runs_df: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute approximate step duration percentiles for planned runs, per size and variant."""
    durations_df = (
        runs_df.select(
            "size", "variant", F.explode("checkpoints").alias("step", "reading")
        )
        .withColumn("elapsed_s", nan_to_null("reading.elapsed_s"))
        .filter(F.col("elapsed_s").isNotNull())
    )
    group_keys = ("size", "variant", "step")
    aggregations = {
        "n_samples": row_count(),
        "seconds": quantiles(
            "elapsed_s", [percentile / 100 for percentile in percentiles]
        ),
    }
    return aggregate_in_two_stages(durations_df, group_keys, aggregations).select(
        *group_keys,
        "n_samples",
        *(
            F.col("seconds")[i].alias(f"p{percentile}_s")
            for i, percentile in enumerate(percentiles)
        ),
    )


def compute_rerun_variability(entries_df: DataFrame) -> DataFrame:
    """Compute the mean, exact median, standard deviation, min and max runtime for each label."""
    runs_df = materialize(distinct_runs(entries_df).drop("saved_at"), "runs")
    ranked_df = with_running_totals(
        runs_df, {"runs": F.lit(1)}, ["total_s", "entry_id"], ["experiment"]
    )
    is_median_row = F.abs(2 * F.col("runs_before") + 1 - F.col("runs_total")) <= 1
    all_equal = (F.count("*") > 1) & (F.min("total_s") == F.max("total_s"))
    return ranked_df.groupBy("experiment").agg(
        F.count("*").alias("n_runs"),
        F.avg("total_s").alias("mean_s"),
        F.avg(F.when(is_median_row, F.col("total_s"))).alias("median_s"),
        F.when(all_equal, 0.0).otherwise(F.stddev_samp("total_s")).alias("stddev_s"),
        F.min("total_s").alias("min_s"),
        F.max("total_s").alias("max_s"),
    )


def detect_regressions(
    entries_df: DataFrame, lookback: int = 5, block: int = RUNS_PER_BLOCK
) -> DataFrame:
    """Compare each rerun's runtime with the median of up to ``lookback`` preceding runs of its label.

    Runs are ranked within each label and split into blocks. The trailing runs of each block are
    replicated to the next, so every block has its full lookback and can be sorted independently.
    """
    block = max(block, lookback)
    runs_df = materialize(distinct_runs(entries_df), "runs")
    rank = F.col("place")
    primary_block = divide_down(rank, block)
    lookback_window = (
        Window.partitionBy("experiment", "block")
        .orderBy(rank)
        .rowsBetween(-lookback, -1)
    )
    prior_totals = F.col("earlier")
    n_history = F.size("earlier")
    median_s = (
        prior_totals[F.shiftright(n_history - 1, 1)]
        + prior_totals[F.shiftright(n_history, 1)]
    ) / 2
    return (
        with_rank(runs_df, "place", ENTRY_RECENCY_COLUMNS, ["experiment"])
        .withColumn(
            "block",
            F.explode(F.sequence(primary_block, divide_down(rank + lookback, block))),
        )
        .withColumn(
            "earlier", F.sort_array(F.collect_list("total_s").over(lookback_window))
        )
        .filter((F.col("block") == primary_block) & (rank > 1))
        .select(
            "entry_id",
            "experiment",
            "total_s",
            n_history.alias("n_history"),
            median_s.alias("usual_s"),
            (F.col("total_s") / median_s).alias("slowdown"),
        )
    )


def find_overlapping_runs(entries_df: DataFrame) -> DataFrame:
    """Return runs that overlapped with others on the same cluster, with their overlap counts.

    A sweep line over each cluster's start and end events avoids pairwise comparisons. A run
    overlaps those that start before it ends, excluding itself and those that end at or before its
    start. Both counts are running totals over the events.
    """
    duration_ms = to_fixed_point(F.col("total_s"), 1000)
    runs_df = materialize(
        distinct_runs(entries_df)
        .select(
            "entry_id",
            split_label()["cluster"].alias("cluster"),
            add_micros(F.col("saved_at"), -1000 * duration_ms).alias("started_at"),
            "saved_at",
        )
        .filter(F.col("cluster").isNotNull()),
        "runs",
    )
    is_start = F.col("is_start")
    events_df = runs_df.withColumn("is_start", F.explode(F.lit([False, True])))
    event_time = F.when(is_start, F.col("started_at")).otherwise(F.col("saved_at"))
    # End events sort before start events on ties, so back-to-back runs do not count as overlapping.
    running_counts_df = with_running_totals(
        events_df,
        {"starts": is_start.cast("int"), "ends": (~is_start).cast("int")},
        [event_time, "is_start", "entry_id"],
        ["cluster"],
    )
    n_overlapping = F.sum(
        F.when(is_start, -F.col("ends_before")).otherwise(F.col("starts_before") - 1)
    )
    return (
        running_counts_df.groupBy(*runs_df.columns)
        .agg(n_overlapping.alias("n_overlapping"))
        .filter(F.col("n_overlapping") > 0)
    )
