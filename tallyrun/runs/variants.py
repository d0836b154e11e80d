"""Variant rankings and trade-off analysis over benchmark cells (see ``selection``)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrun.functions.checkpoints import step_seconds
from tallyrun.functions.numbers import round_to_decimals
from tallyrun.plans.options import BASELINE, Variant
from tallyrun.plans.sizes import SIZES
from tallyrun.plans.steps import CACHE_STEPS, REQUIRED_STEPS, STEPS
from tallyrun.runs.comparison import with_speedup
from tallyrun.runs.selection import (
    SETUP_KEY,
    get_latest_cells,
    baseline_value,
    filter_timed_runs,
)

SINGLE_NODE_CLUSTER = "1dn"


def rank_fastest_variants(cells: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` fastest variants per setup, including ties, with ratios to the best time."""
    setup_window = Window.partitionBy(*SETUP_KEY)
    ranked = filter_timed_runs(cells).select(
        *SETUP_KEY,
        "variant",
        F.rank().over(setup_window.orderBy("total_s")).alias("time_rank"),
        "total_s",
        (F.col("total_s") / F.min("total_s").over(setup_window)).alias("times_best"),
        F.count("*").over(setup_window).cast("int").alias("n_compared"),
    )
    return ranked.filter(F.col("time_rank") <= n)


def build_leaderboard(cells: DataFrame) -> DataFrame:
    """Aggregate speedups by size and variant, weighting all clusters equally."""
    return (
        with_speedup(filter_timed_runs(cells))
        .filter(F.col("baseline_s").isNotNull())
        .groupBy("size", "variant")
        .agg(
            F.count("*").alias("n_clusters"),
            F.count_if(F.col("total_s") < F.col("baseline_s")).alias("n_faster"),
            F.exp(F.avg(F.log("speedup"))).alias("mean_speedup"),
            F.min("speedup").alias("min_speedup"),
            F.max("speedup").alias("max_speedup"),
        )
    )


def compute_cluster_speedup(
    entries: DataFrame,
    clusters: DataFrame,
    variants: Sequence[Variant],
    reference_cluster: str = SINGLE_NODE_CLUSTER,
) -> DataFrame:
    """Compute each listed cluster's speedup over ``reference_cluster`` by size and variant."""
    labels = [
        f"{size}_{reference_cluster}_{variant.name}"
        for size in SIZES
        for variant in variants
    ]
    reference_cells = filter_timed_runs(
        get_latest_cells(entries.filter(F.col("experiment").isin(labels)), variants)
    )
    # Safe to broadcast: at most one row per label above, regardless of the log size.
    reference_cells = F.broadcast(
        reference_cells.select(
            "size", "variant", F.col("total_s").alias("single_node_s")
        )
    )
    cluster_configs = clusters.withColumnRenamed("cluster_tag", "cluster")
    other_clusters = cluster_configs.filter(F.col("cluster") != reference_cluster)
    return (
        filter_timed_runs(get_latest_cells(entries, variants))
        .join(other_clusters, "cluster")
        .join(reference_cells, ["size", "variant"], "left")
        .select(
            *SETUP_KEY,
            "variant",
            "datanodes",
            "replication",
            "total_s",
            "single_node_s",
            (F.col("single_node_s") / F.col("total_s")).alias("speedup"),
        )
    )


def compute_cache_payoff(cells: DataFrame) -> DataFrame:
    """Compute cache fill time, time saved and extra heap usage per cache variant and setup."""
    fill_exprs, savings_exprs = [], []
    for variant, cache_step in CACHE_STEPS.items():
        downstream_steps = [
            step for step in STEPS[STEPS.index(cache_step) :] if step in REQUIRED_STEPS
        ]
        downstream_seconds = sum(map(step_seconds, downstream_steps))
        is_variant = F.col("variant") == variant
        fill_exprs.append(F.when(is_variant, step_seconds(cache_step)))
        savings_exprs.append(
            F.when(is_variant, baseline_value(downstream_seconds) - downstream_seconds)
        )
    peak_ram = F.col("peak_ram_mb")
    return (
        cells.filter(F.col("variant").isin(BASELINE, *CACHE_STEPS))
        .select(
            *SETUP_KEY,
            "variant",
            F.coalesce(*fill_exprs).alias("fill_s"),
            F.coalesce(*savings_exprs).alias("saved"),
            (peak_ram - baseline_value(peak_ram)).alias("extra_ram"),
            baseline_value(F.lit(True)).alias("has_baseline"),
        )
        .filter(F.col("has_baseline") & (F.col("variant") != BASELINE))
        .select(
            *SETUP_KEY,
            "variant",
            "fill_s",
            round_to_decimals(F.col("saved"), 3).alias("saved_s"),
            round_to_decimals(F.col("saved") - F.col("fill_s"), 3).alias("net_s"),
            round_to_decimals(F.col("extra_ram"), 1).alias("extra_ram_mb"),
        )
    )


def find_pareto_frontier(cells: DataFrame) -> DataFrame:
    """Return the cells in each setup that are Pareto-optimal for run time and peak heap usage."""
    metrics = F.struct("total_s", "peak_ram_mb")
    return (
        filter_timed_runs(cells)
        .filter(F.col("peak_ram_mb") > 0)
        .withColumn(
            "rivals", F.collect_list(metrics).over(Window.partitionBy(*SETUP_KEY))
        )
        .filter(~F.exists("rivals", lambda other: _dominates(other, metrics)))
        .select(
            *SETUP_KEY,
            "variant",
            "total_s",
            "peak_ram_mb",
            F.size(F.filter("rivals", lambda other: _dominates(metrics, other))).alias(
                "n_beaten"
            ),
        )
    )


def _dominates(left: Column, right: Column) -> Column:
    no_worse = (left["total_s"] <= right["total_s"]) & (
        left["peak_ram_mb"] <= right["peak_ram_mb"]
    )
    return no_worse & (left != right)
