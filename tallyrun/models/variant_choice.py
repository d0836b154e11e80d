"""Rate, shortlist and recommend variants. All functions take cells; see ``runs.selection``.

Spark aggregates the cells into a table whose size depends only on the number of variants, and the
iterative part of each algorithm runs on that table.
"""

from collections.abc import Sequence
from itertools import accumulate, count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrun.functions.numbers import to_fixed_point
from tallyrun.operators.joins import lookup_join
from tallyrun.plans.options import Variant, variant_names
from tallyrun.plans.sizes import SIZES
from tallyrun.runs.comparison import with_speedup
from tallyrun.runs.selection import SETUP_KEY, filter_timed_runs
from tallyrun.schemas import DOUBLE, INT, LONG, STRING, make_struct_type
from tallyrun.sources.tables import create_literal_table
from tallyrun.sources.workspace import materialize

# Weight of the global mean prior, as an equivalent number of peer clusters.
_PRIOR_CLUSTERS = 10
_LOG_UNITS = 10**6

_STRENGTH_SCHEMA = make_struct_type(
    size=STRING, variant=STRING, n_matches=LONG, wins=DOUBLE, strength=DOUBLE
)
_SHORTLIST_SCHEMA = make_struct_type(
    variant=STRING, pick_no=INT, newly_covered=LONG, covered_share=DOUBLE
)


def fit_variant_strengths(cells: DataFrame, variants: Sequence[Variant]) -> DataFrame:
    """Fit Bradley-Terry ratings per size from pairwise variant comparisons within each setup.

    One extra tie is added for every pair of variants so that all ratings exist and are positive.
    """
    names = variant_names(variants)
    times_by_variant = F.map_from_entries(
        F.collect_list(F.struct("variant", "total_s")).over(
            Window.partitionBy(*SETUP_KEY)
        )
    )
    win_exprs = {
        f"against_{i}": F.sum(
            (F.signum(F.col("totals")[name] - F.col("total_s")) + 1) / 2
        )
        for i, name in enumerate(names)
    }
    pairwise_wins = (
        filter_timed_runs(cells)
        .withColumn("totals", times_by_variant)
        .groupBy("size", "variant")
        .agg(*(expr.alias(column) for column, expr in win_exprs.items()))
    )
    all_sizes = create_literal_table(
        cells.sparkSession, ([size] for size in SIZES), make_struct_type(size=STRING)
    )
    win_columns = list(win_exprs)

    def fit_size_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        observed_wins = pdf.set_index("variant").reindex(names)[win_columns]
        wins = np.nan_to_num(observed_wins.to_numpy(dtype=float)) + 0.5
        np.fill_diagonal(wins, 0)
        n_matches = (wins + wins.T).sum(axis=1)
        columns = (key[0], names, n_matches, wins.sum(axis=1), fit_bradley_terry(wins))
        return pd.DataFrame(dict(zip(_STRENGTH_SCHEMA.fieldNames(), columns)))

    padded_wins = pairwise_wins.unionByName(all_sizes, allowMissingColumns=True)
    return padded_wins.groupBy("size").applyInPandas(fit_size_group, _STRENGTH_SCHEMA)


def fit_bradley_terry(wins: np.ndarray) -> np.ndarray:
    """Return maximum likelihood strengths that sum to 1. Requires ``wins[i, j] > 0`` for i != j.

    Newton's method on the log strengths converges in few steps even for imbalanced results,
    whereas the usual fixed-point iteration slows down as the number of matches grows.
    """
    matches = wins + wins.T
    log_strengths = np.zeros(len(wins))
    for _ in range(500):
        win_prob = 1 / (1 + np.exp(log_strengths[None, :] - log_strengths[:, None]))
        gradient = (wins * win_prob.T - wins.T * win_prob).sum(axis=1)
        information = matches * win_prob * win_prob.T
        neg_hessian = np.diag(information.sum(axis=1)) - information
        step = np.linalg.solve(neg_hessian[1:, 1:], gradient[1:])
        step_norm = np.abs(step).max(initial=0)
        log_strengths[1:] += step / max(1, 2 * step_norm)
        if step_norm < 1e-10:
            break
    return np.exp(log_strengths) / np.exp(log_strengths).sum()


def shortlist_variants(
    cells: DataFrame, variants: Sequence[Variant], tolerance_percent: int = 5
) -> DataFrame:
    """Greedily select variants until every setup has one within the tolerance of its best time.

    Setups with the same covering variants are counted together. Each set cover iteration runs one
    aggregation over the uncovered counts and collects one number per variant.
    """
    total_ms = to_fixed_point(F.col("total_s"), 1000)
    within_tolerance = total_ms * 100 <= F.min(total_ms).over(
        Window.partitionBy(*SETUP_KEY)
    ) * (100 + tolerance_percent)
    uncovered = materialize(
        filter_timed_runs(cells)
        .withColumn("covers", within_tolerance)
        .where("covers")
        .groupBy(*SETUP_KEY)
        .agg(F.sort_array(F.collect_set("variant")).alias("covering"))
        .groupBy("covering")
        .agg(F.count("*").alias("setups")),
        "coverings",
    )

    def compute_coverage_gains(setup_counts: DataFrame) -> dict[str, int]:
        by_variant = setup_counts.select(
            F.explode("covering").alias("variant"), "setups"
        )
        return dict(by_variant.groupBy("variant").sum("setups").collect())

    selected: dict[str, int] = {}
    while gains := compute_coverage_gains(uncovered):
        best = max(sorted(gains, key=variant_names(variants).index), key=gains.get)
        selected[best] = gains[best]
        uncovered = uncovered.where(~F.array_contains("covering", best))
    shares = (
        covered / sum(selected.values()) for covered in accumulate(selected.values())
    )
    return create_literal_table(
        cells.sparkSession,
        zip(selected, count(1), selected.values(), shares),
        _SHORTLIST_SCHEMA,
    )


def recommend_variants(cells: DataFrame, clusters: DataFrame) -> DataFrame:
    """For each setup with a baseline, recommend the best-performing variant on similar clusters.

    A cluster has three peer groups: same data node count, same memory per node, and similar
    baseline time. A variant's expected gain is its log speedup at that size averaged over the
    three groups, each shrunk towards its mean on all other clusters. The sums are integers, so a
    cluster's own result can be subtracted exactly to give leave-one-out means.
    """
    features = F.array(
        "datanodes", "datanode_mem_mb", F.rint(F.log2("baseline_s")).cast("int")
    )
    candidates = materialize(
        with_speedup(filter_timed_runs(cells))
        .where(F.col("baseline_s").isNotNull())
        .join(clusters.withColumnRenamed("cluster_tag", "cluster"), "cluster", "left")
        .withColumn("gain", to_fixed_point(F.log("speedup"), _LOG_UNITS))
        .select(
            *SETUP_KEY,
            "variant",
            "total_s",
            "gain",
            F.posexplode(features).alias("trait", "level"),
        )
        .fillna(0, ["level"]),
        "candidates",
    )
    peer_keys = ("size", "variant", "trait", "level")
    feature_window = Window.partitionBy("size", "variant", "trait")
    peer_stats = (
        candidates.groupBy(*peer_keys)
        .agg(F.count("*").alias("alike"), F.sum("gain").alias("alike_gain"))
        .withColumn("all", F.sum("alike").over(feature_window))
        .withColumn("all_gain", F.sum("alike_gain").over(feature_window))
    )

    def leave_one_out_mean(group: str, prior: Column, prior_weight: int) -> Column:
        total_gain = F.col(f"{group}_gain") - F.col("gain") + prior * prior_weight
        return total_gain / (F.col(group) - 1 + prior_weight)

    peer_mean = leave_one_out_mean(
        "alike", leave_one_out_mean("all", F.lit(0), 1), _PRIOR_CLUSTERS
    )
    top_candidate = F.min(F.struct(-F.col("expected"), "variant", "total_s"))
    return (
        lookup_join(
            candidates, materialize(peer_stats, "experience"), peer_keys, "inner"
        )
        .groupBy(*SETUP_KEY, "variant", "total_s")
        .agg(F.sum(F.rint(peer_mean)).alias("expected"))
        .groupBy(*SETUP_KEY)
        .agg(
            top_candidate["variant"].alias("recommended"),
            F.min("total_s").alias("best_s"),
            (top_candidate["total_s"] / F.min("total_s")).alias("times_best"),
        )
    )
