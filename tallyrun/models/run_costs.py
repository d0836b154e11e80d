"""Run time and heap usage models for rating clusters and predicting the cost of a run.

All functions take planned runs; see ``runs.selection``.
"""

from collections.abc import Sequence
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrun.functions.numbers import divide_down
from tallyrun.models.effects import fit_effects
from tallyrun.operators.joins import lookup_join
from tallyrun.operators.ordering import with_running_totals
from tallyrun.plans.options import Variant
from tallyrun.plans.sizes import SIZES, size_rows
from tallyrun.runs.selection import ENTRY_RECENCY_COLUMNS, filter_timed_runs
from tallyrun.sources.workspace import materialize

HIGH_HEAP_MB = 768
HOLDOUT_DIVISOR = 5

# Hardware of the smallest cluster, also used as the default for unlisted clusters.
_BASE_HARDWARE = {"datanodes": 1, "replication": 1, "datanode_mem_mb": 1024}

# Variance between clusters exceeds that between reruns, so a few runs estimate a cluster well.
_PREDICTION_PENALTY = 0.5
_MIN_SPREAD = 0.001


def estimate_cluster_slowness(
    runs: DataFrame, variants: Sequence[Variant]
) -> DataFrame:
    """Estimate each cluster's relative slowdown factor, controlling for the workloads it ran."""
    model = fit_effects(filter_timed_runs(runs), F.log("total_s"), variants)
    return model.clusters.select(
        "cluster", "n_runs", F.exp("cluster_effect").alias("slowness")
    )


def fit_scaling_curves(runs: DataFrame) -> DataFrame:
    """Fit fixed and per-million-row seconds for each cluster and variant with two or more sizes."""
    million_rows = size_rows() / 1_000_000
    n_sizes = sum(F.max((F.col("size") == size).cast("int")) for size in SIZES)
    return (
        filter_timed_runs(runs)
        .groupBy("cluster", "variant")
        .agg(
            F.count("*").alias("n_runs"),
            n_sizes.alias("n_sizes"),
            F.regr_intercept("total_s", million_rows).alias("fixed_s"),
            F.regr_slope("total_s", million_rows).alias("s_per_million"),
        )
        .filter(F.col("n_sizes") >= 2)
    )


def predict_run_times(
    runs: DataFrame, clusters: DataFrame, variants: Sequence[Variant]
) -> DataFrame:
    """Return ``predicted_s`` for every timed run, holding the latest fifth out of training."""
    fitted = _fit_log_model(runs, "total_s", clusters, variants)
    return fitted.select(
        "entry_id", "held_out", "total_s", F.exp("fitted").alias("predicted_s")
    )


def predict_heap_pressure(
    runs: DataFrame,
    clusters: DataFrame,
    variants: Sequence[Variant],
    limit_mb: float = HIGH_HEAP_MB,
) -> DataFrame:
    """Predict the probability (``risk``) of exceeding the limit for each run with a recorded peak.

    The model regresses on peak memory, which is more informative than a binary over-limit label,
    and assumes that the training residuals follow a logistic distribution.
    """
    fitted = _fit_log_model(runs, "peak_ram_mb", clusters, variants)
    mean_abs_error = F.avg(F.abs(F.log("peak_ram_mb") - F.col("fitted")))
    # A logistic distribution's mean absolute deviation is 2 ln 2 times its scale.
    scale = fitted.filter(~F.col("held_out")).agg(
        F.greatest(mean_abs_error / (2 * log(2)), F.lit(_MIN_SPREAD))
    )
    return fitted.select(
        "entry_id",
        "held_out",
        (F.col("peak_ram_mb") > limit_mb).alias("is_high"),
        (1 / (1 + F.exp((log(limit_mb) - F.col("fitted")) / scale.first()[0]))).alias(
            "risk"
        ),
    )


def _fit_log_model(
    runs: DataFrame,
    target_column: str,
    clusters: DataFrame,
    variants: Sequence[Variant],
) -> DataFrame:
    """Return runs with a positive target, adding ``held_out`` and the log prediction ``fitted``."""
    valid_runs = runs.filter(F.col(target_column) > 0).select(
        *ENTRY_RECENCY_COLUMNS, "size", "cluster", "variant", target_column
    )
    n_newer_runs = F.col("runs_total") - F.col("runs_before") - 1
    split_runs = with_running_totals(
        valid_runs, {"runs": F.lit(1)}, ENTRY_RECENCY_COLUMNS
    ).select(
        *valid_runs.columns,
        (n_newer_runs < divide_down(F.col("runs_total"), HOLDOUT_DIVISOR)).alias(
            "held_out"
        ),
    )
    hardware_features = {
        name: F.coalesce(F.log(F.col(name) / base), F.lit(0.0))
        for name, base in _BASE_HARDWARE.items()
    }
    features_df = lookup_join(
        materialize(split_runs, "split-runs"),
        clusters.withColumnRenamed("cluster_tag", "cluster"),
        ["cluster"],
    ).withColumns(hardware_features)
    train_df = features_df.filter(~F.col("held_out"))
    model = fit_effects(
        train_df,
        F.log(target_column),
        variants,
        list(hardware_features),
        _PREDICTION_PENALTY,
    )
    return model.predict(features_df, "fitted")
