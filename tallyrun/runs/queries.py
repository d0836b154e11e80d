"""Run log queries. Each reads its input tables from a data directory.

Jobs persist their tables in ``folder`` so later runs can resume. By default a new folder is used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tallyrun.functions.numbers import round_to_decimals
from tallyrun.operators.batches import REPLAY_BATCHES
from tallyrun.plans.options import Variant, read_variants
from tallyrun.runs import (
    entries,
    exchange,
    gains,
    history,
    samples,
    selection,
    trimming,
    variants,
)
from tallyrun.runs.log import RunLog
from tallyrun.schemas import OPTIONS_SCHEMA
from tallyrun.sources.tables import read_table
from tallyrun.sources.workspace import materialize, new_working_folder


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_entries")


def _read_planned_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.filter_planned_runs(
        _read_entries(spark, data_dir), read_variants(spark, data_dir)
    )


def _read_cells_and_variants(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[Variant]]:
    planned_variants = read_variants(spark, data_dir)
    return (
        selection.get_latest_cells(_read_entries(spark, data_dir), planned_variants),
        planned_variants,
    )


def _read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_cells_and_variants(spark, data_dir)[0]


def fastest_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three fastest variants per cluster and size."""
    return variants.rank_fastest_variants(_read_cells(spark, data_dir))


def variant_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's speedup across all clusters, per size."""
    return variants.build_leaderboard(_read_cells(spark, data_dir))


def cluster_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cluster's runs with the matching runs on the single-node cluster."""
    clusters_df = read_table(spark, data_dir, "storage_clusters")
    planned_variants = read_variants(spark, data_dir)
    return variants.compute_cluster_speedup(
        _read_entries(spark, data_dir), clusters_df, planned_variants
    )


def cache_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the time spent populating a cache with the time saved and the heap overhead."""
    return variants.compute_cache_payoff(_read_cells(spark, data_dir))


def time_memory_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto-optimal variants by runtime and heap usage, per cluster and size."""
    return variants.find_pareto_frontier(_read_cells(spark, data_dir))


def option_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each execution option's speedup per size, from variants that differ only in it."""
    return gains.compute_option_effects(*_read_cells_and_variants(spark, data_dir))


def step_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time each variant saves or loses relative to the baseline, per size and step."""
    return gains.compute_step_gains(_read_cells(spark, data_dir))


def speedup_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speedups from all runs, with confidence intervals to assess significance."""
    return gains.compute_speedup_intervals(
        _read_entries(spark, data_dir), read_variants(spark, data_dir)
    )


def active_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the execution options enabled in each recorded run."""
    return entries.explode_active_options(_read_entries(spark, data_dir))


def run_step_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full run history with one row per step."""
    return entries.explode_steps(_read_entries(spark, data_dir))


def run_entry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation failures in each entry's label, options, steps, peak heap or runtime."""
    return entries.audit_entries(
        _read_entries(spark, data_dir), read_variants(spark, data_dir)
    )


def bottleneck_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each step is the slowest, per size and variant."""
    return history.find_bottleneck_steps(_read_planned_runs(spark, data_dir))


def approx_step_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p95 and p99 step durations, per size and variant."""
    return history.estimate_step_time_percentiles(_read_planned_runs(spark, data_dir))


def rerun_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runtime variability across the reruns of each label."""
    return history.compute_rerun_variability(_read_entries(spark, data_dir))


def run_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rerun's runtime with the rolling median of its label's preceding runs."""
    return history.detect_regressions(_read_entries(spark, data_dir))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that overlapped with others on the same cluster, which distorts their timings."""
    return history.find_overlapping_runs(_read_entries(spark, data_dir))


def trimmed_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a robust runtime estimate per label after iteratively removing outliers."""
    return trimming.compute_trimmed_times(_read_entries(spark, data_dir))


def run_files_merge_job(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Persist the central log, merge in the results files and return the action taken per label."""
    folder = folder or new_working_folder(spark, "merge")
    run_log = RunLog(spark, f"{folder}/log")
    run_log.upsert(_read_entries(spark, data_dir))
    merged_df = exchange.merge_files(
        run_log, read_table(spark, data_dir, "run_files"), folder
    )
    return merged_df.select(
        "experiment", "action", "saved_at", "total_s", "peak_ram_mb", "file_id"
    )


def run_log_json_export(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Export the current run log as one JSON results file per cluster and return their contents."""
    folder = folder or new_working_folder(spark, "export")
    cluster_files_df = exchange.build_cluster_files(_read_entries(spark, data_dir))
    cluster_files_df = materialize(cluster_files_df, "cluster-files")
    exchange.export_files(cluster_files_df, folder)
    return cluster_files_df
