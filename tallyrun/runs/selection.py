"""Shared filtering and deduplication for run log analyses.

A *planned run* is an entry whose label has a known size and variant, on any cluster. A *cell* of
the experiment matrix is the latest planned run for a label. A *setup* is a (cluster, size) pair.
It has at most one cell per variant, so window partitions and collected lists of cells per setup
or cluster stay small regardless of log size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrun.functions.labels import split_label
from tallyrun.functions.numbers import nan_to_null
from tallyrun.operators.newest import get_latest_per_key
from tallyrun.plans.options import BASELINE, STANDARD_VARIANTS, Variant, variant_names
from tallyrun.plans.sizes import SIZES

SETUP_KEY = ("cluster", "size")
ENTRY_RECENCY_COLUMNS = ("saved_at", "entry_id")


def get_latest_runs(entries_df: DataFrame) -> DataFrame:
    """Return the latest entry for each label, so reruns supersede earlier runs."""
    return get_latest_per_key(entries_df, ["experiment"], ENTRY_RECENCY_COLUMNS)


def filter_planned_runs(
    entries_df: DataFrame, variants: Sequence[Variant] = STANDARD_VARIANTS
) -> DataFrame:
    """Filter entries to planned runs, adding ``size``, ``cluster`` and ``variant`` columns."""
    cleaned_metrics = {name: nan_to_null(name) for name in ("total_s", "peak_ram_mb")}
    is_planned = F.col("size").isin(*SIZES) & F.col("variant").isin(
        variant_names(variants)
    )
    return entries_df.withColumns(split_label() | cleaned_metrics).filter(is_planned)


def get_latest_cells(
    entries_df: DataFrame, variants: Sequence[Variant] = STANDARD_VARIANTS
) -> DataFrame:
    """Return the latest planned run for each label. Nulls are not filled from older runs."""
    return filter_planned_runs(get_latest_runs(entries_df), variants)


def filter_timed_runs(runs_df: DataFrame) -> DataFrame:
    """Return the runs with a positive total runtime."""
    return runs_df.filter((F.col("total_s") > 0) & ~F.isnan("total_s"))


def distinct_runs(entries_df: DataFrame) -> DataFrame:
    """Deduplicate timed runs, planned or not, keeping the lowest ``entry_id`` for each."""
    dedup_key = ("experiment", "saved_at", "total_s")
    return (
        filter_timed_runs(entries_df)
        .groupBy(*dedup_key)
        .agg(F.min("entry_id").alias("entry_id"))
    )


def baseline_value(value: Column) -> Column:
    """Return ``value`` from the baseline cell of each row's setup, or null if there is none."""
    return F.max(F.when(F.col("variant") == BASELINE, value)).over(
        Window.partitionBy(*SETUP_KEY)
    )
