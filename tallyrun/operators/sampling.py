"""Exact-size stratified sampling without sorting or shuffling the full table."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrun.functions.numbers import divide_up
from tallyrun.operators.joins import lookup_join
from tallyrun.session import get_shuffle_partitions
from tallyrun.sources.workspace import materialize


def draw_nested_samples(
    df: DataFrame,
    strata: Sequence[str],
    sample_divisors: Mapping[str, int],
    unique_key: Sequence[Column | str],
    seed: int,
) -> DataFrame:
    """Draw a 1-in-N sample of every stratum for each divisor N, rounding sample sizes up.

    Returns the rows of the largest sample with a boolean column per name in ``sample_divisors``.
    Smaller samples are subsets of larger ones. ``unique_key`` must be unique across all rows,
    including duplicates; the same keys and seed produce the same samples.

    A hash randomly orders each stratum's rows and assigns them to evenly sized bins. The bin
    counts identify each sample's cutoff bin, and only those bins are sorted.
    """
    n_bins = 8 * get_shuffle_partitions(df.sparkSession)
    binned = df.withColumn("_draw", F.xxhash64(F.lit(seed), *unique_key)).withColumn(
        "_bin", F.pmod("_draw", F.lit(n_bins))
    )
    bin_id = F.col("_bin")
    rank_in_bin = F.col("_place")
    cutoffs = {name: F.col("_ends")[name] for name in sample_divisors}
    cutoff_bins = F.array(*(cutoff["bin"] for cutoff in cutoffs.values()))
    cutoffs_df = materialize(
        _compute_sample_cutoffs(binned, strata, sample_divisors), "sample-ends"
    )
    eligible = lookup_join(binned, cutoffs_df, strata, "inner").filter(
        bin_id <= F.array_max(cutoff_bins)
    )
    is_cutoff_bin = F.array_contains(cutoff_bins, bin_id)
    candidates = materialize(
        eligible.withColumn("_is_edge", is_cutoff_bin), "candidates"
    )

    bin_window = Window.partitionBy(*strata, "_bin").orderBy("_draw", *unique_key)
    cutoff_bin_rows = candidates.filter("_is_edge").withColumn(
        "_place", F.row_number().over(bin_window)
    )
    ranked = (
        candidates.filter(~F.col("_is_edge"))
        .withColumn("_place", F.lit(0))
        .unionByName(cutoff_bin_rows)
    )
    membership_flags = [
        F.when(bin_id == cutoff["bin"], rank_in_bin <= cutoff["rows"]).otherwise(
            bin_id < cutoff["bin"]
        )
        for cutoff in cutoffs.values()
    ]
    flagged = ranked.withColumns(dict(zip(sample_divisors, membership_flags))).select(
        *df.columns, *sample_divisors
    )
    return flagged.filter(reduce(or_, map(F.col, sample_divisors)))


def _compute_sample_cutoffs(
    binned: DataFrame, strata: Sequence[str], sample_divisors: Mapping[str, int]
) -> DataFrame:
    """Compute ``_ends`` per stratum: each sample's last ``bin`` and its row limit, ``rows``."""
    stratum_window = Window.partitionBy(*strata)
    rows_before = F.sum("_rows").over(stratum_window.orderBy("_bin")) - F.col("_rows")

    def compute_cutoff(divisor: int) -> Column:
        rows_needed = divide_up(F.col("_all"), divisor) - F.col("_before")
        cutoff = F.struct(F.col("_bin").alias("bin"), rows_needed.alias("rows"))
        return F.max(F.when(rows_needed > 0, cutoff))

    return (
        binned.groupBy(*strata, "_bin")
        .agg(F.count("*").alias("_rows"))
        .withColumns(
            {"_before": rows_before, "_all": F.sum("_rows").over(stratum_window)}
        )
        .groupBy(*strata)
        .agg(
            F.struct(
                *(
                    compute_cutoff(divisor).alias(name)
                    for name, divisor in sample_divisors.items()
                )
            ).alias("_ends")
        )
    )
