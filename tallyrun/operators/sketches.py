"""Two-stage sketch aggregation for scans with a very large number of tasks.

Every task builds a sketch per group, and a plain aggregation merges them all in one task. Here they
are first merged per bucket, so the scan keeps its full parallelism and no task merges too many.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrun.functions.plumbing import lane

# With a million tasks, each stage merges a thousand sketches at a time.
MERGE_BUCKETS = 1000

# 2**14 registers: a standard error of 0.8 percent in 8 KB, and nearly exact for small counts.
HLL_REGISTER_BITS = 14

# Exact up to this many values. Beyond that, the normalized rank error is under 0.04 percent with
# 99 percent confidence, so an error of 0.1 percent is about seven standard errors away.
KLL_SIZE = 8192


class MergeableAggregate(NamedTuple):
    """A partial aggregate expression and the function that merges a column of its results."""

    of_rows: Column
    merge: Callable[[str], Column]


def aggregate_in_two_stages(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, MergeableAggregate]
) -> DataFrame:
    """Return one row per group, with one column per named aggregate."""
    return (
        df.withColumn("_lane", lane(MERGE_BUCKETS))
        .groupBy(*keys, "_lane")
        .agg(*(aggregate.of_rows.alias(name) for name, aggregate in aggregates.items()))
        .groupBy(*keys)
        .agg(
            *(
                aggregate.merge(name).alias(name)
                for name, aggregate in aggregates.items()
            )
        )
    )


def row_count() -> MergeableAggregate:
    """Build an exact row count aggregate."""
    return MergeableAggregate(F.count("*"), F.sum)


def hll_distinct_count(column: str) -> MergeableAggregate:
    """Build an approximate distinct count aggregate using HyperLogLog."""
    sketch = F.hll_sketch_agg(column, HLL_REGISTER_BITS)
    return MergeableAggregate(
        sketch,
        lambda sketch_column: F.hll_sketch_estimate(F.hll_union_agg(sketch_column)),
    )


def quantiles(column: Column | str, fractions: Sequence[float]) -> MergeableAggregate:
    """Build an approximate quantile aggregate over a double column using KLL.

    The result is an array with one input value per fraction, or null if all inputs are null.
    """

    def merge(sketch_column: str) -> Column:
        merged = F.kll_merge_agg_double(sketch_column, KLL_SIZE)
        estimates = F.kll_sketch_get_quantile_double(merged, F.lit(list(fractions)))
        return F.when(F.kll_sketch_get_n_double(merged) > 0, estimates)

    return MergeableAggregate(F.kll_sketch_agg_double(column, KLL_SIZE), merge)
