"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrun.functions.plumbing import lane
from tallyrun.session import (
    MIB,
    get_broadcast_threshold,
    estimate_size_bytes,
    get_shuffle_partitions,
    is_skew_join_enabled,
)

# A table this small has so few keys that all are hot, and is cheap to replicate for every salt.
FULL_REPLICATION_MAX_BYTES = MIB // 64
# At this sample size, a key that fills a task is seven standard deviations above the hot threshold.
SAMPLES_PER_TASK = 200


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key; ``how`` is left, inner, semi or anti.

    The table is broadcast if its size is known and within the session's broadcast threshold.
    Otherwise both sides are shuffled and hot keys are split across tasks, by AQE skew join if
    enabled and by salting if not. Pass a materialized table so that its size estimate is accurate.
    """
    spark = df.sparkSession
    lookup_bytes = estimate_size_bytes(lookup_df)
    if lookup_bytes <= get_broadcast_threshold(spark):
        return df.join(F.broadcast(lookup_df), list(on), how)
    salt_all_keys = lookup_bytes <= FULL_REPLICATION_MAX_BYTES or df.isStreaming
    if is_skew_join_enabled(spark) and not salt_all_keys:
        return df.join(lookup_df, list(on), how)
    n_salts = get_shuffle_partitions(spark)
    is_hot = F.lit(True) if salt_all_keys else build_hot_key_predicate(df, on, n_salts)
    salt = F.when(is_hot, lane(n_salts)).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    )
    replicated = lookup_df.withColumn("_lane", all_salts).hint("merge")
    return (
        df.withColumn("_lane", salt).join(replicated, [*on, "_lane"], how).drop("_lane")
    )


def build_hot_key_predicate(df: DataFrame, on: Sequence[str], lanes: int) -> Column:
    """Build a predicate matching keys of ``df`` that would fill at least half of one of ``lanes``
    tasks. It can be applied to any DataFrame with the key columns.

    Hot keys are estimated from a sample, so use it only for partitioning, never to affect results.
    """
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in on)
    )
    n_rows = max(1, df.count())
    n_sampled = min(n_rows, lanes * SAMPLES_PER_TASK)
    key_counts = (
        df.sample(n_sampled / n_rows, seed=1).groupBy(key_hash.alias("digest")).count()
    )
    hot_keys = key_counts.filter(F.col("count") >= n_sampled / (2 * lanes))
    return key_hash.isin([row.digest for row in hot_keys.collect()])
