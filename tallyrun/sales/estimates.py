"""Sketch- and sample-based estimates. Each uses a single scan and shuffles no transaction rows."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrun.functions.money import to_amount
from tallyrun.functions.plumbing import lane
from tallyrun.operators.sketches import (
    MERGE_BUCKETS,
    MergeableAggregate,
    aggregate_in_two_stages,
    hll_distinct_count,
    quantiles,
    row_count,
)
from tallyrun.sales.report import MARKET_KEY, aggregate_sums


def estimate_distinct_buyers(transactions: DataFrame) -> DataFrame:
    """Return exact purchase counts and approximate distinct user and product counts per market."""
    aggregates = {
        "tx_count": row_count(),
        "n_users": hll_distinct_count("user_id"),
        "n_products": hll_distinct_count("product_id"),
    }
    return aggregate_in_two_stages(transactions, MARKET_KEY, aggregates)


def estimate_revenue_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate percentiles and the exact min and max of purchase revenue per category."""
    aggregates = {
        "tx_count": row_count(),
        "min_revenue": MergeableAggregate(F.min("revenue"), F.min),
        "quantiles": quantiles(
            "revenue", [percentile / 100 for percentile in percentiles]
        ),
        "max_revenue": MergeableAggregate(F.max("revenue"), F.max),
    }
    return aggregate_in_two_stages(transactions, ["category"], aggregates).select(
        "category",
        "tx_count",
        "min_revenue",
        *(
            F.col("quantiles")[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
        "max_revenue",
    )


def find_hot_keys(
    transactions: DataFrame,
    columns: Sequence[str] = ("user_id", "product_id"),
    min_support: float = 0.001,
) -> DataFrame:
    """Return all keys with a row fraction of at least ``min_support``, and none below half of it.

    Frequent-item sketches are merged per bucket first, so no single task merges all of them.
    With ``k`` counters, the error is at most ``3.5 / k`` of the rows, here ``min_support / 6``.
    """
    n_counters = F.lit(ceil(21 / min_support))
    max_keys = F.lit(ceil(2 / min_support))
    sketches = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.call_function("approx_top_k_accumulate", F.col(column), n_counters).alias(
                "sketch"
            ),
        )
        for column in columns
    ]
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), n_counters)
    frequent_items = F.call_function("approx_top_k_estimate", F.col("sketch"), max_keys)
    return (
        transactions.withColumn("lane", lane(MERGE_BUCKETS))
        .groupBy("lane")
        .agg(F.count("*").alias("rows"), F.array(*sketches).alias("sketches"))
        .select("rows", F.inline("sketches"))
        .groupBy("column_name")
        .agg(F.sum("rows").alias("total_rows"), merged_sketch.alias("sketch"))
        .select(
            "column_name",
            F.inline(frequent_items).alias("key_value", "est_rows"),
            "total_rows",
        )
        .filter(F.col("est_rows") >= 0.75 * min_support * F.col("total_rows"))
    )


def estimate_revenue_from_sample(
    transactions: DataFrame, scale_factor: int = 10, seed: int = 42
) -> DataFrame:
    """Estimate purchases and revenue per category from a ``1 / scale_factor`` random sample."""
    return aggregate_sums(
        transactions.sample(1 / scale_factor, seed), ["category"]
    ).select(
        "category",
        F.col("tx_count").alias("sample_rows"),
        (F.col("tx_count") * scale_factor).alias("est_count"),
        to_amount(F.col("revenue_cents") * scale_factor).alias("est_revenue"),
    )
