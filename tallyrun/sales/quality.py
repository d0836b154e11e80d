"""Data quality checks for transactions, and metrics on the effects of cleaning."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrun import schemas
from tallyrun.functions.money import (
    float_revenue_cents,
    revenue_cents,
    to_amount,
    sum_cents,
)
from tallyrun.functions.numbers import divide_down, to_fixed_point
from tallyrun.operators.joins import lookup_join
from tallyrun.plans import steps
from tallyrun.sales.rankings import contenders, top_rows_per_market
from tallyrun.sales.report import MARKET_KEY, aggregate_sums
from tallyrun.sales.rows import (
    enrich,
    is_complete,
    is_discounted,
    has_valid_value,
    with_features,
)
from tallyrun.sources import catalog
from tallyrun.sources.workspace import materialize

GROUPING_KEYS = ("user_id", "product_id", "category", "payment_method", "region")


def count_missing_values(transactions: DataFrame) -> DataFrame:
    """Count, per column and in one pass, the null or invalid values that get a row dropped."""
    n_missing = sum(
        (~has_valid_value(field)).cast("int") for field in schemas.TRANSACTION_SCHEMA
    )
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("total_rows"),
            F.count_if(F.col(field.name).isNull()).alias("null_rows"),
            F.count_if(F.col(field.name).isNotNull() & ~has_valid_value(field)).alias(
                "unusable_rows"
            ),
            F.count_if(~has_valid_value(field) & (F.col("n_missing") == 1)).alias(
                "sole_cause_rows"
            ),
            F.count_if(F.col("n_missing") == 0).alias("complete_rows"),
        )
        for field in schemas.TRANSACTION_SCHEMA
    ]
    stats_df = transactions.withColumn("n_missing", n_missing).agg(
        F.array(*column_stats).alias("all")
    )
    return stats_df.select(F.inline("all"))


def count_rows_per_step(transactions: DataFrame, category_meta: DataFrame) -> DataFrame:
    """Count the output rows of each of the report job's seven steps, using two scans."""
    is_kept = F.col("is_kept")
    flagged_df = (
        with_features(transactions)
        .withColumn("is_complete", is_complete())
        .withColumn("is_kept", F.col("is_complete") & is_discounted())
    )
    market_cols = (F.when(is_kept, F.col(name)).alias(name) for name in MARKET_KEY)
    stats_df = flagged_df.groupBy("is_complete", "is_kept", *market_cols).agg(
        F.count("*").alias("count"), F.max("revenue").alias("revenue")
    )
    stats_df = materialize(stats_df, "step-tallies")
    candidates_df = contenders(
        flagged_df.filter(is_kept), rivals=stats_df.filter(is_kept)
    )
    row_count = F.col("count")
    count_dfs = [
        stats_df.agg(
            F.sum(row_count).alias(steps.LOAD),
            F.sum(F.when(F.col("is_complete"), row_count)).alias(steps.FEATURES),
            F.sum(F.when(is_kept, row_count)).alias(steps.FILTER),
        ),
        enrich(stats_df.filter(is_kept), category_meta).agg(
            F.sum(row_count).alias(steps.JOIN),
            F.count("*").alias(steps.GROUP),
            F.count("*").alias(steps.WRITE),
        ),
        top_rows_per_market(candidates_df).agg(F.sum("top_rows").alias(steps.RANK)),
    ]
    unpivoted_dfs = (df.unpivot([], None, "step", "row_count") for df in count_dfs)
    return reduce(DataFrame.union, unpivoted_dfs).fillna(0)


def find_domain_violations(
    complete_df: DataFrame, price_ranges: DataFrame
) -> DataFrame:
    """Return transactions outside the documented ranges; ``faults`` lists the violated rules."""
    violations = {
        "quantity": ~F.col("quantity").between(*catalog.QUANTITIES),
        "discount": ~F.col("discount").between(*catalog.DISCOUNTS),
        "category": F.col("price_lo").isNull(),
        "price": ~F.col("price").between(F.col("price_lo"), F.col("price_hi")),
    }
    violated_rules = F.concat_ws(
        ",", *(F.when(condition, rule) for rule, condition in violations.items())
    )
    return (
        lookup_join(complete_df, price_ranges, ["category"])
        .select(*schemas.TRANSACTION_COLUMNS, violated_rules.alias("faults"))
        .filter(F.col("faults") != "")
    )


def find_unmatched_categories(
    discounted_df: DataFrame, category_meta: DataFrame
) -> DataFrame:
    """Find categories missing from ``category_meta``; suggest a match ignoring case and padding."""
    sums_df = aggregate_sums(discounted_df, ["category"]).select(
        "category", "tx_count", "revenue_cents"
    )
    sales_df = materialize(sums_df, "category-sums")
    normalized_category = F.lower(F.trim("category")).alias("spelling")
    lookup_df = category_meta.groupBy(normalized_category).agg(
        F.min("category").alias("likely_category")
    )
    return (
        sales_df.join(category_meta, "category", "anti")
        .select("*", normalized_category)
        .join(lookup_df, "spelling", "left")
        .select(
            "category",
            "tx_count",
            to_amount("revenue_cents").alias("total_revenue"),
            (F.col("tx_count") / sales_df.agg(F.sum("tx_count")).scalar()).alias(
                "tx_share"
            ),
            "likely_category",
        )
    )


def profile_key_skew(
    discounted_df: DataFrame, keys: Sequence[str] = GROUPING_KEYS
) -> DataFrame:
    """Compute data skew statistics for each key in a single scan.

    ``effective_values`` is the cardinality of a uniform key that would distribute the rows equally
    well, and therefore the maximum useful parallelism of a shuffle on this key.
    """
    id_keys = [
        key for key in keys if discounted_df.schema[key].dataType != schemas.STRING
    ]
    string_keys = [key for key in keys if key not in id_keys]
    frequencies_df = discounted_df.groupingSets([[key] for key in keys], *keys).agg(
        F.coalesce(*(F.when(F.grouping(key) == 0, key) for key in keys)).alias(
            "column_name"
        ),
        F.count("*").alias("rows"),
    )
    row_count = F.col("rows")
    most_frequent_first = F.struct(
        -row_count,
        F.coalesce(*id_keys, F.lit(None).cast("long")).alias("id"),
        F.coalesce(*string_keys, F.lit(None).cast("string")).alias("text"),
    )
    top_value = F.min(most_frequent_first)
    return frequencies_df.groupBy("column_name").agg(
        F.count("*").alias("distinct_values"),
        F.coalesce(top_value["id"].cast("string"), top_value["text"]).alias(
            "top_value"
        ),
        F.max(row_count).alias("top_rows"),
        (F.max(row_count) / F.sum(row_count)).alias("top_share"),
        (F.pow(F.sum(row_count), 2) / F.sum(F.pow(row_count, 2))).alias(
            "effective_values"
        ),
    )


def compute_rounding_drift(discounted_df: DataFrame) -> DataFrame:
    """Compute the difference between floating-point and exact revenue per category."""
    drift = F.col("drift")
    return (
        discounted_df.withColumn(
            "drift", (float_revenue_cents() - revenue_cents()).try_cast("long")
        )
        .groupBy("category")
        .agg(
            F.count("*").alias("tx_count"),
            F.count_if(drift != 0).alias("differing_rows"),
            sum_cents().try_cast("long").alias("exact_cents"),
            (sum_cents() + F.sum(drift)).try_cast("long").alias("float_cents"),
            F.sum(drift).alias("drift_cents"),
        )
    )


def build_price_histogram(
    complete_df: DataFrame, price_ranges: DataFrame, n_bins: int = 10
) -> DataFrame:
    """Count transactions per equal-width bin of each category's price range, including empty bins.

    Bin -1 holds prices below the range and bin ``n_bins`` holds prices above it.
    """
    price, price_lo, price_hi = (
        to_fixed_point(F.col(c), 100) for c in ("price", "price_lo", "price_hi")
    )
    in_range_bin = F.least(
        divide_down((price - price_lo) * n_bins, price_hi - price_lo), F.lit(n_bins - 1)
    )
    bin_no = (
        F.when(price < price_lo, -1)
        .when(price > price_hi, n_bins)
        .otherwise(in_range_bin)
    )
    bin_counts_df = (
        lookup_join(complete_df, price_ranges, ["category"], "inner")
        .groupBy("category", bin_no.cast("int").alias("bin_no"))
        .count()
        .groupBy("category")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "bins"
            ),
            F.sum("count").alias("all_rows"),
        )
    )
    tx_count = _zero_if_null(F.col("bins")[F.col("bin_no")])
    return (
        price_ranges.join(bin_counts_df, "category", "left")
        .withColumn("bin_no", F.explode(F.sequence(F.lit(-1), F.lit(n_bins))))
        .select(
            "category",
            "bin_no",
            tx_count.alias("tx_count"),
            (tx_count / F.col("all_rows")).alias("tx_share"),
        )
    )


def _zero_if_null(count: Column) -> Column:
    return F.coalesce(count, F.lit(0))
