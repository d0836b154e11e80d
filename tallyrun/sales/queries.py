"""Queries on shop transactions. Each reads its input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyrun.functions.money import CENT_PARTS
from tallyrun.operators import layout
from tallyrun.plans.options import ExecutionOptions
from tallyrun.sales import baskets, estimates, quality, report, rows
from tallyrun.sources.tables import read_table


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_transactions")


def _read_complete_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows.complete_rows(_read_transactions(spark, data_dir))


def _read_discounted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows.prepare_discounted_rows(_read_transactions(spark, data_dir))


def _category_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_meta")


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete transactions with their revenue and price bucket."""
    return rows.with_features(_read_complete_transactions(spark, data_dir)).drop(
        *CENT_PARTS
    )


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discounted transactions with the vertical and tier of their category."""
    discounted_df = _read_discounted_transactions(spark, data_dir).drop(*CENT_PARTS)
    return rows.enrich(discounted_df, _category_meta(spark, data_dir))


def revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate discounted sales by category and region in one scan, highest revenue first."""
    return report.build_revenue_report(
        _read_discounted_transactions(spark, data_dir), _category_meta(spark, data_dir)
    )


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute report subtotals by category, vertical, tier and region, plus the grand total."""
    return report.compute_subtotals(
        _read_discounted_transactions(spark, data_dir), _category_meta(spark, data_dir)
    )


def price_bucket_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot discounted sales per category and region into low, mid and high price buckets."""
    return report.build_price_bucket_matrix(
        _read_discounted_transactions(spark, data_dir), _category_meta(spark, data_dir)
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment method's share of discounted sales by region and price bucket."""
    return report.payment_mix(_read_discounted_transactions(spark, data_dir))


def discount_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and revenue passing discount thresholds from 0 to 50 percent."""
    return report.sweep_discount_thresholds(
        rows.with_features(_read_complete_transactions(spark, data_dir))
    )


def co_purchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, find the three other products with the most buyers in common."""
    return baskets.find_top_co_purchases(_read_complete_transactions(spark, data_dir))


def load_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded rows and, per column, the missing values that get a row dropped."""
    return quality.count_missing_values(_read_transactions(spark, data_dir))


def step_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the output rows of each step of the report job."""
    return quality.count_rows_per_step(
        _read_transactions(spark, data_dir), _category_meta(spark, data_dir)
    )


def transaction_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions outside the documented ranges, with the rules each one violates."""
    price_ranges = read_table(spark, data_dir, "price_ranges")
    return quality.find_domain_violations(
        _read_complete_transactions(spark, data_dir), price_ranges
    )


def unmatched_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories missing from ``category_meta``, with their revenue and likely match."""
    return quality.find_unmatched_categories(
        _read_discounted_transactions(spark, data_dir), _category_meta(spark, data_dir)
    )


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the skew of discounted transactions for each candidate grouping key."""
    return quality.profile_key_skew(_read_discounted_transactions(spark, data_dir))


def revenue_rounding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the floating-point revenue used by legacy reports with exact revenue."""
    return quality.compute_rounding_drift(
        _read_discounted_transactions(spark, data_dir)
    )


def price_range_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of prices over each category's expected price range."""
    price_ranges = read_table(spark, data_dir, "price_ranges")
    return quality.build_price_histogram(
        _read_complete_transactions(spark, data_dir), price_ranges
    )


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count discounted rows per partition as scanned, with repartition(8) and with coalesce(4)."""
    layouts = {
        "scanned": ExecutionOptions(),
        "repartition": ExecutionOptions(repartition=8),
        "coalesce": ExecutionOptions(coalesce=4),
    }
    discounted_df = _read_discounted_transactions(spark, data_dir).select("category")
    return layout.count_rows_per_partition(
        {name: options.lay_out(discounted_df) for name, options in layouts.items()}
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and products for each report row."""
    return estimates.estimate_distinct_buyers(
        _read_discounted_transactions(spark, data_dir)
    )


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of transaction revenue per category."""
    return estimates.estimate_revenue_quantiles(
        _read_discounted_transactions(spark, data_dir)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and products frequent enough to skew a job, with estimated row counts."""
    return estimates.find_hot_keys(_read_discounted_transactions(spark, data_dir))


def sampled_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's transaction count and revenue from a 10% sample."""
    return estimates.estimate_revenue_from_sample(
        _read_discounted_transactions(spark, data_dir)
    )
