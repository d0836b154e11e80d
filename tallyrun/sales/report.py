"""The revenue report and related breakdowns.

Transactions are pre-aggregated by market (category and region) before any join. Only the
aggregates are shuffled, so neither table size nor category skew affects the stages after
the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrun.functions.money import PRICE_BUCKETS, to_amount, sum_cents
from tallyrun.sales.rows import enrich
from tallyrun.schemas import DOUBLE, LONG, STRING, make_struct_type

MARKET_KEY = ("category", "region")
UNLISTED = "(unlisted)"

REPORT_SCHEMA = make_struct_type(
    category=STRING,
    region=STRING,
    tier=STRING,
    tx_count=LONG,
    total_revenue=DOUBLE,
    avg_discount=DOUBLE,
    avg_quantity=DOUBLE,
)

# Sum discounts as integer millionths so that the mean does not depend on row order.
_DISCOUNT_SCALE = 1_000_000
_SUM_COLUMNS = ("tx_count", "revenue_cents", "discount_units", "quantity")


def report_order() -> list[Column | str]:
    """Return the sort keys: revenue descending, then market to keep the output deterministic."""
    return [F.desc("total_revenue"), *MARKET_KEY]


def aggregate_sums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the sums used by the report measures. They are additive and can be rolled up."""
    discount_units = F.rint(F.col("discount") * _DISCOUNT_SCALE).try_cast("long")
    return df.groupBy(*keys).agg(
        F.count("*").alias("tx_count"),
        sum_cents().alias("revenue_cents"),
        F.sum(discount_units).alias("discount_units"),
        F.sum("quantity").alias("quantity"),
    )


def measures() -> list[Column]:
    """Return the report measures as expressions over the output of ``aggregate_sums``."""
    tx_count = F.col("tx_count")
    return [
        tx_count,
        to_amount("revenue_cents").alias("total_revenue"),
        (F.col("discount_units") / tx_count / _DISCOUNT_SCALE).alias("avg_discount"),
        (F.col("quantity") / tx_count).alias("avg_quantity"),
    ]


def build_report_from_sums(
    market_sums: DataFrame, category_meta: DataFrame
) -> DataFrame:
    """Build the report rows from pre-aggregated market sums."""
    return enrich(market_sums, category_meta).select(*MARKET_KEY, "tier", *measures())


def build_revenue_report(
    discounted_df: DataFrame, category_meta: DataFrame
) -> DataFrame:
    """Compute count, revenue, mean discount and mean quantity per market, highest revenue first."""
    return build_report_from_sums(
        aggregate_sums(discounted_df, MARKET_KEY), category_meta
    ).orderBy(*report_order())


def compute_subtotals(discounted_df: DataFrame, category_meta: DataFrame) -> DataFrame:
    """Compute report subtotals by category, vertical, tier and region, plus the grand total."""
    market_sums = enrich(
        aggregate_sums(discounted_df, MARKET_KEY), category_meta
    ).fillna(UNLISTED, ["vertical", "tier"])
    dimensions = {
        name: F.col(name) for name in ("category", "vertical", "tier", "region")
    }
    dimensions["all"] = F.lit("all")
    groups = [
        F.struct(F.lit(dimension).alias("dimension"), member.alias("member"))
        for dimension, member in dimensions.items()
    ]
    return (
        market_sums.select(F.inline(F.array(*groups)), *_SUM_COLUMNS)
        .groupBy("dimension", "member")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .select("dimension", "member", *measures())
    )


def build_price_bucket_matrix(
    discounted_df: DataFrame, category_meta: DataFrame
) -> DataFrame:
    """Pivot each market's transaction count and revenue by price bucket."""
    counts, revenues = {}, {}
    for bucket in PRICE_BUCKETS:
        in_bucket = F.col("price_bucket") == bucket
        counts[f"{bucket}_count"] = _sum_where(in_bucket, "tx_count")
        revenues[f"{bucket}_revenue"] = to_amount(
            _sum_where(in_bucket, "revenue_cents")
        )
    agg_exprs = counts | revenues
    pivoted_df = (
        aggregate_sums(discounted_df, [*MARKET_KEY, "price_bucket"])
        .groupBy(*MARKET_KEY)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    return enrich(pivoted_df, category_meta).select(*MARKET_KEY, "vertical", *agg_exprs)


def payment_mix(discounted_df: DataFrame) -> DataFrame:
    """Compute each payment method's transaction and revenue share by region and price bucket."""
    segment_keys = ("region", "price_bucket")

    def compute_share(col_name: str) -> Column:
        segment_total = F.sum(col_name).over(Window.partitionBy(*segment_keys))
        return F.try_divide(
            F.col(col_name).cast("double"), segment_total.cast("double")
        )

    return aggregate_sums(discounted_df, [*segment_keys, "payment_method"]).select(
        *segment_keys,
        "payment_method",
        "tx_count",
        to_amount("revenue_cents").alias("total_revenue"),
        compute_share("tx_count").alias("tx_share"),
        compute_share("revenue_cents").alias("revenue_share"),
    )


def sweep_discount_thresholds(
    features_df: DataFrame, threshold_pcts: Sequence[int] = range(0, 51, 5)
) -> DataFrame:
    """Compute the row count and revenue per category that pass each discount threshold.

    Rows are pre-aggregated by the number of thresholds they pass, to avoid exploding raw rows.
    """
    thresholds = sorted(threshold_pcts)
    n_passed = sum(
        (F.col("discount") > percent / 100).cast("int") for percent in thresholds
    )
    passes_threshold = F.col("place") < F.col("n_passed")
    return (
        aggregate_sums(
            features_df.withColumn("n_passed", n_passed), ["category", "n_passed"]
        )
        .select("*", F.posexplode(F.lit(thresholds)).alias("place", "threshold_pct"))
        .groupBy("category", "threshold_pct")
        .agg(
            _sum_where(passes_threshold, "tx_count").alias("tx_count"),
            to_amount(_sum_where(passes_threshold, "revenue_cents")).alias(
                "total_revenue"
            ),
            (_sum_where(passes_threshold, "tx_count") / F.sum("tx_count")).alias(
                "kept_share"
            ),
        )
    )


def _sum_where(condition: Column, col_name: str) -> Column:
    return F.sum(F.when(condition, F.col(col_name)).otherwise(0))
