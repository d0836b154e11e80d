"""Row-level transformations shared by all sales reports, for batch and streaming DataFrames.

A row is *complete* if none of its values is missing, and *kept* if it is complete and discounted.
Strings are never trimmed or case-normalized, and rows are not deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tallyrun import schemas
from tallyrun.functions import money
from tallyrun.operators.joins import lookup_join

MIN_DISCOUNT = 0.1


def has_valid_value(field: StructField) -> Column:
    """Return false for null, empty strings, NaN and infinity. Supports Parquet filter pushdown."""
    return F.expr(_valid_value_predicate(field))


def is_complete(columns: Sequence[str] = schemas.TRANSACTION_COLUMNS) -> Column:
    """Check that the transaction fields in ``columns`` (all eight by default) have valid values."""
    fields = (field for field in schemas.TRANSACTION_SCHEMA if field.name in columns)
    return F.expr(" AND ".join(map(_valid_value_predicate, fields)))


def is_discounted(min_discount: float = MIN_DISCOUNT) -> Column:
    """Check whether the discount is strictly above the threshold."""
    return F.col("discount") > min_discount


def complete_rows(transactions: DataFrame) -> DataFrame:
    """Drop transactions that contain a null, empty string, NaN or infinity."""
    return transactions.filter(is_complete(transactions.columns))


def with_features(transactions: DataFrame, exact: bool = True) -> DataFrame:
    """Add ``revenue``, ``price_bucket`` and the ``money.CENT_PARTS`` columns used for exact sums.

    With ``exact=False``, revenue is computed in floating point as in legacy reports, so some
    values on a half-cent boundary are off by one cent.
    """
    cents = money.revenue_cents() if exact else money.float_revenue_cents()
    features = {
        "revenue": money.to_amount("_cents"),
        "price_bucket": money.price_bucket(),
        **money.split_cents(F.col("_cents")),
    }
    return transactions.withColumn("_cents", cents).withColumns(features).drop("_cents")


def prepare_discounted_rows(
    transactions: DataFrame, min_discount: float = MIN_DISCOUNT
) -> DataFrame:
    """Filter to complete, discounted transactions and add the feature columns."""
    return with_features(
        complete_rows(transactions).filter(is_discounted(min_discount))
    )


def enrich(df: DataFrame, category_meta: DataFrame) -> DataFrame:
    """Left join ``vertical`` and ``tier`` on category. Unmatched rows get nulls."""
    lookup_df = category_meta.select(*schemas.CATEGORY_META_SCHEMA.fieldNames())
    return lookup_join(df, lookup_df, ["category"]).select(
        *df.columns, "vertical", "tier"
    )


def _valid_value_predicate(field: StructField) -> str:
    name = field.name
    if field.dataType == schemas.STRING:
        return f"{name} IS NOT NULL AND {name} <> ''"
    if field.dataType == schemas.DOUBLE:
        # Spark orders NaN above infinity, so the upper bound also excludes NaN.
        return (
            f"{name} IS NOT NULL AND {name} > double('-inf') AND {name} < double('inf')"
        )
    return f"{name} IS NOT NULL"
