"""Revenue and price bucket expressions.

Revenue is stored in integer cents, so sums are exact and independent of partitioning.
Cents can overflow 64 bits, and Spark is slow to sum, sort and cache decimals that wide. Each row
therefore stores them as two integers, ``CENT_PARTS``, and only final aggregates are decimals.
"""

from decimal import (
    MAX_EMAX,
    MAX_PREC,
    MIN_EMIN,
    ROUND_HALF_UP,
    Context,
    Decimal,
    localcontext,
)

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyrun.functions.numbers import divide_down

CENTS_TYPE = DecimalType(28, 0)
CENTS_SUM_TYPE = DecimalType(38, 0)

# Quotient and remainder of a row's cents divided by one million.
CENT_PARTS = ("cents_high", "cents_low")
_MILLION = 1_000_000

# Price bucket names, and the inclusive lower bounds on unit price for "mid" and "high".
PRICE_BUCKETS = ("low", "mid", "high")
PRICE_BUCKET_BOUNDS = (50, 300)

_EXACT_DOUBLE_LIMIT = 2**52

# Prices and discounts matching these patterns round-trip through a double without loss.
_SIMPLE_PRICE_PATTERN = r"\A-?[0-9]{1,10}+(?:\.[0-9]{1,2}+)?\z"
_SIMPLE_DISCOUNT_PATTERN = r"\A-?[0-9](?:\.[0-9]{1,3}+)?\z"


def revenue_cents() -> Column:
    """Compute ``price * quantity * (1 - discount)`` in exact cents, rounding half away from zero.

    Casting a double to a decimal goes through a string and costs more than the rest of the scan.
    Prices in whole cents and discounts in whole thousandths multiply exactly as integers, so only
    higher-precision or very large values fall back to decimals. The fallback is exact for prices
    below 10**18 with up to eight decimal places and discounts with up to ten. For arbitrary
    precision, see ``compute_exact_revenue``.
    """
    price_cents = "rint(price * 100)"
    discount_permille = "rint(discount * 1000)"
    product = f"({price_cents} * quantity * (1000 - {discount_permille}))"
    return F.expr(f"""
        CASE WHEN {price_cents} / 100 = price AND {discount_permille} / 1000 = discount
            AND abs({product}) < {_EXACT_DOUBLE_LIMIT}
        THEN cast(cast({product} + 500 * signum({product}) AS bigint) div 1000 AS decimal(28, 0))
        ELSE try_cast(try_multiply(
            cast(try_cast(price AS decimal(26, 8)) * 100 AS decimal(26, 6)) * quantity,
            1 - try_cast(discount AS decimal(20, 10))
        ) AS decimal(28, 0)) END
    """)


def compute_exact_revenue(price_text: Column, discount_text: Column) -> Column:
    """Compute revenue from the decimal strings that ``price`` and ``discount`` were parsed from.

    Inputs may have arbitrary precision, and the product is rounded once. Returns a struct of exact
    ``cents`` (null only if it overflows ``CENTS_TYPE``) and ``revenue`` as the nearest double.
    Simple values are computed natively in Spark; only the other strings are sent to a Python UDF.
    """
    is_simple = price_text.rlike(_SIMPLE_PRICE_PATTERN) & discount_text.rlike(
        _SIMPLE_DISCOUNT_PATTERN
    )
    factors = F.concat(
        price_text, F.lit(" "), F.col("quantity"), F.lit(" "), discount_text
    )
    fallback_cents = F.arrow_udf(_multiply_decimal_strings, "string")(
        F.when(~is_simple, factors)
    )
    cents = F.when(is_simple, revenue_cents()).otherwise(
        fallback_cents.try_cast(CENTS_TYPE)
    )
    revenue = F.coalesce(
        F.concat(fallback_cents, F.lit("e-2")).cast("double"), to_amount(cents)
    )
    return F.struct(cents.alias("cents"), revenue.alias("revenue"))


def float_revenue_cents() -> Column:
    """Compute revenue as legacy reports did: multiply in floating point, then round to cents.

    Rounding applies to the product's decimal string, which only matters near half a cent.
    """
    product = F.col("price") * F.col("quantity") * (1 - F.col("discount"))
    rounded_cents = F.rint(product * 100)
    is_unambiguous = (F.abs(product * 100 - rounded_cents) < 0.499) & (
        F.abs(rounded_cents) < 1e11
    )
    decimal_cents = (product.try_cast("decimal(28,2)") * 100).cast(CENTS_TYPE)
    return F.when(
        is_unambiguous, rounded_cents.cast("long").cast(CENTS_TYPE)
    ).otherwise(decimal_cents)


def split_cents(cents: Column) -> dict[str, Column]:
    """Split integer cents into ``CENT_PARTS``. Both parts keep the sign, preserving sort order."""
    cents_long = cents.try_cast("long")
    high = F.coalesce(divide_down(cents_long, _MILLION), divide_down(cents, _MILLION))
    low = F.coalesce(cents_long % _MILLION, (cents % _MILLION).cast("long"))
    return dict(zip(CENT_PARTS, (high, low)))


def sum_cents(condition: Column | bool = True) -> Column:
    """Sum ``CENT_PARTS`` into exact cents over the rows matching ``condition`` (default: all)."""
    high, low = (F.sum(F.when(F.lit(condition), F.col(name))) for name in CENT_PARTS)
    return high.cast(CENTS_TYPE) * _MILLION + low


def to_amount(cents: Column | str) -> Column:
    """Convert integer cents to the nearest double in currency units."""
    cents = F.col(cents) if isinstance(cents, str) else cents
    cents_long = cents.try_cast("long")
    is_exact = cents_long.between(-_EXACT_DOUBLE_LIMIT, _EXACT_DOUBLE_LIMIT)
    return F.when(is_exact, cents_long / 100).otherwise((cents / 100).cast("double"))


def price_bucket(bounds: tuple[float, float] = PRICE_BUCKET_BOUNDS) -> Column:
    """Return the bucket for the unit price. A price on a boundary goes in the higher bucket."""
    low, mid, high = PRICE_BUCKETS
    price = F.col("price")
    return F.when(price < bounds[0], low).when(price < bounds[1], mid).otherwise(high)


def _multiply_decimal_strings(factors: pa.Array) -> pa.Array:
    """Compute integer cents as strings from "price quantity discount" strings, preserving nulls."""
    encoded = pc.dictionary_encode(factors)
    products = []
    with localcontext(Context(MAX_PREC, ROUND_HALF_UP, MIN_EMIN, MAX_EMAX)):
        for factors_text in encoded.dictionary.to_pylist():
            price, quantity, discount = map(Decimal, factors_text.split())
            products.append(
                f"{(price * quantity * (1 - discount) * 100).quantize(1) + 0:f}"
            )
    return pa.array(products, pa.string()).take(encoded.indices)
