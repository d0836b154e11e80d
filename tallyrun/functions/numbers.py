"""Arithmetic helpers for decimal measures stored as doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def divide_rounded(dividend: Column, divisor: int) -> Column:
    """Divide an integer by an even divisor in exact arithmetic, rounding half away from zero."""
    half = F.when(dividend < 0, -divisor // 2).otherwise(divisor // 2)
    return F.call_function("div", dividend + half, F.lit(divisor))


def divide_down(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def divide_up(dividend: Column, divisor: int) -> Column:
    """Perform exact ceiling division of a non-negative integer."""
    return divide_down(dividend + (divisor - 1), divisor)


def to_fixed_point(value: Column, scale_factor: int) -> Column:
    """Scale and round a value to a fixed-point integer, such as cents or milliseconds."""
    return F.rint(value * scale_factor).cast("long")


def round_to_decimals(value: Column, decimals: int) -> Column:
    """Remove floating-point error from a sum or difference of values with ``decimals`` places."""
    # Adding zero normalises -0.0 to 0.0.
    return F.rint(value * 10**decimals) / 10**decimals + 0.0


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None).cast("double"))


def is_finite(value: Column) -> Column:
    """Return false for infinity and NaN (which Spark sorts above it). Allows predicate pushdown."""
    return (value > float("-inf")) & (value < float("inf"))
