"""Dataset sizes used in experiments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyrun.functions.plumbing import nested_literal

# Row count for each size name used in experiment labels, smallest first.
SIZE_ROWS = {"100k": 100_000, "1M": 1_000_000, "3M": 3_000_000}
SIZES = tuple(SIZE_ROWS)
LARGEST_SIZE = SIZES[-1]


def size_order() -> Column:
    """Map the ``size`` column to its zero-based index in ``SIZES``."""
    index_by_size = {size: index for index, size in enumerate(SIZES)}
    return nested_literal(index_by_size, "map<string,int>")[F.col("size")]


def size_rows() -> Column:
    """Map the ``size`` column to its row count."""
    return nested_literal(SIZE_ROWS, "map<string,bigint>")[F.col("size")]


def scale_sizes(largest_rows: int) -> dict[str, int]:
    """Scale the row counts proportionally so that the largest size has ``largest_rows`` rows."""
    default_largest_rows = SIZE_ROWS[LARGEST_SIZE]
    return {
        size: -(-largest_rows * n_rows // default_largest_rows)
        for size, n_rows in SIZE_ROWS.items()
    }
