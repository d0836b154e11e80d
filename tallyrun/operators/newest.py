"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, which must be unique within a key.

    Partial aggregation shuffles one row per key and task, regardless of skew. Each column is
    aggregated separately so that unused columns can be pruned from the scan.
    """
    sort_key = F.struct(*order_by)
    latest_values = [
        F.max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)
