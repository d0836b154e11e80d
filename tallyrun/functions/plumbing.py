"""Expressions that tune the execution plan without changing query results."""

import json
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def nested_literal(value: Any, data_type: DataType | str) -> Column:
    """Build a single literal from nested lists and dicts of any size."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row, regardless of how it is used downstream.

    The optimizer inlines a projected expression into every filter that references it, but does
    not inline the output of a generator.
    """
    return F.explode(F.array(expr))


def reuse_shuffle(shuffled_df: DataFrame, key: str) -> DataFrame:
    """Enable exchange reuse within a query for a DataFrame partitioned by ``key``.

    Spark only reuses identical exchanges, and column pruning and predicate pushdown would make
    each consumer's exchange different. The generator blocks both optimizations.
    """
    return shuffled_df.select(
        F.inline(F.array(F.struct(shuffled_df.drop(key).columns))), key
    )


def lane(n_salts: Column | int) -> Column:
    """Return a salt from 0 to ``n_salts - 1`` that splits a skewed key by input partition.

    Unlike a row hash, it also separates identical rows. Unlike a random salt, it does not depend
    on row order, so a retried task assigns the same salts.
    """
    return F.pmod(F.spark_partition_id(), F.lit(n_salts))
