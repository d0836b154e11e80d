"""High-cardinality aggregation with bounded memory per task.

A plain ``groupBy`` holds every key of a task's input in a hash table before the shuffle. When few
keys repeat, this partial aggregation saves nothing and uses tens of times the split's on-disk size
in memory.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession

from tallyrun.operators.joins import build_hot_key_predicate
from tallyrun.session import MIB, get_shuffle_partitions, clone_session

ROWS_PER_TASK = 500_000
# Approximate shuffle size of ROWS_PER_TASK narrow rows.
_BYTES_PER_TASK = 8 * MIB


def aggregate_high_cardinality(
    df: DataFrame,
    keys: Sequence[str],
    *agg_exprs: Column,
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute ``df.groupBy(keys).agg(*agg_exprs)`` with at most about ``task_rows`` keys per task.

    Rows are shuffled before aggregation. Only hot keys are pre-aggregated before their shuffle,
    so their rows never land in a single task. The input is read several times: pass a table scan.
    """
    n_tasks = estimate_task_count(df.sparkSession, df.count(), task_rows)
    is_hot = build_hot_key_predicate(df, keys, n_tasks)
    cold_df = df.filter(~is_hot).repartition(n_tasks, *keys)
    hot_df = df.filter(is_hot)
    return (
        cold_df.groupBy(*keys)
        .agg(*agg_exprs)
        .union(hot_df.groupBy(*keys).agg(*agg_exprs))
    )


def estimate_task_count(
    spark: SparkSession, n_rows: int, task_rows: int = ROWS_PER_TASK
) -> int:
    """Return a task count that keeps the cores busy and averages at most ``task_rows`` per task."""
    min_tasks = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(min_tasks, ceil(n_rows / task_rows))


def create_small_task_session(spark: SparkSession, n_rows: int) -> SparkSession:
    """Clone the session and tune it for joins and aggregations on about ``n_rows`` narrow rows.

    Spark sizes tasks by compressed bytes, so its defaults put many millions of such rows in a task.
    """
    n_tasks = max(get_shuffle_partitions(spark), estimate_task_count(spark, n_rows))
    settings = {
        "spark.sql.shuffle.partitions": n_tasks,
        "spark.sql.files.maxPartitionBytes": _BYTES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _BYTES_PER_TASK,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2
        * _BYTES_PER_TASK,
    }
    return clone_session(spark, {name: str(value) for name, value in settings.items()})
