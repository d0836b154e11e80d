"""Control and inspect how rows are distributed across partitions."""

from collections.abc import Mapping
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrun.operators.grouping import aggregate_high_cardinality
from tallyrun.session import (
    TARGET_TASK_BYTES,
    MIB,
    estimate_size_bytes,
    get_shuffle_partitions,
    clone_session,
)
from tallyrun.sources.workspace import materialize, new_working_folder

_PARSE_TASK_BYTES = MIB // 4
_MAX_SEQUENCE_LENGTH = 4096
_COPIES_PER_CHUNK = 100_000


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits across the cores before expensive per-row work.

    An input that is already large enough to keep the cores busy is not shuffled.
    """
    if df.isStreaming:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    if size_bytes <= _PARSE_TASK_BYTES or size_bytes > n_cores * TARGET_TASK_BYTES:
        return df
    n_tasks = min(n_cores, ceil(size_bytes / _PARSE_TASK_BYTES))
    return df.repartition(n_tasks) if len(df.inputFiles()) < n_tasks else df


def repartition_evenly(df: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition into a few equally sized partitions, to be written as one file each.

    Each scan task assigns its rows round-robin and writes them by partition. The few downstream
    tasks read compressed columnar data, a fraction of the bytes that a shuffle would transfer.
    """
    if n_partitions < 1:
        raise ValueError(f"Cannot deal rows into {n_partitions} partitions.")
    settings = {
        # One open writer per partition avoids a sort in each task.
        "spark.sql.maxConcurrentOutputFileWriters": str(n_partitions + 1),
        # Otherwise a union of single-partition DataFrames collapses into one partition.
        "spark.sql.unionOutputPartitioning": "false",
    }
    spark = clone_session(df.sparkSession, settings)
    # Rebind to the cloned session: a union runs in the session of its first DataFrame.
    rebound_df = spark.createDataFrame([], df.schema).limit(0).union(df)
    round_robin_index = F.monotonically_increasing_id() % 2**33 + F.spark_partition_id()
    assigned = rebound_df.withColumn("dealt_to", round_robin_index % n_partitions)
    staging_path = new_working_folder(spark, "dealt")
    assigned.write.parquet(staging_path, partitionBy="dealt_to", compression="zstd")
    staged = spark.read.schema(assigned.schema).parquet(staging_path)
    partitions = (
        staged.filter(F.col("dealt_to") == i).coalesce(1) for i in range(n_partitions)
    )
    return reduce(DataFrame.union, partitions).drop("dealt_to")


def count_rows_per_partition(layouts: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``row_count`` per named ``layout`` and ``partition_no``, omitting empty partitions."""
    partition_counts = [
        df.select(
            F.lit(name).alias("layout"), F.spark_partition_id().alias("partition_no")
        )
        .groupBy("layout", "partition_no")
        .agg(F.count("*").alias("row_count"))
        for name, df in layouts.items()
    ]
    return reduce(DataFrame.union, partition_counts)


def repeat_rows(df: DataFrame, times: Column, output_column: str) -> DataFrame:
    """Repeat each row ``times`` times, numbered from 1 in ``output_column``, via bounded arrays."""
    stride = F.lit(_MAX_SEQUENCE_LENGTH)
    chunk_start = F.col("_first")
    return (
        df.filter(times > 0)
        .withColumn("_first", F.explode(F.sequence(F.lit(1), times, stride)))
        .withColumn(
            output_column,
            F.explode(
                F.sequence(chunk_start, F.least(chunk_start + stride - 1, times))
            ),
        )
        .drop("_first")
    )


def number_duplicates(
    df: DataFrame, output_column: str, share: int = _COPIES_PER_CHUNK
) -> DataFrame:
    """Add ``output_column``, numbering each set of duplicate rows from 1.

    Duplicates are counted and then expanded in chunks of up to ``share`` rows. Sets that need
    several chunks are redistributed across partitions.
    """
    counts = aggregate_high_cardinality(df, df.columns, F.count("*").alias("_copies"))
    counts = materialize(counts, "copies")
    n_copies = F.col("_copies")
    offset = F.col("_before")
    chunks = (
        counts.filter(n_copies > share)
        .withColumn(
            "_before", F.explode(F.sequence(F.lit(0), n_copies - 1, F.lit(share)))
        )
        .repartition(get_shuffle_partitions(df.sparkSession), offset, *df.columns)
        .union(counts.filter(n_copies <= share).withColumn("_before", F.lit(0)))
    )
    row_numbers = F.sequence(offset + 1, F.least(offset + share, n_copies))
    return chunks.select(*df.columns, F.explode(row_numbers).alias(output_column))
