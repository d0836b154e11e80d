"""Split an ordered corpus into contiguous shards balanced by byte size.

Rows are range-partitioned by sort key, and each partition computes a running sum of row sizes.
Per-partition totals, one row each, turn these into global prefix sums. Each shard gets an equal
byte range and the rows whose midpoints fall in it, so every shard is within one row's size of its
target. Each task processes only its own partition, however few shards there are.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrun.operators.ordering import SLICE_COLUMNS, partition_into_slices
from tallyrun.sources.workspace import materialize


def stored_size(text: Column | str) -> Column:
    """Return a text's UTF-8 byte length plus one separator byte. A null text counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(
    df: DataFrame,
    size: Column,
    n_shards: int,
    order_by: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Add ``shard`` and ``slot`` (row number within the shard), both zero-based and in sort order.

    Existing columns with those names are replaced, and all others are kept. Nulls sort first, and
    tied rows get adjacent slots in arbitrary order. A null or negative size counts as 0. Shards can
    be empty if there are too few rows or a single row exceeds the target shard size.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    sized_df = df.select(
        F.struct("*").alias("row"),
        F.struct(*order_by).alias("order"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    )
    partition_window = Window.partitionBy(*SLICE_COLUMNS).orderBy("order")
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Materialize so that totals and rows agree on the order of ties even if an executor is lost.
    local_sums = materialize(
        partition_into_slices(sized_df, ["order"]).withColumns(
            {
                "row_no": F.row_number().over(partition_window) - 1,
                "end": F.sum("size").over(running_window),
            }
        ),
        "sized",
    )
    doubled_midpoint = 2 * (F.col("bytes_before") + F.col("end")) - F.col("size")
    shard_index = F.call_function(
        "div",
        doubled_midpoint.cast("decimal(20)") * n_shards,
        2 * F.greatest("all_bytes", F.lit(1)),
    )
    # The two broadcasts have one row per partition and per shard, so neither grows with the input.
    assigned_df = local_sums.join(
        F.broadcast(_compute_partition_offsets(local_sums)), list(SLICE_COLUMNS)
    ).select(
        "row",
        F.least(shard_index, F.lit(n_shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("row_no")).alias("place"),
    )
    shard_offsets = assigned_df.groupBy("shard").agg(
        F.min("place").alias("first_place")
    )
    row = F.col("row").withField("shard", F.col("shard"))
    row = row.withField("slot", F.col("place") - F.col("first_place"))
    return (
        assigned_df.join(F.broadcast(shard_offsets), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(docs: DataFrame, output_dir: str, n_shards: int) -> None:
    """Write documents in id order as Parquet, to new ``shard=N`` partition directories.

    A shard is written by multiple tasks, and each file holds a range of ascending slots.
    """
    sharded_df = assign_shards(docs, stored_size("text"), n_shards)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _compute_partition_offsets(df: DataFrame) -> DataFrame:
    """Return each partition's starting row and byte offsets, plus the overall byte total."""
    totals = df.groupBy(*SLICE_COLUMNS).agg(
        F.count("*").alias("rows"), F.sum("size").alias("bytes")
    )
    running_window = Window.orderBy(*SLICE_COLUMNS)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return totals.select(
        *SLICE_COLUMNS,
        (F.sum("rows").over(running_window) - F.col("rows")).alias("rows_before"),
        (F.sum("bytes").over(running_window) - F.col("bytes")).alias("bytes_before"),
        F.sum("bytes").over(full_window).alias("all_bytes"),
    )
