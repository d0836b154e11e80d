"""Ranks and running totals over groups of any size, or over a whole table.

A plain window sorts each group in one task. Here, sampled range boundaries split the ordered rows
into slices of roughly equal size, each sorted in its own task. A group that spans several slices
gets the totals of its preceding slices from a small offset table. Rows whose key equals a boundary
all tie, so they form a slice that can be salted across tasks; any hot key ends up as a boundary.

Unlike those of ``repartitionByRange``, the boundaries are literals in the plan, so a retried task
sees the same slices. The input is read twice, once for the sample and once for the shuffle shared
by the rows and offsets: pass a table scan or a materialized DataFrame.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyrun.functions.plumbing import (
    evaluate_once,
    lane,
    nested_literal,
    reuse_shuffle,
)
from tallyrun.session import get_shuffle_partitions

MIN_SLICE_ROWS = 200
FULL_SLICE_ROWS = 5_000_000
MAX_SLICES = 16_000
SAMPLES_PER_SLICE = 50

SLICE_COLUMNS = ("_slice", "_task")
_HELPER_COLUMNS = (*SLICE_COLUMNS, "_group", "_carry", "_whole")


def with_rank(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Add a rank as ``output_column``: 1 plus the number of strictly preceding rows in the group.

    The order is ascending; negate a numeric column to rank descending. Passing ``row_count``,
    which may be a rough upper bound, avoids counting the rows.
    """
    sliced = reuse_shuffle(
        partition_into_slices(df, [*group_by, *order_by], row_count), "_task"
    )
    ranked = sliced.withColumn(
        output_column, F.rank().over(_slice_window(order_by, group_by))
    )
    return (
        _with_slice_offsets(ranked, sliced, {"rows": F.lit(1)}, group_by)
        .withColumn(
            output_column, F.coalesce("_carry.rows", F.lit(0)) + F.col(output_column)
        )
        .drop(*_HELPER_COLUMNS)
    )


def with_running_totals(
    df: DataFrame,
    weights: Mapping[str, Column],
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """For each weight add ``NAME_before``, its sum over the preceding rows of the group, and
    ``NAME_total``, its sum over the whole group.

    The order is ascending, and ``order_by`` must be unique within each group.
    """
    sliced = reuse_shuffle(
        partition_into_slices(df, [*group_by, *order_by], row_count), "_task"
    )
    window = _slice_window(order_by, group_by)
    slice_sums, group_sums = {}, {}
    for name, weight in weights.items():
        before_column = f"{name}_before"
        total_column = f"{name}_total"
        slice_sums[before_column] = F.coalesce(
            F.sum(weight).over(_preceding_rows_frame(window)), F.lit(0)
        )
        slice_sums[total_column] = F.sum(weight).over(_all(window))
        group_sums[before_column] = F.coalesce(F.col("_carry")[name], F.lit(0)) + F.col(
            before_column
        )
        group_sums[total_column] = F.coalesce(F.col("_whole")[name], total_column)
    with_offsets = _with_slice_offsets(
        sliced.withColumns(slice_sums), sliced, weights, group_by
    )
    return with_offsets.withColumns(group_sums).drop(*_HELPER_COLUMNS)


def partition_into_slices(
    df: DataFrame, order_by: Sequence[Column | str], row_count: int | None = None
) -> DataFrame:
    """Range-partition ``df`` and add ``SLICE_COLUMNS``, which number the ranges in ascending order.

    Ranges are roughly equal in size even with many ties, and each lies in one partition, so a
    window over ``SLICE_COLUMNS`` needs no further shuffle. There are at most two per boundary.
    """
    sort_columns = [
        F.col(column) if isinstance(column, str) else column for column in order_by
    ]
    sort_key = F.struct(
        *(column.alias(f"k{i}") for i, column in enumerate(sort_columns))
    )
    keyed = df.withColumn("_key", sort_key)
    boundaries = _sample_range_boundaries(
        keyed, df.count() if row_count is None else row_count
    )
    sliced = _with_slice_id(keyed, boundaries).select(*df.columns, "_slice")
    # A key repeated as a boundary leaves that many tasks without other rows; salt it across them.
    boundary_groups = [list(group) for _, group in groupby(boundaries, repr)]
    salt_counts = nested_literal(
        [len(group) for group in boundary_groups for _ in group], "array<int>"
    )
    first_task = F.shiftright("_slice", 1)
    salt = F.when(
        F.col("_slice") % 2 == 1, lane(F.get(salt_counts, first_task))
    ).otherwise(0)
    return sliced.withColumn("_task", first_task + salt).repartitionById(
        len(boundaries) + 1, "_task"
    )


def _slice_window(
    order_by: Sequence[Column | str], group_by: Sequence[str]
) -> WindowSpec:
    return Window.partitionBy(*SLICE_COLUMNS, *group_by).orderBy(*order_by)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _all(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _sample_range_boundaries(keyed: DataFrame, row_count: int) -> list[Row]:
    """Sample up to about ``MAX_SLICES`` ascending boundary keys that split the rows evenly."""
    parallelism = min(
        get_shuffle_partitions(keyed.sparkSession), row_count // MIN_SLICE_ROWS
    )
    target_slices = min(max(1, parallelism, row_count // FULL_SLICE_ROWS), MAX_SLICES)
    fraction = min(1.0, target_slices * SAMPLES_PER_SLICE / max(row_count, 1))
    boundaries = F.filter(
        F.sort_array(F.collect_list("_key")),
        lambda _, i: (i + 1) % SAMPLES_PER_SLICE == 0,
    )
    return keyed.sample(fraction, seed=1).agg(boundaries).first()[0]


def _with_slice_id(keyed: DataFrame, boundaries: Sequence[Row]) -> DataFrame:
    """Add ``_slice``: twice the number of boundaries below the key, plus one if it is a boundary.

    The binary search is unrolled into columns, since Spark compiles those but interprets lambdas.
    """
    array_type = ArrayType(keyed.schema["_key"].dataType)
    search_index = F.col("_below")

    def get_boundary(candidates: Sequence[Row]) -> Column:
        return F.get(
            nested_literal(
                [boundary.asDict(recursive=True) for boundary in candidates], array_type
            ),
            search_index,
        )

    search_df = keyed.withColumn("_below", F.lit(0))
    for level in reversed(range(len(boundaries).bit_length())):
        is_above = get_boundary(boundaries[2**level - 1 :: 2 ** (level + 1)]) < F.col(
            "_key"
        )
        search_df = search_df.withColumn(
            "_below", 2 * search_index + F.when(is_above, 1).otherwise(0)
        )
    is_boundary = get_boundary(boundaries).eqNullSafe(F.col("_key"))
    return search_df.withColumn(
        "_slice", evaluate_once(2 * search_index + is_boundary.cast("int"))
    )


def _with_slice_offsets(
    df: DataFrame,
    sliced: DataFrame,
    weights: Mapping[str, Column],
    group_by: Sequence[str],
) -> DataFrame:
    """Add preceding-slice sums (``_carry``) and group totals (``_whole``) to multi-slice groups."""
    # Wrapping the group key in a struct makes the join null-safe.
    group_key = F.struct(*group_by) if group_by else evaluate_once(F.lit(0))
    group_window = Window.partitionBy("_group").orderBy("_slice")

    def sum_weights(window: WindowSpec) -> Column:
        return F.struct(*(F.sum(name).over(window).alias(name) for name in weights))

    offsets = (
        sliced.groupBy(*group_by, "_slice")
        .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        .withColumn("_group", group_key)
        .select(
            "_group",
            "_slice",
            sum_weights(_preceding_rows_frame(group_window)).alias("_carry"),
            sum_weights(_all(group_window)).alias("_whole"),
            F.count("*").over(_all(group_window)).alias("_slices"),
        )
        .filter(F.col("_slices") > 1)
        .drop("_slices")
    )
    # Safe to broadcast: each boundary splits one group into at most three slices, one row each.
    return df.withColumn("_group", group_key).join(
        F.broadcast(offsets), ["_group", "_slice"], "left"
    )
