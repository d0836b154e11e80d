"""Test that skew-safe operators match their plain Spark equivalents and distribute hot keys."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyrun.functions.money import CENT_PARTS
from tallyrun.operators import ordering, sketches
from tallyrun.operators.batches import compute_batch_end_ids
from tallyrun.operators.grouping import ROWS_PER_TASK
from tallyrun.operators.joins import build_hot_key_predicate, lookup_join
from tallyrun.operators.layout import (
    number_duplicates,
    count_rows_per_partition,
    repeat_rows,
)
from tallyrun.operators.newest import get_latest_per_key
from tallyrun.operators.ordering import with_rank, with_running_totals
from tallyrun.operators.sampling import draw_nested_samples
from tallyrun.sales.rows import prepare_discounted_rows
from tallyrun.session import clone_session
from tallyrun.sources.tables import read_table
from tallyrun.sources.workspace import materialize
from tests.compare import (
    JIT_LIMIT_BYTES,
    assert_same_rows,
    get_max_codegen_method_bytes,
    get_physical_plan,
)
from tests.task_metrics import recorded_tasks

N_ROWS = 12_000


@pytest.fixture
def unadaptive(spark):
    """Return a session without AQE coalescing or broadcast joins, so skew is measurable."""
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    return clone_session(spark, conf)


def make_skewed_df(spark, n_rows=N_ROWS):
    """Build data with 2/3 of rows in group 0, half of all rows tied at its max, and a null group."""
    return spark.range(0, n_rows, numPartitions=16).selectExpr(
        "id",
        "CASE WHEN id % 6 < 4 THEN 0 WHEN id % 6 = 4 THEN id % 499 END AS grp",
        "CASE WHEN id % 6 < 3 THEN 1000 ELSE pmod(hash(id), 1000) END AS value",
    )


def compute_max_row_fraction(df):
    counts = [row.row_count for row in count_rows_per_partition({"rows": df}).collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("group_by", [[], ["grp"]])
@pytest.mark.parametrize("n_rows", [0, 5, N_ROWS])
def test_rank_matches_window_function(spark, group_by, n_rows):
    df = make_skewed_df(spark, n_rows)
    expected_rank = F.rank().over(
        Window.partitionBy(*group_by).orderBy(F.desc("value"))
    )
    assert_same_rows(
        with_rank(df, "rank", [-F.col("value")], group_by),
        df.withColumn("rank", expected_rank).collect(),
    )


@pytest.mark.parametrize("group_by", [[], ["grp"]])
def test_running_totals_match_window_function(spark, group_by):
    df = make_skewed_df(clone_session(spark, {"spark.sql.shuffle.partitions": "100"}))
    window = Window.partitionBy(*group_by)
    preceding_sum = F.sum("value").over(window.orderBy("value", "id")) - F.col("value")
    assert_same_rows(
        with_running_totals(df, {"value": F.col("value")}, ["value", "id"], group_by),
        df.select("*", preceding_sum, F.sum("value").over(window)).collect(),
    )


def test_rank_distributes_hot_key_and_ties_across_partitions(unadaptive):
    ranked_df = with_rank(
        make_skewed_df(unadaptive), "rank", ["value"], ["grp"]
    ).filter("rank > 0")
    assert "Window" in get_physical_plan(
        ranked_df
    ) and "SinglePartition" not in get_physical_plan(ranked_df)
    assert "Exchange hashpartitioning(_slice" not in get_physical_plan(ranked_df)
    assert compute_max_row_fraction(ranked_df) < 0.25


def test_slices_are_balanced_for_struct_key(unadaptive):
    assert (
        compute_max_row_fraction(
            ordering.partition_into_slices(
                make_skewed_df(unadaptive), [F.struct("grp", "id")]
            )
        )
        < 0.2
    )


def test_boundary_search_codegen_stays_under_jit_limit_at_max_slices(
    unadaptive, tiny_dir
):
    discounted_df = prepare_discounted_rows(
        read_table(unadaptive, tiny_dir, "shop_transactions")
    )
    keyed_df = discounted_df.withColumn(
        "_key", F.struct("category", "revenue", *CENT_PARTS)
    )
    boundaries = [keyed_df.first()["_key"]] * ordering.MAX_SLICES
    assert (
        get_max_codegen_method_bytes(ordering._with_slice_id(keyed_df, boundaries))
        < JIT_LIMIT_BYTES
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("size_is_known", [True, False])
def test_lookup_join_without_broadcast_matches_plain_join(
    unadaptive, how, size_is_known
):
    df = make_skewed_df(unadaptive)
    lookup_rows = [(grp, str(grp)) for grp in range(0, 499, 2)]
    lookup_df = unadaptive.createDataFrame(lookup_rows, "grp int, name string")
    joined_df = lookup_join(
        df,
        materialize(lookup_df, "names") if size_is_known else lookup_df,
        ["grp"],
        how,
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, df.join(lookup_df, "grp", how).collect())
    assert compute_max_row_fraction(joined_df) < 0.3


def test_lookup_join_broadcasts_only_tables_known_to_be_small(spark):
    lookup_df = spark.createDataFrame([(0, "zero")], "grp long, name string")
    assert "Broadcast" not in get_physical_plan(
        lookup_join(make_skewed_df(spark), lookup_df, ["grp"])
    )
    materialized_df = materialize(lookup_df, "names")
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(make_skewed_df(spark), materialized_df, ["grp"])
    )


def test_hot_key_predicate_matches_only_hot_keys(spark):
    df = make_skewed_df(spark, 10 * N_ROWS)
    hot_df = df.filter(build_hot_key_predicate(df, ["grp"], lanes=16))
    assert_same_rows(hot_df.select("grp").distinct(), [(0,), (None,)])
    assert df.filter(
        build_hot_key_predicate(make_skewed_df(spark, 0), ["grp"], lanes=16)
    ).isEmpty()


def inject_first_attempt_failures(df):
    """Pass rows through, failing every fourth task's first attempt after it emits all its rows."""

    def yield_then_fail(batches):
        yield from batches
        context = TaskContext.get()
        if context.partitionId() % 4 == 0 and context.attemptNumber() == 0:
            raise OSError("failed by the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_latest_per_key_preserves_nulls(spark):
    df = spark.createDataFrame(
        [
            ("a", 1, 9, "old"),
            ("a", 2, 1, "tied"),
            ("a", 2, 2, None),
            (None, 0, 0, "only"),
        ],
        "key string, time int, id int, value string",
    )
    latest_df = get_latest_per_key(df, ["key"], ["time", "id"])
    assert_same_rows(latest_df, [("a", 2, 2, None), (None, 0, 0, "only")])
    assert "partial_max_by" in get_physical_plan(latest_df)


def test_sketches_preserve_scan_parallelism_and_error_bounds(spark):
    def summarize(n_rows):
        df = spark.range(0, n_rows, numPartitions=60).selectExpr(
            "id", "double(id) AS value"
        )
        aggregations = {
            "n": sketches.row_count(),
            "distinct": sketches.hll_distinct_count("id"),
            "quantiles": sketches.quantiles("value", [0.5, 0.99]),
            "of_nulls": sketches.quantiles(
                F.when(F.col("id") < 0, F.col("value")), [0.5]
            ),
        }
        return sketches.aggregate_in_two_stages(df, [], aggregations)

    assert "Coalesce" not in get_physical_plan(summarize(10**13))
    n, n_distinct, quantiles, null_quantiles = summarize(10**6).first()
    assert (n, null_quantiles) == (10**6, None) and n_distinct == pytest.approx(
        n, rel=0.05
    )
    assert quantiles == pytest.approx([0.5 * n, 0.99 * n], abs=0.001 * n)


def test_duplicates_are_numbered_and_hot_key_is_distributed(unadaptive):
    values_df = make_skewed_df(unadaptive).select("value")
    numbered_df = number_duplicates(values_df, "copy_no", share=100)
    counts = Counter(row.value for row in values_df.collect())
    assert_same_rows(
        numbered_df, [(value, n + 1) for value in counts for n in range(counts[value])]
    )
    assert compute_max_row_fraction(numbered_df.filter("value = 1000")) < 0.3


def test_number_duplicates_scales_task_count_with_input_size(spark):
    single_partition_spark = clone_session(spark, {"spark.sql.shuffle.partitions": "1"})
    with recorded_tasks(spark) as tasks:
        assert (
            number_duplicates(single_partition_spark.range(600_000), "copy_no").count()
            == 600_000
        )
    assert (
        max(task.shuffleReadMetrics().recordsRead() for task in tasks) <= ROWS_PER_TASK
    )


def test_repeat_rows_supports_any_repeat_count(spark):
    df = spark.createDataFrame([(0,), (1,), (4096,), (10_000,)], "times long")
    grouped = repeat_rows(df, F.col("times"), "n").groupBy("times")
    summary_df = grouped.agg(
        F.min("n"), F.max("n"), F.count("*"), F.count_distinct("n")
    )
    assert_same_rows(summary_df, [(n, 1, n, n, n) for n in (1, 4096, 10_000)])


def test_nested_samples_have_exact_sizes_regardless_of_partitioning(spark):
    df = make_skewed_df(spark).fillna(-1)

    def collect_samples(input_df, seed):
        samples_df = draw_nested_samples(
            input_df, ["grp"], {"big": 3, "small": 30}, ["id"], seed
        )
        return sorted(samples_df.collect())

    sampled_rows = collect_samples(df, seed=1)
    group_sizes = Counter(row.grp for row in df.collect())
    for name, divisor in (("big", 3), ("small", 30)):
        expected = {grp: -(-size // divisor) for grp, size in group_sizes.items()}
        assert Counter(row.grp for row in sampled_rows if row[name]) == expected
    assert all(row.big for row in sampled_rows) and len(
        {row.id for row in sampled_rows}
    ) == len(sampled_rows)
    assert (
        sampled_rows
        == collect_samples(df.repartition(3), seed=1)
        != collect_samples(df, seed=2)
    )


def test_batches_cover_all_ids(spark):
    assert compute_batch_end_ids(spark.range(90), "id", 3) == [29, 59, 89]
    assert compute_batch_end_ids(spark.range(1), "id", 3) == [0]
    assert compute_batch_end_ids(spark.range(0), "id", 3) == []
    assert compute_batch_end_ids(spark.range(2**60 - 3, 2**60), "id", 3) == [2**60 - 1]
