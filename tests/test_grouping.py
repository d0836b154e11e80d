"""Tests that high-cardinality aggregation matches a plain groupBy and keeps task size bounded."""

import pytest
from pyspark.sql import functions as F

from tallyrun.models.recommendations import recommend_products
from tallyrun.operators.grouping import (
    ROWS_PER_TASK,
    aggregate_high_cardinality,
    create_small_task_session,
)
from tallyrun.session import get_shuffle_partitions, clone_session
from tests.compare import assert_same_rows
from tests.task_metrics import recorded_tasks


def get_max_shuffle_records_read(tasks):
    return max(task.shuffleReadMetrics().recordsRead() for task in tasks)


@pytest.mark.parametrize("n_rows", [6000, 24_000])
def test_task_size_is_bounded_regardless_of_input_size_or_skew(spark, n_rows):
    key_expr = "CASE id % 6 WHEN 0 THEN 0D WHEN 1 THEN -0D WHEN 2 THEN NULL ELSE id div 2 END AS key"
    df = spark.range(n_rows, numPartitions=2).selectExpr("id", key_expr)
    grouped_df = aggregate_high_cardinality(df, ["key"], F.sum("id"), task_rows=500)
    with recorded_tasks(spark) as tasks:
        sums = grouped_df.collect()
    assert_same_rows(sums, df.groupBy("key").sum("id").collect())
    assert get_max_shuffle_records_read(tasks) <= 500


def test_small_task_session_scales_shuffle_partitions_with_row_count(spark):
    original_conf = spark.conf.getAll
    assert get_shuffle_partitions(
        create_small_task_session(spark, 0)
    ) == get_shuffle_partitions(spark)
    assert (
        get_shuffle_partitions(create_small_task_session(spark, 700 * ROWS_PER_TASK))
        == 700
    )
    assert spark.conf.getAll == original_conf


def test_recommendations_scale_partitions_with_purchase_count(spark):
    single_partition_session = clone_session(
        spark, {"spark.sql.shuffle.partitions": "1"}
    )
    purchases_df = single_partition_session.range(600_000).selectExpr(
        "id div 20 AS user_id", "id % 1000 AS product_id", "'Books' AS category"
    )
    with recorded_tasks(spark) as tasks:
        result_df = recommend_products(purchases_df)
        assert result_df.count() == 5 * 30_000
    assert (
        get_max_shuffle_records_read(tasks) <= ROWS_PER_TASK
        and result_df.sparkSession is single_partition_session
    )
