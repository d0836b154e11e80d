"""Test sales report results and query plans, and compare approximate results with exact values."""

import random
from collections import Counter
from itertools import permutations
from math import nan, sqrt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyrun import schemas
from tallyrun.sales import baskets, busy_users, estimates, queries, report, rows
from tallyrun.sales.sql import TRANSACTIONS_CTE
from tallyrun.session import clone_session
from tallyrun.sources.tables import read_table
from tests.compare import (
    assert_is_quantile,
    assert_same_rows,
    get_physical_plan,
    query_rows,
)

PURCHASES = [
    (1, 101, 2, 50.0, 0.2, "Books", "paypal", "Europe"),
    (2, 102, 1, 49.99, 0.5, "Books", "crypto", "Europe"),
    (3, 103, 4, 299.99, 0.1, "Electronics", "paypal", "Asia"),
    (4, 104, 4, 300.0, 0.101, "Electronics", "paypal", "Asia"),
    (5, 105, 3, 10.0, 0.15, "Books", "paypal", "Asia"),
    (6, 106, 3, 10.0, 0.15, "Books", "paypal", "Asia"),
    (7, 107, 1, 20.0, 0.3, "Books", "paypal", "Asia"),
    (8, 108, 1, 5.0, 0.25, "Garden Gnomes", "crypto", "Africa"),
    (9, None, 1, 5.0, 0.25, "Toys", "crypto", "Africa"),
    (10, 110, 1, nan, 0.25, "Toys", "crypto", "Africa"),
    (11, 111, 10, 8.05, 0.45, "Toys", "crypto", "Oceania"),
    (12, 112, 1, 2.01, 0.25, "Health", "crypto", None),
]


@pytest.fixture
def kept(spark):
    return rows.prepare_discounted_rows(
        spark.createDataFrame(PURCHASES, schemas.TRANSACTION_SCHEMA)
    )


def test_revenue_report_pushes_down_filter_and_aggregates_before_join(spark, tiny_dir):
    plan = get_physical_plan(queries.revenue_report(spark, tiny_dir))
    assert "GreaterThan(discount,0.1)" in plan and plan.count("shop_transactions") == 1
    assert (
        plan.index("BroadcastHashJoin") < plan.index("partial_sum")
        and "Python" not in plan
    )


def test_partition_layouts_preserve_row_count(spark, sample_dir):
    profile = (
        queries.partition_profile(spark, sample_dir)
        .toPandas()
        .groupby("layout")
        .row_count
    )
    [(n_rows,)] = query_rows(
        sample_dir, f"WITH {TRANSACTIONS_CTE} SELECT count(*) FROM kept"
    )
    assert profile.sum().to_dict() == dict.fromkeys(
        ["scanned", "repartition", "coalesce"], n_rows
    )
    assert profile.size()["repartition"] == 8 and profile.size()["coalesce"] <= 4
    assert profile.max()["repartition"] - profile.min()["repartition"] <= 8


def compute_expected_copurchases(user_baskets):
    pair_counts = Counter(
        pair for basket in user_baskets.values() for pair in permutations(basket, 2)
    )
    for product, n_buyers in Counter(
        p for basket in user_baskets.values() for p in basket
    ).items():
        candidates = sorted(
            (-n, q) for (p, q), n in pair_counts.items() if p == product and n >= 2
        )
        for rank, (neg_count, other) in enumerate(candidates[:3], start=1):
            yield product, other, rank, -neg_count, -neg_count / n_buyers


def make_duplicate_purchases(spark, user_baskets):
    purchases = [
        (user, product) for user, basket in user_baskets.items() for product in basket
    ] * 2
    return spark.createDataFrame(purchases, "user_id long, product_id long")


@pytest.mark.parametrize(
    ("chunk_products", "shard_items"), [(256, 10**6), (4, 10**6), (3, 40)]
)
def test_top_co_purchases_match_brute_force(spark, chunk_products, shard_items):
    rng = random.Random(3)
    user_baskets = {
        user: {0, *rng.sample(range(-5, 60), rng.randrange(6))} for user in range(80)
    }
    user_baskets |= {-1: set(range(-5, 70)), -2: set(range(30, 68)), -3: {99}}
    small_batch_spark = clone_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    actual_df = baskets.find_top_co_purchases(
        make_duplicate_purchases(small_batch_spark, user_baskets),
        3,
        chunk_products,
        shard_items,
    )
    assert_same_rows(actual_df, compute_expected_copurchases(user_baskets))


@pytest.mark.parametrize("n_busy", [3, 12, 70])
def test_co_purchases_with_heavy_users_match_brute_force(spark, n_busy):
    rng = random.Random(n_busy)
    sizes = [rng.randrange(40, 150) for _ in range(n_busy)] + [
        rng.randrange(9) for _ in range(300)
    ]
    user_baskets = {
        user: rng.sample(range(200), size) for user, size in enumerate(sizes)
    }
    actual_df = baskets.find_top_co_purchases(
        make_duplicate_purchases(spark, user_baskets), 3, 16, block_products=60
    )
    assert_same_rows(actual_df, compute_expected_copurchases(user_baskets))


def test_avoids_pair_explosion_for_multiple_full_catalog_baskets(spark):
    purchases_df = spark.range(300_000).selectExpr(
        "id % 3 AS user_id", "id div 3 AS product_id"
    )
    actual_df = baskets.find_top_co_purchases(purchases_df).where("product_id > 2")
    counts_df = actual_df.groupBy("place", "other_product_id", "shared_buyers").count()
    assert_same_rows(counts_df, [(other + 1, other, 3, 99_997) for other in range(3)])


def test_avoids_pair_explosion_for_many_large_baskets(spark):
    user_item_matrix = (
        np.random.default_rng(1).random((50, 25_000)).argsort(axis=1) < 20_000
    )
    purchases_df = spark.createDataFrame(
        pa.table(list(user_item_matrix.nonzero()), ["user_id", "product_id"])
    )
    actual_df = baskets.find_top_co_purchases(purchases_df).where("product_id < 50")
    pair_counts = user_item_matrix[:, :50].T.astype(int) @ user_item_matrix
    np.fill_diagonal(pair_counts, 0)
    expected = [
        (product, int(other), rank, int(counts[other]))
        for product, counts in enumerate(pair_counts)
        for rank, other in enumerate(np.argsort(-counts, kind="stable")[:3], start=1)
    ]
    assert_same_rows(actual_df.drop("buyer_share"), expected)


def test_selects_heavy_users_only_when_it_reduces_cost(spark):
    sizes_df = spark.range(5000).selectExpr(
        "id AS user_id", "if(id < 20, 1000000, 300) basket_size"
    )
    heavy_users_df = busy_users.select_heavy_users(sizes_df, n_products=10**7)
    assert_same_rows(heavy_users_df, [(user, user) for user in range(20)])


def test_avoids_pair_explosion_for_single_full_catalog_basket(spark):
    full_basket_df = spark.range(100_000).select(F.lit(0).cast("long"), "id")
    small_basket_df = spark.range(3).select(F.lit(1), "id")
    actual_df = baskets.find_top_co_purchases(
        full_basket_df.union(small_basket_df).toDF("user_id", "product_id")
    )
    assert {row[:2] for row in actual_df.collect()} == set(permutations(range(3), 2))


def test_approx_distinct_buyers_are_within_tolerance(spark, data_dir):
    exact_rows = query_rows(
        data_dir,
        f"""WITH {TRANSACTIONS_CTE} SELECT category, region, count(*), count(DISTINCT user_id),
        count(DISTINCT product_id) FROM kept GROUP BY ALL""",
    )
    approx_rows = queries.approx_distinct_buyers(spark, data_dir).collect()
    for actual, expected in zip(sorted(approx_rows), sorted(exact_rows), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


def test_approx_revenue_quantiles_are_within_tolerance(spark, data_dir):
    sql = f"""WITH {TRANSACTIONS_CTE}
        SELECT category, list(revenue::DOUBLE ORDER BY revenue) FROM kept GROUP BY category"""
    approx_rows = sorted(queries.approx_revenue_quantiles(spark, data_dir).collect())
    for row, (category, revenues) in zip(
        approx_rows, sorted(query_rows(data_dir, sql)), strict=True
    ):
        assert (row.category, row.tx_count) == (category, len(revenues))
        assert (row.min_revenue, row.max_revenue) == (revenues[0], revenues[-1])
        for percentile in (50, 90, 99):
            assert_is_quantile(row[f"p{percentile}"], percentile / 100, revenues)


def assert_are_hot_keys(hot_keys: list, ids: list[tuple]) -> None:
    counts = Counter(
        pair for row in ids for pair in zip(("user_id", "product_id"), row)
    )
    approx_counts = {(row.column_name, row.key_value): row.est_rows for row in hot_keys}
    assert len(approx_counts) == len(hot_keys) and all(
        row.total_rows == len(ids) for row in hot_keys
    )
    assert {key for key, count in counts.items() if count >= 0.001 * len(ids)} <= set(
        approx_counts
    )
    for key, estimate in approx_counts.items():
        assert counts[key] >= 0.0005 * len(ids) >= abs(estimate - counts[key])


def test_detects_hot_keys(spark, data_dir):
    ids = query_rows(
        data_dir, f"WITH {TRANSACTIONS_CTE} SELECT user_id, product_id FROM kept"
    )
    assert_are_hot_keys(queries.approx_hot_keys(spark, data_dir).collect(), ids)


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    ids_df = spark.range(0, 300_000, numPartitions=5).selectExpr(
        "CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 2100 = 1 THEN -2 ELSE id END AS user_id",
        "CASE WHEN id < 300 THEN -3 WHEN id % 3 = 0 THEN -4 ELSE id END AS product_id",
    )
    assert_are_hot_keys(estimates.find_hot_keys(ids_df).collect(), ids_df.collect())


def test_sampled_revenue_is_within_six_standard_errors(spark, data_dir):
    exact_rows = query_rows(
        data_dir,
        f"""WITH {TRANSACTIONS_CTE} SELECT category, count(*), sum(revenue)::DOUBLE, sum(revenue::DOUBLE ** 2)
        FROM kept GROUP BY 1""",
    )
    approx_rows = queries.sampled_revenue_estimate(spark, data_dir).collect()
    approx_by_category = {row.category: row for row in approx_rows}
    assert set(approx_by_category) <= {category for category, *_ in exact_rows}
    for category, n_rows, revenue, sum_squares in exact_rows:
        if n_rows >= 200:
            assert (
                approx_by_category[category].est_count
                == 10 * approx_by_category[category].sample_rows
            )
            assert abs(approx_by_category[category].est_count - n_rows) <= 18 * sqrt(
                n_rows
            )
            assert abs(approx_by_category[category].est_revenue - revenue) <= 18 * sqrt(
                sum_squares
            )
