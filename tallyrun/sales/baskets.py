"""Compute the exact top-N co-purchased products for each product, ranked by shared buyers.

A self-join on user would be quadratic in basket size. Instead, baskets are shuffled as arrays by
product, and each task counts co-purchases and prunes pairs that cannot reach the top N. Skew from
heavy users and popular products is handled in three ways:

* Baskets are chunked, so row and group sizes do not grow with a user's purchase count.
* Heavy users' baskets, regardless of their number, are excluded from this shuffle. Their counts
  are added afterwards, and pairs linked only by them are found separately (see ``busy_users``).
* Products with too many baskets for one task are sharded, and the partial counts are summed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrun.functions.numbers import divide_up
from tallyrun.operators.joins import lookup_join
from tallyrun.sales import busy_users
from tallyrun.schemas import LONG, make_struct_type
from tallyrun.session import get_shuffle_partitions
from tallyrun.sources.workspace import materialize

MIN_SHARED_BUYERS = 2
CHUNK_PRODUCTS = 256
SHARD_ITEMS = 2_000_000

_PAIR_COUNTS_SCHEMA = make_struct_type(
    product_id=LONG, other_product_id=LONG, seen=LONG
)


def find_top_co_purchases(
    transactions: DataFrame,
    n: int = 3,
    chunk_products: int = CHUNK_PRODUCTS,
    shard_items: int = SHARD_ITEMS,
    block_products: int = busy_users.BLOCK_PRODUCTS,
) -> DataFrame:
    """Return each product's top ``n`` co-purchases by shared buyers, breaking ties by lowest ID."""
    purchases = materialize(
        transactions.select("user_id", "product_id").distinct(), "purchases"
    )
    buyer_counts = purchases.groupBy("product_id").count()
    eligible_products = materialize(
        buyer_counts.filter(F.col("count") >= MIN_SHARED_BUYERS), "shareable"
    )
    purchases = lookup_join(purchases, eligible_products, ["product_id"], "semi")
    basket_sizes = purchases.groupBy("user_id").agg(F.count("*").alias("basket_size"))
    large_basket_sizes = materialize(
        basket_sizes.filter(F.col("basket_size") > chunk_products), "large-baskets"
    )
    heavy_users = busy_users.select_heavy_users(
        large_basket_sizes, eligible_products.count()
    )
    baskets = _build_chunked_baskets(purchases, large_basket_sizes, chunk_products)
    baskets = materialize(lookup_join(baskets, heavy_users, ["user_id"]), "baskets")
    products = materialize(
        _plan_product_shards(baskets, heavy_users.count(), shard_items), "products"
    )

    partial_counts = (
        _explode_baskets_by_product(baskets.filter(F.col("bit").isNull()), products)
        .repartition(
            get_shuffle_partitions(transactions.sparkSession), "product_id", "shard"
        )
        .sortWithinPartitions("product_id", "shard")
        .mapInArrow(partial(_count_co_purchases, n=n), _PAIR_COUNTS_SCHEMA)
    )
    heavy_user_products = products.filter(F.col("busy_buyers") >= MIN_SHARED_BUYERS)
    heavy_user_pairs = busy_users.find_top_pairs_by_signature(
        heavy_user_products, n, block_products
    )
    pair_counts = (
        partial_counts.union(heavy_user_pairs.withColumn("seen", F.lit(0)))
        .groupBy("product_id", "other_product_id")
        .agg(F.sum("seen").alias("seen"))
    )
    return _select_top_pairs(pair_counts, products, n)


def _select_top_pairs(pair_counts: DataFrame, products: DataFrame, n: int) -> DataFrame:
    """Add shared heavy users to the pair counts and keep the top ``n`` pairs per product."""
    other_products = products.select("product_id", "bits").toDF(
        "other_product_id", "other_bits"
    )
    candidates = lookup_join(pair_counts, products, ["product_id"], "inner")
    shared_buyers = F.col("shared_buyers")
    rank_window = Window.partitionBy("product_id").orderBy(
        shared_buyers.desc(), "other_product_id"
    )
    return (
        lookup_join(candidates, other_products, ["other_product_id"], "inner")
        .withColumn(
            "shared_buyers",
            F.col("seen") + busy_users.count_shared_bits("bits", "other_bits"),
        )
        .filter(shared_buyers >= MIN_SHARED_BUYERS)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= n)
        .withColumn("buyer_share", shared_buyers / F.col("buyers"))
        .select(
            "product_id", "other_product_id", "place", "shared_buyers", "buyer_share"
        )
    )


def _is_large_basket() -> Column:
    return F.col("chunks") > 1


def _build_chunked_baskets(
    purchases: DataFrame, large_basket_sizes: DataFrame, chunk_size: int
) -> DataFrame:
    """Group each user's products into ``chunks`` arrays of about ``chunk_size`` items."""
    basket_size = F.col("basket_size")
    return (
        lookup_join(purchases, large_basket_sizes, ["user_id"])
        .withColumn("chunks", F.coalesce(divide_up(basket_size, chunk_size), F.lit(1)))
        .withColumn("chunk", F.pmod(F.xxhash64("product_id"), "chunks"))
        .groupBy("user_id", "basket_size", "chunks", "chunk")
        .agg(F.collect_list("product_id").alias("basket"))
        .withColumn("basket_size", F.coalesce(basket_size, F.size("basket")))
    )


def _plan_product_shards(
    baskets: DataFrame, n_heavy_users: int, shard_items: int
) -> DataFrame:
    """Compute each product's buyer counts, heavy-user signature (``bits``) and shard count."""
    is_heavy_user = F.col("bit").isNotNull()
    sum_columns = {
        "buyers": F.lit(1),
        "busy_buyers": is_heavy_user.cast("int"),
        "items": F.when(~is_heavy_user, F.col("basket_size")),
    }
    purchases = baskets.withColumn("product_id", F.explode("basket"))
    n_shards = F.greatest(divide_up(F.col("items"), shard_items), F.lit(1))
    return busy_users.aggregate_with_signatures(
        purchases, n_heavy_users, sum_columns
    ).withColumn("shards", n_shards)


def _explode_baskets_by_product(baskets: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per purchase and chunk of that buyer's basket.

    ``slack`` bounds how much a partial count can increase after the task. It is the product's
    heavy-user count, or its total buyer count (effectively unbounded) if it has multiple shards.
    """

    def explode_purchases(basket_chunks: DataFrame) -> DataFrame:
        exploded = basket_chunks.withColumn("product_id", F.explode("basket"))
        return lookup_join(exploded, products.drop("bits"), ["product_id"], "inner")

    large_baskets = baskets.filter(_is_large_basket())
    with_all_chunks = (
        explode_purchases(large_baskets)
        .drop("basket")
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .join(
            large_baskets.select("user_id", "chunk", "basket").hint("merge"),
            ["user_id", "chunk"],
        )
    )
    return with_all_chunks.unionByName(
        explode_purchases(baskets.filter(~_is_large_basket()))
    ).select(
        "product_id",
        F.pmod(F.xxhash64("user_id"), "shards").alias("shard"),
        F.when(F.col("shards") > 1, F.col("buyers"))
        .otherwise(F.col("busy_buyers"))
        .alias("slack"),
        "basket",
    )


def _count_co_purchases(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    """Count pairs in rows sorted by product and shard, buffering one incomplete shard at a time."""
    pending = []
    for batch in batches:
        product_ids = batch["product_id"].to_numpy()
        shard_ids = batch["shard"].to_numpy()
        last_group_start = int(
            np.argmax((product_ids == product_ids[-1]) & (shard_ids == shard_ids[-1]))
        )
        if last_group_start:
            yield _find_candidate_pairs(
                pa.Table.from_batches([*pending, batch[:last_group_start]]), n
            )
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield _find_candidate_pairs(pa.Table.from_batches(pending), n)


def _find_candidate_pairs(table: pa.Table, n: int) -> pa.RecordBatch:
    """Count pairs in these baskets and keep those that could rank in their product's top ``n``."""
    baskets = table["basket"].combine_chunks()
    product_ids, first_row_idx, product_codes = np.unique(
        table["product_id"].to_numpy(), return_index=True, return_inverse=True
    )
    item_ids, item_codes = np.unique(baskets.flatten().to_numpy(), return_inverse=True)
    pair_keys = (
        np.repeat(product_codes, baskets.value_lengths().to_numpy()) * len(item_ids)
        + item_codes
    )
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    product_idx = pair_keys // len(item_ids)
    other_ids = item_ids[pair_keys % len(item_ids)]

    # Each product's pairs are ordered by the other product's ID; the stable sort keeps that for ties.
    order = np.lexsort((-counts, product_idx))
    order = order[(product_ids[product_idx] != other_ids)[order]]
    product_idx = product_idx[order]
    other_ids = other_ids[order]
    counts = counts[order]

    offsets = np.searchsorted(product_idx, np.arange(len(product_ids) + 1))
    cutoff_idx = (np.minimum(offsets[:-1] + n, offsets[1:]) - 1)[product_idx]
    upper_bound = counts + table["slack"].to_numpy()[first_row_idx][product_idx]
    mask = (upper_bound > counts[cutoff_idx]) | (
        (upper_bound == counts[cutoff_idx]) & (other_ids <= other_ids[cutoff_idx])
    )
    return pa.record_batch(
        [product_ids[product_idx[mask]], other_ids[mask], counts[mask]],
        _PAIR_COUNTS_SCHEMA.fieldNames(),
    )
