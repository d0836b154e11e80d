"""Co-purchase counting for heavy users, whose baskets are too large to expand into pairs.

Each heavy user is assigned a bit, and a product's *signature* is the bitmap of heavy users who
bought it. The popcount of two signatures' intersection is their number of shared heavy users.
Signatures are deduplicated before comparison, so the cost stays linear for any number of users
who bought everything. Distinct signatures are compared in blocks across tasks, 64 users at a
time, and each task emits only its top matches.
"""

from collections.abc import Mapping
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyrun.operators.joins import lookup_join
from tallyrun.operators.ordering import with_rank
from tallyrun.sources.workspace import materialize

# Caps a signature at 8 KB. Users beyond this limit go through regular pair counting.
MAX_HEAVY_USERS = 1 << 16
BLOCK_PRODUCTS = 2048

_WORD_BITS = 64
# Shuffling and counting one basket item costs about as much as comparing this many bitmap words.
_WORDS_PER_ITEM = 50


def select_heavy_users(large_baskets: DataFrame, n_products: int) -> DataFrame:
    """Return ``user_id`` and ``bit`` for the largest baskets, using the lowest-cost cutoff."""
    basket_size = F.col("basket_size")
    size_histogram = large_baskets.groupBy(F.floor(F.log2(basket_size))).agg(
        F.count("*"), F.sum(basket_size), F.sum(F.pow(basket_size, 2))
    )
    n_users = n_items = cost_saved = 0
    net_savings = {0: 0.0}
    for _, bucket_users, bucket_items, sum_sq in sorted(
        size_histogram.collect(), reverse=True
    ):
        fraction = min(1, (MAX_HEAVY_USERS - n_users) / bucket_users)
        n_users = n_users + round(fraction * bucket_users)
        n_items = n_items + fraction * bucket_items
        cost_saved += fraction * sum_sq * _WORDS_PER_ITEM
        n_signatures = min(2**n_users, n_products, n_items / 2)
        net_savings[n_users] = cost_saved - n_signatures**2 * ceil(n_users / _WORD_BITS)
    ranked = with_rank(large_baskets, "place", [-basket_size, "user_id"])
    heavy_users = ranked.filter(F.col("place") <= max(net_savings, key=net_savings.get))
    return materialize(
        heavy_users.select("user_id", (F.col("place") - 1).alias("bit")), "busy-users"
    )


def aggregate_with_signatures(
    purchases: DataFrame, n_heavy_users: int, sum_columns: Mapping[str, Column]
) -> DataFrame:
    """Compute per-product sums and signatures (``bits``). ``bit`` is null for non-heavy users."""
    word_idx = F.floor(F.col("bit") / _WORD_BITS).alias("word")
    mask = F.bit_or(F.expr(f"shiftleft(1L, bit % {_WORD_BITS})")).alias("mask")
    masks_by_word = F.map_from_entries(
        F.collect_list(F.struct(F.coalesce("word", F.lit(-1)), "mask"))
    )
    word_indices = F.sequence(F.lit(0), F.lit(max(0, n_heavy_users - 1) // _WORD_BITS))
    return (
        purchases.groupBy("product_id", word_idx)
        .agg(mask, *(F.sum(value).alias(name) for name, value in sum_columns.items()))
        .groupBy("product_id")
        .agg(
            masks_by_word.alias("bits"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .withColumn(
            "bits",
            F.transform(word_indices, lambda idx: F.zeroifnull(F.col("bits")[idx])),
        )
    )


def count_shared_bits(left: Column | str, right: Column | str) -> Column:
    """Count the bits that are set in both signatures."""
    popcounts = F.zip_with(left, right, lambda a, b: F.bit_count(a.bitwiseAND(b)))
    return F.aggregate(popcounts, F.lit(0), lambda acc, x: acc + x)


def find_top_pairs_by_signature(
    products: DataFrame, n: int, block_products: int = BLOCK_PRODUCTS
) -> DataFrame:
    """Return the top ``n`` or ``n + 1`` matches per ``product_id``, ranked only by shared ``bits``.

    Only the ``n + 1`` lowest IDs per signature can qualify; the extra one allows for a self-match.
    """
    row_number = F.row_number().over(Window.partitionBy("bits").orderBy("product_id"))
    ranked = products.select("product_id", "bits", row_number.alias("place"))
    candidates = materialize(ranked.filter(F.col("place") <= n + 1), "signatures")
    n_blocks = max(1, ceil(candidates.count() / block_products))

    def group_by_block_pair(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> GroupedData:
        block = F.pmod(F.xxhash64("product_id"), F.lit(n_blocks)).cast("int")
        all_blocks = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        return (
            df.withColumn(hashed_axis, block)
            .withColumn(replicated_axis, all_blocks)
            .groupBy("row", "column")
        )

    def find_block_matches(left: pa.Table, right: pa.Table) -> pa.Table:
        return _top_n_by_shared_bits(left, right.sort_by("product_id"), n + 1)

    rank_window = Window.partitionBy("bits").orderBy(
        F.desc("shared"), "other_product_id"
    )
    top_matches = (
        group_by_block_pair(candidates.filter(F.col("place") == 1), "row", "column")
        .cogroup(
            group_by_block_pair(candidates.toDF(*candidates.columns), "column", "row")
        )
        .applyInArrow(
            find_block_matches, "bits array<long>, other_product_id long, shared int"
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= n + 1)
    )
    return (
        lookup_join(
            products, materialize(top_matches, "signature-partners"), ["bits"], "inner"
        )
        .filter(F.col("product_id") != F.col("other_product_id"))
        .select("product_id", "other_product_id")
    )


def _top_n_by_shared_bits(left: pa.Table, right: pa.Table, n: int) -> pa.Table:
    """Return each left row's top ``n`` right rows by shared bits, breaking ties by row order."""

    def to_word_matrix(table: pa.Table) -> np.ndarray:
        flat = table["bits"].combine_chunks().flatten().to_numpy().view(np.uint64)
        return np.ascontiguousarray(flat.reshape(len(table) or 1, -1).T)

    shared_counts = np.zeros((len(left), len(right)), np.int32)
    for left_word, right_word in zip(to_word_matrix(left), to_word_matrix(right)):
        shared_counts += np.bitwise_count(left_word[:, None] & right_word)
    row_idx = np.arange(len(left))
    top_idx, top_counts = np.zeros((2, min(n, len(right)), len(left)), np.int32)
    for rank in range(len(top_idx)):
        top_idx[rank] = shared_counts.argmax(axis=1)
        top_counts[rank] = shared_counts[row_idx, top_idx[rank]]
        shared_counts[row_idx, top_idx[rank]] = -1
    return pa.table(
        {
            "bits": left["bits"].take(np.tile(row_idx, len(top_idx))),
            "other_product_id": right["product_id"].take(top_idx.ravel()),
            "shared": top_counts.ravel(),
        }
    )
