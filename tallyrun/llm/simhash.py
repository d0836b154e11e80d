"""Near-duplicate document detection with SimHash.

A fingerprint bit is set if it is set in more than half of a text's word shingle hashes. Two
fingerprints share an edge if their Hamming distance is at most ``max_distance``, and documents are
near-duplicates if they belong to the same connected component.

By the pigeonhole principle, fingerprints within that distance agree on at least one of any
``max_distance + 1`` bit blocks. Distinct fingerprints are therefore bucketed by block, and their
distance is verified within each bucket. Buckets larger than ``bucket_limit`` are split recursively
on their remaining bits, which loses no edges. Tasks emit a spanning forest of the verified pairs
rather than all pairs, and any number of exact duplicates collapse to a single fingerprint.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrun.llm.components import connected_components, find_local_roots
from tallyrun.llm.texts import chunks, document_key, map_texts
from tallyrun.operators.joins import lookup_join
from tallyrun.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_LIMIT = 8192
HASH_SEED = 42

_FINGERPRINT_BITS = 64
_MEMBERS_PER_BATCH = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Each shingle is joined with
    spaces, hashed with XXH64 and weighted by its frequency. A text with too few words forms a
    single shingle, and a text with no words has fingerprint 0.
    """

    def compute_simhash(data: bytes) -> int:
        words = data.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hash_iter = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)
        )
        hashes = np.fromiter(hash_iter, "<u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return int.from_bytes(
            np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
        )

    return map_texts(text, compute_simhash, "long")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the minimum id in its group.

    ``component_id`` is null only if every id in the group is null. Texts with no words form one group.
    """
    clustered_df = _with_canonical_keys(docs, shingle_words, max_distance, bucket_limit)
    return clustered_df.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the minimum id, nulls last.

    Ties on id are broken by a hash of the text. If the text is also identical, an arbitrary
    row is kept.
    """
    clustered_df = _with_canonical_keys(docs, shingle_words, max_distance, bucket_limit)
    duplicate_keys = materialize(
        clustered_df.filter(F.col("key") != F.col("leader")).select("key"), "copies"
    )
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return lookup_join(
        keyed_docs.dropDuplicates(["key"]), duplicate_keys, ["key"], "anti"
    ).select("row.*")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values that give the same connected
    components as all pairs within ``max_distance``. The input is scanned more than once.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {_FINGERPRINT_BITS - 1}.")

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buckets in (
            chunk
            for batch in batches
            for chunk in chunks(batch["members"], _MEMBERS_PER_BATCH)
        ):
            nodes, roots = find_local_roots(*_find_close_pairs(buckets, max_distance))
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )

    # A bucket over this limit has more than max_distance unmasked bits, so a split always makes progress.
    limit = max(bucket_limit, 2**max_distance)
    return (
        reduce(
            DataFrame.unionByName,
            _iter_bounded_buckets(fingerprints, max_distance, limit),
        )
        .groupBy("mask", "block")
        .agg(F.collect_set("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
        .mapInArrow(verify_candidates, "a long, b long")
    )


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return each document's ``key``, ``fingerprint`` and its group's minimum key as ``leader``."""
    fingerprints = materialize(
        docs.select(
            document_key().alias("key"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        ),
        "fingerprints",
    )
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("first"), F.count("*").alias("n")
        ),
        "distinct-fingerprints",
    )
    components = connected_components(
        link_fingerprints(distinct_df, max_distance, bucket_limit)
    )
    duplicates_df = materialize(
        lookup_join(
            distinct_df, components.toDF("fingerprint", "component"), ["fingerprint"]
        )
        .filter(F.col("component").isNotNull() | (F.col("n") > 1))
        .select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("component"),
        ),
        "shared-fingerprints",
    )
    min_keys = materialize(
        duplicates_df.groupBy("component").agg(F.min("first").alias("leader")), "firsts"
    )
    canonical_keys = lookup_join(duplicates_df, min_keys, ["component"]).select(
        "fingerprint", "leader"
    )
    clustered_df = lookup_join(
        fingerprints, materialize(canonical_keys, "leaders"), ["fingerprint"]
    )
    return clustered_df.withColumn("leader", F.coalesce("leader", "key"))


def _iter_bounded_buckets(
    fingerprints: DataFrame, max_distance: int, limit: int
) -> Iterator[DataFrame]:
    """Yield, per split level, the fingerprints whose (``mask``, ``block``) bucket fits ``limit``."""
    bucket_key = ["mask", "block"]
    pending_df, masks = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("mask")
    ), [0]
    while masks:
        refined_masks = F.map_from_arrays(
            F.lit(masks),
            F.lit([_refine_mask(mask, max_distance + 1) for mask in masks]),
        ).cast("map<long, array<long>>")
        bucketed_df = pending_df.select(
            "fingerprint", F.explode(refined_masks[F.col("mask")]).alias("mask")
        )
        if masks != [0]:
            bucketed_df = bucketed_df.distinct()
        bucketed_df = bucketed_df.withColumn(
            "block", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        bucket_sizes = bucketed_df.groupBy(*bucket_key).count()
        skewed_buckets = materialize(
            bucket_sizes.filter(F.col("count") > limit).drop("count"), "crowded-buckets"
        )
        masks = [row.mask for row in skewed_buckets.select("mask").distinct().collect()]
        if masks:
            pending_df = materialize(
                lookup_join(bucketed_df, skewed_buckets, bucket_key, "semi"),
                "crowded-fingerprints",
            )
            bucketed_df = lookup_join(bucketed_df, skewed_buckets, bucket_key, "anti")
        yield bucketed_df


def _refine_mask(mask: int, n_blocks: int) -> list[int]:
    """Split the unset bits of ``mask`` evenly into ``n_blocks`` blocks and OR each with ``mask``."""
    bits = np.left_shift(1, np.arange(_FINGERPRINT_BITS, dtype=np.int64))
    blocks = np.array_split(bits[bits & mask == 0], n_blocks)
    return [mask | int(np.bitwise_or.reduce(block)) for block in blocks]


def _find_close_pairs(
    buckets: pa.ListArray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find same-bucket pairs within ``max_distance``, vectorized over all buckets for each offset."""
    members = buckets.flatten().to_numpy().view(np.uint64)
    sizes = buckets.value_lengths().to_numpy()
    n_following = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(members)) - 1
    order = np.argsort(n_following, kind="stable")
    n_following = n_following[order]
    sorted_members = members[order]
    left = [sorted_members[:0]]
    right = [sorted_members[:0]]
    for offset in range(1, sizes.max(initial=0)):
        start = n_following.searchsorted(offset)
        candidates = members[order[start:] + offset]
        match_indices = np.flatnonzero(
            np.bitwise_count(sorted_members[start:] ^ candidates) <= max_distance
        )
        left.append(sorted_members[start + match_indices])
        right.append(candidates[match_indices])
    return np.concatenate(left).view(np.int64), np.concatenate(right).view(np.int64)
