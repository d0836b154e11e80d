"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

A byte is repeated if it lies in a *window* of ``min_bytes`` bytes that also occurs elsewhere, in
the same document or another. All occurrences count, including the first, and they may overlap.

A corpus is too large to index in one task, so it is sharded to co-locate identical windows:

1. A window's *anchor* is its minimizer: the minimum hash of its k-grams. Adjacent windows usually
   share an anchor and form a *segment*. Identical windows have the same anchor, so a segment whose
   anchor occurs once contains no repeat. This prunes most of the text using hashes alone.
2. Segments with the same anchor and digest (128 bits in total) are deduplicated into one *variant*
   with a count, so a million copies cost the same as one. A variant with copies is a full match.
3. Variants are sharded by anchor. Each shard builds a run-length Burrows-Wheeler index, streams
   its matching statistics and marks the long matches (see ``run_index``). Shards contain only
   overlapping texts, which keeps the number of runs in the index small.
4. A skewed anchor whose variants do not fit in a shard, such as a footer surrounded by varying
   text, is split by recursing on its variants as a separate corpus with longer k-grams.

The texts are joined twice: to extract the variants and to apply the spans. The documents are
scanned three times, so pass a materialized table.
"""

from collections.abc import Iterator, Mapping
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrun.functions.plumbing import evaluate_once, lane
from tallyrun.llm.run_index import RunIndex
from tallyrun.llm.texts import (
    SPANS_SCHEMA,
    bind_once,
    document_key,
    map_texts,
    merge_spans,
    encode_utf8,
    remove_text_spans,
    remove_byte_spans,
)
from tallyrun.llm.windows import window_hashes, window_minima
from tallyrun.operators.joins import build_hot_key_predicate, lookup_join
from tallyrun.session import MIB, get_shuffle_partitions
from tallyrun.sources.workspace import materialize

MIN_BYTES = 400
MIN_WORDS = 51
# Building an index takes about 80 times the size of its shard in memory.
SHARD_BYTES = MIB // 4
MAX_ANCHOR_BYTES = MIB

# An anchor initially covers a fifth of a window. Each split reduces its candidate positions.
_WINDOW_TO_ANCHOR_RATIO = 5
_SPLIT_FACTOR = 18
# Three letters plus a space, which is below the average word length in prose.
_SHORT_WORD_BYTES = 4
_WINDOWS_PER_BATCH = 1 << 16
_SEGMENTS_SCHEMA = "array<struct<start: int, length: int, anchor: long, digest: long, echoes: boolean>>"
_VARIANT_KEY = ["anchor", "digest"]


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Return each document's ``n_bytes``, the maximal ``spans`` of repeated bytes, and the remaining
    bytes as ``kept``. Spans ignore character boundaries, so ``kept`` may not be valid UTF-8.

    If ``min_words`` is set, a second search adds ``passages``: the spans ``remove_long_passages``
    removes, including repeats that reach ``min_words`` but are shorter than ``min_bytes``.
    """
    window_sizes = {"spans": min_bytes}
    passage_cols = []
    if min_words is not None:
        window_sizes["passages"] = _passage_window_bytes(min_words, min_bytes)
        passage_cols.append(
            _filter_long_spans("passages", min_words, min_bytes).alias("passages")
        )
    marked_df = _with_repeated_spans(
        docs.select("doc_id", "text"), window_sizes, max_anchor_bytes
    )
    data = encode_utf8("row.text")
    return marked_df.select(
        "row.doc_id",
        F.octet_length(data).cast("long").alias("n_bytes"),
        "spans",
        remove_byte_spans(data, F.col("spans")).alias("kept"),
        *passage_cols,
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Remove every character that overlaps a repeated span, keeping all rows.

    A fully repeated text becomes empty. A null text stays null.
    """
    return _remove_marked_spans(
        _with_repeated_spans(docs, {"spans": min_bytes}, max_anchor_bytes),
        F.col("spans"),
    )


def remove_long_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Like ``remove_repeats``, but remove repeats that reach either ``min_words`` or ``min_bytes``.

    Fifty words of prose are often under 400 bytes, so the search uses a window of four bytes per
    word and removes each maximal span that meets either threshold. Shorter spans, such as a common
    sentence, are kept, as is any passage shorter than the window.
    Words are split on ASCII whitespace, and a word counts even if the span only partly covers it.
    """
    marked_df = _with_repeated_spans(
        docs, {"spans": _passage_window_bytes(min_words, min_bytes)}, MAX_ANCHOR_BYTES
    )
    return _remove_marked_spans(
        marked_df, _filter_long_spans("spans", min_words, min_bytes)
    )


def split_into_segments(
    text: bytes, min_bytes: int, n_positions: int
) -> Iterator[tuple]:
    """Yield ``(start, length, anchor, digest, echoes)`` segments covering each window exactly once.

    An anchor may start in the first ``n_positions`` bytes of a window, and a segment has at most
    that many windows. Two windows in a segment can be identical only if ``echoes`` is true, meaning
    the substring shared by all its windows occurs again within the segment.
    """
    data = np.frombuffer(text, np.uint8)
    for offset in range(0, len(text) - min_bytes + 1, _WINDOWS_PER_BATCH):
        block = data[offset : offset + _WINDOWS_PER_BATCH + min_bytes - 1]
        hashes = window_hashes(block, min_bytes - n_positions + 1).view(np.int64)
        anchors = window_minima(hashes, n_positions)
        boundaries = (np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()
        run_starts = [0, *boundaries]
        run_stops = [*boundaries, len(anchors)]
        for run_start, run_stop, anchor in zip(
            run_starts, run_stops, anchors[run_starts].tolist()
        ):
            for start in range(offset + run_start, offset + run_stop, n_positions):
                segment = text[
                    start : min(start + n_positions, offset + run_stop) + min_bytes - 1
                ]
                digest = xxhash.xxh3_64_intdigest(segment) - 2**63
                may_self_match = (
                    segment.find(segment[n_positions - 1 : min_bytes], n_positions) >= 0
                )
                yield start, len(segment), anchor, digest, may_self_match


def _passage_window_bytes(min_words: int, min_bytes: int) -> int:
    return min(min_bytes, min_words * _SHORT_WORD_BYTES)


def _filter_long_spans(spans_col: str, min_words: int, min_bytes: int) -> Column:
    """Filter ``spans_col`` to the spans of ``row.text`` that reach ``min_words`` or ``min_bytes``."""

    def filter_spans(data: Column) -> Column:
        def is_long(span: Column) -> Column:
            n_bytes = span["end"] - span["start"]
            passage = F.substring(data, span["start"] + 1, n_bytes).cast("string")
            return (n_bytes >= min_bytes) | (
                F.regexp_count(passage, F.lit(r"\S+")) >= min_words
            )

        return F.filter(spans_col, is_long)

    return bind_once(encode_utf8("row.text"), filter_spans)


def _remove_marked_spans(marked_df: DataFrame, spans: Column) -> DataFrame:
    """Return the documents in ``row`` with all characters that overlap ``spans`` removed."""
    cleaned_row = bind_once(
        spans, lambda bound_spans: remove_text_spans(F.col("row"), bound_spans)
    )
    return marked_df.select(evaluate_once(cleaned_row).alias("row")).select("row.*")


def _with_repeated_spans(
    docs: DataFrame, window_sizes: Mapping[str, int], max_anchor_bytes: int
) -> DataFrame:
    """Return each document as ``row``, with one repeated-spans column per ``window_sizes`` entry."""
    if min(window_sizes.values()) < 1:
        raise ValueError("A repeat needs at least one byte.")
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    texts = docs.select(document_key().alias("key"), encode_utf8("text").alias("data"))

    def find_spans(min_bytes: int) -> DataFrame:
        n_positions = min_bytes - ceil(min_bytes / _WINDOW_TO_ANCHOR_RATIO) + 1
        spans_df = _find_repeated_spans(texts, min_bytes, n_positions, max_anchor_bytes)
        return spans_df.withColumn("window", F.lit(min_bytes))

    def aggregate_spans(min_bytes: int) -> Column:
        span = F.when(F.col("window") == min_bytes, F.struct("start", "end"))
        return merge_spans(F.collect_set(span))

    merged_spans = (
        reduce(DataFrame.union, map(find_spans, sorted(set(window_sizes.values()))))
        .groupBy("key")
        .agg(
            *(
                aggregate_spans(min_bytes).alias(name)
                for name, min_bytes in window_sizes.items()
            )
        )
    )
    marked_df = lookup_join(
        keyed_docs, materialize(merged_spans, "repeated-spans"), ["key"]
    )
    empty_spans = F.array().cast(SPANS_SCHEMA)
    return marked_df.select(
        "row", *(F.coalesce(name, empty_spans).alias(name) for name in window_sizes)
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, n_positions: int, max_anchor_bytes: int
) -> DataFrame:
    """Find spans (``key``, ``start``, ``end``) covering the repeats in texts (``key``, ``data``)."""
    occurrences = _segments_with_shared_anchor(texts, min_bytes, n_positions)
    variants = materialize(
        occurrences.groupBy(*_VARIANT_KEY, "length", "has_rivals").agg(
            F.count("*").alias("copies"),
            F.min(F.struct("key", "start")).alias("example"),
        ),
        "variants",
    )
    matches = variants.filter(F.col("copies") > 1).select(
        *_VARIANT_KEY, F.lit(0).alias("from"), F.col("length").alias("to")
    )
    candidates = _with_variant_bytes(variants.filter("has_rivals"), texts)
    anchor_sizes = candidates.groupBy("anchor").agg(F.sum("length").alias("size"))
    total_size, max_size = (
        anchor_sizes.agg(F.sum("size"), F.max("size")).na.fill(0).first()
    )
    # Stop splitting at one position: a segment is then one window, hashed in full as its anchor.
    if max_size > max_anchor_bytes and n_positions > 1:
        skewed_anchors = materialize(
            anchor_sizes.filter(F.col("size") > max_anchor_bytes), "crowded-anchors"
        )
        skewed_variants = lookup_join(
            candidates, skewed_anchors, ["anchor"], "semi"
        ).dropDuplicates(_VARIANT_KEY)
        skewed_variants = materialize(
            skewed_variants.select(F.struct(*_VARIANT_KEY).alias("key"), "data"),
            "crowd",
        )
        skewed_spans = _find_repeated_spans(
            skewed_variants,
            min_bytes,
            ceil(n_positions / _SPLIT_FACTOR),
            max_anchor_bytes,
        )
        matches = matches.union(skewed_spans.select("key.*", "start", "end"))
        candidates = lookup_join(candidates, skewed_anchors, ["anchor"], "anti")
    matches = matches.union(
        _find_long_matches(candidates, min_bytes, ceil(total_size / SHARD_BYTES) or 1)
    )
    return lookup_join(
        occurrences, materialize(matches, "matches"), _VARIANT_KEY, "inner"
    ).select(
        "key",
        (F.col("start") + F.col("from")).alias("start"),
        (F.col("start") + F.col("to")).alias("end"),
    )


def _segments_with_shared_anchor(
    texts: DataFrame, min_bytes: int, n_positions: int
) -> DataFrame:
    """Return the segments that may contain a repeat, without their bytes.

    ``has_rivals`` is false when only exact copies of the whole segment can match. Segments are
    shuffled once. Hot anchors are salted across tasks, so no task sees all of their segments;
    these are conservatively flagged ``has_rivals`` and verified by the index.
    """
    segments_col = map_texts(
        "data",
        lambda text: list(split_into_segments(text, min_bytes, n_positions)),
        _SEGMENTS_SCHEMA,
    )
    segments = materialize(
        texts.select("key", segments_col.alias("segments")).select(
            "key", F.inline("segments")
        ),
        "segments",
    )
    n_salts = get_shuffle_partitions(texts.sparkSession)
    salt = F.when(build_hot_key_predicate(segments, ["anchor"], n_salts), lane(n_salts))
    anchor_window = Window.partitionBy("anchor", "lane")
    digests_differ = F.min("digest").over(anchor_window) < F.max("digest").over(
        anchor_window
    )
    needs_index = (
        F.col("lane").isNotNull()
        | digests_differ
        | F.bool_or("echoes").over(anchor_window)
    )
    occurrences = (
        segments.withColumn("lane", salt)
        .withColumns({"n": F.count("*").over(anchor_window), "has_rivals": needs_index})
        .filter((F.col("n") > 1) | F.col("has_rivals"))
    )
    return materialize(occurrences.drop("echoes", "lane", "n"), "occurrences")


def _with_variant_bytes(variants: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each variant with its bytes as ``data``, extracted from one text that contains it."""
    locations = variants.groupBy("example.key").agg(
        F.collect_list(F.struct(*_VARIANT_KEY, "example.start", "length")).alias(
            "places"
        )
    )

    def extract_variants(data: Column) -> Column:
        def extract_variant(location: Column) -> Column:
            variant_bytes = F.substring(data, location["start"] + 1, location["length"])
            return location.dropFields("start").withField("data", variant_bytes)

        return F.transform("places", extract_variant)

    source_texts = lookup_join(
        texts, materialize(locations, "examples"), ["key"], "inner"
    )
    return materialize(
        source_texts.select(F.inline(bind_once(F.col("data"), extract_variants))),
        "rivals",
    )


def _find_long_matches(variants: DataFrame, min_bytes: int, n_shards: int) -> DataFrame:
    """Find the spans (``from``, ``to``) of each variant that also occur elsewhere in its shard."""

    def match_shard(shard: pa.Table) -> pa.Table:
        text_indices, starts, ends = RunIndex(shard["data"].to_pylist()).long_matches(
            min_bytes
        )
        return (
            shard.select(_VARIANT_KEY)
            .take(text_indices)
            .append_column("from", pa.array(starts, pa.int32()))
            .append_column("to", pa.array(ends, pa.int32()))
        )

    shards = variants.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(n_shards)))
    return shards.applyInArrow(
        match_shard, "anchor long, digest long, from int, to int"
    )
