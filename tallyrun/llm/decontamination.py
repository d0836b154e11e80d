"""Detect and remove benchmark contamination in training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A benchmark
*n-gram* is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
The n-gram hashes are broadcast, every document n-gram is looked up against them, and each
candidate is verified word by word, so hash collisions cannot cause false positives. Documents are
not shuffled.

The benchmark size is computed first. If it exceeds ``max_broadcast_bytes``, the benchmark is
hash-partitioned into shards within that limit, and the documents are scanned once per shard.

A benchmark has ``item_id`` and ``text`` columns. Items without words never match, and rows with the
same id count as one item. Items with a null id still match but are omitted from ``item_ids``.
"""

import re
from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrun.functions.plumbing import evaluate_once
from tallyrun.llm.sharing import broadcast_factory
from tallyrun.llm.texts import (
    SPANS_SCHEMA,
    map_texts,
    merge_spans,
    encode_utf8,
    remove_text_spans,
)
from tallyrun.llm.windows import window_hashes
from tallyrun.session import MIB
from tallyrun.sources.workspace import materialize

WINDOW_WORDS = 10
# Including its hashes, a shard uses about six times its text size in each Python worker.
MAX_BROADCAST_BYTES = 32 * MIB

# Lowercases A-Z and replaces word separators with spaces, preserving byte offsets.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_WORD_PATTERN = re.compile(rb"[^ ]+")
_FILTER_SLOTS_PER_WINDOW = 8
_MIN_FILTER_BITS = 22
_SCAN_RESULT_SCHEMA = f"struct<n_words: long, word_spans: {SPANS_SCHEMA}, spans: {SPANS_SCHEMA}, item_ids: array<string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Report each document's word count (``n_words``), contaminated word count (``n_hit``),
    contaminated byte ``spans`` and matching benchmark ``item_ids`` (sorted strings).
    """
    scanned_df = _scan(
        docs.select("doc_id", "text"), benchmark, window_words, max_broadcast_bytes
    )
    n_matched_words = F.aggregate(
        "found.word_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return scanned_df.select(
        "row.doc_id",
        "found.n_words",
        n_matched_words.alias("n_hit"),
        "found.spans",
        "found.item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram."""
    scanned_df = _scan(docs, benchmark, window_words, max_broadcast_bytes)
    return scanned_df.filter(F.size("found.spans") == 0).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return all documents with benchmark n-grams removed from the text. Null text stays null."""
    scanned_df = _scan(docs, benchmark, window_words, max_broadcast_bytes)
    cleaned_row = remove_text_spans(F.col("row"), F.col("found.spans"))
    return scanned_df.select(evaluate_once(cleaned_row).alias("row")).select("row.*")


class NgramIndex:
    """Index of benchmark n-grams, stored as sorted hashes with offsets into the normalised text."""

    def __init__(
        self, item_ids: list[str | None], texts: list[bytes], window_words: int
    ) -> None:
        self._item_ids = item_ids
        self._widths: set[int] = set()
        normalised_texts = []
        ngram_arrays = [np.empty((4, 0), np.uint64)]
        offset = 0
        for item_index, text in enumerate(texts):
            if words := text.translate(_NORMALISATION_TABLE).split():
                width = min(window_words, len(words))
                word_offsets = np.cumsum(
                    [offset, *(len(word) + 1 for word in words)], dtype=np.uint64
                )
                hashes = window_hashes(_word_hashes(words), width)
                item_indices = np.full_like(hashes, item_index)
                ngram_arrays.append(
                    np.stack(
                        [
                            hashes,
                            word_offsets[:-width],
                            word_offsets[width:] - 1,
                            item_indices,
                        ]
                    )
                )
                normalised_texts.append(b" ".join(words))
                self._widths.add(width)
                offset = int(word_offsets[-1])
        table = np.concatenate(ngram_arrays, axis=1)
        table = table[:, np.argsort(table[0])]
        self._words = b" ".join(normalised_texts)
        self._hashes = np.ascontiguousarray(table[0])
        self._places = table[1:].T.astype(np.uint32)
        filter_bits = max(
            _MIN_FILTER_BITS,
            (len(self._hashes) * _FILTER_SLOTS_PER_WINDOW).bit_length(),
        )
        self._shift = np.uint64(64 - filter_bits)
        self._may_occur = np.zeros(2**filter_bits, bool)
        self._may_occur[self._hashes >> self._shift] = True

    def scan(self, text: bytes) -> tuple:
        """Return a text's word count and its matched word spans, byte spans and item ids."""
        normalised = text.translate(_NORMALISATION_TABLE)
        words = normalised.split()
        word_hashes = _word_hashes(words)
        matches, item_indices = [], set()
        for width in self._widths:
            for word_start, candidates in self._lookups(
                window_hashes(word_hashes, width)
            ):
                ngram = b" ".join(words[word_start : word_start + width])
                matched_items = [
                    item
                    for start, end, item in candidates
                    if self._words[start:end] == ngram
                ]
                if matched_items:
                    matches.append((word_start, word_start + width))
                    item_indices.update(matched_items)
        if not matches:
            return len(words), [], [], []
        word_spans = _merge_overlapping_spans(matches)
        word_offsets = [word.span() for word in _WORD_PATTERN.finditer(normalised)]
        spans = [
            (word_offsets[start][0], word_offsets[end - 1][1])
            for start, end in word_spans
        ]
        return (
            len(words),
            word_spans,
            spans,
            sorted({self._item_ids[i] for i in item_indices} - {None}),
        )

    def _lookups(self, hashes: np.ndarray) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield each matching hash's position and its candidate n-grams as (start, end, item)."""
        positions = np.flatnonzero(
            self._may_occur[(hashes >> self._shift).view(np.int64)]
        )
        lower_bounds = self._hashes.searchsorted(hashes[positions], "left")
        upper_bounds = self._hashes.searchsorted(hashes[positions], "right")
        for i in np.flatnonzero(lower_bounds < upper_bounds):
            yield int(positions[i]), self._places[
                lower_bounds[i] : upper_bounds[i]
            ].tolist()


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _merge_overlapping_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping spans. Adjacent spans stay separate, as no match covers their separator."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _scan(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its scan result in ``found``."""
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    scanned_df = docs.select(F.struct("*").alias("row"))
    for shard_id, shard in enumerate(_split_benchmark(benchmark, max_broadcast_bytes)):
        ngram_index = NgramIndex(
            shard["item_id"].to_pylist(), shard["text"].to_pylist(), window_words
        )
        scan_result = map_texts(
            "row.text",
            _make_scanner(docs.sparkSession, ngram_index),
            _SCAN_RESULT_SCHEMA,
        )
        if shard_id == 0:
            scanned_df = scanned_df.withColumn("found", scan_result)
        else:
            # Materialize between passes so each task holds only one shard in memory at a time.
            combined_df = materialize(scanned_df, "scanned").withColumn(
                "more", scan_result
            )
            scanned_df = combined_df.select(
                "row", _merge_scan_results(F.col("found"), F.col("more")).alias("found")
            )
    return scanned_df


def _make_scanner(spark: SparkSession, windows: NgramIndex) -> Callable[[bytes], tuple]:
    get_index = broadcast_factory(spark, lambda: windows)
    return lambda text: get_index().scan(text)


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield one or more benchmark shards. Only a single-item shard may exceed ``max_bytes``."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), encode_utf8("text").alias("text")
    ).distinct()
    total_bytes = F.sum(F.octet_length("text")).alias("size")
    n_shards = max(1, ceil((items_df.agg(total_bytes).first().size or 0) / max_bytes))

    def assign_shard(n_shards: int) -> Column:
        return F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))

    def all_shards_fit(n_shards: int) -> bool:
        shard_sizes_df = items_df.groupBy(assign_shard(n_shards)).agg(
            total_bytes, F.count("*").alias("n_items")
        )
        return shard_sizes_df.filter(
            (F.col("size") > max_bytes) & (F.col("n_items") > 1)
        ).isEmpty()

    while n_shards > 1 and not all_shards_fit(n_shards):
        n_shards += ceil(n_shards / 4)
    for shard_id in range(n_shards):
        yield items_df.filter(assign_shard(n_shards) == shard_id).toArrow()


def _merge_scan_results(left: Column, right: Column) -> Column:
    def merge_span_field(name: str) -> Column:
        return merge_spans(F.concat(left[name], right[name])).alias(name)

    return F.struct(
        left["n_words"].alias("n_words"),
        merge_span_field("word_spans"),
        merge_span_field("spans"),
        F.sort_array(F.array_union(left["item_ids"], right["item_ids"])).alias(
            "item_ids"
        ),
    )
