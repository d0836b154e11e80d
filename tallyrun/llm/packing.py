"""Pack tokenized documents into training sequences, splitting only those that are too long.

``tokenize_and_split`` tokenizes, ``pack_pieces`` assigns each piece a sequence and offset, and
``build_sequences`` concatenates the tokens. Packing uses bounded-space online best fit: a task
keeps a limited number of bins open, assigns each piece to the bin with the tightest fit, and closes
the fullest bin to make room for a new one. Assignments are final, so tokens need not be buffered
until their bin closes.
"""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyrun.llm.texts import map_texts
from tallyrun.llm.tokenizer import broadcast_tokenizer

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
MAX_OPEN_BINS = 1024
LOOKAHEAD = 1024
# Each stream leaves about one sequence unfilled, which is negligible at this many documents.
DOCUMENTS_PER_STREAM = 20_000

_ID_BYTES = 4
_SEQUENCES_PER_STREAM = 2**32


def pack_documents(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize and split the documents, then assign each piece to a sequence."""
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_path, max_tokens),
        estimate_stream_count(docs),
        max_tokens,
    )


def estimate_stream_count(docs: DataFrame) -> int:
    """Return the number of independent packing streams to use for these documents."""
    return max(1, ceil(docs.count() / DOCUMENTS_PER_STREAM))


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it only if it exceeds ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32 values). All pieces except the first are full. A null or
    empty text produces one piece containing only ``eos_id``.
    """
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    eos_bytes = eos_id.to_bytes(_ID_BYTES, "little")

    def split_document(text: bytes) -> list[tuple[int, int, bytes]]:
        ids = (
            get_tokenizer().ids(text.decode(errors="replace")).astype("<u4").tobytes()
            + eos_bytes
        )
        stops = range(len(ids) // _ID_BYTES, 0, -max_tokens)[::-1]
        return [
            (start, stop - start, ids[start * _ID_BYTES : stop * _ID_BYTES])
            for start, stop in zip([0, *stops], stops)
        ]

    pieces = map_texts(
        "text", split_document, "array<struct<start: long, length: long, ids: binary>>"
    )
    return (
        docs.select("doc_id", pieces.alias("pieces"))
        .select("doc_id", F.posexplode("pieces").alias("piece", "tokens"))
        .select("doc_id", "piece", "tokens.*")
    )


def pack_pieces(
    pieces: DataFrame,
    n_streams: int,
    max_tokens: int = SEQUENCE_TOKENS,
    max_open_bins: int = MAX_OPEN_BINS,
    lookahead: int = LOOKAHEAD,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    The two output columns are overwritten if they exist, and all others are preserved. Pieces are
    partitioned into ``n_streams`` streams and sorted by hash, so the result is independent of input
    partitioning and retries. Each stream is packed in windows of ``lookahead`` pieces, stably
    sorted by descending length; a lookahead of 1 packs them in stream order. Raises an error if a
    length is null or outside the range 1 to ``max_tokens``.
    """
    piece_hash = F.xxhash64("doc_id", "piece", "length")
    validated_length = F.when(
        F.col("length").between(1, max_tokens), F.col("length")
    ).otherwise(F.raise_error(F.lit(f"A piece must have 1 to {max_tokens} tokens.")))
    keyed_pieces = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        F.pmod(piece_hash, F.lit(n_streams)).alias("stream"),
        piece_hash.alias("draw"),
        validated_length.alias("length"),
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream, bins = None, None
        for stream, window in _lookahead_windows(batches, lookahead):
            if stream != current_stream:
                current_stream = stream
                bins = OpenBins(max_tokens, max_open_bins)
            lengths = window["length"].to_numpy()
            order = np.argsort(-lengths, kind="stable")
            assignments = np.empty((len(lengths), 2), np.int64)
            assignments[order] = list(map(bins.place, lengths[order].tolist()))
            sequence_ids = stream * _SEQUENCES_PER_STREAM + assignments[:, 0]
            columns = {
                "row": window["row"],
                "sequence_id": sequence_ids,
                "offset": assignments[:, 1],
            }
            yield from pa.table(columns).to_batches()

    schema = StructType(
        [
            keyed_pieces.schema["row"],
            *StructType.fromDDL("sequence_id long, offset long"),
        ]
    )
    return (
        keyed_pieces.repartitionById(n_streams, F.col("stream").cast("int"))
        .sortWithinPartitions("stream", "draw", "length", "row.doc_id", "row.piece")
        .mapInArrow(pack_partition, schema)
        .select("row.*", "sequence_id", "offset")
    )


def build_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, ``length``, ``doc_ids`` and their start
    ``offsets``, which a trainer uses to mask attention between documents.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            "length",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class OpenBins:
    """A best-fit bin packer that keeps at most ``limit`` partially filled bins open.

    A bitset tracks free space: bit *n* is set if an open bin has exactly *n* free slots.
    """

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._free_spaces = 0
        self._bins_by_space: dict[int, list[int]] = {}
        self.n_open = self.n_begun = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a bin and return the bin id and the offset within it."""
        if fit_mask := self._free_spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self.n_begun
            self.n_begun += 1
        if free_space > length:
            self._keep_open(bin_id, free_space - length)
        if self.n_open > self._limit:
            self._take(_lowest_set_bit(self._free_spaces))
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self.n_open -= 1
        return bins.pop()

    def _keep_open(self, bin_id: int, free_space: int) -> None:
        self._bins_by_space.setdefault(free_space, []).append(bin_id)
        self._free_spaces |= 1 << free_space
        self.n_open += 1


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _lookahead_windows(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[tuple[int, pa.Table]]:
    """Rebatch rows sorted by stream into single-stream windows of at most ``size`` rows."""
    current_stream, remainder = None, None
    for batch in batches:
        streams = np.unique(
            batch["stream"].to_numpy(), return_index=True, return_counts=True
        )
        for stream, offset, count in zip(*streams):
            rows = pa.Table.from_batches([batch.slice(offset, count)])
            if stream == current_stream:
                rows = pa.concat_tables([remainder, rows])
            elif remainder:
                yield current_stream, remainder
            aligned_end = len(rows) - len(rows) % size
            yield from (
                (stream, rows.slice(start, size))
                for start in range(0, aligned_end, size)
            )
            current_stream = stream
            remainder = rows.slice(aligned_end)
    if remainder:
        yield current_stream, remainder
