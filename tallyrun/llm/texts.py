"""Column expressions for text columns and byte spans within them."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyrun.session import MIB

# Half-open ranges of UTF-8 byte offsets.
SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("binary"), F.lit(b""))


def document_key() -> Column:
    """Build a key that distinguishes documents despite null or duplicate ids.

    The key sorts by id, nulls last.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def chunks(values: pa.Array, chunk_size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of a text or list array, about ``chunk_size`` bytes or items each.

    Individual values are never split.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).to_numpy()
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    chunk_starts = np.unique(offsets // chunk_size, return_index=True)[1].tolist()
    for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(values)]):
        yield values[start:stop]


def map_chunks(
    text: Column | str,
    func: Callable[[list[bytes]], Sequence[Any]],
    return_type: str,
    chunk_bytes: int = MIB,
) -> Column:
    """Apply a function that takes a list of UTF-8 texts and returns one value per text.

    Only the text column is sent to Python, and only once: marking the UDF as nondeterministic
    prevents the optimizer from duplicating it into filters on its result.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunks(texts, chunk_bytes):
                yield pa.array(func(chunk.to_pylist()), arrow_type)

    return F.arrow_udf(process_batches, data_type).asNondeterministic()(
        encode_utf8(text)
    )


def map_texts(
    text: Column | str, func: Callable[[bytes], Any], return_type: str
) -> Column:
    """Apply a function to the UTF-8 bytes of each text."""
    return map_chunks(text, lambda texts: list(map(func, texts)), return_type)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Inside a higher-order array function, Spark would otherwise copy a binary column per element.
    """
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans and return them in ascending order.

    Starts and ends are sorted independently; a gap occurs where a start exceeds the previous end.
    """

    def merge(endpoints: Column) -> Column:
        starts, ends = endpoints[0], endpoints[1]
        new_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        new_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.arrays_zip(new_starts, new_ends).cast(SPANS_SCHEMA)

    return bind_once(
        F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"])), merge
    )


def remove_byte_spans(data: Column, spans: Column) -> Column:
    """Remove the bytes covered by ``spans`` from ``data``. Spans must be in ascending order."""

    def extract_gaps(data: Column) -> Column:
        return F.zip_with(
            F.concat(F.array(F.lit(0)), spans["end"]),
            F.concat(spans["start"], F.array(F.octet_length(data))),
            lambda start, end: F.substring(
                data, start + 1, F.greatest(end - start, F.lit(0))
            ),
        )

    # array_join only accepts strings. The casts neither validate nor modify the bytes.
    return F.array_join(bind_once(data, extract_gaps).cast("array<string>"), "").cast(
        "binary"
    )


def remove_text_spans(row: Column, spans: Column) -> Column:
    """Remove every character that overlaps ``spans`` from a document struct's text.

    Spans must be in ascending order.
    """

    def align_to_char(data: Column, offset: Column, step: int) -> Column:
        candidates = [offset + step * distance for distance in range(4)]
        is_start = [
            ~F.substring(data, pos + 1, 1).between(b"\x80", b"\xbf")
            for pos in candidates
        ]
        return F.coalesce(*map(F.when, is_start, candidates), offset)

    def remove(data: Column) -> Column:
        def expand_span(span: Column) -> Column:
            return F.struct(
                align_to_char(data, span["start"], -1),
                align_to_char(data, span["end"], 1),
            )

        aligned_spans = F.transform(spans, expand_span).cast(SPANS_SCHEMA)
        return bind_once(
            aligned_spans, lambda aligned: remove_byte_spans(data, aligned)
        ).cast("string")

    text = F.when(
        F.size(spans) > 0, bind_once(encode_utf8(row["text"]), remove)
    ).otherwise(row["text"])
    return row.withField("text", text)
