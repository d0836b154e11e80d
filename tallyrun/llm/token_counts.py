"""Count tokens per document section or field, matching the tokens the model will see.

Tokenizing sections separately gives incorrect counts because tokens merge across boundaries.
Instead, each document is encoded once and its token character spans are interval-joined to its
section spans. A token that overlaps several sections is assigned to one by an allocation rule:

* ``first``: the section containing its first character,
* ``last``: the section containing its last character,
* ``most``: the section with the largest overlap, with ties going to the earliest.

Section counts therefore sum exactly to the document's token count. No shuffle is required.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrun.llm.tokenizer import broadcast_tokenizer

ALLOCATION_RULES = ("first", "last", "most")

_MEASURES = ("start", "end", "n_tokens", "n_crossing", "doc_tokens")


def split_lines(text: Column) -> Column:
    """Split text into lines, keeping line feeds. Null or empty text yields one empty line."""
    return F.split(F.coalesce(text, F.lit("")), r"(?<=\n)(?!\z)")


def count_section_tokens(
    docs: DataFrame, sections: Column, tokenizer_path: str, rule: str = "most"
) -> DataFrame:
    """Count tokens per section, where ``sections`` holds each document as an array of strings.

    Returns ``doc_id``, ``section`` (zero-based), ``start`` and ``end`` in code points,
    ``n_tokens``, ``n_crossing`` (assigned tokens that overlap another section) and ``doc_tokens``.
    A null section is treated as empty, and a null or empty array as one empty section.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"The rule must be one of {', '.join(ALLOCATION_RULES)}.")
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_document(parts: list[bytes | None] | None) -> np.ndarray:
        texts = [(part or b"").decode(errors="replace") for part in parts or [None]]
        bounds = np.cumsum([0, *map(len, texts)])
        starts, ends = get_tokenizer().spans("".join(texts))
        counts = allocate_tokens(starts, ends, bounds, rule)
        return np.stack(
            [bounds[:-1], bounds[1:], *counts, np.full(len(texts), len(starts))]
        )

    @F.arrow_udf(f"array<struct<{', '.join(f'{name}: long' for name in _MEASURES)}>>")
    def count_batch(documents: pa.Array) -> pa.Array:
        tables = [count_document(parts.as_py()) for parts in documents]
        rows = pa.StructArray.from_arrays(
            list(np.concatenate(tables, axis=1)), _MEASURES
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *(t.shape[1] for t in tables)]), rows
        )

    section_stats = count_batch.asNondeterministic()(sections.cast("array<binary>"))
    return (
        docs.select("doc_id", section_stats.alias("sections"))
        .select("doc_id", F.posexplode("sections").alias("section", "measures"))
        .select("doc_id", "section", "measures.*")
    )


def count_field_tokens(
    df: DataFrame,
    fields: Sequence[str],
    tokenizer_path: str,
    separator: str = "\n",
    rule: str = "most",
) -> DataFrame:
    """Count tokens per field for text columns concatenated with ``separator`` for training.

    Returns the ``count_section_tokens`` columns plus the ``field`` name. Each separator counts
    towards the preceding field, and null fields are treated as empty.
    """
    texts = [F.coalesce(field, F.lit("")) for field in fields]
    sections = F.array(
        *(F.concat(text, F.lit(separator)) for text in texts[:-1]), texts[-1]
    )
    counts = count_section_tokens(df, sections, tokenizer_path, rule)
    return counts.withColumn("field", F.get(F.lit(list(fields)), "section"))


def allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return total and boundary-crossing token counts for each section defined by ``bounds``."""
    inner_bounds = bounds[1:-1]
    first = inner_bounds.searchsorted(starts, "right")
    last = np.maximum(first, inner_bounds.searchsorted(ends, "left"))
    crossing = np.flatnonzero(first < last)
    assigned = last if rule == "last" else first
    if rule == "most":
        for token in crossing:
            clipped_bounds = bounds[first[token] : last[token] + 2].clip(
                starts[token], ends[token]
            )
            assigned[token] += np.diff(clipped_bounds).argmax()
    n_sections = len(bounds) - 1
    return np.bincount(assigned, None, n_sections), np.bincount(
        assigned[crossing], None, n_sections
    )
