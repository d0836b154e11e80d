"""Document quality filtering with weakly supervised labeling functions.

Hard filters reject documents that are too short or too repetitive. Beyond those, no single rule is
decisive: each labeling function votes or abstains, ``label_model`` estimates its accuracy from the
whole corpus, and a document is kept if it is more likely good than bad. A text with one outlier
metric, such as a high digit ratio, is therefore kept where an all-must-pass filter would drop it.

Words are split on ASCII whitespace, and lines on line feeds.
"""

from collections import Counter
from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase, digits, punctuation
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrun.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from tallyrun.llm.texts import map_texts
from tallyrun.sources.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_PROBABILITY = 0.5

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\v\f\r"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?\"'…”»。！？؟।")
_UPPER, _LOWER, _DIGITS, _PUNCTUATION = (
    characters.encode()
    for characters in (ascii_uppercase, ascii_lowercase, digits, punctuation)
)


class TextCounts(NamedTuple):
    """Text statistics used by the labeling functions. Case, digits and punctuation are ASCII only."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int
    n_dup_lines: int  # non-blank lines that duplicate an earlier line
    n_repeat_words: int  # words covered by a trigram that occurs more than once
    n_lines: int  # non-blank lines
    n_sentence_lines: int  # lines ending in terminal punctuation
    n_letter_words: int  # words that are not only digits and punctuation
    n_upper: int
    n_lower: int
    n_digits: int
    n_punctuation: int
    n_exclamations: int


def count_text(text: bytes) -> TextCounts:
    """Compute the statistics of one UTF-8 encoded text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    # Strip lowercase letters first so the byte counts below scan a much smaller buffer.
    non_lowercase = text.translate(None, _LOWER)

    def count_bytes(byte_set: bytes) -> int:
        return len(non_lowercase) - len(non_lowercase.translate(None, byte_set))

    return TextCounts(
        n_words=len(words),
        word_chars=len(text) - count_bytes(_WHITE_SPACE + _CONTINUATION_BYTES),
        n_symbols=count_bytes(_SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeat_words(words),
        n_lines=len(lines),
        n_sentence_lines=sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines),
        n_letter_words=len(text.translate(None, _DIGITS + _PUNCTUATION).split()),
        n_upper=count_bytes(_UPPER),
        n_lower=len(text) - len(non_lowercase),
        n_digits=count_bytes(_DIGITS),
        n_punctuation=count_bytes(_PUNCTUATION),
        n_exclamations=count_bytes(b"!"),
    )


def standard_votes() -> dict[str, Column]:
    """Return the default labeling functions as expressions over the ``TextCounts`` columns.

    Each votes good in the typical range for prose, bad far outside it, and abstains otherwise.
    """

    def vote(
        numerator: str, denominator: Column | str, good: tuple, tolerated: tuple
    ) -> Column:
        ratio = F.try_divide(numerator, denominator)
        label = F.when(ratio.between(*good), GOOD).when(~ratio.between(*tolerated), BAD)
        return label.otherwise(ABSTAIN)

    n_letters = F.col("n_upper") + F.col("n_lower")
    return {
        "word_length": vote("word_chars", "n_words", good=(3.5, 7), tolerated=(3, 10)),
        "symbols": vote("n_symbols", "n_words", good=(0, 0.02), tolerated=(0, 0.1)),
        "punctuation": vote(
            "n_punctuation", "n_words", good=(0, 0.35), tolerated=(0, 0.6)
        ),
        "letter_words": vote(
            "n_letter_words", "n_words", good=(0.9, 1), tolerated=(0.8, 1)
        ),
        "digits": vote("n_digits", "word_chars", good=(0, 0.05), tolerated=(0, 0.2)),
        "capitals": vote("n_upper", n_letters, good=(0, 0.15), tolerated=(0, 0.4)),
        "exclamations": vote(
            "n_exclamations", "n_words", good=(0, 0.03), tolerated=(0, 0.15)
        ),
        "sentence_lines": vote(
            "n_sentence_lines", "n_lines", good=(0.6, 1), tolerated=(0.12, 1)
        ),
        "duplicate_lines": vote(
            "n_dup_lines", "n_lines", good=(0, 0.1), tolerated=(0, 0.35)
        ),
        "repeated_words": vote(
            "n_repeat_words", "n_words", good=(0, 0.15), tolerated=(0, 0.35)
        ),
    }


def score_quality(
    docs: DataFrame,
    votes: Mapping[str, Column] | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return each document's ``TextCounts``, hard-filter flag ``base_failed``, posterior
    probability ``quality`` and ``kept`` flag.

    A null or empty text has no words and fails. The ``min_probability`` threshold is inclusive.
    """
    votes = votes or standard_votes()
    counts_df = materialize(_with_text_counts(docs, F.col("doc_id")), "text-counts")
    quality = fit_label_model(counts_df, votes).probability_good(votes)
    return _with_quality_flags(counts_df, quality, min_probability)


def drop_low_quality(
    docs: DataFrame,
    votes: Mapping[str, Column] | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return the documents that ``score_quality`` flags as ``kept``.

    To avoid copying or shuffling the corpus, text statistics are computed twice: once to fit the
    model and once to apply it. Pass a materialized table.
    """
    votes = votes or standard_votes()
    quality = fit_quality_model(docs, votes).probability_good(votes)
    counts_df = _with_text_counts(docs, F.struct("*").alias("row"))
    return (
        _with_quality_flags(counts_df, quality, min_probability)
        .filter("kept")
        .select("row.*")
    )


def fit_quality_model(
    docs: DataFrame, votes: Mapping[str, Column] | None = None
) -> LabelModel:
    """Fit the label model used to score these documents, e.g. to inspect its ``accuracies``."""
    return fit_label_model(
        _with_text_counts(docs, F.col("doc_id")), votes or standard_votes()
    )


def _count_repeat_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [
        start for start, count in enumerate(map(counts.get, trigrams)) if count > 1
    ]
    return len({start + offset for start in starts for offset in range(3)})


def _with_text_counts(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    """Select ``passthrough_col`` and one column per ``TextCounts`` field."""
    fields = ", ".join(f"{name}: long" for name in TextCounts._fields)
    counts = map_texts("text", count_text, f"struct<{fields}>")
    counts_df = docs.select(passthrough_col, counts.alias("counts"))
    return counts_df.select(counts_df.columns[0], "counts.*")


def _with_quality_flags(
    counts_df: DataFrame, quality: Column, min_probability: float
) -> DataFrame:
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return (
        counts_df.withColumn("base_failed", (n_words < MIN_WORDS) | too_repetitive)
        .withColumn("quality", quality)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
        )
    )
