"""Identify the language of documents using one subword unigram model per language.

All languages share a fixed, published vocabulary and differ in their piece probabilities. A text's
likelihood is summed over all its segmentations (see ``lattice``), so no language is penalised by a
tokenizer trained on another. The probabilities are fitted by expectation-maximisation, with one
Spark job over the word counts per iteration.

Text is split on ASCII whitespace and lowercased. Runs of more than 255 bytes without whitespace
are split into several words and scored in full.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrun.llm.lattice import MIN_LOG_PROBABILITY, Lattice, Vocabulary
from tallyrun.llm.sharing import broadcast_factory
from tallyrun.llm.texts import chunks, map_chunks, encode_utf8
from tallyrun.operators.layout import ensure_parallelism
from tallyrun.session import MIB
from tallyrun.sources.workspace import materialize

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 2000
EM_ITERATIONS = 3
# Limits the size of the broadcast model, which takes 4 bytes per language per piece.
MAX_LANGUAGES = 256

_SMOOTHING = 0.01
_MAX_WORD_BYTES = 255
_WORD_CHUNK_PATTERN = re.compile(rb"\S{1,%d}" % _MAX_WORD_BYTES)
_WORDS_PER_LATTICE = 16_384
# Each distinct word is scored once per chunk, so larger chunks save work but use more memory.
_CHUNK_BYTES = 4 * MIB


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models defined by ``log_priors[language]`` and ``log_probabilities[language, piece]``."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: list[bytes]) -> np.ndarray:
        """Return the log-likelihood of each text (rows) in each language (columns)."""
        word_to_id: dict[bytes, int] = defaultdict(count().__next__)
        encoded_texts = [
            np.fromiter(map(word_to_id.__getitem__, _words(text)), np.int32)
            for text in texts
        ]
        words = list(word_to_id)
        word_scores = np.empty((len(words), len(self.languages)), np.float32)
        for start in range(0, len(words), _WORDS_PER_LATTICE):
            block = slice(start, start + _WORDS_PER_LATTICE)
            language_scores = map(
                self.lattice(words[block]).log_likelihoods, self.log_probabilities
            )
            word_scores[block] = np.transpose(list(language_scores))
        return np.array(
            [np.ones(len(ids)) @ word_scores.take(ids, axis=0) for ids in encoded_texts]
        )

    def predict(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """Return the most probable language of each text and its posterior probability."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        scores = self.log_likelihoods(texts) + self.log_priors
        posteriors = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        return [
            (self.languages[best], p)
            for best, p in zip(scores.argmax(axis=1), posteriors)
        ]

    def lattice(self, words: list[bytes]) -> Lattice:
        """Build a lattice of the words, lowercased and space-prefixed to match the vocabulary."""
        normalized = (
            (b" " + b"\n ".join(words)).decode(errors="replace").lower().encode()
        )
        return Lattice(self.vocabulary, normalized.split(b"\n"))


def fit_language_model(
    labelled_docs: DataFrame,
    vocabulary: Vocabulary,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    iterations: int = EM_ITERATIONS,
) -> LanguageModel:
    """Fit a model on the full ``text`` of at most ``documents_per_language`` rows per ``lang``.

    Rows with a null label or text are ignored. Sampling uses a hash of the id and text, so the fit
    is deterministic, and the sample is deduplicated. Priors are computed before sampling.
    """
    labelled_docs = labelled_docs.select("doc_id", "lang", "text").dropna(
        subset=["lang", "text"]
    )
    doc_counts = dict(
        sorted(labelled_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"Expected at most {MAX_LANGUAGES} languages, but there are more."
        )
    log_priors = np.log(
        [n_docs / sum(doc_counts.values()) for n_docs in doc_counts.values()]
    )

    def build_model(counts: np.ndarray) -> LanguageModel:
        smoothed = counts + _SMOOTHING
        log_probs = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).clip(
            MIN_LOG_PROBABILITY
        )
        return LanguageModel(
            vocabulary, list(doc_counts), log_priors, log_probs.astype(np.float32)
        )

    model = build_model(np.zeros((len(doc_counts), len(vocabulary.pieces))))
    if doc_counts:
        word_counts = _count_words(
            _sample_per_language(labelled_docs, doc_counts, documents_per_language)
        )
        for _ in range(iterations):
            model = build_model(_compute_expected_counts(word_counts, model))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's predicted language (``lang_pred``) and its posterior (``score``).

    Predictions use only the text. Ties go to the language that sorts first. Returns ``und`` with a
    score of 0 if the text is null or has no letters, or if the model has no languages.
    """
    get_model = broadcast_factory(docs.sparkSession, lambda: model)
    schema = "struct<lang_pred: string, score: double>"
    chunk_bytes = _CHUNK_BYTES // max(1, len(model.languages) // 64)
    prediction = map_chunks(
        "text", lambda texts: get_model().predict(texts), schema, chunk_bytes
    )
    undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0)).cast(schema)
    result = F.when(F.col("text").rlike(r"\p{L}"), prediction).otherwise(undetermined)
    return docs.select("doc_id", result.alias("chosen")).select("doc_id", "chosen.*")


def _words(text: bytes) -> list[bytes]:
    words = text.split()
    max_length = max(map(len, words), default=0)
    return words if max_length <= _MAX_WORD_BYTES else _WORD_CHUNK_PATTERN.findall(text)


def _sample_per_language(
    labelled_docs: DataFrame, doc_counts: dict[str, int], limit: int
) -> DataFrame:
    """Return the ``language`` index and ``text`` of the rows with the lowest hashes per language."""
    language_index = (
        F.array_position(F.lit(list(doc_counts)), F.col("lang")).cast("int") - 1
    )
    sample_key = F.xxhash64("doc_id", "text") / 2.0**64 + 0.5
    hashed_docs = labelled_docs.select(
        language_index, encode_utf8("text"), sample_key
    ).toDF("language", "text", "draw")
    # Downsample to slightly above the limit before the shuffle, so no language becomes a hot key.
    fractions = [(limit + 4 * limit**0.5) / n_docs for n_docs in doc_counts.values()]
    candidates = hashed_docs.filter(
        F.col("draw") <= F.get(F.lit(fractions), "language")
    )
    candidates = materialize(candidates.distinct(), "language-sample")
    lowest_keys = F.slice(F.sort_array(F.collect_list("draw")), 1, limit)
    cutoffs = dict(
        candidates.groupBy("language").agg(F.array_max(lowest_keys)).collect()
    )
    cutoff_array = F.lit(
        [cutoffs.get(language, 0.0) for language in range(len(doc_counts))]
    )
    return candidates.filter(F.col("draw") <= F.get(cutoff_array, "language")).drop(
        "draw"
    )


def _count_words(sample: DataFrame) -> DataFrame:
    """Return the count ``n`` per ``language`` and ``word``, materialized for the EM iterations."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, rows in _split_by_language(batches):
            for chunk in chunks(rows["text"], _CHUNK_BYTES):
                counts = Counter(
                    word for text in chunk.to_pylist() for word in _words(text)
                )
                yield pa.record_batch(
                    {
                        "language": np.full(len(counts), language, np.int32),
                        "word": pa.array(counts.keys(), pa.binary()),
                        "n": pa.array(counts.values(), pa.int64()),
                    }
                )

    partial_counts = sample.mapInArrow(
        count_batches, "language int, word binary, n long"
    )
    word_counts = partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
    return ensure_parallelism(materialize(word_counts, "language-words"))


def _compute_expected_counts(
    word_counts: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Compute the expected count of each piece per language under ``model`` (the E-step)."""
    get_model = broadcast_factory(word_counts.sparkSession, lambda: model)

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(get_model().log_probabilities.shape)
        for language, rows in _split_by_language(batches):
            counts[language] += (
                get_model()
                .lattice(rows["word"].to_pylist())
                .expected_counts(
                    get_model().log_probabilities[language], rows["n"].to_numpy()
                )
            )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_indices, "n": counts.flat[flat_indices]})

    totals = (
        word_counts.mapInArrow(compute_partial_counts, "cell long, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(model.log_probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["sum(n)"].to_numpy()
    return counts


def _split_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            yield language, batch.filter(languages == language)
