"""Subword segmentation lattices for computing word likelihoods and expected piece counts.

Under a unigram model, a segmentation's probability is the product of its piece probabilities, and
a word's probability is the sum over its segmentations (Kudo, 2018). The forward algorithm computes
that sum byte by byte, vectorized here across many words.
"""

import base64
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd

# These two bounds keep the likelihood ratio of segmentations that differ in their last piece
# within e**700, so it does not overflow a double.
MAX_PIECE_BYTES = 24
MIN_LOG_PROBABILITY = -28.0


class Vocabulary:
    """A trie of byte strings. Every single byte is a piece, so any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        valid_pieces = {piece for piece in pieces if 0 < len(piece) <= MAX_PIECE_BYTES}
        self.pieces = sorted(valid_pieces | {bytes([byte]) for byte in range(256)})
        prefixes = sorted(
            {piece[:n] for piece in self.pieces for n in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._branches = pd.Index(
            [nodes[path[:-1]] * 256 + path[-1] for path in prefixes[1:]]
        )
        self.piece_at = np.full(len(nodes), -1)
        self.piece_at[[nodes[piece] for piece in self.pieces]] = range(len(self.pieces))

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a local file in tiktoken format: one base64-encoded piece and its rank per line."""
        return cls(map(base64.b64decode, Path(path).read_bytes().split()[::2]))

    def follow(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the next byte, or 0 (the root) if there is none."""
        return self._branches.get_indexer(nodes * 256 + next_bytes) + 1


class _LatticeLevel(NamedTuple):
    """The edges that end at a given byte offset. Each word's first edge is its single-byte piece."""

    targets: slice
    words: np.ndarray
    sources: np.ndarray
    pieces: np.ndarray


class Lattice:
    """A segmentation lattice for a batch of words. States are byte offsets and edges are pieces."""

    def __init__(self, vocabulary: Vocabulary, words: Sequence[bytes]) -> None:
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        # Sort by descending length so the words still active at each depth form a leading slice.
        order = np.argsort(-lengths)
        starts = (np.cumsum(lengths) - lengths)[order]
        n_words_by_depth = np.cumsum(np.bincount(lengths)[::-1])[::-1]
        state_offsets = np.cumsum([0, *n_words_by_depth])
        self._n_states = state_offsets[-1]
        self._final_states = state_offsets[lengths] + np.argsort(order)
        self._steps: list[_LatticeLevel] = []

        word_ids = sources = nodes = np.empty(0, np.int64)
        for depth, n in enumerate(n_words_by_depth[1:]):
            active_matches = np.flatnonzero((nodes > 0) & (word_ids < n))
            active_words = np.arange(n)
            word_ids = np.concatenate([active_words, word_ids[active_matches]])
            sources = np.concatenate(
                [state_offsets[depth] + active_words, sources[active_matches]]
            )
            nodes = np.concatenate([np.zeros_like(active_words), nodes[active_matches]])
            nodes = vocabulary.follow(nodes, data[starts[:n] + depth][word_ids])
            pieces = vocabulary.piece_at[nodes]
            complete = np.flatnonzero(pieces >= 0)
            targets = slice(state_offsets[depth + 1], state_offsets[depth + 2])
            self._steps.append(
                _LatticeLevel(
                    targets, word_ids[complete], sources[complete], pieces[complete]
                )
            )

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all its segmentations."""
        return self._forward(log_probabilities)[self._final_states]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over segmentations, as a weighted sum across words."""
        forward = self._forward(log_probabilities)
        state_counts = np.zeros(self._n_states)
        state_counts[self._final_states] = weights
        counts = np.zeros(len(log_probabilities))
        for targets, words, sources, pieces in reversed(self._steps):
            edge_probs = np.exp(
                forward[sources] + log_probabilities[pieces] - forward[targets][words]
            )
            edge_counts = edge_probs * state_counts[targets][words]
            state_counts[sources] += edge_counts
            np.add.at(counts, pieces, edge_counts)
        return counts

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros(self._n_states)
        for targets, words, sources, pieces in self._steps:
            terms = forward[sources] + log_probabilities[pieces]
            byte_terms = terms[: targets.stop - targets.start]
            forward[targets] = byte_terms + np.log(
                np.bincount(words, np.exp(terms - byte_terms[words]))
            )
        return forward
