"""Run-length Burrows-Wheeler transform (BWT) index and matching statistics for a shard of texts.

The BWT lists the byte preceding each suffix, in sorted suffix order. For repetitive texts it
consists of few runs of equal bytes. The index stores one entry per run, with suffix array samples
for the run's first and last row (Gagie, Navarro and Prezza, 2018); the full suffix array is only
needed during construction. Matching statistics are streamed from right to left, and the text is
compared only at the sampled run boundaries (Boucher et al., 2021).
"""

from collections.abc import Sequence

import numpy as np

_TERMINATOR = 0
_SYMBOL_BITS = 9
_WORD_BYTES = 8


class RunIndex:
    """Run-length BWT index over concatenated texts, each followed by a terminator."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self._data = b"\0".join(texts) + bytes(1 + _WORD_BYTES)
        self._lengths = np.array([len(text) for text in texts])
        self._ends = np.cumsum(self._lengths + 1) - 1
        self.starts = self._ends - self._lengths

        symbols = (
            np.frombuffer(self._data, np.uint8)[:-_WORD_BYTES].astype(np.int16) + 1
        )
        symbols[self._ends] = _TERMINATOR
        suffix_array, ranks = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]

        self._end_rows = ranks[self._ends]
        self._first_rows = np.flatnonzero(np.diff(bwt, prepend=-1)).astype(np.int32)
        self._last_rows = np.append(self._first_rows[1:], np.int32(len(symbols))) - 1
        self._heads = bwt[self._first_rows]
        self._first_samples = suffix_array[self._first_rows]
        self._last_samples = suffix_array[self._last_rows]

    @property
    def n_runs(self) -> int:
        """Number of BWT runs (the index size), which grows with unique content, not text length."""
        return len(self._heads)

    def matching_statistics(self) -> np.ndarray:
        """Return, for each position, the length of the longest substring starting there that also
        occurs at another position. Matches never cross a terminator.

        This is the larger of the longest common prefixes (LCPs) with the rows above and below.
        Within a run, both grow by one byte per LF-mapping step. At a run boundary, the adjacent row
        is replaced by the nearest row with the same byte, a sampled boundary of another run.
        """
        runs_by_head = np.argsort(self._heads, kind="stable")
        run_lengths = (self._last_rows - self._first_rows + 1)[runs_by_head]
        lf_offsets = np.empty(self.n_runs, np.int32)
        lf_offsets[runs_by_head] = np.cumsum(run_lengths) - run_lengths
        lf_offsets -= self._first_rows
        reset_above, reset_below = self._matches_between_runs(runs_by_head)

        # Process all texts in lockstep, longest first, so finished texts can be sliced off the end.
        order = np.argsort(-self._lengths)
        rows = self._end_rows[order]
        positions = self._ends[order]
        lcp_above = lcp_below = np.zeros(len(order), np.int32)
        active_counts = len(order) - np.cumsum(np.bincount(self._lengths))[:-1]
        match_lengths = np.zeros(self._ends[-1] + 1, np.int32)
        for n in active_counts:
            rows, positions = rows[:n], positions[:n] - 1
            runs = self._last_rows.searchsorted(rows)
            lcp_above = np.where(
                rows == self._first_rows[runs], reset_above[runs], lcp_above[:n] + 1
            )
            lcp_below = np.where(
                rows == self._last_rows[runs], reset_below[runs], lcp_below[:n] + 1
            )
            match_lengths[positions] = np.maximum(lcp_above, lcp_below)
            rows = rows + lf_offsets[runs]
        return match_lengths

    def long_matches(self, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and end of spans covering matches of at least ``min_bytes``."""
        is_long = self.matching_statistics() >= min_bytes
        boundaries = np.flatnonzero(np.diff(is_long, prepend=False))
        first_starts = boundaries[::2]
        last_starts = boundaries[1::2] - 1
        text_indices = self._ends.searchsorted(first_starts)
        return (
            text_indices,
            first_starts - self.starts[text_indices],
            last_starts + min_bytes - self.starts[text_indices],
        )

    def _matches_between_runs(
        self, runs_by_head: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each run's LCP with the previous and next run of its byte, counting that byte."""
        heads = self._heads[runs_by_head]
        same_head = (heads[:-1] == heads[1:]) & (heads[1:] != _TERMINATOR)
        prev_runs = runs_by_head[:-1][same_head]
        next_runs = runs_by_head[1:][same_head]
        lcp_above, lcp_below = np.zeros((2, self.n_runs), np.int32)
        lcp = self._common_prefixes(
            self._last_samples[prev_runs], self._first_samples[next_runs]
        )
        lcp_above[next_runs] = lcp_below[prev_runs] = lcp + 1
        return lcp_above, lcp_below

    def _common_prefixes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP in bytes of each pair of positions, comparing a machine word at a time."""
        words = np.ndarray(
            len(self._data) - _WORD_BYTES, "<u8", self._data, strides=(1,)
        )
        text_ends = np.repeat(self._ends.astype(np.int32), self._lengths + 1)
        limits = np.minimum(text_ends[a] - a, text_ends[b] - b)
        lcp = np.zeros(len(a), np.int32)
        active_pairs, offset = np.flatnonzero(limits), 0
        while len(active_pairs):
            diff_bits = (
                words[a[active_pairs] + offset] ^ words[b[active_pairs] + offset]
            )
            trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
            lcp[active_pairs] += trailing_zeros // 8
            offset += _WORD_BYTES
            active_pairs = active_pairs[
                (diff_bits == 0) & (limits[active_pairs] > offset)
            ]
        return np.minimum(lcp, limits)


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse (the rank of each position) by prefix doubling.

    Suffixes are sorted by their first few symbols. Ties are then re-sorted by the rank of the
    suffix after that prefix, which doubles the sorted prefix length in each round.
    """
    n, prefix_len = len(symbols), 63 // _SYMBOL_BITS
    keys = np.zeros(n, np.int64)
    for shift in range(prefix_len):
        keys <<= _SYMBOL_BITS
        keys[: max(n - shift, 0)] |= symbols[shift:] + 1
    suffix_array = np.arange(n, dtype=np.int32)
    ranks = np.full(n + 1, -1, np.int32)
    tied_rows = suffix_array.copy()
    tied_suffixes = suffix_array.copy()
    while len(tied_suffixes):
        order = np.argsort(keys)
        keys = keys[order]
        tied_suffixes = tied_suffixes[order]
        suffix_array[tied_rows] = tied_suffixes
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_ranks = np.maximum.accumulate(np.where(is_group_start[:-1], tied_rows, 0))
        ranks[tied_suffixes] = group_ranks
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        tied_rows = tied_rows[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        keys = group_ranks[still_tied].astype(np.int64) << 32
        keys += ranks[np.minimum(tied_suffixes + prefix_len, n)]
        prefix_len *= 2
    return suffix_array, ranks[:n]
