"""Sliding-window hashes and minima over an array, computed in O(log width) passes."""

from collections.abc import Iterator

import numpy as np

# 2**64 divided by the golden ratio. It is odd, so multiplication is invertible modulo 2**64.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash per sliding window; empty if there are fewer than ``width`` values."""
    hashes = values.astype(np.uint64)
    for step in _doubling_steps(width):
        hashes = (
            hashes[:-step] * np.uint64(pow(HASH_MULTIPLIER, step, 2**64))
            + hashes[step:]
        )
    return hashes * np.uint64(HASH_MULTIPLIER)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum per sliding window; empty if there are fewer than ``width`` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield shifts that grow a window from 1 to ``width`` by combining it with a shifted copy."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        yield step
        current_width += step
