"""64-bit word hashes and rolling hashes that are deterministic across machines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

_MULTIPLIER = 0x9E3779B97F4A7C15
MAX_POSITIONS = 2**22


def word_hashes(text: bytes) -> np.ndarray:
    """Hash each word, splitting on ASCII whitespace (space and bytes 9 to 13)."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def compute_rolling_hashes(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` symbols."""
    hashes = symbols.astype(np.uint64, copy=False)
    for step in _doubling_steps(window_size):
        hashes = (
            hashes[:-step] * np.uint64(pow(_MULTIPLIER, step, 2**64)) + hashes[step:]
        )
    return hashes


def find_minimizer_positions(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of each sliding window's leftmost minimum, comparing high bits only."""
    position_mask = np.uint64(MAX_POSITIONS - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(window_size):
        minima = np.minimum(minima[:-step], minima[step:])
    return (minima & position_mask).view(np.int64)


def _doubling_steps(window_size: int) -> Iterator[int]:
    """Yield increments that grow a window from 1 to `window_size`, at most doubling each time."""
    current_size = 1
    while step := min(current_size, max(window_size - current_size, 0)):
        yield step
        current_size += step
