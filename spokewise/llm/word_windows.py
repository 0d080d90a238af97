"""Hashes of words and of windows of consecutive words, in numpy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

# An odd multiplier; sums of word hashes times its powers wrap at 64 bits.
STEP = 0x9E3779B97F4A7C15


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def doubled(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of windows of ``2 * length`` words from those of ``length`` words."""
    if len(hashes) <= length:
        return hashes[:0]
    return hashes[:-length] * np.uint64(pow(STEP, length, 2**64)) + hashes[length:]


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each window of ``length`` words, by its start; none if there are fewer words."""
    if len(words) < length:
        return words[:0]
    total = np.zeros(len(words) - length + 1, np.uint64)
    for k in range(length):
        total = total * np.uint64(STEP) + words[k : k + len(total)]
    return total


def covered(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Whether each of ``n_words`` words lies in a window of ``length`` words at one of ``starts``."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.asarray(starts) + length, -1)
    return edges.cumsum()[:n_words] > 0
