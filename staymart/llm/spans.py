"""Hashing and masking utilities for word spans. A span is a half-open range `[start, stop)` of word offsets."""

from collections.abc import Sequence

import numpy as np
import xxhash

# Unrelated odd bases for two independent polynomial hashes.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class SpanHasher:
    """Computes the 64-bit polynomial hash of any span of a word sequence in constant time using prefix sums."""

    def __init__(self, word_hashes: np.ndarray, base: int = HASH_BASES[0]):
        self.sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(
            word_hashes * np.full(len(word_hashes), base, np.uint64).cumprod(),
            out=self.sums[1:],
        )
        self.inverse_powers = np.full(
            len(word_hashes), pow(base, -1, 2**64), np.uint64
        ).cumprod()

    def spans(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return (self.sums[stops] - self.sums[starts]) * self.inverse_powers[starts]

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of `length` words, in order."""
        num_windows = max(0, len(self.sums) - length)
        return (self.sums[length:] - self.sums[:num_windows]) * self.inverse_powers[
            :num_windows
        ]


def spans_to_mask(starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size `length` that is true at positions covered by any span."""
    start_counts, stop_counts = (
        np.bincount(np.asarray(bounds, np.int64), minlength=length + 1)
        for bounds in (starts, stops)
    )
    return np.cumsum(start_counts - stop_counts)[:length] > 0


def mask_to_spans(mask: np.ndarray) -> np.ndarray:
    """Return the maximal runs of true values in `mask` as rows of (start, stop)."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
