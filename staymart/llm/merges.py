"""Vectorized byte-pair merging over batches of words, split at guaranteed token boundaries.

Two adjacent bytes can only end up in the same token if they are adjacent in some vocabulary token. Any other byte
pair is a guaranteed token boundary. Words are split at these boundaries and each fragment is merged independently.
Each merge step processes all fragments with array operations, and finished fragments are dropped from the batch.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from staymart.llm.tasks import lengths_to_offsets


def build_byte_symbols() -> list[str]:
    """Map each byte to its byte-level vocabulary symbol: itself if visible, otherwise the next unused character."""
    unused_chars = map(chr, range(256, 512))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(unused_chars)
        )
        for byte in range(256)
    ]


class MergeTable:
    """Ranked merge rules of a byte-level BPE model. `end_of_word_suffix`, if set, marks a word's last symbol."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str = "",
    ):
        symbols = build_byte_symbols()
        if any(
            symbol + suffix not in vocabulary
            for symbol in symbols
            for suffix in ("", end_of_word_suffix)
        ):
            raise ValueError("the vocabulary needs a token for every byte")
        code_points = list(map(ord, symbols))
        self.symbol_ids = np.zeros((2, max(code_points) + 1), np.int64)
        self.symbol_ids[:, code_points] = [
            [vocabulary[symbol + suffix] for symbol in symbols]
            for suffix in ("", end_of_word_suffix)
        ]
        # Every adjacent byte pair in a token was joined by some merge, so checking merge boundaries is sufficient.
        self.joinable = np.zeros((max(code_points) + 1,) * 2, bool)
        self.joinable[
            [ord(left[-1]) for left, _ in merges],
            [ord(right[0]) for _, right in merges],
        ] = True
        merge_ids = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        left, right, self.merged = np.array(merge_ids, np.int64).reshape(-1, 3).T
        self.pairs = pd.Index(left << 32 | right)
        self.no_merge = len(merges)
        rank_by_token = np.full(max(vocabulary.values()) + 1, -1)
        rank_by_token[self.merged] = np.arange(len(merges))
        if (
            np.maximum(rank_by_token[left], rank_by_token[right])
            >= np.arange(len(merges))
        ).any():
            raise ValueError(
                "every merge must come after the merges that make its parts"
            )

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words of byte symbols, returning the token ids and each word's start offset into them."""
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        offsets = lengths_to_offsets(list(map(len, words)))
        is_word_end = np.zeros(len(code_points), bool)
        is_word_end[offsets[1:] - 1] = True
        tokens = self._merge(
            self.symbol_ids[is_word_end.view(np.uint8), code_points],
            is_word_end | self.forced_cuts(code_points),
        )
        token_starts = np.flatnonzero(tokens >= 0)
        return tokens[token_starts], np.searchsorted(token_starts, offsets)

    def forced_cuts(self, code_points: np.ndarray) -> np.ndarray:
        """Return a mask of the byte symbols that cannot share a token with the next symbol."""
        is_boundary = np.ones(len(code_points), bool)
        is_boundary[:-1] = ~self.joinable[code_points[:-1], code_points[1:]]
        return is_boundary

    def _merge(self, ids: np.ndarray, is_last: np.ndarray) -> np.ndarray:
        """Apply merges and return the id of the token starting at each byte, or -1. `is_last` marks fragment ends."""
        tokens = np.full(len(ids), -1)
        positions = np.arange(len(ids))
        ranks = np.full(len(ids), self.no_merge)
        changed = np.ones(len(ids), bool)
        while len(ids):
            stale = np.flatnonzero((changed | np.roll(changed, -1)) & ~is_last)
            ranks[stale] = self.pairs.get_indexer(ids[stale] << 32 | ids[stale + 1]) % (
                self.no_merge + 1
            )
            bounds = np.concatenate([[0], np.flatnonzero(is_last) + 1])
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            is_active = min_ranks < self.no_merge
            tokens[positions[~is_active]] = ids[~is_active]
            left = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            ids[left], is_last[left] = self.merged[ranks[left]], is_last[left + 1]
            changed = np.zeros(len(ids), bool)
            changed[left], ranks[left], is_active[left + 1] = True, self.no_merge, False
            active_indices = np.flatnonzero(is_active)
            ids, is_last, positions, ranks, changed = (
                array[active_indices]
                for array in (ids, is_last, positions, ranks, changed)
            )
        return tokens


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (as in 'aaaa'), starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    )
    return pair_starts[(pair_starts - run_starts) % 2 == 0]
