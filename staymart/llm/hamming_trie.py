"""Hamming-distance self-join of 64-bit values using a binary trie.

The trie is implicit: the sorted values are its leaves and each node is a range of them, so it needs no extra storage.
Node pairs are traversed together while counting the bits in which their paths differ. A pair and its descendants are
pruned as soon as that count exceeds the error budget.
"""

import numpy as np

FINGERPRINT_BITS = 64
_PAIRS_AT_ONCE = 2**17


def get_block_starts(max_distance: int) -> list[int]:
    """Return the starting bit offsets of `max_distance + 1` blocks of nearly equal size."""
    return [
        block * FINGERPRINT_BITS // (max_distance + 1)
        for block in range(max_distance + 1)
    ]


def compute_error_budgets(max_distance: int, rotation: int) -> np.ndarray:
    """Return the cumulative mismatches allowed after each bit, for values rotated to start at bit `rotation`.

    Treat the blocks as cyclic. There are more blocks than mismatches, so in some rotation the first block has no
    mismatches, the first two have at most one, and so on (the cycle lemma). Searching all rotations therefore finds
    every pair, while the gradually increasing budget lets each trie prune most pairs near its root.
    """
    block_starts = np.sort(
        (np.array(get_block_starts(max_distance)) - rotation) % FINGERPRINT_BITS
    )
    return np.searchsorted(block_starts, np.arange(FINGERPRINT_BITS), "right") - 1


def find_trie_components(leaves: np.ndarray, budgets: np.ndarray) -> np.ndarray:
    """Label each of the sorted, distinct `leaves` with the smallest leaf index in its connected component.

    Two leaves are always linked if they stay within `budgets` at every depth, and never if they exceed the last
    budget. Already connected nodes are skipped, which avoids comparing all pairs in a dense cluster.
    """
    components = _UnionFind(len(leaves))
    stack = (
        [(0, np.array([[0], [len(leaves)], [0], [len(leaves)], [0]], np.int32))]
        if len(leaves)
        else []
    )
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_AT_ONCE:
            stack += [(depth, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        left, left_end, right, right_end, _ = pairs
        is_leaf_pair = (left_end - left == 1) & (right_end - right == 1)
        is_match = is_leaf_pair & (
            np.bitwise_count(leaves[left] ^ leaves[right]) <= budgets[-1]
        )
        components.merge(left[is_match], right[is_match])
        pairs = pairs[
            :, ~is_leaf_pair & ~components.all_in_one(left, left_end, right, right_end)
        ]
        if pairs.size:
            children = _expand_child_pairs(leaves, pairs, depth)
            stack.append((depth + 1, children[:, children[4] <= budgets[depth]]))
    return components.first


def _expand_child_pairs(
    leaves: np.ndarray, pairs: np.ndarray, depth: int
) -> np.ndarray:
    """Return each unordered pair of non-empty child nodes once, with its mismatch count."""
    left, left_end, right, right_end, mismatches = pairs
    shift = np.uint64(FINGERPRINT_BITS - 1 - depth)
    left_mid, right_mid = (
        np.searchsorted(leaves, (leaves[node] >> shift | 1) << shift)
        for node in (left, right)
    )
    children = np.concatenate(
        [
            [left, left_mid, right, right_mid, mismatches],
            [left_mid, left_end, right_mid, right_end, mismatches],
            [left, left_mid, right_mid, right_end, mismatches + 1],
            [left_mid, left_end, right, right_mid, mismatches + 1],
        ],
        axis=1,
        dtype=np.int32,
    )
    left, left_end, right, right_end, _ = children
    return children[:, (left < left_end) & (right < right_end) & (left <= right)]


class _UnionFind:
    """Disjoint sets of leaves, each represented by its smallest leaf index."""

    def __init__(self, size: int):
        self.first = np.arange(size)
        self.run = np.arange(size)

    def merge(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.first[left] != self.first[right]).any():
            left = self.first[left[is_disjoint]]
            right = self.first[right[is_disjoint]]
            np.minimum.at(self.first, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.first[self.first]) != self.first).any():
                self.first = grandparents
            self.run = np.cumsum(np.diff(self.first, prepend=0) != 0)

    def all_in_one(
        self,
        left: np.ndarray,
        left_end: np.ndarray,
        right: np.ndarray,
        right_end: np.ndarray,
    ) -> np.ndarray:
        """Return whether all leaves in both ranges belong to the same set."""
        is_uniform = (self.run[left] == self.run[left_end - 1]) & (
            self.run[right] == self.run[right_end - 1]
        )
        return is_uniform & (self.first[left] == self.first[right])
