"""Exact top-k search by dot product over sparse vectors, using a block-max inverted index (Ding and Suel, 2011)."""

from collections.abc import Sequence

import numpy as np

from staymart.llm.tasks import lengths_to_offsets

# Distinct term IDs and their positive weights.
SparseVector = tuple[np.ndarray, np.ndarray]


class BlockMaxIndex:
    """Inverted index that splits each posting list into runs, one per block of consecutive vectors.

    The maximum weights of the runs give an upper bound on the score of any vector in a block. Blocks are scored in
    descending order of upper bound, and those that cannot reach the current top k are pruned without being read.
    """

    def __init__(
        self, vectors: Sequence[SparseVector], term_count: int, block_size: int = 32
    ):
        terms = np.concatenate(
            [np.empty(0, np.int64), *(terms for terms, _ in vectors)]
        )
        term_order = np.argsort(terms, kind="stable")
        self.owners = np.repeat(
            np.arange(len(vectors)), [len(terms) for terms, _ in vectors]
        )[term_order]
        self.weights = np.concatenate(
            [np.empty(0), *(weights for _, weights in vectors)]
        )[term_order]
        terms, blocks = terms[term_order], self.owners // block_size
        run_starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self.run_offsets = np.append(run_starts, len(terms))
        self.run_blocks = blocks[run_starts]
        self.run_maxima = np.maximum.reduceat(self.weights, run_starts)
        self.term_offsets = np.searchsorted(
            terms[run_starts], np.arange(term_count + 1)
        )

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top `k` vectors sharing a term with `query`. Lower indices win ties."""
        runs, term_indices = _expand_group_indices(self.term_offsets, query[0])
        blocks = self.run_blocks[runs]
        query_weights = query[1][term_indices]
        upper_bounds = np.bincount(blocks, query_weights * self.run_maxima[runs])
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 4
        while len(pending_blocks):
            run_mask = np.isin(blocks, pending_blocks[:batch_size], kind="table")
            candidate_ids, candidate_scores = self._score(
                runs[run_mask], query_weights[run_mask]
            )
            top_ids = np.concatenate([top_ids, candidate_ids])
            scores = np.concatenate([scores, candidate_scores])
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
            batch_size *= 4
        return top_ids, scores

    def _score(
        self, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        postings, run_indices = _expand_group_indices(self.run_offsets, runs)
        vector_ids, inverse = np.unique(self.owners[postings], return_inverse=True)
        return vector_ids, np.bincount(
            inverse, query_weights[run_indices] * self.weights[postings]
        )


def _expand_group_indices(
    offsets: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the element indices of the given contiguous groups, and each element's group position in `groups`."""
    sizes = offsets[groups + 1] - offsets[groups]
    group_idx = np.repeat(np.arange(len(groups)), sizes)
    return (
        np.arange(len(group_idx))
        + (offsets[groups] - lengths_to_offsets(sizes)[:-1])[group_idx],
        group_idx,
    )
