"""A block-max inverted index for exact top-k search over sparse vectors.

Entries are numbered and split into blocks. The index stores each term's maximum weight per block,
which gives an upper bound on the scores in that block. Blocks are scored in descending order of
upper bound, and those that cannot reach the k-th best score are pruned (Ding and Suel, 2011).
"""

import numpy as np

from candlewright.llm.text_arrays import Ragged, ranges

BLOCK_SIZE = 32

_INITIAL_BLOCKS = 8
_ROUNDING_TOLERANCE = 1e-9


class BlockMaxIndex:
    """Index over rows of distinct ``terms`` (ids below ``n_terms``) with positive ``weights``."""

    def __init__(self, terms: Ragged, weights: np.ndarray, n_terms: int):
        self._size = len(terms.lengths)
        self._n_blocks = self._size // BLOCK_SIZE + 1
        order = np.argsort(terms.values, kind="stable")
        self._entries = terms.owners[order]
        self._weights = weights[order]
        # A run is one term's postings in one block.
        run_keys = terms.values[order] * self._n_blocks + self._entries // BLOCK_SIZE
        runs, self._run_starts, self._run_lengths = np.unique(
            run_keys, return_index=True, return_counts=True
        )
        self._run_blocks = runs % self._n_blocks
        self._run_maxima = np.maximum.reduceat(self._weights, self._run_starts)
        self._first_runs = np.searchsorted(
            runs // self._n_blocks, np.arange(n_terms + 1)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the top-k entry ids and scores by positive dot product, breaking ties by id."""
        counts = self._first_runs[terms + 1] - self._first_runs[terms]
        runs = ranges(self._first_runs[terms], counts)
        query_weights = np.repeat(weights, counts)
        blocks = self._run_blocks[runs]
        upper_bounds = np.bincount(
            blocks, query_weights * self._run_maxima[runs], self._n_blocks
        )
        block_ranks = np.argsort(np.argsort(-upper_bounds))[blocks]
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        n_scored = 0
        n_candidates = np.count_nonzero(upper_bounds)
        while n_scored < n_candidates:
            batch_end = min(n_candidates, max(_INITIAL_BLOCKS, 4 * n_scored))
            in_batch = (block_ranks >= n_scored) & (block_ranks < batch_end)
            new_ids, new_scores = self._score(runs[in_batch], query_weights[in_batch])
            top_ids = np.concatenate([top_ids, new_ids])
            scores = np.concatenate([scores, new_scores])
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_k]
            scores = scores[top_k]
            n_scored = batch_end
            if len(top_ids) == k:
                n_candidates = np.count_nonzero(
                    upper_bounds >= scores[-1] * (1 - _ROUNDING_TOLERANCE)
                )
        return top_ids, scores

    def _score(
        self, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._run_lengths[runs]
        postings = ranges(self._run_starts[runs], lengths)
        products = self._weights[postings] * np.repeat(query_weights, lengths)
        scores = np.bincount(self._entries[postings], products, self._size)
        entry_ids = np.flatnonzero(scores)
        return entry_ids, scores[entry_ids]
