"""Exact top-k cosine search over a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

BLOCK_EXAMPLES = 64
# Round similarities to this many decimals so that floating-point summation order cannot affect tie-breaking.
_DECIMALS = 12


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into their integers, and return the index of the source range for each."""
    lengths = ends - starts
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return np.arange(len(range_ids)) + (ends - np.cumsum(lengths))[range_ids], range_ids


class BlockMaxIndex:
    """Inverted index of non-negative vectors, built from ``term, example, weight`` postings.

    Each posting list is split into runs. A run covers one block of consecutive examples and stores its maximum weight.
    The runs of the query terms give an upper bound on the similarity for each block, and blocks that cannot reach the
    top k are pruned.
    """

    def __init__(
        self, terms: np.ndarray, examples: np.ndarray, weights: np.ndarray, n_terms: int
    ):
        order = np.lexsort([examples, terms])
        terms = terms[order].astype(np.int64)
        self._examples = examples[order]
        self._weights = weights[order]
        blocks = self._examples // BLOCK_EXAMPLES
        self._n_blocks = int(blocks.max(initial=0)) + 1
        run_starts = np.flatnonzero(
            np.diff(terms * self._n_blocks + blocks, prepend=-1)
        )
        self._run_bounds = np.append(run_starts, len(terms))
        self._run_blocks = blocks[run_starts]
        self._run_maxima = np.maximum.reduceat(self._weights, run_starts)
        self._term_bounds = np.searchsorted(terms[run_starts], np.arange(n_terms + 1))
        self.postings_read = 0

    def _score(
        self, runs: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        postings, run_indices = _expand_ranges(
            self._run_bounds[runs], self._run_bounds[runs + 1]
        )
        self.postings_read += len(postings)
        examples, example_indices = np.unique(
            self._examples[postings], return_inverse=True
        )
        return examples, np.bincount(
            example_indices, self._weights[postings] * weights[run_indices]
        ).round(_DECIMALS)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``k`` examples with the largest positive inner products, and their scores. Lower ids win ties."""
        runs, term_indices = _expand_ranges(
            self._term_bounds[terms], self._term_bounds[terms + 1]
        )
        blocks = self._run_blocks[runs]
        weights = weights[term_indices]
        upper_bounds = np.bincount(
            blocks, self._run_maxima[runs] * weights, self._n_blocks
        )
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        top_examples = np.empty(0, np.int64)
        top_scores = np.empty(0)
        batch_size = 4
        while len(pending_blocks):
            block_mask = np.zeros(self._n_blocks, bool)
            block_mask[pending_blocks[:batch_size]] = True
            examples, scores = self._score(
                runs[block_mask[blocks]], weights[block_mask[blocks]]
            )
            examples = np.concatenate([top_examples, examples])
            scores = np.concatenate([top_scores, scores])
            top_k = np.lexsort([examples, -scores])[:k]
            top_examples = examples[top_k]
            top_scores = scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 2 * batch_size
            if len(top_examples) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= top_scores[-1] - 10.0**-_DECIMALS
                ]
        return top_examples, top_scores
