"""Link similar shingle sets: merge posting lists, count signature collisions, then verify exact Jaccard similarity."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wickgrid.errors import require_positive


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts are linked if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    ``miss_chance`` bounds the false negative probability: that a pair exactly at the threshold has too few signature
    collisions to become a candidate.
    """

    shingle_words: int = 5
    percent: int = 80
    n_coordinates: int = 64
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        require_positive(
            shingle_words=self.shingle_words,
            percent=self.percent,
            n_coordinates=self.n_coordinates,
        )
        if self.percent > 100 or self.min_collisions() < 1:
            raise ValueError(
                f"{self.n_coordinates} coordinates cannot find the pairs of {self.percent} percent"
            )

    def min_collisions(self) -> int:
        """Return the largest number of matching coordinates that can be required without exceeding ``miss_chance``."""
        n = self.n_coordinates
        p = self.percent / 100
        miss_prob = 0.0
        for count in range(n):
            miss_prob += math.comb(n, count) * p**count * (1 - p) ** (n - count)
            if miss_prob > self.miss_chance:
                return count
        return n


def _flatten_list_column(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


class _ShingleSets:
    """The shingle sets of a tile, dictionary-encoded so that intersections are bitmap lookups."""

    def __init__(self, column: pa.ChunkedArray):
        hashes, self._sizes = _flatten_list_column(column)
        unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
        self._sets = np.split(shingle_ids, np.cumsum(self._sizes)[:-1])
        self._marked = np.zeros(len(unique_hashes), bool)

    def confirm(self, probe: int, candidates: np.ndarray, percent: int) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to the probe is at least ``percent``."""
        sizes = self._sizes[candidates]
        self._marked[self._sets[probe]] = True
        in_probe = self._marked[
            np.concatenate([self._sets[candidate] for candidate in candidates])
        ]
        self._marked[self._sets[probe]] = False
        intersection_sizes = np.add.reduceat(
            in_probe, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return candidates[
            100 * intersection_sizes
            >= percent * (sizes + self._sizes[probe] - intersection_sizes)
        ]


def link_tile(tile: pa.Table, settings: SimilaritySettings) -> pa.Table:
    """Compare a tile's ``is_probe`` rows with all its rows, and merge linked ``label``s into connected components.

    Returns ``pivot, label, root`` for each label. The root is the pivot if the component contains it, otherwise the
    component's smallest label. Only the posting lists of a probe's ``prefix`` are merged. Its long lists are skipped,
    and those collisions are counted from the signatures of the rows already found. Rows already in the probe's
    component are also skipped.
    """
    pivot = tile["pivot"][0].as_py()
    labels = tile["label"].to_numpy()
    signatures = _flatten_list_column(tile["signature"])[0].reshape(len(tile), -1)
    prefixes = tile["prefix"].to_pylist()
    shingle_sets = _ShingleSets(tile["shingles"])
    min_collisions = settings.min_collisions()
    rows_by_token = defaultdict(list)
    for row, prefix in enumerate(prefixes):
        for token in prefix:
            rows_by_token[token].append(row)
    postings = {token: np.array(rows) for token, rows in rows_by_token.items()}

    roots = labels.copy()
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        in_other_component = roots != roots[probe]
        if not in_other_component.any():
            break
        overlap_counts = np.bincount(
            np.concatenate([postings[token] for token in prefixes[probe]]),
            minlength=len(tile),
        )
        prefix_matches = np.flatnonzero(in_other_component & (overlap_counts > 0))
        candidates = prefix_matches[
            (signatures[prefix_matches] == signatures[probe]).sum(axis=1)
            >= min_collisions
        ]
        if len(candidates) and len(
            linked := shingle_sets.confirm(probe, candidates, settings.percent)
        ):
            roots_to_merge = np.append(roots[linked], roots[probe])
            roots[np.isin(roots, roots_to_merge)] = (
                pivot if pivot in roots_to_merge else roots_to_merge.min()
            )
    unique_labels, first_indices = np.unique(labels, return_index=True)
    return pa.table(
        {
            "pivot": np.full(len(unique_labels), pivot),
            "label": unique_labels,
            "root": roots[first_indices],
        }
    )
