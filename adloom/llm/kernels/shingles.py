"""Hashed word shingle sets and similarity search using Jaccard distance."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from adloom.llm.kernels.arrays import (
    expand_ranges,
    lengths_to_offsets,
    run_offsets,
    run_sums,
)
from adloom.llm.kernels.words import extend_hash

# Tolerance added to triangle inequality bounds to allow for floating-point rounding in distances.
_EPSILON = 1e-9


class ShingleSets(NamedTuple):
    """A batch of shingle sets. Set i is stored in sorted order at ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, word_hashes: np.ndarray, text_offsets: np.ndarray, width: int
    ) -> ShingleSets:
        """Build each text's set of ``width``-word shingles. A shorter, non-empty text yields one shingle."""
        word_counts = np.diff(text_offsets)
        padding = width - 1
        padded = np.insert(word_hashes, np.repeat(text_offsets[1:], padding), 0)
        hashes = padded
        for shift in range(1, width):
            hashes = extend_hash(hashes[:-1], padded[shift:])
        sizes = np.where(word_counts > 0, np.maximum(word_counts - padding, 1), 0)
        hashes = hashes[
            expand_ranges(
                text_offsets[:-1] + padding * np.arange(len(word_counts)), sizes
            )
        ]
        offsets = lengths_to_offsets(sizes)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        unique_indices = run_offsets(
            hashes, np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        )[:-1]
        return cls(hashes[unique_indices], np.searchsorted(unique_indices, offsets))

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit hash of each set, or null for an empty set."""
        sets = (
            self.values[start:end]
            for start, end in zip(self.offsets.tolist(), self.offsets[1:].tolist())
        )
        return pa.array(
            [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ],
            pa.binary(),
        )

    def shared_prefixes(
        self, frequencies: np.ndarray, similarity: Fraction
    ) -> ShingleSets:
        """Return each set's rarest shingles for prefix filtering, excluding those unique to one document.

        Prefixes are long enough that any two similar sets both include their rarest shared shingle.
        """
        sizes = self.sizes()
        prefix_lengths = (
            sizes + sizes * -similarity.numerator // similarity.denominator + 1
        )
        singleton_counts = run_sums(frequencies == 1, self.offsets)
        shared_counts = np.maximum(
            np.minimum(prefix_lengths, sizes) - singleton_counts, 0
        )
        prefixes = [self.values[:0]]
        for row in np.flatnonzero(shared_counts):
            span = slice(self.offsets[row], self.offsets[row + 1])
            prefixes.append(
                self.values[span][
                    np.argsort(frequencies[span], kind="stable")[
                        singleton_counts[row] : prefix_lengths[row]
                    ]
                ]
            )
        return ShingleSets(np.concatenate(prefixes), lengths_to_offsets(shared_counts))


class Cell(NamedTuple):
    """A Voronoi cell's ``members`` and whether each is linked to its pivot. The outer cell has no pivot."""

    pivot: int | None
    members: np.ndarray
    is_linked: np.ndarray


class JaccardSpace:
    """A metric space of non-empty sets. Two sets are linked if their Jaccard similarity is at least ``similarity``."""

    def __init__(self, sets: ShingleSets, similarity: Fraction):
        self._codes, unique_shingles = pd.factorize(sets.values)
        self._offsets = sets.offsets
        self._sizes = sets.sizes()
        self._similarity = similarity
        self._marks = np.zeros(len(unique_shingles), dtype=bool)
        self._radius = float(1 - similarity) + _EPSILON

    def measure(
        self, point: int, others: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Jaccard distances from ``point`` to ``others`` (default: all points) and a mask of linked points.

        The similarity threshold is checked with integer arithmetic to avoid rounding errors.
        """
        codes, sizes = self._codes, self._sizes
        if others is not None:
            codes = codes[expand_ranges(self._offsets[others], sizes[others])]
            sizes = sizes[others]
        point_codes = self._codes[self._offsets[point] : self._offsets[point + 1]]
        self._marks[point_codes] = True
        intersection = run_sums(self._marks[codes], lengths_to_offsets(sizes))
        self._marks[point_codes] = False
        union = sizes + len(point_codes) - intersection
        return (
            1 - intersection / union,
            intersection * self._similarity.denominator
            >= union * self._similarity.numerator,
        )

    def voronoi_cells(
        self, candidates: np.ndarray, max_distance: float
    ) -> Iterator[Cell]:
        """Yield overlapping cells around well-separated pivots so that every linked pair shares at least one cell.

        Each point is assigned to its nearest pivot, or to the outer cell if none is within ``max_distance``.
        Let r = 1 - similarity. By the triangle inequality, a point linked to one assigned to pivot q is within
        ``max_distance`` + r of q, and at most 2r further from q than from any other pivot. Points within these
        bounds are replicated into q's cell, but only from earlier cells, which is enough to cover every pair.
        """
        pivots, distances, link_masks = [], [], []
        for candidate in candidates:
            if all(
                pivot_distances[candidate] > max_distance + self._radius
                for pivot_distances in distances
            ):
                pivot_distances, is_linked = self.measure(candidate)
                pivots, distances, link_masks = (
                    [*pivots, candidate],
                    [*distances, pivot_distances],
                    [*link_masks, is_linked],
                )
        min_distances = np.min(distances, axis=0)
        assignments = np.where(
            min_distances <= max_distance, np.argmin(distances, axis=0), -1
        )
        bounds = np.minimum(
            max_distance + self._radius, min_distances + 2 * self._radius
        )
        yield Cell(
            None,
            np.flatnonzero(assignments < 0),
            np.zeros(np.count_nonzero(assignments < 0), dtype=bool),
        )
        for cell_id, (pivot, pivot_distances, is_linked) in enumerate(
            zip(pivots, distances, link_masks)
        ):
            members = np.flatnonzero(
                (assignments <= cell_id) & (pivot_distances <= bounds)
            )
            yield Cell(pivot, members, is_linked[members])

    def connect(
        self, left: np.ndarray, right: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Merge the component ``labels`` of linked pairs (i, j), with i in ``left``, j in ``right`` and i < j.

        Skip pairs that are already connected or whose distances to a pivot differ by more than 1 - similarity.
        """
        pivot_distances = self.measure(0)[0]
        for point in left:
            is_candidate = (right > point) & (
                np.abs(pivot_distances[right] - pivot_distances[point]) <= self._radius
            )
            candidates = right[is_candidate & (labels[right] != labels[point])]
            if len(candidates) and len(
                linked := candidates[self.measure(point, candidates)[1]]
            ):
                labels = np.where(
                    np.isin(labels, labels[linked]), labels[point], labels
                )
        return labels
