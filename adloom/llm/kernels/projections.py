"""Euclidean locality-sensitive hashing (LSH) using quantized Gaussian projections (Datar et al., 2004)."""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

from adloom.llm.kernels.words import extend_hash

# Quantization bin width, as a multiple of the near-neighbor radius.
_WIDTH_IN_RADII = 4
# Maximum expected number of dissimilar vectors in a vector's bucket, per table.
_DISSIMILAR_COLLISION_TARGET = 0.1


def l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit length in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points ``distance`` apart fall into the same bin of a single projection."""
    ratio = width / distance
    return (
        math.erf(ratio / math.sqrt(2))
        - math.sqrt(2 / math.pi) * (1 - math.exp(-(ratio**2) / 2)) / ratio
    )


@dataclass
class LSHTables:
    """A set of ``tables`` hash tables, each combining ``projections`` quantized projections into a bucket key."""

    tables: int
    projections: int
    width: float
    seed: int
    _drawn: dict[int, tuple[np.ndarray, ...]] = field(default_factory=dict, repr=False)

    @classmethod
    def tuned(
        cls, min_cosine: float, recall: float, num_vectors: int, seed: int
    ) -> LSHTables:
        """Choose enough projections to separate ``num_vectors`` dissimilar vectors and enough tables for ``recall``."""
        radius = math.sqrt(2 - 2 * min_cosine)
        width = _WIDTH_IN_RADII * radius
        p_near = collision_probability(radius, width)
        p_far = collision_probability(math.sqrt(2), width)
        projections = math.ceil(
            math.log(_DISSIMILAR_COLLISION_TARGET / max(num_vectors, 1), p_far)
        )
        return cls(
            math.ceil(math.log(1 - recall, 1 - p_near**projections)),
            projections,
            width,
            seed,
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket key in every table.

        Vectors and projection directions are rounded to binary fractions, which makes the dot products exact. Bucket
        keys are therefore deterministic across batches and machines, regardless of summation order.
        """
        directions, shifts, weights = self._draw(unit_vectors.shape[1])
        bins = np.floor(
            np.rint(unit_vectors * 2**24) / 2**24 @ directions / self.width + shifts
        ).astype(np.int64)
        hashes = (
            (bins.view(np.uint64) * weights)
            .reshape(len(unit_vectors), self.tables, self.projections)
            .sum(axis=2)
        )
        return extend_hash(hashes, np.arange(self.tables, dtype=np.uint64)).view(
            np.int64
        )

    def _draw(self, dimensions: int) -> tuple[np.ndarray, ...]:
        if dimensions not in self._drawn:
            rng = np.random.default_rng([self.seed, dimensions])
            count = self.tables * self.projections
            directions = (
                np.rint(rng.standard_normal((dimensions, count)) * 2**12) / 2**12
            )
            self._drawn[dimensions] = (
                directions,
                rng.random(count),
                rng.integers(2**64, size=count, dtype="u8"),
            )
        return self._drawn[dimensions]
