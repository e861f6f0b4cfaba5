"""An FM-index over integer symbols (Ferragina and Manzini, 2000). All queries are vectorized."""

from __future__ import annotations

import numpy as np

from adloom.llm.kernels.arrays import lengths_to_offsets, run_offsets


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``text`` must end with a unique 0 sentinel.

    Only suffixes with tied ranks are re-sorted. In natural language, few ties remain after the first iterations.
    """
    size, bits = len(text), len(text).bit_length()
    rank = lengths_to_offsets(np.bincount(text))[text]
    tied = np.arange(size)
    rows = np.arange(size)
    prefix_length = 1
    while len(tied):
        keys = rank[tied] << bits | rank[np.minimum(tied + prefix_length, size - 1)]
        if 3 * bits < 64:
            keys = np.sort(keys << bits | tied)
            keys, tied = keys >> bits, keys & (1 << bits) - 1
        else:
            order = np.argsort(keys)
            keys, tied = keys[order], tied[order]
        runs = run_offsets(keys)
        lengths = np.diff(runs)
        rank[tied] = np.repeat(rows[runs[:-1]], lengths)
        unresolved = np.flatnonzero(np.repeat(lengths > 1, lengths))
        tied = tied[unresolved]
        rows = rows[unresolved]
        prefix_length = 2 * prefix_length
    suffix_array = np.empty(size, dtype=np.int64)
    suffix_array[rank] = np.arange(size)
    return suffix_array


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        word_indices = positions >> 6
        prefix_bits = self._words[word_indices] << (~positions & 63).view(np.uint64)
        bits = prefix_bits.view(np.int64) < 0
        return (
            bits,
            self._ones_before[word_indices] + np.bitwise_count(prefix_bits) - bits,
        )


class WaveletTree:
    """A balanced wavelet tree stored as a wavelet matrix, with one bit vector per level."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(max(int(symbols.max()).bit_length(), 1)):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        leaf_offsets = run_offsets(symbols)[:-1]
        self._leaf_start = np.zeros(symbols.max() + 1, dtype=np.int64)
        self._leaf_start[symbols[leaf_offsets]] = leaf_offsets

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the given position. Each symbol must occur in the sequence."""
        for level, vector in enumerate(self._levels):
            ones = vector.read(positions)[1]
            positions = np.where(
                symbols >> level & 1, vector.zeros + ones, positions - ones
            )
        return positions - self._leaf_start[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and its rank at each position."""
        symbols = np.zeros_like(positions)
        for level, vector in enumerate(self._levels):
            bits, ones = vector.read(positions)
            symbols |= bits << level
            positions = np.where(bits, vector.zeros + ones, positions - ones)
        return symbols, positions - self._leaf_start[symbols]


class FMIndex:
    """A phrase search index. The text must use every symbol from 0 to its maximum and end with a unique 0 sentinel."""

    def __init__(self, text: np.ndarray, sample_every: int = 8):
        suffix_array = build_suffix_array(text)
        self._first_row = lengths_to_offsets(np.bincount(text))
        self._preceding = WaveletTree(text.astype(np.int32)[suffix_array - 1])
        is_sampled = suffix_array % sample_every == 0
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, phrases: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each phrase, using backward search.

        Phrase i is ``phrases[i, :lengths[i]]``. Negative values represent symbols that do not occur in the text.
        """
        bounds = np.repeat([[0], [self._first_row[-1]]], len(phrases), axis=1)
        active = np.arange(len(phrases))
        for step in range(phrases.shape[1]):
            active = active[
                (lengths[active] > step) & (bounds[0, active] < bounds[1, active])
            ]
            symbols = phrases[active, lengths[active] - 1 - step]
            bounds[:, active[symbols < 0]] = 0
            active = active[symbols >= 0]
            symbols = symbols[symbols >= 0]
            bounds[:, active] = self._first_row[symbols] + self._preceding.rank(
                symbols, bounds[:, active]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping back to a sampled position."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled, sample_indices = self._is_sampled.read(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + steps
            )
            symbols, ranks = self._preceding.read(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
