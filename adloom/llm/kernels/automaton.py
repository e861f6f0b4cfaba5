"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from adloom.llm.kernels.arrays import sum_by_key
from adloom.llm.kernels.words import extend_hash

_TOKENS_PER_LANE = 128


class Smoothing(NamedTuple):
    """Additive smoothing for unigrams, with higher-order n-grams interpolated with their suffixes.

    For a context with count c, the lower-order distribution gets a pseudocount of ``novelty`` * sqrt(c). This is
    Witten-Bell smoothing, with the number of distinct continuations estimated by Heaps' law.
    """

    tokens: int
    distinct_tokens: int
    novelty: float

    def token_probability(self, counts: np.ndarray | int) -> np.ndarray:
        return (counts + 0.5) / (self.tokens + 0.5 * (self.distinct_tokens + 1))

    def backoff(self, context_counts: np.ndarray) -> np.ndarray:
        return self.novelty / (self.novelty + np.sqrt(context_counts))


def length_bits(order: int) -> int:
    """Return the number of leading bits in an n-gram key that encode its length. The remaining bits are a hash."""
    return (order - 1).bit_length()


def token_keys(words: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Build one stream of token keys with an end token after each text. A leading end token acts as the start token."""
    return np.insert(words, offsets, 0) >> length_bits(order)


class NGrams:
    """N-grams of up to ``order`` tokens for a batch of texts. N-grams never cross text boundaries."""

    def __init__(
        self, words: np.ndarray, offsets: np.ndarray, order: int, mask: np.uint64
    ):
        self._stream = token_keys(words, offsets, order)
        self._order = order
        self._mask = mask
        self.offsets = offsets + np.arange(len(offsets))
        position_in_text = np.arange(self.offsets[-1]) - np.repeat(
            self.offsets[:-1], np.diff(self.offsets)
        )
        self._longest = np.append(1, position_in_text + 2)

    def _keys(self, length: int) -> np.ndarray:
        keys = self._stream
        bits = length_bits(self._order)
        for context_len in range(1, length):
            keys = (
                extend_hash(np.roll(keys, 1), self._stream) >> bits
                | np.uint64(context_len << 64 - bits)
            ) & self._mask
        return keys[self._longest >= length]

    def count(
        self, length: int, is_training: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted unique keys of n-grams of the given length and their counts in the training texts."""
        is_training_token = np.append(
            False, np.repeat(is_training, np.diff(self.offsets))
        )
        return sum_by_key(
            self._keys(length), is_training_token[self._longest >= length]
        )[:2]

    def numbered(self) -> np.ndarray:
        """Return a matrix of n-gram ids, which are indices into the sorted unique keys of all lengths.

        Row k holds the id of the (k + 1)-gram ending at each position, or -1 if there is none.
        """
        ngram_ids = np.full((self._order, len(self._stream)), -1, dtype=np.int32)
        next_id = 0
        for length, row in enumerate(ngram_ids, 1):
            unique_keys, inverse = np.unique(self._keys(length), return_inverse=True)
            row[self._longest >= length] = next_id + inverse
            next_id += len(unique_keys)
        return ngram_ids


class BackoffAutomaton:
    """The subset of the corpus automaton reachable by a batch of texts, built from ``NGrams.numbered`` and counts.

    Every n-gram seen in training is a state with an incoming arc from its context. Its failure arc backs off to the
    n-gram without its first token, and eventually to the root, which accepts any token.
    """

    def __init__(self, ngram_ids: np.ndarray, counts: np.ndarray, smoothing: Smoothing):
        tokens, self._order = ngram_ids[0], len(ngram_ids)
        self._root = size = len(counts)
        source = np.full(size, size)
        label = np.arange(size)
        self._failure = np.full(size + 1, size, dtype=np.int32)
        probability = smoothing.token_probability(counts)
        for lower_order, higher_order in zip(ngram_ids, ngram_ids[1:]):
            positions = np.flatnonzero((higher_order >= 0) & (counts[higher_order] > 0))
            state = higher_order[positions]
            context = lower_order[positions - 1]
            suffix = lower_order[positions]
            backoff = smoothing.backoff(counts[context])
            relative_frequency = counts[state] / np.maximum(
                counts[context], counts[state]
            )
            probability[state] = (
                1 - backoff
            ) * relative_frequency + backoff * probability[suffix]
            source[state], label[state], self._failure[state] = (
                context,
                tokens[positions],
                suffix,
            )

        seen = np.flatnonzero(counts)
        self._arcs = pd.Index(source[seen] * size + label[seen])
        self._arc_weight = np.log10(probability[seen])
        # Highest-order n-grams are never contexts, and an end token transitions back to the start state.
        self._arc_target = np.where(
            seen > ngram_ids[:-1].max(initial=-1), self._failure[seen], seen
        )
        self._arc_target[label[seen] == tokens[0]] = (
            tokens[0] if self._order > 1 else self._root
        )
        self._failure_weight = np.log10(
            np.append(smoothing.backoff(counts), smoothing.token_probability(0))
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        The stream is split into lanes that are processed in lockstep. A state depends only on the last ``order - 1``
        tokens, so each lane starts that many tokens early at the root and is in the correct state by its first token.
        """
        warmup = self._order - 1
        starts = np.arange(0, len(tokens), _TOKENS_PER_LANE)
        states = np.full(len(starts), self._root)
        weights = np.zeros((warmup + _TOKENS_PER_LANE, len(starts)))
        for step, step_weights in enumerate(weights):
            step_tokens = tokens.take(starts + step - warmup, mode="clip")
            pending = np.arange(len(starts))
            while len(pending):
                arcs = self._arcs.get_indexer(
                    states[pending] * self._root + step_tokens[pending]
                )
                matched = pending[arcs >= 0]
                matched_arcs = arcs[arcs >= 0]
                unmatched = pending[arcs < 0]
                step_weights[matched] += self._arc_weight[matched_arcs]
                states[matched] = self._arc_target[matched_arcs]
                step_weights[unmatched] += self._failure_weight[states[unmatched]]
                pending = unmatched[states[unmatched] != self._root]
                states[pending] = self._failure[states[pending]]
        return weights[warmup:].T.ravel()[: len(tokens)]
