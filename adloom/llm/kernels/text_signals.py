"""Text metrics for quality heuristics and hashed features for a linear classifier."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa

from adloom.llm.kernels.arrays import run_sums
from adloom.llm.kernels.words import extend_hash, split_words

_SYMBOL, _SPACE, _LOWER, _UPPER, _DIGIT, _FULL_STOP, _PUNCTUATION = range(7)
# Treat non-ASCII bytes as lowercase letters so that non-Latin scripts are not classified as noise.
_CLASS_TO_BYTES = {
    _SPACE: b" ",
    _LOWER: string.ascii_lowercase.encode() + bytes(range(128, 256)),
    _UPPER: string.ascii_uppercase.encode(),
    _DIGIT: string.digits.encode(),
    _FULL_STOP: b".?!",
    _PUNCTUATION: b",;:'\"()-",
}
_BYTE_TO_CLASS = bytes(
    next(
        (char_class for char_class, codes in _CLASS_TO_BYTES.items() if code in codes),
        _SYMBOL,
    )
    for code in range(256)
)


class TextSignals:
    """Word-level signals for a batch of texts: leading and trailing character classes, and repetition flags."""

    def __init__(self, texts: pa.Array):
        self._words = words = split_words(texts, lower_case=False)
        self._classes = np.frombuffer(words.data.translate(_BYTE_TO_CLASS), np.uint8)
        self._hashes = words.hashes()
        self._lengths = words.ends - words.starts
        self._first, self._second = (
            self._classes[words.starts],
            self._classes[words.starts + 1],
        )
        self._before_last, self._last = (
            self._classes[words.ends - 2],
            self._classes[words.ends - 1],
        )
        word_keys = extend_hash(words.owners().astype(np.uint64), self._hashes)
        previous_keys = np.append(np.uint64(0), word_keys)[:-1]
        self._stutters = word_keys == previous_keys
        self._word_seen = pd.Series(word_keys).duplicated().to_numpy()
        self._pair_seen = (
            pd.Series(extend_hash(previous_keys, word_keys)).duplicated().to_numpy()
        )

    def measurements(self) -> dict[str, np.ndarray]:
        """Return each text's word count (``words``) and its character-level and word-level ratios."""
        words = self._words

        def count_chars(char_class: int) -> np.ndarray:
            return np.diff(
                np.searchsorted(
                    np.flatnonzero(self._classes == char_class), words.origins
                )
            )

        def compute_word_ratio(word_mask: np.ndarray) -> np.ndarray:
            return run_sums(word_mask, words.offsets) / np.maximum(words.counts(), 1)

        def is_letter(classes: np.ndarray) -> np.ndarray:
            return (classes == _LOWER) | (classes == _UPPER)

        non_space_counts = run_sums(self._lengths, words.offsets)
        symbol_counts = count_chars(_SYMBOL)
        letter_counts = (
            non_space_counts
            - symbol_counts
            - sum(map(count_chars, (_DIGIT, _FULL_STOP, _PUNCTUATION)))
        )
        has_valid_ending = is_letter(self._last) | (
            is_letter(self._before_last) & (self._last >= _FULL_STOP)
        )
        return {
            "words": words.counts(),
            "symbols": symbol_counts / np.maximum(non_space_counts, 1),
            "letters": letter_counts / np.maximum(non_space_counts, 1),
            "capitals": count_chars(_UPPER) / np.maximum(letter_counts, 1),
            "plain_words": compute_word_ratio(
                is_letter(self._first) & has_valid_ending
            ),
            "short_words": compute_word_ratio(
                (self._lengths <= 4) & is_letter(self._first) & has_valid_ending
            ),
            "stutters": compute_word_ratio(self._stutters),
            "repeated_words": compute_word_ratio(self._word_seen),
            "repeated_pairs": compute_word_ratio(self._pair_seen),
        }

    def features(self, num_features: int) -> tuple[np.ndarray, np.ndarray]:
        """Return hashed feature indices with shape (3, number of words), and each text's word offsets.

        The rows encode the word itself, its shape (length bucket and character classes) and its repetition flags.
        """
        word_shape = np.minimum(self._lengths // 4, 3)
        for classes in (self._first, self._second, self._before_last, self._last):
            word_shape = word_shape << 3 | classes
        repetition_flags = self._stutters << 1 | self._pair_seen
        feature_groups = enumerate((word_shape, repetition_flags))
        feature_hashes = [
            extend_hash(values.view(np.uint64), np.uint64(group_id))
            for group_id, values in feature_groups
        ]
        return (
            np.stack([self._hashes, *feature_hashes]) % np.uint64(num_features)
        ).view(np.int64), self._words.offsets
