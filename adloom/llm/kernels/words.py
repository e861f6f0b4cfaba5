"""Split batches of texts into words, represented as byte offsets and 64-bit hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from adloom.llm.kernels.arrays import lengths_to_offsets

SPACES = b" \t\n\x0b\x0c\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LONG_WORD_BYTES = 48
_LEADING_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def extend_hash(prefix_hash: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Combine the hash of a sequence prefix with the next item using SplitMix64 mixing."""
    mixed = prefix_hash * np.uint64(0x9E3779B97F4A7C15)
    mixed += item
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


class Words(NamedTuple):
    """Word boundaries for a batch of texts.

    Word i is ``data[starts[i]:ends[i]]``. Text t begins at byte ``origins[t]`` and at word ``offsets[t]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Hash the full content of each word. Hashing is vectorised across words, eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts

        def read_chunk(indices: np.ndarray | slice, offset: int) -> np.ndarray:
            return (
                uint64_view[self.starts[indices] + offset]
                & _LEADING_BYTE_MASKS[np.minimum(lengths[indices] - offset, 8)]
            )

        hashes = extend_hash(lengths.astype(np.uint64), read_chunk(slice(None), 0))
        remaining = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[remaining] = extend_hash(
                hashes[remaining], read_chunk(remaining, offset)
            )
            remaining = remaining[lengths[remaining] > offset + 8]
        for index in remaining:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode each text as UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def split_words(
    texts: pa.Array, separators: bytes = SPACES, lower_case: bool = True
) -> Words:
    """Split texts on spaces and the ASCII ``separators``, optionally lowercasing ASCII letters."""
    table = bytes(32 if code in separators else code for code in range(256))
    encoded = encode_utf8(texts)
    data = b" ".join([b"", *encoded, b" " * 8]).translate(
        table.lower() if lower_case else table
    )
    in_word = np.frombuffer(data, np.uint8) != 32
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    text_starts = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
    return Words(data, starts, ends, text_starts, np.searchsorted(starts, text_starts))
