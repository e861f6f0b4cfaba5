"""Pre-tokenization for byte-pair encoding (BPE): split texts into pieces that are encoded independently."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import regex

from adloom.llm.kernels.arrays import list_array, lengths_to_offsets
from adloom.llm.kernels.words import encode_utf8

# The split pattern used by the public 50,000-token vocabularies. ``pretokenize`` finds the same matches with
# vectorized operations, which is several times faster than running the regex.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def character_classes() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    classes = np.full(sys.maxunicode + 1, _OTHER, dtype=np.uint8)
    all_chars = (
        np.arange(len(classes), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    return classes


def pretokenize(texts: pa.Array, class_lookup: np.ndarray) -> pa.ListArray:
    """Return the matches of ``SPLIT_PATTERN`` in each text as UTF-8 bytes."""
    strings = [text.decode(errors="replace") for text in encode_utf8(texts)]
    joined = "".join(strings)
    text_offsets = lengths_to_offsets([len(text) for text in strings])
    # Pad with two characters so that lookaheads stay in bounds.
    chars = np.frombuffer(f"{joined}\0\0".encode("utf-32-le"), "<u4")
    classes = class_lookup[chars]
    continues_text = np.ones(len(chars), dtype=bool)
    continues_text[text_offsets] = False

    is_start = ~continues_text
    is_start[1:] |= classes[1:] != classes[:-1]
    # The last whitespace character before other text is its own piece, unless it is a space, which prefixes that text.
    is_last_space = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & continues_text[1:]
    )
    is_start[:-1] |= is_last_space
    is_start[1:] &= ~(is_last_space & (chars[:-1] == ord(" ")))
    apostrophes = np.flatnonzero(is_start & (chars == ord("'")))
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[
                (chars[positions + offset] == ord(letter))
                & continues_text[positions + offset]
            ]
        is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True

    bounds = np.flatnonzero(is_start[:-1])
    data = f"{joined}\0".encode()
    byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    buffers = [
        None,
        pa.py_buffer(byte_offsets[bounds].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return list_array(
        pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers),
        np.searchsorted(bounds, text_offsets),
    )
