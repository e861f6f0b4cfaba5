"""NumPy and Arrow helpers for ragged arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of rows that are equal in all columns, in ``lengths_to_offsets`` format."""
    is_boundary = np.zeros(len(columns[0]) + 1, dtype=bool)
    is_boundary[[0, -1]] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run delimited by ``offsets``. Empty runs sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype=np.result_type(values, np.int64))
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def sum_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique keys, the sum of ``values`` per key, and each entry's index into the unique keys."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    runs = run_offsets(sorted_keys)
    inverse = np.empty(len(keys), dtype=np.int32)
    inverse[order] = np.repeat(np.arange(len(runs) - 1, dtype=np.int32), np.diff(runs))
    return (
        sorted_keys[runs[:-1]],
        np.diff(lengths_to_offsets(values[order])[runs]),
        inverse,
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def get_binary_buffers(strings: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a binary array, which must be newly built (not sliced) and have no nulls."""
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    return np.frombuffer(strings.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def iter_balanced_slices(
    values: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split an array of strings or integer lists into slices of roughly equal byte size.

    Values are never split, so a slice may exceed ``max_bytes`` by up to one value.
    """
    sizes = (
        pc.multiply(pc.list_value_length(values), 4)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy() + 1)
    boundaries = run_offsets(
        offsets[:-1] * -(-offsets[-1] // max_bytes) // max(offsets[-1], 1)
    ).tolist()
    return (slice(start, end) for start, end in zip(boundaries, boundaries[1:]))
