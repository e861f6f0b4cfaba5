"""Compute corpus-wide counts for the n-grams in each block of documents.

This is logically a group-by followed by a join, but one row per n-gram would be many times the corpus size.
Instead, n-grams are hashed and pre-aggregated per block, and each shuffled row holds all of a block's entries for
one hash range as compressed arrays. A hot n-gram costs only one entry per block, so no salting is needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from adloom.llm.kernels.arrays import (
    SLICE_BYTES,
    iter_balanced_slices,
    lengths_to_offsets,
    run_offsets,
    sum_by_key,
)
from adloom.llm.kernels.words import split_words
from adloom.session import temporary_defaults
from adloom.sources.scratch import materialize

KEYS_PER_RANGE = 1_000_000
# Each block fans out to at most 2 ** FAN_OUT_BITS rows. Finer hash ranges use intermediate aggregators ("relays"),
# which merge rows from many blocks and repartition them, so shuffled rows stay large at any corpus size.
FAN_OUT_BITS = 12

_REQUEST_SCHEMA = "asker long, range long, keys binary, counts binary"
_RESPONSE_SCHEMA = "asker long, range long, totals binary"


class Block(NamedTuple):
    """A batch of documents with word hashes instead of text. Row i has ``hashes[offsets[i]:offsets[i + 1]]``."""

    rows: pa.RecordBatch
    hashes: np.ndarray
    offsets: np.ndarray


KeyCounter = Callable[[Block], tuple[np.ndarray, np.ndarray]]


def materialize_blocks(docs: DataFrame, block_bytes: int = SLICE_BYTES) -> DataFrame:
    """Materialize whole documents in numbered blocks that stay stable across passes and retries.

    Each ``text`` is split into words once and dictionary-encoded per block, which roughly halves its size.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_balanced_slices(batch["text"], block_bytes)
        ):
            words = split_words(chunk["text"])
            sink = pa.BufferOutputStream()
            word_ids, vocabulary = pd.factorize(words.hashes())
            rows = chunk.drop_columns(["text"]).append_column(
                "words", pa.array(words.counts())
            )
            with pa.ipc.new_stream(sink, rows.schema) as writer:
                writer.write(rows)
            yield pa.record_batch(
                {
                    "words": [len(word_ids)],
                    "rows": [sink.getvalue().to_pybytes()],
                    "vocabulary": [vocabulary.tobytes()],
                    "numbers": _pack(word_ids, np.array([0, len(word_ids)])),
                }
            )

    blocks = docs.mapInArrow(
        serialize_blocks, "words long, rows binary, vocabulary binary, numbers binary"
    )
    return materialize(blocks.withColumn("block", monotonically_increasing_id()))


def deserialize_blocks(serialized: pa.RecordBatch | pa.Table) -> Iterator[Block]:
    for i in range(serialized.num_rows):
        rows = pa.ipc.open_stream(serialized["rows"][i].as_py()).read_next_batch()
        vocabulary = np.frombuffer(serialized["vocabulary"][i].as_py(), np.uint64)
        (word_ids,) = _unpack(serialized["numbers"][i : i + 1])
        yield Block(
            rows,
            vocabulary[word_ids.view(np.int64)],
            lengths_to_offsets(rows["words"].to_numpy()),
        )


def count_corpus_words(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("words")).first()[0] or 0


def key_mask(expected_keys: int, spare_bits: int) -> np.uint64:
    """Return a mask that keeps enough leading hash bits for a collision rate of one key in 2 ** ``spare_bits``."""
    bits = min(64, expected_keys.bit_length() + spare_bits)
    return np.uint64((1 << 64) - (1 << 64 - bits))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Temporarily configure Spark to delete shuffle files when a query ends instead of at garbage collection."""
    return temporary_defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def map_with_totals(
    blocks: DataFrame,
    counters: Sequence[KeyCounter],
    map_fn: Callable[[Block, np.ndarray], pa.Table],
    schema: str,
    expected_keys: int,
) -> DataFrame:
    """Apply ``map_fn(block, totals)`` to every block and return the resulting rows.

    Each counter returns a subset of a block's distinct keys, as sorted uint64 hashes, and their counts. Its keys
    must be greater than those of earlier counters. Counters run sequentially, so only one counter's keys are on
    disk at a time. ``totals`` holds the corpus-wide count for each of the block's keys, in order.
    ``expected_keys`` is used only to size the tasks.
    """
    target_bits = math.ceil(math.log2(max(expected_keys / KEYS_PER_RANGE, 2)))
    initial_bits = min(target_bits, FAN_OUT_BITS)

    def emit_requests(
        counter: KeyCounter, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, block in zip(
                batch["block"].to_pylist(), deserialize_blocks(batch)
            ):
                yield from _build_requests(
                    block_id, *counter(block), initial_bits
                ).to_batches()

    def map_block(serialized: pa.Table, responses: pa.Table) -> pa.Table:
        return map_fn(
            *deserialize_blocks(serialized), _unpack_totals(responses.sort_by("turn"))
        )

    responses_by_counter = [
        _aggregate_requests(
            blocks.mapInArrow(partial(emit_requests, counter), _REQUEST_SCHEMA),
            initial_bits,
            target_bits,
        ).withColumn("turn", lit(i))
        for i, counter in enumerate(counters)
    ]
    with eager_shuffle_cleanup(blocks.sparkSession):
        responses = reduce(DataFrame.union, map(materialize, responses_by_counter))
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(map_block, schema)
    )


def _aggregate_requests(requests: DataFrame, bits: int, target_bits: int) -> DataFrame:
    """Compute per-key totals for requests partitioned into hash ranges by the leading ``bits`` of their keys."""

    def sum_counts(group: pa.Table) -> pa.Table:
        _, totals, key_indices, offsets = _merge_request_counts(group)
        return _build_responses(group, totals[key_indices], offsets)

    if bits == target_bits:
        return requests.groupBy("range").applyInArrow(sum_counts, _RESPONSE_SCHEMA)

    next_bits = min(target_bits, bits + FAN_OUT_BITS)

    def forward_requests(group: pa.Table) -> pa.Table:
        return _build_requests(
            group["relay"][0].as_py(), *_merge_request_counts(group)[:2], next_bits
        )

    def route_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
        *_, key_indices, offsets = _merge_request_counts(group)
        return _build_responses(group, _unpack_totals(responses)[key_indices], offsets)

    n_relays = 1 << target_bits - bits
    routed = requests.withColumn(
        "relay",
        col("range") * n_relays + pmod(xxhash64("asker", "range"), lit(n_relays)),
    )
    responses = _aggregate_requests(
        routed.groupBy("relay").applyInArrow(forward_requests, _REQUEST_SCHEMA),
        next_bits,
        target_bits,
    )
    return (
        routed.groupBy("relay")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(route_responses, _RESPONSE_SCHEMA)
    )


def _build_requests(
    asker: int, keys: np.ndarray, counts: np.ndarray, bits: int
) -> pa.Table:
    range_ids = (keys >> 64 - bits).astype(np.int64)
    offsets = run_offsets(range_ids)
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    routing_columns = {
        "asker": np.full(len(offsets) - 1, asker),
        "range": range_ids[offsets[:-1]],
    }
    return pa.table(
        {
            **routing_columns,
            "keys": _pack(deltas, offsets),
            "counts": _pack(counts, offsets),
        }
    )


def _merge_request_counts(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their summed counts, each entry's index into those keys, and the row offsets."""
    keys = [np.cumsum(deltas) for deltas in _unpack(requests["keys"])]
    aggregated = sum_by_key(
        np.concatenate(keys), np.concatenate(_unpack(requests["counts"])).view(np.int64)
    )
    return *aggregated, lengths_to_offsets([len(row) for row in keys])


def _build_responses(
    requests: pa.Table, totals: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "asker": requests["asker"],
            "range": requests["range"],
            "totals": _pack(totals, offsets),
        }
    )


def _unpack_totals(responses: pa.Table) -> np.ndarray:
    return np.concatenate(
        [np.zeros(0, np.uint64), *_unpack(responses.sort_by("range")["totals"])]
    ).view(np.int64)


def _pack(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compress each segment one byte plane at a time, since some planes are all zeros and others incompressible."""
    compressor = zstandard.ZstdCompressor(level=1)
    byte_matrix = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)
    planes = [
        byte_matrix[:, i].tobytes()
        for i in range(-(-int(numbers.max(initial=1)).bit_length() // 8))
    ]

    def compress_segment(start: int, end: int) -> bytes:
        frame = compressor.compressobj(len(planes) * (end - start))
        parts = [bytes([len(planes)])]
        for plane in planes:
            parts += frame.compress(plane[start:end]), frame.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        return b"".join([*parts, frame.flush()])

    return pa.array(
        map(compress_segment, offsets.tolist(), offsets[1:].tolist()), pa.binary()
    )


def _unpack(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    segments = []
    for packed in column.to_pylist():
        planes = np.frombuffer(decompress(packed[1:]), np.uint8).reshape(packed[0], -1)
        byte_matrix = np.zeros((planes.shape[1], 8), np.uint8)
        for i, plane in enumerate(planes):
            byte_matrix[:, i] = plane
        segments.append(byte_matrix.view("<u8")[:, 0])
    return segments
