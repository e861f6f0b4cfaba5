"""Byte-level byte-pair encoding (BPE) and decoding of whole corpora, without a shuffle."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from adloom.llm.columns import sliced_udf, with_struct_fields
from adloom.llm.kernels.arrays import (
    get_binary_buffers,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)
from adloom.llm.kernels.pieces import character_classes, pretokenize
from adloom.llm.kernels.transducer import Transducer, compile_merges
from adloom.llm.kernels.utf8 import decode_utf8_stream

# Cap the vocabulary size because it is broadcast. The largest public vocabularies are a tenth of this limit.
MAX_VOCABULARY_BYTES = 32 << 20
DECODE_CHUNK = 4096
# Encoding uses about 45 bytes of working memory per byte of text.
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: the token-to-rank mapping and merge rules. A token's rank is also its ID."""

    ranks: Mapping[bytes, int]
    merges: Mapping[int, tuple[int, int]]

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        if sum(len(token) + 8 for token in ranks) > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"a vocabulary may hold at most {MAX_VOCABULARY_BYTES} bytes"
            )
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("ranks must count from 0 without gaps")
        return cls(dict(ranks), compile_merges(ranks))


@lru_cache(maxsize=4)
def read_vocabulary(path: str) -> Vocabulary:
    """Load and compile a local file with one base64 token and rank per line. Only the driver needs the file."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return Vocabulary.from_ranks(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


class _Codec:
    """Per-worker encoder and decoder holding the transducer and lookup tables for one vocabulary."""

    def __init__(
        self, ranks: Mapping[bytes, int], merges: Mapping[int, tuple[int, int]]
    ):
        self._transducer = Transducer(ranks, merges)
        self._classes = character_classes()
        self._spellings = pa.array([*sorted(ranks, key=ranks.get), "\ufffd".encode()])

    def encode(self, texts: pa.Array) -> pa.Array:
        pretokens = pretokenize(texts, self._classes)
        dict_encoded = pretokens.values.dictionary_encode()
        tokens = self._transducer.encode(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return list_array(tokens.values, tokens.offsets.take(pretokens.offsets))

    def decode(self, token_lists: pa.Array, chunk: int = DECODE_CHUNK) -> pa.Array:
        unknown_id = pa.scalar(len(self._spellings) - 1, pa.uint32())
        ids = pc.min_element_wise(token_lists.flatten().view(pa.uint32()), unknown_id)
        data, token_starts = get_binary_buffers(self._spellings.take(ids))
        offsets = lengths_to_offsets(
            pc.list_value_length(token_lists).fill_null(0).to_numpy()
        ).tolist()

        def decode_row(start_token: int, end_token: int) -> str:
            bounds = token_starts[[*range(start_token, end_token, chunk), end_token]]
            return "".join(
                decode_utf8_stream(
                    data[start:stop].tobytes()
                    for start, stop in zip(bounds, bounds[1:])
                )
            )

        return pa.array(map(decode_row, offsets, offsets[1:]), pa.string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        tokens = self.encode(texts)
        ids, offsets = flatten_lists(tokens)
        ids_per_doc = (
            ids[start:end].astype("<u4") for start, end in zip(offsets, offsets[1:])
        )
        digests = pa.array(
            [hashlib.sha256(token_ids).hexdigest() for token_ids in ids_per_doc]
        )
        return pa.StructArray.from_arrays(
            [tokens, digests, self.decode(tokens)],
            ["token_ids", "ids_sha256", "decoded"],
        )


def _make_codec_udf(
    df: DataFrame,
    vocabulary: Vocabulary,
    codec_fn: Callable[[_Codec, pa.Array], pa.Array],
    return_type: str,
) -> Callable[..., Column]:
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        {"ranks": vocabulary.ranks, "merges": vocabulary.merges}
    )

    def apply_codec(values: pa.Array) -> pa.Array:
        # Workers cache broadcast values, so storing the codec there reuses transducer arcs built by earlier tasks.
        worker_cache = broadcast_vocab.value
        if "codec" not in worker_cache:
            worker_cache["codec"] = _Codec(
                worker_cache["ranks"], worker_cache["merges"]
            )
        return codec_fn(worker_cache["codec"], values)

    return sliced_udf(apply_codec, return_type, _SLICE_BYTES)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` into a ``token_ids`` column. Special token strings are treated as ordinary text.

    Each match of ``kernels.pieces.SPLIT_PATTERN`` is encoded independently by the lazily determinized transducer.

    Document IDs, duplicate rows and other columns do not affect the encoding. An existing ``token_ids`` column is
    overwritten. Null or empty text produces no tokens, and an empty input produces an empty result. Runtime is
    linear in the text length, even for a single long word.
    """
    return docs.withColumn(
        "token_ids",
        _make_codec_udf(docs, vocabulary, _Codec.encode, "array<int>")("text"),
    )


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, chunk: int = DECODE_CHUNK
) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, streaming ``chunk`` tokens at a time.

    A null or empty list decodes to an empty string. Invalid UTF-8 bytes and null or out-of-vocabulary IDs
    become U+FFFD. An existing ``decoded`` column is overwritten.
    """
    decode_udf = _make_codec_udf(
        df,
        vocabulary,
        lambda codec, token_lists: codec.decode(token_lists, chunk),
        "string",
    )
    return df.withColumn("decoded", decode_udf(col("token_ids").try_cast("array<int>")))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_tokens`` in a single pass for round-trip validation.

    Also adds or overwrites ``ids_sha256``, the digest of the token IDs as little-endian unsigned 32-bit integers.
    """
    schema = "token_ids array<int>, ids_sha256 string, decoded string"
    return with_struct_fields(
        docs, _make_codec_udf(docs, vocabulary, _Codec.round_trip, schema)("text")
    )
