"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards of a few megabytes, builds a word-level FM-index per shard, and searches
it for all benchmark phrases. The corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    col,
    length,
    lit,
    octet_length,
    pmod,
    size,
    split,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from adloom.llm.columns import evaluate_once, unique_column_name, with_struct_fields
from adloom.llm.kernels.arrays import (
    SLICE_BYTES,
    iter_balanced_slices,
    expand_ranges,
    run_offsets,
)
from adloom.llm.kernels.fm_index import FMIndex
from adloom.llm.kernels.words import ASCII_NON_ALPHANUMERIC, Words, split_words
from adloom.sources.scratch import materialize, release

_SPAN_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("first_word", "end_word", "start", "end")]
)
_FINDINGS_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)
_TERMINATOR, _SEPARATOR, _FIRST_WORD = range(3)


class _Phrases(NamedTuple):
    """Distinct benchmark n-grams as rows of ``vocabulary`` indices, with their lengths and source item IDs."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    items: pa.ListArray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SLICE_BYTES,
    benchmark_bytes: int = 4 << 20,
) -> DataFrame:
    """Find spans of ``text`` that match ``window`` consecutive words of a benchmark item (``item_id``, ``text``).

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. An item with at least one
    word but fewer than ``window`` counts as one n-gram. The following columns are added or overwritten:

    ``n_words``, ``n_hit``  the document's word count, and the number of words covered by a matching n-gram
    ``items``               the IDs of the matched items, as sorted strings
    ``spans``               the merged match spans, as word and code point offsets with exclusive ends

    The benchmark is broadcast in blocks of about ``benchmark_bytes`` of text, with one pass per block.

    * Null or empty text has no words, and matches never cross document boundaries.
    * Documents larger than ``shard_bytes`` are indexed whole. IDs and duplicates in ``docs`` do not affect matching.
    * Benchmark items are deduplicated. An item with a null ID still matches but is omitted from ``items``.
    * An empty benchmark produces no matches, and an empty input produces an empty result.
    """
    findings_col = unique_column_name(docs, "_findings")
    findings_type = from_arrow_type(_FINDINGS_TYPE)
    annotated = checkpoint = docs.withColumn(
        findings_col, lit(None).cast(findings_type)
    )
    for block_idx, items in enumerate(
        _iter_benchmark_blocks(benchmark, benchmark_bytes)
    ):
        if block_idx:
            annotated = materialize(annotated)
            release(checkpoint)
            checkpoint = annotated
        phrases = docs.sparkSession.sparkContext.broadcast(
            tuple(_extract_phrases(items, window))
        )
        annotated = annotated.withColumn(
            findings_col, _make_scan_udf(phrases, shard_bytes)("text", findings_col)
        )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return (
        with_struct_fields(annotated, col(findings_col))
        .drop(findings_col)
        .withColumn("n_hit", n_hit)
    )


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each span in ``text`` with ``replacement``. Text without spans is unchanged."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(text))

    def rebuild_text(chars: Column) -> Column:
        segments = zip_with(
            starts,
            ends,
            lambda start, end: array_join(F.slice(chars, start + 1, end - start), ""),
        )
        return array_join(segments, replacement)

    return when(
        size(spans) > 0, evaluate_once(split(text, ""), rebuild_text)
    ).otherwise(text)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    n_blocks = max(
        1,
        math.ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / block_bytes
        ),
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    return (
        items.where(col("text").isNotNull() & (block_id == i)).toArrow()
        for i in range(n_blocks)
    )


def _extract_phrases(items: pa.Table, window: int) -> _Phrases:
    words = split_words(items["text"], ASCII_NON_ALPHANUMERIC)
    word_ids, vocabulary = pd.factorize(words.hashes())
    word_counts = words.counts()
    ngram_counts = np.where(word_counts > 0, np.maximum(word_counts - window + 1, 1), 0)
    item_indices = np.repeat(np.arange(len(word_counts)), ngram_counts)
    pos = expand_ranges(words.offsets[:-1], ngram_counts)[:, None] + np.arange(window)
    ngrams = np.where(
        pos < words.offsets[item_indices + 1, None], word_ids.take(pos, mode="clip"), -1
    ).astype(np.int32)
    order = np.lexsort(ngrams.T)
    group_offsets = run_offsets(*ngrams[order].T)
    distinct_ngrams = ngrams[order[group_offsets[:-1]]]
    item_ids = pa.ListArray.from_arrays(
        group_offsets, items["item_id"].combine_chunks().take(item_indices[order])
    )
    return _Phrases(
        vocabulary, distinct_ngrams, (distinct_ngrams >= 0).sum(axis=1), item_ids
    )


def _make_scan_udf(phrases: Broadcast, shard_bytes: int) -> Callable[..., Column]:
    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan(texts: pa.Array, previous_findings: pa.Array) -> pa.Array:
        findings = [
            row or {"items": [], "spans": []} for row in previous_findings.to_pylist()
        ]
        for shard in iter_balanced_slices(texts, shard_bytes):
            _search_shard(
                split_words(texts[shard], ASCII_NON_ALPHANUMERIC),
                _Phrases(*phrases.value),
                findings[shard],
            )
        return pa.array(findings, _FINDINGS_TYPE)

    # Prevent predicate pushdown of filters on the result, which would build the index twice.
    return scan.asNondeterministic()


def _search_shard(words: Words, phrases: _Phrases, findings: list[dict]) -> None:
    """Index and search one shard, merging the matches into each document's ``findings`` in place."""
    word_ids, vocabulary = pd.factorize(words.hashes())
    index = FMIndex(
        np.append(
            np.insert(word_ids + _FIRST_WORD, words.offsets[1:], _SEPARATOR),
            _TERMINATOR,
        )
    )
    local_ids = pd.Index(vocabulary).get_indexer(phrases.vocabulary)
    first_rows, match_counts = index.search(
        np.where(local_ids < 0, -1, local_ids + _FIRST_WORD)[phrases.words],
        phrases.lengths,
    )
    positions = index.locate(expand_ranges(first_rows, match_counts))

    order = np.argsort(positions)
    positions = positions[order]
    phrase_ids = np.repeat(np.arange(len(match_counts)), match_counts)[order]
    doc_indices = (
        np.searchsorted(
            words.offsets + np.arange(len(words.offsets)), positions, "right"
        )
        - 1
    )
    for row, word_count in zip(findings, words.counts().tolist()):
        row["n_words"] = word_count
    group_offsets = run_offsets(doc_indices)
    for start, end in zip(group_offsets, group_offsets[1:]):
        doc_idx = doc_indices[start]
        matched_ids = phrase_ids[start:end]
        row, match_starts = (
            findings[doc_idx],
            positions[start:end] - doc_idx - words.offsets[doc_idx],
        )
        item_ids = (
            phrases.items.take(np.unique(matched_ids)).flatten().drop_null().to_pylist()
        )
        row["items"] = sorted({*row["items"], *item_ids})
        prev_spans = [(span["first_word"], span["end_word"]) for span in row["spans"]]
        merged = _merge_spans(
            [
                *prev_spans,
                *zip(
                    match_starts.tolist(),
                    (match_starts + phrases.lengths[matched_ids]).tolist(),
                ),
            ]
        )
        row["spans"] = list(_add_code_point_offsets(words, doc_idx, merged))


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _add_code_point_offsets(
    words: Words, doc_idx: int, spans: list[list[int]]
) -> Iterator[dict]:
    byte_offset, end = words.origins[doc_idx], 0
    for first_word, end_word in spans:
        first_byte = words.starts[words.offsets[doc_idx] + first_word]
        start = end + len(words.data[byte_offset:first_byte].decode(errors="replace"))
        byte_offset = words.ends[words.offsets[doc_idx] + end_word - 1]
        end = start + len(words.data[first_byte:byte_offset].decode(errors="replace"))
        yield {
            "first_word": first_word,
            "end_word": end_word,
            "start": start,
            "end": end,
        }
