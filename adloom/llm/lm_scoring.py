"""Score documents with an n-gram language model trained on the corpus itself.

N-grams are not pruned, so the model grows with the corpus and stays distributed. Each block of documents receives
the corpus-wide counts of its own n-grams, builds only the reachable automaton states, and is scored in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit

from adloom.llm.corpus_counts import (
    Block,
    count_corpus_words,
    eager_shuffle_cleanup,
    key_mask,
    map_with_totals,
    deserialize_blocks,
    materialize_blocks,
)
from adloom.llm.kernels.arrays import SLICE_BYTES, run_sums
from adloom.llm.kernels.automaton import (
    BackoffAutomaton,
    NGrams,
    Smoothing,
    length_bits,
    token_keys,
)
from adloom.sources.scratch import scratch_scope

_SCORE_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double
"""


def score_documents(
    docs_df: DataFrame,
    held_out: Column,
    order: int = 3,
    novelty: float = 20.0,
    spare_bits: int = 20,
    block_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Train an n-gram model on the documents that are not ``held_out``, then score all documents.

    Texts are split on ASCII whitespace, ASCII letters are lowercased, and an end token is appended. Tokens are
    identified by hashes of over 60 bits. Higher-order n-grams use shorter hashes, sized for a collision rate of one
    in 2 ** ``spare_bits``. See ``kernels.automaton.Smoothing`` for ``novelty``. Output columns:

    ``doc_id``, ``held_out``
    ``n_tokens``, ``n_known``  total and in-vocabulary token counts
    ``train_tokens``           total token count of the training documents
    ``base_score``             log10 probability under a unigram model
    ``score``, ``perplexity``  log10 probability and per-token perplexity under the n-gram model

    * A null or empty text contains only the end token. Long texts are not truncated.
    * A null ``held_out`` is treated as false. Rows with duplicate or null IDs are still trained on and scored.
    * With no training data, all tokens are out of vocabulary and both scores are 0.
    * Other columns are ignored, and empty input produces an empty result.
    """
    if not 1 <= order <= 8:
        raise ValueError("the order must be from 1 to 8")
    input_df = docs_df.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(False)).alias("held_out"),
        "text",
    )
    with scratch_scope() as keep, eager_shuffle_cleanup(docs_df.sparkSession):
        blocks_df = materialize_blocks(input_df, block_bytes)
        scored_df = keep(
            _score_blocks(
                blocks_df,
                order,
                Smoothing(*_count_training_tokens(blocks_df, order), novelty),
                spare_bits,
            )
        )
    return scored_df.withColumn(
        "perplexity", F.pow(10, -col("score") / col("n_tokens"))
    )


def _score_blocks(
    blocks_df: DataFrame, order: int, smoothing: Smoothing, spare_bits: int
) -> DataFrame:
    expected_keys = count_corpus_words(blocks_df) << length_bits(order)
    mask = key_mask(expected_keys, spare_bits)

    def count_ngrams(length: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
        return NGrams(block.hashes, block.offsets, order, mask).count(
            length, _is_training(block)
        )

    def score_block(block: Block, totals: np.ndarray) -> pa.Table:
        ngrams = NGrams(block.hashes, block.offsets, order, mask)
        ngram_ids = ngrams.numbered()
        offsets = ngrams.offsets
        unigram_counts = totals[ngram_ids[0]]
        log_probs = BackoffAutomaton(ngram_ids, totals, smoothing).traverse(
            ngram_ids[0]
        )
        return pa.table(
            {
                "doc_id": block.rows["doc_id"],
                "held_out": block.rows["held_out"],
                "n_tokens": np.diff(offsets),
                "n_known": run_sums(unigram_counts[1:] > 0, offsets),
                "train_tokens": np.full(block.rows.num_rows, smoothing.tokens),
                "base_score": run_sums(
                    np.log10(smoothing.token_probability(unigram_counts[1:])), offsets
                ),
                "score": run_sums(log_probs[1:], offsets),
            }
        )

    counters = [partial(count_ngrams, length) for length in range(1, order + 1)]
    return map_with_totals(
        blocks_df, counters, score_block, _SCORE_SCHEMA, expected_keys
    )


def _is_training(block: Block) -> np.ndarray:
    return ~block.rows["held_out"].to_numpy(zero_copy_only=False)


def _count_training_tokens(blocks_df: DataFrame, order: int) -> tuple[int, int]:
    """Return the total token count and vocabulary size of the training documents."""

    def count_block_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            block for batch in batches for block in deserialize_blocks(batch)
        ):
            train_mask = np.repeat(_is_training(block), np.diff(block.offsets) + 1)
            codes, unique_tokens = pd.factorize(
                token_keys(block.hashes, block.offsets, order)[1:][train_mask].view(
                    np.int64
                )
            )
            yield pa.record_batch({"token": unique_tokens, "count": np.bincount(codes)})

    counts_df = blocks_df.mapInArrow(count_block_tokens, "token long, count long")
    num_tokens, vocab_size = counts_df.agg(
        F.sum("count"), count_distinct("token")
    ).first()
    return num_tokens or 0, vocab_size
