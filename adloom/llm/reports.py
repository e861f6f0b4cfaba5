"""Row-level reports that run each corpus operator over a full table with its production settings.

Reports contain digests instead of text, token ids and payloads so that runs are cheap to compare.
"""

from __future__ import annotations

import os
from datetime import datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    substring_index,
    transform,
)

from adloom.llm.bpe import encode_and_decode, read_vocabulary
from adloom.llm.columns import text_or_empty
from adloom.llm.decontamination import find_contamination
from adloom.llm.embedding_dedup import find_embedding_duplicates
from adloom.llm.jaccard_join import find_near_duplicate_groups
from adloom.llm.line_dedup import drop_repeated_lines
from adloom.llm.lm_scoring import score_documents
from adloom.llm.quality import fit_quality_model, score_quality
from adloom.llm.secrets import SECRET_PATTERNS, scan_secrets
from adloom.llm.sharding import assign_shards
from adloom.llm.warc import read_archives, write_archives
from adloom.plans.defaults import AS_OF
from adloom.sources.scratch import output_folder
from adloom.sources.tables import Source, load

NUM_SHARDS = 24
RECORD_OVERHEAD = 8


def default_rank_file() -> str:
    """Return the path to the 50,000-token byte-level vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def embedding_near_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Report each embedding's same-label matches (cosine similarity >= 0.93), duplicate group and keep flag."""
    return find_embedding_duplicates(load(spark, source, "embeddings"), min_cosine=0.93)


def token_round_trip(
    spark: SparkSession, source: Source, rank_file: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids (little-endian uint32) and decoded text."""
    tokenized = encode_and_decode(
        load(spark, source, "documents"),
        read_vocabulary(rank_file or default_rank_file()),
    )
    token_count = size("token_ids").cast("long")
    decoded_digest = sha2("decoded", 256)
    return tokenized.select(
        "doc_id",
        token_count.alias("n_tokens"),
        "ids_sha256",
        decoded_digest.alias("decoded_sha256"),
    )


def repeated_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Report the number of boilerplate lines dropped from each document and a digest of the remaining text."""
    cleaned = drop_repeated_lines(
        load(spark, source, "documents"), min_documents=3, min_length=20
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def shard_layout(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's shard and slot, balancing shards by bytes and keeping identical texts adjacent."""
    records = load(spark, source, "documents").select(
        "doc_id",
        "text",
        (octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    sharded = assign_shards(
        records, NUM_SHARDS, key=col("text"), identity=col("doc_id"), size=col("size")
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def shingle_components(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's near-duplicate group, using a Jaccard threshold of 0.9 on 3-word shingles."""
    groups = find_near_duplicate_groups(
        load(spark, source, "documents"), shingle_words=3, similarity=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def language_model_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's probability under a trigram model trained on an 80% split of the corpus."""
    return score_documents(
        load(spark, source, "documents"),
        held_out=crc32(col("doc_id").cast("string")) % 5 == 1,
    )


def benchmark_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and a digest of the matched items."""
    overlap = find_contamination(
        load(spark, source, "documents"), load(spark, source, "benchmark"), window=10
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def secret_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Report counts and a digest of each document's pattern-matched secrets, plus all findings as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(load(spark, source, "documents")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's probability of being high quality and its keep flag."""
    docs = load(spark, source, "documents")
    return score_quality(docs, fit_quality_model(docs)).select(
        "doc_id", "quality", "keep"
    )


def archive_round_trip(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages and report each record read back, recomputing payload size and digest for responses."""
    folder = output_folder(spark, output_dir)
    write_archives(
        load(spark, source, "pages"),
        folder,
        datetime.combine(AS_OF, time()),
        min_revisit_bytes=1000,
    )
    return read_archives(spark, folder).select(
        "page_id",
        coalesce(length("payload"), "stated_bytes").alias("payload_bytes"),
        coalesce(sha1("payload"), substring_index("stated_digest", ":", -1)).alias(
            "payload_digest"
        ),
        "record_type",
        "refers_to",
    )
