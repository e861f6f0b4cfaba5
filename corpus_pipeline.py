"""Convert raw documents to token IDs: filter, remove boilerplate, deduplicate, decontaminate and tokenize.

Every stage takes a session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns, even when a name collides with an operator's output column.
Empty input produces empty output, and long texts are never truncated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from adloom.llm.bpe import encode_and_decode, read_vocabulary
from adloom.llm.columns import text_or_empty
from adloom.llm.decontamination import find_contamination
from adloom.llm.jaccard_join import drop_near_duplicates
from adloom.llm.line_dedup import drop_repeated_lines
from adloom.llm.quality import fit_quality_model, score_quality
from adloom.llm.reports import default_rank_file
from adloom.sources.scratch import materialize, release
from adloom.sources.tables import load


def _apply_with_protected_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` with pass-through columns temporarily aliased so that it cannot overwrite them."""
    aliases = [
        name if name in ("doc_id", "text", "n_chars") else f"_kept_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier fitted on ``docs``. Drops null and blank texts but does not deduplicate."""
    model = fit_quality_model(docs)
    return _apply_with_protected_columns(
        docs, lambda df: score_quality(df, model).filter("keep")
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but the last, and drop documents left blank.

    ``n_chars`` is recomputed for modified texts. Rows with no lines removed, such as null texts, are unchanged.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        is_modified = col("n_dropped") > 0
        cleaned_df = drop_repeated_lines(df).filter(
            ~is_modified | col("text").rlike(r"\S")
        )
        if "n_chars" not in df.columns:
            return cleaned_df
        return cleaned_df.withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )

    return _apply_with_protected_columns(docs, deduplicate_lines)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a single row with the smallest ID per near-duplicate cluster. All null and blank texts are kept."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop entire documents that overlap a benchmark item, as the text around a question often contains its answer.

    Null and blank texts never match, and duplicate rows get the same result.
    """
    benchmark_df = load(spark, sf_dir, "benchmark")
    return _apply_with_protected_columns(
        docs, lambda df: find_contamination(df, benchmark_df).filter("n_hit = 0")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips``, which is true if the IDs decode to the original text.

    Null text is treated as empty. The new columns overwrite existing columns with the same names, and
    ``text``, ``decoded`` and ``ids_sha256`` are dropped.
    """
    decoded_df = encode_and_decode(docs, read_vocabulary(default_rank_file()))
    derived_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "round_trips": col("decoded") == text_or_empty(),
    }
    return decoded_df.withColumns(derived_columns).drop("decoded", "ids_sha256", "text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("ngram_jaccard_join", keep_one_of_each),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encode_decode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
