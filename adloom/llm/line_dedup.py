"""Remove boilerplate by deduplicating lines across documents, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from adloom.llm.columns import (
    WHITE_SPACE,
    left_join_as_struct,
    document_key_columns,
    evaluate_once,
    lower_ascii,
    unique_column_name,
    text_or_empty,
)
from adloom.operators.joins import lookup_join
from adloom.sources.scratch import materialize, release

_LINE_KEY_COLUMNS = ["key_high", "key_low"]


def drop_repeated_lines(
    docs_df: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Drop lines that occur in at least ``min_documents`` documents, except in the one with the largest ``doc_id``.

    Texts are split on ``\\n``. Lines are compared by a 128-bit hash after trimming whitespace and lowercasing
    ASCII letters. Lines with fewer than ``min_length`` code points after trimming are always kept.

    Return every row with ``text`` rebuilt from the remaining lines, plus ``n_lines`` (the original line count)
    and ``n_dropped``, which overwrite existing columns with those names. Other columns pass through.

    * A null or empty text counts as one empty line and is unchanged. A text with all lines dropped becomes empty.
    * Rows with the same ID count as one document, but each is rebuilt from its own text. A null ID sorts lowest.
    * Texts are never truncated, and empty input produces an empty result.
    """
    drop_positions_df = _find_positions_to_drop(docs_df, min_documents, min_length)
    match_col = unique_column_name(docs_df, "_found")
    lines_col = unique_column_name(docs_df, "_lines")
    drop_positions = col(match_col)["positions"]

    def rebuild_text(all_lines: Column) -> Column:
        keep_positions = array_except(
            sequence(lit(0), size(all_lines) - 1), drop_positions
        )
        return array_join(
            transform(keep_positions, lambda position: all_lines[position]), "\n"
        )

    output_columns = {
        "text": when(drop_positions.isNull(), col("text")).otherwise(
            evaluate_once(col(lines_col), rebuild_text)
        ),
        "n_lines": size(lines_col).cast("long"),
        "n_dropped": coalesce(array_size(drop_positions), lit(0)).cast("long"),
    }
    joined_df = left_join_as_struct(
        docs_df, drop_positions_df, document_key_columns(), match_col
    ).withColumn(lines_col, _lines())
    return joined_df.withColumns(output_columns).drop(match_col, lines_col)


def _lines() -> Column:
    return split(text_or_empty(), "\n")


def _find_positions_to_drop(
    docs_df: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the line ``positions`` to drop for each affected document. Shuffles line hashes, never line text."""
    trimmed_lines = transform(_lines(), lambda line: btrim(line, lit(WHITE_SPACE)))
    hash_columns = [
        xxhash64(lit(seed), "key").alias(name)
        for seed, name in enumerate(_LINE_KEY_COLUMNS)
    ]
    occurrences_df = materialize(
        docs_df.select("doc_id", "text")
        .withColumns(document_key_columns())
        .select(
            "doc_id",
            "text_hash",
            posexplode(transform(trimmed_lines, lower_ascii)).alias("position", "key"),
        )
        .filter(length("key") >= min_length)
        .select("doc_id", "text_hash", "position", *hash_columns)
    )
    # Common lines do not cause skew: the first shuffle also partitions by document, and the second
    # receives only one partial count per line from each task.
    repeated_lines_df = materialize(
        occurrences_df.select(*_LINE_KEY_COLUMNS, "doc_id")
        .distinct()
        .groupBy(*_LINE_KEY_COLUMNS)
        .agg(count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .filter(col("documents") >= min_documents)
        .drop("documents")
    )
    drop_positions_df = materialize(
        lookup_join(occurrences_df, repeated_lines_df, _LINE_KEY_COLUMNS, "inner")
        .filter(~col("doc_id").eqNullSafe(col("keeper")))
        .groupBy("doc_id", "text_hash")
        .agg(collect_set("position").alias("positions"))
    )
    release(occurrences_df, repeated_lines_df)
    return drop_positions_df
