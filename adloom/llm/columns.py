"""Column expressions and row-preserving joins shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from adloom.llm.kernels.arrays import SLICE_BYTES, iter_balanced_slices
from adloom.llm.kernels.memory import release_unused_memory

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Documents are much larger than their fixed-width result rows, so it pays to broadcast up to this many results.
MAX_BROADCAST_ROWS = 500_000


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), func)[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. For pure ASCII text, use ``lower``, which is equivalent and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def sliced_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each batch in slices, so memory use scales with the slice size."""

    @arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            release_unused_memory()
            for row_slice in iter_balanced_slices(batch, max_bytes):
                yield func(batch[row_slice])

    # Spark would re-evaluate a deterministic UDF for every column and filter that uses its result.
    return apply_to_slices.asNondeterministic()


def document_key_columns() -> dict[str, Column]:
    """Return a composite key that distinguishes documents even when ``doc_id`` is duplicated or null."""
    return {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, overwriting existing columns with the same names."""
    tmp_col = unique_column_name(df, "_fields")
    tmp_df = df.withColumn(tmp_col, struct)
    return tmp_df.withColumns(
        {name: col(tmp_col)[name] for name in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count allows. Expects a materialized DataFrame of narrow, fixed-width rows."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def left_join_as_struct(
    left: DataFrame, right: DataFrame, keys: Mapping[str, Column], struct_col: str
) -> DataFrame:
    """Left join each row to its single match in ``right``, added as the struct ``struct_col`` (null if unmatched).

    ``keys`` maps join key columns in ``right`` to expressions over ``left``, compared with null-safe equality.
    Nesting the right-side columns in a struct avoids name collisions with the columns of ``left``.
    """
    struct_df = right.select(F.struct(*right.columns).alias(struct_col))
    return left.join(
        struct_df,
        [expr.eqNullSafe(col(struct_col)[name]) for name, expr in keys.items()],
        "left",
    )
