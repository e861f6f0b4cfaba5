"""Helpers for column references, schema validation and row fingerprints."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

ColumnOrName = Column | str


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, even if a client-supplied name contains dots or backticks."""
    return col(_quote_identifier(name))


def require_columns(
    df: DataFrame, columns: Iterable[str], input_name: str = "input"
) -> None:
    """Fail fast with a ``SchemaError`` listing any required columns missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise SchemaError(f"{input_name} lacks required columns: {', '.join(missing)}")


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if any condition is true, otherwise false. The result is never null."""
    result = lit(False)
    for condition in conditions:
        result = result | condition
    return coalesce(result, lit(False))


def row_fingerprint(df: DataFrame, ignore: Iterable[str] = ()) -> Column:
    """Compute a 128-bit hash of each row, treating null as equal to null and NaN as equal to NaN.

    Shuffling the hash instead of a wide row makes duplicate detection cheap. The probability of
    any collision among a trillion rows is about one in 10^15.
    """
    ignored = set(ignore)
    # xxhash64 skips nulls, so prefix each value with a null indicator.
    hash_args = ", ".join(
        f"{_quote_identifier(name)} IS NULL, {_quote_identifier(name)}"
        for name in df.columns
        if name not in ignored
    )
    return expr(
        f"named_struct('high', xxhash64(1, {hash_args}), 'low', xxhash64(2, {hash_args}))"
    )
