"""String normalization and missing-value checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    collect_set,
    lit,
    lower,
    sort_array,
    trim,
)

from adloom.functions.columns import ColumnOrName, as_column

UNKNOWN = "Unknown"
LIST_SEPARATOR = " / "


def is_present(text: ColumnOrName) -> Column:
    """Check whether a string is neither null nor empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is empty or contains only ASCII whitespace."""
    return btrim(text, lit(" \t\n\r\f\v")) == ""


def label(text: ColumnOrName, default: str = UNKNOWN) -> Column:
    """Trim a string for display and replace null with ``default``. Empty strings stay empty."""
    return coalesce(trim(text), lit(default))


def normalize_keyword(text: ColumnOrName) -> Column:
    """Trim and lowercase a keyword for comparison."""
    return lower(trim(text))


def join_sorted(values: Column, separator: str = LIST_SEPARATOR) -> Column:
    """Sort an array of strings by code point and join them with ``separator``."""
    return array_join(sort_array(values), separator)


def distinct_value_list(text: ColumnOrName, separator: str = LIST_SEPARATOR) -> Column:
    """Aggregate a group's distinct values into a sorted, delimited string."""
    return join_sorted(collect_set(text), separator)
