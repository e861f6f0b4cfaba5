"""Write data to client warehouse tables."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from adloom.functions.columns import named
from adloom.functions.times import format_seconds, from_epoch_micros, strict_timestamp
from adloom.operators.joins import lookup_join
from adloom.sources.scratch import materialize, release
from adloom.sources.tables import Table

# Log columns known to contain dates or timestamps, regardless of their names.
TIME_COLUMNS = (
    "request_time",
    "request_date",
    "request_hour",
    "timestamp",
    "ltconv_start_time",
    "ltconv_end_time",
    "email_event_timestamp",
    "email_sent_timestamp",
    "local_visit_timestamp",
    "stats_click_time",
    "stats_imp_time",
)
# String and numeric columns are treated as timestamps if more than this percentage of all rows parse.
MIN_PARSED_PERCENT = 70

_TIME_NAME = re.compile(r"\b(time|date|timestamp)\b|_(time|date)$")
_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def is_time_like(name: str, known: Collection[str] = TIME_COLUMNS) -> bool:
    """Return whether a column name indicates a date or timestamp. ``lifetime`` and ``update`` do not match."""
    return name.lower() in known or _TIME_NAME.search(name.lower()) is not None


def _as_time(field: StructField) -> Column | None:
    if isinstance(field.dataType, _TIME_TYPES):
        return named(field.name).cast("timestamp_ntz")
    if isinstance(field.dataType, StringType):
        return strict_timestamp(named(field.name))
    if isinstance(field.dataType, NumericType):
        return from_epoch_micros(named(field.name))
    return None


def normalize_time_columns(
    df: DataFrame, exclude: Collection[str] = (), known: Collection[str] = TIME_COLUMNS
) -> DataFrame:
    """Format time-like columns as ``yyyy-MM-dd HH:mm:ss`` strings.

    A string or epoch-microsecond column is converted only if its parse rate exceeds ``MIN_PARSED_PERCENT``.
    Otherwise its original values are cast to string, so the table's schema is stable across loads.
    All parse rates are computed in a single aggregation.
    """
    fields = [
        f
        for f in df.schema.fields
        if is_time_like(f.name, known) and f.name not in exclude
    ]
    timestamps = {
        f.name: timestamp for f in fields if (timestamp := _as_time(f)) is not None
    }
    columns_to_check = [
        f.name
        for f in fields
        if f.name in timestamps and not isinstance(f.dataType, _TIME_TYPES)
    ]
    string_columns = {
        name: format_seconds(timestamp) for name, timestamp in timestamps.items()
    }
    if columns_to_check:
        row_count, *parsed_counts = df.agg(
            count("*"), *[count(timestamps[name]) for name in columns_to_check]
        ).first()
        for name, parsed_count in zip(columns_to_check, parsed_counts):
            if parsed_count * 100 <= row_count * MIN_PARSED_PERCENT:
                string_columns[name] = named(name).cast("string")
    return df.withColumns(string_columns)


def write_table(
    df: DataFrame,
    table: Table,
    overwrite: bool = False,
    sample: bool = False,
    normalize_times: bool = True,
) -> None:
    """Append to a table, creating it if needed. Overwrite it instead if ``overwrite`` or ``sample`` is set."""
    output_df = normalize_time_columns(df) if normalize_times else df
    table.write(output_df, "overwrite" if overwrite or sample else "append")


def write_once(
    df: DataFrame, table: Table, keys: Sequence[str], sample: bool = False
) -> None:
    """Write rows idempotently, so a rerun does not duplicate the rows for any combination of ``keys``.

    Path-based tables are partitioned by ``keys``, and matching partitions are overwritten. Catalog and database
    tables do not support row-level deletes here, so only rows with new keys are appended. A ``sample`` overwrites
    the whole table. In catalog and database tables it is marked with null keys, so the first real load replaces it.
    """
    if table.path and not table.name:
        writer = (
            df.write.format(table.format)
            .options(**table.options)
            .mode("overwrite")
            .partitionBy(*keys)
        )
        writer.option("partitionOverwriteMode", "static" if sample else "dynamic").save(
            table.path
        )
    elif sample:
        table.write(
            df.withColumns({key: when(lit(False), col(key)) for key in keys}),
            "overwrite",
        )
    else:
        table.write(df.limit(0), "append")
        existing_keys_df = materialize(
            table.read(df.sparkSession).select(*keys).dropna().distinct()
        )
        table.write(
            lookup_join(df, existing_keys_df, keys, "anti"),
            "overwrite" if existing_keys_df.isEmpty() else "append",
        )
        release(existing_keys_df)


def cast_columns_to_string(df: DataFrame) -> DataFrame:
    """Cast all columns to string, replacing nulls with empty strings.

    Floating-point values are formatted without scientific notation unless that would lose precision.
    """

    def to_string(name: str, dtype: str) -> Column:
        value = named(name).cast("string")
        if dtype in ("double", "float"):
            fixed_point = regexp_replace(
                format_string("%.18f", named(name)), r"(?<=[0-9])0+\z", ""
            )
            is_lossless = fixed_point.try_cast("double") == named(name)
            value = when(value.contains("E") & is_lossless, fixed_point).otherwise(
                value
            )
        return coalesce(value, lit("")).alias(name)

    return df.select(*[to_string(name, dtype) for name, dtype in df.dtypes])


def write_string_table(df: DataFrame, table: Table) -> None:
    """Cast all columns to string and overwrite the table, creating it if needed."""
    table.write(cast_columns_to_string(df), "overwrite")
