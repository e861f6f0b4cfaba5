"""Helpers for building small test tables and comparing results row by row."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from adloom.catalog import load_statement
from adloom.sources.schemas import SCHEMAS, Schema

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    SCHEMAS["identity_graph"]["devices"]: pa.list_(
        pa.struct([("id", pa.string()), ("link_type", pa.string())])
    ),
}


def make_arrow_table(schema: str | Schema, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table using the given schema or the named input table's schema. Omitted values are null."""
    schema = SCHEMAS[schema] if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    unknown_columns = {name for record in records for name in record} - set(schema)
    assert not unknown_columns, f"not in the schema: {unknown_columns}"
    return pa.Table.from_pylist(
        records,
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]),
    )


def make_dataframe(
    spark: SparkSession, schema: str | Schema, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    table = make_arrow_table(schema, rows)
    schema = SCHEMAS[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(
        table, ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
    )


def write_tables(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def open_tables(folder: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def run_reference_query(folder: str | Path, query_name: str) -> pa.Table:
    """Run the named SQL query in DuckDB against the tables in ``folder``."""
    with open_tables(folder) as connection:
        return connection.sql(load_statement(query_name)).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing floating-point error."""
    assert [(f.name, _type_name(f.type)) for f in actual.schema] == [
        (f.name, _type_name(f.type)) for f in expected.schema
    ]
    # Sort by floating-point columns last so that rounding differences do not determine row order.
    names = [
        field.name
        for field in sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual_rows, expected_rows = (
        sorted(zip(*(t[name].to_pylist() for name in names)), key=_sort_key)
        for t in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        differences = {
            name: (a, b)
            for name, a, b in zip(names, actual_row, expected_row)
            if not _values_match(a, b)
        }
        assert not differences, f"{differences} in {dict(zip(names, expected_row))}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan as text."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _type_name(dtype: pa.DataType) -> str:
    return (
        f"list of {_type_name(dtype.value_type)}"
        if pa.types.is_list(dtype)
        else str(dtype)
    )


def _sort_key(row: tuple) -> list[tuple]:
    def key(value: object) -> tuple:
        if isinstance(value, float):
            return (2, 0.0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0, 0) if value is None else (1, value)

    return [key(value) for value in row]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b
