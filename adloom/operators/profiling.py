"""Data quality checks: missing values, duplicates, orphaned rows, row count drops and amount mismatches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    inline,
    isnan,
    lag,
    lit,
    size,
    struct,
    to_date,
    try_divide,
    when,
)

from adloom.functions.columns import any_of, named, row_fingerprint
from adloom.functions.numbers import amount_or_zero, null_to_zero
from adloom.functions.text import is_blank
from adloom.operators.joins import lookup_join, measured, repeat_rows, tiled_join

PASS, FAIL = "pass", "fail"
MAX_ROW_COUNT_DROP = 0.20
REVENUE_TOLERANCE = 1.0


def status(failed: Column) -> Column:
    return when(failed, FAIL).otherwise(PASS).alias("status")


def is_missing(name: str, dtype: str) -> Column:
    """Return a condition that matches nulls, and also NaN in floating-point columns."""
    value = named(name)
    return (
        value.isNull() | isnan(value)
        if dtype in ("double", "float")
        else value.isNull()
    )


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Count null, NaN and blank values per column in a single scan."""
    counts = [
        struct(
            lit(name).alias("column_name"),
            count_if(is_missing(name, dtype)).alias("null_rows"),
            count_if(is_blank(named(name)) if dtype == "string" else lit(False)).alias(
                "blank_rows"
            ),
        )
        for name, dtype in df.dtypes
    ]
    totals = df.agg(count("*").alias("total_rows"), array(*counts).alias("counts"))
    failed_count = col("null_rows") + col("blank_rows")
    return totals.select("total_rows", inline("counts")).select(
        "column_name",
        "total_rows",
        "null_rows",
        "blank_rows",
        failed_count.alias("failed_rows"),
        null_to_zero(try_divide(failed_count * 100, "total_rows")).alias("missing_pct"),
        status(failed_count > 0),
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys, including nulls, with their ``row_count`` and distinct row count (``versions``)."""
    counts = df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        count_distinct(row_fingerprint(df)).alias("versions"),
    )
    return counts.filter(col("row_count") > 1)


def mark_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``is_duplicate``, true for every row with a duplicate key. Key comparison is null-safe."""
    duplicate_keys = find_duplicate_keys(df, keys).select(
        *keys, lit(True).alias("is_duplicate")
    )
    return lookup_join(df, duplicate_keys, keys, nulls_match=True).fillna(
        False, ["is_duplicate"]
    )


def find_orphans(child: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return child rows with a null or unmatched foreign key, listing those columns in ``orphaned_columns``.

    ``parents`` maps each foreign key column to a table whose first column holds the valid keys. Only
    distinct keys are checked, so the child table is not shuffled unless the set of unmatched keys is very large.
    """
    keys = child.select(*parents).distinct()
    for column, parent in parents.items():
        parent_keys = parent.select(named(parent.columns[0]).alias(column)).distinct()
        keys = lookup_join(
            keys, parent_keys.withColumn(f"_known_{column}", lit(True)), column
        )
    orphaned_cols = array_compact(
        array(*[when(col(f"_known_{name}").isNull(), name) for name in parents])
    )
    orphan_keys = keys.select(*parents, orphaned_cols.alias("orphaned_columns")).filter(
        size("orphaned_columns") > 0
    )
    return lookup_join(
        child, measured(orphan_keys), list(parents), "inner", nulls_match=True
    )


def count_orphans(
    child: DataFrame, orphans: DataFrame, foreign_keys: Sequence[str]
) -> DataFrame:
    """Count child rows, orphaned rows, null keys and distinct missing keys per foreign key column."""
    key_map = create_map(
        *[
            expr
            for name in foreign_keys
            for expr in (lit(name), col(name).cast("string"))
        ]
    )
    violations = orphans.withColumn("child_column", explode("orphaned_columns"))
    violations = violations.select(
        "child_column", key_map[col("child_column")].alias("key")
    )
    row_counts = child.agg(count("*").alias("rows")).withColumn(
        "child_column", explode(lit(list(foreign_keys)))
    )
    failed_count = count_if(col("rows").isNull())
    combined = violations.unionByName(row_counts, allowMissingColumns=True)
    return combined.groupBy("child_column").agg(
        F.max("rows").alias("child_rows"),
        failed_count.alias("failed_rows"),
        (failed_count - count("key")).alias("null_key_rows"),
        count_distinct("key").alias("missing_keys"),
        status(failed_count > 0),
    )


def invalid_values(
    df: DataFrame,
    column: str,
    allowed: Sequence[str],
    reference: DataFrame | None = None,
) -> DataFrame:
    """Return each ``invalid_value`` in a column, including null, with its ``row_count``.

    A value is valid if it appears in ``allowed`` or in the single-column ``reference`` table.
    """
    value = named(column)
    grouped = df.filter(~any_of([value.isin(*allowed)])).groupBy(
        value.cast("string").alias("invalid_value")
    )
    counts = grouped.agg(count("*").alias("row_count"))
    return (
        counts
        if reference is None
        else counts.join(
            reference.toDF("invalid_value").distinct(), "invalid_value", "anti"
        )
    )


def daily_row_counts(df: DataFrame, time_col: str) -> DataFrame:
    """Return the ``row_count`` per ``snapshot_date``, excluding rows with a null timestamp."""
    grouped = df.filter(col(time_col).isNotNull()).groupBy(
        to_date(time_col).alias("snapshot_date")
    )
    return grouped.agg(count("*").alias("row_count"))


def detect_row_count_drops(
    history: DataFrame, max_drop: float = MAX_ROW_COUNT_DROP
) -> DataFrame:
    """Flag snapshots whose relative drop in ``row_count`` from the table's previous snapshot exceeds ``max_drop``."""
    row_count = col("row_count")
    previous_count = col("previous_count")
    drop_ratio = when(previous_count == 0, 0.0).otherwise(
        try_divide(previous_count - row_count, previous_count)
    )
    window = Window.partitionBy("table_name").orderBy("snapshot_date")
    return history.withColumn("previous_count", lag(row_count).over(window)).select(
        "table_name",
        "snapshot_date",
        row_count,
        previous_count,
        drop_ratio.alias("drop_share"),
        status(drop_ratio > max_drop),
        when(drop_ratio > max_drop, row_count).otherwise(0).alias("failed_rows"),
    )


def find_amount_mismatches(
    opportunities: DataFrame, billing: DataFrame, tolerance: float = REVENUE_TOLERANCE
) -> DataFrame:
    """Return reported and billed amounts that differ by more than ``tolerance``, treating missing amounts as 0.

    Every reported row is compared with every billed row for the same opportunity. Duplicates are grouped
    before the join and expanded again only for mismatches, so duplicates that reconcile cause no join fan-out.
    """
    join_key = "opportunity_id"
    opportunity_cols = [join_key, "account_id", "stage_name"]
    reported = opportunities.groupBy(
        *opportunity_cols, amount_or_zero("amount").alias("amount_reporting")
    ).agg(count("*").alias("reported_rows"))
    billed = billing.groupBy(
        join_key, amount_or_zero("amount_source").alias("amount_source")
    ).agg(count("*").alias("billed_rows"))
    unbilled = lookup_join(
        reported, billing.select(join_key).distinct(), join_key, "left_anti"
    )
    pairs = tiled_join(reported, billed, [join_key]).unionByName(
        unbilled.withColumns({"amount_source": lit(0.0), "billed_rows": lit(1)})
    )
    difference = col("amount_reporting") - col("amount_source")
    mismatches = pairs.filter(F.abs(difference) > tolerance).select(
        *opportunity_cols,
        "amount_reporting",
        "amount_source",
        difference.alias("revenue_difference"),
        (col("reported_rows") * col("billed_rows")).alias("copies"),
    )
    return repeat_rows(mismatches, "copies")
