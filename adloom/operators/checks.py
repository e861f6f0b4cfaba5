"""Declarative pass/fail data quality checks that run as a single Spark plan."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    count_if,
    datediff,
    format_string,
    inline,
    lit,
    max_by,
    struct,
    to_date,
    try_divide,
    when,
)

from adloom.functions.columns import named
from adloom.functions.numbers import null_to_zero, total
from adloom.operators.entities import select_entity_kind
from adloom.operators.profiling import (
    MAX_ROW_COUNT_DROP,
    PASS,
    REVENUE_TOLERANCE,
    daily_row_counts,
    find_orphans,
    invalid_values,
    is_missing,
    find_amount_mismatches,
    profile_missing_values,
    find_duplicate_keys,
    detect_row_count_drops,
    status,
)
from adloom.sources.tables import rebuild_table

Tables = Mapping[str, DataFrame]
MAX_AGE_DAYS = 2


def _build_check_result(
    failed_rows: Column, template: str, *values: Column, failed: Column | None = None
) -> Column:
    """Build the ``finding`` struct, formatting ``template`` with ``values``. By default, any failed row fails the check."""
    return struct(
        status(failed_rows > 0 if failed is None else failed),
        failed_rows.cast("bigint").alias("failed_rows"),
        format_string(template, *values).alias("detail"),
    ).alias("finding")


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality check on one table column. Subclass it to add a check type."""

    name: ClassVar[str]
    table: str
    column: str

    def needs(self) -> list[tuple[str, str]]:
        """Return the (table, column) pairs that the check requires."""
        return [(self.table, self.column)]

    @abstractmethod
    def run(self, tables: Tables, as_of: date) -> DataFrame:
        """Return a single row with a ``finding`` struct of status, failed row count and detail."""


@dataclass(frozen=True)
class AggregateCheck(Check):
    """A check defined as one aggregate expression, so that all such checks on a table share a single scan."""

    @abstractmethod
    def finding(self, df: DataFrame, as_of: date) -> Column:
        """Return the aggregate expression that computes ``finding`` over the table."""

    def run(self, tables: Tables, as_of: date) -> DataFrame:
        return tables[self.table].agg(self.finding(tables[self.table], as_of))


@dataclass(frozen=True)
class RowCheck(Check):
    """A row-level check that exposes its failing rows so they can be exported for remediation."""

    detail: ClassVar[str]

    @abstractmethod
    def failing_rows(self, tables: Tables) -> DataFrame:
        """Return one row per failure."""

    def count(self, failing_rows: DataFrame) -> DataFrame:
        return failing_rows.agg(
            _build_check_result(F.count("*"), self.detail, F.count("*"))
        )

    def run(self, tables: Tables, as_of: date) -> DataFrame:
        return self.count(self.failing_rows(tables))


@dataclass(frozen=True)
class MissingColumn(AggregateCheck):
    """An always-failing check that replaces any check whose required column is missing."""

    name = "required_field_exists"

    def finding(self, df: DataFrame, as_of: date) -> Column:
        return _build_check_result(
            F.count("*"), "The table has no such column.", failed=lit(True)
        )


@dataclass(frozen=True)
class RequiredField(AggregateCheck):
    """Check that no value is null or NaN."""

    name = "required_field_not_null"

    def finding(self, df: DataFrame, as_of: date) -> Column:
        missing_count = count_if(is_missing(self.column, dict(df.dtypes)[self.column]))
        return _build_check_result(
            missing_count,
            "Rows without a value: %d of %d.",
            missing_count,
            F.count("*"),
        )


@dataclass(frozen=True)
class Freshness(AggregateCheck):
    """Check that the latest row is at most ``max_age_days`` calendar days old; otherwise all rows fail."""

    name = "freshness"
    max_age_days: int = MAX_AGE_DAYS

    def finding(self, df: DataFrame, as_of: date) -> Column:
        age_days = datediff(lit(as_of), to_date(F.max(named(self.column))))
        is_stale = age_days.isNull() | (age_days > self.max_age_days)
        template = f"Age of the newest row in days: %s; allowed: {self.max_age_days}."
        age_text = coalesce(age_days.cast("string"), lit("no dated row"))
        return _build_check_result(
            when(is_stale, F.count("*")).otherwise(0),
            template,
            age_text,
            failed=is_stale,
        )


@dataclass(frozen=True)
class UniqueKey(Check):
    """Check that keys are unique. All rows with a duplicate key fail, and null is treated as a regular key value."""

    name = "duplicate_primary_key"

    def run(self, tables: Tables, as_of: date) -> DataFrame:
        failed_rows = total("row_count")
        duplicates = find_duplicate_keys(
            tables[self.table].select(self.column), [self.column]
        )
        return duplicates.agg(
            _build_check_result(
                failed_rows, "Repeated keys: %d, on %d rows.", F.count("*"), failed_rows
            )
        )


@dataclass(frozen=True)
class ValidValues(RowCheck):
    """Check that every value exactly matches one of ``values`` or, if ``entity_kind`` is set, a code of that kind.

    Failures are reported as one row per distinct invalid value, with its row count.
    """

    name = "valid_values"
    detail = "Distinct invalid values: %d; rows without a value: %d."
    values: tuple[str, ...]
    entity_kind: str | None = None

    def needs(self) -> list[tuple[str, str]]:
        return super().needs() + [
            ("ad_entities", name) for name in ("kind", "code") if self.entity_kind
        ]

    def failing_rows(self, tables: Tables) -> DataFrame:
        valid_codes = (
            select_entity_kind(tables["ad_entities"], self.entity_kind, code="code")
            if self.entity_kind
            else None
        )
        return invalid_values(tables[self.table], self.column, self.values, valid_codes)

    def count(self, failing_rows: DataFrame) -> DataFrame:
        null_count = total(when(col("invalid_value").isNull(), col("row_count")))
        return failing_rows.agg(
            _build_check_result(
                total("row_count"), self.detail, F.count("invalid_value"), null_count
            )
        )


@dataclass(frozen=True)
class NoMissingValues(Check):
    """Check that no value is null, NaN or blank."""

    name = "missing_values"

    def run(self, tables: Tables, as_of: date) -> DataFrame:
        profile = profile_missing_values(tables[self.table].select(named(self.column)))
        return profile.select(
            _build_check_result(
                col("failed_rows"), "Missing or blank: %.2f%%.", col("missing_pct")
            )
        )


@dataclass(frozen=True)
class ForeignKey(RowCheck):
    """Check that every foreign key is populated and exists in the parent table."""

    name = "referential_integrity"
    detail = "Rows without a parent: %d."
    parent_table: str
    parent_column: str

    def needs(self) -> list[tuple[str, str]]:
        return [*super().needs(), (self.parent_table, self.parent_column)]

    def failing_rows(self, tables: Tables) -> DataFrame:
        return find_orphans(
            tables[self.table],
            {self.column: tables[self.parent_table].select(self.parent_column)},
        )


@dataclass(frozen=True)
class RevenueReconciliation(RowCheck):
    """Check that each opportunity's amount matches the billed amount within ``tolerance``."""

    name = "revenue_reconciliation"
    detail = "Amounts that differ from billing: %d."
    billing_table: str
    tolerance: float = REVENUE_TOLERANCE

    def needs(self) -> list[tuple[str, str]]:
        reported_columns = [
            (self.table, name)
            for name in (self.column, "opportunity_id", "account_id", "stage_name")
        ]
        return [
            *reported_columns,
            (self.billing_table, "opportunity_id"),
            (self.billing_table, "amount_source"),
        ]

    def failing_rows(self, tables: Tables) -> DataFrame:
        reported_df = tables[self.table].withColumn("amount", named(self.column))
        return find_amount_mismatches(
            reported_df, tables[self.billing_table], self.tolerance
        )


@dataclass(frozen=True)
class RowCountDrop(Check):
    """Check that the latest date's row count has not dropped by more than ``max_drop`` relative to the previous date."""

    name = "row_count_drop"
    max_drop: float = MAX_ROW_COUNT_DROP

    def run(self, tables: Tables, as_of: date) -> DataFrame:
        daily_counts = daily_row_counts(tables[self.table], self.column).withColumn(
            "table_name", lit(self.table)
        )
        failed_rows, row_count, previous_count = (
            max_by(name, "snapshot_date")
            for name in ("failed_rows", "row_count", "previous_count")
        )
        previous_text = coalesce(previous_count.cast("string"), lit("no earlier date"))
        finding = _build_check_result(
            null_to_zero(failed_rows),
            "Rows on the newest date: %d; before: %s.",
            null_to_zero(row_count),
            previous_text,
        )
        return detect_row_count_drops(daily_counts, self.max_drop).agg(finding)


def _resolve_checks(tables: Tables, checks: Sequence[Check]) -> list[Check]:
    """Deduplicate the checks, replacing any that require missing columns with ``MissingColumn`` checks."""
    resolved = []
    for check in checks:
        missing = [
            MissingColumn(table, column)
            for table, column in check.needs()
            if column not in tables[table].columns
        ]
        resolved += [
            candidate for candidate in missing or [check] if candidate not in resolved
        ]
    return resolved


def run_checks(
    tables: Tables,
    checks: Sequence[Check],
    as_of: date,
    failures_dir: str | None = None,
) -> DataFrame:
    """Run the checks and return one row for each: name, table, column, ``status``, ``failed_rows`` and ``detail``.

    If ``failures_dir`` is set, rows that fail a ``RowCheck`` are written to ``CHECK/TABLE/COLUMN`` under it.
    """
    if not checks:
        raise ValueError("there are no checks to run")

    def build_result_row(check: Check, finding: Column) -> Column:
        metadata = {
            "check_name": check.name,
            "table_name": check.table,
            "column_name": check.column,
        }
        return struct(
            *[lit(value).alias(name) for name, value in metadata.items()], finding
        )

    aggregations_by_table: dict[str, list[Column]] = {}
    results = []
    for check in _resolve_checks(tables, checks):
        if isinstance(check, AggregateCheck):
            finding = check.finding(tables[check.table], as_of)
            aggregations_by_table.setdefault(check.table, []).append(
                build_result_row(check, finding)
            )
            continue
        if isinstance(check, RowCheck) and failures_dir:
            path = f"{failures_dir}/{check.name}/{check.table}/{check.column}"
            finding_df = check.count(rebuild_table(check.failing_rows(tables), path))
        else:
            finding_df = check.run(tables, as_of)
        results.append(
            finding_df.select(array(build_result_row(check, col("finding"))))
        )
    results += [
        tables[table].agg(array(*aggregations))
        for table, aggregations in aggregations_by_table.items()
    ]
    results_df = (
        reduce(DataFrame.union, results).toDF("results").select(inline("results"))
    )
    return results_df.select("check_name", "table_name", "column_name", "finding.*")


def health_score(results: DataFrame) -> DataFrame:
    """Return a single row with the ``passed`` and ``failed`` counts and the pass percentage, rounded to one decimal."""
    num_passed = count_if(col("status") == PASS)
    num_checks = F.count("*")
    score = null_to_zero(bround(try_divide(num_passed * 100, num_checks), 1))
    return results.agg(
        num_passed.alias("passed"),
        (num_checks - num_passed).alias("failed"),
        score.alias("health_score"),
    )
