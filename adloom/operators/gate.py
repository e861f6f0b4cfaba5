"""Row-level data quality checks that mark opportunities as published or quarantined."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, lit, size, when

from adloom.functions.columns import any_of
from adloom.functions.numbers import amount_or_zero, nan_to_null, null_to_zero
from adloom.operators.checks import (
    ForeignKey,
    RequiredField,
    RevenueReconciliation,
    UniqueKey,
    ValidValues,
)
from adloom.operators.joins import lookup_join
from adloom.operators.profiling import REVENUE_TOLERANCE, is_missing, mark_duplicates

PUBLISHED = "published"
QUARANTINED = "quarantined"
GATE_CHECKS = tuple(
    check.name
    for check in (
        RequiredField,
        UniqueKey,
        ValidValues,
        ForeignKey,
        RevenueReconciliation,
    )
)


def validate_opportunities(
    opportunities: DataFrame,
    accounts: DataFrame,
    billing: DataFrame,
    required_columns: Sequence[str],
    valid_stages: Sequence[str],
    tolerance: float = REVENUE_TOLERANCE,
) -> DataFrame:
    """Add ``failed_checks`` (in ``GATE_CHECKS`` order) and ``disposition`` to every row.

    The largest difference from any billed amount is always at the minimum or maximum, so billing is
    aggregated to those two values per opportunity, which avoids join fan-out.
    """
    billed = amount_or_zero("amount_source")
    bounds = billing.groupBy("opportunity_id").agg(
        F.min(billed).alias("_least"), F.max(billed).alias("_greatest")
    )
    joined = lookup_join(
        mark_duplicates(opportunities, ["opportunity_id"]), bounds, "opportunity_id"
    )
    joined = lookup_join(
        joined,
        accounts.select("account_id", lit(True).alias("_known")).distinct(),
        "account_id",
    )

    dtypes = dict(opportunities.dtypes)
    amount = amount_or_zero("amount")
    failure_conditions = (
        any_of(is_missing(name, dtypes[name]) for name in required_columns),
        col("is_duplicate"),
        ~any_of([col("stage_name").isin(*valid_stages)]),
        col("_known").isNull(),
        any_of(
            F.abs(amount - null_to_zero(bound)) > tolerance
            for bound in ("_least", "_greatest")
        ),
    )
    failed_checks = array_compact(
        array(
            *[when(cond, name) for name, cond in zip(GATE_CHECKS, failure_conditions)]
        )
    )
    validated = joined.select(
        *opportunities.columns, failed_checks.alias("failed_checks")
    )
    disposition = when(size("failed_checks") == 0, PUBLISHED).otherwise(QUARANTINED)
    return validated.withColumns(
        {"amount": nan_to_null("amount"), "disposition": disposition}
    )
