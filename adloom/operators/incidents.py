"""Convert audit discrepancies into incidents with severity levels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    bround,
    col,
    concat_ws,
    count,
    date_sub,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from adloom.functions.columns import any_of
from adloom.functions.numbers import MICROS_PER_UNIT, exact_sum, null_to_zero
from adloom.operators.reconciliation import (
    ACCOUNT_DAY_KEY,
    DEFAULT_THRESHOLD_PCT,
    METRICS,
    is_metric_discrepancy,
    add_metric_variances,
)


@dataclass(frozen=True)
class Severity:
    """An incident severity level. A flagged account-day gets the first level for which it meets any threshold."""

    name: str
    audience: str
    cost_gap: float = 0.0
    platform_cost_pct: float = 0.0
    flagged_days: int = 1


SEVERITIES = (
    Severity(
        "P1",
        "leadership, engineering, data",
        cost_gap=1000.0,
        platform_cost_pct=5.0,
        flagged_days=5,
    ),
    Severity(
        "P2", "engineering, data", cost_gap=100.0, platform_cost_pct=0.5, flagged_days=2
    ),
    Severity("P3", "data"),
)


def grade_incidents(
    audit: DataFrame,
    severities: Sequence[Severity] = SEVERITIES,
    threshold_pct: float = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Return one incident per account-day that was flagged by the audit or is missing stats.

    Severity depends on the cost discrepancy, its share of the platform's daily cost, and the account's
    consecutive incident days. Each shard is audited against the account's total stats, so an account
    that moves between shards is flagged even if their sum is within the audit threshold; such incidents
    get the lowest severity. ``audit`` is read twice.
    """
    cost_micros = {
        name: F.round(col(name) * MICROS_PER_UNIT).cast("bigint")
        for name in ("log_cost", "stats_cost")
    }
    account_days = (
        audit.withColumns(cost_micros)
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            count("*").alias("shards"),
            bool_or(col("automation_flag") | col("stats_missing")).alias("is_incident"),
            bool_or("stats_missing").alias("stats_missing"),
            *[F.sum(f"log_{metric}").alias(f"log_{metric}") for metric in METRICS],
            *[
                null_to_zero(F.max(f"stats_{metric}")).alias(f"stats_{metric}")
                for metric in METRICS
            ],
        )
    )
    # Safe to broadcast: there is only one row per date.
    daily_platform_cost = broadcast(
        audit.groupBy("audit_date").agg(exact_sum("log_cost").alias("platform_cost"))
    )

    def row_number_by_date(*keys: str) -> Column:
        return row_number().over(
            Window.partitionBy("advertiser_id", *keys).orderBy("audit_date")
        )

    discrepant_metrics = [
        when(is_metric_discrepancy(metric, threshold_pct), metric) for metric in METRICS
    ]
    cost_gap = F.abs(col("stats_cost") - col("log_cost"))
    incidents = (
        add_metric_variances(account_days.filter("is_incident"))
        .join(daily_platform_cost, "audit_date")
        .withColumn("streak", date_sub("audit_date", row_number_by_date()))
        .withColumns(
            {
                "metrics_off": concat_ws(", ", *discrepant_metrics),
                "cost_gap": bround(cost_gap, 6),
                "platform_cost_pct": null_to_zero(
                    try_divide(cost_gap * 100, F.abs("platform_cost"))
                ),
                "flagged_days": row_number_by_date("streak"),
            }
        )
    )
    cause = (
        when(col("stats_missing"), "stats missing")
        .when((col("metrics_off") == "") & (col("shards") > 1), "shards add up")
        .otherwise("totals differ")
    )

    def to_struct(severity: Severity) -> Column:
        return struct(
            lit(severity.name).alias("severity"),
            lit(severity.audience).alias("audience"),
        )

    threshold_cols = ("cost_gap", "platform_cost_pct", "flagged_days")
    severity_expr = when(cause == "shards add up", to_struct(severities[-1]))
    for severity in severities[:-1]:
        severity_expr = severity_expr.when(
            any_of(col(name) >= getattr(severity, name) for name in threshold_cols),
            to_struct(severity),
        )
    return incidents.withColumn(
        "level", severity_expr.otherwise(to_struct(severities[-1]))
    ).select(
        *ACCOUNT_DAY_KEY,
        "level.*",
        cause.alias("cause"),
        "metrics_off",
        *threshold_cols,
    )
