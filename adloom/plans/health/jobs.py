"""Data quality jobs that detect stale, duplicate or invalid data in feeds that load without errors."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    lit,
    to_date,
)

from adloom.operators.attribution import LOST, WON
from adloom.operators.checks import (
    MAX_AGE_DAYS,
    Check,
    ForeignKey,
    Freshness,
    NoMissingValues,
    RequiredField,
    RevenueReconciliation,
    RowCountDrop,
    Tables,
    UniqueKey,
    ValidValues,
    health_score,
    run_checks,
)
from adloom.operators.entities import select_entity_kind
from adloom.operators.gate import (
    GATE_CHECKS,
    PUBLISHED,
    QUARANTINED,
    validate_opportunities,
)
from adloom.operators.privacy import apply_privacy_policy
from adloom.operators.profiling import (
    FAIL,
    MAX_ROW_COUNT_DROP,
    REVENUE_TOLERANCE,
    count_orphans,
    daily_row_counts,
    find_orphans,
    find_amount_mismatches,
    profile_missing_values,
    find_duplicate_keys,
    detect_row_count_drops,
    status,
)
from adloom.plans.defaults import AS_OF
from adloom.session import run_concurrently
from adloom.sources.loads import UpsertTable
from adloom.sources.log_store import union_tagged
from adloom.sources.partitions import replace_date_partitions
from adloom.sources.schemas import OPPORTUNITIES
from adloom.sources.scratch import materialize, output_folder, release
from adloom.sources.tables import Source, load, load_all, rebuild_table

logger = logging.getLogger(__name__)

# The stages of the sales process, in order.
STAGES = ("Prospecting", "Discovery", "Evaluation", "Negotiation", WON, LOST)
REQUIRED_FIELDS = {
    "crm_accounts": ("account_id", "account_name", "segment", "updated_at"),
    "opportunities": (
        "opportunity_id",
        "account_id",
        "stage_name",
        "amount",
        "updated_at",
    ),
}
CRM_CHECKS = (
    *(
        RequiredField(table, column)
        for table, columns in REQUIRED_FIELDS.items()
        for column in columns
    ),
    UniqueKey("crm_accounts", "account_id"),
    UniqueKey("opportunities", "opportunity_id"),
    Freshness("crm_accounts", "updated_at"),
    Freshness("opportunities", "updated_at"),
    ValidValues("opportunities", "stage_name", STAGES),
    RevenueReconciliation("opportunities", "amount", billing_table="revenue_source"),
    RowCountDrop("opportunities", "updated_at"),
)
WAREHOUSE_CHECKS = (
    UniqueKey("dim_campaigns", "campaign_id"),
    UniqueKey("marketing_events", "event_id"),
    NoMissingValues("dim_campaigns", "campaign_name"),
    NoMissingValues("marketing_events", "anonymous_user_id"),
    ForeignKey("dim_campaigns", "account_id", "crm_accounts", "account_id"),
    ForeignKey("marketing_events", "campaign_id", "dim_campaigns", "campaign_id"),
    ForeignKey("daily_delivery", "campaign_id", "dim_campaigns", "campaign_id"),
    Freshness("marketing_events", "loaded_at"),
    Freshness("daily_delivery", "activity_date"),
)

PRIMARY_KEYS = {
    "crm_accounts": "account_id",
    "opportunities": "opportunity_id",
    "revenue_source": "opportunity_id",
    "marketing_events": "event_id",
}
# Child table -> (foreign key, parent table). The key column has the same name in both tables.
FOREIGN_KEYS = {
    "opportunities": ("account_id", "crm_accounts"),
    "touchpoints": ("opportunity_id", "opportunities"),
    "revenue_source": ("opportunity_id", "opportunities"),
    "marketing_events": ("campaign_id", "dim_campaigns"),
    "daily_delivery": ("campaign_id", "dim_campaigns"),
}
# Log ID column -> the entity kind it references.
LOG_ENTITY_KINDS = {
    "advertiser_id": "account",
    "line_item_id": "line_item",
    "campaign_id": "campaign",
    "nativead_id": "creative",
}
# An empty code means that a log row has no market, tracker or deal.
VALUE_CHECKS = (
    ValidValues("opportunities", "stage_name", STAGES),
    ValidValues("ad_log", "dma", ("",), entity_kind="market"),
    ValidValues("ad_log", "conv_tracker_id", ("",), entity_kind="tracker"),
    ValidValues("ad_log", "deal_id", ("",), entity_kind="deal"),
)
WATCHED_TABLES = ("ad_log", "campaign_stats", "marketing_events", "opportunities")
FEED_TIMES = {
    "ad_log": "request_time",
    "campaign_stats": "cached_hour",
    "marketing_events": "event_at",
    "daily_delivery": "activity_date",
}


def run_monitor(
    tables: Tables, checks: Sequence[Check], as_of: date, output_dir: str
) -> DataFrame:
    """Run the checks, log the health score and failures, and return the results with the score.

    Results are written to ``output_dir/check_results``. Rows that fail a revenue or foreign key check,
    and all invalid values, are written to ``output_dir/failures``.
    """
    results = rebuild_table(
        run_checks(tables, checks, as_of, f"{output_dir}/failures"),
        f"{output_dir}/check_results",
    )
    passed_count, failed_count, score = health_score(results).first()
    logger.info(
        "Health score %.1f: %d checks passed and %d failed",
        score,
        passed_count,
        failed_count,
    )
    for row in results.filter(col("status") == FAIL).take(len(checks)):
        logger.info(
            "Failed %s on %s.%s. %s",
            row.check_name,
            row.table_name,
            row.column_name,
            row.detail,
        )
    return results.withColumn("health_score", lit(score))


def reporting_health_monitor(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    checks: Sequence[Check] = CRM_CHECKS,
) -> DataFrame:
    """Check the CRM's required fields, keys, freshness, stages, revenue and volume, and score the result."""
    table_names = {table for check in checks for table, _ in check.needs()}
    tables = load_all(spark, source, table_names, allow_missing=True)
    return run_monitor(tables, checks, as_of, output_folder(spark, output_dir))


def warehouse_health_monitor(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Check uniqueness, completeness, foreign keys and freshness of the campaign reports' source tables."""
    return reporting_health_monitor(spark, source, output_dir, as_of, WAREHOUSE_CHECKS)


def invalid_value_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    checks: Sequence[ValidValues] = VALUE_CHECKS,
) -> DataFrame:
    """Write each value that fails a valid-values check, with its row count, to ``output_dir/invalid_values``.

    Nulls are also invalid: they are not listed, but are counted in ``failed_rows``. Both ``failed_rows``
    and ``invalid_value_count`` are per-check totals.
    """
    tables = load_all(
        spark, source, [table for check in checks for table, _ in check.needs()]
    )
    key_columns = ["table_name", "column_name"]
    failures_by_check = [
        check.failing_rows(tables).select(lit(check.table), lit(check.column), "*")
        for check in checks
    ]
    invalid_values = materialize(
        reduce(DataFrame.union, failures_by_check).toDF(
            *key_columns, "invalid_value", "row_count"
        )
    )
    totals = invalid_values.groupBy(*key_columns).agg(
        F.sum("row_count").alias("failed_rows"),
        count("invalid_value").alias("invalid_value_count"),
    )
    # The totals have one row per check, so they are small enough to broadcast.
    report = invalid_values.dropna(subset="invalid_value").join(
        broadcast(totals), key_columns
    )
    saved_report = rebuild_table(
        report, f"{output_folder(spark, output_dir)}/invalid_values"
    )
    release(invalid_values)
    return saved_report


def quality_gate_table(
    spark: SparkSession, output_dir: str, disposition: str
) -> UpsertTable:
    """Return the ``published`` or ``quarantined`` opportunities table. New versions are visible only once complete."""
    extra_fields = (
        {"failed_checks": "array<string>"} if disposition == QUARANTINED else {}
    )
    return UpsertTable(
        spark,
        f"{output_dir}/{disposition}",
        {**OPPORTUNITIES, **extra_fields},
        ["opportunity_id"],
    )


def opportunity_quality_gate(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    tolerance: float = REVENUE_TOLERANCE,
) -> DataFrame:
    """Publish opportunities that pass every row-level check, and quarantine the rest with their failed checks.

    Use ``quality_gate_table`` to read either output. Nothing is published unless the passing and
    quarantined row counts add up to the input row count.
    """
    opportunities, accounts, billing = load_all(
        spark, source, ["opportunities", "crm_accounts", "revenue_source"]
    ).values()
    required_columns = REQUIRED_FIELDS["opportunities"]
    folder = output_folder(spark, output_dir)
    validated = materialize(
        validate_opportunities(
            opportunities, accounts, billing, required_columns, STAGES, tolerance
        )
    )
    published_table, quarantine_table = (
        quality_gate_table(spark, folder, disposition)
        for disposition in (PUBLISHED, QUARANTINED)
    )
    version = max(quarantine_table.loads(), default=0) + 1
    is_valid = col("disposition") == PUBLISHED

    quarantine_table.replace(validated.filter(~is_valid), version)
    failure_count_exprs = [
        count_if(array_contains("failed_checks", name)) for name in GATE_CHECKS
    ]
    passed_count, *failure_counts = validated.agg(
        count_if(is_valid), *failure_count_exprs
    ).first()
    logger.info(
        "%d rows pass; failing rows per check: %s",
        passed_count,
        dict(zip(GATE_CHECKS, failure_counts)),
    )
    if (output_count := passed_count + quarantine_table.read().count()) != (
        input_count := opportunities.count()
    ):
        raise RuntimeError(
            f"not publishing: the gate holds {output_count} rows, but the feed has {input_count}"
        )
    published_table.replace(validated.filter(is_valid), version)
    return validated


def revenue_mismatches(
    spark: SparkSession, source: Source, tolerance: float = REVENUE_TOLERANCE
) -> DataFrame:
    """Return opportunities whose reported and billed amounts differ by more than ``tolerance``."""
    opportunities = load(spark, source, "opportunities")
    billing = load(spark, source, "revenue_source")
    return find_amount_mismatches(opportunities, billing, tolerance)


def missing_value_profile(
    spark: SparkSession,
    source: Source,
    tables: Sequence[str] = (
        "ad_log",
        "marketing_events",
        "crm_accounts",
        "opportunities",
    ),
) -> DataFrame:
    """Count null and blank values per column in the log, event and CRM tables."""
    profiles = {
        name: profile_missing_values(df)
        for name, df in load_all(spark, source, tables).items()
    }
    return union_tagged(profiles, "table_name")


def referential_integrity_checks(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Count rows with a null or unmatched foreign key across the CRM, warehouse and log tables.

    Orphan rows are written to ``output_dir/orphans/TABLE``, with the privacy policy applied to log rows.
    """
    parent_tables = [parent for _, parent in FOREIGN_KEYS.values()]
    tables = load_all(
        spark, source, ["ad_log", "ad_entities", *FOREIGN_KEYS, *parent_tables]
    )
    tables["ad_log"] = apply_privacy_policy(tables["ad_log"])
    parent_keys = {
        child: {key: tables[parent].select(key)}
        for child, (key, parent) in FOREIGN_KEYS.items()
    }
    parent_keys["ad_log"] = {
        key: select_entity_kind(tables["ad_entities"], kind, entity_id="entity_id")
        for key, kind in LOG_ENTITY_KINDS.items()
    }
    folder = f"{output_folder(spark, output_dir)}/orphans"

    def check_foreign_keys(child: str) -> DataFrame:
        orphans = rebuild_table(
            find_orphans(tables[child], parent_keys[child]), f"{folder}/{child}"
        )
        return count_orphans(tables[child], orphans, list(parent_keys[child]))

    orphan_counts = run_concurrently(
        spark, *[partial(check_foreign_keys, child) for child in parent_keys]
    )
    return union_tagged(dict(zip(parent_keys, orphan_counts)), "child_table")


def duplicate_key_report(
    spark: SparkSession, source: Source, keys: Mapping[str, str] = PRIMARY_KEYS
) -> DataFrame:
    """Return duplicate primary keys, distinguishing exact duplicates from conflicting versions."""
    duplicates = {
        name: find_duplicate_keys(df, [keys[name]]).select(
            col(keys[name]).cast("string").alias("key_value"), "row_count", "versions"
        )
        for name, df in load_all(spark, source, keys).items()
    }
    return union_tagged(duplicates, "table_name").withColumn(
        "is_conflict", col("versions") > 1
    )


def row_count_drop_checks(
    spark: SparkSession,
    source: Source,
    feeds: Mapping[str, str] = FEED_TIMES,
    max_drop: float = MAX_ROW_COUNT_DROP,
) -> DataFrame:
    """Compute each feed's daily row count and flag days where it drops by more than ``max_drop``."""
    daily_counts = {
        name: daily_row_counts(df, feeds[name])
        for name, df in load_all(spark, source, feeds).items()
    }
    return detect_row_count_drops(union_tagged(daily_counts, "table_name"), max_drop)


def record_volumes(
    tables: Tables,
    history_dir: str,
    run_date: date,
    max_drop: float = MAX_ROW_COUNT_DROP,
) -> DataFrame:
    """Overwrite the ``run_date`` partition with each table's row count, and check the full history for drops.

    Comparing against stored counts detects a reload that loses rows across all dates, even if no single day is anomalous.
    """
    row_counts = union_tagged(
        {name: df.agg(count("*").alias("row_count")) for name, df in tables.items()},
        "table_name",
    )
    snapshot = row_counts.withColumn("snapshot_date", lit(run_date))
    return detect_row_count_drops(
        replace_date_partitions(snapshot, history_dir, "snapshot_date", [run_date]),
        max_drop,
    )


def table_volume_check(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_date: date = AS_OF,
    tables: Sequence[str] = WATCHED_TABLES,
    max_drop: float = MAX_ROW_COUNT_DROP,
) -> DataFrame:
    """Record row counts in ``output_dir/volumes`` and flag drops exceeding ``max_drop`` since the previous run."""
    history_dir = f"{output_folder(spark, output_dir)}/volumes"
    return record_volumes(
        load_all(spark, source, tables), history_dir, run_date, max_drop
    )


def account_feed_freshness(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    max_age_days: int = MAX_AGE_DAYS,
) -> DataFrame:
    """Check log and stats feed freshness per account, and report how many days the stats lag the log."""
    log = load(spark, source, "ad_log")
    stats = load(spark, source, "campaign_stats")
    latest_log_times = log.groupBy("advertiser_id").agg(
        F.max("request_time").alias("last_log_time")
    )
    latest_stats_times = stats.groupBy(col("user_id").alias("advertiser_id")).agg(
        F.max("cached_hour").alias("last_stats_hour")
    )
    timestamp_columns = {"log": "last_log_time", "stats": "last_stats_hour"}
    age_days = {
        feed: datediff(lit(as_of), to_date(column))
        for feed, column in timestamp_columns.items()
    }
    return latest_log_times.join(
        latest_stats_times, "advertiser_id", "full"
    ).withColumns(
        {
            **{f"{feed}_age_days": age for feed, age in age_days.items()},
            **{
                f"{feed}_status": status(age.isNull() | (age > max_age_days))
                for feed, age in age_days.items()
            },
            "stats_lag_days": age_days["stats"] - age_days["log"],
        }
    )
