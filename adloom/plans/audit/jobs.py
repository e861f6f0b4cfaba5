"""Jobs that ingest the event log and audit it against the stats store."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    format_string,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    to_date,
    when,
)

from adloom.functions.columns import row_fingerprint
from adloom.functions.numbers import exact_sum, from_micros, total
from adloom.functions.times import (
    ONE_DAY,
    elapsed_seconds,
    interval_literal,
    start_of_hour,
    timestamp_ntz_literal,
)
from adloom.operators.incidents import SEVERITIES, Severity, grade_incidents
from adloom.operators.reconciliation import (
    DEFAULT_THRESHOLD_PCT,
    TRAFFIC_METRICS,
    audit_as_received,
    compare_audits,
    discrepancy_summary,
    flag_discrepancies,
    is_discrepancy,
    reconcile,
    is_traffic_discrepancy,
    traffic_totals,
)
from adloom.operators.selection import collect_log_dates
from adloom.plans.defaults import utc_now
from adloom.sources.log_store import (
    LOG_DATE_COLUMN,
    filter_utc_range,
    scan_event_log,
    store_event_log,
)
from adloom.sources.partitions import replace_date_partitions
from adloom.sources.scratch import materialize, output_folder
from adloom.sources.tables import Source, Table, load, locate, rebuild_table

logger = logging.getLogger(__name__)

# Audit cutoffs as offsets from the start of the audited day: 01:00 the next day, and 48 hours after that.
FIRST_AUDIT = timedelta(hours=25)
FINAL_AUDIT = timedelta(hours=73)


def _filter_to_date_range(
    log: DataFrame, stats: DataFrame, dates: Sequence[date]
) -> tuple[DataFrame, DataFrame]:
    """Filter the log and stats to the range spanned by ``dates`` to avoid scanning other days."""
    if not dates:
        return log.limit(0), stats.limit(0)
    start, end = min(dates), max(dates) + ONE_DAY
    in_range = (col("cached_hour") >= timestamp_ntz_literal(start)) & (
        col("cached_hour") < timestamp_ntz_literal(end)
    )
    return filter_utc_range(log, start, end), stats.filter(in_range)


def _load_or_compute_audit(
    spark: SparkSession, source: Source, audit_table: Table | None, threshold_pct: float
) -> DataFrame:
    """Load and re-flag the table written by ``run_audit`` if one is given; otherwise audit the whole log."""
    if audit_table is not None:
        return flag_discrepancies(audit_table.read(spark), threshold_pct)
    return reconcile(
        load(spark, source, "ad_log"),
        load(spark, source, "campaign_stats"),
        threshold_pct,
    )


def run_audit(
    log: DataFrame,
    stats: DataFrame,
    output_dir: str,
    dates: Sequence[date] | None = None,
    threshold_pct: float = DEFAULT_THRESHOLD_PCT,
    run_date: date | None = None,
) -> DataFrame:
    """Audit ``dates`` (by default the day before the run) and return their rows from the audit table.

    ``output_dir/audit`` retains every audited date, and a rerun overwrites only its own date partitions.
    ``output_dir/flagged_accounts`` lists the accounts that this run flagged.
    """
    if dates is None:
        dates = [(run_date or utc_now().date()) - ONE_DAY]
    audit = reconcile(*_filter_to_date_range(log, stats, dates), threshold_pct)
    audit_history = replace_date_partitions(
        audit, f"{output_dir}/audit", "audit_date", dates
    )
    current_audit = audit_history.filter(col("audit_date").isin(list(dates)))
    flagged_accounts = current_audit.filter("automation_flag").groupBy("advertiser_id")
    flagged_accounts = flagged_accounts.agg(
        sort_array(collect_set("audit_date")).alias("flagged_dates")
    )
    path = f"{output_dir}/flagged_accounts"
    flagged_count = rebuild_table(flagged_accounts, path).count()
    logger.info(
        "Audited %d dates; %d accounts are flagged in %s",
        len(dates),
        flagged_count,
        path,
    )
    return current_audit


def advertiser_reconciliation(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_date: date | None = None,
    dates: Sequence[date] | None = None,
    threshold_pct: float = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Reconcile each account's log totals with the stats store by day and shard, flagging discrepancies.

    A scheduled run passes ``run_date`` to audit the previous day. If neither ``run_date`` nor ``dates``
    is given, the whole log is audited.
    """
    log = load(spark, source, "ad_log")
    stats = load(spark, source, "campaign_stats")
    if dates is None and run_date is None:
        dates = collect_log_dates(log)
    return run_audit(
        log, stats, output_folder(spark, output_dir), dates, threshold_pct, run_date
    )


def shard_log_ingest(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Ingest full days of the log, partitioned by shard and UTC date, and return partition metrics for those days.

    Data is written to ``output_dir/event_log``, and column types must match the declared schema exactly.
    ``repeated_rows`` counts duplicate rows, ignoring arrival time.
    """
    log = locate(source, "ad_log").read(spark)
    store_path = f"{output_folder(spark, output_dir)}/event_log"
    store_event_log(log, store_path)
    stored_log = scan_event_log(
        spark, store_path, schema=dict(log.drop(LOG_DATE_COLUMN).dtypes)
    )
    ingested_log = stored_log.filter(col(LOG_DATE_COLUMN).isin(collect_log_dates(log)))
    distinct_row_count = count_distinct(
        row_fingerprint(ingested_log, ignore=["received", "shard", LOG_DATE_COLUMN])
    )
    return ingested_log.groupBy("shard", LOG_DATE_COLUMN).agg(
        count("*").alias("row_count"),
        (count("*") - distinct_row_count).alias("repeated_rows"),
        count_distinct("advertiser_id").alias("accounts"),
        count_distinct("auction_id").alias("auctions"),
        F.min("request_time").alias("first_time"),
        F.max("request_time").alias("last_time"),
        total("cost").alias("cost_micros"),
    )


def audit_log_restatement(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    dates: Sequence[date] | None = None,
    threshold_pct: float = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Audit each day an hour after it ends and again two days later to find discrepancies caused by late data.

    The final pass overwrites the first pass's date partitions in ``output_dir/restated_audit``, so an
    interrupted run can be safely restarted.
    """
    log = load(spark, source, "ad_log")
    dates = collect_log_dates(log) if dates is None else dates
    log, stats = _filter_to_date_range(
        log, load(spark, source, "campaign_stats"), dates
    )
    path = f"{output_folder(spark, output_dir)}/restated_audit"
    first_audit = materialize(audit_as_received(log, stats, FIRST_AUDIT, threshold_pct))
    replace_date_partitions(first_audit, path, "audit_date", dates)
    final_audit = audit_as_received(log, stats, FINAL_AUDIT, threshold_pct)
    audit_history = replace_date_partitions(final_audit, path, "audit_date", dates)
    return compare_audits(
        first_audit, audit_history.filter(col("audit_date").isin(list(dates)))
    )


def discrepancy_daily_summary(
    spark: SparkSession,
    source: Source,
    audit_table: Table | None = None,
    threshold_pct: float = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Summarise each day's audit for alerting, with flagged row counts and the largest variances."""
    return discrepancy_summary(
        _load_or_compute_audit(spark, source, audit_table, threshold_pct)
    )


def audit_threshold_sensitivity(
    spark: SparkSession,
    source: Source,
    audit_table: Table | None = None,
    thresholds_pct: Sequence[float] = (0.1, 0.25, 0.5, 1.0, 5.0),
) -> DataFrame:
    """Count the rows and accounts flagged at each candidate threshold to help tune the audit."""
    audit = _load_or_compute_audit(spark, source, audit_table, DEFAULT_THRESHOLD_PCT)
    threshold_flags = [
        struct(
            lit(float(threshold)).alias("threshold_pct"),
            is_discrepancy(threshold).alias("flagged"),
        )
        for threshold in thresholds_pct
    ]
    is_flagged = col("flagged")
    by_threshold = audit.select(
        "advertiser_id", "cost_diff", inline(array(*threshold_flags))
    ).groupBy("threshold_pct")
    return by_threshold.agg(
        count("*").alias("audited_rows"),
        count_if(is_flagged).alias("flagged_rows"),
        count_distinct(when(is_flagged, col("advertiser_id"))).alias(
            "flagged_accounts"
        ),
        exact_sum(when(~is_flagged, F.abs("cost_diff"))).alias("unflagged_cost_gap"),
    )


def discrepancy_hour_drilldown(
    spark: SparkSession, source: Source, threshold_pct: float = DEFAULT_THRESHOLD_PCT
) -> DataFrame:
    """Find campaign-hours that differ between the log and the stats store or appear in only one of them."""
    grain = {"campaign_id": col("campaign_id"), "hour_start": start_of_hour("time")}
    hourly_totals = traffic_totals(
        load(spark, source, "ad_log"), load(spark, source, "campaign_stats"), grain
    )
    found_in = (
        when(col("stats_rows") == 0, "log_only")
        .when(col("log_rows") == 0, "stats_only")
        .otherwise("both")
    )
    metric_columns = [
        f"{side}_{metric}" for metric in TRAFFIC_METRICS for side in ("log", "stats")
    ]
    discrepancies = hourly_totals.filter(is_traffic_discrepancy(threshold_pct))
    return discrepancies.select(
        "advertiser_id", *grain, found_in.alias("found_in"), *metric_columns
    )


def late_arrival_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Measure log arrival delays per shard and date to help size the audit's lookback window."""
    delay_thresholds = {
        "over_1_hour": timedelta(hours=1),
        "over_1_day": ONE_DAY,
        "over_3_days": 3 * ONE_DAY,
    }
    delay = col("received") - col("request_time")
    arrived_after_day_end = to_date("received") > to_date("request_time")
    log = load(spark, source, "ad_log")
    return log.groupBy("shard", to_date("request_time").alias(LOG_DATE_COLUMN)).agg(
        count("*").alias("row_count"),
        *[
            count_if(delay > interval_literal(threshold)).alias(name)
            for name, threshold in delay_thresholds.items()
        ],
        count_if(arrived_after_day_end).alias("after_day_rows"),
        from_micros(F.sum(when(arrived_after_day_end, col("cost")))).alias(
            "after_day_cost"
        ),
        (count_if(~arrived_after_day_end) / count("*")).alias("same_day_share"),
        greatest(F.max(elapsed_seconds("request_time", "received")), lit(0)).alias(
            "max_delay_seconds"
        ),
    )


def incident_severity_triage(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    audit_table: Table | None = None,
    severities: Sequence[Severity] = SEVERITIES,
    threshold_pct: float = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Classify audit discrepancies as P1, P2 or P3 incidents and route each to its recipients.

    ``output_dir/incidents`` is partitioned by severity so that a notifier can watch each directory.
    Every incident includes a preformatted ``message``.
    """
    audit = materialize(
        _load_or_compute_audit(spark, source, audit_table, threshold_pct)
    )
    incidents = grade_incidents(audit, severities, threshold_pct)
    message_fields = [
        "severity",
        "advertiser_id",
        col("audit_date").cast("string"),
        "cause",
        "cost_gap",
        "flagged_days",
    ]
    message = format_string(
        "[%s] Account %d on %s: %s. Cost in doubt: %.4f. Days in a row: %d.",
        *message_fields,
    )
    path = f"{output_folder(spark, output_dir)}/incidents"
    return rebuild_table(
        incidents.withColumn("message", message), path, partition_by=["severity"]
    )
