"""Incremental extraction for recurring exports, based on each account's receipts in the archive.

A run writes its receipts last, in a single commit. Partial output from an interrupted run therefore
does not count as a delivery, and the next run rewrites it. Rerunning a completed run
delivers the same dates as the original run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, lit, struct, when

from adloom.functions.numbers import from_micros
from adloom.functions.times import ONE_DAY, timestamp_ntz_literal
from adloom.operators.enrichment import CODE_LOOKUPS
from adloom.operators.entities import HIERARCHY, get_account_zones, with_account_zone
from adloom.operators.joins import lookup_join, restrict_to_keys
from adloom.operators.selection import (
    filter_entities,
    filter_local_dates,
    local_date,
    sample_rows,
)
from adloom.sources.loads import AppendTable
from adloom.sources.log_store import filter_utc_range
from adloom.sources.partitions import cluster_for_writing, is_small
from adloom.sources.scratch import materialize

SAMPLE = "sample"
BACKFILL = "backfill"
DAILY = "daily"
SAMPLE_ROWS = 20
# A metadata struct column that identifies the delivery each extracted row belongs to.
DELIVERY_COLUMN = "_delivery"
RECEIPT_SCHEMA = {
    "advertiser_id": "bigint",
    "run_mode": "string",
    "start_date": "date",
    "end_date": "date",
    "row_count": "bigint",
    "cost": "double",
    "run_date": "date",
}


@dataclass(frozen=True)
class ExportScope:
    """Row filters for a client's export.

    ``accounts=None`` selects all accounts. ``filter_ids`` are IDs at ``filter_level``, such as ``campaign_id``.
    Dates are local to each account; None means unbounded. ``repull`` forces a full re-export.
    """

    accounts: Sequence[int] | None = None
    filter_level: str | None = None
    filter_ids: Sequence[int] = ()
    start_date: date | None = None
    end_date: date | None = None
    repull: bool = False

    def last_date(self, run_date: date) -> date:
        """Return the last date a run covers: the day before ``run_date``, or ``end_date`` if earlier."""
        return min(run_date - ONE_DAY, self.end_date or date.max)


def receipts_table(spark: SparkSession, archive_dir: str) -> AppendTable:
    """Return the receipts table, which has one load per completed run with one row per exported account."""
    return AppendTable(spark, f"{archive_dir}/receipts", RECEIPT_SCHEMA)


def incremental_extract(
    log: DataFrame,
    entities: DataFrame,
    scope: ExportScope,
    receipts: AppendTable,
    run_date: date,
    sample: bool = False,
) -> DataFrame:
    """Return the raw log rows pending export, with the account's ``zone_id`` and ``DELIVERY_COLUMN`` added.

    Accounts with a prior delivery get the previous day; others are backfilled from the request's start date,
    or their earliest date if it is unset. A sample contains the first few rows of each account's full
    delivery. Historical dates are read only when a backfill is needed, and only for the accounts that need it.
    """
    yesterday = run_date - ONE_DAY
    end_date = scope.last_date(run_date)
    zone = col("zone_id")
    log = filter_entities(log, scope.accounts, scope.filter_level, scope.filter_ids)
    log = filter_utc_range(
        log, scope.start_date and scope.start_date - ONE_DAY, end_date + 2 * ONE_DAY
    )
    history = receipts.read([] if scope.repull or sample else None).filter(
        col("run_mode") != SAMPLE
    )
    plan = materialize(
        _plan_run(log, get_account_zones(entities), scope, history, run_date)
    )
    start_date_by_mode = dict(
        plan.groupBy("run_mode").agg(F.min("start_date")).collect()
    ) or {DAILY: yesterday}

    def extract_for_mode(mode: str) -> DataFrame:
        mode_rows = lookup_join(
            log, plan.filter(col("run_mode") == mode), "advertiser_id", "inner"
        )
        return filter_local_dates(
            mode_rows,
            max(start_date_by_mode[mode], scope.start_date or date.min),
            end_date,
            zone,
        )

    mode = lit(SAMPLE).alias("run_mode") if sample else "run_mode"
    delivery = struct(
        "advertiser_id",
        mode,
        "start_date",
        lit(end_date).alias("end_date"),
        local_date(zone).alias("local_date"),
        "cost",
    )
    pending_rows = (
        reduce(DataFrame.union, map(extract_for_mode, start_date_by_mode))
        .withColumn(DELIVERY_COLUMN, delivery)
        .drop("run_mode", "start_date")
    )
    if not sample:
        return pending_rows
    # Break ties on all lookup keys so that every evaluation of the sample returns the same keys.
    sort_columns = [
        name
        for name in ("request_time", "auction_id", *HIERARCHY, *CODE_LOOKUPS)
        if name in log.columns
    ]
    return sample_rows(pending_rows, SAMPLE_ROWS, sort_columns, per=["advertiser_id"])


def _plan_run(
    log: DataFrame,
    zones: DataFrame,
    scope: ExportScope,
    history: DataFrame,
    run_date: date,
) -> DataFrame:
    """Determine each account's ``run_mode``, ``start_date`` and ``zone_id``."""
    is_repeat = bool_or(
        (col("run_mode") == BACKFILL) & col("run_date").eqNullSafe(run_date)
    )
    delivered_accounts = history.groupBy("advertiser_id").agg(
        is_repeat.alias("is_repeat")
    )
    daily_accounts, rerun_accounts = (
        delivered_accounts.filter(col("is_repeat") == flag).select("advertiser_id")
        for flag in (False, True)
    )

    (watermark,) = history.agg(F.max("end_date")).first()
    if watermark is not None:
        backfill_accounts = (
            _find_backfill_candidates(log, scope, watermark)
            .union(rerun_accounts)
            .join(daily_accounts, "advertiser_id", "anti")
        )
        backfill_accounts = materialize(backfill_accounts)
        log = (
            log.limit(0)
            if backfill_accounts.isEmpty()
            else restrict_to_keys(log, backfill_accounts)
        )
    backfill_starts = log.groupBy("advertiser_id").agg(
        F.min("request_time").alias("request_time")
    )
    accounts = with_account_zone(
        backfill_starts.unionByName(daily_accounts, allowMissingColumns=True), zones
    )
    is_daily = col("request_time").isNull()
    backfill_start_date = scope.start_date or local_date(col("zone_id"))
    return accounts.select(
        "advertiser_id",
        when(is_daily, DAILY).otherwise(BACKFILL).alias("run_mode"),
        when(is_daily, run_date - ONE_DAY)
        .otherwise(backfill_start_date)
        .alias("start_date"),
        "zone_id",
    )


def _find_backfill_candidates(
    log: DataFrame, scope: ExportScope, watermark: date
) -> DataFrame:
    """Return the accounts that may need an initial backfill.

    Earlier runs exported every account with rows up to the ``watermark`` date. Any other account's rows
    must therefore be newer or late-arriving.
    """
    if scope.accounts is not None:
        requested_ids = explode(lit(list(scope.accounts)).cast("array<bigint>"))
        return log.sparkSession.range(1).select(requested_ids.alias("advertiser_id"))
    cutoff = timestamp_ntz_literal(watermark)
    return (
        log.filter((col("request_time") >= cutoff) | (col("received") >= cutoff))
        .select("advertiser_id")
        .distinct()
    )


def _cluster_by_account(df: DataFrame) -> DataFrame:
    """Cluster rows by account to limit files per account while still writing large accounts in parallel.

    An account's rows share IDs and names, so co-locating them also makes them cheaper to store, read and copy.
    """
    keyed_df = df.withColumn("_account", col(DELIVERY_COLUMN)["advertiser_id"])
    return (
        cluster_for_writing(keyed_df, ["_account"])
        .sortWithinPartitions("_account")
        .drop("_account")
    )


def materialize_by_account(
    df: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize a run's final rows, clustered by account, so all outputs are consistent and cheap to write."""
    materialized_df = materialize_fn(_cluster_by_account(df))
    # Recluster a sample or a single day of a large log to avoid writing many small files.
    return (
        _cluster_by_account(materialized_df)
        if is_small(materialized_df) and not is_small(df)
        else materialized_df
    )


def record_run(receipts: AppendTable, export_df: DataFrame, run_date: date) -> None:
    """Commit a run by writing a receipt for each delivery in the exported rows' ``DELIVERY_COLUMN``."""
    deliveries = export_df.select(f"{DELIVERY_COLUMN}.*").groupBy(
        "advertiser_id", "run_mode", "start_date", "end_date"
    )
    cost = when(col("run_mode") != SAMPLE, from_micros(F.sum("cost")))
    run_number = max(receipts.loads(newest=1), default=0) + 1
    totals = deliveries.agg(
        count("*").alias("row_count"),
        cost.alias("cost"),
        lit(run_date).alias("run_date"),
    )
    receipts.append(totals, run_number)
