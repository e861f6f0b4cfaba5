"""Streaming aggregation of the event log and continuous reconciliation against the stats store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, to_date
from pyspark.sql.streaming import DataStreamWriter

from adloom.functions.columns import row_fingerprint
from adloom.functions.numbers import from_micros, total
from adloom.functions.times import start_of_hour
from adloom.operators.reconciliation import (
    ACCOUNT_DAY_KEY,
    DEFAULT_THRESHOLD_PCT,
    TRAFFIC_METRICS,
    is_traffic_discrepancy,
    traffic_totals,
)
from adloom.sources.dated import DAY, DatePartitionedTable
from adloom.sources.loads import IS_LIVE_COLUMN, UpsertTable
from adloom.sources.schemas import typed
from adloom.sources.scratch import materialize, scratch_scope
from adloom.streaming.runner import StreamJob, deduplicate_batch

_HOURLY_KEYS = ("advertiser_id", "hour_start")
_SUM_COLUMNS = {
    "impressions": "has_won",
    "clicks": "has_click",
    "conversions": "has_conv",
    "lt_conversions": "has_ltconv",
    "cost_micros": "cost",
}
HOURLY_TOTALS_SCHEMA = {
    "advertiser_id": "bigint",
    "hour_start": "timestamp_ntz",
    **typed("bigint", "event_count", *_SUM_COLUMNS),
}
ALERTS_SCHEMA = {
    "audit_date": "date",
    "advertiser_id": "bigint",
    **{
        f"{side}_{metric}": "bigint"
        for metric in TRAFFIC_METRICS
        for side in ("log", "stats")
    },
}


class HourlyTotalsJob(StreamJob):
    """Maintain totals per account and UTC hour, deduplicating redelivered rows.

    A 16-byte digest of each event is stored, partitioned by date. Each micro-batch reads only the digests
    and totals for its own dates, and upserts only the hours that changed.
    """

    @property
    def digests(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark,
            f"{self.output_dir}/digests",
            {"digest": "struct<high:bigint,low:bigint>"},
        )

    @property
    def table(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.output_dir}/totals", HOURLY_TOTALS_SCHEMA, _HOURLY_KEYS
        )

    def writer(self, log: DataFrame) -> DataStreamWriter:
        events_df = log.select(
            row_fingerprint(log, ignore=["received"]).alias("digest"),
            to_date("request_time").alias(DAY),
            "advertiser_id",
            start_of_hour("request_time").alias("hour_start"),
            lit(1).alias("event_count"),
            *[col(column).alias(name) for name, column in _SUM_COLUMNS.items()],
        )
        return events_df.writeStream.foreachBatch(self._add)

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .withColumn("cost", from_micros("cost_micros"))
            .drop("cost_micros", DAY)
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            new_df, dates = deduplicate_batch(
                batch_df, "digest", self.digests, batch_id
            )
            grouped = (
                self.table.read(dates, before=batch_id)
                .unionByName(new_df, allowMissingColumns=True)
                .groupBy(*_HOURLY_KEYS, DAY)
            )
            sums = [total(name).alias(name) for name in ("event_count", *_SUM_COLUMNS)]
            changed_df = grouped.agg(*sums, count("digest").alias("added")).filter(
                "added > 0"
            )
            self.table.write(materialize(changed_df), dates, batch_id)


@dataclass(frozen=True)
class ReconciliationAlertsJob(StreamJob):
    """Maintain alerts for account-days with a discrepancy between the log and the stats store.

    Both streams feed a single running aggregation, so neither blocks the other. Whenever an account-day
    changes, its alert is raised, updated or cleared.
    """

    threshold_pct: float = DEFAULT_THRESHOLD_PCT

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.output_dir}/alerts", ALERTS_SCHEMA, ACCOUNT_DAY_KEY
        )

    def writer(self, log: DataFrame, stats: DataFrame) -> DataStreamWriter:
        daily_totals_df = traffic_totals(log, stats, {"audit_date": to_date("time")})
        matched_df = daily_totals_df.filter(
            (col("log_rows") > 0) & (col("stats_rows") > 0)
        )
        updates_df = matched_df.withColumn(
            IS_LIVE_COLUMN, is_traffic_discrepancy(self.threshold_pct)
        )
        return updates_df.writeStream.outputMode("update").foreachBatch(
            self.table.upsert
        )

    def read(self) -> DataFrame:
        return self.table.read()
