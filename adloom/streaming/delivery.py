"""Streaming delivery of log rows, with privacy masking for clients or identity stitching for a data partner."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import DataStreamWriter

from adloom.operators.entities import (
    get_account_zones,
    select_entity_kind,
    with_account_zone,
)
from adloom.operators.identity import (
    DEFAULT_SEED,
    DEVICE_COLUMNS,
    assign_devices,
    attach_partner_id,
    select_distinct_keys,
    fill_rates,
    resolve_identity,
)
from adloom.operators.joins import (
    lookup_join,
    measured,
    presort_and_persist,
    restrict_to_keys,
)
from adloom.operators.layout import localize_time, micros_to_currency
from adloom.operators.privacy import DEFAULT_POLICY, PrivacyPolicy, apply_privacy_policy
from adloom.operators.selection import filter_activity
from adloom.sources.loads import AppendTable
from adloom.sources.schemas import AD_LOG, ddl, typed
from adloom.sources.scratch import materialize, scratch_scope
from adloom.streaming.runner import StreamJob

logger = logging.getLogger(__name__)

MASKED_LOG_SCHEMA = {
    "auction_id": "string",
    "advertiser_id": "bigint",
    "local_date": "date",
    "request_time": "timestamp_ntz",
    "campaign_id": "bigint",
    **typed(
        "string", "campaign_name", "zipcode", "ip_address", "device_id", "user_agent"
    ),
    "cost": "double",
}
STITCHED_EVENTS_SCHEMA = {
    "auction_id": "string",
    "request_time": "timestamp_ntz",
    "advertiser_id": "bigint",
    **typed("string", "person_id", "match_source", "partner_id"),
}
FILL_RATES_SCHEMA = {
    "column_name": "string",
    **typed("bigint", "total_rows", "filled_rows", "unfilled_rows"),
    "fill_rate": "double",
}


@dataclass(frozen=True)
class MaskedDeliveryJob(StreamJob):
    """Write masked log rows in each account's local time, partitioned by local date.

    Spark's file sink records each micro-batch's files in its metadata log, which provides exactly-once delivery.
    """

    entities: DataFrame
    policy: PrivacyPolicy = DEFAULT_POLICY

    @property
    def folder(self) -> str:
        return f"{self.output_dir}/delivery"

    def log_columns(self) -> list[str]:
        """Return the log columns required by the output schema and the privacy policy."""
        return [
            name
            for name in AD_LOG
            if name in MASKED_LOG_SCHEMA or name in self.policy.deciding_columns()
        ]

    def writer(self, log: DataFrame) -> DataStreamWriter:
        masked_df = with_account_zone(
            apply_privacy_policy(log, self.policy), get_account_zones(self.entities)
        )
        localized_df = localize_time(masked_df, col("zone_id")).withColumn(
            "local_date", to_date("request_time")
        )
        campaigns_df = measured(
            select_entity_kind(
                self.entities, "campaign", campaign_id="entity_id", campaign_name="name"
            )
        )
        output_df = micros_to_currency(
            lookup_join(localized_df, campaigns_df, "campaign_id").select(
                *MASKED_LOG_SCHEMA
            )
        )
        # Range partitioning writes one file for a low-volume date and splits a high-volume date across tasks.
        partitioned_df = output_df.repartitionByRange("local_date", "auction_id")
        return (
            partitioned_df.writeStream.format("parquet")
            .partitionBy("local_date")
            .option("path", self.folder)
        )

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(ddl(MASKED_LOG_SCHEMA))
            .parquet(self.folder)
            .select(*MASKED_LOG_SCHEMA)
        )


@dataclass(frozen=True)
class IdentityStitchingJob(StreamJob):
    """Add person and partner IDs to impressions, clicks and conversions, and report fill rates per micro-batch.

    The device-to-person and person-to-partner mappings are resolved once, at query start, into a lookup table
    keyed by device. Tie-breaking is seeded, so the mappings are stable across micro-batches and restarts.
    """

    snapshot: DataFrame
    crosswalk: DataFrame
    seed: int = DEFAULT_SEED
    # Cached device lookup tables that ``catch_up`` unpersists after its query terminates.
    _held: list[DataFrame] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    @property
    def table(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.output_dir}/stitched", STITCHED_EVENTS_SCHEMA
        )

    @property
    def batch_reports(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.output_dir}/fill_rates", FILL_RATES_SCHEMA
        )

    def writer(self, log: DataFrame) -> DataStreamWriter:
        assignments_df = assign_devices(self.snapshot, seed=self.seed).drop(
            "candidates"
        )
        devices_df = presort_and_persist(
            materialize(attach_partner_id(assignments_df, self.crosswalk, self.seed)),
            "device_id",
        )
        self._held.append(devices_df)

        def stitch_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                # Filter the large lookup table to this batch's devices to avoid shuffling it.
                batch_devices_df = measured(
                    restrict_to_keys(
                        devices_df,
                        materialize(select_distinct_keys(batch_df)),
                        are_distinct=True,
                    )
                )
                self.table.append(
                    resolve_identity(batch_df, batch_devices_df), batch_id
                )
            self.batch_reports.append(
                fill_rates(self.table.read([batch_id]), ["person_id", "partner_id"]),
                batch_id,
            )
            logger.info(
                "Stitched batch %d; its row count and fill rates are in %s",
                batch_id,
                self.batch_reports.path,
            )

        events_df = filter_activity(log).select(
            "auction_id", "request_time", "advertiser_id", *DEVICE_COLUMNS
        )
        return events_df.writeStream.foreachBatch(stitch_batch)

    def read(self) -> DataFrame:
        return self.table.read().select(*STITCHED_EVENTS_SCHEMA)

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        try:
            return super().catch_up(*streams)
        finally:
            while self._held:
                self._held.pop().unpersist()
