"""Recurring export of log events mapped to a data partner's IDs."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from adloom.operators.enrichment import enrich_log
from adloom.operators.identity import (
    DEFAULT_SEED,
    DEVICE_COLUMNS,
    fill_rates,
    stitch_identities,
)
from adloom.operators.layout import ExportLayout, format_log_for_export
from adloom.operators.privacy import DEFAULT_POLICY, PrivacyPolicy
from adloom.operators.selection import filter_activity
from adloom.plans.exports.recurring import (
    DELIVERY_COLUMN,
    ExportScope,
    incremental_extract,
    receipts_table,
    record_run,
    materialize_by_account,
)
from adloom.session import run_concurrently
from adloom.sources.delimited import read_crosswalk, write_psv_gz
from adloom.sources.scratch import materialize, scratch_scope
from adloom.sources.snapshots import read_latest_snapshot
from adloom.sources.tables import rebuild_table

logger = logging.getLogger(__name__)

_LOG_COLUMNS = """
    auction_id request_time advertiser_id campaign_id nativead_id matched_cseg_and_rt
    supply_inventory_type device_type has_won has_click cost
""".split()


@dataclass(frozen=True)
class CrosswalkFile:
    """The landing directory and ID column names of a partner's crosswalk file."""

    folder: str
    person_column: str = "person_id"
    partner_column: str = "partner_id"

    def read(self, spark: SparkSession) -> DataFrame:
        return read_crosswalk(
            spark, self.folder, self.person_column, self.partner_column
        )

    def write(self, crosswalk: DataFrame) -> None:
        """Write a crosswalk table to the landing directory in the partner's format."""
        id_pairs = crosswalk.select("person_id", "partner_id").toDF(
            self.person_column, self.partner_column
        )
        write_psv_gz(id_pairs, self.folder, "crosswalk")


def project_partner_export(stitched: DataFrame) -> DataFrame:
    """Map events to the partner's schema, where line items are called campaigns and campaigns are ad groups."""
    event_type = when(col("has_click") == 1, "click").when(
        col("has_won") == 1, "impression"
    )
    return stitched.select(
        "partner_id",
        col("campaign_group_id").alias("campaign_id"),
        col("campaign_group_name").alias("campaign_name"),
        col("campaign_id").alias("ad_group_id"),
        col("campaign_name").alias("ad_group_name"),
        "advertiser_id",
        "advertiser_name",
        col("supply_inventory_type").alias("media_type"),
        col("matched_cseg_and_rt").alias("audience_id"),
        col("audience").alias("audience_name"),
        "creative_id",
        "creative_name",
        "device_type",
        event_type.alias("event_type"),
        col("auction_id").alias("event_id"),
        col("cost").alias("total_cost"),
        col("request_time").alias("timestamp"),
    )


def run_partner_export(
    log: DataFrame,
    entities: DataFrame,
    graph_root: str,
    crosswalk: CrosswalkFile,
    output_dir: str,
    run_date: date,
    scope: ExportScope = ExportScope(),
    prefix: str = "events",
    policy: PrivacyPolicy = DEFAULT_POLICY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Incrementally export impressions, clicks and conversions, and return the exported rows.

    An account's first delivery is a backfill; later deliveries cover the previous day. Each is written to
    ``output_dir/deliveries/for_account=ID/PREFIX_YYYYMMDD.psv.gz``, named by the export's end date. Row
    counts and fill rates for each identity resolution hop are written to ``output_dir/fill_rates``.
    """
    spark = log.sparkSession
    receipts = receipts_table(spark, output_dir)
    end_date = scope.last_date(run_date)
    partner_ids = crosswalk.read(spark)
    layout = ExportLayout([*_LOG_COLUMNS, *DEVICE_COLUMNS])
    snapshot = read_latest_snapshot(spark, graph_root)
    with scratch_scope() as materialize_output:
        pending_events = incremental_extract(
            filter_activity(log), entities, scope, receipts, run_date
        )
        # Name and ID lookups take their join keys from this narrow extract, so the log is scanned only once.
        extract = materialize(
            format_log_for_export(
                pending_events,
                layout,
                zone=col("zone_id"),
                policy=policy,
                carry=[DELIVERY_COLUMN],
            )
        )
        enriched = enrich_log(extract, entities, "nativead_id")
        stitched = materialize_by_account(
            stitch_identities(enriched, extract, snapshot, partner_ids, seed).drop(
                *DEVICE_COLUMNS
            ),
            materialize_output,
        )
    export = project_partner_export(stitched)

    output_df = export.withColumn("for_account", col("advertiser_id"))
    hop_fill_rates = fill_rates(stitched, ["person_id", "partner_id"])
    _, hop_fill_rates = run_concurrently(
        spark,
        partial(
            write_psv_gz,
            output_df,
            f"{output_dir}/deliveries",
            f"{prefix}_{end_date:%Y%m%d}",
            per="for_account",
        ),
        partial(
            rebuild_table,
            hop_fill_rates,
            f"{output_dir}/fill_rates/end_date={end_date}",
        ),
    )
    for row in hop_fill_rates.take(2):
        logger.info(
            "%d of %d rows have a %s", row.filled_rows, row.total_rows, row.column_name
        )
    record_run(receipts, stitched, run_date)
    return export
