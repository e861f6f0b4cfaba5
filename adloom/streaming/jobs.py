"""Entry points that run a streaming job over all available data and return its result.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint. To run a stream continuously,
call ``start(..., every=...)`` on the job's class instead.

Inputs that are not directories of files are first copied, unmasked, to ``OUTPUT_DIR.work``. That directory must
be retained as long as the checkpoint, and must not be shared with the recipients of ``output_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adloom.operators.identity import DEVICE_COLUMNS, select_latest_snapshot
from adloom.operators.reconciliation import DEFAULT_THRESHOLD_PCT, TRAFFIC_METRICS
from adloom.operators.selection import ACTIVITY_FLAGS
from adloom.sources.scratch import output_folder, scratch_folder
from adloom.sources.tables import Source, load
from adloom.streaming.audit import HourlyTotalsJob, ReconciliationAlertsJob
from adloom.streaming.conversions import ClickConversionMatchJob, ConversionDedupeJob
from adloom.streaming.delivery import MaskedDeliveryJob, IdentityStitchingJob
from adloom.streaming.runner import stream_table
from adloom.streaming.saturation import VIEWER_KEYS, SaturationDashboardJob

DEFAULT_NUM_BATCHES = 3


def _resolve_job_dirs(spark: SparkSession, output_dir: str | None) -> tuple[str, str]:
    """Return the job's output directory and a separate work directory for staging raw input."""
    job_dir = output_folder(spark, output_dir)
    return job_dir, f"{job_dir}.work" if output_dir else scratch_folder(spark, "work")


def stream_hourly_totals(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain hourly totals per account, deduplicating redelivered log rows and including late arrivals."""
    job_dir, work_dir = _resolve_job_dirs(spark, output_dir)
    return HourlyTotalsJob(spark, job_dir).catch_up(
        stream_table(spark, source, "ad_log", work_dir, batches)
    )


def stream_reconciliation(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    threshold_pct: float = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Reconcile the log and stats streams, raising alerts for discrepancies and clearing them once resolved."""
    job_dir, work_dir = _resolve_job_dirs(spark, output_dir)
    log_columns, stats_columns = zip(*TRAFFIC_METRICS.values())
    log_df = stream_table(
        spark,
        source,
        "ad_log",
        work_dir,
        batches,
        ["advertiser_id", "request_time", *log_columns],
    )
    stats_df = stream_table(
        spark,
        source,
        "campaign_stats",
        work_dir,
        batches,
        ["user_id", "cached_hour", *stats_columns],
    )
    return ReconciliationAlertsJob(spark, job_dir, threshold_pct).catch_up(
        log_df, stats_df
    )


def stream_masked_delivery(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream privacy-masked log rows in each account's local time, with exactly-once delivery."""
    job_dir, work_dir = _resolve_job_dirs(spark, output_dir)
    job = MaskedDeliveryJob(spark, job_dir, load(spark, source, "ad_entities"))
    return job.catch_up(
        stream_table(spark, source, "ad_log", work_dir, batches, job.log_columns())
    )


def stream_conversion_dedupe(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain a table of deduplicated conversions, correcting it when an earlier event arrives late."""
    job_dir, work_dir = _resolve_job_dirs(spark, output_dir)
    return ConversionDedupeJob(spark, job_dir).catch_up(
        stream_table(spark, source, "marketing_events", work_dir, batches)
    )


def stream_audience_saturation(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Update a dashboard with each line item's exact reach and frequency buckets as impressions arrive."""
    job_dir, work_dir = _resolve_job_dirs(spark, output_dir)
    log_df = stream_table(
        spark,
        source,
        "ad_log",
        work_dir,
        batches,
        [*VIEWER_KEYS, "has_won", "request_time"],
    )
    return SaturationDashboardJob(spark, job_dir).catch_up(log_df)


def stream_identity_stitching(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Add person and partner IDs to incoming log events using the latest identity graph snapshot."""
    job_dir, work_dir = _resolve_job_dirs(spark, output_dir)
    snapshot_df = select_latest_snapshot(load(spark, source, "identity_graph"))
    job = IdentityStitchingJob(
        spark, job_dir, snapshot_df, load(spark, source, "partner_crosswalk")
    )
    columns = [
        "auction_id",
        "request_time",
        "advertiser_id",
        *DEVICE_COLUMNS,
        *ACTIVITY_FLAGS,
    ]
    return job.catch_up(
        stream_table(spark, source, "ad_log", work_dir, batches, columns)
    )


def stream_click_conversion_match(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Match conversions to the same user's clicks within a 60-day lookback window, regardless of arrival order."""
    job_dir, work_dir = _resolve_job_dirs(spark, output_dir)
    return ClickConversionMatchJob(spark, job_dir).catch_up(
        stream_table(spark, source, "marketing_events", work_dir, batches)
    )
