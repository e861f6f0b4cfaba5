"""Jobs that monitor campaign delivery, budget pacing and reporting quality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.times import ONE_DAY
from adloom.operators.campaigns import enrich_campaign
from adloom.operators.delivery import (
    CAMPAIGN_DAY_KEY,
    PACING_RULE,
    aggregate_daily_conversions,
    find_delivery_gaps,
    aggregate_daily_delivery,
    with_health_flags,
    build_delivery_quality_report,
    with_budget_pacing,
    find_conversions_without_delivery,
    aggregate_weekly_account_health,
)
from adloom.operators.events import merge_conversions
from adloom.operators.paths import trace_paths
from adloom.plans.conversions.jobs import clean_marketing_events, conversion_paths
from adloom.plans.defaults import AS_OF, utc_now
from adloom.sources.scratch import output_folder
from adloom.sources.tables import Source, load, load_all, rebuild_table


def _build_daily_report(
    spark: SparkSession, source: Source, paths: DataFrame
) -> DataFrame:
    delivery = load(spark, source, "daily_delivery")
    campaigns = load(spark, source, "dim_campaigns")
    return build_delivery_quality_report(delivery, campaigns, paths, utc_now())


def campaign_delivery_quality(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Build the daily campaign report: delivery, conversions, rates, pacing, health flags, score and note.

    Overwrites the ``conversion_paths`` and ``campaign_delivery_quality`` tables in ``output_dir``, in that order.
    """
    output_root = output_folder(spark, output_dir)
    report = _build_daily_report(
        spark, source, conversion_paths(spark, source, output_root)
    )
    return rebuild_table(report, f"{output_root}/campaign_delivery_quality")


def campaign_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Return cleaned attributes for every campaign ID in the warehouse, with placeholders for unknown campaigns."""
    campaigns, *fact_tables = load_all(
        spark, source, ["dim_campaigns", "daily_delivery", "marketing_events"]
    ).values()
    campaign_ids = campaigns.select("campaign_id")
    for table in fact_tables:
        campaign_ids = campaign_ids.union(table.select("campaign_id"))
    return enrich_campaign(campaign_ids.distinct(), campaigns)


def campaign_day_delivery(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate reported delivery by campaign and day, with rates and lists of inventory and device types."""
    return aggregate_daily_delivery(load(spark, source, "daily_delivery"))


def daily_conversions(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate deduplicated conversions by campaign and day, including days with no delivery."""
    return aggregate_daily_conversions(
        trace_paths(clean_marketing_events(spark, source), variety=False)
    )


def budget_pacing(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each campaign's cumulative spend with the elapsed fraction of its flight for each day."""
    pacing = with_budget_pacing(
        campaign_day_delivery(spark, source), load(spark, source, "dim_campaigns")
    )
    progress_columns = [
        "flight_days",
        "elapsed_days",
        "expected_budget_progress",
        "actual_budget_progress",
    ]
    return with_health_flags(
        pacing.select(*CAMPAIGN_DAY_KEY, "cumulative_media_cost", *progress_columns),
        [PACING_RULE],
    )


def account_health_weekly(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate daily campaign health by account and week, identifying the campaign to review first."""
    paths = trace_paths(clean_marketing_events(spark, source), variety=False)
    return aggregate_weekly_account_health(_build_daily_report(spark, source, paths))


def delivery_gaps(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Find date ranges within a flight that have no impressions and are missing from the daily report."""
    return find_delivery_gaps(
        load(spark, source, "daily_delivery"),
        load(spark, source, "dim_campaigns"),
        as_of - ONE_DAY,
    )


def conversions_without_delivery(spark: SparkSession, source: Source) -> DataFrame:
    """Find conversions excluded from the daily report because their campaign has no delivery row for that day."""
    conversions = merge_conversions(clean_marketing_events(spark, source))
    return find_conversions_without_delivery(
        conversions, load(spark, source, "daily_delivery")
    )
