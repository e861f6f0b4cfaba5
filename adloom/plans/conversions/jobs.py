"""Jobs that derive conversions, conversion paths and attribution from tracked marketing events."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from adloom.functions.times import timestamp_ntz_literal
from adloom.operators.campaigns import enrich_campaign
from adloom.operators.events import (
    CONVERSION_KEY,
    USER_ID_COLUMN,
    dedupe_conversions,
    stage_events,
)
from adloom.operators.joins import restrict_to_keys
from adloom.operators.journeys import DEFAULT_LOOKBACK, Lookback
from adloom.operators.path_credit import campaign_assists, credit_touching_campaigns
from adloom.operators.paths import (
    PATH_MODEL_SCHEMA,
    build_path_model,
    summarize_latency,
    trace_paths,
)
from adloom.plans.defaults import utc_now
from adloom.sources.loads import UpsertTable
from adloom.sources.scratch import materialize, output_folder
from adloom.sources.tables import Source, load, rebuild_table


def clean_marketing_events(spark: SparkSession, source: Source) -> DataFrame:
    """Stage raw events: drop test and undated rows, normalize strings, and fill missing flags from the event type."""
    return stage_events(load(spark, source, "marketing_events"))


def deduped_conversions(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate conversions from count-once trackers, keeping the first occurrence."""
    return dedupe_conversions(clean_marketing_events(spark, source))


def conversion_paths(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    lookback: Lookback = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Build the path model: each conversion with its touch history, timing, path type and campaign.

    Overwrites the ``output_dir/conversion_paths`` table, which downstream reports read.
    """
    campaigns = load(spark, source, "dim_campaigns")
    model = build_path_model(
        clean_marketing_events(spark, source), campaigns, utc_now(), lookback
    )
    return rebuild_table(model, f"{output_folder(spark, output_dir)}/conversion_paths")


def conversion_latency_report(
    spark: SparkSession, source: Source, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Summarize conversion latency and touch counts by channel and path type."""
    paths = trace_paths(clean_marketing_events(spark, source), lookback, variety=False)
    return summarize_latency(
        enrich_campaign(paths, load(spark, source, "dim_campaigns"))
    )


def conversion_touch_credit(
    spark: SparkSession, source: Source, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Allocate each conversion's value to its touches under four attribution models, and sum by campaign."""
    return credit_touching_campaigns(clean_marketing_events(spark, source), lookback)


def cross_campaign_assists(
    spark: SparkSession, source: Source, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Find which campaigns touched users before they converted under another campaign."""
    return campaign_assists(clean_marketing_events(spark, source), lookback)


def path_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, PATH_MODEL_SCHEMA, CONVERSION_KEY)


def upsert_conversion_paths(
    table: UpsertTable,
    events: DataFrame,
    campaigns: DataFrame,
    load_number: int,
    loaded_from: date | datetime | None = None,
    loaded_before: date | datetime | None = None,
) -> None:
    """Update the stored path model with events loaded in ``[loaded_from, loaded_before)``; None means unbounded.

    Paths and deduplication are scoped to a single user, so only users with a new touch or conversion are
    recomputed. Their rows are inserted, updated or deleted as needed. Already applied loads are skipped.
    """
    if not table.is_pending(load_number):
        return
    if loaded_before is not None:
        events = events.filter(col("loaded_at") < timestamp_ntz_literal(loaded_before))
    if loaded_from is None:
        table.replace(
            build_path_model(stage_events(events), campaigns, utc_now()), load_number
        )
        return
    new_events = stage_events(
        events.filter(col("loaded_at") >= timestamp_ntz_literal(loaded_from))
    )
    affected_users = materialize(
        new_events.filter("has_impression OR has_click OR has_conversion")
        .select(USER_ID_COLUMN)
        .distinct()
    )
    filter_affected = partial(restrict_to_keys, keys=affected_users, nulls_match=True)
    table.restate(
        build_path_model(stage_events(filter_affected(events)), campaigns, utc_now()),
        filter_affected,
        load_number,
    )


def conversion_paths_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    second_load_from: date = date(2025, 9, 1),
) -> DataFrame:
    """Build the path model from events loaded before a cutoff date, upsert the rest, and diff the two versions."""
    events = load(spark, source, "marketing_events")
    campaigns = load(spark, source, "dim_campaigns")
    table = path_table(spark, f"{output_folder(spark, output_dir)}/paths")
    upsert_conversion_paths(table, events, campaigns, 1, loaded_before=second_load_from)
    upsert_conversion_paths(table, events, campaigns, 2, loaded_from=second_load_from)

    tracked_fields = struct(
        "conversion_value",
        "impression_touch_count",
        "click_touch_count",
        "conversion_path_type",
    )
    before = table.read(before=2).select(*CONVERSION_KEY, tracked_fields.alias("old"))
    after = table.read(before=3).select(*CONVERSION_KEY, tracked_fields.alias("new"))
    old, new = F.max("old"), F.max("new")
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old != new, "updated")
    )
    versions = before.unionByName(after, allowMissingColumns=True).groupBy(
        *CONVERSION_KEY
    )
    diff = versions.agg(
        coalesce(new, old).alias("path"),
        change_type.otherwise("unchanged").alias("change_type"),
    )
    return diff.select(*CONVERSION_KEY, "path.*", "change_type")
