"""Stage tracked marketing events and deduplicate conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    to_date,
    when,
)

from adloom.functions.numbers import amount_or_zero, nan_to_null
from adloom.functions.text import normalize_keyword, label
from adloom.operators.joins import repeat_rows

USER_ID_COLUMN = "anonymous_user_id"
ID_COLUMNS = """
    event_id anonymous_user_id auction_id campaign_id line_item_id creative_id
    conversion_tracker_id conversion_event_id order_id
""".split()
LABEL_COLUMNS = ("supply_inventory_type", "device_type", "country", "region", "city")
# Conversion events that match on these columns represent the same purchase or sign-up.
DEDUPE_GROUP_COLUMNS = (USER_ID_COLUMN, "conversion_tracker_id", "dedupe_key")
# The grain of the conversion path model.
CONVERSION_KEY = (
    "conversion_event_id",
    USER_ID_COLUMN,
    "conversion_tracker_id",
    "campaign_id",
    "conversion_at",
)


def stage_events(events: DataFrame) -> DataFrame:
    """Drop test and undated events, normalize text, and fill null ``has_*`` flags from the event type."""
    valid_events = events.filter(
        col("event_at").isNotNull() & ~col("is_test_event").eqNullSafe(True)
    )
    event_type = normalize_keyword("event_type")
    flags = {
        f"has_{name}": event_type == name
        for name in ("impression", "click", "conversion")
    }
    return valid_events.select(
        *ID_COLUMNS,
        "event_at",
        to_date("event_at").alias("event_date"),
        event_type.alias("event_type"),
        *[label(name).alias(name) for name in LABEL_COLUMNS],
        nan_to_null("cost_micros").alias("cost_micros"),
        nan_to_null("conversion_value").alias("conversion_value"),
        coalesce(normalize_keyword("conversion_count_type"), lit("multiple")).alias(
            "conversion_count_type"
        ),
        *[coalesce(flag, fallback).alias(flag) for flag, fallback in flags.items()],
    )


def select_conversion_events(staged: DataFrame) -> DataFrame:
    """Select all conversion events and add a ``dedupe_key`` that identifies the purchase."""
    return staged.filter("has_conversion").select(
        col("event_id").alias("source_event_id"),
        coalesce("conversion_event_id", "event_id").alias("conversion_event_id"),
        USER_ID_COLUMN,
        "conversion_tracker_id",
        "campaign_id",
        "order_id",
        col("event_at").alias("conversion_at"),
        col("event_date").alias("conversion_date"),
        amount_or_zero("conversion_value").alias("conversion_value"),
        "conversion_count_type",
        coalesce("order_id", "conversion_event_id", "event_id").alias("dedupe_key"),
    )


def aggregate_conversion_slots(staged: DataFrame) -> DataFrame:
    """Deduplicate conversions in a single aggregation, for batch or streaming input.

    Every event is assigned to its dedupe group's shared (null) ``slot``, which keeps the earliest event,
    breaking ties by lowest id. Events that are not count-once also get a slot keyed by their own id.
    ``copies`` is how many times the retained event counts: once per exact duplicate in its own slot, and
    once in the shared slot only if it is a count-once event.
    """
    events = select_conversion_events(staged)
    is_count_once = col("conversion_count_type") == "once"
    shared_slot = lit(None).cast("string")
    slots = when(is_count_once, array(shared_slot)).otherwise(
        array(shared_slot, "source_event_id")
    )
    order_by = ("conversion_at", "source_event_id")
    event = struct(
        *order_by,
        *[
            name
            for name in events.columns
            if name not in (*DEDUPE_GROUP_COLUMNS, *order_by)
        ],
    )
    copies = (
        when(col("slot").isNotNull(), col("claims")).when(is_count_once, 1).otherwise(0)
    )
    return (
        events.withColumn("slot", explode(slots))
        .groupBy(*DEDUPE_GROUP_COLUMNS, "slot")
        .agg(F.min(event).alias("holder"), count("*").alias("claims"))
        .select("*", "holder.*")
        .select(*events.columns, "slot", copies.alias("copies"))
    )


def get_retained_conversions(staged: DataFrame) -> DataFrame:
    """Return one row per retained conversion event, with the number of identical rows retained in ``copies``."""
    return (
        aggregate_conversion_slots(staged)
        .filter(col("copies") > 0)
        .drop("slot", "dedupe_key")
    )


def dedupe_conversions(staged: DataFrame) -> DataFrame:
    """Drop count-once conversion events that are not the first in their dedupe group; keep all others."""
    return repeat_rows(get_retained_conversions(staged), "copies")


def merge_conversions(staged: DataFrame) -> DataFrame:
    """Merge retained conversions by ``CONVERSION_KEY``, returning the maximum value and merged row count."""
    by_key = get_retained_conversions(staged).groupBy(
        *CONVERSION_KEY, "conversion_date"
    )
    return by_key.agg(
        F.max("conversion_value").alias("conversion_value"),
        F.sum("copies").alias("merged_rows"),
    )
