"""Lookups built from the platform's entity name tables. Each has exactly one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    lit,
    split,
    when,
)

from adloom.functions.text import is_present
from adloom.functions.times import UTC
from adloom.operators.joins import lookup_join, measured

# Hierarchy levels from the top down, mapping each log id column to its columns in the name lookup.
# In the log, advertiser_id is the account; in the lookup, it is the sub-advertiser.
HIERARCHY = {
    "advertiser_id": ("account_id", "account_name"),
    "sub_advertiser_id": ("advertiser_id", "advertiser_name"),
    "line_item_id": ("campaign_group_id", "campaign_group_name"),
    "campaign_id": ("campaign_id", "campaign_name", "campaign_type"),
    "nativead_id": ("creative_id", "creative_name"),
}


def select_entity_kind(entities: DataFrame, kind: str, /, **columns: str) -> DataFrame:
    """Filter entities to one ``kind`` and select the columns given as ``alias=source_column``."""
    return entities.filter(col("kind") == kind).select(
        *[col(old).alias(new) for new, old in columns.items()]
    )


def _is_iana_zone(spark: SparkSession, column_name: str) -> Column:
    """Check for a valid IANA time zone using the JVM's zone list, since Spark fails on unknown zones."""
    java = spark._jvm.java
    jvm_zones = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    # Java lists the non-IANA SystemV zones and omits five IANA zones that it supports.
    zones = [zone for zone in jvm_zones if not zone.startswith("SystemV/")] + [
        "EST",
        "MST",
        "HST",
        "GMT+0",
        "GMT-0",
    ]
    return array_contains(split(lit(" ".join(zones)), " "), col(column_name))


def get_account_zones(entities: DataFrame) -> DataFrame:
    """Return each account's ``zone_label`` and ``zone_id``. The id is null unless the label maps to a valid zone."""
    zones = (
        select_entity_kind(entities, "time_zone", zone_label="code", zone_id="name")
        .groupBy("zone_label")
        .agg(F.max("zone_id").alias("zone_id"))
        .filter(_is_iana_zone(entities.sparkSession, "zone_id"))
    )
    accounts = select_entity_kind(
        entities, "account", advertiser_id="entity_id", zone_label="zone_label"
    )
    return lookup_join(accounts, zones, "zone_label")


def with_account_zone(log: DataFrame, zones: DataFrame) -> DataFrame:
    """Add each account's reporting ``zone_id`` from ``get_account_zones``, defaulting to UTC."""
    lookup = measured(zones.select("advertiser_id", "zone_id"))
    return lookup_join(log, lookup, "advertiser_id").fillna(UTC, ["zone_id"])


def get_hierarchy_names(entities: DataFrame, level: str = "nativead_id") -> DataFrame:
    """Return the distinct ids and names from the account down to ``level``, a key of ``HIERARCHY``.

    Only complete hierarchies are included: a campaign must have a creative and all three of its parents.
    """
    if level not in HIERARCHY:
        raise ValueError(
            f"unknown hierarchy level {level!r}; choose from {', '.join(HIERARCHY)}"
        )
    campaigns = select_entity_kind(
        entities,
        "campaign",
        campaign_id="entity_id",
        campaign_name="name",
        campaign_type="campaign_type",
        account_id="user_id",
        advertiser_id="sub_advertiser_id",
        campaign_group_id="line_item_id",
    )
    links = select_entity_kind(
        entities,
        "campaign_creative",
        campaign_id="campaign_id",
        creative_id="native_ad_id",
    )
    hierarchy = lookup_join(links.distinct(), campaigns, "campaign_id", "inner")
    prefixes = {
        "creative": "creative",
        "line_item": "campaign_group",
        "sub_advertiser": "advertiser",
        "account": "account",
    }
    for kind, prefix in prefixes.items():
        names = select_entity_kind(
            entities, kind, **{f"{prefix}_id": "entity_id", f"{prefix}_name": "name"}
        )
        hierarchy = lookup_join(hierarchy, names, f"{prefix}_id", "inner")

    depth = list(HIERARCHY).index(level) + 1
    names = hierarchy.select(
        *[name for columns in list(HIERARCHY.values())[:depth] for name in columns]
    )
    return names if level == "nativead_id" else names.distinct()


def _build_code_lookup(
    entities: DataFrame, kind: str, key: str, name: str
) -> DataFrame:
    """Build a code (``key``) to ``name`` lookup for ``kind``, keeping the minimum name for duplicate codes."""
    codes = select_entity_kind(entities, kind, **{key: "code", name: "name"}).filter(
        is_present(key)
    )
    return codes.groupBy(key).agg(F.min(name).alias(name))


def market_names(entities: DataFrame) -> DataFrame:
    return _build_code_lookup(entities, "market", "dma", "dma_name")


def tracker_names(entities: DataFrame) -> DataFrame:
    return _build_code_lookup(entities, "tracker", "conv_tracker_id", "conversion_name")


def network_names(entities: DataFrame) -> DataFrame:
    return select_entity_kind(
        entities, "network", network_id="entity_id", network_name="name"
    )


def build_audience_dimension(entities: DataFrame) -> DataFrame:
    """Return one ``audience`` per segment code. Custom segments take precedence over retargeting segments."""
    is_custom = col("kind") == "custom_segment"
    segments = entities.filter(
        (is_custom | (col("kind") == "rt_segment")) & is_present("code")
    )
    custom_name = F.min(when(is_custom, coalesce("display_name", "name")))
    return segments.groupBy(col("code").alias("matched_cseg_and_rt")).agg(
        when(bool_or(is_custom), custom_name)
        .otherwise(F.min("name"))
        .alias("audience"),
        F.min(when(is_custom, col("entity_id"))).alias("custom_segment_id"),
    )


def audience_names(entities: DataFrame) -> DataFrame:
    return build_audience_dimension(entities).drop("custom_segment_id")


def deal_names(entities: DataFrame) -> DataFrame:
    """Return each deal code's ``deal_name`` and whether the client supplied the deal."""
    deals = entities.filter(col("kind").isin("deal", "own_deal") & is_present("code"))
    return deals.groupBy(col("code").alias("deal_id")).agg(
        F.min(when(col("kind") == "deal", col("name"))).alias("deal_name"),
        bool_or(col("kind") == "own_deal").alias("is_own_deal"),
    )
