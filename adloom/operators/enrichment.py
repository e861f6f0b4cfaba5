"""Enrich log rows with names for their ids and codes. Enrichment never adds or drops rows."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from adloom.operators.entities import (
    HIERARCHY,
    audience_names,
    deal_names,
    get_hierarchy_names,
    market_names,
    network_names,
    select_entity_kind,
    tracker_names,
)
from adloom.operators.joins import join_lookups, lookup_join

# Maps each code column in the log to the function that builds its name lookup.
CODE_LOOKUPS = {
    "matched_cseg_and_rt": audience_names,
    "dma": market_names,
    "conv_tracker_id": tracker_names,
    "network_id": network_names,
    "deal_id": deal_names,
}


def find_finest_level(columns: Collection[str]) -> str | None:
    """Return the most granular hierarchy id column in ``columns``, or None if there is none."""
    return next((level for level in reversed(HIERARCHY) if level in columns), None)


def level_keys(level: str) -> tuple[str, ...]:
    """Return the log's join keys for ``level``. A creative can run in several campaigns, so it needs both ids."""
    return ("campaign_id", level) if level == "nativead_id" else (level,)


def build_hierarchy_lookup(entities: DataFrame, level: str) -> DataFrame:
    """Build a lookup keyed by ``level_keys``, with the hierarchy ids and names in a ``_branch`` struct.

    If a higher-level entity's campaigns have conflicting parents for it, the minimum struct is used.
    """
    names = get_hierarchy_names(entities, level)
    key = col(HIERARCHY[level][0]).alias(level)
    hierarchy_struct = struct(*names.columns)
    if level == "nativead_id":
        return names.select("campaign_id", key, hierarchy_struct.alias("_branch"))
    return names.groupBy(key).agg(F.min(hierarchy_struct).alias("_branch"))


def enrich_log(
    log: DataFrame, entities: DataFrame, level: str | None = None
) -> DataFrame:
    """Add hierarchy ids and names from the account down to ``level``, then a name for each code column.

    Log columns take precedence over hierarchy columns with the same name. ``deal_id`` is masked with an
    empty string unless the client supplied the deal and so already knows it; the deal name is kept.
    """
    log_columns = log.columns
    lookups = (
        {}
        if level is None
        else {level_keys(level): build_hierarchy_lookup(entities, level)}
    )
    lookups |= {
        (code,): build_lookup(entities)
        for code, build_lookup in CODE_LOOKUPS.items()
        if code in log_columns
    }
    enriched = join_lookups(log, lookups)
    if "deal_id" in log_columns:
        masked_deal_id = when(col("is_own_deal"), col("deal_id")).otherwise("")
        enriched = enriched.withColumn("deal_id", masked_deal_id).drop("is_own_deal")
    if level is None:
        return enriched
    new_fields = [
        f"_branch.{name}"
        for name in enriched.schema["_branch"].dataType.names
        if name not in log_columns
    ]
    return enriched.select(
        *log_columns, *new_fields, *enriched.drop(*log_columns, "_branch").columns
    )


def enrich_line_item(df: DataFrame, entities: DataFrame) -> DataFrame:
    """Add ``line_item_name``, matching only line items that belong to the row's account."""
    names = select_entity_kind(
        entities,
        "line_item",
        advertiser_id="user_id",
        line_item_id="entity_id",
        line_item_name="name",
    )
    return lookup_join(df, names, ["advertiser_id", "line_item_id"])
