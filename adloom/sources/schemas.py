"""Input table schemas. Timestamps are UTC; micros are millionths of a unit."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]


def typed(dtype: str, *names: str) -> dict[str, str]:
    """Map each column name to the same data type."""
    return dict.fromkeys(names, dtype)


# One row per ad event. advertiser_id is the account, nativead_id the creative and uniq_imp_id the user.
AD_LOG: Schema = {
    "auction_id": "string",
    **typed("timestamp_ntz", "request_time", "received"),
    "shard": "int",
    **typed(
        "bigint",
        "advertiser_id",
        "sub_advertiser_id",
        "line_item_id",
        "campaign_id",
        "nativead_id",
    ),
    "network_id": "bigint",
    **typed(
        "string", "uniq_imp_id", "request_duid_sha256", "most_associated_duid_sha256"
    ),
    **typed("string", "matched_cseg_and_rt", "dma", "conv_tracker_id", "deal_id"),
    **typed(
        "string",
        "supply_inventory_type",
        "device_type",
        "page",
        "country",
        "region",
        "zipcode",
    ),
    "device_dnt": "int",
    **typed("double", "device_geo_lat", "device_geo_long"),
    **typed(
        "string",
        "ip_address",
        "ip_address_sha256",
        "last_ip",
        "device_id",
        "user_agent",
    ),
    **typed("string", "device_ifa", "conv_order_id", "email_recipient_address"),
    **typed("int", "has_won", "has_click", "has_conv", "has_ltconv", "has_s_ltconv"),
    "has_secondary_conversion": "int",
    "line_item_has_secondary_conversion_deduped": "int",
    "advertiser_has_secondary_conversion_deduped": "int",
    **typed(
        "bigint",
        "cost",
        "cost_usd",
        "campaign_conversion_revenue",
        "en_pl_margin",
        "addon_cost",
    ),
    **typed("bigint", "bid_price", "win_price", "margin"),
    **typed(
        "string", "total_time_on_site", "local_visit_timestamp", "email_event_timestamp"
    ),
    **typed("bigint", "stats_imp_time", "stats_click_time"),
}

# Hourly metrics from the stats store for the same traffic. user_id is the account.
CAMPAIGN_STATS: Schema = {
    **typed("bigint", "user_id", "campaign_id"),
    "cached_hour": "timestamp_ntz",
    **typed("bigint", "cost", "imp", "click", "conv", "ltc", "skan_conv"),
}

# Union of the platform's name lookup tables, with one row per (kind, entity_id).
AD_ENTITIES: Schema = {
    "entity_id": "bigint",
    **typed(
        "string", "kind", "name", "code", "display_name", "campaign_type", "zone_label"
    ),
    **typed(
        "bigint",
        "user_id",
        "sub_advertiser_id",
        "line_item_id",
        "campaign_id",
        "native_ad_id",
    ),
}

IDENTITY_GRAPH: Schema = {
    "person_id": "string",
    "devices": "array<struct<id:string,link_type:string>>",
    **typed("int", "snap_year", "snap_month", "snap_day", "snap_hour"),
}

PARTNER_CROSSWALK: Schema = typed("string", "person_id", "partner_id")

# Panel-reported ground truth for who uses a device in the identity graph.
DEVICE_VERIFICATIONS: Schema = {
    "verification_id": "bigint",
    **typed("string", "device_id", "person_id"),
    "verified_at": "timestamp_ntz",
}

MARKETING_EVENTS: Schema = {
    **typed(
        "string",
        "event_id",
        "anonymous_user_id",
        "auction_id",
        "campaign_id",
        "line_item_id",
    ),
    **typed(
        "string",
        "creative_id",
        "conversion_tracker_id",
        "conversion_event_id",
        "order_id",
    ),
    **typed("timestamp_ntz", "event_at", "loaded_at"),
    **typed(
        "string",
        "event_type",
        "supply_inventory_type",
        "device_type",
        "country",
        "region",
        "city",
    ),
    **typed("double", "cost_micros", "conversion_value"),
    "conversion_count_type": "string",
    **typed(
        "boolean", "has_impression", "has_click", "has_conversion", "is_test_event"
    ),
}

DIM_CAMPAIGNS: Schema = {
    **typed(
        "string",
        "campaign_id",
        "campaign_name",
        "account_id",
        "channel",
        "campaign_type",
    ),
    **typed("string", "status", "primary_goal"),
    **typed("double", "primary_goal_amount", "budget_amount"),
    **typed("date", "start_date", "end_date"),
    "is_deleted": "boolean",
}

DAILY_DELIVERY: Schema = {
    "activity_date": "date",
    **typed(
        "string", "campaign_id", "line_item_id", "supply_inventory_type", "device_type"
    ),
    **typed("bigint", "impressions", "clicks", "conversions", "reach_count"),
    "media_cost": "double",
}

CRM_ACCOUNTS: Schema = {
    **typed("string", "account_id", "account_name", "segment", "region"),
    "updated_at": "timestamp_ntz",
}

OPPORTUNITIES: Schema = {
    **typed(
        "string",
        "opportunity_id",
        "account_id",
        "stage_name",
        "created_at",
        "close_date",
    ),
    "amount": "double",
    "updated_at": "timestamp_ntz",
}

TOUCHPOINTS: Schema = {
    **typed("string", "touchpoint_id", "opportunity_id", "account_id", "campaign_id"),
    **typed("string", "campaign_type", "channel", "touch_date"),
}

REVENUE_SOURCE: Schema = {"opportunity_id": "string", "amount_source": "double"}

SCHEMAS: Mapping[str, Schema] = {
    "ad_log": AD_LOG,
    "campaign_stats": CAMPAIGN_STATS,
    "ad_entities": AD_ENTITIES,
    "identity_graph": IDENTITY_GRAPH,
    "partner_crosswalk": PARTNER_CROSSWALK,
    "device_verifications": DEVICE_VERIFICATIONS,
    "marketing_events": MARKETING_EVENTS,
    "dim_campaigns": DIM_CAMPAIGNS,
    "daily_delivery": DAILY_DELIVERY,
    "crm_accounts": CRM_ACCOUNTS,
    "opportunities": OPPORTUNITIES,
    "touchpoints": TOUCHPOINTS,
    "revenue_source": REVENUE_SOURCE,
}


def ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
