"""Clean and look up warehouse campaign attributes for reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from adloom.functions.numbers import amount_or_zero, nan_to_null
from adloom.functions.text import UNKNOWN, label
from adloom.operators.joins import lookup_join

NO_GOAL_LABEL = "No Goal"
# Defaults shown in reports when an attribute is null or its campaign is missing or deleted.
NULL_PLACEHOLDERS = {
    "account_id": "No Account",
    "channel": UNKNOWN,
    "campaign_type": UNKNOWN,
    "campaign_status": UNKNOWN,
    "primary_goal": NO_GOAL_LABEL,
}
UNNAMED_CAMPAIGN = "Unnamed Campaign"
UNKNOWN_CAMPAIGN = "Unknown Campaign"


def clean_campaigns(campaigns: DataFrame) -> DataFrame:
    """Drop soft-deleted campaigns, normalize text and replace nulls with placeholders."""
    non_deleted = campaigns.filter(
        ~col("is_deleted").eqNullSafe(True)
    ).withColumnRenamed("status", "campaign_status")
    return non_deleted.select(
        "campaign_id",
        label("campaign_name", UNNAMED_CAMPAIGN).alias("campaign_name"),
        *[
            label(name, placeholder).alias(name)
            for name, placeholder in NULL_PLACEHOLDERS.items()
        ],
        nan_to_null("primary_goal_amount").alias("primary_goal_amount"),
        amount_or_zero("budget_amount").alias("budget_amount"),
        col("start_date").alias("campaign_start_date"),
        col("end_date").alias("campaign_end_date"),
    )


def enrich_campaign(df: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add campaign attributes from the raw ``campaigns`` table, with ``is_known`` flagging matched rows."""
    campaign_lookup = clean_campaigns(campaigns).select(
        lit(True).alias("is_known"), "*"
    )
    defaults = {
        "is_known": False,
        "campaign_name": UNKNOWN_CAMPAIGN,
        **NULL_PLACEHOLDERS,
    }
    return lookup_join(df, campaign_lookup, "campaign_id").fillna(defaults)
