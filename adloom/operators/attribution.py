"""Multi-touch attribution of sales opportunity amounts to marketing touchpoints."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    format_string,
    isnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from adloom.functions.columns import ColumnOrName, as_column
from adloom.functions.numbers import exact_sum, nan_to_null, null_to_zero
from adloom.functions.text import UNKNOWN
from adloom.functions.times import strict_date
from adloom.operators.joins import lookup_join
from adloom.operators.profiling import mark_duplicates
from adloom.operators.sequencing import add_row_numbers
from adloom.sources.scratch import materialize

WON, LOST = "Closed Won", "Closed Lost"
# Position-based attribution: the first and last touches each get END_WEIGHT; the others split MIDDLE_WEIGHT.
END_WEIGHT, MIDDLE_WEIGHT = 0.4, 0.2
ATTRIBUTION_MODELS = ("first_touch", "last_touch", "even_touch", "weighted")
CHANNEL_KEY = ("campaign_type", "channel")
# Touches that match on these columns are duplicates.
TOUCH_DEDUPE_KEY = (
    "opportunity_id",
    "account_id",
    "campaign_id",
    "channel",
    "touch_date",
)


def get_latest_opportunities(opportunities: DataFrame) -> DataFrame:
    """Return the most recently synced version of each opportunity, with parsed dates and a ``versions`` count."""
    parsed = opportunities.filter(col("opportunity_id").isNotNull()).withColumns(
        {
            "created_at": strict_date("created_at"),
            "close_date": strict_date("close_date"),
            "amount": nan_to_null("amount"),
        }
    )
    sort_key = struct(
        "updated_at", "amount", "close_date", "created_at", "account_id", "stage_name"
    )
    latest = parsed.groupBy("opportunity_id").agg(
        F.max(sort_key).alias("row"), count("*").alias("versions")
    )
    fields = (
        "account_id",
        "stage_name",
        "created_at",
        "close_date",
        "amount",
        "updated_at",
    )
    return latest.select(
        "opportunity_id", *[f"row.{name}" for name in fields], "versions"
    )


def clean_touches(touchpoints: DataFrame) -> DataFrame:
    """Parse touch dates (null if invalid) and fill null campaign types and channels with ``UNKNOWN``."""
    return touchpoints.withColumn("touch_date", strict_date("touch_date")).fillna(
        UNKNOWN, list(CHANNEL_KEY)
    )


def _join_deals(touches: DataFrame, deals: DataFrame, how: str = "left") -> DataFrame:
    deal_attributes = deals.select(
        "opportunity_id",
        col("account_id").alias("deal_account_id"),
        "close_date",
        "amount",
    )
    return lookup_join(touches, deal_attributes, "opportunity_id", how)


def _is_valid_touch() -> Column:
    not_after_close = col("close_date").isNull() | (
        col("touch_date") <= col("close_date")
    )
    return (col("account_id") == col("deal_account_id")) & not_after_close


def audit_touchpoints(touches: DataFrame, deals: DataFrame) -> DataFrame:
    """Return the cleaned touches that have data quality issues, with the most severe issue as ``issue_type``."""
    deal_account_id = col("deal_account_id")
    issue_type = (
        when(col("touch_date") > col("close_date"), "touch_after_close")
        .when(col("touch_date").isNull(), "missing_touch_date")
        .when(col("campaign_type") == UNKNOWN, "missing_campaign_type")
        .when(deal_account_id.isNull(), "opportunity_not_found")
        .when(~deal_account_id.eqNullSafe(col("account_id")), "account_mismatch")
        .when(col("is_duplicate"), "duplicate_touchpoint")
    )
    joined = _join_deals(mark_duplicates(touches, TOUCH_DEDUPE_KEY), deals)
    return joined.select(*touches.columns, issue_type.alias("issue_type")).filter(
        col("issue_type").isNotNull()
    )


def issue_counts(audit: DataFrame) -> DataFrame:
    return audit.groupBy("issue_type").agg(count("*").alias("touchpoints"))


def join_valid_touches(touches: DataFrame, deals: DataFrame) -> DataFrame:
    """Add the deal's close date and amount, keeping touches that match its account and are not after its close."""
    return (
        _join_deals(touches, deals, "inner")
        .filter(_is_valid_touch())
        .drop("deal_account_id")
    )


def dedupe_touches(touches: DataFrame) -> DataFrame:
    """Deduplicate touches on ``TOUCH_DEDUPE_KEY``, keeping the row with the lowest ``touchpoint_id``."""
    other_columns = [
        name
        for name in touches.columns
        if name not in (*TOUCH_DEDUPE_KEY, "touchpoint_id")
    ]
    deduped = touches.groupBy(*TOUCH_DEDUPE_KEY).agg(
        F.min(struct("touchpoint_id", *other_columns)).alias("first")
    )
    return deduped.select(*TOUCH_DEDUPE_KEY, "first.*").select(*touches.columns)


def sequence_touches(touches: DataFrame) -> DataFrame:
    """Add ``touch_sequence`` and ``touch_count`` per opportunity, ordering by date (nulls last), then ID."""
    order_by = [isnull("touch_date"), "touch_date", "touchpoint_id"]
    return add_row_numbers(
        touches, ["opportunity_id"], order_by, "touch_sequence", "touch_count"
    )


def build_touch_sequences(touches: DataFrame, deals: DataFrame) -> DataFrame:
    """Return each opportunity's valid touches, deduplicated and numbered."""
    return sequence_touches(
        materialize(dedupe_touches(join_valid_touches(touches, deals)))
    )


def normalize_weights(
    df: DataFrame, keys: Sequence[str], weight_col: str, output_col: str
) -> DataFrame:
    """Add each weight's share of its group total as ``output_col`` (null if the total is 0). Groups may be any size."""
    totals = df.groupBy(*keys).agg(exact_sum(weight_col).alias("_total"))
    joined = lookup_join(df, totals, keys, nulls_match=True)
    return joined.withColumn(output_col, try_divide(weight_col, "_total")).drop(
        "_total"
    )


def end_weight(touch_count: ColumnOrName) -> Column:
    """Return the weight of the first or last touch. In a single-touch path, the touch is both and gets it twice."""
    return when(as_column(touch_count) > 2, END_WEIGHT).otherwise(0.5)


def middle_weight(touch_count: ColumnOrName) -> Column:
    """Return the weight of each touch between the first and the last."""
    middle_count = as_column(touch_count) - 2
    return when(
        middle_count > 0, try_divide(lit(MIDDLE_WEIGHT), middle_count)
    ).otherwise(0.0)


def position_weight(position: Column, touch_count: Column) -> Column:
    is_first_or_last = (position == 1) | (position == touch_count)
    return (
        when(touch_count == 1, 1.0)
        .when(is_first_or_last, end_weight(touch_count))
        .otherwise(middle_weight(touch_count))
    )


def model_credits(
    value: Column, position: Column, touch_count: Column
) -> dict[str, Column]:
    """Return the portion of ``value`` credited to the touch at ``position`` under each of the ``ATTRIBUTION_MODELS``."""
    return {
        "first_touch": when(position == 1, value).otherwise(0.0),
        "last_touch": when(position == touch_count, value).otherwise(0.0),
        "even_touch": value / touch_count,
        "weighted": value * position_weight(position, touch_count),
    }


def credit_touches(sequences: DataFrame, as_of: date) -> DataFrame:
    """Build the attribution ledger: the amount credited to each touch under each model, regardless of deal stage.

    Under every model, an opportunity's credits sum to its amount. For deals with no close date,
    ``days_before_close`` is measured to ``as_of``.
    """
    position = col("touch_sequence")
    touch_count = col("touch_count")
    credits = model_credits(null_to_zero("amount"), position, touch_count)
    touch_columns = [
        "touchpoint_id",
        "opportunity_id",
        "campaign_id",
        *CHANNEL_KEY,
        "touch_date",
        "touch_sequence",
        "touch_count",
    ]
    return sequences.select(
        *touch_columns,
        datediff(coalesce("close_date", lit(as_of)), "touch_date").alias(
            "days_before_close"
        ),
        position_weight(position, touch_count).alias("position_weight"),
        *[credit.alias(f"{model}_influence") for model, credit in credits.items()],
    )


def summarize_influence(ledger: DataFrame) -> DataFrame:
    """Aggregate touch counts, opportunity counts and each model's credit by campaign type and channel."""
    return ledger.groupBy(*CHANNEL_KEY).agg(
        count("*").alias("touchpoints"),
        count_distinct("opportunity_id").alias("opportunities"),
        *[
            exact_sum(f"{model}_influence").alias(f"{model}_amount")
            for model in ATTRIBUTION_MODELS
        ],
    )


def top_channels(summary: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows, ranked by weighted credit rounded to cents and formatted for a bar chart."""
    order_by = [F.round("weighted_amount", 2).desc(), *CHANNEL_KEY]
    window = Window.orderBy(*order_by)
    max_amount = F.max("weighted_amount").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    top_rows = summary.orderBy(*order_by).limit(limit)
    return top_rows.select(
        row_number().over(window).alias("place"),
        *CHANNEL_KEY,
        format_string("%s (%s)", *CHANNEL_KEY).alias("label"),
        "weighted_amount",
        when(max_amount > 0, try_divide("weighted_amount", max_amount))
        .otherwise(0.0)
        .alias("share_of_max"),
    )


def coverage_by_stage(touches: DataFrame, deals: DataFrame) -> DataFrame:
    """Return per-stage counts and amounts for deals with a valid touch, only invalid touches, or no touches."""
    touched_deals = (
        _join_deals(touches, deals, "inner")
        .groupBy("opportunity_id")
        .agg((count_if(_is_valid_touch()) > 0).alias("is_influenced"))
    )
    is_influenced = col("is_influenced")
    categories = {
        "influenced": is_influenced,
        "rejected": ~is_influenced,
        "untouched": is_influenced.isNull(),
    }
    aggregations = [
        count("*").alias("opportunities"),
        exact_sum("amount").alias("total_amount"),
    ]
    for name, condition in categories.items():
        aggregations.append(count_if(condition).alias(f"{name}_count"))
        aggregations.append(
            exact_sum(when(condition, col("amount"))).alias(f"{name}_amount")
        )
    return (
        deals.join(touched_deals, "opportunity_id", "left")
        .groupBy("stage_name")
        .agg(*aggregations)
    )
