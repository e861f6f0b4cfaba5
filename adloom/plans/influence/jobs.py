"""Jobs that attribute sales pipeline value to marketing touches."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from adloom.functions.columns import any_of
from adloom.operators.attribution import (
    CHANNEL_KEY,
    ATTRIBUTION_MODELS,
    audit_touchpoints,
    clean_touches,
    coverage_by_stage,
    credit_touches,
    issue_counts,
    get_latest_opportunities,
    summarize_influence,
    top_channels,
    build_touch_sequences,
)
from adloom.operators.joins import restrict_to_keys
from adloom.operators.markov import (
    count_transitions,
    compute_removal_effects,
    add_transition_probabilities,
)
from adloom.operators.ordering import order_report
from adloom.plans.defaults import AS_OF
from adloom.session import run_concurrently
from adloom.sources.loads import UpsertTable
from adloom.sources.scratch import materialize, output_folder
from adloom.sources.tables import Source, load, rebuild_table

logger = logging.getLogger(__name__)

LEDGER_SCHEMA = {
    **dict.fromkeys(
        ("touchpoint_id", "opportunity_id", "campaign_id", *CHANNEL_KEY), "string"
    ),
    "touch_date": "date",
    "touch_sequence": "bigint",
    "touch_count": "bigint",
    "days_before_close": "int",
    "position_weight": "double",
    **{f"{model}_influence": "double" for model in ATTRIBUTION_MODELS},
}


def _load_touches_and_opportunities(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    touchpoints = load(spark, source, "touchpoints")
    opportunities = load(spark, source, "opportunities")
    return clean_touches(touchpoints), get_latest_opportunities(opportunities)


def _write_audit(touches: DataFrame, deals: DataFrame, folder: str) -> DataFrame:
    """Write and return the invalid touches, and record counts for each of the six issue types."""
    audit = rebuild_table(
        audit_touchpoints(touches, deals), f"{folder}/touchpoint_audit"
    )
    for issue, touch_count in rebuild_table(
        issue_counts(audit), f"{folder}/issue_counts"
    ).collect():
        logger.info("%s: %d touches", issue, touch_count)
    return audit


def campaign_influence_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Attribute opportunity amounts to marketing touches under four models, by campaign type and channel.

    Writes ``touchpoint_audit``, ``issue_counts``, ``credit_ledger`` and ``summary`` to ``output_dir``.
    """
    folder = output_folder(spark, output_dir)
    touches, deals = _load_touches_and_opportunities(spark, source)

    def write_ledger_and_summary() -> DataFrame:
        ledger = rebuild_table(
            credit_touches(build_touch_sequences(touches, deals), as_of),
            f"{folder}/credit_ledger",
        )
        summary = order_report(
            summarize_influence(ledger), "weighted_amount", CHANNEL_KEY
        )
        return rebuild_table(summary, f"{folder}/summary")

    summary, _ = run_concurrently(
        spark, write_ledger_and_summary, partial(_write_audit, touches, deals, folder)
    )
    return summary


def current_opportunities(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate CRM opportunities to the latest row per ID, setting invalid dates and amounts to null."""
    return get_latest_opportunities(load(spark, source, "opportunities"))


def touchpoint_audit(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write invalid marketing touches, each with its most severe issue, and their counts by issue."""
    return _write_audit(
        *_load_touches_and_opportunities(spark, source),
        output_folder(spark, output_dir),
    )


def touchpoint_issue_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count invalid marketing touches by issue to help prioritize upstream fixes."""
    return issue_counts(
        audit_touchpoints(*_load_touches_and_opportunities(spark, source))
    )


def touchpoint_credit_ledger(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return the sequenced valid touches with first-touch, last-touch, linear and position-weighted credit."""
    return credit_touches(
        build_touch_sequences(*_load_touches_and_opportunities(spark, source)), as_of
    )


def top_influence_channels(
    spark: SparkSession, source: Source, top_n: int = 8
) -> DataFrame:
    """Return the ``top_n`` campaign type and channel pairs by position-weighted credit."""
    return top_channels(
        summarize_influence(touchpoint_credit_ledger(spark, source)), top_n
    )


def influence_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report per sales stage how much value is attributed to marketing, and how much has invalid or no touches."""
    return coverage_by_stage(*_load_touches_and_opportunities(spark, source))


def ledger_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(
        spark, path, LEDGER_SCHEMA, keys=("opportunity_id", "touchpoint_id")
    )


def upsert_touch_credits(
    ledger: UpsertTable,
    touches: DataFrame,
    deals: DataFrame,
    load_number: int,
    as_of: date,
    changed: DataFrame | None = None,
) -> None:
    """Recompute credits for the opportunities in ``changed`` (default: all) from the ``touches`` loaded so far.

    A new touch changes every credit of its own opportunity but no others, so only the affected
    opportunities are rewritten. Loads that have already been applied are skipped.
    """
    if not ledger.is_pending(load_number):
        return
    if changed is None:
        ledger.replace(
            credit_touches(build_touch_sequences(touches, deals), as_of), load_number
        )
        return
    filter_affected = partial(
        restrict_to_keys, keys=materialize(changed.select("opportunity_id").distinct())
    )
    ledger.restate(
        credit_touches(build_touch_sequences(touches, filter_affected(deals)), as_of),
        filter_affected,
        load_number,
    )


def influence_ledger_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff_date: date = date(2025, 8, 1),
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the ledger from touches before ``cutoff_date``, upsert the rest, and report each row's change type."""
    touches, deals = _load_touches_and_opportunities(spark, source)
    ledger = ledger_table(spark, f"{output_folder(spark, output_dir)}/ledger")
    is_before_cutoff = any_of([col("touch_date") < cutoff_date])
    upsert_touch_credits(ledger, touches.filter(is_before_cutoff), deals, 1, as_of)
    upsert_touch_credits(
        ledger, touches, deals, 2, as_of, changed=touches.filter(~is_before_cutoff)
    )

    previous_ledger = ledger.read(before=2).select(
        *ledger.keys,
        col("touch_count").alias("previous_count"),
        col("weighted_influence").alias("previous_weighted_influence"),
    )
    previous_count = col("previous_count")
    change_type = (
        when(previous_count.isNull(), "inserted")
        .when(previous_count != col("touch_count"), "updated")
        .otherwise("unchanged")
    )
    output_columns = [
        "touchpoint_id",
        "opportunity_id",
        "touch_sequence",
        "touch_count",
        "weighted_influence",
    ]
    joined = ledger.read(before=3).join(previous_ledger, list(ledger.keys), "left")
    return joined.select(
        *output_columns, "previous_weighted_influence", change_type.alias("change_type")
    )


def markov_channel_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute won revenue to channels by removal effect: the drop in win probability without each channel."""
    touches, deals = _load_touches_and_opportunities(spark, source)
    return compute_removal_effects(
        count_transitions(build_touch_sequences(touches, deals), deals)
    )


def channel_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute Markov transition counts and probabilities between the start, channel, won and lost states."""
    touches, deals = _load_touches_and_opportunities(spark, source)
    return add_transition_probabilities(
        materialize(
            count_transitions(build_touch_sequences(touches, deals), deals).drop(
                "amount"
            )
        )
    )
