"""Tests for conversion paths: boundary conditions, high-volume users and the persisted path table."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, timestamp_add, when

from adloom.operators.delivery import build_delivery_quality_report
from adloom.operators.events import CONVERSION_KEY, dedupe_conversions, stage_events
from adloom.operators.journeys import Lookback
from adloom.operators.path_credit import campaign_assists, credit_touching_campaigns
from adloom.operators.paths import PATH_MODEL_SCHEMA, trace_paths
from adloom.plans.conversions import jobs
from adloom.sources.schemas import MARKETING_EVENTS
from adloom.sources.scratch import materialize
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_table,
    run_reference_query,
    make_dataframe,
    collect_sorted_rows,
    collect_sorted_values,
    write_tables,
)

NOON = datetime(2025, 8, 1, 12)


def make_staged_events(spark, *events):
    rows = [
        {"event_id": f"e{n}", "anonymous_user_id": "u", "event_at": NOON, **e}
        for n, e in enumerate(events)
    ]
    return stage_events(make_dataframe(spark, "marketing_events", rows))


def test_count_once_conversions_are_deduplicated_by_order_id(spark):
    conversion = {"event_type": "conversion", "conversion_count_type": "once"}
    events = make_staged_events(
        spark,
        conversion | {"order_id": "1"},
        conversion | {"order_id": "1"},
        conversion | {"order_id": "2"},
    )
    assert collect_sorted_values(dedupe_conversions(events), "source_event_id") == [
        "e0",
        "e2",
    ]


@pytest.mark.parametrize("max_pairs", [0, 100], ids=["swept", "paired"])
def test_lookback_window_and_latency_bucket_boundaries(spark, max_pairs):
    expected_buckets = {
        timedelta(microseconds=-1): "No prior impression",
        timedelta(0): "< 1 day",
        timedelta(hours=23, minutes=59): "< 1 day",
        timedelta(days=1): "1-5 days",
        timedelta(days=5, hours=23): "1-5 days",
        timedelta(days=6): "6-10 days",
        timedelta(days=60): "> 30 days",
        timedelta(days=60, microseconds=1): "No prior impression",
    }
    events = []
    for user_id, latency in enumerate(expected_buckets):
        events.append({"anonymous_user_id": str(user_id), "event_type": "conversion"})
        events.append(
            {
                "anonymous_user_id": str(user_id),
                "event_type": "impression",
                "event_at": NOON - latency,
            }
        )
    paths = trace_paths(
        make_staged_events(spark, *events), Lookback(max_pairs=max_pairs), variety=False
    )
    actual = collect_sorted_rows(
        paths, "anonymous_user_id", "impression_to_conversion_bucket"
    )
    assert [bucket for _, bucket in actual] == list(expected_buckets.values())


@pytest.mark.parametrize("max_pairs", [0, 20], ids=["all swept", "some swept"])
@pytest.mark.parametrize(
    "job",
    [jobs.conversion_paths, jobs.conversion_touch_credit, jobs.cross_campaign_assists],
)
def test_sweep_matches_pairwise_join(spark, awkward, job, max_pairs):
    result = job(spark, awkward, lookback=Lookback(max_pairs=max_pairs)).drop(
        "updated_timestamp"
    )
    assert_same_table(result.toArrow(), run_reference_query(awkward, job.__name__))


@pytest.mark.parametrize(
    "measure", [trace_paths, credit_touching_campaigns, campaign_assists]
)
def test_sweep_handles_extreme_amounts(spark, measure):
    events = []
    for index, amount in enumerate(
        [2.5, 1e21, 0.125, math.inf, -3e300, 7e9, -math.inf, 4.0]
    ):
        conversion_time = NOON + timedelta(days=40 * index)
        click = {
            "event_type": "click",
            "campaign_id": f"c{index}",
            "cost_micros": amount,
        }
        events += [
            click | {"event_at": conversion_time - timedelta(hours=hours)}
            for hours in range(index % 3 + 1)
        ]
        conversion = {
            "event_type": "conversion",
            "campaign_id": "goal",
            "conversion_value": amount,
        }
        events.append(conversion | {"event_at": conversion_time})
    sweep_result, join_result = (
        measure(make_staged_events(spark, *events), Lookback(max_pairs=limit)).toArrow()
        for limit in (0, 10_000)
    )
    assert_same_table(sweep_result, join_result)


def test_skewed_user_with_a_billion_touch_conversion_pairs_is_fully_attributed(spark):
    num_clicks, row_id = 45_000, col("id")
    columns = {
        name: lit(None).cast(dtype) for name, dtype in MARKETING_EVENTS.items()
    } | {
        "event_id": row_id.cast("string"),
        "anonymous_user_id": lit("robot"),
        "event_at": timestamp_add(
            "SECOND", row_id * 10, lit(str(NOON)).cast("timestamp_ntz")
        ),
        "event_type": when(row_id % 2 == 0, "click").otherwise("conversion"),
        "conversion_value": lit(2.0),
    }
    events = stage_events(materialize(spark.range(2 * num_clicks).withColumns(columns)))
    ((_, touch_count, conversion_count, *credits),) = collect_sorted_rows(
        credit_touching_campaigns(events)
    )
    assert (touch_count, conversion_count) == (
        num_clicks * (num_clicks + 1) // 2,
        num_clicks,
    )
    assert credits == pytest.approx([2.0 * num_clicks] * 4)


def test_merging_late_events_matches_full_rebuild_and_reports_changes(
    spark, awkward, tmp_path
):
    tables = generate_edge_case_tables()
    initial_events = [
        event
        for event in tables["marketing_events"]
        if event["loaded_at"] < datetime(2025, 9, 1)
    ]
    initial_source = write_tables(
        tmp_path / "before", **tables | {"marketing_events": initial_events}
    )
    tracked_columns = (
        "conversion_value",
        "impression_touch_count",
        "click_touch_count",
        "conversion_path_type",
    )
    old_paths, new_paths = (
        {
            tuple(map(row.get, CONVERSION_KEY)): tuple(map(row.get, tracked_columns))
            for row in paths.to_pylist()
        }
        for paths in (
            run_reference_query(initial_source, "conversion_paths"),
            run_reference_query(awkward, "conversion_paths"),
        )
    )
    expected = {
        (*key, *values, "deleted")
        for key, values in old_paths.items()
        if key not in new_paths
    }
    for key, values in new_paths.items():
        change_type = (
            "inserted"
            if key not in old_paths
            else "unchanged" if old_paths[key] == values else "updated"
        )
        expected.add((*key, *values, change_type))
    assert {row[-1] for row in expected} == {
        "inserted",
        "updated",
        "deleted",
        "unchanged",
    }

    for _ in range(2):
        changes = collect_sorted_rows(
            jobs.conversion_paths_refresh(spark, awkward, str(tmp_path))
        )
        assert (set(changes), len(changes)) == (expected, len(expected))
    stored_paths = (
        jobs.path_table(spark, f"{tmp_path}/paths").read().drop("updated_timestamp")
    )
    assert_same_table(
        stored_paths.toArrow(), run_reference_query(awkward, "conversion_paths")
    )


def test_health_score_and_note(spark):
    base_row = {
        "activity_date": date(2025, 8, 1),
        "impressions": 10,
        "clicks": 1,
        "media_cost": 5.0,
    }
    delivery = [
        base_row | {"campaign_id": "healthy"},
        base_row | {"campaign_id": "odd", "clicks": 4, "conversions": 1},
    ]
    open_ended_campaign = {
        "primary_goal": "Reach",
        "budget_amount": 10.0,
        "start_date": date(2025, 8, 1),
    }
    campaigns = make_dataframe(
        spark,
        "dim_campaigns",
        [open_ended_campaign | {"campaign_id": name} for name in ("healthy", "odd")],
    )
    report = build_delivery_quality_report(
        make_dataframe(spark, "daily_delivery", delivery),
        campaigns,
        make_dataframe(spark, PATH_MODEL_SCHEMA, []),
        NOON,
    )
    assert collect_sorted_rows(
        report,
        "campaign_id",
        "has_budget_pacing_gap",
        "reporting_health_score",
        "primary_health_note",
    ) == [
        ("healthy", None, 100, "Looks clean"),
        ("odd", None, 75, "Conversion count gap"),
    ]
