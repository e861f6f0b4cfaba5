"""Test the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest

from adloom.catalog import jobs
from tests.support import (
    assert_same_table,
    get_executed_plan,
    run_reference_query,
    settings,
)

JOBS = jobs()


def test_report_prunes_columns_and_pushes_down_filters(spark, sample):
    plan = get_executed_plan(JOBS["trailing_week_frequency"](spark, sample))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "request_time",
        "advertiser_id",
        "line_item_id",
        "uniq_imp_id",
        "has_won",
    ]
    assert (
        "GreaterThan(has_won,0)" in plan
        and "GreaterThanOrEqual(request_time,2025-09-01T04:00)" in plan
    )


@pytest.mark.parametrize(
    "name", ["privacy_safe_log", "export_custom_layout", "export_geo_hourly"]
)
def test_masking_needs_no_shuffle(spark, sample, name):
    assert "Exchange" not in get_executed_plan(JOBS[name](spark, sample))


@pytest.mark.parametrize("name", ["overexposed_users", "ad_fatigue_curve"])
def test_window_group_limit_is_applied_before_shuffle(spark, sample, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(JOBS[name](spark, sample))
    )


def test_five_large_lookups_shuffle_log_once(spark, awkward):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(JOBS["log_lookup_enrichment"](spark, awkward))
    plan_above_log_scan = plan[: plan.index("FileScan parquet [auction_id")]
    assert plan_above_log_scan.count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    [
        "log_level_export",
        "identity_fill_rates",
        "referential_integrity_checks",
        "stream_masked_delivery",
    ],
)
def test_results_match_reference_with_broadcast_disabled(spark, awkward, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = JOBS[name](spark, awkward)
        assert "Broadcast" not in get_executed_plan(result_df)
        assert_same_table(result_df.toArrow(), run_reference_query(awkward, name))
