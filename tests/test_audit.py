"""Tests for reconciling the ad log against campaign stats and triaging the resulting incidents."""

import logging
from datetime import date, datetime

import pytest

from adloom.operators.reconciliation import reconcile
from adloom.plans.audit.jobs import (
    advertiser_reconciliation,
    audit_log_restatement,
    discrepancy_daily_summary,
    incident_severity_triage,
    run_audit,
    shard_log_ingest,
)
from adloom.sources.tables import Table
from tests.support import (
    assert_same_table,
    run_reference_query,
    make_dataframe,
    collect_sorted_rows,
    write_tables,
)


def make_log_row(account_id, day=1, shard=0, **metrics):
    timestamp = datetime(2025, 8, day, 12)
    return {
        "advertiser_id": account_id,
        "shard": shard,
        "request_time": timestamp,
        "received": timestamp,
        **metrics,
    }


def make_stats_row(account_id, day=1, **metrics):
    return {
        "user_id": account_id,
        "campaign_id": 1,
        "cached_hour": datetime(2025, 8, day, 12),
        **metrics,
    }


def test_reconcile_flags_only_differences_above_threshold(spark):
    log = [
        make_log_row(account_id, has_won=wins)
        for account_id, wins in enumerate([1000, 1000, 0, 0, 5])
    ]
    stats = [
        make_stats_row(account_id, imp=imps)
        for account_id, imps in enumerate([1005, 1006, 1, 0])
    ]
    audit = reconcile(
        make_dataframe(spark, "ad_log", log),
        make_dataframe(spark, "campaign_stats", stats),
    )
    assert collect_sorted_rows(
        audit, "advertiser_id", "imps_pct", "automation_flag", "stats_missing"
    ) == [
        (0, 0.5, False, False),
        (1, 0.6, True, False),
        (2, None, True, False),
        (3, None, False, False),
        (4, None, False, True),
    ]


def test_differences_round_half_to_even_and_non_skan_conversions_clamp_to_zero(spark):
    log = [
        make_log_row(account_id, cost=200_000_000, has_click=128)
        for account_id in range(3)
    ]
    stats = [
        make_stats_row(
            account_id,
            cost=200_000_000 + cost_diff,
            click=129 + 2 * account_id,
            conv=3,
            skan_conv=5,
        )
        for account_id, cost_diff in enumerate([50, 250, -350])
    ]
    audit = reconcile(
        make_dataframe(spark, "ad_log", log),
        make_dataframe(spark, "campaign_stats", stats),
    )
    assert collect_sorted_rows(
        audit, "advertiser_id", "cost_diff", "cost_pct", "clicks_pct", "stats_conv"
    ) == [
        (0, 0.0, 0.0, 0.7812, 0),
        (1, 0.0002, 0.0001, 2.3438, 0),
        (2, -0.0004, -0.0002, 3.9062, 0),
    ]


def test_run_audits_previous_day_and_overwrites_only_that_day(spark, tmp_path, caplog):
    log = make_dataframe(
        spark, "ad_log", [make_log_row(1, day, has_won=1) for day in (1, 2, 3)]
    )
    stats = make_dataframe(spark, "campaign_stats", [make_stats_row(1, 2, imp=9)])

    def read_audit_flags():
        return collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/audit"), "audit_date", "automation_flag"
        )

    with caplog.at_level(logging.INFO, "adloom"):
        for day in (2, 3, 3):
            run_audit(log, stats, str(tmp_path), run_date=date(2025, 8, day))
    assert read_audit_flags() == [(date(2025, 8, 1), False), (date(2025, 8, 2), True)]
    assert "1 accounts are flagged" in caplog.text
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/flagged_accounts")) == [
        (1, [date(2025, 8, 2)])
    ]

    run_audit(log.limit(0), stats, str(tmp_path), run_date=date(2025, 8, 3))
    assert read_audit_flags() == [(date(2025, 8, 1), False)]


def test_ingest_reconciliation_and_discrepancy_summary_end_to_end(
    spark, awkward, tmp_path
):
    shard_log_ingest(spark, awkward, str(tmp_path))
    sources = {
        "ad_log": Table(f"{tmp_path}/event_log"),
        "campaign_stats": Table(f"{awkward}/campaign_stats.parquet"),
    }
    advertiser_reconciliation(spark, sources, str(tmp_path))
    summary = discrepancy_daily_summary(spark, {}, Table(f"{tmp_path}/audit"))
    assert_same_table(
        summary.toArrow(), run_reference_query(awkward, "discrepancy_daily_summary")
    )


def test_late_rows_resolve_discrepancy_and_restatement_is_idempotent(spark, tmp_path):
    late_row = make_log_row(1, has_won=1) | {"received": datetime(2025, 8, 2, 1)}
    source = write_tables(
        tmp_path / "source",
        ad_log=[late_row],
        campaign_stats=[make_stats_row(1, imp=1)],
    )
    for _ in range(2):
        outcome = audit_log_restatement(spark, source, str(tmp_path))
        assert collect_sorted_rows(outcome, "first_imps", "final_imps", "outcome") == [
            (0, 1, "resolved")
        ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/restated_audit"), "imps", "flag"
    ) == [(1, False)]


def test_incident_severity_depends_on_cost_gap_and_recurrence(spark, tmp_path):
    micros = 1_000_000
    log = [make_log_row(0, day, cost=10**6 * micros) for day in range(1, 8)]
    stats = [make_stats_row(0, day, cost=10**6 * micros) for day in range(1, 8)]
    log += [
        make_log_row(1, cost=2000 * micros),
        make_log_row(2, cost=micros),
        make_log_row(3, cost=5000 * micros),
    ]
    log += [
        make_log_row(3, shard=1, cost=5000 * micros),
        *(make_log_row(4, day, has_won=1) for day in (1, 2, 3, 4, 5, 7)),
    ]
    stats += [
        make_stats_row(2, cost=101 * micros),
        make_stats_row(3, cost=10_000 * micros),
    ]
    source = write_tables(tmp_path / "source", ad_log=log, campaign_stats=stats)

    incidents = incident_severity_triage(spark, source, str(tmp_path))
    assert collect_sorted_rows(
        incidents.filter("advertiser_id < 4"),
        "advertiser_id",
        "severity",
        "cause",
        "cost_gap",
    ) == [
        (1, "P1", "stats missing", 2000.0),
        (2, "P2", "totals differ", 100.0),
        (3, "P3", "shards add up", 0.0),
    ]
    recurring = collect_sorted_rows(
        incidents.filter("advertiser_id = 4"), "audit_date", "severity"
    )
    assert [severity for _, severity in recurring] == [
        "P3",
        "P2",
        "P2",
        "P2",
        "P1",
        "P3",
    ]
    assert len(collect_sorted_rows(incidents.select("audience").distinct())) == 3
    assert len(list((tmp_path / "incidents").glob("severity=P?"))) == 3


def test_discrepancy_flagged_due_to_rounding_is_not_attributed_to_shards(
    spark, tmp_path
):
    # 60 micros are 0.4% of 15,000, but the audit rounds them to 100, which is 0.67%.
    log = [
        make_log_row(1, cost=15_000),
        make_log_row(2, cost=7_500),
        make_log_row(2, shard=1, cost=7_500),
    ]
    source = write_tables(
        tmp_path,
        ad_log=log,
        campaign_stats=[make_stats_row(n, cost=15_060) for n in (1, 2)],
    )
    assert (
        collect_sorted_rows(
            incident_severity_triage(spark, source), "cause", "metrics_off"
        )
        == [("totals differ", "cost")] * 2
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_every_discrepancy_becomes_exactly_one_incident(spark, request, tables):
    source = request.getfixturevalue(tables)
    audit = run_reference_query(source, "advertiser_reconciliation").to_pylist()
    expected_keys = {
        (r["audit_date"], r["advertiser_id"])
        for r in audit
        if r["automation_flag"] or r["stats_missing"]
    }
    assert collect_sorted_rows(
        incident_severity_triage(spark, source), "audit_date", "advertiser_id"
    ) == sorted(expected_keys)
