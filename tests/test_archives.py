"""Tests for delivery audits, privacy policy rollouts to archived logs, and partner ID corrections."""

import re
from dataclasses import replace
from datetime import date, datetime
from unittest import mock

import pyarrow.parquet as pq
import pytest

from adloom.operators.layout import ExportLayout
from adloom.operators.privacy import DEFAULT_POLICY, apply_privacy_policy
from adloom.plans.exports import archives
from adloom.plans.exports.archives import (
    archive_masked_log,
    audit_deliveries,
    apply_policy_to_archive,
)
from adloom.plans.exports.jobs import log_level_export
from adloom.plans.exports.requests import ExportRequest
from adloom.plans.identity.jobs import partner_id_corrections
from adloom.session import task_count
from adloom.sources import partitions
from adloom.sources.delimited import read_delimited
from tests.plans import create_plan_recording_session
from tests.support import make_dataframe, collect_sorted_rows, write_tables

STRICT_POLICY = replace(DEFAULT_POLICY, allowed_countries=("us",))


def test_audit_detects_missing_part_file_and_modified_cost(spark, tmp_path):
    log_rows = [
        {"advertiser_id": n, "request_time": datetime(2025, 8, 1), "cost": 1_500_000}
        for n in (1, 2, 3)
    ]
    source = write_tables(tmp_path / "source", ad_log=log_rows)
    request = ExportRequest(ExportLayout(["advertiser_id", "cost"]))
    assert audit_deliveries(spark, f"{tmp_path}/archive").isEmpty()
    for _ in ("sample", "backfill"):
        log_level_export(spark, source, str(tmp_path), request)
    _, missing_file, modified_file = sorted(
        (tmp_path / "archive/deliveries").rglob("*.csv")
    )
    missing_file.unlink()
    modified_file.write_text(modified_file.read_text().replace("1.5", "1.4"))
    modified_file.with_name(f".{modified_file.name}.crc").unlink()
    findings = collect_sorted_rows(
        audit_deliveries(spark, f"{tmp_path}/archive"),
        "advertiser_id",
        "file_cost",
        "is_intact",
    )
    assert findings == [(1, 1.5, True), (2, None, False), (3, 1.4, False)]


def test_audit_does_not_launch_one_task_per_account(spark, tmp_path):
    for account_id in range(60):
        partition_dir = (
            tmp_path
            / f"deliveries/for_account={account_id}/date_range=2025-08-01_2025-08-02"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "part-0.csv").write_text(
            "auction_id,cost\na,1.5\n" if account_id == 30 else ""
        )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        audit_df = audit_deliveries(spark, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert collect_sorted_rows(
        audit_df, "advertiser_id", "file_rows", "file_cost", "is_intact"
    ) == [(30, 1, 1.5, False)]
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("listing")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert max(
        tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids
    ) <= task_count(spark)


@pytest.mark.parametrize("stop_at", [None, "effects", "staging", "redeliveries"])
def test_rollout_rewrites_only_changed_partitions_and_resumes_after_interruption(
    spark, tmp_path, stop_at
):
    base_row = {
        "advertiser_id": 1,
        "device_id": "device",
        "ip_address": "address",
        "ip_address_sha256": "hash",
    }
    row_specs = [(1, "de", 1), (1, "us", 0), (2, "us", 0), (3, "br", 0)]
    rows = [
        base_row
        | {
            "request_time": datetime(2025, 8, day),
            "country": country,
            "has_conv": has_conv,
        }
        for day, country, has_conv in row_specs
    ]
    log_df = make_dataframe(spark, "ad_log", rows)
    archive_masked_log(log_df, f"{tmp_path}/log")
    files_before = set(tmp_path.glob("log/*/*.parquet"))
    original_rebuild_table = archives.rebuild_table

    def run_rollout():
        report_df = apply_policy_to_archive(
            spark, f"{tmp_path}/log", f"{tmp_path}/rollouts", STRICT_POLICY
        )
        return collect_sorted_rows(
            report_df,
            "log_date",
            "changed_rows",
            "ip_addresses_left",
            "device_ids_left",
        )

    def rebuild_or_interrupt(df, path):
        if path.endswith(stop_at):
            raise InterruptedError
        return original_rebuild_table(df, path)

    if stop_at:
        with mock.patch.object(
            archives, "rebuild_table", rebuild_or_interrupt
        ), pytest.raises(InterruptedError):
            run_rollout()
    expected_effects = [
        (date(2025, 8, 1), 1, 2, 1),
        (date(2025, 8, 2), 0, 1, 1),
        (date(2025, 8, 3), 0, 0, 0),
    ]
    assert run_rollout() == run_rollout() == expected_effects
    expected_df = apply_privacy_policy(log_df, STRICT_POLICY)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/log"), *expected_df.columns
    ) == collect_sorted_rows(expected_df)
    assert {file.parent.name for file in files_before if not file.exists()} == {
        "log_date=2025-08-01"
    }
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rollouts/*/redeliveries")
    ) == [(1, date(2025, 8, 1))]


def edge_case_log(spark):
    """Build a synthetic ad log with a duplicate row, an empty device ID, a null advertiser ID and a null country."""
    base_row = {
        "advertiser_id": 1,
        "country": "de",
        "device_id": "device",
        "request_time": datetime(2025, 8, 1),
    }
    next_day_row = base_row | {"request_time": datetime(2025, 8, 2)}
    rows = [
        base_row,
        base_row,
        base_row | {"device_id": ""},
        next_day_row | {"advertiser_id": None},
        next_day_row | {"country": None},
    ]
    return make_dataframe(spark, "ad_log", rows)


def test_rollout_scans_full_rows_once_without_shuffle(spark, tmp_path):
    archive_masked_log(edge_case_log(spark), f"{tmp_path}/masked log")
    session, plans = create_plan_recording_session(spark)
    report_df = apply_policy_to_archive(
        session, f"{tmp_path}/masked log", f"{tmp_path}/past rollouts", STRICT_POLICY
    )
    (rewrite_plan,) = [
        plan for plan in plans if re.search(r"FileScan parquet \[auction_id", plan)
    ]
    assert "Exchange" not in rewrite_plan
    assert collect_sorted_rows(
        report_df, "advertiser_id", "row_count", "changed_rows"
    ) == [(None, 1, 1), (1, 1, 0), (1, 3, 3)]


@pytest.mark.parametrize("reachable", [True, False])
def test_rerun_restores_partition_lost_in_interrupted_rollout(
    spark, tmp_path, monkeypatch, reachable
):
    log_df = edge_case_log(spark)
    rollout_args = (spark, f"{tmp_path}/log", f"{tmp_path}/rollouts", STRICT_POLICY)
    archive_masked_log(log_df, f"{tmp_path}/log")
    if not reachable:
        monkeypatch.setattr(partitions, "arrow_uri", mock.Mock(side_effect=OSError))
    with mock.patch.object(
        partitions, "partition_writer", side_effect=InterruptedError
    ):
        with pytest.raises(InterruptedError):
            apply_policy_to_archive(*rollout_args)
    for file in tmp_path.glob("log/log_date=2025-08-01/*"):
        file.unlink()
    apply_policy_to_archive(*rollout_args)
    expected_df = apply_privacy_policy(log_df, STRICT_POLICY)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/log"), *expected_df.columns
    ) == collect_sorted_rows(expected_df)
    assert not any(
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("rollouts/*/staging/**/*.parquet")
    )


def test_noop_rollout_does_not_rewrite_files(spark, tmp_path):
    archive_masked_log(edge_case_log(spark), f"{tmp_path}/log")
    files_before = set(tmp_path.glob("log/*/*"))
    policy = replace(DEFAULT_POLICY, blocked_networks=(211, 212))
    report_df = apply_policy_to_archive(
        spark, f"{tmp_path}/log", f"{tmp_path}/rollouts", policy
    )
    assert collect_sorted_rows(report_df, "needs_redelivery") == [(False,)] * 3
    assert set(tmp_path.glob("log/*/*")) == files_before


def test_corrections_are_stored_per_snapshot_pair(spark, tmp_path):
    graph_rows = [
        (person, [{"id": "phone"}], 2025, 9, day, 0)
        for day, person in ((1, "ann"), (2, "bob"), (10, "cy"))
    ]
    log_rows = [
        {
            "auction_id": "a|1",
            "advertiser_id": 5,
            "has_won": 1,
            "request_duid_sha256": "phone",
        }
    ] * 2

    def run(crosswalk, **snapshots):
        source_dir = tmp_path / str(len(crosswalk))
        source = write_tables(
            source_dir,
            identity_graph=graph_rows,
            ad_log=log_rows,
            partner_crosswalk=crosswalk,
        )
        return partner_id_corrections(spark, source, str(tmp_path), **snapshots).schema

    def read_corrections(snapshot_pair):
        events_df = read_delimited(
            spark, f"{tmp_path}/corrections/{snapshot_pair}/events", schema, sep="|"
        )
        return collect_sorted_rows(
            events_df, "event_id", "old_partner_id", "new_partner_id", "change_type"
        )

    schema = run([("ann", "A"), ("bob", "B")], new=2025090200)
    run([("ann", "A"), ("bob", "B")])
    assert read_corrections("2025090200_2025091000") == [("a|1", "B", None, "lost")] * 2
    fill_rates_df = spark.read.parquet(
        f"{tmp_path}/corrections/2025090200_2025091000/fill_rates"
    )
    assert collect_sorted_rows(fill_rates_df) == [
        ("new_partner_id", 2, 0, 2, 0.0),
        ("old_partner_id", 2, 2, 0, 1.0),
    ]
    run([])
    assert read_corrections("2025090200_2025091000") == []
    assert (
        read_corrections("2025090100_2025090200") == [("a|1", "A", "B", "changed")] * 2
    )
