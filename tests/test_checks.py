"""Tests for data quality checks: boundary conditions and side outputs."""

from datetime import date, datetime

from adloom.operators.checks import (
    Freshness,
    RequiredField,
    RevenueReconciliation,
    RowCountDrop,
    UniqueKey,
    ValidValues,
    health_score,
    run_checks,
)
from adloom.operators.profiling import detect_row_count_drops
from adloom.plans.health.jobs import (
    quality_gate_table,
    opportunity_quality_gate,
    record_volumes,
    referential_integrity_checks,
    run_monitor,
)
from tests.support import (
    make_dataframe,
    collect_sorted_rows,
    collect_sorted_values,
    write_tables,
)

AS_OF = date(2025, 9, 9)


def collect_check_results(tables, checks):
    return collect_sorted_rows(
        run_checks(tables, checks, AS_OF),
        "table_name",
        "check_name",
        "status",
        "failed_rows",
    )


def test_unique_key_and_valid_values_checks_count_failed_rows(spark):
    tables = {
        "t": make_dataframe(
            spark, {"key": "string"}, [("a",), ("a",), ("b",), (None,), (None,)]
        )
    }
    checks = [UniqueKey("t", "key"), ValidValues("t", "key", ("a",))]
    assert collect_check_results(tables, checks) == [
        ("t", "duplicate_primary_key", "fail", 4),
        ("t", "valid_values", "fail", 3),
    ]


def test_all_invalid_values_are_written_to_side_output(spark, tmp_path):
    tables = {
        "t": make_dataframe(
            spark,
            {"key": "string"},
            [("a",), (None,), *((f"bad{n}",) for n in range(500))],
        )
    }
    results = run_checks(
        tables, [ValidValues("t", "key", ("a",))], AS_OF, str(tmp_path)
    )
    assert collect_sorted_values(results, "detail") == [
        "Distinct invalid values: 500; rows without a value: 1."
    ]
    assert spark.read.parquet(f"{tmp_path}/valid_values/t/key").dropna().count() == 500


def test_row_count_drop_since_last_snapshot_fails_until_reload(spark, tmp_path):
    def record_snapshot(day, row_count):
        results = record_volumes(
            {"t": spark.range(row_count)}, str(tmp_path), date(2025, 9, day)
        )
        return [
            row[1:]
            for row in collect_sorted_rows(
                results, "snapshot_date", "previous_count", "status", "failed_rows"
            )
        ]

    assert record_snapshot(1, 180) == [(None, "pass", 0)]
    assert record_snapshot(2, 139) == [(None, "pass", 0), (180, "fail", 139)]
    assert record_snapshot(2, 144) == [(None, "pass", 0), (180, "pass", 0)]


def test_quality_gate_replaces_tables_and_ignores_uncommitted_loads(spark, tmp_path):
    def run_quality_gate(run_name, *stages):
        base_row = {
            "account_id": "a",
            "amount": 1.0,
            "updated_at": datetime(2025, 9, 1),
        }
        rows = [
            base_row | {"opportunity_id": f"{run_name}{n}", "stage_name": stage}
            for n, stage in enumerate(stages)
        ]
        source = write_tables(
            tmp_path / run_name, opportunities=rows, crm_accounts=[("a",), ("a",)]
        )
        opportunity_quality_gate(spark, source, f"{tmp_path}/gate")

    def read_output_ids():
        tables = [
            quality_gate_table(spark, f"{tmp_path}/gate", name)
            for name in ("published", "quarantined")
        ]
        return [
            collect_sorted_values(table.read(), "opportunity_id") for table in tables
        ]

    run_quality_gate("first", "Discovery", "Daydream")
    assert read_output_ids() == [["first0"], ["first1"]]
    run_quality_gate("second", "Discovery")
    (tmp_path / "gate/published/full/load=2/_SUCCESS").unlink()
    assert read_output_ids()[0] == ["first0"]
    run_quality_gate("third", "Daydream", "Discovery")
    assert read_output_ids() == [["third1"], ["third0"]]


def test_freshness_counts_calendar_days(spark):
    timestamps = {
        "fresh": [datetime(2025, 9, 7)],
        "none": [],
        "stale": [datetime(2025, 9, 6, 23, 59), None],
    }
    tables = {
        name: make_dataframe(spark, {"at": "timestamp_ntz"}, zip(values))
        for name, values in timestamps.items()
    }
    assert [
        row[2:]
        for row in collect_check_results(
            tables, [Freshness(name, "at") for name in tables]
        )
    ] == [
        ("pass", 0),
        ("fail", 0),
        ("fail", 2),
    ]


def test_row_count_drop_fails_only_above_20_percent(spark):
    daily_counts = {"a": (180, 139), "b": (100, 80), "c": (5,)}
    tables = {}
    for name, counts in daily_counts.items():
        rows = [
            (date(2025, 9, day),)
            for day, count in enumerate(counts, start=1)
            for _ in range(count)
        ]
        tables[name] = make_dataframe(spark, {"day": "date"}, rows)
    results = collect_check_results(
        tables, [RowCountDrop(name, "day") for name in tables]
    )
    assert [row[2:] for row in results] == [("fail", 139), ("pass", 0), ("pass", 0)]


def test_row_count_drop_detection_handles_empty_snapshots(spark):
    schema = {"table_name": "string", "snapshot_date": "date", "row_count": "bigint"}
    history = make_dataframe(
        spark,
        schema,
        [("t", date(2025, 9, day), count) for day, count in ((1, 4), (2, 0), (3, 5))],
    )
    results = collect_sorted_rows(
        detect_row_count_drops(history), "snapshot_date", "drop_share", "status"
    )
    assert [row[1:] for row in results] == [
        (None, "pass"),
        (1.0, "fail"),
        (0.0, "pass"),
    ]


def test_missing_column_fails_once_and_other_checks_still_run(spark):
    tables = {"t": make_dataframe(spark, {"key": "string"}, [("a",), ("b",)])}
    checks = [
        RequiredField("t", "gone"),
        Freshness("t", "gone"),
        UniqueKey("t", "gone"),
        RequiredField("t", "key"),
    ]
    assert collect_check_results(tables, checks) == [
        ("t", "required_field_exists", "fail", 2),
        ("t", "required_field_not_null", "pass", 0),
    ]


def test_health_score_rounds_half_to_even(spark):
    results = make_dataframe(
        spark, {"status": "string"}, [("pass",)] + [("fail",)] * 15
    )
    assert collect_sorted_rows(health_score(results)) == [(1, 15, 6.2)]
    assert collect_sorted_rows(health_score(results.limit(0))) == [(0, 0, 0.0)]


def test_monitor_writes_mismatched_revenue_rows(spark, tmp_path):
    opportunities = [
        {"opportunity_id": opp_id, "amount": 100.0}
        for opp_id in ("close", "off", "off")
    ]
    tables = {
        "deals": make_dataframe(spark, "opportunities", opportunities),
        "billing": make_dataframe(
            spark, "revenue_source", [("close", 101.0), ("off", 101.01), ("off", 100.0)]
        ),
    }
    results = run_monitor(
        tables,
        [RevenueReconciliation("deals", "amount", "billing")],
        AS_OF,
        str(tmp_path),
    )
    assert collect_sorted_rows(results, "status", "failed_rows", "health_score") == [
        ("fail", 2, 0.0)
    ]
    mismatches = spark.read.parquet(
        f"{tmp_path}/failures/revenue_reconciliation/deals/amount"
    )
    assert collect_sorted_values(mismatches, "amount_source") == [101.01, 101.01]


def test_orphan_rows_are_written_with_privacy_policy_applied(spark, awkward, tmp_path):
    counts = referential_integrity_checks(spark, awkward, str(tmp_path))
    for table, column, failed_count in collect_sorted_rows(
        counts, "child_table", "child_column", "failed_rows"
    ):
        orphans = spark.read.parquet(f"{tmp_path}/orphans/{table}")
        assert (
            orphans.filter(f"array_contains(orphaned_columns, '{column}')").count()
            == failed_count
        )
        assert "win_price" not in orphans.columns
