"""Test reach report output files and compare approximate results with exact counts."""

import csv
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from adloom.functions.columns import SchemaError
from adloom.operators.reach import LINE_ITEM_KEY, DateWindow
from adloom.operators.sketches import estimate_reach_between
from adloom.plans.reach import jobs
from tests.support import (
    run_reference_query,
    make_dataframe,
    open_tables,
    collect_sorted_rows,
    write_tables,
)


def make_impression_row(user, day, **overrides):
    request_time = datetime(2025, 8, 1, 12) + timedelta(day - 1)
    return {
        "advertiser_id": 1,
        "line_item_id": 2,
        "uniq_imp_id": user,
        "has_won": 1,
        "request_time": request_time,
        **overrides,
    }


@pytest.fixture(scope="module")
def three_users(tmp_path_factory):
    log_rows = [
        make_impression_row("a", 1),
        make_impression_row("b", 8),
        make_impression_row("c", 1),
        make_impression_row("c", 8),
        make_impression_row("c", 8),
        make_impression_row("a", 1, line_item_id=3),
    ]
    return write_tables(
        tmp_path_factory.mktemp("three_users"),
        ad_log=[*log_rows, make_impression_row("c", 8)],
    )


@pytest.fixture(scope="module")
def crowd(tmp_path_factory):
    """Write an ad log with more distinct users than any of the sketches can represent exactly."""
    rng = random.Random(4)
    users = (
        [str(rng.randrange(150_000)) for _ in range(120_000)]
        + ["", "robot"] * 150
        + ["regular"] * 55
    )
    log_rows = [
        make_impression_row(
            user, rng.randrange(40), supply_inventory_type=rng.choice("aabc")
        )
        for user in users
    ]
    return write_tables(tmp_path_factory.mktemp("crowd"), ad_log=log_rows)


@pytest.fixture(params=["sample", "awkward", "crowd"])
def tables(request):
    return request.getfixturevalue(request.param)


def read_csv(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_reach_report_counts_distinct_users_per_window(spark, three_users, tmp_path):
    windows = [
        DateWindow("Week 1", date(2025, 8, 1), date(2025, 8, 7)),
        DateWindow("Total", date(2025, 8, 1), date(2025, 8, 8)),
    ]
    jobs.reach_frequency_report(
        spark, three_users, str(tmp_path), [2], windows=windows, thresholds=[1, 4, 5]
    )
    header, *rows = read_csv(tmp_path / "reach_frequency.csv")
    assert (header[0], header[-3:]) == ("\ufeffadvertiser_id", ["1+", "4+", "5+"])
    assert rows == [
        ["1", "2", "", "Week 1", "2", "1.0", "2", "2", "0", "0"],
        ["1", "2", "", "Total", "3", "2.0", "6", "3", "1", "0"],
    ]


def test_cap_savings_equal_cost_of_impressions_above_cap(spark, tmp_path):
    log_rows = [
        make_impression_row("a", day, cost=cost)
        for day, cost in ((1, 9_000_000), (2, 500_000), (3, 250_000))
    ]
    source = write_tables(
        tmp_path, ad_log=[*log_rows, make_impression_row("b", 1, cost=7)]
    )
    expected = [
        (1, 1, 2, 0.5, 0.75),
        (2, 1, 1, 0.25, 0.25),
        (3, 0, 0, 0.0, 0.0),
        (2000, 0, 0, 0.0, 0.0),
    ]
    for caps in ([1, 2, 3], [1, 2, 3, 2000]):
        assert [
            row[2:]
            for row in collect_sorted_rows(
                jobs.frequency_cap_savings(spark, source, caps)
            )
        ] == expected[: len(caps)]


def test_cap_savings_equal_excess_cost_of_overexposed_users(spark, data_root):
    source = str(data_root / "sf0.1")
    excess_cost_df = (
        jobs.overexposed_users(spark, source)
        .groupBy("advertiser_id", "line_item_id")
        .sum("excess_cost")
    )
    savings_df = jobs.frequency_cap_savings(spark, source, [20]).filter(
        "capped_users > 0"
    )
    expected = [
        (*key, pytest.approx(cost))
        for *key, cost in collect_sorted_rows(excess_cost_df)
    ]
    assert (
        expected
        and collect_sorted_rows(
            savings_df, "advertiser_id", "line_item_id", "saved_cost"
        )
        == expected
    )


def test_frequency_table_has_one_column_per_observed_frequency(
    spark, three_users, tmp_path
):
    jobs.exact_frequency_table(spark, three_users, str(tmp_path))
    parts = [
        read_csv(path) for path in sorted((tmp_path / "exact_frequency").glob("*.csv"))
    ]
    assert all(part[0][6:] == ["1x", "3x"] for part in parts)
    assert [row[1:3] + row[6:] for part in parts for row in part[1:]] == [
        ["2", "2025-07-30", "2", "0"],
        ["2", "2025-08-06", "1", "1"],
        ["3", "2025-07-30", "1", "0"],
    ]


def test_report_schema_error_lists_missing_columns(spark):
    log_df = make_dataframe(spark, "ad_log", []).drop("uniq_imp_id", "has_won")
    with pytest.raises(SchemaError, match="uniq_imp_id, has_won"):
        jobs.build_flight_report(
            log_df, make_dataframe(spark, "ad_entities", []), jobs.FLIGHT_WINDOWS
        )


def test_period_reach_is_within_three_percent(spark, tables):
    exact = {
        tuple(row.values())[:5]: row["reach"]
        for row in run_reference_query(tables, "exact_period_reach").to_pylist()
    }
    estimates = {
        row[:5]: row[5]
        for row in collect_sorted_rows(jobs.approx_window_reach(spark, tables))
    }
    assert estimates == pytest.approx(exact, rel=0.03)


def test_stored_sketches_support_arbitrary_date_ranges(spark, three_users, tmp_path):
    jobs.approx_window_reach(spark, three_users, str(tmp_path))
    sketches_df = spark.read.parquet(f"{tmp_path}/daily_reach")
    assert collect_sorted_rows(
        estimate_reach_between(
            sketches_df, LINE_ITEM_KEY, date(2025, 8, 2), date(2025, 8, 30)
        )
    ) == [(1, 2, 4, 2)]


def test_incremental_refresh_adds_new_days_to_stored_sketches(
    spark, three_users, tmp_path
):
    jobs.approx_window_reach(spark, three_users, str(tmp_path))
    refresh_source = write_tables(
        tmp_path / "later",
        ad_log=[
            make_impression_row("not read", 8),
            make_impression_row("a", 9),
            make_impression_row("d", 9),
        ],
    )
    periods_df = jobs.approx_window_reach(
        spark, refresh_source, str(tmp_path), refresh_from=date(2025, 8, 9)
    )
    flight_total_df = periods_df.filter("period_type = 'total' AND line_item_id = 2")
    assert collect_sorted_rows(flight_total_df, "impressions", "approx_reach") == [
        (8, 4)
    ]


def test_inventory_overlap_error_is_within_three_percent_of_combined_reach(
    spark, tables
):
    exact = sorted(
        tuple(row.values())
        for row in run_reference_query(tables, "exact_inventory_overlap").to_pylist()
    )
    for estimate, expected in zip(
        collect_sorted_rows(jobs.approx_inventory_overlap(spark, tables)),
        exact,
        strict=True,
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], abs=0.03 * expected[3])
        assert 0 <= estimate[4] <= estimate[3]


def query_impressions(data_dir):
    query = "SELECT advertiser_id, uniq_imp_id, has_won FROM ad_log WHERE has_won > 0 AND uniq_imp_id IS NOT NULL"
    with open_tables(data_dir) as connection:
        return connection.sql(query).fetchall()


def test_frequency_quantile_rank_error_is_within_tolerance(spark, tables):
    frequencies_by_advertiser = defaultdict(Counter)
    for advertiser, user, has_won in query_impressions(tables):
        frequencies_by_advertiser[advertiser][user] += has_won
    results = collect_sorted_rows(jobs.approx_frequency_quantiles(spark, tables))
    assert [row[:3] for row in results] == sorted(
        (a, len(users), max(users.values()))
        for a, users in frequencies_by_advertiser.items()
    )
    for advertiser, num_users, _, *quantiles in results:
        frequencies = frequencies_by_advertiser[advertiser].values()
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in frequencies
            assert (
                sum(n < value for n in frequencies) / num_users <= probability + 0.001
            )
            assert (
                sum(n <= value for n in frequencies) / num_users >= probability - 0.001
            )


def test_finds_all_heavy_hitters_and_excludes_low_frequency_users(spark, tables):
    counts_by_user = Counter(user for _, user, _ in query_impressions(tables))
    error_bound = counts_by_user.total() * 0.0005
    results = collect_sorted_rows(jobs.approx_heavy_users(spark, tables))
    assert {
        user for user, count in counts_by_user.items() if count > 2 * error_bound
    } <= {user for user, _, _ in results}
    for user, estimate, total_rows in results:
        assert total_rows == counts_by_user.total()
        assert (
            counts_by_user[user] >= error_bound >= abs(estimate - counts_by_user[user])
        )
