"""Tests for column expression helpers."""

from datetime import date, datetime

import pytest

from adloom.functions import numbers, text, times
from adloom.functions.columns import SchemaError, require_columns, row_fingerprint
from tests.support import make_dataframe, collect_sorted_rows


def evaluate(spark, dtype, column_fn, values):
    df = make_dataframe(spark, {"position": "int", "x": dtype}, enumerate(values))
    return [
        value for _, value in collect_sorted_rows(df.select("position", column_fn("x")))
    ]


def test_strict_date_parses_only_valid_iso_dates(spark):
    inputs = [
        "2024-02-29",
        "2025-02-29",
        "2025-1-5",
        " 2025-01-05",
        "2025-01-05\n",
        "2025-01-05 10:00",
        "0000-01-01",
    ]
    assert evaluate(spark, "string", times.strict_date, inputs) == [
        date(2024, 2, 29),
        *[None] * 6,
    ]


def test_only_plain_decimals_parse(spark):
    inputs = ["12", "-0.5", "1e3", "+1", "5.", "NaN", "7\n", None]
    assert evaluate(spark, "string", numbers.plain_decimal, inputs) == [
        12.0,
        -0.5,
        *[None] * 6,
    ]


def test_is_blank_matches_only_empty_or_ascii_whitespace(spark):
    inputs = ["", " \t\r\n\f\v", "\xa0", "n/a", None]
    assert evaluate(spark, "string", text.is_blank, inputs) == [
        True,
        True,
        False,
        False,
        None,
    ]


def test_timestamp_helpers_ignore_session_time_zone_dst(spark):
    santiago_dst_gap = datetime(2025, 9, 7, 0, 30)
    assert evaluate(
        spark, "timestamp_ntz", times.start_of_hour, [santiago_dst_gap]
    ) == [datetime(2025, 9, 7)]
    assert evaluate(
        spark, "timestamp_ntz", times.format_seconds, [santiago_dst_gap]
    ) == ["2025-09-07 00:30:00"]


def test_dst_start_day_has_23_hours(spark):
    bounds = [
        times.local_day_start_utc(date(2024, 3, day), "US/Eastern").alias(f"d{day}")
        for day in (10, 11)
    ]
    assert collect_sorted_rows(spark.range(1).select(*bounds)) == [
        (datetime(2024, 3, 10, 5), datetime(2024, 3, 11, 4))
    ]


def test_exact_sum_nets_refunds_to_zero(spark):
    amounts = make_dataframe(spark, {"x": "double"}, [(0.1,), (0.2,), (-0.3,), (None,)])
    assert collect_sorted_rows(amounts.agg(numbers.exact_sum("x"))) == [(0.0,)]


@pytest.mark.parametrize("outsized", [1e12, 1e300, float("inf")])
def test_exact_sum_handles_extreme_amounts(spark, outsized):
    amounts = make_dataframe(spark, {"x": "double"}, [(0.5,), (outsized,)])
    assert collect_sorted_rows(amounts.agg(numbers.exact_sum("x"))) == [
        (outsized + 0.5,)
    ]


def test_fingerprints_match_only_for_equal_rows(spark):
    schema = {"a": "string", "b": "string", "x": "double"}
    distinct_rows = [
        ("a", None, 0.0),
        (None, "a", 0.0),
        ("a", "", 0.0),
        ("", "a", 0.0),
        ("a", None, float("nan")),
    ]
    df = make_dataframe(
        spark, schema, [*distinct_rows, ("a", None, -0.0), ("a", None, float("nan"))]
    )
    assert df.select(row_fingerprint(df)).distinct().count() == len(distinct_rows)


def test_schema_error_lists_all_missing_columns(spark):
    with pytest.raises(SchemaError, match="lacks required columns: b, c"):
        require_columns(make_dataframe(spark, {"a": "int"}, []), ["a", "b", "c"])
