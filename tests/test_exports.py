"""Tests for client and partner exports and their archived output."""

import gzip
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, md5, when

from adloom.functions.times import timestamp_ntz_literal
from adloom.operators.enrichment import enrich_log
from adloom.operators.entities import HIERARCHY, get_hierarchy_names
from adloom.operators.layout import ExportLayout
from adloom.operators.selection import filter_entities, sample_rows
from adloom.plans.exports import layouts
from adloom.plans.exports.jobs import log_level_export
from adloom.plans.exports.recurring import ExportScope
from adloom.plans.exports.requests import (
    Destination,
    ExportRequest,
    read_archive,
    run_export,
)
from adloom.plans.identity.jobs import identity_partner_export
from adloom.sources import partitions
from adloom.sources.delimited import read_delimited
from adloom.sources.schemas import AD_LOG
from adloom.sources.tables import Table, load
from tests.plans import create_plan_recording_session
from tests.support import (
    make_dataframe,
    collect_sorted_rows,
    settings,
    collect_sorted_values,
    write_tables,
)

LAYOUT = ExportLayout(["auction_id", "request_time", "cost"])
ENTITIES = [
    {"kind": "account", "entity_id": 1, "name": "Account", "zone_label": "East"},
    {"kind": "time_zone", "entity_id": 1, "code": "East", "name": "America/New_York"},
    {"kind": "sub_advertiser", "entity_id": 2, "name": "Brand"},
    {"kind": "sub_advertiser", "entity_id": 9, "name": "Other brand"},
    {"kind": "line_item", "entity_id": 3, "name": "Line item"},
    {
        "kind": "campaign",
        "entity_id": 4,
        "name": "Spring",
        "user_id": 1,
        "sub_advertiser_id": 2,
        "line_item_id": 3,
    },
    {
        "kind": "campaign",
        "entity_id": 5,
        "name": "Summer",
        "user_id": 1,
        "sub_advertiser_id": 9,
        "line_item_id": 3,
    },
    {"kind": "creative", "entity_id": 6, "name": "Banner"},
    {"kind": "campaign_creative", "entity_id": 1, "campaign_id": 4, "native_ad_id": 6},
    {"kind": "campaign_creative", "entity_id": 2, "campaign_id": 5, "native_ad_id": 6},
]
HIERARCHY_IDS = dict(zip(HIERARCHY, (1, 9, 3, 5, 6)))
LOG_ROWS = [
    {
        **HIERARCHY_IDS,
        "auction_id": "first",
        "request_time": datetime(2025, 8, 1, 12),
        "has_won": 1,
        "cost": 1_500_000,
    },
    {
        **HIERARCHY_IDS,
        "auction_id": "last second",
        "request_time": datetime(2025, 8, 3, 3, 59, 59, 500),
        "has_click": 1,
    },
    {
        **HIERARCHY_IDS,
        "auction_id": "next day",
        "request_time": datetime(2025, 8, 3, 4),
        "has_won": 1,
    },
    {
        "advertiser_id": 7,
        "auction_id": "newcomer",
        "request_time": datetime(2025, 8, 3, 1),
    },
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("exports"), ad_log=LOG_ROWS, ad_entities=ENTITIES
    )


@pytest.fixture
def run(spark, source, tmp_path):
    def run_on_day(day, request):
        log = load(spark, source, "ad_log")
        entities = load(spark, source, "ad_entities")
        exported_df = run_export(
            log, entities, request, str(tmp_path / "archive"), date(2025, 8, day)
        )
        return collect_sorted_values(exported_df, "auction_id")

    return run_on_day


def list_csv_folders(root):
    return sorted({str(file.parent.relative_to(root)) for file in root.rglob("*.csv")})


def test_export_progresses_from_sample_to_backfill_to_daily(run, tmp_path):
    request = ExportRequest(
        LAYOUT,
        ExportScope(start_date=date(2025, 8, 1)),
        Destination("folder", Table(str(tmp_path / "client"))),
    )
    assert run(3, request) == run(3, request) == ["first", "last second"]
    assert run(4, request) == ["newcomer", "next day"]
    assert run(5, request) == []
    assert list_csv_folders(tmp_path / "archive") == list_csv_folders(
        tmp_path / "client"
    )
    assert list_csv_folders(tmp_path / "archive") == [
        "deliveries/for_account=1/date_range=2025-08-01_2025-08-02",
        "deliveries/for_account=1/date_range=2025-08-03_2025-08-03",
        "deliveries/for_account=7/date_range=2025-08-01_2025-08-03",
        "samples/for_account=1/date_range=2025-08-01_2025-08-02",
    ]


def test_retry_after_failed_delivery_exports_rows_without_duplicates(run, tmp_path):
    invalid_destination = Destination(
        "table", Table(str(tmp_path / "client"), format="no such format")
    )
    with pytest.raises(Exception, match="no such format"):
        run(3, ExportRequest(LAYOUT, destination=invalid_destination, sample=False))
    assert list_csv_folders(tmp_path / "archive")
    assert run(3, ExportRequest(LAYOUT, sample=False)) == ["first", "last second"]
    lines = [
        line
        for file in (tmp_path / "archive").rglob("*.csv")
        for line in file.read_text().splitlines()
    ]
    assert sorted(line.split(",")[0] for line in lines) == [
        "auction_id",
        "first",
        "last second",
    ]


def test_export_stops_at_end_date_and_empty_run_does_not_overwrite_table(
    spark, run, tmp_path
):
    table = Table(str(tmp_path / "client"))
    destination = Destination("warehouse", table, overwrite=True)
    request = ExportRequest(
        LAYOUT, ExportScope([1], end_date=date(2025, 8, 1)), destination, sample=False
    )
    assert run(3, request) == ["first"]
    assert run(4, request) == []
    assert collect_sorted_rows(table.read(spark)) == [
        ("first", "2025-08-01 08:00:00", 1.5)
    ]


def find_log_scans(plans):
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and "ad_log.parquet" in line
    ]


@pytest.mark.parametrize(
    "scope", [ExportScope(), ExportScope([1])], ids=["all accounts", "named accounts"]
)
def test_daily_run_pushes_down_lower_time_bound_to_every_log_scan(
    spark, source, run, tmp_path, scope
):
    request = ExportRequest(layouts.STANDARD, scope, sample=False)
    run(4, request)
    session, plans = create_plan_recording_session(spark)
    log_level_export(session, source, str(tmp_path), request, date(2025, 8, 5))
    assert find_log_scans(plans)
    assert all(
        "GreaterThanOrEqual(request_time,2025-08-03T00:00)" in scan
        for scan in find_log_scans(plans)
    )


def test_partner_export_scans_log_detail_columns_once(spark, source):
    session, plans = create_plan_recording_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    identity_partner_export(session, source, run_date=date(2025, 8, 4))
    accounts_scan, extract_scan = find_log_scans(plans)
    assert (
        "duid" not in accounts_scan
        and "auction_id" not in accounts_scan
        and "auction_id" in extract_scan
    )


def test_new_account_with_late_rows_is_backfilled_with_its_own_date_range(
    spark, run, tmp_path
):
    request = ExportRequest(LAYOUT, sample=False)
    run(4, request)
    late_row = {
        "advertiser_id": 8,
        "request_time": datetime(2025, 7, 2, 5),
        "received": datetime(2025, 8, 4, 9),
    }
    updated_source = write_tables(
        tmp_path / "grown", ad_log=[*LOG_ROWS, late_row], ad_entities=ENTITIES
    )
    assert (
        log_level_export(
            spark, updated_source, str(tmp_path), request, date(2025, 8, 5)
        ).count()
        == 1
    )
    log_level_export(
        spark,
        updated_source,
        str(tmp_path),
        replace(request, scope=ExportScope(repull=True)),
        date(2025, 8, 5),
    )
    assert list_csv_folders(tmp_path / "archive/deliveries/for_account=8") == [
        "date_range=2025-07-02_2025-08-04"
    ]


@pytest.mark.parametrize("in_catalog", [False, True], ids=["folder", "catalog"])
def test_retries_do_not_duplicate_rows_in_client_table(
    spark, run, tmp_path, in_catalog
):
    table = (
        Table(name="retried_delivery")
        if in_catalog
        else Table(str(tmp_path / "client"))
    )
    request = ExportRequest(LAYOUT, destination=Destination("table", table))
    run(3, request)
    run(3, request)
    # Simulate the backfill failing after delivery but before its receipt is committed.
    (tmp_path / "archive/receipts/load=2/_SUCCESS").unlink()
    for day in (3, 4, 4):
        run(day, request)
    run(4, replace(request, scope=ExportScope(repull=True)))
    assert collect_sorted_values(table.read(spark), "auction_id") == sorted(
        row["auction_id"] for row in LOG_ROWS
    )


def test_skewed_account_is_written_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitions, "SMALL_INPUT_BYTES", 0)
    columns = {name: lit(None).cast(dtype) for name, dtype in AD_LOG.items()} | {
        "auction_id": md5(col("id").cast("string")),
        "advertiser_id": when(col("id") % 100 == 0, 7).otherwise(1).cast("bigint"),
        "request_time": timestamp_ntz_literal(datetime(2025, 8, 1, 12)),
    }
    log = spark.range(0, 20_000, 1, 8).withColumns(columns)
    entities = make_dataframe(spark, "ad_entities", ENTITIES)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        exported_df = run_export(
            log,
            entities,
            ExportRequest(LAYOUT, sample=False),
            str(tmp_path),
            date(2025, 8, 3),
        )
    file_counts = Counter(file.parent.parent.name for file in tmp_path.rglob("*.csv"))
    assert file_counts["for_account=1"] > 3 and file_counts["for_account=7"] == 1
    assert (
        read_archive(spark, str(tmp_path), exported_df.schema).distinct().count()
        == 20_000
    )


def test_exported_rows_are_clustered_by_account(spark, tmp_path):
    log = [
        {"advertiser_id": n % 100, "request_time": datetime(2025, 8, 1)}
        for n in range(300)
    ]
    log_level_export(
        spark, write_tables(tmp_path / "source", ad_log=log), str(tmp_path)
    )
    exported_rows = (
        spark.read.parquet(f"{tmp_path}/delivered").select("advertiser_id").collect()
    )
    assert [len(list(rows)) for _, rows in groupby(exported_rows)] == [3] * 100


def test_unknown_destination_is_rejected():
    with pytest.raises(ValueError, match="unknown destination 'pigeon'"):
        Destination("pigeon", Table("anywhere"))


def test_archive_and_table_match_exported_rows(spark, awkward, tmp_path):
    exported_df = log_level_export(spark, awkward, str(tmp_path))
    archived_df = read_archive(spark, f"{tmp_path}/archive", exported_df.schema)
    assert collect_sorted_rows(
        archived_df, *exported_df.columns
    ) == collect_sorted_rows(exported_df)
    assert archived_df.filter("for_account != advertiser_id").isEmpty()
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/delivered")
    ) == collect_sorted_rows(exported_df)


@pytest.mark.parametrize("level", [*list(HIERARCHY)[1:], "anything else"])
def test_id_filters_at_every_level(spark, source, level):
    log = load(spark, source, "ad_log")
    assert filter_entities(log, [1], level, [HIERARCHY_IDS.get(level)]).count() == 3
    assert filter_entities(log, [1], level, [404]).count() == (
        0 if level in HIERARCHY_IDS else 3
    )


def test_sample_returns_first_rows_overall_or_per_group(spark, source):
    log = load(spark, source, "ad_log")
    assert collect_sorted_values(
        sample_rows(log, 1, ["request_time"]), "auction_id"
    ) == ["first"]
    assert collect_sorted_values(
        sample_rows(log, 1, ["request_time"], ["advertiser_id"]), "auction_id"
    ) == ["first", "newcomer"]


@pytest.mark.parametrize(
    "level, branches, name",
    [
        ("advertiser_id", 1, "Account"),
        ("sub_advertiser_id", 2, "Other brand"),
        ("line_item_id", 2, "Line item"),
        ("campaign_id", 2, "Summer"),
        ("nativead_id", 2, "Banner"),
    ],
)
def test_name_enrichment_does_not_fan_out_rows_at_any_level(
    spark, source, level, branches, name
):
    entities = load(spark, source, "ad_entities")
    assert get_hierarchy_names(entities, level).count() == branches
    enriched_df = enrich_log(load(spark, source, "ad_log"), entities, level)
    assert collect_sorted_rows(enriched_df, "advertiser_id", HIERARCHY[level][1]) == [
        (1, name)
    ] * 3 + [(7, None)]


def test_partner_export_writes_backfill_then_daily_files(spark, source, tmp_path):
    def run_on_day(day, **scope):
        exported_df = identity_partner_export(
            spark,
            source,
            str(tmp_path),
            date(2025, 8, day),
            ExportScope(**scope),
            prefix="ADS",
        )
        return collect_sorted_values(exported_df, "event_id")

    assert run_on_day(3) == run_on_day(3) == ["first", "last second"]
    assert run_on_day(4) == ["next day"]
    assert (
        run_on_day(4, repull=True)
        == run_on_day(4)
        == ["first", "last second", "next day"]
    )
    files = sorted(
        file for file in (tmp_path / "deliveries").rglob("*") if file.is_file()
    )
    assert [f"{file.parent.name}/{file.name}" for file in files] == [
        "for_account=1/ADS_20250802.psv.gz",
        "for_account=1/ADS_20250803.psv.gz",
    ]
    assert [gzip.decompress(file.read_bytes()).count(b"\n") for file in files] == [3, 4]
    fill_rates = spark.read.parquet(f"{tmp_path}/fill_rates/end_date=2025-08-03")
    assert collect_sorted_rows(fill_rates) == [
        ("partner_id", 3, 0, 3, 0.0),
        ("person_id", 3, 0, 3, 0.0),
    ]


def test_partner_files_match_exported_rows(spark, awkward, tmp_path):
    exported_df = identity_partner_export(spark, awkward, str(tmp_path))
    written_df = read_delimited(
        spark, f"{tmp_path}/deliveries", exported_df.schema, sep="|"
    )
    assert collect_sorted_rows(written_df, *exported_df.columns) == collect_sorted_rows(
        exported_df
    )
