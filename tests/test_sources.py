"""Tests for table and file readers and writers."""

import csv
import gzip
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error

from adloom.functions.columns import SchemaError
from adloom.sources import assembly, scratch
from adloom.sources.delimited import (
    read_crosswalk,
    read_delimited,
    write_csv,
    write_psv_gz,
)
from adloom.sources.loads import UpsertTable
from adloom.sources.log_store import scan_event_log, store_event_log, union_tagged
from adloom.sources.partitions import (
    cluster_for_writing,
    copy_date_partitions,
    replace_date_partitions,
)
from adloom.sources.scratch import materialize
from adloom.sources.snapshots import (
    latest_snapshot_folder,
    read_latest_snapshot,
    write_snapshots,
)
from adloom.sources.tables import Table, conform, load, read_table, rebuild_table
from adloom.sources.warehouse import (
    is_time_like,
    normalize_time_columns,
    write_string_table,
    write_table,
)
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import (
    get_executed_plan,
    make_dataframe,
    collect_sorted_rows,
    settings,
    collect_sorted_values,
)

# Edge cases for CSV quoting and escaping.
ESCAPING_TEST_STRINGS = [
    *EDGE_CASE_STRINGS,
    '"',
    '""',
    '",',
    '\\"',
    "\r",
    "a\rb",
    "\n",
    "#first",
    "null",
    "\x00",
    "\\N",
    "x" * 20_000,
]


def test_load_enforces_declared_schema(spark, tmp_path):
    raw_df = make_dataframe(
        spark,
        {"opportunity_id": "int", "amount_source": "string"},
        [(1, "2.5"), (2, "junk")],
    )
    table = Table(str(tmp_path / "billing"), format="orc")
    table.write(raw_df, "overwrite")
    assert collect_sorted_rows(
        load(spark, {"revenue_source": table}, "revenue_source")
    ) == [("1", 2.5), ("2", None)]
    assert collect_sorted_rows(
        read_table(spark, table, ["amount_source"], "opportunity_id = 2")
    ) == [("junk",)]
    with pytest.raises(SchemaError, match="person_id, partner_id"):
        load(spark, {"partner_crosswalk": table}, "partner_crosswalk")


def test_conform_converts_zoned_timestamps_to_utc(spark):
    zoned_df = spark.sql("SELECT TIMESTAMP '2025-09-07 03:30:00Z' AS at")
    assert collect_sorted_rows(conform(zoned_df, {"at": "timestamp_ntz"})) == [
        (datetime(2025, 9, 7, 3, 30),)
    ]


def test_jdbc_table_repr_hides_password():
    # The URL and password are dummy values.
    table = Table.jdbc("jdbc:mysql://db.example/names", "entities", password="made-up")
    assert (table.format, table.options["dbtable"]) == ("jdbc", "entities")
    assert "made-up" not in repr(table)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_log_store_overwrites_and_prunes_date_partitions(spark, tmp_path):
    def make_log_df(*events):
        return make_dataframe(
            spark,
            "ad_log",
            [
                {"auction_id": auction_id, "request_time": time}
                for auction_id, time in events
            ],
        )

    day1_ts = datetime(2025, 8, 1, 23)
    day2_ts = datetime(2025, 8, 2)
    shards = {
        0: make_log_df(("a", day1_ts), ("b", day2_ts)),
        3: make_log_df(("c", day2_ts)),
    }
    store_event_log(union_tagged(shards, "shard"), str(tmp_path))
    store_event_log(
        union_tagged({0: make_log_df(("b again", day2_ts))}, "shard"), str(tmp_path)
    )
    assert collect_sorted_rows(
        scan_event_log(spark, str(tmp_path)), "auction_id", "shard"
    ) == [("a", 0), ("b again", 0), ("c", 3)]

    # Put a corrupt file in the next day's partition to verify that the scan never opens it.
    (tmp_path / "shard=0/log_date=2025-08-02/part-damaged.parquet").write_text(
        "not Parquet"
    )
    assert collect_sorted_values(
        scan_event_log(spark, str(tmp_path), day1_ts, day2_ts), "auction_id"
    ) == ["a"]


def test_log_store_rejects_column_type_mismatch(spark, tmp_path):
    log_df = make_dataframe(spark, "ad_log", [{}]).withColumn("cost", lit("1.5"))
    with pytest.raises(SchemaError, match="cost is string, not bigint"):
        store_event_log(log_df, str(tmp_path / "store"))
    assert not (tmp_path / "store").exists()


def test_rerun_replaces_only_target_partitions_even_with_empty_input(spark, tmp_path):
    day1, day2 = date(2025, 8, 1), date(2025, 8, 2)

    def write(rows, dates):
        df = make_dataframe(spark, {"day": "date", "value": "int"}, rows)
        return collect_sorted_rows(
            replace_date_partitions(df, str(tmp_path / "table"), "day", dates)
        )

    assert write([(day1, 1), (day2, 2)], [day1, day2]) == [(day1, 1), (day2, 2)]
    assert write([(day2, 3), (day1, 9)], [day2]) == [(day1, 1), (day2, 3)]
    assert write([], [day2]) == [(day1, 1)]
    assert write([(day2, 4)], [day2]) == [(day1, 1), (day2, 4)]


def test_latest_snapshot_uses_numeric_partition_order(spark, tmp_path):
    graph_rows = [
        ("old", [], 2025, 9, 30, 23),
        ("older", [], 2025, 10, 1, 9),
        ("new", [{"id": "d"}], 2025, 10, 1, 10),
    ]
    write_snapshots(make_dataframe(spark, "identity_graph", graph_rows), str(tmp_path))
    assert collect_sorted_rows(
        read_latest_snapshot(spark, str(tmp_path)), "person_id", "devices.id"
    ) == [("new", ["d"])]
    (tmp_path / "year=2026/month=01/other=5").mkdir(parents=True)
    assert (
        latest_snapshot_folder(spark, str(tmp_path)) == f"{tmp_path}/year=2026/month=01"
    )


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    timestamp = datetime(2025, 9, 7, 0, 30, 0, 123456)
    schema = {
        "text, quoted": "string",
        "position": "int",
        "time": "timestamp_ntz",
        "last": "string",
    }
    df = make_dataframe(
        spark,
        schema,
        [
            (text, position, timestamp, text)
            for position, text in enumerate(ESCAPING_TEST_STRINGS)
        ],
    )
    partitioned_df = df.repartitionByRange(3, "position").sortWithinPartitions(
        "position"
    )
    path = write_csv(partitioned_df, f"{tmp_path}/new folder/", default_name="log.csv")

    assert [file.name for file in (tmp_path / "new folder").iterdir()] == ["log.csv"]
    assert collect_sorted_rows(
        read_delimited(spark, path, df.schema)
    ) == collect_sorted_rows(df)
    with open(path, newline="", encoding="utf-8") as file:
        assert [row["text, quoted"] for row in csv.DictReader(file)] == [
            text or "" for text in ESCAPING_TEST_STRINGS
        ]


def test_write_csv_supports_byte_order_mark(spark, tmp_path):
    path = write_csv(
        make_dataframe(spark, {"1+": "int"}, []), f"{tmp_path}/report.csv", bom=True
    )
    assert Path(path).read_bytes() == b"\xef\xbb\xbf1+\n"


def test_write_psv_gz_fails_fast_when_tasks_cannot_access_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tests.link./outbox", tmp_path.as_uri()
    )
    with pytest.raises(OSError, match="cannot reach viewfs"):
        write_psv_gz(
            spark.range(1).select(raise_error("computed").cast("string")),
            "viewfs://tests/outbox",
            "events",
        )


def test_write_psv_gz_writes_one_file_per_group_across_partitions(spark, tmp_path):
    for row_count in (90, 40):
        df = spark.range(0, row_count, 1, 5).select(
            (col("id") % 2 - 1).alias("account"), "id", lit("a|b").alias("x")
        )
        write_psv_gz(df, str(tmp_path), "events", per="account")
    files = sorted(
        str(file.relative_to(tmp_path))
        for file in tmp_path.glob("*/*")
        if file.suffix != ".crc"
    )
    assert files == ["account=-1/events.psv.gz", "account=0/events.psv.gz"]
    lines = gzip.decompress((tmp_path / files[0]).read_bytes()).decode().splitlines()
    assert lines == ["id|x", *(f'{n}|"a|b"' for n in range(0, 40, 2))]


def test_write_psv_gz_stages_one_file_per_task(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    original_shared_root = scratch._shared_root
    monkeypatch.setattr(
        scratch,
        "_shared_root",
        lambda s: f"{tmp_path}/steps" if s is session else original_shared_root(s),
    )
    monkeypatch.setattr(
        assembly, "remove_temporary_folder", lambda *_: None, raising=False
    )
    df = session.range(0, 100, 1, 2).select((col("id") % 50).alias("account"), "id")
    write_psv_gz(df, f"{tmp_path}/outbox", "events", per="account")
    assert sum(path.is_file() for path in tmp_path.glob("steps/*/**/*")) == 2
    for account in range(50):
        content = gzip.decompress(
            (tmp_path / f"outbox/account={account}/events.psv.gz").read_bytes()
        )
        assert content.decode() == f"id\n{account}\n{account + 50}\n"


def test_read_crosswalk_requires_exactly_one_file(spark, tmp_path):
    with pytest.raises(ValueError, match="found 0"):
        read_crosswalk(spark, str(tmp_path), "who", "their.key")
    (tmp_path / "drop.gz").write_bytes(
        gzip.compress(b"extra|their.key|who\r\n1|k| p\r\n2|k| p\r\n3||q\r\n4|k|\r\n")
    )
    assert collect_sorted_rows(
        read_crosswalk(spark, str(tmp_path), "who", "their.key")
    ) == [(" p", "k")]
    with pytest.raises(SchemaError, match="person"):
        read_crosswalk(spark, str(tmp_path), "person", "their.key")
    (tmp_path / "second.gz").write_bytes(gzip.compress(b""))
    with pytest.raises(ValueError, match="found 2"):
        read_crosswalk(spark, str(tmp_path), "who", "their.key")


def test_time_column_detection_matches_whole_words():
    assert all(
        map(
            is_time_like,
            ["request_hour", "Click Time", "timestamp", "close_date", "end_time"],
        )
    )
    assert not any(
        map(is_time_like, ["lifetime", "update", "total_time_on_site", "date_count"])
    )


@pytest.mark.parametrize(
    "good, expected", [(7, "2025-08-01T10:00:00"), (8, "2025-08-01 10:00:00")]
)
def test_time_strings_are_normalized_when_parse_rate_exceeds_70_percent(
    spark, good, expected
):
    df = make_dataframe(
        spark,
        {"sent.time": "string"},
        [("2025-08-01T10:00:00",)] * good + [("soon",)] * (10 - good),
    )
    assert set(collect_sorted_rows(normalize_time_columns(df))) == {
        (expected,),
        ("soon" if good == 7 else None,),
    }
    assert collect_sorted_rows(
        normalize_time_columns(df, exclude=["sent.time"])
    ) == collect_sorted_rows(df)


def test_write_table_appends_by_default(spark):
    table = Table(name="client_events")
    df = make_dataframe(spark, {"click_time": "bigint"}, [(0,)])
    row_counts = []
    for options in ({}, {}, {"overwrite": True}, {}, {"sample": True}):
        write_table(df, table, **options)
        row_counts.append(table.read(spark).count())
    assert row_counts == [1, 2, 1, 2, 1]
    assert collect_sorted_rows(table.read(spark)) == [("1970-01-01 00:00:00",)]


def test_write_string_table_overwrites_and_fills_nulls(spark, tmp_path):
    table = Table(str(tmp_path / "table"))
    df = make_dataframe(
        spark,
        {"id": "bigint", "cost": "double"},
        [(None, 0.000012), (-5, 2e7), (6, 1e-30)],
    )
    write_string_table(df, table)
    write_string_table(df, table)
    assert collect_sorted_rows(table.read(spark)) == [
        ("", "0.000012"),
        ("-5", "20000000.0"),
        ("6", "1.0E-30"),
    ]


def test_cluster_for_writing_shuffles_only_when_partitioning_changes(spark, tmp_path):
    stored_df = rebuild_table(
        make_dataframe(spark, {"value": "int", "part": "int"}, [(1, 1), (2, 1)]),
        str(tmp_path),
        ["part"],
    )

    def is_shuffled(df, column):
        return "Exchange" in get_executed_plan(cluster_for_writing(df, [column]))

    assert not is_shuffled(
        stored_df.filter("value > 1").withColumn("value", lit(0)), "part"
    )
    assert is_shuffled(stored_df, "value") and is_shuffled(
        stored_df.withColumn("part", col("value")), "part"
    )


def test_copy_date_partitions_overwrites_previous_copy(spark, tmp_path):
    rows = [(day, date(2025, 8, day)) for day in (1, 2, 3)]
    source_df = rebuild_table(
        make_dataframe(spark, {"value": "int", "day": "date"}, rows),
        f"{tmp_path}/table",
        ["day"],
    )
    for expected_rows in (rows[:2], rows[1:]):
        copy_date_partitions(
            source_df,
            f"{tmp_path}/table",
            "day",
            [day for _, day in expected_rows],
            f"{tmp_path}/copy",
        )
        assert (
            collect_sorted_rows(spark.read.parquet(f"{tmp_path}/copy")) == expected_rows
        )
        assert (tmp_path / "copy/_SUCCESS").exists()


def test_upserts_are_idempotent_compacted_and_atomic(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), {"key": "string", "value": "int"}, ["key"], max_changes=2
    )

    def upsert(load_number, *rows):
        table.upsert(
            make_dataframe(spark, {**table.schema, "is_live": "boolean"}, rows),
            load_number,
        )
        return collect_sorted_rows(table.read())

    assert collect_sorted_rows(table.read()) == []
    assert upsert(0, ("a", 5, True), (None, 5, True)) == [(None, 5), ("a", 5)]
    assert upsert(1, ("a", 1, True), ("a", None, False), ("b", 1, True)) == [
        (None, 5),
        ("a", 1),
        ("b", 1),
    ]
    assert (
        upsert(2, ("b", None, False))
        == upsert(2, ("b", None, False))
        == [(None, 5), ("a", 1)]
    )
    assert (tmp_path / "full/load=2/_SUCCESS").exists()
    assert upsert(3, (None, 3, True)) == [(None, 3), ("a", 1)]
    assert collect_sorted_rows(table.read(before=2)) == [(None, 5), ("a", 1), ("b", 1)]

    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(1).selectExpr(
                "'a' AS key", "int(raise_error('stopped')) AS value"
            ),
            5,
        )
    assert collect_sorted_rows(table.read()) == [(None, 3), ("a", 1)]
    assert table.is_pending(5) and not table.is_pending(3)
    with pytest.raises(ValueError, match="older"):
        table.is_pending(-1)


@pytest.mark.parametrize("broadcast_up_to", ["10m", "-1"])
def test_out_of_order_upserts_keep_earliest_row_and_compaction_retains_tombstones(
    spark, tmp_path, broadcast_up_to
):
    table = UpsertTable(
        spark,
        str(tmp_path),
        {"key": "string", "at": "int"},
        ["key"],
        max_changes=1,
        first_by=["at"],
    )

    def upsert(load_number, *rows):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to}):
            table.upsert(
                make_dataframe(spark, {**table.schema, "is_live": "boolean"}, rows),
                load_number,
            )
            return collect_sorted_rows(table.read())

    assert collect_sorted_rows(table.read()) == []
    assert upsert(0, ("a", 5, True), ("b", 5, True), (None, 5, True)) == [
        (None, 5),
        ("a", 5),
        ("b", 5),
    ]
    assert upsert(1, ("a", 3, False), ("b", 6, False), (None, 7, True)) == [
        (None, 5),
        ("b", 5),
    ]
    assert (tmp_path / "full/load=1/_SUCCESS").exists()
    for _ in ("first try", "replay"):
        assert upsert(2, ("a", 4, True), (None, 2, True)) == [(None, 2), ("b", 5)]
    assert upsert(3, ("a", 1, True)) == [(None, 2), ("a", 1), ("b", 5)]
