"""Tests that streaming jobs match batch results after restarts, replays and out-of-order input."""

import random
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from unittest import mock

import pyarrow.parquet as pq
import pytest

from adloom.catalog import jobs
from adloom.operators.events import aggregate_conversion_slots, stage_events
from adloom.operators.identity import DEVICE_COLUMNS
from adloom.operators.joins import restrict_to_keys
from adloom.sources.dated import DatePartitionedTable
from adloom.sources.schemas import SCHEMAS
from adloom.sources.tables import Table
from adloom.streaming import delivery
from adloom.streaming.jobs import (
    stream_conversion_dedupe,
    stream_hourly_totals,
    stream_identity_stitching,
    stream_masked_delivery,
    stream_reconciliation,
)
from adloom.streaming.runner import stream_table
from adloom.streaming.saturation import SaturationDashboardJob
from tests.awkward import generate_edge_case_tables
from tests.plans import create_plan_recording_session
from tests.support import (
    make_arrow_table,
    assert_same_table,
    run_reference_query,
    make_dataframe,
    collect_sorted_rows,
    collect_sorted_values,
    write_tables,
)

STREAMING_JOBS = {
    name: job for name, job in jobs().items() if name.startswith("stream_")
}
STREAMED_TABLES = ("ad_log", "campaign_stats", "marketing_events")


def write_landing_file(folder, table_name, rows):
    """Atomically add a Parquet file to a table's landing directory so streams never read a partial file."""
    landing_dir = folder / table_name
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), landing_dir / ".draft")
    (landing_dir / ".draft").rename(
        landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
    )
    return Table(str(landing_dir))


def interrupted_run(spark, job, static_folder, folder):
    """Run the job on half the rows, simulate a crash before the last batch commits, then resume with the rest."""
    tables = generate_edge_case_tables()
    source = {name: Table(f"{static_folder}/{name}.parquet") for name in SCHEMAS}
    for name in STREAMED_TABLES:
        random.Random(6).shuffle(tables[name])
        source[name] = write_landing_file(folder, name, tables[name][0::4])
        write_landing_file(folder, name, tables[name][1::4])
    job(spark, source, str(folder / "output"))
    commits_dir = folder / "output/checkpoint/commits"
    assert sorted(file.name for file in commits_dir.glob("[0-9]*")) == ["0", "1"]
    for marker in ("1", ".1.crc"):
        (commits_dir / marker).unlink(missing_ok=True)
    for name in STREAMED_TABLES:
        write_landing_file(folder, name, tables[name][2::4] + tables[name][3::4])
    return job(spark, source, str(folder / "output")).toArrow()


@pytest.fixture(scope="module")
def interrupted_runs(spark, awkward, tmp_path_factory):
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(
                interrupted_run, spark, job, awkward, tmp_path_factory.mktemp(name)
            )
            for name, job in STREAMING_JOBS.items()
        }


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_resumes_without_data_loss_or_duplicates(
    interrupted_runs, awkward, name
):
    assert_same_table(
        interrupted_runs[name].result(), run_reference_query(awkward, name)
    )


def test_reconciliation_alert_is_raised_updated_and_cleared(spark, tmp_path):
    hour = datetime(2025, 8, 1, 12)
    source = {
        "campaign_stats": write_landing_file(
            tmp_path, "campaign_stats", [{"user_id": 1, "cached_hour": hour, "imp": 3}]
        )
    }
    alerts = []
    for _ in range(3):
        source["ad_log"] = write_landing_file(
            tmp_path,
            "ad_log",
            [{"advertiser_id": 1, "request_time": hour, "has_won": 1}],
        )
        alerts.append(
            collect_sorted_rows(
                stream_reconciliation(spark, source, f"{tmp_path}/output"),
                "log_imps",
                "stats_imps",
            )
        )
    assert alerts == [[(1, 3)], [(2, 3)], []]


def test_conversion_dedupe_keeps_earliest_event_when_it_arrives_late(spark, tmp_path):
    retained_ids = []
    for event_id, day, count_type in (
        ("third", 3, "once"),
        ("second", 2, "once"),
        ("first", 1, "multiple"),
    ):
        event = {
            "event_id": event_id,
            "event_at": datetime(2025, 8, day),
            "conversion_count_type": count_type,
        }
        events_table = write_landing_file(
            tmp_path,
            "marketing_events",
            [event | {"has_conversion": True, "order_id": "order"}],
        )
        deduped_df = stream_conversion_dedupe(
            spark, {"marketing_events": events_table}, f"{tmp_path}/output"
        )
        retained_ids.append(collect_sorted_values(deduped_df, "event_id"))
    assert retained_ids == [["third"], ["second"], ["first"]]


def test_conversions_are_deduplicated_across_batches_without_state_store(
    spark, tmp_path
):
    # Synthetic conversion events with null and empty keys, and duplicate IDs with identical or conflicting values.
    values_by_column = {
        "event_id": ["a", "b"],
        "event_at": [None, datetime(2025, 8, 1), datetime(2025, 8, 2)],
        "anonymous_user_id": [None, "", "ann", "bob", "cy"],
        "conversion_tracker_id": [None, "tracker"],
        "order_id": [None, "key"],
        "conversion_event_id": [None, "key", "other"],
        "campaign_id": [None, "campaign"],
        "conversion_value": [None, float("nan"), 1.0],
        "conversion_count_type": [None, " Once", "once", "other"],
        "has_conversion": [True],
    }
    random_choice = random.Random(3).choice
    rows = [
        {name: random_choice(values) for name, values in values_by_column.items()}
        for _ in range(600)
    ]
    for batch_rows in (rows[:200], rows[200:400], rows[350:]):
        events_table = write_landing_file(tmp_path, "marketing_events", batch_rows)
    deduped_df = stream_conversion_dedupe(
        spark, {"marketing_events": events_table}, f"{tmp_path}/output"
    )
    expected_df = aggregate_conversion_slots(
        stage_events(make_dataframe(spark, "marketing_events", rows))
    ).filter("copies > 0")
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        expected_df.withColumnRenamed("source_event_id", "event_id"),
        *deduped_df.columns,
    )
    assert not list(tmp_path.glob("output/checkpoint/state/*"))


def test_large_device_table_is_not_reshuffled_per_batch(spark, tmp_path):
    # Synthetic identities, and events with known, unknown, empty and null device IDs, repeated in the second batch.
    graph_rows = [
        (person, [{"id": device}], 2025, 9, 1, 0)
        for person, device in (("ann", "phone"), ("bob", "tv"))
    ]
    device_pairs = [
        ("phone", "tv"),
        ("unknown", "tv"),
        (None, "phone"),
        ("", ""),
        (None, None),
    ]
    events = [
        dict(zip(DEVICE_COLUMNS, pair), auction_id=str(n), has_won=1)
        for n, pair in enumerate(device_pairs)
    ]
    static_folder = write_tables(
        tmp_path / "static", identity_graph=graph_rows, partner_crosswalk=[("ann", "A")]
    )
    source = {name: Table(f"{static_folder}/{name}.parquet") for name in SCHEMAS}
    for _ in range(2):
        source["ad_log"] = write_landing_file(tmp_path, "ad_log", events)
    session = spark.newSession()
    device_dfs = []
    shuffle_keys = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def spy_restrict_to_keys(devices_df, keys, **options):
        restricted_df = restrict_to_keys(devices_df, keys, **options)
        plan = (
            restricted_df._jdf.queryExecution()
            .executedPlan()
            .finalPhysicalPlan()
            .toString()
        )
        shuffle_keys.append(
            re.findall(r"Exchange hashpartitioning\((\w+).*ENSURE_REQUIREMENTS", plan)
        )
        device_dfs.append(devices_df)
        return restricted_df

    with mock.patch.object(delivery, "restrict_to_keys", spy_restrict_to_keys):
        stitched_df = stream_identity_stitching(session, source, f"{tmp_path}/output")
    assert shuffle_keys == [["_lookup_device_id"]] * 2
    assert not device_dfs[0].storageLevel.useDisk
    request_col, associated_col = DEVICE_COLUMNS
    matched_rows = [
        ("0", "ann", request_col, "A"),
        ("1", "bob", associated_col, None),
        ("2", "ann", associated_col, "A"),
    ]
    expected_rows = [*matched_rows, ("3", None, None, None), ("4", None, None, None)]
    assert collect_sorted_rows(
        stitched_df, "auction_id", "person_id", "match_source", "partner_id"
    ) == sorted(expected_rows * 2)
    fill_rates_df = spark.read.parquet(f"{tmp_path}/output/fill_rates").filter(
        "column_name = 'person_id'"
    )
    assert collect_sorted_rows(fill_rates_df, "load", "total_rows", "fill_rate") == [
        (0, 5, 0.6),
        (1, 5, 0.6),
    ]


def test_batch_reads_stay_bounded_and_late_events_are_deduplicated(spark, tmp_path):
    def make_event(auction_id, day):
        return {
            "auction_id": auction_id,
            "advertiser_id": 1,
            "request_time": datetime(2025, 8, day),
        }

    for day in range(1, 31):
        log_table = write_landing_file(
            tmp_path,
            "ad_log",
            [make_event("new", day), make_event("new", max(day - 1, 1))],
        )
    session, plans = create_plan_recording_session(spark)
    stream_hourly_totals(
        session, {"ad_log": log_table}, f"{tmp_path}/output", batches=30
    )
    scanned_path_counts = re.findall(
        r"InMemoryFileIndex\((\d+) paths\)\[[^,\]]*/output/", "".join(plans)
    )
    assert len(scanned_path_counts) >= 29 and max(map(int, scanned_path_counts)) == 1

    write_landing_file(
        tmp_path, "ad_log", [make_event("new", 1), make_event("late", 1)]
    )
    totals_df = stream_hourly_totals(spark, {"ad_log": log_table}, f"{tmp_path}/output")
    assert [
        count
        for _, count in collect_sorted_rows(totals_df, "hour_start", "event_count")
    ] == [2] + [1] * 29


def test_frequently_updated_partition_is_compacted_and_replay_is_idempotent(
    spark, tmp_path
):
    day = date(2025, 8, 1)
    schema = {"key": "int", "value": "int"}
    table = DatePartitionedTable(spark, str(tmp_path), schema, ["key"], max_changes=2)
    for batch_id in (0, 1, 2, 2, 3):
        table.write(
            make_dataframe(
                spark, {**schema, "day": "date"}, [(batch_id % 3, batch_id, day)]
            ),
            [day],
            batch_id,
        )
    assert collect_sorted_rows(table.read(), "key", "value") == [(0, 3), (1, 1), (2, 2)]
    assert collect_sorted_rows(table.read(before=2), "key", "value") == [(0, 0), (1, 1)]
    assert len(table.read().inputFiles()) == 2


def test_masked_delivery_does_not_leak_identifiers_to_output(spark, tmp_path):
    # Synthetic event from a device with Do Not Track enabled.
    dnt_event = {
        "request_time": datetime(2025, 8, 1),
        "country": "us",
        "device_dnt": 1,
        "ip_address": "203.0.113.9",
    }
    session = spark.newSession()
    original_conf = session.conf.getAll
    stream_masked_delivery(
        session,
        write_tables(tmp_path / "source", ad_log=[dnt_event]),
        f"{tmp_path}/output",
    )
    contents = [
        str(pq.ParquetFile(file).read().to_pylist())
        for file in (tmp_path / "output").rglob("*.parquet")
    ]
    assert contents and "203.0.113.9" not in "".join(contents)
    assert session.conf.getAll == original_conf


def test_running_stream_output_is_readable_between_batches(spark, tmp_path):
    impression = {
        "advertiser_id": 1,
        "line_item_id": 2,
        "uniq_imp_id": "user",
        "has_won": 1,
    }
    source = {"ad_log": write_landing_file(tmp_path, "ad_log", [impression])}
    dashboard = SaturationDashboardJob(spark, f"{tmp_path}/output", thresholds=[2])
    query = dashboard.start(
        stream_table(spark, source, "ad_log", str(tmp_path), batches=1),
        every="1 second",
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(dashboard.read(), "reach", "reach_2_plus") == [
            (1, 0)
        ]
        write_landing_file(tmp_path, "ad_log", [impression])
        # Wait twice: the first call may return based on a directory listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert collect_sorted_rows(dashboard.read(), "reach", "reach_2_plus") == [
            (1, 1)
        ]
    finally:
        query.stop()
