"""Test identity resolution and the persisted identity link table."""

from adloom.operators.identity import (
    DEVICE_COLUMNS,
    select_one_value_per_key,
    resolve_identity,
)
from adloom.plans.identity.jobs import identity_snapshot_merge, partner_crosswalk_load
from adloom.plans.identity.partner import CrosswalkFile
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_table,
    run_reference_query,
    make_dataframe,
    collect_sorted_rows,
    write_tables,
)


def test_request_device_takes_precedence_over_associated_device(spark):
    schema = {"row": "int", **dict.fromkeys(DEVICE_COLUMNS, "string")}
    log_df = make_dataframe(
        spark, schema, [(1, "a", "b"), (2, "unknown", "b"), (3, None, "unknown")]
    )
    devices_df = make_dataframe(
        spark, {"device_id": "string", "person_id": "string"}, [("a", "A"), ("b", "B")]
    )
    assert collect_sorted_rows(
        resolve_identity(log_df, devices_df), "row", "person_id", "match_source"
    ) == [
        (1, "A", DEVICE_COLUMNS[0]),
        (2, "B", DEVICE_COLUMNS[1]),
        (3, None, None),
    ]


def test_selected_value_depends_on_seed_but_not_row_order(spark):
    pairs = [(str(key), str(value)) for key in range(20) for value in range(5)]

    def select_values(rows, num_partitions, seed):
        df = make_dataframe(
            spark, {"key": "string", "value": "string"}, rows
        ).repartition(num_partitions)
        return collect_sorted_rows(select_one_value_per_key(df, "key", "value", seed))

    assert (
        select_values(pairs, 1, seed=42)
        == select_values(pairs[::-1] + pairs, 7, seed=42)
        != select_values(pairs, 1, seed=43)
    )


def test_crosswalk_file_supports_custom_column_names(spark, tmp_path):
    crosswalk_file = CrosswalkFile(
        str(tmp_path), person_column="Their Person", partner_column="Their Key"
    )
    crosswalk_file.write(
        make_dataframe(spark, "partner_crosswalk", [("p", "k"), ("p", "k"), ("q", "")])
    )
    assert collect_sorted_rows(partner_crosswalk_load(spark, {}, crosswalk_file)) == [
        ("p", "k", 1)
    ]


def test_incremental_merge_applies_only_new_snapshots(spark, awkward, tmp_path):
    older_snapshot_rows = [
        row
        for row in generate_edge_case_tables()["identity_graph"]
        if row["snap_hour"] != 10
    ]
    identity_snapshot_merge(
        spark,
        write_tables(tmp_path / "older", identity_graph=older_snapshot_rows),
        str(tmp_path),
    )
    initial_files = set((tmp_path / "links").rglob("part-*"))
    for _ in range(2):
        links_df = identity_snapshot_merge(spark, awkward, str(tmp_path))
        assert_same_table(
            links_df.toArrow(), run_reference_query(awkward, "identity_snapshot_merge")
        )
    assert initial_files < set((tmp_path / "links").rglob("part-*"))
