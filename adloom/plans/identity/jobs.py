"""Jobs that resolve devices to person and partner IDs, and measure identity graph quality."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    nullif,
    try_divide,
    when,
)

from adloom.functions.numbers import total
from adloom.functions.times import ONE_DAY
from adloom.operators.identity import (
    DEFAULT_SEED,
    DEVICE_COLUMNS,
    assign_devices,
    assign_partner_ids,
    attach_partner_id,
    cluster_people,
    fill_rates,
    flatten_identity_graph,
    explode_graph_links,
    select_latest_snapshot,
    resolve_device_chains,
    resolve_identity,
    select_snapshot,
    compute_panel_accuracy,
)
from adloom.operators.joins import measured
from adloom.operators.reach import LINE_ITEM_KEY, USER_ID_COLUMN, impressions
from adloom.operators.selection import filter_activity, collect_log_dates
from adloom.plans.defaults import AS_OF
from adloom.plans.exports.recurring import ExportScope
from adloom.plans.identity.corrections import run_corrections
from adloom.plans.identity.partner import CrosswalkFile, run_partner_export
from adloom.session import run_concurrently
from adloom.sources.loads import UpsertTable
from adloom.sources.log_store import union_tagged
from adloom.sources.scratch import output_folder, scratch_folder
from adloom.sources.snapshots import (
    LEVEL_COLUMNS,
    read_latest_snapshot,
    write_snapshots,
)
from adloom.sources.tables import Source, load

PARTNER_FILL_TARGET = 0.5
LINK_KEY = ("person_id", "device_id")
LINK_HISTORY_SCHEMA = {
    **dict.fromkeys(LINK_KEY, "string"),
    **dict.fromkeys(("first_snapshot", "last_snapshot", "snapshots_seen"), "bigint"),
}


def _load_latest_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    return select_latest_snapshot(load(spark, source, "identity_graph"))


def _build_device_lookup(spark: SparkSession, source: Source, seed: int) -> DataFrame:
    device_assignments = assign_devices(
        _load_latest_snapshot(spark, source), seed=seed
    ).drop("candidates")
    return measured(
        attach_partner_id(
            device_assignments, load(spark, source, "partner_crosswalk"), seed
        )
    )


def _resolve_graph_root(
    spark: SparkSession, source: Source, graph_root: str | None
) -> str:
    """Return ``graph_root``, staging the graph table as snapshot directories if it is not provided."""
    if graph_root is None:
        graph_root = scratch_folder(spark, "graph")
        write_snapshots(load(spark, source, "identity_graph"), graph_root)
    return graph_root


def _resolve_crosswalk_file(
    spark: SparkSession, source: Source, crosswalk: CrosswalkFile | None
) -> CrosswalkFile:
    """Return ``crosswalk``, staging the crosswalk table as a partner file if it is not provided."""
    if crosswalk is None:
        crosswalk = CrosswalkFile(scratch_folder(spark, "crosswalk"))
        crosswalk.write(load(spark, source, "partner_crosswalk"))
    return crosswalk


def identity_partner_export(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_date: date | None = None,
    scope: ExportScope = ExportScope(),
    graph_root: str | None = None,
    crosswalk: CrosswalkFile | None = None,
    prefix: str = "events",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resolve log events to partner IDs using the graph and crosswalk, and export one file per account.

    ``run_date`` defaults to two days after the last log date, so that day is complete in every time zone.
    """
    log = load(spark, source, "ad_log")
    entities = load(spark, source, "ad_entities")
    graph_root, crosswalk = run_concurrently(
        spark,
        partial(_resolve_graph_root, spark, source, graph_root),
        partial(_resolve_crosswalk_file, spark, source, crosswalk),
    )
    run_date = run_date or max(collect_log_dates(log), default=AS_OF) + 2 * ONE_DAY
    folder = output_folder(spark, output_dir)
    return run_partner_export(
        log, entities, graph_root, crosswalk, folder, run_date, scope, prefix, seed=seed
    )


def latest_identity_pairs(
    spark: SparkSession, source: Source, graph_root: str | None = None
) -> DataFrame:
    """Read the latest graph snapshot from dated directories and flatten it into person-device pairs."""
    return flatten_identity_graph(
        read_latest_snapshot(spark, _resolve_graph_root(spark, source, graph_root))
    )


def partner_crosswalk_load(
    spark: SparkSession,
    source: Source,
    crosswalk: CrosswalkFile | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Load the partner's compressed crosswalk file and deterministically select one partner ID per person."""
    return assign_partner_ids(
        _resolve_crosswalk_file(spark, source, crosswalk).read(spark), seed
    )


def device_person_assignment(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign one person to each logged device found in the graph, resolving collisions deterministically."""
    return assign_devices(
        _load_latest_snapshot(spark, source), load(spark, source, "ad_log"), seed
    )


def identity_fill_rates(
    spark: SparkSession,
    source: Source,
    target: float = PARTNER_FILL_TARGET,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute person and partner ID fill rates for each account's deliverable events."""
    event_counts = (
        filter_activity(load(spark, source, "ad_log"))
        .groupBy("advertiser_id", *DEVICE_COLUMNS)
        .count()
    )
    is_request_match, is_associated_match = (
        col("match_source") == column for column in DEVICE_COLUMNS
    )
    count_conditions = {
        "total_rows": lit(True),
        "matched_by_request": is_request_match,
        "matched_by_associated": is_associated_match,
        "rows_without_person": col("person_id").isNull(),
        "rows_with_partner": col("partner_id").isNotNull(),
    }
    total_rows = col("total_rows")
    return (
        resolve_identity(event_counts, _build_device_lookup(spark, source, seed))
        .groupBy("advertiser_id")
        .agg(
            *[
                total(when(condition, col("count"))).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .withColumn(
            "person_fill_rate", (total_rows - col("rows_without_person")) / total_rows
        )
        .withColumn("partner_fill_rate", col("rows_with_partner") / total_rows)
        .withColumn("meets_target", col("partner_fill_rate") >= target)
    )


def identity_hop_fill_rates(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute device, person and partner ID fill rates over all deliverable events to show drop-off per hop."""
    events = resolve_identity(
        filter_activity(load(spark, source, "ad_log")),
        _build_device_lookup(spark, source, seed),
    )
    normalized_events = events.withColumns(
        {column: nullif(column, lit("")) for column in DEVICE_COLUMNS}
    )
    return fill_rates(normalized_events, [*DEVICE_COLUMNS, "person_id", "partner_id"])


def identity_collision_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of candidate counts for the device-to-person and person-to-partner mappings."""
    candidates_by_hop = {
        "device_to_person": assign_devices(_load_latest_snapshot(spark, source)).select(
            "candidates"
        ),
        "person_to_partner": assign_partner_ids(
            load(spark, source, "partner_crosswalk")
        ).select("candidates"),
    }
    histogram = (
        union_tagged(candidates_by_hop, "hop")
        .groupBy("hop", "candidates")
        .agg(count("*").alias("key_count"))
    )
    total_keys = F.sum("key_count").over(Window.partitionBy("hop"))
    return histogram.withColumn("key_share", col("key_count") / total_keys)


def identity_panel_accuracy(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Evaluate the graph and the seeded device-to-person assignment against a panel of verified users."""
    return compute_panel_accuracy(
        _load_latest_snapshot(spark, source),
        load(spark, source, "device_verifications"),
        seed,
    )


def snapshot_number(snapshot: Sequence[int]) -> int:
    """Encode a snapshot's year, month, day and hour as a YYYYMMDDHH integer, such as 2025090810."""
    year, month, day, hour = snapshot
    return year * 1_000_000 + month * 10_000 + day * 100 + hour


def _split_by_snapshot(graph: DataFrame) -> dict[int, DataFrame]:
    """Return the graph's snapshots keyed by ``snapshot_number``, oldest first. There is at most one per hour."""
    snapshot_keys = sorted(graph.select(*LEVEL_COLUMNS).distinct().collect())
    return {snapshot_number(key): select_snapshot(graph, key) for key in snapshot_keys}


def partner_id_corrections(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    old: int | None = None,
    new: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Export corrections for delivered events that gain, lose or change their partner ID under a new snapshot.

    Snapshot IDs have the form YYYYMMDDHH. ``new`` defaults to the latest snapshot and ``old`` to the one
    before ``new``, or an empty graph if there is none. Files are written to
    ``output_dir/corrections/OLD_NEW`` and are only overwritten by a rerun with the same pair.
    """
    graph = load(spark, source, "identity_graph")
    snapshots = {0: graph.limit(0), **_split_by_snapshot(graph)}
    new = max(snapshots) if new is None else new
    old = (
        max((snapshot_id for snapshot_id in snapshots if snapshot_id < new), default=0)
        if old is None
        else old
    )
    if missing_ids := {old, new} - set(snapshots):
        raise ValueError(f"the graph has no snapshot {min(missing_ids)}")
    log = load(spark, source, "ad_log")
    crosswalk = load(spark, source, "partner_crosswalk")
    folder = f"{output_folder(spark, output_dir)}/corrections/{old}_{new}"
    return run_corrections(
        log, snapshots[old], snapshots[new], crosswalk, folder, seed=seed
    )


def upsert_snapshot(
    link_history: UpsertTable, snapshot: DataFrame, snapshot_id: int
) -> None:
    """Upsert a snapshot into the link history table, unless it has already been applied.

    A full snapshot updates nearly every link, so the whole table is rewritten.
    """
    if not link_history.is_pending(snapshot_id):
        return
    snapshot_links = explode_graph_links(snapshot).withColumns(
        dict.fromkeys(["first_snapshot", "last_snapshot"], lit(snapshot_id))
    )
    combined_links = link_history.read().unionByName(
        snapshot_links, allowMissingColumns=True
    )
    merged = combined_links.groupBy(*LINK_KEY).agg(
        F.min("first_snapshot").alias("first_snapshot"),
        F.max("last_snapshot").alias("last_snapshot"),
        (
            total("snapshots_seen")
            + (F.max("last_snapshot") == snapshot_id).cast("int")
        ).alias("snapshots_seen"),
    )
    link_history.replace(merged, snapshot_id)


def identity_snapshot_merge(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge graph snapshots, oldest first, into a history of when each link was first and last seen.

    The table in ``output_dir/links`` tracks applied snapshots, so later runs only process new ones.
    """
    graph = load(spark, source, "identity_graph")
    link_history = UpsertTable(
        spark,
        f"{output_folder(spark, output_dir)}/links",
        LINK_HISTORY_SCHEMA,
        LINK_KEY,
    )
    for snapshot_id, snapshot in _split_by_snapshot(graph).items():
        upsert_snapshot(link_history, snapshot, snapshot_id)
    latest_id = max(link_history.loads(), default=0)
    status = when(col("last_snapshot") < latest_id, "retired").when(
        col("first_snapshot") == latest_id, "new"
    )
    return link_history.read().withColumn("status", status.otherwise("kept"))


def person_level_reach(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute person-level reach and frequency per line item, alongside device-level reach."""
    impression_events = impressions(load(spark, source, "ad_log"))
    impression_counts = impression_events.groupBy(
        *LINE_ITEM_KEY, USER_ID_COLUMN, *DEVICE_COLUMNS
    ).agg(F.sum("has_won").alias("imps"))
    resolved = resolve_identity(
        impression_counts,
        assign_devices(_load_latest_snapshot(spark, source), seed=seed),
    )
    has_person = col("person_id").isNotNull()
    resolved_imps = total(when(has_person, col("imps")))
    person_reach = count_distinct("person_id")
    return resolved.groupBy(*LINE_ITEM_KEY).agg(
        F.sum("imps").alias("impressions"),
        resolved_imps.alias("resolved_impressions"),
        count_distinct(USER_ID_COLUMN).alias("device_reach"),
        person_reach.alias("person_reach"),
        (
            count_distinct(USER_ID_COLUMN)
            - count_distinct(when(has_person, col(USER_ID_COLUMN)))
        ).alias("unresolved_devices"),
        try_divide(resolved_imps, person_reach).alias("person_frequency"),
    )


def identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster people connected by shared devices. A very large cluster indicates an over-merged graph."""
    return cluster_people(_load_latest_snapshot(spark, source))


def device_chain_resolution(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Traverse the log's device associations, over any number of hops, to the nearest device with a person ID."""
    return resolve_device_chains(
        load(spark, source, "ad_log"), _load_latest_snapshot(spark, source), seed
    )
