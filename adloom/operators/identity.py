"""Identity resolution for log events: map device IDs to person IDs, then to a data partner's IDs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    md5,
    min_by,
    struct,
    trim,
    try_divide,
    when,
)

from adloom.functions.numbers import total
from adloom.functions.text import is_present
from adloom.operators.graph import connected_components, find_nearest_sources
from adloom.operators.joins import lookup_join, restrict_to_keys
from adloom.sources.scratch import materialize
from adloom.sources.snapshots import LEVEL_COLUMNS

DEFAULT_SEED = 42
# The log's device ID columns, in match priority order.
DEVICE_COLUMNS = ("request_duid_sha256", "most_associated_duid_sha256")


def select_snapshot(graph: DataFrame, partition_values: Sequence[int]) -> DataFrame:
    """Filter to the snapshot for a given year, month, day and hour. The filter is pushed down to the scan."""
    for column, value in zip(LEVEL_COLUMNS, partition_values):
        graph = graph.filter(col(column) == value)
    return graph


def select_latest_snapshot(graph: DataFrame) -> DataFrame:
    """Filter a table with multiple snapshots to the latest one."""
    (latest,) = (
        graph.select(*LEVEL_COLUMNS)
        .distinct()
        .agg(F.max(struct(*LEVEL_COLUMNS)))
        .first()
    )
    return graph if latest is None else select_snapshot(graph, latest)


def explode_graph_links(snapshot: DataFrame) -> DataFrame:
    """Explode the device lists, trim the IDs and drop rows with a missing ID. Duplicates are kept."""
    exploded = snapshot.withColumn("entry", explode("devices")).drop("devices")
    trimmed_ids = {"person_id": trim("person_id"), "device_id": trim("entry.id")}
    return exploded.withColumns(trimmed_ids).filter(
        is_present("person_id") & is_present("device_id")
    )


def flatten_identity_graph(snapshot: DataFrame) -> DataFrame:
    """Return the distinct (``person_id``, ``device_id``) pairs in a snapshot."""
    return explode_graph_links(snapshot).select("person_id", "device_id").distinct()


def select_distinct_keys(
    log: DataFrame,
    columns: Sequence[str] = DEVICE_COLUMNS,
    output_col: str = "device_id",
) -> DataFrame:
    """Return the distinct non-empty values across several ID columns in a single scan."""
    return (
        log.select(explode(array(*columns)).alias(output_col))
        .filter(is_present(output_col))
        .distinct()
    )


def seeded_sort_key(key_col: str, value_col: str, seed: int = DEFAULT_SEED) -> Column:
    """Build a pseudorandom sort key for a key's candidate values, deterministic across runs and clusters."""
    return md5(concat_ws("|", lit(str(seed)), key_col, value_col))


def select_one_value_per_key(
    pairs: DataFrame, key_col: str, value_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Select each key's first value by ``seeded_sort_key`` and count its distinct values as ``candidates``."""
    return pairs.groupBy(key_col).agg(
        min_by(value_col, seeded_sort_key(key_col, value_col, seed)).alias(value_col),
        count_distinct(value_col).alias("candidates"),
    )


def assign_devices(
    snapshot: DataFrame, log: DataFrame | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign one ``person_id`` to each ``device_id``, limited to the devices in ``log`` if given."""
    links = explode_graph_links(snapshot).select("device_id", "person_id")
    if log is not None:
        links = restrict_to_keys(links, select_distinct_keys(log))
    return select_one_value_per_key(links, "device_id", "person_id", seed)


def filter_complete_crosswalk_pairs(crosswalk: DataFrame) -> DataFrame:
    return crosswalk.filter(is_present("person_id") & is_present("partner_id"))


def assign_partner_ids(crosswalk: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign one ``partner_id`` to each ``person_id``. The partner's values are not trimmed."""
    return select_one_value_per_key(
        filter_complete_crosswalk_pairs(crosswalk), "person_id", "partner_id", seed
    )


def attach_partner_id(
    people: DataFrame, crosswalk: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``partner_id`` with a left join on ``person_id``."""
    return lookup_join(
        people, assign_partner_ids(crosswalk, seed).drop("candidates"), "person_id"
    )


def resolve_identity(
    log: DataFrame, devices: DataFrame, columns: Sequence[str] = DEVICE_COLUMNS
) -> DataFrame:
    """Enrich each log row with the attributes of its first device ID found in ``devices``.

    ``devices`` must be unique on ``device_id``. If it already includes partner IDs, resolving both person
    and partner takes one lookup join per column. ``match_source`` names the column that matched.
    """
    attribute_cols = [
        name for name in devices.columns if name not in ("device_id", "candidates")
    ]
    device_lookup = devices.select("device_id", struct(*attribute_cols).alias("match"))
    match_cols = {column: f"_match_{column}" for column in columns}
    for column, match_col in match_cols.items():
        log = lookup_join(log, device_lookup.toDF(column, match_col), column)
    first_match = coalesce(*match_cols.values())
    match_source = coalesce(
        *[
            when(col(match_col).isNotNull(), column)
            for column, match_col in match_cols.items()
        ]
    )
    new_cols = {name: first_match[name] for name in attribute_cols} | {
        "match_source": match_source
    }
    return log.withColumns(new_cols).drop(*match_cols.values())


def resolve_device_combinations(
    combinations: DataFrame,
    snapshot: DataFrame,
    crosswalk: DataFrame,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resolve distinct device ID combinations to person and partner IDs, dropping those that match no person."""
    devices = attach_partner_id(
        assign_devices(snapshot, combinations, seed), crosswalk, seed
    )
    return resolve_identity(combinations, devices).filter(col("person_id").isNotNull())


def stitch_identities(
    df: DataFrame,
    log: DataFrame,
    snapshot: DataFrame,
    crosswalk: DataFrame,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add person and partner IDs to a wide ``df`` derived from ``log``, using a single lookup join.

    IDs are resolved on the log's distinct device ID combinations, which are far fewer and narrower
    than its rows, using only the part of the graph that they reference.
    """
    resolved = materialize(
        resolve_device_combinations(
            log.select(*DEVICE_COLUMNS).distinct(), snapshot, crosswalk, seed
        )
    )
    return lookup_join(df, resolved, DEVICE_COLUMNS, nulls_match=True)


def fill_rates(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute each column's non-null count, null count and fill rate, optionally weighting rows by ``weight``."""
    row_weight = col(weight) if weight else lit(1)
    total_rows = total(row_weight)
    filled_rows = {
        name: total(when(col(name).isNotNull(), row_weight)) for name in columns
    }
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            total_rows.alias("total_rows"),
            filled_rows[name].alias("filled_rows"),
            (total_rows - filled_rows[name]).alias("unfilled_rows"),
            try_divide(filled_rows[name], total_rows).alias("fill_rate"),
        )
        for name in columns
    ]
    return df.agg(array(*column_stats).alias("figures")).select(inline("figures"))


def compute_panel_accuracy(
    snapshot: DataFrame, verifications: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Measure graph accuracy against each device's latest panel verification, grouped by candidate count.

    ``picked_share`` is how often the verified person is the one assigned. ``listed_share``, its upper bound,
    is how often that person is a candidate. Devices missing from the graph have 0 ``candidates``.
    """
    trimmed = verifications.withColumns(
        {name: trim(name) for name in ("device_id", "person_id")}
    )
    latest_person_id = max_by(
        "person_id", struct("verified_at", "verification_id")
    ).alias("verified_id")
    verified = (
        trimmed.filter(is_present("device_id") & is_present("person_id"))
        .groupBy("device_id")
        .agg(latest_person_id)
    )
    links = lookup_join(
        flatten_identity_graph(snapshot), verified, "device_id", "inner"
    )
    is_correct = col("person_id") == col("verified_id")
    device_stats = (
        links.unionByName(verified, allowMissingColumns=True)
        .groupBy("device_id")
        .agg(
            count("person_id").alias("candidates"),
            bool_or(is_correct).alias("listed"),
            min_by(
                is_correct,
                when(
                    is_correct.isNotNull(),
                    seeded_sort_key("device_id", "person_id", seed),
                ),
            ).alias("picked"),
        )
    )
    shares = [
        (count_if(name) / count("*")).alias(f"{name}_share")
        for name in ("listed", "picked")
    ]
    return device_stats.groupBy("candidates").agg(
        count("*").alias("verified_devices"), *shares
    )


def cluster_people(snapshot: DataFrame) -> DataFrame:
    """Cluster people into connected components linked by shared devices.

    Most devices have one owner and are excluded from the graph search. A shared device links each owner
    to the one with the minimum ID, so its edge count is linear rather than quadratic in its owners.
    """
    links = explode_graph_links(snapshot).select("person_id", "device_id")
    owner_bounds = links.groupBy("device_id").agg(
        F.min("person_id").alias("a"), F.max("person_id").alias("last")
    )
    devices = materialize(
        owner_bounds.select(
            "device_id", "a", (col("a") != col("last")).alias("is_shared")
        )
    )
    shared_links = lookup_join(links, devices.filter("is_shared"), "device_id", "inner")
    edges = shared_links.select("a", col("person_id").alias("b")).filter(
        col("a") != col("b")
    )

    # Count each device once, under the owner with the minimum ID.
    device_counts = links.select("person_id", lit(0).alias("devices")).union(
        devices.select("a", lit(1))
    )
    people = device_counts.groupBy("person_id").agg(F.sum("devices").alias("devices"))
    components = connected_components(edges).withColumnRenamed("node", "person_id")
    members = materialize(lookup_join(people, components, "person_id"))
    clusters = (
        members.filter(col("component").isNotNull())
        .groupBy("component")
        .agg(
            F.min("person_id").alias("lowest"),
            count("*").alias("size"),
            F.sum("devices").alias("total"),
        )
    )
    return lookup_join(members, clusters, "component").select(
        "person_id",
        coalesce("lowest", "person_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_persons"),
        coalesce("total", "devices").alias("cluster_devices"),
    )


def device_associations(log: DataFrame) -> DataFrame:
    """Return the distinct device pairs that co-occur in a log row, with ``a`` < ``b``."""
    pairs = log.select(
        least(*DEVICE_COLUMNS).alias("a"), greatest(*DEVICE_COLUMNS).alias("b")
    )
    return pairs.filter(is_present("a") & (col("a") != col("b"))).distinct()


def resolve_device_chains(
    log: DataFrame, snapshot: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each log device the person of the nearest device in the identity graph, with no hop limit."""
    combinations = materialize(log.select(*DEVICE_COLUMNS).distinct())
    known_devices = materialize(
        assign_devices(snapshot, combinations, seed).select("device_id", "person_id")
    )
    nearest = find_nearest_sources(
        device_associations(combinations),
        known_devices.withColumnRenamed("device_id", "node"),
    )
    resolved = lookup_join(
        nearest, known_devices.withColumnRenamed("device_id", "anchor"), "anchor"
    )
    renamed = resolved.withColumnsRenamed(
        {"node": "device_id", "anchor": "anchor_device_id"}
    )
    return select_distinct_keys(combinations).join(renamed, "device_id", "left")
