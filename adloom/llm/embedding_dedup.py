"""Near-duplicate embedding detection using p-stable LSH and exact cosine similarity verification.

Identical vectors are deduplicated first, and only vectors that share a bucket are shuffled. Each pair is counted in
the first hash table where it collides, so links are aggregated within tasks and the pairs are never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from adloom.llm.columns import evaluate_once, sliced_udf
from adloom.llm.kernels.arrays import flatten_lists, list_array
from adloom.llm.kernels.projections import LSHTables, l2_normalize_rows
from adloom.llm.tiles import TILE_KEY, assign_tiles, map_groups, get_tile_block_indices
from adloom.operators.graph import connected_components, min_reachable_nodes
from adloom.operators.joins import lookup_join
from adloom.sources.scratch import materialize, release, scratch_scope

BLOCK_VECTORS = 512
# Buckets with more vectors than this are searched for a clique.
LARGE_BUCKET_THRESHOLD = 32
_LINK_SCHEMA = "node long, partners long, root long"


def find_embedding_duplicates(
    vectors: DataFrame, min_cosine: float = 0.93, recall: float = 0.99, seed: int = 0
) -> DataFrame:
    """Link vectors that share a label and have a cosine similarity of at least ``min_cosine``.

    Pairs below the threshold are never linked. A pair exactly at the threshold is found with probability ``recall``
    regardless of input size, and more similar pairs are found with higher probability.

    Expects ``vec_id``, ``embedding`` and ``label`` columns. Returns one row per input row with ``vec_id``,
    ``n_links`` (the number of other rows linked directly), ``component_id`` (the smallest id in the connected
    component) and ``kept`` (whether ``vec_id`` equals ``component_id``).

    * Vectors that are null, empty or zero, contain a null or non-finite value, or have a null label are never linked.
    * Vectors with different dimensions are never linked.
    * Duplicate rows are linked to each other and get the same result. A null id is never kept or chosen to
      represent a component.
    * Other columns are ignored, and empty input returns an empty result.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("the cosine and the recall must lie between 0 and 1")
    rows = vectors.select("vec_id", "label", "embedding").withColumn(
        "fingerprint", _vector_fingerprint()
    )
    with scratch_scope() as persist_result:
        linked = persist_result(
            _cluster_vectors(
                rows.dropna(subset="fingerprint"), min_cosine, recall, seed
            )
        )
    labeled = lookup_join(
        linked,
        linked.groupBy("component").agg(F.min("first_id").alias("component_id")),
        "component",
    )
    component_id = coalesce("component_id", "vec_id")
    return lookup_join(rows, labeled, "fingerprint").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.cast("long").alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _cluster_vectors(
    rows: DataFrame, min_cosine: float, recall: float, seed: int
) -> DataFrame:
    """Return ``n_links``, ``first_id`` and ``component`` for each ``fingerprint`` with at least one link."""
    nodes = materialize(
        rows.groupBy(
            "fingerprint",
            xxhash64("label", size("embedding")).alias("scope"),
            "embedding",
        )
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    max_scope_size = nodes.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    tables = LSHTables.tuned(min_cosine, recall, max_scope_size, seed)
    entries = _find_bucket_collisions(nodes, tables)
    cliques = _find_cliques(entries, nodes, min_cosine)
    links = materialize(
        _compare_candidates(entries, cliques, nodes, tables, min_cosine).union(
            _build_clique_links(cliques)
        )
    )
    components = connected_components(
        links.filter("node <> root").selectExpr("node AS a", "root AS b")
    )
    return (
        nodes.join(
            links.groupBy("node").agg(F.sum("partners").alias("partners")),
            "node",
            "left",
        )
        .join(components, "node", "left")
        .withColumn("n_links", col("copies") - 1 + coalesce("partners", lit(0)))
        .filter("n_links > 0")
        .select(
            "fingerprint",
            "n_links",
            "first_id",
            coalesce("component", "node").alias("component"),
        )
    )


def _vector_fingerprint() -> Column:
    """Return a 128-bit hash of the label and embedding, or null if either is invalid."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return when(
        is_valid,
        struct(*[xxhash64(lit(salt), "label", "embedding") for salt in (1, 2)]),
    )


def _find_bucket_collisions(nodes: DataFrame, tables: LSHTables) -> DataFrame:
    """Return ``node``, ``table``, bucket key (``group``) and bucket size (``crowd``) for entries sharing a bucket."""

    def hash_slice(embeddings: pa.Array) -> pa.Array:
        values, offsets = flatten_lists(embeddings)
        buckets = np.empty((len(embeddings), tables.tables), np.int64)
        lengths = np.diff(offsets)
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            buckets[indices] = tables.buckets(
                l2_normalize_rows(values[offsets[indices, None] + np.arange(length)])
            )
        return list_array(
            buckets.ravel(), np.arange(len(embeddings) + 1) * tables.tables
        )

    bucket_udf = sliced_udf(hash_slice, "array<long>", max_bytes=1 << 17)
    hashed = nodes.select("node", "scope", bucket_udf("embedding").alias("buckets"))
    entries = hashed.select(
        "node", "scope", posexplode("buckets").alias("table", "bucket")
    )
    entries = materialize(
        entries.select("node", "table", xxhash64("scope", "bucket").alias("group"))
    )
    bucket_sizes = materialize(
        entries.groupBy("group").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    collisions = materialize(lookup_join(entries, bucket_sizes, "group", "inner"))
    release(entries, bucket_sizes)
    return collisions


def _find_cliques(entries: DataFrame, nodes: DataFrame, min_cosine: float) -> DataFrame:
    """Group vectors in large buckets into cliques (``clan``) where every pair is guaranteed to meet the threshold.

    Each vector is assigned to its largest bucket and compared with the centroid. Vectors within half the threshold
    angle of the centroid are within the full angle of each other, so large groups of near-duplicates need no
    pairwise comparison.
    """
    largest_buckets = (
        entries.filter(col("crowd") > LARGE_BUCKET_THRESHOLD)
        .groupBy("node")
        .agg(F.max(struct("crowd", "group")).alias("home"))
    )
    candidates = largest_buckets.join(nodes, "node").select(
        "node", "copies", col("home.group").alias("clan"), _l2_normalize("embedding")
    )
    candidates = materialize(candidates)
    sums = (
        candidates.select("clan", posexplode("unit"))
        .groupBy("clan", "pos")
        .agg(F.sum("col").alias("col"))
    )
    centroids = sums.groupBy("clan").agg(
        sort_array(collect_list(struct("pos", "col")))["col"].alias("centre")
    )
    cos_half_angle = math.sqrt((1 + min_cosine) / 2) + 1e-9
    is_close = _dot(col("unit"), col("centre")) > cos_half_angle * sqrt(
        _dot(col("centre"), col("centre"))
    )
    return materialize(
        lookup_join(candidates, centroids, "clan")
        .filter(is_close)
        .select("node", "copies", "clan")
    )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalize(column: str) -> Column:
    def divide(vector: Column, divisor: Column) -> Column:
        return evaluate_once(
            divisor,
            lambda denominator: transform(vector, lambda value: value / denominator),
        )

    scaled = divide(col(column), greatest(array_max(column), -array_min(column)))
    return evaluate_once(
        scaled, lambda vector: divide(vector, sqrt(_dot(vector, vector)))
    ).alias("unit")


def _build_clique_links(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("clan").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("root")
    )
    return lookup_join(cliques, totals, "clan").selectExpr(
        "node", "rows - copies AS partners", "root"
    )


def _compare_candidates(
    entries: DataFrame,
    cliques: DataFrame,
    nodes: DataFrame,
    tables: LSHTables,
    min_cosine: float,
) -> DataFrame:
    """Return the number of newly matched rows (``partners``) and a connected ``root`` per tile and linked ``node``."""

    def compare_tile(tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        left, right = get_tile_block_indices(tile)
        unit_vectors = l2_normalize_rows(
            tile["embedding"].flatten().to_numpy().reshape(tile.num_rows, -1)
        )
        rows, columns = np.nonzero(
            (unit_vectors[left] @ unit_vectors[right].T >= min_cosine)
            & (left[:, None] < right)
        )
        if not len(rows):
            return
        a, b = left[rows], right[columns]
        clique_ids = tile["clan"].fill_null(tile["node"]).to_numpy()
        for group_ids in (
            clique_ids,
            *tables.buckets(unit_vectors).T[: tile["table"][0].as_py()],
        ):
            is_new_pair = group_ids[a] != group_ids[b]
            a, b = a[is_new_pair], b[is_new_pair]
            if not len(a):
                return
        copies = tile["copies"].to_numpy()
        link_counts = np.bincount(
            np.concatenate([a, b]), copies[np.concatenate([b, a])], tile.num_rows
        ).astype(np.int64)
        node_ids = tile["node"].to_numpy()
        linked = np.flatnonzero(link_counts)
        roots = min_reachable_nodes(a, b, tile.num_rows)
        yield pa.record_batch(
            {
                "node": node_ids[linked],
                "partners": link_counts[linked],
                "root": node_ids[roots[linked]],
            }
        )

    members = lookup_join(entries.drop("crowd"), cliques.drop("copies"), "node")
    tiles = assign_tiles(members.withColumn("load", lit(1 / BLOCK_VECTORS)))
    tile_vectors = tiles.join(
        nodes.select("node", "scope", "copies", "embedding"), "node"
    )
    return map_groups(
        tile_vectors,
        [*TILE_KEY, "scope", "table"],
        ["block", "node"],
        compare_tile,
        _LINK_SCHEMA,
    )
