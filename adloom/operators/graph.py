"""Connected components and nearest-source search over edge tables of any size.

Both algorithms alternate shuffles with vectorized processing in each task. Edges are rebalanced to keep
partitions bounded even around high-degree nodes, and each iteration is materialized to shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    first,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from adloom.operators.joins import fits_broadcast, lookup_join
from adloom.sources.scratch import materialize, release, scratch_scope

SLICE_ROWS = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with a representative node of its ``component``.

    Each iteration merges nodes into their lowest-ranked neighbours under a new pseudo-random ranking. This
    removes a constant fraction of the nodes, so even a chain converges in O(log n) iterations.
    """
    merges = []
    for iteration in count():
        merges.append(materialize(_merge_neighbours(edges, iteration)))
        edges = (
            merges[-1]
            .where("root <> leader")
            .select(col("root").alias("a"), col("leader").alias("b"))
        )
        if edges.isEmpty():
            break
        edges = edges.distinct()

    def get_labels(merged: DataFrame) -> DataFrame:
        return merged.where("is_first").select("node", col("leader").alias("component"))

    latest = merges.pop()
    labels = get_labels(latest)
    for previous_merge in reversed(merges):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        joined = lookup_join(get_labels(previous_merge), final_labels, "component")
        labels = materialize(
            joined.select("node", coalesce("final", "component").alias("component"))
        )
        release(latest, previous_merge)
        latest = labels
    return labels


def min_reachable_nodes(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the minimum node reachable from each zero-indexed node, given the edges (``a``, ``b``)."""
    parent = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    return parent


def _iter_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield slices of about ``SLICE_ROWS`` rows. Input must be fully sorted so task retries yield the same slices."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= SLICE_ROWS:
            yield pd.concat(buffer, ignore_index=True)
            buffer, row_count = [], 0
    if row_count:
        yield pd.concat(buffer, ignore_index=True)


def _merge_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Compute each node's ``root`` in every slice containing it, and its ``leader``, the lowest-ranked such root."""

    def find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _iter_slices(batches):
            endpoints = np.concatenate([pdf["a"], pdf["b"]])
            by_rank = np.argsort(np.concatenate([pdf["rank_a"], pdf["rank_b"]]))
            # Nodes are encoded in rank order, so the lowest code in a tree is its root.
            codes = np.empty(len(endpoints), dtype=np.int64)
            codes[by_rank], nodes = pd.factorize(endpoints[by_rank])
            yield pd.DataFrame(
                {
                    "node": nodes,
                    "root": nodes[min_reachable_nodes(*np.split(codes, 2), len(nodes))],
                }
            )

    node_type = dict(edges.dtypes)["a"]
    ranked = edges.select(
        "a",
        "b",
        *[xxhash64(side, lit(iteration)).alias(f"rank_{side}") for side in "ab"],
    )
    roots = (
        ranked.withColumn("owner", greatest("rank_a", "rank_b"))
        .hint("rebalance", "owner")
        .sortWithinPartitions("owner", "rank_a", "rank_b")
        .mapInPandas(find_local_roots, f"node {node_type}, root {node_type}")
    )
    # A node has at most one row per slice, so window partitions stay small even for high-degree nodes.
    rank_window = Window.partitionBy("node").orderBy(
        xxhash64("root", lit(iteration)), "root"
    )
    return roots.withColumns(
        {
            "leader": first("root").over(rank_window),
            "is_first": row_number().over(rank_window) == 1,
        }
    )


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the nearest source (``anchor``) and its distance (``hops``) for each ``node`` that can reach one.

    Edges (``a``, ``b``) are undirected, and ties are broken by lowest source id. The first hop is a join.
    Chains among the remaining nodes are then contracted into weighted arcs in O(log n) iterations, so only
    their junctions are searched. ``sources`` is read several times.
    """
    sources = sources.select("node")
    flagged = edges
    for side in "ab":
        flagged = lookup_join(
            flagged,
            sources.select(col("node").alias(side), lit(1).alias(f"_{side}")),
            side,
        )
    a_is_source = col("_a").isNotNull()
    b_is_source = col("_b").isNotNull()

    with scratch_scope() as keep:
        flagged = materialize(flagged.where(~a_is_source | ~b_is_source))
        first_hop = flagged.where(a_is_source | b_is_source).select(
            when(a_is_source, col("b")).otherwise(col("a")).alias("node"),
            when(a_is_source, col("a")).otherwise(col("b")).alias("anchor"),
        )
        seeds = materialize(
            first_hop.groupBy("node").agg(
                lit(1).alias("hops"), F.min("anchor").alias("anchor")
            )
        )

        arc_pair = array(
            *[
                struct(col(x).alias("node"), col(y).alias("next"))
                for x, y in ("ab", "ba")
            ]
        )
        non_source_edges = flagged.where(
            ~a_is_source & ~b_is_source & (col("a") != col("b"))
        )
        paths = _contract_chains(
            materialize(non_source_edges.select(inline(arc_pair)).distinct()), seeds
        )
        contracted_arcs = paths.where("NOT in_chain AND node <> end").selectExpr(
            "node", "end AS next", "length"
        )
        junctions = _compute_shortest_paths(contracted_arcs, seeds)

        chain_paths = lookup_join(
            paths.where("in_chain"),
            junctions.withColumnRenamed("node", "end"),
            "end",
            "inner",
        )
        nearest = F.min(struct((col("hops") + col("length")).alias("hops"), "anchor"))
        reached = keep(
            junctions.union(
                chain_paths.groupBy("node")
                .agg(nearest.alias("best"))
                .select("node", "best.*")
            )
        )
    return reached.unionByName(
        sources.select("node", lit(0).alias("hops"), col("node").alias("anchor"))
    )


def _contract_chains(arcs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Extend each arc to the first junction (``end``) by pointer jumping, doubling its ``length`` each iteration.

    A node is ``in_chain`` if it has degree two and is not a seed. Paths around a cycle with no junction
    never terminate and are dropped; such cycles are unreachable from any seed.
    """
    neighbours = arcs.groupBy("node").agg(
        F.count("*").alias("degree"), F.min("next").alias("a"), F.max("next").alias("b")
    )
    chain_nodes = materialize(
        lookup_join(neighbours.where("degree = 2"), seeds, "node", "anti")
    )
    paths = lookup_join(
        arcs, chain_nodes.select("node", lit(True).alias("in_chain")), "node"
    )
    paths = lookup_join(
        paths, chain_nodes.withColumnRenamed("node", "next"), "next"
    ).selectExpr(
        "node",
        "next",
        "in_chain IS NOT NULL AS in_chain",
        "next AS end",
        "if(a = node, b, a) AS onward",
        "1 AS length",
    )
    paths, previous_count = materialize(paths), None
    while (active_count := paths.where("onward IS NOT NULL").count()) not in (
        0,
        previous_count,
    ):
        continuations = paths.where("in_chain").selectExpr(
            "node AS end", "next AS onward", "struct(end, onward, length) AS rest"
        )
        extended = lookup_join(
            paths.where("onward IS NOT NULL"), continuations, ["end", "onward"]
        ).selectExpr(
            "node",
            "next",
            "in_chain",
            "rest.end",
            "rest.onward",
            "length + rest.length",
        )
        previous = paths
        paths = materialize(paths.where("onward IS NULL").union(extended))
        previous_count = active_count
        release(previous)
    return paths.where("onward IS NULL")


def _compute_shortest_paths(arcs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Compute shortest paths by propagating the seeds' ``hops`` and ``anchor`` along arcs weighted by ``length``.

    Arcs are partitioned by connected component, so a component that fits in a task converges in one iteration.
    Larger ones advance at least one arc per iteration, pruning arcs into settled nodes until the rest fits.
    """
    components = connected_components(
        arcs.where("node < next").selectExpr("node AS a", "next AS b")
    )
    arcs = materialize(lookup_join(arcs, components, "node"))
    state = reached = frontier = seeds.select("node", "hops", "anchor")
    for settled_hops in count(1):
        if frontier.isEmpty():
            return reached
        if not fits_broadcast(arcs):
            settled = reached.where(col("hops") <= settled_hops).select(
                col("node").alias("next")
            )
            previous = arcs
            arcs = materialize(lookup_join(arcs, settled, "next", "anti"))
            release(previous)
        candidates = _propagate_distances(lookup_join(arcs, frontier, "node"))
        best = (
            reached.withColumn("is_new", lit(False))
            .unionByName(candidates.withColumn("is_new", lit(True)))
            .groupBy("node")
            .agg(F.min(struct("hops", "anchor", "is_new")).alias("best"))
        )
        previous = state
        state = materialize(best.select("node", "best.*"))
        release(previous)
        reached = state.drop("is_new")
        frontier = state.where("is_new").drop("is_new")


def _propagate_distances(arcs: DataFrame) -> DataFrame:
    """Propagate known ``hops`` and ``anchor`` values by relaxing each task's local arcs until convergence."""

    def relax_arcs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _iter_slices(batches):
            codes, nodes = pd.factorize(np.concatenate([pdf["node"], pdf["next"]]))
            src, dst = np.split(codes, 2)
            has_anchor = pdf["anchor"].notna().to_numpy()
            anchor_codes, anchors = pd.factorize(
                pdf["anchor"].to_numpy()[has_anchor], sort=True
            )
            # Encode each label as a single integer that sorts by hops, then by anchor.
            hop_stride = max(len(anchors), 1)
            unreached = np.iinfo(np.int64).max
            labels = np.full(len(nodes), unreached)
            labels[src[has_anchor]] = (
                pdf["hops"].to_numpy()[has_anchor].astype(np.int64) * hop_stride
                + anchor_codes
            )

            by_src = np.argsort(src)
            dst = dst[by_src]
            costs = pdf["length"].to_numpy(np.int64)[by_src] * hop_stride
            degree = np.bincount(src, minlength=len(nodes))
            first_arc = np.cumsum(degree) - degree
            frontier = np.unique(src[has_anchor])
            while len(frontier):
                fan_out = degree[frontier]
                offsets = np.arange(fan_out.sum()) - np.repeat(
                    np.cumsum(fan_out) - fan_out, fan_out
                )
                out_arcs = np.repeat(first_arc[frontier], fan_out) + offsets
                targets = dst[out_arcs]
                candidates = np.repeat(labels[frontier], fan_out) + costs[out_arcs]
                improved = candidates < labels[targets]
                np.minimum.at(labels, targets[improved], candidates[improved])
                frontier = np.unique(targets[improved])

            is_reached = labels != unreached
            hops, anchor = np.divmod(labels[is_reached], hop_stride)
            yield pd.DataFrame(
                {
                    "node": nodes[is_reached],
                    "hops": hops.astype(np.int32),
                    "anchor": anchors[anchor],
                }
            )

    partitioned = arcs.hint("rebalance", "component").sortWithinPartitions(
        "component", "node", "next", "length"
    )
    return partitioned.mapInPandas(relax_arcs, "node string, hops int, anchor string")
