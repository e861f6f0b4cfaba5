"""Test connected components and nearest sources against a breadth-first search."""

import random
from collections import defaultdict

import pytest

from adloom.operators import graph
from adloom.operators.graph import connected_components, find_nearest_sources
from tests.support import make_dataframe, collect_sorted_rows, settings

# Keep partitions small enough that no task processes an entire component.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_mixed_topology_edges(chain_length):
    rng = random.Random(3)
    chain = [f"c{n}" for n in rng.sample(range(chain_length), chain_length)]
    star_edges = [("hub", f"s{n}") for n in range(150)]
    random_edges = [
        (f"s{rng.randrange(400)}", f"s{rng.randrange(400)}") for _ in range(150)
    ]
    corner_case_edges = [("😀", "ﬁ"), ("ﬁ", ""), ("", "😀"), ("loop", "loop")]
    cycle_edges = [(f"r{n}", f"r{(n + 1) % 5}") for n in range(5)]
    return [
        *zip(chain, chain[1:]),
        *cycle_edges,
        *star_edges,
        *star_edges[:5],
        *random_edges,
        *corner_case_edges,
    ]


def search(edges, sources):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    visited = frontier = {source: (0, source) for source in sources}
    while frontier:
        candidates = [
            (hops + 1, source, b)
            for a, (hops, source) in frontier.items()
            for b in neighbours[a] - visited.keys()
        ]
        frontier = {
            node: (hops, source)
            for hops, source, node in sorted(candidates, reverse=True)
        }
        visited = visited | frontier
    return visited


@pytest.mark.parametrize(
    "tasks", [{}, SMALL_PARTITION_SETTINGS], ids=["large tasks", "tiny tasks"]
)
def test_connected_components_match_bfs(spark, tasks):
    edges = make_mixed_topology_edges(400)
    with settings(spark, tasks):
        labels = collect_sorted_rows(
            connected_components(
                make_dataframe(spark, {"a": "string", "b": "string"}, edges)
            )
        )
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert sorted(node for node, _ in labels) == sorted(
        {node for edge in edges for node in edge}
    )
    for component, nodes in nodes_by_component.items():
        assert nodes == set(search(edges, [component]))


@pytest.mark.parametrize(
    "tasks", [{}, SMALL_PARTITION_SETTINGS], ids=["large tasks", "tiny tasks"]
)
def test_nearest_sources_need_few_materializations_on_long_chain(
    spark, tasks, monkeypatch
):
    edges = make_mixed_topology_edges(3000)
    sources = ["c0", "c7", "s3", "s390", "s250", "😀", "ﬁ", "alone"]
    call_sessions = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df: call_sessions.append(df.sparkSession) or original_materialize(df),
    )
    with settings(spark, tasks):
        nearest_df = find_nearest_sources(
            make_dataframe(spark, {"a": "string", "b": "string"}, edges),
            make_dataframe(spark, {"node": "string"}, zip(sources)),
        )
        assert collect_sorted_rows(nearest_df) == sorted(
            (node, *label) for node, label in search(edges, sources).items()
        )
    assert call_sessions.count(spark) < 50
