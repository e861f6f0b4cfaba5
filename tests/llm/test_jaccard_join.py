import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from adloom.llm import jaccard_join
from adloom.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from adloom.llm.kernels.arrays import lengths_to_offsets
from adloom.llm.kernels.shingles import JaccardSpace, ShingleSets
from adloom.llm.tiles import assign_tiles
from tests.llm.corpus import (
    assert_columns_preserved,
    count_row_occurrences,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    compute_shingle_components,
)
from tests.support import collect_sorted_rows, settings


def run_jaccard_grouping(spark, rows, shingle_size, threshold):
    result = find_near_duplicate_groups(
        documents(spark, rows), shingle_size, float(threshold)
    )
    return count_row_occurrences(result, "doc_id", "n_shingles", "component_id")


def make_near_duplicate_clusters():
    """Build near duplicates of varying similarity, sliding-window chains, shared boilerplate and exact duplicates."""
    texts = [
        apply_random_edits(generate_text(1, 120), seed, seed % 5) for seed in range(90)
    ]
    texts += [
        apply_random_edits(generate_text(2, 60), seed, 1 + seed % 3)
        for seed in range(30)
    ]
    chain_words = generate_text(3, 400).split(" ")
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 3)]
    texts += [
        f"{generate_text(4, 80)} {generate_text(100 + seed, 1 + seed % 12)}"
        for seed in range(50)
    ]
    texts += [generate_text(200 + seed, 50) for seed in range(30)] + [
        generate_text(5, 30)
    ] * 150
    random.Random(7).shuffle(texts)
    return list(enumerate(texts))


@examples(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=2, max_size=25),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(9, 10)]),
    st.sampled_from([0.05, 0.2, 0.45]),
)
def test_similar_pairs_always_share_a_voronoi_cell(sets, threshold, radius):
    points = ShingleSets(
        np.array([n for shingles in sets for n in sorted(shingles)]),
        lengths_to_offsets([len(shingles) for shingles in sets]),
    )
    space = JaccardSpace(points, threshold)
    cells = [
        set(cell.members)
        for cell in space.voronoi_cells(range(0, len(sets), 3), radius)
    ]
    for a, b in combinations(range(len(sets)), 2):
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            assert any({a, b} <= cell for cell in cells)


def test_groups_match_brute_force_on_edge_cases(spark):
    rows = [
        *make_near_duplicate_clusters(),
        *make_edge_case_documents(),
        (9010, apply_random_edits(generate_text(905, 60_000), 1, 500)),
        (9011, generate_text(901, 30).upper()),
    ]
    assert run_jaccard_grouping(
        spark, rows, 5, Fraction(4, 5)
    ) == compute_shingle_components(rows, 5, Fraction(4, 5))


def test_recursive_splitting_into_small_blocks_preserves_components(spark, monkeypatch):
    cut_calls, original_cut = [], jaccard_join._cut
    monkeypatch.setattr(
        jaccard_join, "_cut", lambda *args: cut_calls.append(1) or original_cut(*args)
    )
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(jaccard_join, "PIVOT_CANDIDATES", 3)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert run_jaccard_grouping(
            spark, make_near_duplicate_clusters(), 3, Fraction(9, 10)
        ) == compute_shingle_components(
            make_near_duplicate_clusters(), 3, Fraction(9, 10)
        )
    assert len(cut_calls) > 1


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    rows = [
        (1, make_text("a", 12)),
        (2, make_text("a", 11)),
        (3, make_text("b", 11)),
        (4, make_text("b", 10)),
    ]
    assert set(run_jaccard_grouping(spark, rows, 3, 0.9)) == {
        (1, 10, 1),
        (2, 9, 1),
        (3, 9, 3),
        (4, 8, 4),
    }


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 50)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (5, other_text),
        (6, apply_random_edits(text, 1, 1)),
        (7, None),
        (7, None),
        (8, ""),
    ]
    result = drop_near_duplicates(documents(spark, rows))
    assert count_row_occurrences(result, "doc_id", "text") == {
        (5, text): 1,
        (5, other_text): 1,
        (7, None): 2,
        (8, ""): 1,
    }
    assert_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("loose", [0, 3, 25])
def test_tiles_cover_each_candidate_pair_once_and_split_large_clusters(spark, loose):
    members = [(1, node, 9 if node >= loose else None, 0.1) for node in range(100)]
    tiles = {}
    tiled_df = assign_tiles(
        spark.createDataFrame(members, "group long, node long, clan long, load double")
    )
    for low, high, block, node in collect_sorted_rows(
        tiled_df, "low", "high", "block", "node"
    ):
        tiles.setdefault((low, high), []).append((block, node))
    pairs = [
        (a, b)
        for key, rows in tiles.items()
        for (x, a), (y, b) in combinations(rows, 2)
        if (x, y) == key
    ]
    assert sorted(map(sorted, pairs)) == [
        [a, b] for a, b in combinations(range(100), 2) if a < loose
    ]
    assert max(map(len, tiles.values()), default=0) < 35
