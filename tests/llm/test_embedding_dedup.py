import math
from collections import Counter

import numpy as np
import pytest

from adloom.llm import embedding_dedup
from adloom.llm.embedding_dedup import find_embedding_duplicates
from adloom.llm.kernels.projections import LSHTables, l2_normalize_rows
from tests.llm.corpus import (
    count_row_occurrences,
    find_connected_components,
    get_min_id,
    add_conflicting_columns,
)
from tests.support import settings


def rotate_to_cosine(unit_vectors, cosine, rng):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def found(spark, rows, **options):
    vectors_df = add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )
    return count_row_occurrences(
        find_embedding_duplicates(vectors_df, **options),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    )


def deduplicate_brute_force(rows):
    def normalize_if_valid(vector, label):
        is_valid = (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        )
        return l2_normalize_rows(np.array([vector]))[0] if is_valid else None

    unit_vectors = [normalize_if_valid(vector, label) for _, vector, label in rows]

    def is_similar(a, b):
        comparable = (
            unit_vectors[a] is not None
            and unit_vectors[b] is not None
            and len(unit_vectors[a]) == len(unit_vectors[b])
        )
        return (
            comparable
            and rows[a][2] == rows[b][2]
            and unit_vectors[a] @ unit_vectors[b] >= 0.93
        )

    components, degrees = find_connected_components(len(rows), is_similar)
    min_ids = [get_min_id(rows, component) for component in components]
    ids = [row[0] for row in rows]
    return Counter(
        (vec_id, degree, min_id, vec_id is not None and vec_id == min_id)
        for vec_id, degree, min_id in zip(ids, degrees, min_ids)
    )


def test_dense_clusters_and_edge_cases_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centroids = l2_normalize_rows(rng.standard_normal((40, 24)))
    tight_cluster = rotate_to_cosine(centroids[[0] * 120], 0.998, rng)
    loose_clusters = rotate_to_cosine(
        centroids[[0] * 40 + [1] * 50], rng.uniform(0.9, 0.995, (90, 1)), rng
    )
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(
            np.concatenate([centroids, tight_cluster, loose_clusters]).tolist()
        )
    ]
    base_vector = rows[2][1]
    rows += [
        (None, base_vector, 1),
        (300, base_vector, 2),
        (301, base_vector, None),
        (302, base_vector, None),
        (None, None, 1),
    ]
    rows += [
        (303, [1e200 * x for x in base_vector], 1),
        (304, [-x for x in base_vector], 1),
        (305, [*base_vector, 0.0], 1),
    ]
    rows += [rows[5], rows[50], (5, base_vector, 1)]
    for i, invalid_vector in enumerate(
        [
            None,
            [],
            [0.0] * 24,
            [None, *base_vector[1:]],
            [math.nan, 1.0],
            [math.inf, 1.0],
        ]
    ):
        rows += [(400 + i, invalid_vector, 1), (500 + i, invalid_vector, 1)]
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 32)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert found(spark, rows, recall=0.999999) == deduplicate_brute_force(rows)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    unit_vectors = l2_normalize_rows(rng.standard_normal((1000, 64)))
    neighbors = rotate_to_cosine(
        unit_vectors, np.repeat([[0.93001], [0.92999]], 500, axis=0), rng
    )
    result = found(
        spark,
        [
            (vec_id, vector, 0)
            for vec_id, vector in enumerate(
                [*unit_vectors.tolist(), *neighbors.tolist()]
            )
        ],
    )
    matched_pair_ids = [vec_id % 1000 for vec_id, n_links, _, _ in result if n_links]
    assert max(matched_pair_ids) < 500 and len(matched_pair_ids) >= 0.97 * 1000


@pytest.mark.parametrize("vectors", [10**3, 10**6])
def test_tuned_lsh_tables_maintain_recall_across_dataset_sizes(vectors):
    rng = np.random.default_rng(3)
    tables = LSHTables.tuned(0.93, 0.99, vectors, seed=0)
    unit_vectors = l2_normalize_rows(rng.standard_normal((500, 64)))
    assert (
        tables.buckets(unit_vectors)
        == tables.buckets(rotate_to_cosine(unit_vectors, 0.93, rng))
    ).any(axis=1).mean() >= 0.97


def test_handles_empty_input(spark):
    assert not found(spark, [])
