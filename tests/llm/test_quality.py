import numpy as np
import pytest

from adloom.llm.quality import GOOD, JUNK, LabelModel, fit_quality_model, score_quality
from tests.llm.corpus import (
    assert_columns_preserved,
    count_row_occurrences,
    documents,
    make_edge_case_documents,
    generate_text,
)


def junk(seed):
    """Generate synthetic low-quality text using one of four corruption patterns."""
    words = generate_text(seed, 80).split()
    corrupted_variants = [
        [f"{word}#$%" for word in words],
        [f"{word.upper()}!!" for word in words[:20]] * 4,
        [f"{word} |" for word in words if len(word) > 4],
        [word for word in words[:8] for _ in range(10)],
    ]
    return " ".join(corrupted_variants[seed % 4])


def test_expectation_maximisation_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.98, 0.9, 0.8, 0.95, 0.6])
    accuracy_on_junk = np.array([0.5, 0.85, 0.7, 0.9, 0.55])
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((40_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_junk
    )
    votes = np.where(is_correct == is_good, GOOD, JUNK) * (
        rng.random((40_000, 5)) < 0.8
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert [model.good_share, *model.on_good, *model.on_junk] == pytest.approx(
        [0.7, *accuracy_on_good, *accuracy_on_junk], abs=0.02
    )


def test_held_out_accuracy_against_hand_labels(spark, sample):
    docs, labels = (
        spark.read.parquet(f"{sample}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_quality_model(docs.join(labels, "doc_id", "anti"), training_rows=400)
    scored_df = score_quality(
        docs.join(labels.selectExpr("doc_id", "quality = 1 AS is_good"), "doc_id"),
        model,
    )
    confusion_matrix = count_row_occurrences(scored_df, "is_good", "keep")
    assert confusion_matrix[True, False] <= 0.005 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.03 * confusion_matrix[False, False]


def test_edge_case_rows_get_well_defined_scores(spark):
    rows = [(seed, generate_text(seed, 5 + seed)) for seed in range(200)] + [
        (1000 + seed, junk(seed)) for seed in range(40)
    ]
    docs = documents(spark, [*rows, *make_edge_case_documents()])
    result = score_quality(docs, fit_quality_model(docs))
    scores = list(
        count_row_occurrences(result, "doc_id", "text", "quality", "keep").elements()
    )
    assert len(scores) == len(rows) + len(make_edge_case_documents())
    assert all(
        keep == (doc_id < 1000)
        for doc_id, _, _, keep in scores
        if doc_id is not None and doc_id < 2000
    )
    assert {quality for _, text, quality, _ in scores if not (text or "").strip()} == {
        0
    }
    assert (
        len(
            {
                quality
                for _, text, quality, _ in scores
                if text == generate_text(903, 40)
            }
        )
        == 1
    )
    assert_columns_preserved(result, "quality", "keep")


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = documents(
        spark, [(seed, generate_text(seed, 3 + seed)) for seed in range(100)]
    )
    assert count_row_occurrences(
        score_quality(docs, fit_quality_model(docs)), "keep"
    ) == {(True,): 100}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]], ids=["empty", "blank"])
def test_keeps_no_documents_in_empty_or_blank_corpus(spark, rows):
    docs = documents(spark, rows)
    assert [
        row.keep for row in score_quality(docs, fit_quality_model(docs)).collect()
    ] == [False] * len(rows)
