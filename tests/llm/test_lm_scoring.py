import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from adloom.llm import corpus_counts
from adloom.llm.lm_scoring import score_documents
from tests.llm.corpus import documents, make_edge_case_documents, tokenize_words
from tests.support import collect_sorted_rows

END, NOVELTY = None, 20.0
COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
)


class ReferenceModel:
    """Pure-Python n-gram model that recursively applies the same smoothing as ``score_documents``."""

    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for text in texts:
            self.counts.update(
                ngram[start:]
                for ngram in self.ngrams(text)
                for start in range(len(ngram))
            )
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.tokens = sum(self.counts[token,] for token in self.vocabulary)

    def ngrams(self, text):
        tokens = (END, *tokenize_words(text), END)
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.tokens + 0.5 * (len(self.vocabulary) + 1)
            )
        context_count = self.counts[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        prior_weight = NOVELTY * math.sqrt(context_count)
        return (
            (self.counts[ngram] + prior_weight * lower_order_prob)
            / (context_count + prior_weight)
            if context_count
            else lower_order_prob
        )

    def row(self, doc_id, held_out, text):
        ngrams = self.ngrams(text)
        scores = [
            math.fsum(math.log10(self.probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        ]
        return (
            doc_id,
            held_out,
            len(ngrams),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            self.tokens,
            *scores,
        )


def chain_text(seed):
    """Generate Markov chain text in which each word strongly predicts the next."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(rng.randrange(300)):
        word_ids.append((3 * word_ids[-1] + rng.randrange(3)) % 40)
    return " ".join(f"W{word_id}" for word_id in word_ids)


def run_scoring(spark, rows, **options):
    return collect_sorted_rows(
        score_documents(documents(spark, rows), col("doc_id") % 5 == 1, **options),
        *COLUMNS,
    )


def assert_matches_reference_model(spark, rows, order, **options):
    flagged_rows = [
        (doc_id, doc_id is not None and math.fmod(doc_id, 5) == 1, text)
        for doc_id, text in rows
    ]
    model = ReferenceModel(
        [text for _, held_out, text in flagged_rows if not held_out], order
    )
    expected = sorted(
        (model.row(*row) for row in flagged_rows),
        key=lambda row: (row[0] is not None, row),
    )
    result = run_scoring(spark, rows, order=order, spare_bits=40, **options)
    assert [row[:5] for row in result] == [row[:5] for row in expected]
    assert [row[5:] for row in result] == [pytest.approx(row[5:]) for row in expected]


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model_on_edge_cases(spark, order):
    rows = [
        *[(seed, chain_text(seed)) for seed in range(60)],
        (61, "never seen w1 w3 before"),
        *make_edge_case_documents(),
    ]
    assert_matches_reference_model(spark, rows, order, block_bytes=5000)


def test_scores_match_reference_model_with_multilevel_fan_out(spark, monkeypatch):
    monkeypatch.setattr(corpus_counts, "KEYS_PER_RANGE", 400)
    monkeypatch.setattr(corpus_counts, "FAN_OUT_BITS", 2)
    assert_matches_reference_model(
        spark, [(seed, chain_text(seed)) for seed in range(60)], 3, block_bytes=2000
    )


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceModel(map(chain_text, range(20)), 3)
    for context in [(END,), (END, "w0"), ("w0", "w1"), ("w9", "w1"), ("new", "words")]:
        assert sum(
            model.probability((*context, token)) for token in [*model.vocabulary, "?"]
        ) == pytest.approx(1)


def test_context_improves_scores_on_held_out_text_but_not_shuffled_text(spark):
    shuffled = " ".join(random.Random(0).sample(chain_text(500).split(), 100))
    result = run_scoring(
        spark, [*[(seed, chain_text(seed)) for seed in range(400)], (1001, shuffled)]
    )
    gains = {
        doc_id: (score - base_score) / n_tokens
        for doc_id, held_out, n_tokens, _, _, base_score, score in result
        if held_out
    }
    assert gains.pop(1001) < 0 < 0.8 < sum(gains.values()) / len(gains)


def test_handles_empty_training_set_and_empty_input(spark):
    assert run_scoring(spark, [(1, "a b")]) == [(1, True, 3, 0, 0, 0.0, 0.0)]
    assert run_scoring(spark, []) == []
