"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristics vote on every document. Expectation-maximisation estimates each heuristic's accuracy from
their agreement (Dawid and Skene, 1979). The posteriors serve as soft labels for a linear classifier on hashed
features, which also generalises to documents on which all heuristics abstain.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from adloom.llm.columns import sliced_udf
from adloom.llm.kernels.arrays import iter_balanced_slices, list_array, run_sums
from adloom.llm.kernels.logistic import fit_logistic, sigmoid
from adloom.llm.kernels.text_signals import TextSignals

GOOD, JUNK = 1, -1
# Votes are aggregated by pattern, so this limit caps the number of patterns at 3 ** 12.
MAX_LABELLERS = 12
TRAINING_ROWS_PER_TASK = 2_000
# Small enough that the hash tables used to detect repeated words fit in the CPU cache.
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class Labeller:
    """A labelling function that votes GOOD or JUNK when a metric is at or beyond the ``good`` or ``junk`` threshold.

    It abstains between the thresholds, and on texts with too few or too many words for the metric to be reliable.
    """

    measurement: str
    good: float
    junk: float
    min_words: int = 1
    max_words: float = np.inf

    def vote(self, metrics: Mapping[str, np.ndarray]) -> np.ndarray:
        junk_score = (metrics[self.measurement] - self.good) / (self.junk - self.good)
        is_applicable = (metrics["words"] >= self.min_words) & (
            metrics["words"] <= self.max_words
        )
        return np.select(
            [is_applicable & (junk_score <= 0), is_applicable & (junk_score >= 1)],
            [GOOD, JUNK],
        )


LABELLERS = (
    Labeller("symbols", good=0.02, junk=0.06),
    Labeller("letters", good=0.85, junk=0.75, min_words=20),
    Labeller("capitals", good=0.2, junk=0.5, min_words=5),
    Labeller("plain_words", good=0.8, junk=0.65, min_words=10),
    Labeller("short_words", good=0.15, junk=0.05, min_words=30),
    Labeller("stutters", good=0.1, junk=0.3, min_words=10),
    Labeller("repeated_words", good=0.4, junk=0.7, min_words=20, max_words=2_000),
    Labeller("repeated_pairs", good=0.3, junk=0.55, min_words=20, max_words=20_000),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and each labeller's per-class accuracy excluding abstentions."""

    good_share: float
    on_good: np.ndarray
    on_junk: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good for each row of votes."""
        good_vote_ratio = self.on_good / (1 - self.on_junk)
        junk_vote_ratio = (1 - self.on_good) / self.on_junk
        log_likelihood_ratio = (votes == GOOD) @ np.log(good_vote_ratio) + (
            votes == JUNK
        ) @ np.log(junk_vote_ratio)
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share)) + log_likelihood_ratio
        )

    @classmethod
    def fit(
        cls, votes: np.ndarray, doc_counts: np.ndarray, num_iterations: int = 200
    ) -> LabelModel:
        """Fit the model by expectation-maximisation over vote patterns weighted by ``doc_counts``.

        The model is initialised from, and smoothed towards, a weak prior that heuristics rarely reject good text
        but detect only some junk. This prevents label switching, even in a corpus with no junk.
        """
        prior = model = cls(
            0.8, np.full(votes.shape[1], 0.99), np.full(votes.shape[1], 0.4)
        )

        def estimate_accuracy(
            weights: np.ndarray, label: int, prior_accuracy: np.ndarray
        ) -> np.ndarray:
            return (weights @ (votes == label) + 10 * prior_accuracy) / (
                weights @ (votes != 0) + 10
            )

        for _ in range(num_iterations):
            good_counts = doc_counts * model.posterior(votes)
            good_share = (good_counts.sum() + 10 * prior.good_share) / (
                doc_counts.sum() + 10
            )
            model = cls(
                good_share,
                estimate_accuracy(good_counts, GOOD, prior.on_good),
                estimate_accuracy(doc_counts - good_counts, JUNK, prior.on_junk),
            )
        return model


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier over hashed features, and the label model that produced its training labels."""

    labels: LabelModel
    weights: np.ndarray
    intercept: float


def fit_label_model(
    docs_df: DataFrame, labellers: Sequence[Labeller] = LABELLERS
) -> tuple[LabelModel, int]:
    """Fit the label model on all non-blank documents and return it with the number of documents used."""
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"give from 1 to {MAX_LABELLERS} labellers")

    def apply_labellers(texts: pa.Array) -> pa.Array:
        return list_array(
            _build_label_matrix(TextSignals(texts), labellers).ravel(),
            np.arange(len(texts) + 1) * len(labellers),
        )

    votes_df = _filter_non_blank(docs_df).select(
        sliced_udf(apply_labellers, "array<tinyint>", _SLICE_BYTES)("text").alias(
            "votes"
        )
    )
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    doc_counts = np.array([count for _, count in pattern_counts], dtype=np.int64)
    model = LabelModel.fit(
        np.array([votes for votes, _ in pattern_counts]).reshape(-1, len(labellers)),
        doc_counts,
    )
    return model, int(doc_counts.sum())


def fit_quality_model(
    docs_df: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    training_rows: int = 20_000,
    num_features: int = 1 << 16,
    penalty: float = 1e-5,
) -> QualityModel:
    """Fit the label model on all documents and the classifier on a random sample of at most ``training_rows``.

    Each task fits one shard of the sample, and the weights are averaged. Texts are not truncated, and blank
    texts are excluded. Duplicate rows each contribute votes but are deduplicated in the sample. If all texts
    are blank, the model predicts the class prior.
    """
    label_model, num_docs = fit_label_model(docs_df, labellers)
    num_tasks = max(1, -(-min(num_docs, training_rows) // TRAINING_ROWS_PER_TASK))

    def fit_shard(shard: pa.Table) -> pa.Table:
        texts = shard.sort_by("draw")["text"][: training_rows // num_tasks]
        coo_chunks, targets = [], []
        for batch_slice in iter_balanced_slices(texts, _SLICE_BYTES):
            signals = TextSignals(texts[batch_slice])
            coo_chunks.append(
                _compute_feature_frequencies(
                    *signals.features(num_features), batch_slice.start, num_features
                )
            )
            targets.append(
                label_model.posterior(_build_label_matrix(signals, labellers))
            )
        weights = fit_logistic(
            *map(np.concatenate, [*zip(*coo_chunks), targets]), num_features, penalty
        )
        return pa.table(
            {
                "feature": np.arange(len(weights)),
                "weight": weights,
                "rows": [len(texts)] * len(weights),
            }
        )

    hashed_df = _filter_non_blank(docs_df).select(
        "text", xxhash64("doc_id", "text").alias("draw")
    )
    sample_df = hashed_df.filter(
        pmod("draw", lit(max(num_docs, 1))) < training_rows
    ).dropDuplicates(["draw"])
    shards = sample_df.withColumn(
        "task", pmod(xxhash64("draw"), lit(num_tasks))
    ).groupBy("task")
    shard_weights_df = shards.applyInArrow(
        fit_shard, "feature long, weight double, rows long"
    )
    avg_weights_df = shard_weights_df.groupBy("feature").agg(
        (F.sum(col("weight") * col("rows")) / F.sum("rows")).alias("weight")
    )
    weights = avg_weights_df.toArrow().sort_by("feature")["weight"].to_numpy()
    if not len(weights):
        return QualityModel(
            label_model,
            np.zeros(num_features),
            np.log(label_model.good_share / (1 - label_model.good_share)),
        )
    return QualityModel(label_model, weights[:-1], weights[-1])


def score_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the columns ``quality`` (probability that the full ``text`` is good) and ``keep`` (``quality >= threshold``).

    A null or blank text has quality 0. Identical texts get the same score regardless of ID. Existing columns with
    these two names are overwritten and all others pass through. Empty input produces an empty result.
    """
    weights = model.weights
    intercept = model.intercept

    def predict_quality(texts: pa.Array) -> pa.Array:
        features, offsets = TextSignals(texts).features(len(weights))
        word_counts = np.diff(offsets)
        margin = (
            run_sums(weights[features].sum(axis=0), offsets)
            / np.maximum(word_counts, 1)
            + intercept
        )
        return pa.array(np.where(word_counts > 0, sigmoid(margin), 0.0))

    scored_df = docs_df.withColumn(
        "quality", sliced_udf(predict_quality, "double", _SLICE_BYTES)("text")
    )
    return scored_df.withColumn("keep", col("quality") >= threshold)


def _filter_non_blank(docs_df: DataFrame) -> DataFrame:
    return docs_df.filter(col("text").rlike(r"\S"))


def _build_label_matrix(
    signals: TextSignals, labellers: Sequence[Labeller]
) -> np.ndarray:
    metrics = signals.measurements()
    return np.stack([labeller.vote(metrics) for labeller in labellers], axis=1).astype(
        np.int8
    )


def _compute_feature_frequencies(
    features: np.ndarray, offsets: np.ndarray, row_offset: int, num_features: int
) -> tuple[np.ndarray, ...]:
    """Return each text's feature counts divided by its word count, in sparse COO format (rows, columns, values)."""
    word_counts = np.diff(offsets)
    flat_indices, counts = np.unique(
        features + np.repeat(np.arange(len(word_counts)), word_counts) * num_features,
        return_counts=True,
    )
    rows, columns = np.divmod(flat_indices, num_features)
    return rows + row_offset, columns, counts / word_counts[rows]
