"""Train and evaluate binary classifiers."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    from_json,
    greatest,
    inline,
    lit,
    log,
    struct,
    to_json,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from adloom.functions.numbers import total

ROWS_PER_TASK = 500_000
# The optimizer merges partial sums in nondeterministic order; the floating-point noise is far below this precision.
DECIMALS = 6


class SparseAssembler(Transformer):
    """Build a sparse ``features`` vector from an array of (``index``, ``value``) structs that is sorted or null."""

    def __init__(self, input_col: str, size: int):
        super().__init__()
        self._entries = input_col
        self._size = max(size, 1)

    def getInputCols(self) -> list[str]:
        return [self._entries]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        entries = coalesce(self._entries, array())
        fields = {
            "type": lit(0),
            "size": lit(self._size),
            "indices": entries["index"],
            "values": entries["value"],
        }
        # Round-trip through JSON: the parsers are the only built-ins that can build a sparse vector from its fields.
        vector_json = to_json(
            struct(
                struct(*[field.alias(name) for name, field in fields.items()]).alias(
                    "vector"
                )
            )
        )
        return dataset.withColumn(
            "features",
            from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"],
        )


@dataclass(frozen=True)
class Classifier:
    """A fitted binary classifier that falls back to the base rate if the training data lacked either class."""

    encoder: Transformer
    model: LogisticRegressionModel | None
    base_rate: float

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability as ``output_col``."""
        if self.model is None:
            return df.withColumn(output_col, lit(self.base_rate))
        probability = F.round(vector_to_array("probability")[1], DECIMALS)
        return self.model.transform(self.encoder.transform(df)).select(
            *df.columns, probability.alias(output_col)
        )


def fit_classifier(
    examples: DataFrame, encoder: Transformer, label: str, l2_penalty: float
) -> Classifier:
    """Fit an L2-regularized logistic regression of the boolean ``label`` on the ``features`` from ``encoder``.

    Identical examples are first aggregated into weighted rows, which keeps categorical training data small.
    ``l2_penalty`` is the precision of a normal prior on each coefficient, so its effect decreases with more data.
    """
    columns = [*encoder.getInputCols(), label]
    weighted_df = examples.groupBy(*columns).agg(count("*").alias("weight"))
    weight = col("weight")
    num_rows, num_examples, num_positives = weighted_df.agg(
        count("*"), total(weight), total(when(col(label), weight))
    ).first()
    base_rate = (num_positives + 1) / (num_examples + 2)
    if num_positives in (0, num_examples):
        return Classifier(encoder, None, base_rate)
    sorted_df = weighted_df.repartition(
        math.ceil(num_rows / ROWS_PER_TASK), *columns
    ).sortWithinPartitions(*columns)
    train_df = encoder.transform(sorted_df).select(
        "features", "weight", col(label).cast("double").alias("label")
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=l2_penalty / num_examples,
        standardization=False,
        family="binomial",
        maxIter=50,
        tol=1e-5,
    )
    return Classifier(encoder, estimator.fit(train_df), base_rate)


def evaluate_scores(
    scored: DataFrame, label: str, scores: Mapping[str, str]
) -> DataFrame:
    """Compute the labeled row count, ROC AUC and log loss for each named score column.

    Scores are binned to four decimals, so each ROC curve is computed from at most 10,001 rows.
    """
    score_structs = [
        struct(lit(name).alias("scorer"), col(column).alias("score"))
        for name, column in scores.items()
    ]
    labeled_df = scored.filter(col(label).isNotNull()).select(
        col(label).alias("yes"), inline(array(*score_structs))
    )
    is_positive, score = col("yes"), col("score")
    likelihood = greatest(when(is_positive, score).otherwise(1 - score), lit(1e-15))
    bins = labeled_df.groupBy("scorer", F.round(score, 4).alias("bin")).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
        F.sum(-log(likelihood)).alias("loss"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.partitionBy("scorer").orderBy("bin"))
        - col("negatives") / 2
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    by_scorer = bins.withColumn("wins", col("positives") * negatives_below).groupBy(
        "scorer"
    )
    return by_scorer.agg(
        (positives + negatives).alias("held_out_rows"),
        positives.alias("positives"),
        try_divide(try_divide(F.sum("wins"), positives), negatives).alias(
            "area_under_roc"
        ),
        (F.sum("loss") / (positives + negatives)).alias("log_loss"),
    )
