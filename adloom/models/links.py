"""Predict which of the people linked to a shared device is its actual user.

There are no ground-truth labels, so they are derived from the log: a shared device is labeled when the log
associates it with a device owned by exactly one of its candidates. A classifier is trained on those
devices, using identity graph and location features, and predicts the user of the remaining ones.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    log1p,
    min_by,
    nullif,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from adloom.functions.numbers import exact_sum
from adloom.functions.text import is_present
from adloom.models.logistic import fit_classifier
from adloom.operators.identity import (
    DEFAULT_SEED,
    DEVICE_COLUMNS,
    device_associations,
    select_distinct_keys,
    explode_graph_links,
    seeded_sort_key,
)
from adloom.operators.joins import lookup_join, restrict_to_keys
from adloom.sources.scratch import materialize, materialize_all

# Log columns used to determine a device's most frequent location.
LOCATION_COLUMNS = ("ip_address_sha256", "zipcode")
# Types of device-to-person link in the identity graph.
LINK_TYPES = ("login", "household", "modelled")
FEATURES = (
    *LINK_TYPES,
    *(f"same_{column}" for column in LOCATION_COLUMNS),
    "log_own_devices",
    "log_candidates",
)
L2_PENALTY = 1.0
# One in every N labeled devices is held out of training for evaluation.
HOLD_OUT_EVERY = 4
_LINK_KEY = ["device_id", "person_id"]


def _get_most_frequent_locations(log: DataFrame) -> DataFrame:
    """Return the most frequent combination of ``LOCATION_COLUMNS`` for each requesting device."""
    device_id = col(DEVICE_COLUMNS[0])
    location_counts = (
        log.filter(is_present(device_id))
        .groupBy(device_id.alias("device_id"), *LOCATION_COLUMNS)
        .count()
    )
    most_frequent = location_counts.groupBy("device_id").agg(
        F.max(struct("count", *LOCATION_COLUMNS)).alias("usual")
    )
    return most_frequent.select(
        "device_id",
        *[nullif(col("usual")[c], lit("")).alias(c) for c in LOCATION_COLUMNS],
    )


def build_link_candidates(log: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return one row per shared device in the log and candidate person, with ``FEATURES`` and an ``observed`` flag."""
    type_flags = [
        F.max(col("entry.link_type").eqNullSafe(name).cast("double")).alias(name)
        for name in LINK_TYPES
    ]
    links, locations = materialize_all(
        explode_graph_links(snapshot).groupBy(*_LINK_KEY).agg(*type_flags),
        _get_most_frequent_locations(log),
    )
    devices = links.groupBy("device_id").agg(
        count("*").alias("candidates"), F.min("person_id").alias("owner")
    )
    devices = materialize(devices.join(locations, "device_id", "left"))
    private_devices = devices.filter(col("candidates") == 1).withColumnRenamed(
        "owner", "person_id"
    )
    shared_devices = restrict_to_keys(
        devices.filter(col("candidates") > 1).drop("owner"), select_distinct_keys(log)
    )

    candidates = lookup_join(links, shared_devices, "device_id", "inner")
    for column in LOCATION_COLUMNS:
        person_locations = (
            private_devices.select("person_id", column)
            .distinct()
            .withColumn(f"same_{column}", lit(1.0))
        )
        candidates = lookup_join(candidates, person_locations, ["person_id", column])
    device_counts = private_devices.groupBy("person_id").agg(
        log1p(count("*")).alias("log_own_devices")
    )

    symmetric_pairs = [
        struct(col(src).alias("shared_id"), col(dst).alias("device_id"))
        for src, dst in ("ab", "ba")
    ]
    associations = device_associations(log).select(inline(array(*symmetric_pairs)))
    observed_links = lookup_join(
        associations, private_devices.select(*_LINK_KEY), "device_id", "inner"
    ).select("shared_id", "person_id")
    observed_links = (
        observed_links.toDF(*_LINK_KEY).distinct().withColumn("observed", lit(True))
    )
    return (
        lookup_join(
            lookup_join(candidates, device_counts, "person_id"),
            observed_links,
            _LINK_KEY,
        )
        .withColumn("log_candidates", F.log("candidates"))
        .fillna({"observed": False, **dict.fromkeys(FEATURES, 0.0)})
        .select(*_LINK_KEY, "observed", *FEATURES)
    )


def predict_device_users(
    log: DataFrame, snapshot: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return one row per shared device in the log, with its most likely ``person_id``.

    ``basis`` is ``observed`` if exactly one candidate was observed in the log and ``model`` otherwise.
    ``model_person_id`` is the model's prediction, ``confidence`` is its share of the candidates' total
    score, and ``seeded_person_id`` is the seeded random baseline that it replaces. ``held_out`` flags
    labeled devices that were excluded from training.
    """
    candidates = materialize(build_link_candidates(log, snapshot))
    labeled_devices = (
        candidates.filter("observed")
        .groupBy("device_id")
        .count()
        .filter(col("count") == 1)
    )
    is_held_out = pmod(xxhash64("device_id", lit(seed)), lit(HOLD_OUT_EVERY)) == 0
    train_df = restrict_to_keys(
        candidates, labeled_devices.filter(~is_held_out).select("device_id")
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    scored = fit_classifier(train_df, assembler, "observed", L2_PENALTY).score(
        candidates, "score"
    )

    tie_breaker = seeded_sort_key(*_LINK_KEY, seed)
    is_labeled = count_if("observed") == 1
    return scored.groupBy("device_id").agg(
        min_by("person_id", struct(~col("observed"), -col("score"), tie_breaker)).alias(
            "person_id"
        ),
        count("*").alias("candidates"),
        when(is_labeled, "observed").otherwise("model").alias("basis"),
        min_by("person_id", struct(-col("score"), tie_breaker)).alias(
            "model_person_id"
        ),
        try_divide(F.max("score"), exact_sum("score")).alias("confidence"),
        min_by("person_id", tie_breaker).alias("seeded_person_id"),
        (is_labeled & is_held_out).alias("held_out"),
    )


def evaluate_device_users(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy of the model and the seeded baseline on the held-out devices."""
    metric_columns = {
        "model_accuracy": "model_person_id",
        "seeded_accuracy": "seeded_person_id",
    }
    accuracies = [
        avg((col(c) == col("person_id")).cast("int")).alias(name)
        for name, c in metric_columns.items()
    ]
    return predictions.filter("held_out").agg(
        count("*").alias("held_out_devices"), *accuracies
    )
