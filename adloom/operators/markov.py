"""Markov chain attribution: the drop in win probability when a channel is removed.

All paths are aggregated into a single channel transition matrix. Its fundamental matrix N (expected
visits to each state from each state) gives all removal effects at once: a random walk from the start
reaches channel c with probability N[start, c] / N[c, c], then wins with probability N[c, win].
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    struct,
    substr,
    try_divide,
    when,
)

from adloom.functions.numbers import exact_sum, null_to_zero
from adloom.operators.attribution import WON, normalize_weights
from adloom.operators.joins import lookup_join, tiled_join
from adloom.sources.scratch import materialize, release

# Channel names are prefixed to avoid collisions with the three reserved states.
START = "start"
WIN = "win"
LOSS = "loss"
CHANNEL_PREFIX = "channel:"
_CONVERGENCE_TOLERANCE = 1e-14


def count_transitions(sequences: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Count transitions per ``source`` and ``target`` state, summing ``amount`` for terminal transitions.

    Every touch is the target of one step and the source of the next, so grouping by step number
    pairs consecutive touches without sorting each path.
    """
    channel = concat(lit(CHANNEL_PREFIX), "channel")
    position = col("touch_sequence")
    null_state = lit(None).cast("string")
    incoming = struct(
        position.alias("step"), null_state.alias("source"), channel.alias("target")
    )
    outgoing = struct(
        (position + 1).alias("step"),
        channel.alias("source"),
        null_state.alias("target"),
    )
    transitions = (
        sequences.select("opportunity_id", inline(array(incoming, outgoing)))
        .groupBy("opportunity_id", "step")
        .agg(F.max("source").alias("source"), F.max("target").alias("target"))
    )
    outcome = when(col("stage_name") == WON, WIN).otherwise(LOSS)
    outcomes = opportunities.select(
        "opportunity_id", outcome.alias("outcome"), "amount"
    )
    return (
        lookup_join(transitions, outcomes, "opportunity_id")
        .withColumn("amount", when(col("target").isNull(), col("amount")))
        .withColumns(
            {
                "source": coalesce("source", lit(START)),
                "target": coalesce("target", "outcome"),
            }
        )
        .groupBy("source", "target")
        .agg(count("*").alias("steps"), exact_sum("amount").alias("amount"))
    )


def add_transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Add ``probability`` by normalizing transition counts within each source state."""
    return normalize_weights(transitions, ["source"], "steps", "probability")


def compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Compute each channel's removal effect and allocate the won amount in proportion to it."""
    transitions = materialize(transitions)
    source = col("source")
    target = col("target")
    weight = col("weight")
    (won_amount,) = transitions.agg(
        exact_sum(when(target == WIN, col("amount")))
    ).first()
    matrix = add_transition_probabilities(transitions).select(
        "source", "target", col("probability").alias("weight")
    )
    visits = _expected_visits(matrix)

    per_state = visits.groupBy(
        when(source == START, target).otherwise(source).alias("state")
    ).agg(
        F.max(when(source == START, weight)).alias("from_start"),
        F.max(when(source == target, weight)).alias("from_itself"),
        null_to_zero(F.max(when((source != START) & (target == WIN), weight))).alias(
            "to_win"
        ),
    )
    is_channel = col("state").startswith(CHANNEL_PREFIX)
    win_contribution = col("from_start") / col("from_itself") * col("to_win")
    base_win_probability, total_contribution = per_state.agg(
        null_to_zero(F.max(when(col("state") == WIN, col("from_start")))),
        exact_sum(when(is_channel, win_contribution)),
    ).first()
    return per_state.filter(is_channel).select(
        substr("state", lit(len(CHANNEL_PREFIX) + 1)).alias("channel"),
        lit(base_win_probability).alias("base_win_probability"),
        null_to_zero(try_divide(win_contribution, lit(base_win_probability))).alias(
            "removal_effect"
        ),
        null_to_zero(
            try_divide(win_contribution * won_amount, lit(total_contribution))
        ).alias("credited_amount"),
    )


def _expected_visits(transition_matrix: DataFrame) -> DataFrame:
    """Compute the fundamental matrix N = (I + P)(I + P^2)(I + P^4)... by squaring P until convergence.

    Each entry stores the running product as ``weight`` and the next power of P as ``power``, so one join updates both.
    """

    def sum_and_materialize(terms: DataFrame) -> DataFrame:
        agg_exprs = [F.sum(name).alias(name) for name in ("weight", "power")]
        return materialize(terms.groupBy("source", "target").agg(*agg_exprs))

    identity = transition_matrix.selectExpr(
        "source", "source AS target", "1D AS weight", "0D AS power"
    ).distinct()
    entries = sum_and_materialize(
        identity.union(transition_matrix.selectExpr("source", "target", "0D", "weight"))
    )
    while not entries.filter(col("power") > _CONVERGENCE_TOLERANCE).isEmpty():
        power_matrix = entries.filter("power > 0").selectExpr(
            "source AS via", "target", "power AS factor"
        )
        terms = tiled_join(
            entries.withColumnRenamed("target", "via"), power_matrix, ["via"]
        )
        products = terms.selectExpr(
            "source", "target", "weight * factor", "power * factor"
        )
        previous = entries
        entries = sum_and_materialize(
            entries.withColumn("power", lit(0.0)).union(products)
        )
        release(previous)
    return entries
