"""Tests for opportunity attribution: the four models, the persisted credit ledger and the Markov chain."""

from collections import Counter
from datetime import date

import numpy as np
import pytest

from adloom.operators.attribution import (
    clean_touches,
    credit_touches,
    get_latest_opportunities,
    build_touch_sequences,
)
from adloom.operators.markov import compute_removal_effects
from adloom.plans.influence.jobs import (
    campaign_influence_report,
    ledger_table,
    markov_channel_attribution,
    upsert_touch_credits,
)
from tests.support import (
    assert_same_table,
    run_reference_query,
    make_dataframe,
    collect_sorted_rows,
)

AS_OF = date(2025, 9, 9)
TRANSITIONS_SCHEMA = {
    "source": "string",
    "target": "string",
    "steps": "bigint",
    "amount": "double",
}


def make_opportunities(spark, *opp_ids, close_date=None):
    rows = [
        {
            "opportunity_id": opp_id,
            "account_id": "a",
            "amount": 100.0,
            "close_date": close_date,
        }
        for opp_id in opp_ids
    ]
    return get_latest_opportunities(make_dataframe(spark, "opportunities", rows))


def make_touchpoints(spark, *touches):
    rows = [
        {
            "touchpoint_id": touch_id,
            "opportunity_id": opp_id,
            "account_id": "a",
            "touch_date": day and f"2025-08-0{day}",
        }
        for touch_id, opp_id, day in touches
    ]
    return clean_touches(make_dataframe(spark, "touchpoints", rows))


def test_position_weights_for_one_to_four_touches(spark):
    touches = make_touchpoints(
        spark,
        *[(f"{n}-{day}", str(n), day) for n in range(1, 5) for day in range(1, n + 1)],
    )
    ledger = credit_touches(
        build_touch_sequences(touches, make_opportunities(spark, *"1234")), AS_OF
    )
    credits = [
        credit
        for _, credit in collect_sorted_rows(
            ledger, "touchpoint_id", "weighted_influence"
        )
    ]
    assert credits == pytest.approx([100, 50, 50, 40, 20, 40, 40, 10, 10, 40])


def test_undated_touches_sort_last_and_count_only_for_open_opportunities(spark):
    opportunities = make_opportunities(spark, "open").union(
        make_opportunities(spark, "closed", close_date="2025-08-02")
    )
    touches = make_touchpoints(
        spark,
        ("a", "open", None),
        ("b", "open", 9),
        ("c", "closed", None),
        ("d", "closed", 2),
        ("e", "closed", 3),
    )
    ledger = credit_touches(build_touch_sequences(touches, opportunities), AS_OF)
    assert collect_sorted_rows(
        ledger, "touchpoint_id", "touch_sequence", "days_before_close"
    ) == [
        ("a", 2, None),
        ("b", 1, 31),
        ("d", 1, 0),
    ]


def test_upsert_updates_only_changed_opportunities_and_is_idempotent(spark, tmp_path):
    ledger = ledger_table(spark, str(tmp_path))
    opportunities = make_opportunities(spark, "x", "y")
    first_batch = make_touchpoints(spark, ("m", "x", 1), ("n", "y", 1))
    second_batch = make_touchpoints(spark, ("displaces m", "x", 1), ("o", "x", 2))
    for _ in range(2):
        upsert_touch_credits(ledger, first_batch, opportunities, 1, AS_OF)
        upsert_touch_credits(
            ledger,
            first_batch.union(second_batch),
            opportunities,
            2,
            AS_OF,
            changed=second_batch,
        )
        assert collect_sorted_rows(
            ledger.read(), "touchpoint_id", "weighted_influence"
        ) == [
            ("displaces m", 50.0),
            ("n", 100.0),
            ("o", 50.0),
        ]
    assert collect_sorted_rows(ledger.upserted_by(2), "opportunity_id") == [
        ("x",),
        ("x",),
    ]


def test_report_writes_audit_issue_counts_ledger_and_sorted_summary(
    spark, awkward, tmp_path
):
    campaign_influence_report(spark, awkward, str(tmp_path))
    reference_queries = {
        "touchpoint_audit": "touchpoint_audit",
        "issue_counts": "touchpoint_issue_counts",
        "credit_ledger": "touchpoint_credit_ledger",
    }
    for table, query_name in reference_queries.items():
        assert_same_table(
            spark.read.parquet(f"{tmp_path}/{table}").toArrow(),
            run_reference_query(awkward, query_name),
        )
    part_files = sorted((tmp_path / "summary").glob("part-*"))
    amounts = [
        row.weighted_amount
        for file in part_files
        for row in spark.read.parquet(str(file)).collect()
    ]
    assert amounts == sorted(amounts, reverse=True)


def win_probability(transitions, removed_channel=None):
    """Compute the win probability by iterating the chain until the unabsorbed probability mass is negligible."""
    state_probs, win_prob = {"start": 1.0}, 0.0
    while sum(state_probs.values()) > 1e-15:
        next_probs = Counter()
        for transition in transitions:
            next_probs[transition["target"]] += (
                state_probs.get(transition["source"], 0.0) * transition["probability"]
            )
        win_prob += next_probs["win"]
        state_probs = {
            state: p
            for state, p in next_probs.items()
            if state not in ("win", "loss", removed_channel)
        }
    return win_prob


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_removal_effects_match_brute_force_channel_removal(spark, request, tables):
    source = request.getfixturevalue(tables)
    transitions = run_reference_query(source, "channel_transitions").to_pylist()
    touched_ids = set(
        run_reference_query(source, "touchpoint_credit_ledger")[
            "opportunity_id"
        ].to_pylist()
    )
    opportunities = run_reference_query(source, "current_opportunities").to_pylist()
    won_amount = sum(
        r["amount"] or 0
        for r in opportunities
        if r["stage_name"] == "Closed Won" and r["opportunity_id"] in touched_ids
    )
    channels = sorted({transition["source"] for transition in transitions} - {"start"})
    baseline_prob = win_probability(transitions)
    effects = [
        1 - win_probability(transitions, channel) / baseline_prob
        for channel in channels
    ]

    actual = collect_sorted_rows(markov_channel_attribution(spark, source))
    assert [f"channel:{row[0]}" for row in actual] == channels
    expected = [
        (baseline_prob, effect, won_amount * effect / sum(effects))
        for effect in effects
    ]
    np.testing.assert_allclose([row[1:] for row in actual], expected, rtol=1e-8)


def test_removal_effects_for_small_chain(spark):
    a, b = "channel:a", "channel:b"
    transitions = [
        ("start", a, 3, 0.0),
        ("start", b, 1, 0.0),
        (a, a, 1, 0.0),
        (a, b, 1, 0.0),
        (a, "loss", 2, 7.0),
    ]
    effects = collect_sorted_rows(
        compute_removal_effects(
            make_dataframe(
                spark,
                TRANSITIONS_SCHEMA,
                [*transitions, (b, "win", 1, 90.0), (b, "loss", 1, 5.0)],
            )
        )
    )
    np.testing.assert_allclose(
        [row[1:] for row in effects], [(0.25, 0.5, 30), (0.25, 1, 60)]
    )


def test_removal_effects_for_over_a_thousand_channels(spark):
    # Each channel has the same entry probability, a 50% self-loop and a win probability proportional to its index.
    transitions = []
    for n in range(1200):
        channel = f"channel:{n:04}"
        transitions += [("start", channel, 1, 0.0), (channel, channel, 1200, 0.0)]
        transitions += [(channel, "win", n, 0.0), (channel, "loss", 1200 - n, 0.0)]
    effects = collect_sorted_rows(
        compute_removal_effects(make_dataframe(spark, TRANSITIONS_SCHEMA, transitions)),
        "channel",
        "removal_effect",
    )
    np.testing.assert_allclose(
        [effect for _, effect in effects], np.arange(1200) / sum(range(1200))
    )


def test_credit_is_zero_without_wins(spark):
    transitions = make_dataframe(
        spark,
        TRANSITIONS_SCHEMA,
        [("start", "channel:a", 1, 0.0), ("channel:a", "loss", 1, 9.0)],
    )
    assert collect_sorted_rows(compute_removal_effects(transitions)) == [
        ("a", 0.0, 0.0, 0.0)
    ]
