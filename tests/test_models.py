"""Test model performance on held-out data and check for data leakage."""

import random
from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from adloom.catalog import load_statement
from adloom.models import jobs
from adloom.models.logistic import evaluate_scores
from adloom.models.saturation import forecast_reach
from adloom.models.wins import predict_wins
from adloom.operators.attribution import get_latest_opportunities
from adloom.operators.reach import impressions
from adloom.sources.tables import load
from tests.support import make_dataframe, open_tables, collect_sorted_rows, write_tables


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


def run_query(data_dir, sql):
    with open_tables(data_dir) as connection:
        return connection.sql(sql).fetchall()


def area_under_roc(labels, scores):
    ranks = pd.Series(scores).rank()[list(labels)]
    num_positives = sum(labels)
    return (
        (ranks.sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (len(labels) - num_positives)
    )


def quality(spark, output_dir):
    return spark.read.parquet(f"{output_dir}/quality").toPandas()


def test_auc_counts_ties_as_half(spark):
    rng = random.Random(5)
    rows = [
        (rng.random() < score, score)
        for score in rng.choices([0.1, 0.2, 0.5, 0.9], k=300)
    ]
    scored_df = make_dataframe(
        spark, {"label": "boolean", "score": "double"}, [*rows, (None, 0.3)]
    )
    metrics = collect_sorted_rows(
        evaluate_scores(scored_df, "label", {"only": "score"}),
        "held_out_rows",
        "area_under_roc",
    )
    assert metrics == [(300, pytest.approx(area_under_roc(*zip(*rows))))]


def test_click_model_beats_inventory_baseline_and_is_deterministic(
    spark, large, tmp_path
):
    predictions = collect_sorted_rows(
        jobs.click_propensity_model(spark, large, str(tmp_path))
    )
    held_out_sql = """
        SELECT auction_id, min(request_time) FILTER (has_won = 1) AS shown_at, count(*) FILTER (has_click = 1) > 0
        FROM ad_log GROUP BY 1 HAVING shown_at >= DATE '2025-09-01' ORDER BY 1"""
    assert [row[:3] for row in predictions] == run_query(large, held_out_sql)
    assert all(0 < row[3] < 1 for row in predictions)
    inventory_rates_sql = """
        WITH shown AS (
            SELECT min(request_time) FILTER (has_won = 1) < DATE '2025-09-01' AS trains, max(has_click) = 1 AS clicked,
                   min(supply_inventory_type) FILTER (has_won = 1) AS inventory
            FROM ad_log GROUP BY auction_id)
        SELECT coalesce(clicked, false), avg(clicked::INT) FILTER (trains) OVER (PARTITION BY inventory)
        FROM shown QUALIFY NOT trains"""
    baseline_auc = area_under_roc(*zip(*run_query(large, inventory_rates_sql)))
    assert area_under_roc(*list(zip(*predictions))[2:]) > baseline_auc > 0.5
    metrics = quality(spark, tmp_path).set_index("scorer")
    assert metrics.log_loss["model"] < metrics.log_loss["baseline"]
    assert collect_sorted_rows(jobs.click_propensity_model(spark, large)) == predictions


def compute_model_and_baseline_auc(data_dir, predictions_df):
    """Return the ROC AUC of the model and the baseline (the mean training win rate of an opportunity's channels)."""
    channel_rates_sql = f"""
        WITH deals AS (
            SELECT opportunity_id, (stage_name = 'Closed Won')::INT AS won,
                   stage_name IN ('Closed Won', 'Closed Lost') AND close_date < DATE '2025-06-01' AS trains,
                   avg(won) FILTER (trains) OVER () AS overall
            FROM ({load_statement("current_opportunities")})
        ), touches AS (
            SELECT opportunity_id, avg(won) FILTER (trains) OVER (PARTITION BY channel) AS rate
            FROM touchpoints JOIN deals USING (opportunity_id))
        SELECT opportunity_id, avg(coalesce(rate, overall))
        FROM deals LEFT JOIN touches USING (opportunity_id) GROUP BY 1"""
    rates = dict(run_query(data_dir, channel_rates_sql))
    opportunity_ids, labels, scores = zip(*collect_sorted_rows(predictions_df.dropna()))
    return area_under_roc(labels, scores), area_under_roc(
        labels, [rates[opportunity_id] for opportunity_id in opportunity_ids]
    )


def test_win_model_learns_signal_from_rare_channels(spark, tmp_path):
    rng = random.Random(8)
    opportunities = []
    touchpoints = []
    for n in range(4000):
        rare_channel_id = rng.randrange(80)
        stage = (
            "Closed Won"
            if rng.random() < (0.85 if rare_channel_id % 2 else 0.15)
            else "Closed Lost"
        )
        opportunities.append(
            {
                "opportunity_id": str(n),
                "stage_name": stage,
                "close_date": f"2025-0{5 + n % 2}-15",
            }
        )
        channels = [
            f"rare{rare_channel_id}",
            *(f"common{rng.randrange(40)}" for _ in range(3)),
        ]
        touchpoints += [
            {"opportunity_id": str(n), "channel": channel} for channel in channels
        ]
    source = write_tables(
        tmp_path, opportunities=opportunities, touchpoints=touchpoints
    )
    model_auc, baseline_auc = compute_model_and_baseline_auc(
        source, jobs.opportunity_win_model(spark, source)
    )
    assert model_auc > baseline_auc - 0.02 > 0.8


def test_win_model_is_competitive_with_channel_baseline(spark, large, tmp_path):
    predictions_df = jobs.opportunity_win_model(spark, large, str(tmp_path))
    opportunities_df = get_latest_opportunities(load(spark, large, "opportunities"))
    train_df = opportunities_df.where(
        "stage_name IN ('Closed Won', 'Closed Lost') AND close_date < DATE '2025-06-01'"
    )
    assert collect_sorted_rows(predictions_df, "opportunity_id") == collect_sorted_rows(
        opportunities_df.exceptAll(train_df), "opportunity_id"
    )
    model_auc, baseline_auc = compute_model_and_baseline_auc(large, predictions_df)
    assert model_auc > max(baseline_auc - 0.02, 0.6)
    metrics = quality(spark, tmp_path).set_index("scorer")
    assert metrics.log_loss["model"] < metrics.log_loss["baseline"]


def test_held_out_labels_do_not_leak_into_win_scores(spark, sample):
    touchpoints_df = load(spark, sample, "touchpoints")
    cutoff = date(2025, 6, 1)
    opportunities_df = get_latest_opportunities(load(spark, sample, "opportunities"))
    is_before_cutoff = col("close_date") < cutoff
    masked_df = opportunities_df.withColumns(
        {
            name: when(is_before_cutoff, col(name))
            for name in ("stage_name", "close_date")
        }
    )
    scores_df, masked_scores_df = (
        predict_wins(touchpoints_df, df, cutoff).drop("won")
        for df in (opportunities_df, masked_df)
    )
    assert collect_sorted_rows(
        scores_df, "opportunity_id", "win_probability"
    ) == collect_sorted_rows(masked_scores_df, "opportunity_id", "win_probability")


@pytest.mark.parametrize("tables", ["large", "sample", "awkward"])
def test_reach_forecast_is_within_bounds_and_beats_linear_baseline(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    forecast = collect_sorted_rows(
        jobs.reach_forecast_model(spark, data_dir, str(tmp_path))
    )
    counts_sql = """
        SELECT advertiser_id, line_item_id, sum(has_won) FILTER (early), count(DISTINCT uniq_imp_id) FILTER (early),
               sum(has_won), count(DISTINCT uniq_imp_id)
        FROM (SELECT *, request_time < TIMESTAMP '2025-08-20 04:00:00' AS early FROM ad_log)
        WHERE has_won > 0 AND line_item_id IS NOT NULL AND uniq_imp_id IS NOT NULL
        GROUP BY ALL HAVING bool_or(early) ORDER BY ALL"""
    assert [row[:6] for row in forecast] == run_query(data_dir, counts_sql)
    for (
        _,
        _,
        train_impressions,
        train_reach,
        total_impressions,
        _,
        predicted_reach,
    ) in forecast:
        assert (
            train_reach
            <= predicted_reach
            <= train_reach + total_impressions - train_impressions
        )
    metrics = quality(spark, tmp_path).iloc[0]
    assert metrics.model_error < 0.8 * metrics.baseline_error


def test_post_cutoff_users_do_not_leak_into_reach_forecast(spark, sample):
    impressions_df = impressions(load(spark, sample, "ad_log"))
    masked_user_id = expr(
        "IF(request_time < TIMESTAMP_NTZ '2025-08-20 00:00:00', uniq_imp_id, 'someone')"
    )
    log_dfs = (impressions_df, impressions_df.withColumn("uniq_imp_id", masked_user_id))
    forecast_df, masked_forecast_df = (
        forecast_reach(df, date(2025, 8, 20), "UTC").drop("actual_reach")
        for df in log_dfs
    )
    assert collect_sorted_rows(forecast_df) == collect_sorted_rows(masked_forecast_df)


def test_link_model_beats_seeded_selection_baseline(spark, large, tmp_path):
    jobs.identity_link_model(spark, large, str(tmp_path))
    metrics = quality(spark, tmp_path).iloc[0]
    assert metrics.model_accuracy > metrics.seeded_accuracy + 0.1


def test_link_model_infers_device_owner_from_shared_ip(spark, tmp_path):
    # Synthetic households: each tablet is linked to both its owner and an unrelated person, and half the tablets
    # co-occur with the owner's phone in the log.
    graph_rows, log_rows = [], []
    for n in range(60):
        for person, phone in ((f"owner{n}", f"phone{n}"), (f"stranger{n}", f"far{n}")):
            graph_rows.append(
                (person, [{"id": phone}, {"id": f"tablet{n}"}, None], 2025, 9, 8, 10)
            )
        log_rows += [
            {
                "request_duid_sha256": device,
                "ip_address_sha256": ip_hash,
                "most_associated_duid_sha256": associated_device,
            }
            for device, ip_hash, associated_device in (
                (f"phone{n}", f"home{n}", None),
                (f"far{n}", f"away{n}", ""),
                (f"tablet{n}", f"home{n}", f"phone{n}" if n % 2 else None),
            )
        ]
    links_df = jobs.identity_link_model(
        spark, write_tables(tmp_path, identity_graph=graph_rows, ad_log=log_rows)
    )
    expected = [
        (f"tablet{n}", f"owner{n}", "observed" if n % 2 else "model") for n in range(60)
    ]
    assert collect_sorted_rows(links_df, "device_id", "person_id", "basis") == sorted(
        expected
    )
