"""Tests for ML models: feature and label correctness, holdout accuracy, and data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from funnelhouse.catalog import sql_definition
from funnelhouse.domain import MAIN_CATEGORIES
from funnelhouse.learning import (
    activation,
    clusters,
    early_spend,
    forecast,
    inactivity,
    queries,
)
from funnelhouse.sources.feeds import FUNNEL_EVENTS
from funnelhouse.warehouse import live
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_df,
    rows_of,
    get_sample_dir,
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def large_enough_dir(request):
    return get_sample_dir(request.param)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_same_predictions(left, right, *columns):
    left, right = (rows_of(df.select(*columns)) for df in (left, right))
    assert [row[:-1] for row in left] == [row[:-1] for row in right]
    assert [row[-1] for row in left] == pytest.approx(
        [row[-1] for row in right], rel=1e-9
    )


@pytest.mark.parametrize(
    ("query", "known_part", "bounds"),
    [
        (queries.activation_propensity, "activation_outcomes", (0, 1)),
        (queries.inactivity_risk, "inactivity_outcomes", (0, 1)),
        (queries.early_spend_prediction, "spend_outcomes", (-1e12, 1e12)),
        (queries.spend_behaviour_clusters, "category_profiles", (0, 4)),
    ],
)
def test_rows_match_sql_and_predictions_are_within_bounds(
    spark, any_dir, query, known_part, bounds
):
    result_df = query(spark, any_dir)
    *exact_cols, prediction_col = result_df.columns
    assert_matches_sql(
        result_df.select(*exact_cols), sql_definition(known_part), any_dir
    )
    assert result_df.toArrow()[prediction_col].to_pandas().between(*bounds).all()


def test_propensity_auc_is_at_least_channel_rate_baseline(spark, large_enough_dir):
    scored_df = queries.activation_propensity(spark, large_enough_dir)
    users = (
        scored_df.join(live.profiles(spark, large_enough_dir), "user_id")
        .toArrow()
        .to_pandas()
    )
    train = users[users.split == "train"]
    test = users[users.split == "test"]
    channel_rates = train.groupby("marketing_channel").activated.mean()
    baseline = test.marketing_channel.map(channel_rates).fillna(train.activated.mean())
    assert compute_roc_auc(test.activated, test.score) >= compute_roc_auc(
        test.activated, baseline
    )


def test_propensity_does_not_leak_test_labels(spark):
    users_df = live.dim_users(spark, get_sample_dir("sf0.01"))
    test_start = date(2024, 12, 1)
    train_activated_at = F.when(
        F.col("signup_at") < test_start, F.col("card_activated_at")
    )
    masked_df = users_df.withColumn("card_activated_at", train_activated_at)
    assert_same_predictions(
        activation.activation_propensity(users_df, test_start),
        activation.activation_propensity(masked_df, test_start),
        "user_id",
        "score",
    )


def test_inactivity_risk_meets_auc_and_brier_score_baselines(spark, large_enough_dir):
    scored = queries.inactivity_risk(spark, large_enough_dir).toArrow().to_pandas()
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    recency_auc = compute_roc_auc(test.inactive, test.recency_days)
    assert compute_roc_auc(test.inactive, test.score) >= recency_auc - 0.03
    baseline_brier_score = ((test.inactive - train.inactive.mean()) ** 2).mean()
    assert ((test.inactive - test.score) ** 2).mean() < baseline_brier_score


def test_inactivity_risk_ignores_transactions_after_test_cutoff(spark):
    transactions_df = live.fct_transactions(spark, get_sample_dir("sf0.01"))
    cutoffs = date(2025, 1, 1), date(2025, 3, 1)
    pre_cutoff_df = transactions_df.where(F.col("transaction_date") < cutoffs[1])
    assert_same_predictions(
        inactivity.inactivity_risk(transactions_df, *cutoffs),
        inactivity.inactivity_risk(pre_cutoff_df, *cutoffs),
        "split",
        "user_id",
        "score",
    )


def test_spend_prediction_beats_median_baseline(spark, large_enough_dir):
    users = (
        queries.early_spend_prediction(spark, large_enough_dir).toArrow().to_pandas()
    )
    train = users[users.split == "train"]
    test = users[users.split == "test"]
    baseline_mae = (test.later_eur - train.later_eur.median()).abs().mean()
    assert (test.later_eur - test.predicted_eur).abs().mean() < baseline_mae


def test_spend_prediction_does_not_leak_holdout_labels(spark):
    transactions_df = live.fct_transactions(spark, get_sample_dir("sf0.01"))
    test_start = date(2024, 10, 1)
    first_day = F.expr("min(transaction_date) OVER (PARTITION BY user_id)")
    is_masked = (first_day >= test_start) & (
        F.datediff("transaction_date", first_day) > 13
    )
    masked_df = transactions_df.withColumn(
        "amount_eur", F.when(~is_masked, F.col("amount_eur"))
    )
    assert_same_predictions(
        early_spend.early_spend_prediction(transactions_df, test_start),
        early_spend.early_spend_prediction(masked_df, test_start),
        "user_id",
        "predicted_eur",
    )


def test_spend_prediction_learns_from_small_training_set(spark):
    rows = [
        (user_id, at("2024-01-01") + timedelta(day), 10.0 * user_id)
        for user_id in range(1, 6)
        for day in (0, 89)
    ]
    spend_df = make_df(
        spark, "user_id long, transaction_time timestamp_ntz, amount_eur double", rows
    )
    predicted = [
        row[-1]
        for row in rows_of(early_spend.early_spend_prediction(spend_df, date.max))
    ]
    assert predicted == sorted(set(predicted))


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clusters, "_MAX_ITERATIONS", 1)
    monkeypatch.setattr(clusters, "_MAX_STARTS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        queries.spend_behaviour_clusters(spark, get_sample_dir("sf0.001"))


def test_users_are_assigned_to_nearest_centroid(spark, any_dir):
    users = queries.spend_behaviour_clusters(spark, any_dir).toArrow().to_pandas()
    profiles = users.filter(like="_share")
    centroids = profiles.groupby(users.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert users.groupby(list(profiles)).segment.nunique().max() == 1
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.98


@pytest.mark.parametrize("profiles", [1, 5, 6])
def test_cluster_count_equals_distinct_profiles_up_to_k(spark, profiles):
    rows = [
        *enumerate(MAIN_CATEGORIES[:profiles]),
        *((user_id, "Groceries") for user_id in range(9, 99)),
    ]
    users_df = clusters.spend_behaviour_clusters(
        make_df(spark, "user_id long, category string", rows)
    )
    assert rows_of(users_df.select("segment").distinct()) == [
        (n,) for n in range(min(profiles, 5))
    ]


def test_forecast_covers_last_four_weeks(spark, any_dir):
    result_df = queries.funnel_volume_forecast(spark, any_dir)
    holdout_sql = f"""
        FROM ({sql_definition("daily_series")}) QUALIFY event_date > max(event_date) OVER () - 28
    """
    assert_matches_sql(result_df.drop("forecast_users"), holdout_sql, any_dir)
    assert result_df.toArrow()["forecast_users"].to_pandas().between(0, 1e9).all()


def test_forecast_beats_historical_mean_baseline(spark):
    data_dir = get_sample_dir("sf0.1")
    holdout = queries.funnel_volume_forecast(spark, data_dir).toArrow().to_pandas()
    series = (
        forecast.daily_series(live.fct_funnel(spark, data_dir)).toArrow().to_pandas()
    )
    means = (
        series[series.event_date < holdout.event_date.min()]
        .groupby("step_name")
        .users.mean()
    )
    baseline_mae = (holdout.users - holdout.step_name.map(means)).abs().mean()
    assert (holdout.users - holdout.forecast_users).abs().mean() <= 0.7 * baseline_mae


@pytest.mark.parametrize(
    ("history", "expected"),
    [([], [0] * 28), ([4, 4, 4], [4] * 28), (list(range(1, 41)), list(range(41, 69)))],
    ids=["no_history", "short_history", "steady_growth"],
)
def test_forecast_depends_only_on_history(spark, history, expected):
    assert_rows_equal(
        forecast_from_history(spark, history), [(float(count),) for count in expected]
    )


def test_oldest_observation_affects_forecast(spark):
    stable_history = [3 + day % 5 for day in range(300)]
    baseline_df, outlier_df = (
        forecast_from_history(spark, [first, *stable_history]) for first in (3, 900)
    )
    assert rows_of(baseline_df)[0] != pytest.approx(rows_of(outlier_df)[0], rel=1e-3)


def test_forecast_shrinks_statistically_insignificant_trend(spark):
    [(lowest,), *_, (highest,)] = rows_of(
        forecast_from_history(spark, [10, 14, 9, 11, 13])
    )
    assert 8 < lowest and highest < 15


def forecast_from_history(spark, history):
    rows = [
        (user_id, 1, "VIEWED_SIGNUP", at("2024-01-01") + timedelta(day))
        for day, user_count in enumerate([*history, *[1] * 28])
        for user_id in range(user_count)
    ]
    result_df = forecast.funnel_volume_forecast(
        make_df(spark, FUNNEL_EVENTS.schema, rows)
    )
    return result_df.where("step_name = 'VIEWED_SIGNUP'").select("forecast_users")
