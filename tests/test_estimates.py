"""Tests for reports with no SQL equivalent.

Sketch estimates are compared with exact results, and solvers with iterative implementations.
"""

from collections import Counter, defaultdict
from itertools import groupby, pairwise, takewhile

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelhouse.catalog import sql_definition
from funnelhouse.domain import COUNTRIES, DEVICES, STEP_NAMES
from funnelhouse.reports import approximate, queries
from tests.support import assert_rows_equal, rows_of, run_sql

VALID_TRANSACTIONS_SQL = (
    "FROM raw_transactions WHERE user_id IS NOT NULL AND transaction_time IS NOT NULL"
)
MONTH_SQL = "date_trunc('month', transaction_time)::DATE"


def generate_transactions(spark, user_id_expr: str, rows: int = 600_000):
    """Generate 20 days of synthetic transactions, with more users than a sketch counts exactly."""
    time_expr = (
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' + make_dt_interval(CAST(id % 20 AS INT))"
    )
    return spark.range(rows, numPartitions=12).selectExpr(
        f"{user_id_expr} AS user_id", f"{time_expr} AS transaction_time"
    )


def test_approx_active_users_are_within_five_percent(spark, any_dir):
    sql = f"""
        SELECT grain, date_trunc(grain, transaction_time)::DATE, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain {VALID_TRANSACTIONS_SQL}) GROUP BY 1, 2
    """
    exact = rows_of(run_sql(sql, any_dir))
    estimated = rows_of(queries.approx_active_users(spark, any_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], 0.05, 2
    )


def test_daily_sketches_stay_small_and_accurate_across_overlapping_loads(
    spark, tmp_path
):
    activity = approximate.DailyActivity(spark, tmp_path)
    activity.add(1, generate_transactions(spark, "id DIV 2", rows=400_000))
    for _ in range(2):
        activity.add(2, generate_transactions(spark, "id DIV 2"))

    assert (
        activity.table.read().agg(F.max(F.length("users_sketch"))).first()[0] < 33_000
    )
    periods = rows_of(activity.active_users().where("grain IN ('day', 'year')"))
    assert [row[2] for row in periods] == [50_000] * 20 + [1_000_000]
    assert [row[3] for row in periods] == pytest.approx(
        [30_000] * 20 + [300_000], rel=0.05
    )


def test_approx_amount_quantiles_are_within_rank_error(spark, any_dir):
    sql = f"""
        SELECT {MONTH_SQL}, category, list(amount_eur) FROM raw_transactions
        WHERE transaction_time IS NOT NULL AND category IS NOT NULL AND amount_eur IS NOT NULL
        GROUP BY 1, 2
    """
    estimated = rows_of(queries.approx_amount_quantiles(spark, any_dir))
    for row, (*group, amounts) in zip(
        estimated, rows_of(run_sql(sql, any_dir)), strict=True
    ):
        amounts, n, quantiles = np.array(amounts), len(amounts), list(row[5:])
        assert row[:5] == (*group, n, amounts.min(), amounts.max())
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(amounts)
        for p, quantile in zip((0.25, 0.5, 0.75, 0.99), quantiles, strict=True):
            assert (amounts < quantile).sum() <= (p + 0.005) * n + 1
            assert (amounts <= quantile).sum() >= (p - 0.005) * n - 1


def assert_heavy_users(actual, exact_counts):
    exact_counts = {
        (month, user_id): count for month, user_id, count in rows_of(exact_counts)
    }
    monthly_totals = Counter()
    for (month, _), count in exact_counts.items():
        monthly_totals[month] += count
    actual = rows_of(actual)
    heavy_hitters = {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * monthly_totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in actual}
    for month, user_id, total, estimate in actual:
        assert total == monthly_totals[month]
        assert exact_counts[month, user_id] >= 0.005 * total
        assert abs(estimate - exact_counts[month, user_id]) <= 0.005 * total


def test_approx_heavy_users_are_within_error_bounds(spark, any_dir):
    exact_counts = run_sql(
        f"SELECT {MONTH_SQL}, user_id, count(*) {VALID_TRANSACTIONS_SQL} GROUP BY 1, 2",
        any_dir,
    )
    assert_heavy_users(queries.approx_heavy_users(spark, any_dir), exact_counts)


def test_detects_heavy_users_at_one_percent_threshold_with_high_cardinality(spark):
    user_id_expr = "CASE WHEN id % 100 < 40 THEN -(id % 100) WHEN id % 300 = 50 THEN -99 ELSE id END"
    transactions_df = generate_transactions(spark, user_id_expr)
    exact_counts_df = transactions_df.groupBy(
        F.expr("DATE '2024-01-01'"), "user_id"
    ).count()
    assert_heavy_users(approximate.heavy_users(transactions_df), exact_counts_df)


def test_completion_probability_matches_value_iteration(spark, any_dir):
    sql = f"""
        SELECT DISTINCT user_id, event_time, step_order FROM ({sql_definition("step_events")})
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    """
    transition_counts = defaultdict(Counter)
    for _, events in groupby(rows_of(run_sql(sql, any_dir)), key=lambda row: row[0]):
        transitions = pairwise([*(step for _, _, step in events), "exit"])
        for source, target in takewhile(
            lambda transition: transition[0] != 5, transitions
        ):
            transition_counts[source][target] += 1

    probabilities = defaultdict(float, {5: 1.0})
    for _ in range(5_000):
        for step, counts in transition_counts.items():
            probabilities[step] = (
                sum(probabilities[target] * n for target, n in counts.items())
                / counts.total()
            )
    expected = [
        (
            step,
            STEP_NAMES[step - 1],
            counts.total(),
            counts["exit"] / counts.total(),
            probabilities[step],
        )
        for step, counts in transition_counts.items()
    ]
    assert_rows_equal(queries.funnel_completion_chance(spark, any_dir), expected)


def test_mix_adjustment_matches_user_level_raking(spark, any_dir):
    users = run_sql(sql_definition("dim_users"), any_dir).to_pandas()
    users = users[users.country.isin(COUNTRIES) & users.device.isin(DEVICES)]
    users = users[users.marketing_channel.notna()].assign(
        activated=users.card_activated_at.notna()
    )

    def compute_adjusted_rate(channel_users):
        if len(channel_users.groupby(["country", "device"])) < 18:
            return None
        weights = channel_users.activated * 0 + 1.0
        for attribute in ["country", "device"] * 60:
            target_counts = users[attribute].value_counts()
            factors = target_counts / weights.groupby(channel_users[attribute]).sum()
            weights *= channel_users[attribute].map(factors)
        return float(np.average(channel_users.activated, weights=weights))

    expected = [
        (
            channel,
            len(group),
            float(group.activated.mean()),
            compute_adjusted_rate(group),
        )
        for channel, group in users.groupby("marketing_channel")
    ]
    assert_rows_equal(queries.mix_adjusted_activation(spark, any_dir), expected)
