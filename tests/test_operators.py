"""Tests for generic operators against reference implementations, with and without key skew."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelhouse.operators import joins, ordered, raking
from funnelhouse.operators.calendar import fill_gaps
from funnelhouse.operators.histogram import histogram
from funnelhouse.operators.quantiles import count_values, exact_quantiles
from funnelhouse.operators.raking import rake
from funnelhouse.operators.skew import HOT_KEY_ROWS_SETTING, find_hot_keys
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    at,
    get_final_plan,
    make_df,
    rows_of,
    settings,
)

START = at("2024-03-31 00:00")


@pytest.fixture(params=[{}, LARGE_DATA_SETTINGS], ids=["small", "as_if_large"])
def any_scale(spark, request):
    with settings(spark, request.param):
        yield


def generate_timestamped_rows(seed: int, count: int, keys: list) -> list[tuple]:
    rng = random.Random(seed)
    timestamps = [None, *(START + timedelta(minutes=20 * step) for step in range(40))]
    return [
        tuple(map(rng.choice, (keys, timestamps, [None, 1, 2]))) for _ in range(count)
    ]


def deduplicate_by_key_and_time(rows: list[tuple]) -> list[tuple]:
    return list({row[:2]: row for row in rows}.values())


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_salted_join_matches_unsalted_join(spark, any_scale, how):
    fact_rows = (
        [(1, 0)] * 40
        + [(None, n) for n in range(30)]
        + [(2, 1), (3, 1)]
        + [(7, 1)] * 20
    )
    facts_df = make_df(spark, "id long, fact int", fact_rows)
    lookup_df = make_df(
        spark, "id int, name string", zip([1, 1, 2, 4, None], "abcde", strict=True)
    )
    assert_rows_equal(
        joins.salted_join(facts_df, lookup_df, ["id"], how),
        facts_df.join(lookup_df, "id", how),
    )


@pytest.mark.parametrize("hot_id", [7, None])
@pytest.mark.parametrize("payload", ["id", "0"], ids=["distinct_rows", "exact_copies"])
def test_salted_join_spreads_hot_key_across_partitions(spark, hot_id, payload):
    key = F.when(F.col("id") % 3 == 0, hot_id).otherwise(F.col("id"))
    facts_df = spark.range(600_000, numPartitions=32).select(
        key.alias("key"), F.expr(payload)
    )
    lookup_df = spark.range(1_000).toDF("key")
    conf = {
        **LARGE_DATA_SETTINGS,
        HOT_KEY_ROWS_SETTING: "100000",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, conf):
        joined_df = joins.salted_join(facts_df, lookup_df, ["key"], "left")
        partition_sizes = [
            size
            for _, size in rows_of(joined_df.groupBy(F.spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) < 600_000 / 6


def test_salts_are_deterministic_when_task_retry_reorders_rows(spark):
    df = spark.range(300, numPartitions=3).select(F.lit(1).alias("key"), "id")
    with settings(spark, LARGE_DATA_SETTINGS):
        hot_keys = find_hot_keys(df, ["key"])
    first_attempt_df, _, _ = hot_keys.split(df, df)
    retry_df, _, _ = hot_keys.split(df.sortWithinPartitions(F.desc("id")), df)
    assert len({salt for *_, salt in rows_of(first_attempt_df)}) > 1
    assert rows_of(retry_df) == rows_of(first_attempt_df)


def test_salt_count_scales_with_hot_key_row_count(spark):
    df = spark.range(1_020).select((F.col("id") < 1_000).alias("key"))
    with settings(spark, LARGE_DATA_SETTINGS):
        _, replicated_df, _ = find_hot_keys(df, ["key"]).split(df, df.distinct())
    assert rows_of(replicated_df.groupBy("key").count()) == [(False, 32), (True, 2_048)]


def test_uniform_data_has_no_hot_keys(spark):
    assert not find_hot_keys(
        spark.range(300_000).select((F.col("id") % 50).alias("key")), ["key"]
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, "key string, a int", [(None, 1), ("x", 2)])
    right_df = make_df(spark, "key string, b int", [(None, 3), ("", 4)])
    assert_rows_equal(
        joins.null_safe_join(left_df, right_df, ["key"], "left"),
        [(None, 1, 3), ("x", 2, None)],
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (9, False)])
def test_id_filter_is_broadcast_only_within_row_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_ROWS", limit)
    with settings(spark, LARGE_DATA_SETTINGS):
        filtered_df = joins.make_id_filter(spark.range(10, 30, 2), "id")(
            spark.range(100)
        )
        plan = get_final_plan(filtered_df)
        assert ("BroadcastHashJoin [id" in plan) == is_broadcast
        assert ("bit_or" in plan) == (
            "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        )
        assert rows_of(filtered_df) == [(n,) for n in range(10, 30, 2)]


@pytest.mark.parametrize(
    "version_count", [20, 150], ids=["few_versions", "many_versions"]
)
def test_asof_join(spark, any_scale, version_count):
    facts = generate_timestamped_rows(1, 200, [1, 1, 1, 2, 3, 4, None])
    versions = deduplicate_by_key_and_time(
        generate_timestamped_rows(2, version_count, [*[1] * 12, 2, 3, 5, None])
    )

    def get_version_as_of(key, ts):
        candidates = [
            row[1:]
            for row in versions
            if None not in (key, ts, row[1]) and row[0] == key
        ]
        return max((row for row in candidates if row[0] <= ts), default=(None, None))

    joined_df = joins.asof_join(
        make_df(spark, "id long, at timestamp_ntz, fact int", facts),
        make_df(spark, "id long, since timestamp_ntz, state int", versions),
        "id",
        "at",
        "since",
    )
    assert_rows_equal(
        joined_df, [(*fact, *get_version_as_of(*fact[:2])) for fact in facts]
    )


def test_interval_join_bounds_are_inclusive(spark, any_scale):
    left_rows = generate_timestamped_rows(3, 60, [1, 2, None])
    right_rows = generate_timestamped_rows(4, 60, [1, 2, None])
    max_gap = timedelta(minutes=100)
    expected = [
        (*left, *right[1:])
        for left in left_rows
        for right in right_rows
        if None not in (*left[:2], right[1])
        and left[0] == right[0]
        and timedelta(0) <= right[1] - left[1] <= max_gap
    ]
    joined_df = joins.interval_join(
        make_df(spark, "id long, start timestamp_ntz, a int", left_rows),
        make_df(spark, "id long, end timestamp_ntz, b int", right_rows),
        "id",
        "start",
        "end",
        max_gap,
    )
    assert_rows_equal(joined_df, expected)


def test_ordered_functions_match_builtin_window_functions(spark, any_scale):
    rows = [
        row
        for row in deduplicate_by_key_and_time(
            generate_timestamped_rows(5, 70, [1] * 6 + [2, 3])
        )
        if row[1]
    ]
    df = make_df(spark, "id long, at timestamp_ntz, value int", rows)
    window = Window.partitionBy("id").orderBy("at")
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        F.lag("value").over(window),
        F.lead("value").over(window),
        F.last("value", ignorenulls=True).over(window),
    )
    actual_df = ordered.over_time(
        df,
        find_hot_keys(df, ["id"]),
        ["at"],
        number=ordered.row_number(),
        before=ordered.lag("value"),
        after=ordered.lead("value"),
        known=ordered.last_non_null("value"),
    )
    assert_rows_equal(actual_df, expected_df)


def test_exact_quantiles_match_numpy(spark, any_scale):
    rng = random.Random(6)
    groups = {
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 6) for _ in range(501)],
        "narrow": [24 + rng.randrange(50) * 1e-9 for _ in range(200)],
        "ties": [0.0, -0.0, 0.0, 5.0],
        "single": [3.5],
        None: [1.0, 2.0],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in (*values, None)
    ]
    levels = {"least": 0, "q1": 0.25, "median": 0.5, "p80": 0.8, "p95": 0.95, "most": 1}
    counts_df = count_values(
        make_df(spark, "group string, x double", rows), ["group"], "x"
    )
    expected = [
        (
            group,
            len(values),
            float(np.mean(values)),
            *np.quantile(values, [*levels.values()]),
        )
        for group, values in groups.items()
    ]
    assert_rows_equal(exact_quantiles(counts_df, ["group"], levels), expected)


@pytest.mark.parametrize(
    "values",
    [[minutes / 60 for minutes in range(8, 219)], [2.0, 2.0], [-3.0, 0.0, 1e6]],
    ids=["on_the_edges", "all_equal", "far_apart"],
)
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, bins=30)
    df = make_df(spark, "x double", [(value,) for value in (*values, None)])
    assert rows_of(histogram(df, "x", 30)) == list(
        zip(range(30), edges, edges[1:], counts)
    )


def test_fill_gaps(spark):
    series_df = make_df(
        spark, "month date, n long", [(date(2024, 11, 1), 4), (date(2025, 2, 1), 5)]
    )
    assert [n for _, n in rows_of(fill_gaps(series_df, "month", "month"))] == [
        4,
        0,
        0,
        5,
    ]
    assert fill_gaps(series_df, "month", "day").count() == 93


def test_raking_matches_target_margins_and_preserves_odds_ratios(spark):
    table = F.lit([[900.0, 1.0], [2.0, 400.0]])
    raked = np.array(
        spark.range(1).select(rake(table, F.lit([3, 7]), F.lit([6, 4]))).first()[0]
    )
    assert raked.sum(axis=1) == pytest.approx([3, 7], rel=1e-11)
    assert raked.sum(axis=0) == pytest.approx([6, 4], rel=1e-11)
    assert raked[0, 0] * raked[1, 1] / (raked[0, 1] * raked[1, 0]) == pytest.approx(
        180_000
    )


def test_raking_converges_for_nearly_block_diagonal_table(spark, monkeypatch):
    table = np.kron(np.diag([999, 9_999, 99_999]), [[1], [1]]) + 1.0
    # The solution is unique, so any row and column scaling is the solution for its own margins.
    expected = table * np.outer([1, 2, 0.1, 0.3, 40, 5], [0.5, 30, 0.02])
    rake_args = [
        F.lit(array.tolist()) for array in (table, expected.sum(1), expected.sum(0))
    ]
    raked = np.array(spark.range(1).select(rake(*rake_args)).first()[0])
    assert raked == pytest.approx(expected, rel=1e-9)

    monkeypatch.setattr(raking, "_MAX_STEPS", 2)
    with pytest.raises(Exception, match="has not settled"):
        spark.range(1).select(rake(*rake_args)).first()
