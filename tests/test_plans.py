"""Tests for the physical plan properties that determine whether a query scales."""

import re
import threading
from unittest.mock import patch

import pytest

from funnelhouse.catalog import all_queries, stores_output
from funnelhouse.operators.skew import HOT_KEY_ROWS_SETTING
from tests.support import (
    get_final_plan,
    submit_for_selected_tests,
    get_sample_dir,
    settings,
)

QUERIES = all_queries()
READ_ONLY_QUERIES = [
    name for name, query in QUERIES.items() if not stores_output(query)
]

# The tables that a query may scan more than once.
ALLOWED_RESCANS = {
    "cohort_retention": {"raw_users"},
    "activation_survival_curve": {"raw_users", "raw_cards"},
    "recent_activation_intervals": {"raw_users"},
    "raw_quality_audit": {"raw_users"},
    "users_with_transactions": {"raw_transactions"},
    # These derive headers, outlier bounds or a model in one pass and apply them in a second.
    "load_raw_csv": {"csv_lines"},
    "delivery_file_report": {"csv_lines"},
    "category_amount_outliers": {"raw_transactions"},
    "activation_propensity": {"raw_users"},
}
# Without hot keys, broadcast hints apply only to the six categories and size-checked CSV layouts.
BOUNDED_BROADCASTS = {
    "category_amount_box",
    "category_amount_outliers",
    "load_raw_csv",
    "delivery_file_report",
}
CHECKPOINT_PLANS = threading.local()


@pytest.fixture(scope="module", autouse=True)
def no_side_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module", autouse=True)
def checkpoints_are_recorded(spark):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan_and_checkpoint(df):
        CHECKPOINT_PLANS.plans.append(get_final_plan(df))
        return original_checkpoint(df)

    with patch.object(dataframe_cls, "checkpoint", record_plan_and_checkpoint):
        yield


@pytest.fixture(scope="module")
def plans(request, spark):
    return submit_for_selected_tests(request, lambda name: get_query_plan(spark, name))


def get_query_plan(spark, name: str) -> str:
    """Return the physical plans of the query's checkpoints, followed by the plan of its result."""
    CHECKPOINT_PLANS.plans = []
    result_plan = get_final_plan(QUERIES[name](spark, get_sample_dir("sf0.001")))
    return "\n".join([*CHECKPOINT_PLANS.plans, result_plan])


def parse_scans(plan: str) -> list[tuple[str, set[str]]]:
    """Return the table name and columns of each distinct file scan in the plan."""
    lines = {
        line[line.index("FileScan") :]
        for line in plan.splitlines()
        if "FileScan" in line
    }
    matches = (
        re.search(r"/(\w+)\.parquet.*ReadSchema: struct<(.*)>", line) for line in lines
    )
    return [(match[1], set(re.findall(r"(\w+):", match[2]))) for match in matches]


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_is_scalable(plans, name):
    plan = plans[name].result()
    assert not re.search("Cartesian|NestedLoop|Python|InPandas|InArrow", plan)
    assert ("BroadcastExchange" in plan) == (name in BOUNDED_BROADCASTS)
    tables = [table for table, _ in parse_scans(plan)]
    assert {
        table for table in tables if tables.count(table) > 1
    } <= ALLOWED_RESCANS.get(name, set())


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("event_funnel", {"raw_funnel_events": {"user_id", "step_name"}}),
        ("transaction_type_share", {"raw_transactions": {"transaction_type"}}),
        (
            "activation_by_country",
            {
                "raw_users": {"user_id", "country"},
                "raw_cards": {"user_id", "card_activated_at"},
            },
        ),
    ],
)
def test_unused_tables_and_columns_are_pruned(spark, name, expected):
    assert dict(parse_scans(get_query_plan(spark, name))) == expected


def test_user_dimension_shuffles_each_feed_once(spark):
    assert (
        get_query_plan(spark, "user_dimensions").count(
            "Exchange hashpartitioning(user_id"
        )
        == 4
    )


def test_top_spenders_applies_group_limit_before_shuffle(spark):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_query_plan(spark, "top_spenders_by_country")
    )


def test_ordered_funnel_shuffles_once_without_hot_keys(spark):
    plan = get_query_plan(spark, "ordered_funnel")
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_ordered_funnel_reuses_hot_key_scan_across_joins(spark):
    with settings(spark, {HOT_KEY_ROWS_SETTING: "5"}):
        assert len(parse_scans(get_query_plan(spark, "ordered_funnel"))) == 2


def test_inactivity_risk_pushes_down_date_filters(spark):
    plan = get_query_plan(spark, "inactivity_risk")
    assert "GreaterThanOrEqual(transaction_time,2024-10-03T00:00)" in plan
    assert "LessThan(transaction_time,2025-03-31T00:00)" in plan


@pytest.mark.parametrize(
    "name",
    [
        "raw_quality_audit",
    ],
)
def test_hot_keys_add_no_full_scan(spark, name):
    with settings(spark, {HOT_KEY_ROWS_SETTING: "5"}):
        tables = [table for table, _ in parse_scans(get_query_plan(spark, name))]
    assert {
        table for table in tables if tables.count(table) > 1
    } <= ALLOWED_RESCANS.get(name, set())
