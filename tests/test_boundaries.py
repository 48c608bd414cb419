"""Boundary tests for each report, using small synthetic inputs and hand-computed results."""

from datetime import date, timedelta
from math import sqrt

import pytest
from pyspark.sql.types import StructType

from funnelhouse.catalog import all_queries
from funnelhouse.domain import STEP_NAMES
from funnelhouse.sources.csv_lines import LINES_SCHEMA
from funnelhouse.sources.feeds import ASSIGNMENTS_SCHEMA, FEEDS
from tests.awkward_data import land_tables
from tests.support import make_arrow_table, assert_rows_equal, at, rows_of

NOON = at("2024-01-01 12:00")
DAY_ONE = date(2024, 1, 1)
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
VIEW, REGISTER, CHECK, *_ = STEP_NAMES
SCHEMAS = {feed.table: feed.landed_schema for feed in FEEDS} | {
    "experiment_assignments": ASSIGNMENTS_SCHEMA
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables, padding short rows with nulls."""
    schemas = SCHEMAS | {"csv_lines": StructType.fromDDL(LINES_SCHEMA)}

    def pad_with_nulls(row, schema):
        return *row, *[None] * (len(schema) - len(row))

    def run_query(name, **tables):
        arrow_tables = {
            table: make_arrow_table(
                (pad_with_nulls(row, schema) for row in tables.get(table, [])), schema
            )
            for table, schema in schemas.items()
        }
        return all_queries()[name](spark, land_tables(arrow_tables, tmp_path))

    return run_query


def test_ordered_funnel_includes_equal_timestamps_and_720_hour_boundary(run):
    events = [
        *((1, 0, step, NOON) for step in (CHECK, REGISTER, VIEW)),
        *((user_id, 0, VIEW, NOON) for user_id in (2, 3, 4)),
        (2, 0, REGISTER, NOON + 720 * HOUR),
        (2, 0, CHECK, NOON + 720 * HOUR - TICK),
        (3, 0, VIEW, NOON + DAY),
        (3, 0, REGISTER, NOON + 720 * HOUR + TICK),
        (4, 0, REGISTER, NOON - TICK),
        (4, 0, CHECK, NOON + HOUR),
    ]
    assert_rows_equal(
        run("ordered_funnel", raw_funnel_events=events)
        .drop("step_name")
        .where("step_order < 5"),
        [(1, 4, 100.0, 0.0), (2, 2, 50.0, 360.0), (3, 1, 25.0, 0.0), (4, 0, 0.0, None)],
    )


KYC_ATTEMPTS = [
    (1, None, NOON, "APPROVED"),
    (1, None, NOON + HOUR, "APPROVED"),
    (1, None, NOON + DAY, "APPROVED"),
    (1, None, NOON + DAY, "FAILED"),
    (1, None, NOON + 2 * DAY, None),
]


def test_status_history_merges_consecutive_duplicates_and_breaks_ties_by_max_status(
    run,
):
    assert rows_of(run("kyc_status_history", raw_kyc=KYC_ATTEMPTS)) == [
        (1, 1, "APPROVED", NOON, NOON + DAY, False),
        (1, 2, "FAILED", NOON + DAY, None, True),
    ]


def test_status_is_effective_from_completion_time_inclusive(run):
    timestamps = [NOON - TICK, NOON, NOON + DAY - TICK, NOON + DAY, NOON + DAY]
    result_df = run(
        "transactions_without_approval",
        raw_kyc=KYC_ATTEMPTS,
        raw_transactions=[(1, t) for t in timestamps],
    )
    assert rows_of(result_df.select("transaction_time", "kyc_status")) == (
        [(NOON - TICK, None)] + [(NOON + DAY, "FAILED")] * 2
    )


def test_lift_excludes_multi_arm_users_and_pre_assignment_events(run):
    arms = [
        (1, "control"),
        (2, "control"),
        (3, "new"),
        (4, "new"),
        (5, "control"),
        (5, "new"),
    ]
    result_df = run(
        "experiment_funnel_lift",
        experiment_assignments=[(user_id, "copy", arm, NOON) for user_id, arm in arms],
        raw_funnel_events=[
            (n, 0, REGISTER, NOON - (n == 2) * TICK) for n in range(1, 6)
        ],
    )
    assert_rows_equal(
        result_df.where("step_order = 2").drop("experiment", "step_order"),
        [
            ("control", 2, 1, 0.5, None, None),
            ("new", 2, 2, 1.0, 0.5, 0.5 / sqrt(3 / 16)),
        ],
    )


def test_censored_user_is_at_risk_through_last_observed_day(run):
    users = [(n, NOON + days * DAY, "DE", "iOS") for n, days in enumerate([0, 0, 0, 1])]
    cards = [(0, NOON - DAY), (1, NOON + 2 * DAY)]
    result_df = run("activation_survival_curve", raw_users=users, raw_cards=cards)
    assert_rows_equal(result_df, [("iOS", 0, 4, 1, 1 / 4), ("iOS", 2, 2, 1, 5 / 8)])


def test_retention_counts_calendar_months_from_signup_month(run):
    january = at("2024-01-01")
    march = at("2024-03-01")
    transactions = [
        (1, january - TICK, 99.0),
        (1, january, 10.0),
        (1, january, 10.0),
        (2, march, 4.0),
    ]
    result_df = run(
        "cohort_retention",
        raw_users=[(1, NOON), (2, NOON)],
        raw_transactions=transactions,
    )
    expected = [(0, 2, 1, 0.5, 10.0), (1, 2, 0, 0.0, 10.0), (2, 2, 1, 0.5, 12.0)]
    assert_rows_equal(result_df.drop("signup_month"), expected)


def test_rolling_windows_span_exactly_7_and_30_days(run):
    daily_rows = rows_of(
        run("rolling_active_users", raw_transactions=[(1, NOON), (2, NOON + 31 * DAY)])
    )
    assert [daily_rows[n][1:] for n in (0, 6, 7, 29, 30)] == [
        (1, 1, 1, 1.0),
        (0, 1, 1, 0.0),
        (0, 0, 1, 0.0),
        (0, 0, 1, 0.0),
        (0, 0, 0, None),
    ]


def test_rfm_scores_tied_users_by_minimum_rank(run):
    transactions = [
        (1, NOON, 5.0),
        (2, NOON, 5.0),
        (3, NOON + DAY, 5.01),
        (4, NOON + DAY),
    ]
    transactions += [(5, NOON + DAY, 2.5)] * 2
    assert rows_of(run("rfm_segments", raw_transactions=transactions)) == [
        (1, 1, 1, 5.0, 1, 1, 2),
        (2, 1, 1, 5.0, 1, 1, 2),
        (3, 0, 1, 5.01, 3, 1, 5),
        (4, 0, 1, 0.0, 3, 1, 1),
        (5, 0, 2, 5.0, 3, 5, 2),
    ]


TWO_USER_TABLES = {
    "raw_users": [(1, NOON, "DE", "iOS", "Social"), (2, NOON, "DE", "Web", "Social")],
    "raw_kyc": [(1, NOON, NOON, "APPROVED"), (2, NOON, NOON + 30 * HOUR, "APPROVED")],
}


def test_milestone_percentiles_interpolate(run):
    result_df = run("milestone_durations_by_channel", **TWO_USER_TABLES).drop("leg")
    assert_rows_equal(result_df, [("Social", 1, 2, 15.0, 15.0, 27.0)])


def test_histogram_shares_bins_across_devices_and_last_bin_includes_maximum(run):
    result_df = run("kyc_duration_histogram_by_device", **TWO_USER_TABLES).where(
        "users > 0"
    )
    assert_rows_equal(result_df, [("iOS", 0, 0.0, 1.0, 1), ("Web", 29, 29.0, 30.0, 1)])


def test_type_shares_exclude_unknown_users_and_null_types(run):
    txn_types = [(1, "A"), (1, "A"), (1, "B"), (2, "A"), (2, None), (3, "B")]
    transactions = [
        (user_id, NOON, 1.0, None, None, txn_type) for user_id, txn_type in txn_types
    ]
    result_df = run(
        "type_share_by_segment", raw_transactions=transactions, **TWO_USER_TABLES
    )
    assert_rows_equal(
        result_df.where("transaction_type = 'B'"),
        [("country", "DE", "B", 1, 25.0), ("device", "iOS", "B", 1, 100 / 3)],
    )


def test_total_active_users_are_deduplicated_across_activity_types(run):
    result_df = run(
        "active_users_by_definition",
        raw_transactions=[(1, NOON, 1.0, None, None, "CARD_PAYMENT"), (2, NOON)],
        raw_funnel_events=[(user_id, 0, "HELP", NOON) for user_id in (2, 3, 4, None)],
    )
    assert rows_of(result_df) == [(DAY_ONE, 1, 2, 3, 4)]


def test_coverage_attributes_late_tracking_event_to_milestone_date(run):
    events = [(1, 0, VIEW, NOON + 3 * DAY), (2, 0, VIEW, None), (3, 0, VIEW, NOON)]
    users = [(1, NOON), (2, NOON)]
    result_df = run(
        "tracking_coverage_by_day", raw_users=users, raw_funnel_events=events
    )
    assert rows_of(result_df) == [(DAY_ONE, VIEW, 2, 1, 0.5)]


def test_row_is_late_when_loaded_two_days_after_event_date(run):
    midnight = at("2024-01-02")
    load_date = date(2024, 1, 3)
    cards = [
        (1, timestamp, None, load_date)
        for timestamp in (midnight - TICK, midnight, None)
    ]
    result_df = run("load_freshness", raw_cards=cards)
    assert rows_of(result_df) == [
        ("raw_cards", load_date, 3, 1, DAY_ONE, DAY_ONE + DAY)
    ]


def test_file_report_identifies_first_invalid_line(run):
    lines = [
        "user_id,card_activated_at,card_type",
        f"{2**63 - 1},,",
        f"{2**63},,",
        "1,",
    ]
    numbered_lines = [
        (7, number, "cards", line) for number, line in enumerate(lines, start=1)
    ]
    result_df = run("delivery_file_report", csv_lines=numbered_lines)
    assert rows_of(result_df) == [(7, "cards", 3, 1, 0, 1, 1, 0, 3)]


def test_backlog_skips_superseded_stages(run):
    result_df = run(
        "onboarding_backlog_by_day", raw_cards=[(2, NOON - 9 * DAY)], **TWO_USER_TABLES
    )
    assert rows_of(result_df.where("users > 0").drop("stage")) == [
        (DAY_ONE, 2, 1, 1, 0.0),
        (DAY_ONE, 3, 1, 1, 0.0),
        (DAY_ONE + DAY, 2, 1, 0, 1.0),
        (DAY_ONE + DAY, 3, 1, 0, 1.0),
    ]


def test_spelling_variants_map_to_canonical_code_or_most_frequent_form(run):
    expected = {"\xa0tRAVEL\n": "Travel", " ": None, "café": "café", " café": "café"}
    expected |= {"CAFÉ": "café", "Gym": "GYM", "GYM": "GYM"}
    result_df = run(
        "standardize_raw_codes",
        raw_transactions=[(1, NOON, 1.0, raw) for raw in expected],
    )
    categories_df = result_df.where("column_name = 'category'").select(
        "raw_value", "clean_value"
    )
    assert dict(rows_of(categories_df)) == expected
