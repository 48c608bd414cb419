"""End-to-end tests on five synthetic users, with expected results calculated by hand.

User 1 completes the funnel and has two identical transactions. User 2 passes KYC and then fails it.
User 3 fails KYC, passes, starts a third attempt with no status, and has two cards and a null
transaction amount. User 4 only signs up. User 5 has a null country, skips a funnel step and has
events spanning a DST transition. User 99 has a transaction but no user record.
"""

from datetime import date

import pytest

from funnelhouse.reports import (
    activation,
    amounts,
    engagement,
    funnel,
    kyc,
    spend,
    volumes,
)
from funnelhouse.sources.csv_lines import LINES_SCHEMA
from funnelhouse.sources.delivery import Delivery
from funnelhouse.warehouse.store import rebuild_warehouse
from tests.support import assert_rows_equal, make_df, rows_of

FILES = {
    "users": """
        user_id,signup_at,country,device,marketing_channel
        1,2024-01-01 10:00:00,DE,iOS,Organic
        2,2024-01-01 12:00:00,DE,Android,Social
        3,2024-01-31 23:00:00,FR,iOS,Referral
        4,2024-02-29 08:00:00,FR,Web,Organic
        5,2024-03-31 00:30:00,,Web,Paid Search
    """,
    "kyc": """
        user_id,kyc_started_at,kyc_completed_at,kyc_status
        1,2024-01-01 10:30:00,2024-01-01 11:00:00,APPROVED
        2,2024-01-02 09:00:00,2024-01-02 09:30:00,FAILED
        2,2024-01-01 12:30:00,2024-01-01 12:45:00,APPROVED
        3,2024-01-31 23:30:00,2024-02-01 00:30:00,FAILED
        3,2024-02-01 08:00:00,2024-02-01 08:30:00,APPROVED
        3,2024-02-01 09:00:00,,
        5,2024-03-31 01:30:00,2024-03-31 03:30:00,PENDING
    """,
    "cards": """
        user_id,card_activated_at,card_type
        1,2024-01-02 11:00:00,Virtual
        3,2024-02-10 00:30:00,Physical
        3,2024-02-02 00:30:00,Virtual
    """,
    "transactions": """
        user_id,transaction_time,amount_eur,category,merchant_country,transaction_type
        1,2024-01-03 23:00:00,10.00,Groceries,DE,CARD_PAYMENT
        1,2024-01-03 23:00:00,10.00,Groceries,DE,CARD_PAYMENT
        1,2024-02-01 00:00:00,30.50,Travel,FR,TRANSFER
        3,2024-02-03 00:30:00,,Travel,FR,ATM_WITHDRAWAL
        99,2024-04-05 12:00:00,5.00,Transport,IT,CARD_PAYMENT
    """,
    "funnel_events": """
        user_id,step_order,step_name,event_time
        1,1,VIEWED_SIGNUP,2024-01-01 10:00:00
        1,2,STARTED_REGISTRATION,2024-01-01 10:15:00
        1,3,KYC_COMPLETED,2024-01-01 11:00:00
        1,4,CARD_ACTIVATED,2024-01-02 11:00:00
        1,5,FIRST_TOPUP,2024-01-03 11:00:00
        2,1,VIEWED_SIGNUP,2024-01-01 12:00:00
        2,2,STARTED_REGISTRATION,2024-01-01 12:15:00
        2,3,KYC_COMPLETED,2024-01-02 09:30:00
        2,3,KYC_COMPLETED,2024-01-01 12:45:00
        3,1,VIEWED_SIGNUP,2024-01-31 23:00:00
        3,2,STARTED_REGISTRATION,2024-01-31 23:15:00
        3,3,KYC_COMPLETED,2024-02-01 00:30:00
        3,3,KYC_COMPLETED,2024-02-01 08:30:00
        3,4,CARD_ACTIVATED,2024-02-02 00:30:00
        3,4,CARD_ACTIVATED,2024-02-10 00:30:00
        4,1,VIEWED_SIGNUP,2024-02-29 08:00:00
        5,1,VIEWED_SIGNUP,2024-03-31 00:30:00
        5,3,KYC_COMPLETED,2024-03-31 03:30:00
    """,
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    lines = [
        (file_id, line_no, feed, line.strip())
        for file_id, (feed, csv_text) in enumerate(FILES.items())
        for line_no, line in enumerate(csv_text.strip().splitlines(), start=1)
    ]
    raw = Delivery(make_df(spark, LINES_SCHEMA, lines)).raw_tables()
    return rebuild_warehouse(raw, tmp_path_factory.mktemp("example"))


def column(df, column_name: str) -> list:
    """Return a column's values, with rows sorted by the DataFrame's leading columns."""
    return [row[df.columns.index(column_name)] for row in rows_of(df)]


def test_user_dimension(warehouse):
    expected = {
        "kyc_status": ["APPROVED", "FAILED", "APPROVED", None, "PENDING"],
        "has_kyc_approved": [True, False, True, None, False],
        "card_type": ["Virtual", None, "Physical", None, None],
        "has_card_activated": [True, None, True, None, None],
        "total_transactions": [3, None, 1, None, None],
        "total_amount_eur": [50.5, None, 0.0, None, None],
        "time_to_kyc_hours": [1.0, 0.75, 1.5, None, 3.0],
        "time_kyc_to_card_hours": [24.0, None, 24.0, None, None],
        "time_card_to_first_tx_hours": [36.0, None, 24.0, None, None],
    }
    assert {name: column(warehouse.dim_users, name) for name in expected} == expected


def test_funnel_reports(warehouse):
    events_df = warehouse.fct_funnel
    assert column(funnel.event_funnel(events_df), "pct_of_first") == [
        100,
        60,
        80,
        40,
        20,
    ]
    avg_hours = column(funnel.step_durations(events_df), "avg_hours")
    assert avg_hours == pytest.approx([1 / 4, 5 / 6, 24, 24])
    assert column(funnel.user_funnel(warehouse.dim_users), "users") == [5, 2, 2, 2]
    daily_rows = rows_of(volumes.daily_funnel(events_df))
    assert (len(daily_rows), daily_rows[0]) == (9, (date(2024, 1, 1), 2, 2, 2, 0, 0))


def test_funnel_step_with_no_users(warehouse):
    events_df = warehouse.fct_funnel.where("step_name <> 'FIRST_TOPUP'")
    assert column(funnel.event_funnel(events_df), "users") == [5, 3, 4, 2, None]
    assert column(funnel.step_durations(events_df), "transition_order") == [1, 2, 3]
    assert set(column(volumes.daily_funnel(events_df), "first_topup")) == {0}


def test_activation_and_kyc_reports(warehouse):
    users_df = warehouse.dim_users
    country_rates_df = activation.ranked_rates(users_df, "country")
    assert_rows_equal(country_rates_df, [("DE", 2, 1, 0.5, 1), ("FR", 2, 1, 0.5, 2)])
    assert column(activation.ranked_rates(users_df, "device"), "rate_rank") == [2, 3, 1]
    assert column(kyc.duration_histogram(users_df), "users") == [1, *[0] * 28, 1]


def test_spend_and_engagement_reports(warehouse):
    transactions = warehouse.fct_transactions
    assert column(spend.type_share(transactions), "pct_of_total") == [20, 60, 20]
    assert column(amounts.category_boxes(transactions), "median") == [10, 5, 30.5]
    assert column(engagement.monthly_active_users(transactions), "active_users") == [
        1,
        2,
        1,
    ]
    assert column(engagement.growth_accounting(transactions), "lapsed_users") == [
        0,
        0,
        2,
        0,
    ]


@pytest.mark.parametrize(
    ("euros", "expected"),
    [
        ([1, 2, 3, 4, 5, 100], (6, 2.25, 3.5, 4.75, 1.0, 5.0, 1)),
        ([0.1, 0.1, 0.2, 0.3, 0.6], (5, 0.1, 0.2, 0.3, 0.1, 0.6, 0)),
        ([1, 1, 1, 9], (4, 1.0, 1.0, 3.0, 1.0, 3.0, 1)),
        ([None], (0, None, None, None, None, None, 0)),
    ],
    ids=["outlier", "exactly_on_the_fence", "whisker_stops_at_the_box", "no_amounts"],
)
def test_box_plot_statistics(spark, euros, expected):
    transactions = make_df(
        spark, "category string, amount_eur double", (("a", x) for x in euros)
    )
    assert_rows_equal(amounts.category_boxes(transactions), [("a", *expected)])
