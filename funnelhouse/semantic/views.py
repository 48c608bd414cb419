"""Dimension and measure definitions for the three warehouse tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from funnelhouse.domain import APPROVED, ATM_WITHDRAWAL, CARD_PAYMENT, STEPS, TRANSFER
from funnelhouse.functions.labels import decimal_label, euro_label, percent_label
from funnelhouse.functions.statistics import ratio
from funnelhouse.semantic.fields import (
    Aggregation,
    DerivedMeasure,
    DisplayFormatter,
    Measure,
    average,
)

USERS = "dim_users"
TRANSACTIONS = "fct_transactions"
FUNNEL = "fct_funnel"

# SQL templates that derive each timeframe from a timestamp. Weeks start on Monday.
_TIMEFRAMES = {
    "date": "CAST({} AS DATE)",
    "week": "trunc(CAST({} AS DATE), 'week')",
    "month": "trunc(CAST({} AS DATE), 'month')",
    "year": "year(CAST({} AS DATE))",
}


@dataclass(frozen=True)
class View:
    """The semantic layer definition of a warehouse table.

    Attributes:
        name: the table name.
        computed: SQL expressions for dimensions that add to or replace the table's columns.
        measures: the named measures.
        joins: the views that an explore based on this view can join to.
        displays: display formatters, keyed by dimension name.
        values_per_user: estimated distinct values per user, for low-cardinality dimensions.
    """

    name: str
    computed: Mapping[str, str]
    measures: Sequence[Measure | DerivedMeasure]
    joins: Sequence[str]
    displays: Mapping[str, DisplayFormatter] = field(default_factory=dict)
    values_per_user: Mapping[str, int] = field(default_factory=dict)

    def dimensions(self, df: DataFrame) -> DataFrame:
        """Select one column per named dimension, including computed dimensions."""
        expressions = {name: f"`{name}`" for name in df.columns} | dict(self.computed)
        return df.selectExpr(
            *(f"{sql} AS `{name}`" for name, sql in expressions.items())
        )


def _build_timeframe_dimensions(
    time_col: str, *grains: str, prefix: str | None = None
) -> dict[str, str]:
    return {
        f"{prefix or time_col}_{grain}": _TIMEFRAMES[grain].format(time_col)
        for grain in grains
    }


def _estimate_timeframe_cardinalities(prefix: str) -> dict[str, int]:
    periods_per_decade = {"date": 3_653, "week": 523, "month": 120, "year": 10}
    return {f"{prefix}_{grain}": count for grain, count in periods_per_decade.items()}


def _build_euro_measure(name: str, view: str, amount_col: str) -> Measure:
    return Measure(name, view, Aggregation.SUM_EUROS, amount_col, display=euro_label)


def _build_boolean_dimensions(*flags: str) -> dict[str, str]:
    return {flag: f"coalesce({flag}, false)" for flag in flags}


def _count(name: str, view: str, condition: str | None = None) -> Measure:
    return Measure(name, view, Aggregation.COUNT, only=condition)


USERS_VIEW = View(
    USERS,
    computed={
        **_build_boolean_dimensions(
            "has_kyc_approved", "has_card_activated", "has_topup"
        ),
        **_build_timeframe_dimensions("signup_at", "date", "week", "month"),
        **_build_timeframe_dimensions("first_kyc_started_at", "date", "week", "month"),
        **_build_timeframe_dimensions(
            "first_kyc_completed_at", "date", "week", "month"
        ),
        **_build_timeframe_dimensions("card_activated_at", "date", "week", "month"),
        **_build_timeframe_dimensions("first_transaction_at", "date", "week", "month"),
        **_build_timeframe_dimensions("signup_at", "year"),
    },
    measures=[
        Measure("users_count", USERS, Aggregation.COUNT, "user_id"),
        _count("approved_users", USERS, f"kyc_status = '{APPROVED}'"),
        _count("card_activated_users", USERS, "has_card_activated"),
        _count("topup_users", USERS, "has_topup"),
        _build_euro_measure("total_amount_all_users_eur", USERS, "total_amount_eur"),
        DerivedMeasure(
            "card_activation_rate",
            [f"{USERS}.card_activated_users", f"{USERS}.users_count"],
            ratio,
            percent_label,
        ),
    ],
    joins=[TRANSACTIONS, FUNNEL],
    displays={
        "total_amount_eur": euro_label,
        "time_to_kyc_hours": decimal_label,
        "time_kyc_to_card_hours": decimal_label,
        "time_card_to_first_tx_hours": decimal_label,
    },
)

TRANSACTIONS_VIEW = View(
    TRANSACTIONS,
    computed=_build_timeframe_dimensions(
        "transaction_time", "week", "month", "year", prefix="transaction"
    ),
    measures=[
        _count("transactions_count", TRANSACTIONS),
        _build_euro_measure("total_amount_eur", TRANSACTIONS, "amount_eur"),
        average(
            "avg_transaction_amount_eur",
            TRANSACTIONS,
            "amount_eur",
            Aggregation.SUM_EUROS,
            euro_label,
        ),
        _count(
            "card_payments_count", TRANSACTIONS, f"transaction_type = '{CARD_PAYMENT}'"
        ),
        _count(
            "atm_withdrawals_count",
            TRANSACTIONS,
            f"transaction_type = '{ATM_WITHDRAWAL}'",
        ),
        _count("transfers_count", TRANSACTIONS, f"transaction_type = '{TRANSFER}'"),
    ],
    joins=[USERS],
    displays={"amount_eur": euro_label},
    values_per_user={
        "user_id": 1,
        "category": 1_000,
        "merchant_country": 250,
        "transaction_type": 20,
        "transaction_hour": 24,
        **_estimate_timeframe_cardinalities("transaction"),
    },
)

FUNNEL_VIEW = View(
    FUNNEL,
    computed=_build_timeframe_dimensions(
        "event_time", "date", "week", "month", "year", prefix="event"
    ),
    measures=[
        _count("steps_count", FUNNEL),
        Measure("users_in_step", FUNNEL, Aggregation.DISTINCT_USERS),
        *(
            Measure(
                f"{step.column}_users",
                FUNNEL,
                Aggregation.DISTINCT_USERS,
                only=f"step_name = '{step.name}'",
            )
            for step in STEPS
        ),
    ],
    joins=[USERS],
    values_per_user={
        "user_id": 1,
        "step_order": 100,
        "step_name": 100,
        **_estimate_timeframe_cardinalities("event"),
    },
)

VIEWS = {view.name: view for view in (USERS_VIEW, TRANSACTIONS_VIEW, FUNNEL_VIEW)}
