"""The star schema: one user dimension and two fact tables, all joined on ``user_id``."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.domain import (
    APPROVED,
    CARD_ACTIVATED,
    FIRST_TOPUP,
    KYC_COMPLETED,
    VIEWED_SIGNUP,
    Step,
)
from funnelhouse.functions.columns import present
from funnelhouse.functions.times import day_of, hours_between
from funnelhouse.operators.joins import salted_join, union_by_name
from funnelhouse.sources.feeds import FUNNEL_EVENTS, TRANSACTIONS, USERS, RawTables
from funnelhouse.warehouse.summaries import (
    summarize_cards,
    summarize_kyc,
    summarize_transactions,
)

DIM_USERS_SCHEMA = """
    user_id long, signup_at timestamp_ntz, country string, device string, marketing_channel string,
    first_kyc_started_at timestamp_ntz, first_kyc_completed_at timestamp_ntz,
    kyc_status string, has_kyc_approved boolean,
    card_activated_at timestamp_ntz, card_type string, has_card_activated boolean,
    first_transaction_at timestamp_ntz, total_transactions long, total_amount_eur double,
    has_topup boolean,
    time_to_kyc_hours double, time_kyc_to_card_hours double, time_card_to_first_tx_hours double
"""
FCT_TRANSACTIONS_SCHEMA = """
    user_id long, transaction_time timestamp_ntz, amount_eur double,
    category string, merchant_country string, transaction_type string,
    transaction_date date, transaction_hour int
"""
FCT_FUNNEL_SCHEMA = (
    "user_id long, step_order long, step_name string, event_time timestamp_ntz"
)

DIM_USERS_COLUMNS = tuple(column.split()[0] for column in DIM_USERS_SCHEMA.split(","))
_SPEND_AGGREGATE_COLUMNS = (
    "first_transaction_at",
    "total_transactions",
    "total_amount_eur",
)
_SPEND_DERIVED_COLUMNS = ("has_topup", "time_card_to_first_tx_hours")
# The ``dim_users`` columns derived from transactions.
SPEND_COLUMNS = (*_SPEND_AGGREGATE_COLUMNS, *_SPEND_DERIVED_COLUMNS)


class Warehouse(NamedTuple):
    """The three warehouse tables, either materialized or computed on demand."""

    dim_users: DataFrame
    fct_transactions: DataFrame
    fct_funnel: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the tables keyed by SQL table name."""
        return self._asdict()


class LiveWarehouse(Warehouse):
    """On-demand tables, where ``dim_users`` aggregates the same rows as ``fct_transactions``."""

    def _replace(self, **tables: DataFrame) -> Warehouse:
        return Warehouse(*self)._replace(**tables)


def build_warehouse(raw: RawTables, unique_users: bool = True) -> Warehouse:
    """Build all three tables from the raw feeds. See :func:`dim_users` for ``unique_users``."""
    return LiveWarehouse(
        dim_users(raw.users, raw.kyc, raw.cards, raw.transactions, unique_users),
        fct_transactions(raw.transactions),
        fct_funnel(raw.funnel_events),
    )


def dim_users(
    users: DataFrame,
    kyc: DataFrame,
    cards: DataFrame,
    transactions: DataFrame,
    unique_users: bool = True,
) -> DataFrame:
    """Enrich each row of ``users`` with KYC and card details, transaction totals and durations.

    If a user has no rows in a feed, that feed's columns are null rather than false or 0.
    Spark prunes the feeds whose columns a query does not use.

    Pass ``unique_users=False`` if ``users`` may contain null or duplicate ids. The result is the
    same, but a salted join spreads skewed ids across several tasks.
    """
    profiles = users.select(*USERS.columns)
    summaries = (
        summarize_kyc(kyc),
        summarize_cards(cards),
        summarize_transactions(transactions),
    )
    joined = profiles if unique_users else profiles.select("user_id").distinct()
    for summary in summaries:
        joined = joined.join(summary, "user_id", "left")
    if not unique_users:
        joined = salted_join(profiles, joined, ["user_id"], "left")
    return joined.withColumns(build_derived_user_columns()).select(*DIM_USERS_COLUMNS)


def with_spend(users: DataFrame, summary: DataFrame) -> DataFrame:
    """Return ``dim_users`` with ``SPEND_COLUMNS`` recomputed from a transaction summary."""
    derived = {
        name: build_derived_user_columns()[name] for name in _SPEND_DERIVED_COLUMNS
    }
    joined = users.drop(*SPEND_COLUMNS).join(summary, "user_id", "left")
    return joined.withColumns(derived).select(*users.columns)


def build_derived_user_columns() -> dict[str, Column]:
    """Return the ``dim_users`` columns derived from a user's profile and three feed summaries."""

    def nullable_flag(count_column: str, condition: Column) -> Column:
        return F.when(F.col(count_column).isNotNull(), condition)

    status = F.col("latest_kyc.value")
    return {
        "kyc_status": status,
        "has_kyc_approved": nullable_flag("kyc_rows", status.eqNullSafe(APPROVED)),
        "card_type": F.col("latest_card.value"),
        "has_card_activated": nullable_flag(
            "card_rows", F.col("card_activated_at").isNotNull()
        ),
        "has_topup": nullable_flag(
            "total_transactions", F.col("first_transaction_at").isNotNull()
        ),
        "time_to_kyc_hours": hours_between("signup_at", "first_kyc_completed_at"),
        "time_kyc_to_card_hours": hours_between(
            "first_kyc_completed_at", "card_activated_at"
        ),
        "time_card_to_first_tx_hours": hours_between(
            "card_activated_at", "first_transaction_at"
        ),
    }


def fct_transactions(transactions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return every transaction with its calendar date and hour, followed by ``extra_columns``."""
    return transactions.withColumn(
        "amount_eur", F.col("amount_eur").cast("double")
    ).select(
        *TRANSACTIONS.columns,
        day_of("transaction_time").alias("transaction_date"),
        F.hour("transaction_time").alias("transaction_hour"),
        *extra_columns,
    )


def fct_funnel(events: DataFrame) -> DataFrame:
    """Return every funnel event without cleaning. Reading a null ``step_order`` fails the job."""
    null_step_error = F.raise_error(
        F.lit("fct_funnel: a funnel event has no step_order")
    )
    return events.select(*FUNNEL_EVENTS.columns).withColumn(
        "step_order", F.coalesce(F.col("step_order").cast("long"), null_step_error)
    )


def milestones_to_events(
    users: DataFrame, kyc: DataFrame, cards: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Build an event log in the funnel schema from the source tables instead of app tracking.

    Emits one event per signup, completed KYC check and card activation, and one for each user's
    first transaction. No source records the start of registration. Events with a null user id or
    timestamp are dropped.
    """

    def to_events(step: Step, df: DataFrame, time_column: str) -> DataFrame:
        return df.where(present("user_id", time_column)).select(
            "user_id",
            F.lit(step.order).cast("long").alias("step_order"),
            F.lit(step.name).alias("step_name"),
            F.col(time_column).alias("event_time"),
        )

    return union_by_name(
        [
            to_events(VIEWED_SIGNUP, users, "signup_at"),
            to_events(KYC_COMPLETED, kyc, "kyc_completed_at"),
            to_events(CARD_ACTIVATED, cards, "card_activated_at"),
            to_events(
                FIRST_TOPUP,
                summarize_transactions(transactions),
                "first_transaction_at",
            ),
        ]
    )
