"""Explore and drill-down entry points taking a Spark session and a directory of landed tables."""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.semantic import drill
from funnelhouse.semantic.views import FUNNEL_VIEW, TRANSACTIONS_VIEW, USERS_VIEW
from funnelhouse.warehouse import live
from funnelhouse.warehouse.store import register_warehouse


def user_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 35 user fields, including boolean flags and timeframes for each milestone."""
    return USERS_VIEW.dimensions(live.dim_users(spark, data_dir))


def transactions_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich transactions with timeframe dimensions and user profile attributes."""
    transactions = TRANSACTIONS_VIEW.dimensions(live.fct_transactions(spark, data_dir))
    return drill.join_facts_with_users(transactions, live.profiles(spark, data_dir))


def funnel_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich funnel events with timeframe dimensions and user profile attributes."""
    events = FUNNEL_VIEW.dimensions(live.fct_funnel(spark, data_dir))
    return drill.join_facts_with_users(events, live.profiles(spark, data_dir))


def users_with_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join users and their lifetime totals to transactions, keeping users without transactions."""
    profile_cols = ["user_id", "country", "marketing_channel"]
    transaction_cols = [
        "transaction_time",
        "amount_eur",
        "category",
        "transaction_type",
    ]
    lifetime_cols = ["total_transactions", "total_amount_eur"]
    users = live.dim_users(spark, data_dir).select(*profile_cols, *lifetime_cols)
    transactions = live.fct_transactions(spark, data_dir).select(
        "user_id", *transaction_cols
    )
    joined = drill.join_users_with_facts(users, transactions, "has_transaction")
    return joined.select(
        *profile_cols, "has_transaction", *transaction_cols, *lifetime_cols
    )


def users_with_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join users and their final KYC status to funnel events, keeping users without events."""
    users = live.dim_users(spark, data_dir).select(
        "user_id", "country", "device", "kyc_status"
    )
    return drill.join_users_with_facts(
        users, live.fct_funnel(spark, data_dir), "has_event"
    )


def preview_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-row preview of the transaction fact table."""
    return drill.preview(live.fct_transactions(spark, data_dir))
