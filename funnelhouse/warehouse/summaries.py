"""Aggregate each activity feed to one row per user.

Feeds are aggregated before being joined to the user table. This keeps joins one-to-one and limits
skew: an account with a third of all transactions shuffles only one row per task. Every column is a
minimum, maximum or sum, so summaries of separate loads can be merged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.columns import coalesce_zero
from funnelhouse.functions.latest import latest_observation
from funnelhouse.functions.money import sum_euros


def _per_user(df: DataFrame, *aggregates: Column) -> DataFrame:
    return df.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(*aggregates)


def summarize_kyc(kyc: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each user's first KYC start, first completion, latest status and ``extra_aggs``.

    Completions count regardless of outcome.
    """
    return _per_user(
        kyc,
        F.min("kyc_started_at").alias("first_kyc_started_at"),
        F.min("kyc_completed_at").alias("first_kyc_completed_at"),
        latest_observation("kyc_status", "kyc_started_at").alias("latest_kyc"),
        F.count("*").alias("kyc_rows"),
        *extra_aggs,
    )


def summarize_cards(cards: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each user's first card activation, latest card type and ``extra_aggs``."""
    return _per_user(
        cards,
        F.min("card_activated_at").alias("card_activated_at"),
        latest_observation("card_type", "card_activated_at").alias("latest_card"),
        F.count("*").alias("card_rows"),
        *extra_aggs,
    )


def summarize_transactions(transactions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each user's first transaction time, count, total amount and ``extra_aggs``.

    Rows with a null timestamp are excluded from the count but included in the total amount.
    """
    return _per_user(transactions, *build_spend_aggregates(), *extra_aggs)


def build_spend_aggregates() -> list[Column]:
    """Build the aggregate expressions of :func:`summarize_transactions` for any grouping."""
    return [
        F.min("transaction_time").alias("first_transaction_at"),
        F.count("transaction_time").alias("total_transactions"),
        coalesce_zero(sum_euros()).alias("total_amount_eur"),
    ]


def merge_spend_aggregates(partial_df: DataFrame) -> DataFrame:
    """Merge partial results of :func:`build_spend_aggregates` into one row per user.

    The output matches :func:`summarize_transactions`.
    """
    return _per_user(
        partial_df,
        F.min("first_transaction_at").alias("first_transaction_at"),
        F.sum("total_transactions").alias("total_transactions"),
        sum_euros("total_amount_eur").alias("total_amount_eur"),
    )
