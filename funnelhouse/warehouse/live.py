"""Warehouse tables computed on demand from the landed feeds, without being materialized.

This is cheaper for a single report, because Spark reads only the feeds and columns that it needs.
Materialize the warehouse when many reports share it.
"""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.sources.feeds import (
    CARDS,
    FUNNEL_EVENTS,
    KYC,
    TRANSACTIONS,
    USERS,
    read_feed,
    read_raw_tables,
)
from funnelhouse.warehouse import models


def warehouse(spark: SparkSession, data_dir: str) -> models.Warehouse:
    """Build all three warehouse tables."""
    return models.build_warehouse(read_raw_tables(spark, data_dir))


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five profile columns of ``dim_users``, for reports that need only those."""
    return read_feed(spark, data_dir, USERS).select(*USERS.columns)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension."""
    feeds = (USERS, KYC, CARDS, TRANSACTIONS)
    return models.dim_users(*(read_feed(spark, data_dir, feed) for feed in feeds))


def fct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction fact table."""
    return models.fct_transactions(read_feed(spark, data_dir, TRANSACTIONS))


def fct_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel fact table."""
    return models.fct_funnel(read_feed(spark, data_dir, FUNNEL_EVENTS))
