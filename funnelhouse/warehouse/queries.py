"""Warehouse jobs that take a Spark session and a directory of landed tables.

Jobs that persist a table write it to ``output_dir`` (a new scratch directory by default) and return
the stored data. When rerun with the same directory, incremental jobs load only new files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.functions.money import sum_euros
from funnelhouse.sources.arrivals import FileArrivalTracker, build_loads
from funnelhouse.sources.feeds import (
    CARDS,
    FUNNEL_EVENTS,
    KYC,
    TRANSACTIONS,
    USERS,
    read_feed,
)
from funnelhouse.sources.scratch import new_scratch_dir
from funnelhouse.warehouse import live, models, store
from funnelhouse.warehouse.incremental import (
    FirstStepEvents,
    TransactionLedger,
    UserDimension,
)

# A historical load up to March 2025, then two half-month loads that each include a backfill.
LOADS = build_loads([date(2025, 3, 1), date(2025, 3, 16)])

_USER_FEEDS = (USERS, KYC, CARDS, TRANSACTIONS)


def _write_and_read_back(
    df: DataFrame, name: str, warehouse_dir: str | None
) -> DataFrame:
    warehouse_dir = warehouse_dir or new_scratch_dir(df.sparkSession, "warehouse")
    store.write_table(df, name, warehouse_dir)
    return store.read_table(df.sparkSession, name, warehouse_dir)


def build_dim_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the user dimension."""
    return _write_and_read_back(
        live.dim_users(spark, data_dir), "dim_users", output_dir
    )


def build_fct_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the transaction fact table."""
    return _write_and_read_back(
        live.fct_transactions(spark, data_dir), "fct_transactions", output_dir
    )


def build_fct_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the funnel fact table, sorted by user, step and time within each file."""
    return _write_and_read_back(
        live.fct_funnel(spark, data_dir), "fct_funnel", output_dir
    )


def milestones_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the source tables into an event log that can backfill or replace app tracking."""
    return models.milestones_to_events(
        *(read_feed(spark, data_dir, feed) for feed in _USER_FEEDS)
    )


def merge_dim_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each load into the stored user dimension and return its milestones and totals."""
    table_dir = output_dir or new_scratch_dir(spark, "dim_users")
    dimension = UserDimension(spark, table_dir)
    tracker = FileArrivalTracker(spark, data_dir, _USER_FEEDS, table_dir, LOADS)
    for load_number, tables in tracker.loads_after(dimension.table.version()):
        dimension.merge(load_number, *tables)
    return dimension.read().select(
        "user_id",
        "first_kyc_completed_at",
        "kyc_status",
        "card_activated_at",
        "card_type",
        "first_transaction_at",
        "total_transactions",
        "total_amount_eur",
        "last_load_date",
    )


def append_late_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each load to the transaction fact table and return totals and load range per date."""
    table_dir = output_dir or new_scratch_dir(spark, "fct_transactions")
    ledger = TransactionLedger(spark, table_dir)
    tracker = FileArrivalTracker(spark, data_dir, [TRANSACTIONS], table_dir, LOADS)
    for load_number, tables in tracker.loads_after(len(ledger.loads())):
        ledger.append(load_number, *tables)
    return (
        ledger.read()
        .groupBy("transaction_date")
        .agg(
            F.count("*").alias("row_count"),
            sum_euros().alias("total_amount_eur"),
            F.min("load_number").alias("first_load"),
            F.max("load_number").alias("last_load"),
        )
    )


def upsert_first_step_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each load into a stored table of the earliest event per user and step."""
    table_dir = output_dir or new_scratch_dir(spark, "first_steps")
    first_events = FirstStepEvents(spark, table_dir)
    tracker = FileArrivalTracker(spark, data_dir, [FUNNEL_EVENTS], table_dir, LOADS)
    for load_number, tables in tracker.loads_after(first_events.table.version()):
        first_events.upsert(load_number, *tables)
    return first_events.read()
