"""Warehouse tables that are loaded incrementally instead of being rebuilt.

Loads are numbered sequentially from 1. Write volume scales with the load size, not the table size.
Loads are idempotent, so the whole sequence can safely be replayed after an interruption.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.functions.columns import present
from funnelhouse.functions.money import round_to_cents
from funnelhouse.functions.steps import is_funnel_step, step_number
from funnelhouse.functions.times import start_of_month
from funnelhouse.operators.joins import union_by_name
from funnelhouse.sources.feeds import USERS
from funnelhouse.sources.files import is_complete, join_path, list_names, mark_complete
from funnelhouse.sources.folders import with_concurrent_writers
from funnelhouse.sources.versioned import VersionedTable, user_bucket
from funnelhouse.warehouse.models import (
    DIM_USERS_COLUMNS,
    DIM_USERS_SCHEMA,
    FCT_FUNNEL_SCHEMA,
    FCT_TRANSACTIONS_SCHEMA,
    build_derived_user_columns,
    fct_transactions,
)
from funnelhouse.warehouse.summaries import (
    summarize_cards,
    summarize_kyc,
    summarize_transactions,
)


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


class UserDimension:
    """``dim_users`` with ``last_load_date``, into which each load is merged.

    In addition to the dimension columns, each row stores the state needed for merging, such as the
    timestamps of the latest KYC status and card type. Activity that arrives before the user's
    profile is also stored, and becomes visible once the profile is loaded.
    """

    _OBSERVATION = "struct<undated: boolean, time: timestamp_ntz, value: string>"
    _SCHEMA = f"""
        {DIM_USERS_SCHEMA}, last_load_date date, has_profile boolean,
        latest_kyc {_OBSERVATION}, kyc_rows long, latest_card {_OBSERVATION}, card_rows long
    """
    # How to merge each column's incoming and existing values. Rules ignore a null on either side.
    _MERGE_RULES = {
        "profile": F.coalesce,
        "first_kyc_started_at": F.least,
        "first_kyc_completed_at": F.least,
        "latest_kyc": F.greatest,
        "kyc_rows": _null_safe_add,
        "card_activated_at": F.least,
        "latest_card": F.greatest,
        "card_rows": _null_safe_add,
        "first_transaction_at": F.least,
        "total_transactions": _null_safe_add,
        "total_amount_eur": lambda new, old: round_to_cents(_null_safe_add(new, old)),
        "last_load_date": F.greatest,
    }

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(
            spark, folder, self._SCHEMA, ["user_id"], user_bucket()
        )

    def merge(
        self,
        load_number: int,
        users: DataFrame,
        kyc: DataFrame,
        cards: DataFrame,
        transactions: DataFrame,
    ) -> None:
        """Upsert the users affected by a load. Input rows must have a ``load_date``."""
        if load_number <= self.table.version():
            return
        attributes = [name for name in USERS.columns if name != "user_id"]
        profile = F.struct(*attributes)
        last_load_date = F.max("load_date").alias("last_load_date")
        summaries = [
            users.where(present("user_id")).select(
                "user_id",
                profile.alias("profile"),
                F.col("load_date").alias("last_load_date"),
            ),
            summarize_kyc(kyc, last_load_date),
            summarize_cards(cards, last_load_date),
            summarize_transactions(transactions, last_load_date),
        ]
        # Each summary populates its own columns, so max() collapses them into one row per user.
        max_exprs = (F.max(name).alias(name) for name in self._MERGE_RULES)
        incoming = union_by_name(summaries).groupBy("user_id").agg(*max_exprs)
        user_ids = union_by_name(
            df.select("user_id") for df in (users, kyc, cards, transactions)
        )
        existing = self.table.read(of_users=user_ids).withColumn(
            "profile", F.when(F.col("has_profile"), profile)
        )
        merged = (
            incoming.alias("loaded")
            .join(existing.alias("stored"), "user_id", "left")
            .select(
                "user_id",
                *(
                    rule(F.col(f"loaded.{name}"), F.col(f"stored.{name}")).alias(name)
                    for name, rule in self._MERGE_RULES.items()
                ),
            )
            .select("*", "profile.*", F.col("profile").isNotNull().alias("has_profile"))
            .withColumns(build_derived_user_columns())
        )
        self.table.commit(load_number, merged)

    def read(self) -> DataFrame:
        """Return the dimension, equivalent to a full rebuild from all merged loads."""
        return (
            self.table.read()
            .where("has_profile")
            .select(*DIM_USERS_COLUMNS, "last_load_date")
        )


class FirstStepEvents:
    """Funnel events deduplicated to the earliest per user and step, regardless of arrival order."""

    _SCHEMA = f"{FCT_FUNNEL_SCHEMA}, load_date date"
    _KEY = ("user_id", "step_order")

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(
            spark, folder, self._SCHEMA, self._KEY, user_bucket()
        )

    def upsert(self, load_number: int, events: DataFrame) -> None:
        """Insert new (user, step) keys and update those for which an earlier event arrives."""
        if load_number <= self.table.version():
            return
        sort_key = F.struct("event_time", "load_date")
        earliest = (
            events.where(is_funnel_step() & present("user_id", "event_time"))
            .groupBy("user_id", "step_name")
            .agg(F.min(sort_key).alias("loaded"))
            .withColumn("step_order", step_number().cast("long"))
        )
        existing = self.table.read(of_users=events).select(
            *self._KEY, sort_key.alias("stored")
        )
        upserts = (
            earliest.join(existing, list(self._KEY), "left")
            .where(F.col("stored").isNull() | (F.col("loaded") < F.col("stored")))
            .select(*self._KEY, "step_name", "loaded.*")
        )
        self.table.commit(load_number, upserts)

    def read(self) -> DataFrame:
        """Return the earliest events, each with the ``load_date`` on which it first arrived."""
        return self.table.read()


class TransactionLedger:
    """Append-only ``fct_transactions``, partitioned by month and load number.

    A load writes only ``transaction_month=<month>/load_number=<number>`` for the months it has rows
    in. Late rows therefore go to their transaction month without rewriting existing files, and a
    retry overwrites its own partitions instead of duplicating rows. Rows arrive roughly in time
    order, so a task sees few months and keeps a file open for each, avoiding a shuffle or sort.
    """

    _SCHEMA = f"{FCT_TRANSACTIONS_SCHEMA}, load_date date, transaction_month date, load_number int"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._receipts = join_path(folder, "_loads")

    def append(self, load_number: int, transactions: DataFrame) -> None:
        """Append a load unless it is already committed. Input rows must have a ``load_date``."""
        marker_path = join_path(self._receipts, str(load_number))
        if is_complete(self.spark, marker_path):
            return
        fact = (
            fct_transactions(transactions, "load_date")
            .withColumn("transaction_month", start_of_month("transaction_date"))
            .withColumn("load_number", F.lit(load_number))
        )
        (
            with_concurrent_writers(fact)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("transaction_month", "load_number")
            .parquet(self.folder)
        )
        mark_complete(self.spark, marker_path)

    def loads(self) -> list[int]:
        """Return the committed load numbers in ascending order."""
        return sorted(
            int(name)
            for name in list_names(self.spark, self._receipts)
            if is_complete(self.spark, join_path(self._receipts, name))
        )

    def read(self) -> DataFrame:
        """Read all committed loads. Filters on ``transaction_month`` prune partitions."""
        fact = self.spark.read.schema(self._SCHEMA).parquet(self.folder)
        return fact.where(F.col("load_number").isin(self.loads()))
