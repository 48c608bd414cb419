"""Streaming jobs for the transaction fact table and hourly spend aggregates."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelhouse.functions.money import sum_euros
from funnelhouse.functions.times import day_of, hour_start, start_of_month
from funnelhouse.sources.feeds import TRANSACTIONS
from funnelhouse.sources.versioned import VersionedTable, month_partition
from funnelhouse.streaming.job import StreamJob
from funnelhouse.warehouse.models import FCT_TRANSACTIONS_SCHEMA, fct_transactions


class TransactionFact(StreamJob):
    """Appends every transaction exactly once to ``fct_transactions``, with its ``load_date``.

    Output is partitioned by ``transaction_month``. Rows arrive roughly in time order, so no shuffle
    is needed, and each task keeps one file open per month, so no sort is needed. The stream runs in
    a cloned session unless ``spark.sql.maxConcurrentOutputFileWriters`` is already set.
    """

    def start(self, transactions: DataFrame) -> list[StreamingQuery]:
        fact = fct_transactions(transactions, "load_date")
        with_month = fact.withColumn(
            "transaction_month", start_of_month("transaction_date")
        )
        return [self._append_files(with_month, "fct_transactions", "transaction_month")]

    def read(self) -> DataFrame:
        schema = f"{FCT_TRANSACTIONS_SCHEMA}, load_date date, transaction_month date"
        return self._read_files("fct_transactions", schema)


class HourlySpend(StreamJob):
    """Maintains the count, total amount and maximum amount per hour and transaction type.

    Rows with a null timestamp, or loaded more than ``MAX_DAYS_LATE`` days after their transaction
    date, go to a quarantine table. Lateness is computed from the row itself, because a watermark
    would depend on arrival order and silently drop rows. The state is one small record per hour
    and type.
    """

    MAX_DAYS_LATE = 3

    @cached_property
    def totals(self) -> VersionedTable:
        """The hourly totals table, keyed by hour and transaction type."""
        schema = """
            hour_start timestamp_ntz, transaction_type string,
            transactions long, total_amount_eur double, max_amount_eur double
        """
        key = ["hour_start", "transaction_type"]
        return self._table("hourly_spend", schema, key, month_partition("hour_start"))

    def start(self, transactions: DataFrame) -> list[StreamingQuery]:
        days_late = F.datediff("load_date", day_of("transaction_time"))
        is_on_time = F.coalesce(days_late <= self.MAX_DAYS_LATE, F.lit(False))
        hourly_totals = (
            transactions.where(is_on_time)
            .groupBy(
                hour_start("transaction_time").alias("hour_start"), "transaction_type"
            )
            .agg(
                F.count("*").alias("transactions"),
                sum_euros().alias("total_amount_eur"),
                F.max("amount_eur").alias("max_amount_eur"),
            )
        )
        totals_query = self._upsert_aggregates(hourly_totals, self.totals)
        try:
            return [
                totals_query,
                self._append_files(transactions.where(~is_on_time), "set_aside"),
            ]
        except Exception:
            totals_query.stop()
            raise

    def read(self) -> DataFrame:
        return self.totals.read()

    def read_set_aside(self) -> DataFrame:
        """Return the quarantined rows, which are excluded from the totals."""
        return self._read_files("set_aside", TRANSACTIONS.landed_schema.toDDL())
