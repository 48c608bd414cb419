"""Exact distinct user counts per period, updated incrementally from a stream.

Deduplication requires tracking every user in every period, and periods are never finalized. That
state would outgrow the executors' state stores, so it is stored in a table. A micro-batch reads
only the users and periods it contains, and writes only newly seen users and changed counts.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelhouse.functions.columns import coalesce_zero, present
from funnelhouse.functions.steps import is_funnel_step
from funnelhouse.functions.times import day_of, start_of_month
from funnelhouse.operators.joins import make_id_filter, null_safe_join, union_by_name
from funnelhouse.sources.versioned import VersionedTable, month_partition
from funnelhouse.streaming.job import StreamJob, collect_distinct_periods


def _insert_unseen_rows(
    seen: VersionedTable, batch: DataFrame, period_column: str, version: int
) -> DataFrame:
    """Insert and return the rows of a deduplicated batch that are not yet in ``seen``."""
    columns = seen.schema.fieldNames()
    incoming = batch.where(present("user_id")).select(*columns)
    in_periods = F.col(period_column).isin(
        collect_distinct_periods(batch, period_column)
    )
    existing = seen.read(version - 1, of_users=incoming).where(in_periods)
    seen.commit(version, incoming.join(existing, columns, "left_anti"))
    return seen.written_in(version)


def _increment_counts(
    counts: VersionedTable, increments: DataFrame, version: int
) -> None:
    """Add the increments to the stored counts for each key."""
    metrics = [name for name in counts.schema.fieldNames() if name not in counts.key]
    deltas = increments.groupBy(*counts.key).agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    existing = counts.read(version - 1).select(
        *counts.key, F.struct(*metrics).alias("stored")
    )
    totals = {
        name: coalesce_zero(name) + coalesce_zero(f"stored.{name}") for name in metrics
    }
    counts.commit(
        version,
        null_safe_join(deltas, existing, counts.key, "left").withColumns(totals),
    )


class DailyFunnel(StreamJob):
    """Counts events and distinct users per day and step. Late events count on their event date."""

    _GROUP = ("event_date", "step_name")

    @cached_property
    def seen(self) -> VersionedTable:
        """The deduplication table of users already counted for each day and step."""
        schema = "event_date date, step_name string, user_id long"
        partition = month_partition("event_date")
        return self._table("seen_users", schema, part=partition, sort_by="event_date")

    @cached_property
    def counts(self) -> VersionedTable:
        """The counts table, keyed by day and step."""
        schema = "event_date date, step_name string, events long, users long"
        return self._table("daily_funnel", schema, self._GROUP)

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        step_events = events.where(is_funnel_step() & present("event_time")).select(
            day_of("event_time").alias("event_date"), "step_name", "user_id"
        )

        def count_events_per_user(batch: DataFrame) -> DataFrame:
            return batch.groupBy(*self._GROUP, "user_id").agg(
                F.count("*").alias("events")
            )

        return [self._for_each_batch(step_events, count_events_per_user, self._count)]

    def read(self) -> DataFrame:
        return self.counts.read()

    def _count(self, batch: DataFrame, version: int) -> None:
        new_users = _insert_unseen_rows(self.seen, batch, "event_date", version)
        increments = [batch, new_users.withColumn("users", F.lit(1))]
        _increment_counts(self.counts, union_by_name(increments), version)


class MonthlyActiveUsers(StreamJob):
    """Counts distinct transacting users per month and marketing channel.

    The channel is looked up in a static user table when a user is first seen in a month. It is null
    for a user who is not in that table.
    """

    @cached_property
    def seen(self) -> VersionedTable:
        """The deduplication table of users already counted for each month."""
        schema = "transaction_month date, user_id long"
        partition = month_partition("transaction_month")
        return self._table("seen_users", schema, part=partition, sort_by="user_id")

    @cached_property
    def counts(self) -> VersionedTable:
        """The counts table, keyed by month and marketing channel."""
        schema = "transaction_month date, marketing_channel string, active_users long"
        return self._table(
            "active_users", schema, ["transaction_month", "marketing_channel"]
        )

    def start(self, transactions: DataFrame, users: DataFrame) -> list[StreamingQuery]:
        channels = users.select("user_id", "marketing_channel")

        def update_counts(batch: DataFrame, version: int) -> None:
            new_users = _insert_unseen_rows(
                self.seen, batch, "transaction_month", version
            )
            new_user_channels = make_id_filter(new_users, "user_id")(channels)
            enriched = new_users.join(new_user_channels, "user_id", "left")
            _increment_counts(
                self.counts, enriched.withColumn("active_users", F.lit(1)), version
            )

        activity = transactions.where(present("user_id", "transaction_time")).select(
            start_of_month("transaction_time").alias("transaction_month"), "user_id"
        )
        return [
            self._for_each_batch(
                activity, lambda batch: batch.distinct(), update_counts
            )
        ]

    def read(self) -> DataFrame:
        return self.counts.read()
