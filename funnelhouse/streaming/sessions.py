"""Sessionization of funnel events."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelhouse.functions.columns import present
from funnelhouse.functions.steps import step_number
from funnelhouse.functions.times import day_of, time_bucket
from funnelhouse.sources.versioned import VersionedTable, user_bucket
from funnelhouse.streaming.job import StreamJob


class OnboardingSessions(StreamJob):
    """Maintains each user's sessions: event sequences with no inactivity longer than ``GAP``.

    Spark's ``session_window`` emits a session only after the watermark has finalized it. This job
    writes the latest session immediately, and an event that is months late can still extend a
    session or merge two. A micro-batch rewrites only the sessions within ``GAP`` of its events.
    """

    GAP = timedelta(minutes=30)

    @cached_property
    def sessions(self) -> VersionedTable:
        """The sessions table, keyed by user and session start."""
        schema = """
            user_id long, session_start timestamp_ntz, session_end timestamp_ntz,
            events long, furthest_step int
        """
        return self._table(
            "sessions", schema, ["user_id", "session_start"], user_bucket()
        )

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        single_event_sessions = events.where(present("user_id", "event_time")).select(
            "user_id",
            F.col("event_time").alias("session_start"),
            F.col("event_time").alias("session_end"),
            F.lit(1).alias("events"),
            step_number().alias("furthest_step"),
        )
        return [self._for_each_batch(single_event_sessions, self._pieces, self._update)]

    def read(self) -> DataFrame:
        return self.sessions.read()

    def _pieces(self, batch: DataFrame) -> DataFrame:
        # A user's events in one GAP-wide time bucket always share a session. Pre-aggregating them
        # before the shuffle limits skew: at most 48 partial sessions to sort per user and day.
        return _merge_sessions(batch, time_bucket("session_start", self.GAP))

    def _update(self, partials: DataFrame, version: int) -> None:
        matched = self._within_reach(
            self.sessions.read(version - 1, of_users=partials), partials
        )
        self.sessions.commit(
            version, self._unite(partials.unionByName(matched)), deleted=matched
        )

    def _within_reach(self, existing: DataFrame, partials: DataFrame) -> DataFrame:
        """Return the existing sessions within ``GAP`` of a partial session.

        The range join is binned by day to avoid comparing against a user's entire history.
        """
        start = F.col("session_start")
        end = F.col("session_end")
        since = start - F.lit(self.GAP)
        until = end + F.lit(self.GAP)

        def explode_days(start_time: Column, end_time: Column) -> Column:
            days = F.sequence(
                F.unix_date(day_of(start_time)), F.unix_date(day_of(end_time))
            )
            return F.explode(days).alias("day")

        padded_ranges = partials.select(
            "user_id",
            explode_days(since, until),
            since.alias("since"),
            until.alias("until"),
        )
        return (
            existing.select("*", explode_days(start, end))
            .join(padded_ranges, ["user_id", "day"])
            .where((start <= F.col("until")) & (end >= F.col("since")))
            .select(*existing.columns)
            .distinct()
        )

    def _unite(self, partials: DataFrame) -> DataFrame:
        window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
        prev_max_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        numbered = partials.withColumn(
            "after_pause", F.col("session_start") > prev_max_end + F.lit(self.GAP)
        ).withColumn("session_no", F.count_if("after_pause").over(window))
        return _merge_sessions(numbered, F.col("session_no"))


def _merge_sessions(partials: DataFrame, group_key: Column) -> DataFrame:
    return (
        partials.groupBy("user_id", group_key.alias("_group"))
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            F.max("furthest_step").alias("furthest_step"),
        )
        .drop("_group")
    )
