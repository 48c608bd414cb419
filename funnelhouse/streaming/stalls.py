"""Detection of users who are stalled between two onboarding steps."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelhouse.domain import STEPS, TRANSITIONS
from funnelhouse.functions.columns import any_of, explode_rows, present
from funnelhouse.functions.steps import first_time_per_step
from funnelhouse.functions.times import day_of
from funnelhouse.sources.versioned import VersionedTable, user_bucket
from funnelhouse.streaming.job import StreamJob

_STEP_TIME_COLUMNS = [step.time_column for step in STEPS]


class StalledOnboarding(StreamJob):
    """Tracks the steps after which a user did not advance within the ``PATIENCE`` timeout.

    Timeouts are measured against the maximum event time across all users, so an inactive user
    stalls as other users' events arrive. When the user advances, the stall is retained with its
    ``resumed_at`` set. A late event can correct or retract a stall.
    """

    PATIENCE = timedelta(hours=72)

    @cached_property
    def clock(self) -> VersionedTable:
        """The maximum event time of each micro-batch."""
        return self._table("clock", "event_time timestamp_ntz")

    @cached_property
    def timelines(self) -> VersionedTable:
        """Each user's earliest timestamp per step, and the date of the latest of these."""
        time_fields = ", ".join(f"{name} timestamp_ntz" for name in _STEP_TIME_COLUMNS)
        schema = f"user_id long, {time_fields}, last_date date"
        return self._table("timelines", schema, ["user_id"], user_bucket())

    @cached_property
    def stalls(self) -> VersionedTable:
        """The stalls table, keyed by user and step."""
        schema = """
            user_id long, step_order long, step_name string,
            reached_at timestamp_ntz, resumed_at timestamp_ntz
        """
        return self._table("stalls", schema, ["user_id", "step_order"], user_bucket())

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        valid = events.where(present("event_time")).select(
            "user_id", "step_name", "event_time"
        )
        return [self._for_each_batch(valid, self._per_user, self._update)]

    def read(self) -> DataFrame:
        return self.stalls.read()

    def _per_user(self, events: DataFrame) -> DataFrame:
        max_event_time = F.max("event_time").alias("latest")
        return events.groupBy("user_id").agg(*first_time_per_step(), max_event_time)

    def _update(self, batch: DataFrame, version: int) -> None:
        self.clock.commit(version, batch.agg(F.max("latest").alias("event_time")))
        self.timelines.commit(version, self._merged_timelines(batch, version))

        cutoff = self._cutoff(version)
        prev_cutoff = self._cutoff(version - 1)
        start_times = (
            F.col(transition.start.time_column) for transition in TRANSITIONS
        )
        newly_overdue = any_of(
            (start >= prev_cutoff) & (start < cutoff) for start in start_times
        )
        # Redundant with the timestamp filter, but needed for Parquet to skip long-inactive users.
        is_recent = F.col("last_date") >= self._cutoff(version - 1, "date")
        timed_out = self.timelines.read(version - 1).where(is_recent & newly_overdue)
        updated = self.timelines.written_in(version)
        affected = updated.unionByName(timed_out.join(updated, "user_id", "left_anti"))
        stale_stalls = self.stalls.read(version - 1, of_users=updated)
        self.stalls.commit(
            version, self._stalls_of(affected, cutoff), deleted=stale_stalls
        )

    def _cutoff(self, version: int, data_type: str = "timestamp_ntz") -> Column:
        """Return the timeout cutoff as of ``version``. Steps reached before it are overdue."""
        cutoff = F.max("event_time") - F.lit(self.PATIENCE)
        return self.clock.read(version).agg(cutoff.cast(data_type)).scalar()

    def _merged_timelines(self, batch: DataFrame, version: int) -> DataFrame:
        new = batch.where(
            present("user_id") & any_of(map(present, _STEP_TIME_COLUMNS))
        ).alias("new")
        old = self.timelines.read(version - 1, of_users=new).alias("old")
        earliest = (
            F.least(f"new.{name}", f"old.{name}").alias(name)
            for name in _STEP_TIME_COLUMNS
        )
        merged = new.join(old, "user_id", "left").select("user_id", *earliest)
        return merged.withColumn("last_date", day_of(F.greatest(*_STEP_TIME_COLUMNS)))

    def _stalls_of(self, timelines: DataFrame, cutoff: Column) -> DataFrame:
        transition_rows = explode_rows(
            {
                "step_order": transition.start.order,
                "step_name": transition.start.name,
                "reached_at": F.col(transition.start.time_column),
                "resumed_at": F.col(transition.end.time_column),
            }
            for transition in TRANSITIONS
        )
        reached_at = F.col("reached_at")
        resumed_at = F.col("resumed_at")
        return (
            timelines.select("user_id", transition_rows)
            .where(reached_at < cutoff)
            .where(
                resumed_at.isNull() | (resumed_at > reached_at + F.lit(self.PATIENCE))
            )
        )
