"""Onboarding volume over time: distinct users per day and step."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.domain import Step
from funnelhouse.functions.columns import present
from funnelhouse.functions.statistics import percent
from funnelhouse.functions.steps import (
    count_per_step,
    is_funnel_step,
    explode_steps,
    has_seen_step,
    steps_seen,
)
from funnelhouse.functions.times import day_of
from funnelhouse.operators.calendar import fill_gaps


def _aggregate_steps_per_user_and_day(events: DataFrame) -> DataFrame:
    return events.groupBy(day_of("event_time").alias("event_date"), "user_id").agg(
        steps_seen()
    )


def _count_daily_users(events: DataFrame) -> DataFrame:
    # Null out the step of anonymous events so that they aren't counted but their dates are kept.
    timestamped = events.where(present("event_time"))
    masked = timestamped.withColumn(
        "step_name", F.when(present("user_id"), F.col("step_name"))
    )
    return (
        _aggregate_steps_per_user_and_day(masked)
        .groupBy("event_date")
        .agg(*count_per_step())
    )


def daily_funnel(events: DataFrame) -> DataFrame:
    """Count distinct users per day with one column per step, ignoring null step names."""
    return _count_daily_users(events.where(present("step_name")))


def daily_series(events: DataFrame) -> DataFrame:
    """Count distinct ``users`` per day and step, filling date gaps from the first to last event."""
    return (
        fill_gaps(_count_daily_users(events), "event_date", "day")
        .select("event_date", explode_steps(lambda step: {"users": F.col(step.column)}))
        .drop("step_order")
    )


def compute_trend_alerts(events: DataFrame, factor: float = 2) -> DataFrame:
    """Return daily users per step with a seven-day moving average and anomaly alerts.

    A day is a ``spike`` above ``factor`` times the mean of the previous seven days, and a ``drop``
    below that mean divided by ``factor``. Both columns are null until a full week is available.
    """
    step_window = Window.partitionBy("step_name").orderBy("event_date")
    day_number = F.row_number().over(step_window)
    user_count = F.col("users")
    rolling_7d_sum = F.sum(user_count).over(step_window.rowsBetween(-6, 0))
    prior_7d_sum = F.when(
        day_number > 7, F.sum(user_count).over(step_window.rowsBetween(-7, -1))
    )
    alert = F.when(7 * user_count > factor * prior_7d_sum, "spike").when(
        factor * 7 * user_count < prior_7d_sum, "drop"
    )
    return daily_series(events).withColumns(
        {"avg_7d": F.when(day_number >= 7, rolling_7d_sum / 7), "alert": alert}
    )


def compare_pre_post_launch(
    events: DataFrame,
    users: DataFrame,
    launch_date: date,
    days: int = 28,
    segment: str = "device",
) -> DataFrame:
    """Compare mean daily users per segment and step for the ``days`` before and after a launch.

    The post-launch period includes ``launch_date``.
    """
    start_date = launch_date - timedelta(days)
    end_date = launch_date + timedelta(days - 1)
    period_events = events.where(
        is_funnel_step() & day_of("event_time").between(start_date, end_date)
    )

    def build_metrics(step: Step) -> dict[str, Column]:
        pre_count = F.count_if(
            has_seen_step(step) & (F.col("event_date") < launch_date)
        )
        post_count = F.count_if(
            has_seen_step(step) & (F.col("event_date") >= launch_date)
        )
        return {
            "avg_before": pre_count / days,
            "avg_after": post_count / days,
            "change_pct": percent(post_count - pre_count, pre_count),
        }

    return (
        users.where(present(segment))
        .join(_aggregate_steps_per_user_and_day(period_events), "user_id", "left")
        .groupBy(segment)
        .agg(explode_steps(build_metrics))
    )
