"""Onboarding funnel reports: user counts per step and durations between steps.

A user is counted at every step they have an event for, regardless of its timestamp or their other
steps. A later step can therefore have more users than an earlier one, and durations can be
negative. See ``journeys`` for order-sensitive reports.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.domain import SEGMENT_COLUMNS, TRANSITIONS, VIEWED_SIGNUP, Stage, Step
from funnelhouse.functions.columns import explode_rows, coalesce_zero, present
from funnelhouse.functions.money import sum_euros
from funnelhouse.functions.statistics import percent, ratio
from funnelhouse.functions.steps import (
    count_per_step,
    first_time_per_step,
    has_reached_stage,
    is_funnel_step,
    explode_stages,
    explode_steps,
    has_seen_step,
    steps_seen,
)
from funnelhouse.functions.times import (
    hours_between,
    start_of_month,
    calendar_months_between,
)
from funnelhouse.operators.quantiles import count_values, exact_quantiles


def _aggregate_steps_per_user(events: DataFrame) -> DataFrame:
    return events.where(is_funnel_step()).groupBy("user_id").agg(steps_seen())


def event_funnel(events: DataFrame) -> DataFrame:
    """Return distinct users per step and their percentage of the first step, always as five rows.

    ``users`` is null for a step with no events, and 0 for a step with only anonymous events.
    """

    def count_users(step: Step) -> Column:
        return F.sum(F.when(has_seen_step(step), present("user_id").cast("long")))

    def build_metrics(step: Step) -> dict[str, Column]:
        return {
            "users": count_users(step),
            "pct_of_first": percent(count_users(step), count_users(VIEWED_SIGNUP)),
        }

    return _aggregate_steps_per_user(events).agg(explode_steps(build_metrics))


def timelines(events: DataFrame) -> DataFrame:
    """Return each user's first timestamp at each step and the hours between adjacent steps.

    Events with a null user ID, step name or timestamp are ignored.
    """
    duration_columns = {
        transition.column: hours_between(
            transition.start.time_column, transition.end.time_column
        )
        for transition in TRANSITIONS
    }
    return (
        events.where(present("user_id", "step_name", "event_time"))
        .groupBy("user_id")
        .agg(*first_time_per_step())
        .withColumns(duration_columns)
    )


def step_durations(events: DataFrame) -> DataFrame:
    """Return the mean hours between adjacent steps for users who reached both.

    Transitions with no such users are omitted.
    """
    mean_durations = explode_rows(
        {
            "transition_order": transition.order,
            "transition": transition.label,
            "avg_hours": F.avg(transition.column),
        }
        for transition in TRANSITIONS
    )
    return timelines(events).agg(mean_durations).where(present("avg_hours"))


def compute_step_duration_medians(
    events: DataFrame, users: DataFrame, segments: Sequence[str] = ("country", "device")
) -> DataFrame:
    """Compute the mean and exact median hours between adjacent steps per non-null segment."""
    transition_rows = explode_rows(
        {"transition_order": transition.order, "hours": F.col(transition.column)}
        for transition in TRANSITIONS
    )
    segmented_users = users.where(present(*segments))
    durations = (
        timelines(events)
        .join(segmented_users, "user_id")
        .select(*segments, transition_rows)
    )
    keys = [*segments, "transition_order"]
    medians = exact_quantiles(
        count_values(durations, keys, "hours"), keys, {"median_hours": 0.5}
    )
    return medians.withColumnsRenamed({"n": "users", "mean": "avg_hours"})


def compute_dropoff_by_segment(
    events: DataFrame, users: DataFrame, segments: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Compute the funnel and per-step drop-off rate for each non-null value of each segment column."""
    previous_step_counts = {
        transition.end: F.col(transition.start.column) for transition in TRANSITIONS
    }

    def build_metrics(step: Step) -> dict[str, Column | None]:
        user_count = F.col(step.column)
        previous_count = previous_step_counts.get(step)
        return {
            "users": user_count,
            "pct_of_first": percent(user_count, VIEWED_SIGNUP.column),
            "dropoff_rate": (
                None
                if previous_count is None
                else ratio(previous_count - user_count, previous_count)
            ),
        }

    segment_rows = explode_rows(
        {"segment_kind": name, "segment": F.col(name)} for name in segments
    )
    return (
        users.join(_aggregate_steps_per_user(events), "user_id", "left")
        .select("*", segment_rows)
        .where(present("segment"))
        .groupBy("segment_kind", "segment")
        .agg(*count_per_step())
        .select("segment_kind", "segment", explode_steps(build_metrics))
    )


def compute_cohort_conversion(events: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each monthly signup cohort's conversion to each step and its month-over-month change."""
    month_window = Window.partitionBy("step_order").orderBy("signup_month")
    is_consecutive = (
        calendar_months_between(
            F.lag("signup_month").over(month_window), "signup_month"
        )
        == 1
    )
    conversion_change = F.col("conversion") - F.lag("conversion").over(month_window)

    def build_metrics(step: Step) -> dict[str, Column]:
        cohort_size = F.count("*")
        user_count = F.count_if(has_seen_step(step))
        return {
            "cohort_users": cohort_size,
            "users": user_count,
            "conversion": user_count / cohort_size,
        }

    return (
        users.where(present("signup_at"))
        .join(_aggregate_steps_per_user(events), "user_id", "left")
        .groupBy(start_of_month("signup_at").alias("signup_month"))
        .agg(explode_steps(build_metrics))
        .withColumn("conversion_change", F.when(is_consecutive, conversion_change))
    )


def _build_stage_aggregates(stage: Stage) -> dict[str, Column]:
    user_count = F.count_if(has_reached_stage(stage))
    return {"users": user_count, "pct_of_first": percent(user_count, F.count("*"))}


def user_funnel(dim_users: DataFrame) -> DataFrame:
    """Count users who reached signup, KYC approval, card activation and a first transaction.

    The result always has four rows. It is based on the source systems rather than app tracking, so
    it differs from the event funnel.
    """
    return dim_users.agg(explode_stages(_build_stage_aggregates))


def compute_stage_spend(
    dim_users: DataFrame, segment: str = "marketing_channel"
) -> DataFrame:
    """Compute the user funnel per non-null segment, with the lifetime spend of each stage's users."""

    def build_metrics(stage: Stage) -> dict[str, Column]:
        counts = _build_stage_aggregates(stage)
        total_spend = coalesce_zero(
            sum_euros(F.when(has_reached_stage(stage), F.col("total_amount_eur")))
        )
        return {
            **counts,
            "total_amount_eur": total_spend,
            "eur_per_user": ratio(total_spend, counts["users"]),
        }

    return (
        dim_users.where(present(segment))
        .groupBy(segment)
        .agg(explode_stages(build_metrics))
    )


def compute_milestone_durations(
    dim_users: DataFrame, segment: str = "marketing_channel"
) -> DataFrame:
    """Compute the mean, median and p90 of the three onboarding durations per non-null segment.

    Timestamps come from the source systems, so missing events and device clock skew have no effect.
    """
    duration_columns = {
        "Signup → KYC": "time_to_kyc_hours",
        "KYC → Card": "time_kyc_to_card_hours",
        "Card → First transaction": "time_card_to_first_tx_hours",
    }
    duration_rows = explode_rows(
        {"leg_order": order, "leg": label, "hours": F.col(column)}
        for order, (label, column) in enumerate(duration_columns.items(), start=1)
    )
    durations = dim_users.where(present(segment)).select(segment, duration_rows)
    keys = [segment, "leg_order", "leg"]
    probabilities = {"median_hours": 0.5, "p90_hours": 0.9}
    quantiles = exact_quantiles(
        count_values(durations, keys, "hours"), keys, probabilities
    )
    return quantiles.withColumnsRenamed({"n": "users", "mean": "avg_hours"})
