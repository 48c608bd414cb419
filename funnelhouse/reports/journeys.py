"""User journey reports based on the observed order of onboarding steps."""

from collections.abc import Mapping
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.domain import FIRST_TOPUP, STEPS, TRANSITIONS, VIEWED_SIGNUP, Step
from funnelhouse.functions.columns import present
from funnelhouse.functions.statistics import percent
from funnelhouse.functions.steps import (
    first_time_per_step,
    is_funnel_step,
    is_step,
    explode_steps,
    step_number,
)
from funnelhouse.functions.times import hours_between
from funnelhouse.operators.ordered import lead, last_non_null, over_time
from funnelhouse.operators.skew import HotKeys, find_hot_keys
from funnelhouse.sources.scratch import materialize


def _filter_valid_step_events(events: DataFrame) -> DataFrame:
    return events.where(is_funnel_step() & present("user_id", "event_time"))


def ordered_funnel(
    events: DataFrame, max_duration: timedelta = timedelta(days=30)
) -> DataFrame:
    """Count users who reach each step in order within ``max_duration`` of their first signup view.

    A step is reached at its earliest event at or after the time the previous step was reached. A
    single sort of each user's events finds all five timestamps. Hot user keys have too many events
    to sort in one task, so they use a salted join per step instead.
    """
    step_events = _filter_valid_step_events(events).select(
        "user_id", "step_name", "event_time"
    )
    start_time = F.col(VIEWED_SIGNUP.time_column)
    if hot_keys := find_hot_keys(step_events, ["user_id"]):
        hot_events = materialize(step_events.where(hot_keys.is_hot()).distinct())
        non_hot_progress = _compute_progress_with_window(
            step_events.where(~hot_keys.is_hot()), max_duration
        )
        progress = non_hot_progress.unionByName(
            _compute_progress_with_joins(hot_events, hot_keys, max_duration)
        )
    else:
        progress = _compute_progress_with_window(step_events, max_duration)

    def build_metrics(step: Step) -> dict[str, Column]:
        user_count = F.count(step.time_column)
        return {
            "users": user_count,
            "pct_of_first": percent(user_count, F.count(start_time)),
            "avg_hours_from_first": F.avg(hours_between(start_time, step.time_column)),
        }

    return progress.agg(explode_steps(build_metrics))


def _compute_progress_with_window(
    events: DataFrame, max_duration: timedelta
) -> DataFrame:
    """Compute each step's timestamp as a running minimum over events following the previous step."""
    user_window = Window.partitionBy("user_id").orderBy("event_time", "step")
    event_time = F.col("event_time")
    start_column = VIEWED_SIGNUP.time_column

    def get_earliest_time(condition: Column) -> Column:
        return F.min(F.when(condition, event_time)).over(
            user_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    events = events.withColumn("step", step_number())
    events = events.withColumn(
        start_column, get_earliest_time(F.col("step") == VIEWED_SIGNUP.order)
    )
    for transition in TRANSITIONS:
        is_in_order = (F.col("step") == transition.end.order) & present(
            transition.start.time_column
        )
        is_in_time_range = event_time <= F.col(start_column) + F.lit(max_duration)
        events = events.withColumn(
            transition.end.time_column,
            get_earliest_time(is_in_order & is_in_time_range),
        )
    return events.groupBy("user_id").agg(
        *(F.min(s.time_column).alias(s.time_column) for s in STEPS)
    )


def _compute_progress_with_joins(
    events: DataFrame, hot_keys: HotKeys, max_duration: timedelta
) -> DataFrame:
    start_column = VIEWED_SIGNUP.time_column
    signup_views = events.where(is_step(VIEWED_SIGNUP))
    progress = signup_views.groupBy("user_id").agg(
        F.min("event_time").alias(start_column)
    )
    for transition in TRANSITIONS:
        candidates = events.where(is_step(transition.end)).select(
            "user_id", "event_time"
        )
        candidates, salted_progress, join_keys = hot_keys.split(candidates, progress)
        deadline = F.col(start_column) + F.lit(max_duration)
        is_in_time_range = F.col("event_time").between(
            F.col(transition.start.time_column), deadline
        )
        progress = (
            salted_progress.join(candidates, join_keys, "left")
            .groupBy(*progress.columns)
            .agg(
                F.min(F.when(is_in_time_range, F.col("event_time"))).alias(
                    transition.end.time_column
                )
            )
        )
    return progress


def compute_funnel_paths(events: DataFrame) -> DataFrame:
    """Compute the user count and mean hours per path, such as ``VIEWED_SIGNUP>KYC_COMPLETED``.

    A path lists a user's distinct steps ordered by first event time, with ties broken by step number.
    """
    visits = F.array(
        *(
            F.struct(
                F.col(step.time_column).alias("time"),
                F.lit(step.order).alias("order"),
                F.lit(step.name).alias("name"),
            )
            for step in STEPS
        )
    )
    sorted_visits = F.sort_array(
        F.filter(visits, lambda visit: visit["time"].isNotNull())
    )
    time_columns = [step.time_column for step in STEPS]
    # Five steps yield at most 325 paths, so an unpartitioned window is safe.
    total_users = F.sum("users").over(Window.partitionBy())
    return (
        _filter_valid_step_events(events)
        .groupBy("user_id")
        .agg(*first_time_per_step())
        .groupBy(sorted_visits["name"].alias("steps"))
        .agg(
            F.count("*").alias("users"),
            F.avg(
                hours_between(F.least(*time_columns), F.greatest(*time_columns))
            ).alias("avg_hours"),
        )
        .select(
            F.array_join("steps", ">").alias("path"),
            F.size("steps").alias("path_length"),
            "users",
            percent("users", total_users).alias("pct_of_users"),
            "avg_hours",
        )
    )


def count_step_transitions(events: DataFrame) -> DataFrame:
    """Count transitions between steps, up to each user's first top-up.

    Returns ``from_step``, ``to_step`` and ``moves``. A retry is a self-transition, and ``to_step``
    is null for a user's last event. Duplicate events are counted once.
    """
    step_events = _filter_valid_step_events(events)
    visits = step_events.select(
        "user_id", "event_time", step_number().alias("from_step")
    ).distinct()
    transitions = over_time(
        visits,
        find_hot_keys(step_events, ["user_id"]),
        ["event_time", "from_step"],
        to_step=lead("from_step"),
        finished=last_non_null(F.when(F.col("from_step") == FIRST_TOPUP.order, True)),
    )
    return (
        transitions.where(F.col("finished").isNull())
        .groupBy("from_step", "to_step")
        .agg(F.count("*").alias("moves"))
    )


def completion_chance(events: DataFrame) -> DataFrame:
    """Return the probability of an eventual top-up from each step with outgoing transitions.

    Observed transitions are modeled as an absorbing Markov chain that ends in a top-up or an exit.
    Spark aggregates them into at most 24 counts, and the small linear system is solved on the driver.
    """
    transition_counts = {
        (row.from_step, row.to_step): row.moves
        for row in count_step_transitions(events).collect()
    }
    transient_steps = STEPS[:-1]
    outgoing_counts = {
        step: sum(
            count
            for (source, _), count in transition_counts.items()
            if source == step.order
        )
        for step in transient_steps
    }
    transition_probs = {
        pair: count / outgoing_counts[STEPS[pair[0] - 1]]
        for pair, count in transition_counts.items()
    }
    absorption_probs = _compute_absorption_probabilities(transition_probs)

    def build_metrics(step: Step) -> dict[str, object]:
        return {
            "moves": F.lit(outgoing_counts[step]).cast("long"),
            "exit_share": transition_probs.get((step.order, None), 0.0),
            "completion_chance": absorption_probs[step.order],
        }

    one_row = events.sparkSession.range(1, numPartitions=1)
    return one_row.select(explode_steps(build_metrics, transient_steps)).where(
        F.col("moves") > 0
    )


def _compute_absorption_probabilities(
    transition_probs: Mapping[tuple[int, int | None], float],
) -> dict[int, float]:
    # Every observed journey ends, so each step can reach an absorbing state and a solution exists.
    states = [step.order for step in STEPS[:-1]]
    transient_matrix = np.array(
        [
            [transition_probs.get((source, target), 0.0) for target in states]
            for source in states
        ]
    )
    topup_probs = np.array(
        [transition_probs.get((source, FIRST_TOPUP.order), 0.0) for source in states]
    )
    absorption_probs = np.linalg.solve(
        np.eye(len(states)) - transient_matrix, topup_probs
    )
    return dict(zip(states, absorption_probs.clip(0, 1).tolist(), strict=True))
