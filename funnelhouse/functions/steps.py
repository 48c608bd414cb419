"""Column expressions for funnel events and user stages.

Events are matched on their exact ``step_name``. The ``step_order`` sent by the app is sometimes
inconsistent with the name, so it is ignored.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.domain import STAGES, STEP_NAMES, STEPS, Stage, Step
from funnelhouse.functions.columns import explode_rows, coalesce_zero

STEPS_SEEN = "steps_seen"


def is_step(step: Step) -> Column:
    """Check whether the event matches the given step."""
    return F.col("step_name") == step.name


def is_funnel_step() -> Column:
    """Check whether the event matches any of the five funnel steps."""
    return F.col("step_name").isin(*STEP_NAMES)


def step_number() -> Column:
    """Return the event's step number (1 to 5), or null for events outside the funnel."""
    return F.coalesce(*(F.when(is_step(step), step.order) for step in STEPS))


def steps_seen() -> Column:
    """Aggregate the steps in a group's events into an integer bitmask to keep the shuffle small.

    Grouping by user with this aggregate and then counting with :func:`has_seen_step` gives the
    distinct users per step, without the row expansion caused by multiple ``count_distinct`` calls.
    """
    step_bit = F.coalesce(*(F.when(is_step(step), 1 << step.order) for step in STEPS))
    return F.bit_or(step_bit).alias(STEPS_SEEN)


def has_seen_step(step: Step) -> Column:
    """Check whether the row's :func:`steps_seen` bitmask contains the step; never null."""
    return coalesce_zero(STEPS_SEEN).bitwiseAND(1 << step.order) != 0


def count_per_step() -> list[Column]:
    """Count the rows matching :func:`has_seen_step` for each step, aliased as ``step.column``."""
    return [F.count_if(has_seen_step(step)).alias(step.column) for step in STEPS]


def first_time_per_step() -> list[Column]:
    """Aggregate the earliest ``event_time`` for each step, aliased as ``step.time_column``."""
    return [
        F.min(F.when(is_step(step), F.col("event_time"))).alias(step.time_column)
        for step in STEPS
    ]


def explode_steps(
    get_columns: Callable[[Step], Mapping[str, object]], steps: Sequence[Step] = STEPS
) -> Column:
    """Explode into one row per step: ``step_order``, ``step_name`` and ``get_columns(step)``."""
    return explode_rows(
        {
            "step_order": F.lit(step.order).cast("long"),
            "step_name": step.name,
            **get_columns(step),
        }
        for step in steps
    )


def has_reached_stage(stage: Stage) -> Column:
    """Check whether a ``dim_users`` row has reached the stage; null means not reached."""
    return F.col(stage.flag) if stage.flag else F.lit(True)


def explode_stages(get_columns: Callable[[Stage], Mapping[str, object]]) -> Column:
    """Explode into one row per stage: ``stage_order``, ``stage`` and ``get_columns(stage)``."""
    return explode_rows(
        {"stage_order": stage.order, "stage": stage.label, **get_columns(stage)}
        for stage in STAGES
    )
