"""Evaluation of onboarding A/B tests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.domain import STEPS, Step
from funnelhouse.functions.columns import present
from funnelhouse.functions.statistics import two_proportion_z
from funnelhouse.functions.steps import is_step, explode_steps

# Users are assigned when they view the signup page, so that step is not a conversion outcome.
_CONVERSION_STEPS = STEPS[1:]


def get_experiment_participants(assignments: DataFrame) -> DataFrame:
    """Deduplicate assignments to the earliest one per experiment and user.

    Users assigned to multiple arms saw mixed treatments and are excluded from that experiment.
    """
    return (
        assignments.where(present("user_id", "experiment", "arm", "assigned_at"))
        .groupBy("experiment", "user_id")
        .agg(
            F.min("arm").alias("arm"),
            F.max("arm").alias("other_arm"),
            F.min("assigned_at").alias("assigned_at"),
        )
        .where(F.col("arm") == F.col("other_arm"))
        .drop("other_arm")
    )


def compute_funnel_lift(
    assignments: DataFrame, events: DataFrame, control_arm: str = "control"
) -> DataFrame:
    """Compute each arm's conversion to steps 2 to 5, with lift and z-score against the control arm.

    A user converts if they have an event for the step at or after their assignment. Lift and z-score
    are null for the control arm and in experiments without one.
    """
    latest_step_times = (
        events.where(F.col("step_name").isin([step.name for step in _CONVERSION_STEPS]))
        .groupBy("user_id")
        .agg(
            *(
                F.max(F.when(is_step(step), F.col("event_time"))).alias(
                    step.time_column
                )
                for step in _CONVERSION_STEPS
            )
        )
    )

    def build_metrics(step: Step) -> dict[str, Column]:
        user_count = F.count("*")
        converted = F.count_if(F.col(step.time_column) >= F.col("assigned_at"))
        return {
            "users": user_count,
            "converted": converted,
            "conversion": converted / user_count,
        }

    def get_control_metric(metric: str) -> Column:
        is_control = F.col("arm") == control_arm
        step_window = Window.partitionBy("experiment", "step_order")
        return F.when(
            ~is_control, F.max(F.when(is_control, F.col(metric))).over(step_window)
        )

    z_score = two_proportion_z(
        F.col("converted"),
        F.col("users"),
        get_control_metric("converted"),
        get_control_metric("users"),
    )
    return (
        get_experiment_participants(assignments)
        .join(latest_step_times, "user_id", "left")
        .groupBy("experiment", "arm")
        .agg(explode_steps(build_metrics, _CONVERSION_STEPS))
        .drop("step_name")
        .withColumns(
            {
                "lift": F.col("conversion") - get_control_metric("conversion"),
                "z_score": z_score,
            }
        )
    )
