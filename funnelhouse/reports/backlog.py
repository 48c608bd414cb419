"""Daily snapshots of the number of users in each onboarding stage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.domain import STAGES, Stage
from funnelhouse.functions.columns import (
    as_column,
    explode_rows,
    coalesce_zero,
    present,
)
from funnelhouse.functions.statistics import ratio
from funnelhouse.functions.steps import explode_stages
from funnelhouse.functions.times import day_of
from funnelhouse.operators.calendar import calendar_window, fill_gaps


def backlog_by_day(dim_users: DataFrame) -> DataFrame:
    """Return the end-of-day user count, entries and mean days in stage for each day and stage.

    A user is in the highest stage reached so far and cannot reach any stage before signup. Each
    stage interval becomes an entry delta and an exit delta whose running totals give the backlog,
    which avoids exploding users into one row per day.
    """
    snapshot_date = F.col("snapshot_date")
    change = F.col("change")
    metrics = {
        "net": change,
        "entered": F.greatest(change, F.lit(0)),
        "net_since": change * F.unix_date("since").cast("long"),
    }
    aggregates = (
        coalesce_zero(F.sum(F.when(F.col("stage") == stage.order, value))).alias(
            f"{name}_{stage.order}"
        )
        for stage in STAGES
        for name, value in metrics.items()
    )
    daily_changes = _stage_changes(dim_users).groupBy(snapshot_date).agg(*aggregates)
    running_totals = {
        name: F.sum(name).over(calendar_window("snapshot_date"))
        for name in daily_changes.columns
        if name.startswith("net")
    }

    def build_metrics(stage: Stage) -> dict[str, Column]:
        user_count = F.col(f"net_{stage.order}")
        total_days_in_stage = user_count * F.unix_date(snapshot_date) - F.col(
            f"net_since_{stage.order}"
        )
        return {
            "users": user_count,
            "entered": F.col(f"entered_{stage.order}"),
            "avg_days_in_stage": ratio(total_days_in_stage, user_count),
        }

    snapshots = fill_gaps(daily_changes, "snapshot_date", "day").withColumns(
        running_totals
    )
    return snapshots.select(snapshot_date, explode_stages(build_metrics))


def _stage_changes(dim_users: DataFrame) -> DataFrame:
    """Emit a ``change`` of 1 on stage entry and -1 on exit, or 0 if the stage was already passed."""
    approved_at = F.when(F.col("has_kyc_approved"), F.col("first_kyc_completed_at"))
    entry_times = map(
        as_column,
        ("signup_at", approved_at, "card_activated_at", "first_transaction_at"),
    )
    entry_dates = [
        F.when(time.isNotNull(), day_of(F.greatest(time, "signup_at")))
        for time in entry_times
    ]
    stage_intervals = explode_rows(
        {
            "stage": stage.order,
            "since": entry_dates[index],
            "until": F.array_min(
                F.array(*entry_dates[index + 1 :]).cast("array<date>")
            ),
        }
        for index, stage in enumerate(STAGES)
    )
    start_date = F.col("since")
    end_date = F.col("until")
    is_valid_interval = F.coalesce(start_date < end_date, start_date.isNotNull())
    deltas = explode_rows(
        [
            {"snapshot_date": start_date, "change": is_valid_interval.cast("int")},
            {"snapshot_date": F.when(is_valid_interval, end_date), "change": -1},
        ]
    )
    return (
        dim_users.where(present("signup_at"))
        .select(stage_intervals)
        .select("stage", "since", deltas)
        .where(present("snapshot_date"))
    )
