"""Forecast of daily user counts at each funnel step."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions.columns import coalesce_zero
from funnelhouse.functions.statistics import ratio
from funnelhouse.reports.volumes import daily_series


def funnel_volume_forecast(
    events: DataFrame, horizon_days: int = 28, half_life_days: float = 91
) -> DataFrame:
    """Forecast the last ``horizon_days`` from all earlier days, alongside the actual ``users``.

    The forecast is a linear trend multiplied by a day-of-week seasonal factor. Trend weights decay
    exponentially with a half-life of ``half_life_days``, and the slope is shrunk towards 0 to the
    extent that noise could explain it. The factor is the median ratio of actual to trend, making it
    robust to campaigns and outages. With no history, the forecast is 0.
    """
    step_window = Window.partitionBy("step_name")
    weekday_window = Window.partitionBy("step_name", F.dayofweek("event_date"))
    day_offset = F.col("days_ahead")
    known_users = F.col("known_users")
    trend = F.col("trend")
    weight = F.when(day_offset <= 0, F.pow(2.0, day_offset / half_life_days))

    def weighted_mean(value: Column) -> Column:
        return ratio(
            F.sum(weight * value).over(step_window), F.sum(weight).over(step_window)
        )

    x = day_offset - F.col("mean_day")
    y = known_users - F.col("mean_users")
    slope = F.col("slope")
    signal = weighted_mean((slope * x) ** 2) * (
        F.count(known_users).over(step_window) - 2
    )
    shrinkage_factor = F.greatest(
        1 - ratio(weighted_mean((y - slope * x) ** 2), signal), F.lit(0.0)
    )
    weekday_factor = F.percentile(ratio(known_users, trend), 0.5).over(weekday_window)
    days_ahead = horizon_days - F.datediff(
        F.max("event_date").over(step_window), "event_date"
    )
    return (
        daily_series(events)
        .withColumn("days_ahead", days_ahead)
        .withColumn("known_users", F.when(day_offset <= 0, F.col("users")))
        .withColumns(
            {
                "mean_day": weighted_mean(day_offset),
                "mean_users": weighted_mean(known_users),
            }
        )
        .withColumn(
            "slope", coalesce_zero(ratio(weighted_mean(x * y), weighted_mean(x * x)))
        )
        .withColumn(
            "trend",
            F.greatest(F.col("mean_users") + shrinkage_factor * slope * x, F.lit(0.0)),
        )
        .withColumn("forecast_users", trend * F.coalesce(weekday_factor, F.lit(1.0)))
        .where(day_offset > 0)
        .select("event_date", "step_name", "users", "forecast_users")
    )
