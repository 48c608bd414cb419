"""Operators for time series with one row per day or month.

The row count is bounded by the date range regardless of the source data volume, so it is safe to
order such a series in an unpartitioned window.
"""

from typing import Literal

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def calendar_window(period_col: str) -> WindowSpec:
    """Return an unpartitioned window in time order. Use it only after aggregating by period."""
    return Window.orderBy(period_col)


def fill_gaps(
    series: DataFrame, period_col: str, grain: Literal["day", "month"]
) -> DataFrame:
    """Add rows for missing periods between the first and last, with 0 in every other column.

    ``series`` must have one row per non-null date in ``period_col``. Months are represented by
    their first day.
    """
    start = F.col(period_col)
    gap_end = F.date_sub(F.lead(start).over(calendar_window(period_col)), 1)
    periods = F.sequence(start, F.col("_until"), F.expr(f"INTERVAL 1 {grain}"))
    metric_cols = [name for name in series.columns if name != period_col]
    return (
        series.withColumn("_until", F.coalesce(gap_end, start))
        .select("*", F.posexplode(periods).alias("_offset", "_period"))
        .select(
            F.col("_period").alias(period_col),
            *(
                F.when(F.col("_offset") == 0, F.col(name)).otherwise(0).alias(name)
                for name in metric_cols
            ),
        )
    )
