"""Publish the tables for the ten dashboard charts from a stored warehouse."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.concurrency import run_concurrently
from funnelhouse.functions.columns import coalesce_zero
from funnelhouse.operators.joins import union_by_name
from funnelhouse.reports import (
    activation,
    amounts,
    engagement,
    funnel,
    kyc,
    spend,
    volumes,
)
from funnelhouse.sources.files import join_path
from funnelhouse.sources.runs import RunStore
from funnelhouse.warehouse.store import read_warehouse


class Chart(NamedTuple):
    """A chart definition: its source table, report function and control total column."""

    source_table: str
    report: Callable[[DataFrame], DataFrame]
    control_column: str


CHARTS = {
    "event_funnel": Chart("fct_funnel", funnel.event_funnel, "users"),
    "step_durations": Chart("fct_funnel", funnel.step_durations, "avg_hours"),
    "daily_funnel": Chart("fct_funnel", volumes.daily_funnel, "viewed_signup"),
    "user_funnel": Chart("dim_users", funnel.user_funnel, "users"),
    "activation_by_country": Chart(
        "dim_users", partial(activation.ranked_rates, segment="country"), "activated"
    ),
    "activation_by_device": Chart(
        "dim_users", partial(activation.ranked_rates, segment="device"), "activated"
    ),
    "kyc_duration_histogram": Chart("dim_users", kyc.duration_histogram, "users"),
    "transaction_type_share": Chart(
        "fct_transactions", spend.type_share, "transactions"
    ),
    "category_amount_box": Chart("fct_transactions", amounts.category_boxes, "n"),
    "monthly_active_users": Chart(
        "fct_transactions", engagement.monthly_active_users, "active_users"
    ),
}


def publish_dashboard(
    spark: SparkSession, warehouse_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Replace all chart tables in a single run and return the published tables."""
    tables = read_warehouse(spark, warehouse_dir).by_name()

    def write_chart_table(name: str, run_dir: str) -> None:
        chart = CHARTS[name]
        chart.report(tables[chart.source_table]).write.parquet(join_path(run_dir, name))

    with RunStore(spark, output_dir).publishing() as run_dir:
        run_concurrently(
            spark, (partial(write_chart_table, name, run_dir) for name in CHARTS)
        )
    return read_dashboard(spark, output_dir)


def read_dashboard(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Read all chart tables from the latest completed run."""
    paths = RunStore(spark, output_dir).locate(CHARTS)
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def report_totals(published: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and control total for each published table."""
    return union_by_name(
        df.agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            coalesce_zero(F.sum(CHARTS[name].control_column))
            .cast("double")
            .alias("control_total"),
        )
        for name, df in published.items()
    )
