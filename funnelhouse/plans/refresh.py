"""Rebuild the warehouse from a CSV delivery and quarantine invalid lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.columns import coalesce_zero, present
from funnelhouse.functions.money import sum_euros
from funnelhouse.functions.times import start_of_month
from funnelhouse.operators.joins import union_by_name
from funnelhouse.sources.delivery import REJECTION_REASONS, Delivery
from funnelhouse.sources.files import join_path
from funnelhouse.warehouse.models import Warehouse
from funnelhouse.warehouse.store import rebuild_warehouse


def refresh_warehouse(
    delivery: Delivery, warehouse_dir: str, by_date: bool = False
) -> Warehouse:
    """Rebuild the three tables from the delivery's valid lines and return the stored warehouse."""
    raw = delivery.raw_tables()
    return rebuild_warehouse(raw, warehouse_dir, by_date=by_date, unique_users=False)


def write_quarantine(delivery: Delivery, output_dir: str) -> DataFrame:
    """Overwrite ``<output_dir>/quarantine`` with the rejected lines and read them back."""
    rejected = delivery.rejected()
    quarantine_dir = join_path(output_dir, "quarantine")
    rejected.write.mode("overwrite").parquet(quarantine_dir)
    return rejected.sparkSession.read.schema(rejected.schema).parquet(quarantine_dir)


def file_report(delivery: Delivery) -> DataFrame:
    """Return validation results for each file that has data lines.

    Includes total and accepted line counts, rejection counts by reason, and the number of the
    first rejected line.
    """
    return (
        delivery.checked()
        .groupBy("file_id", "feed")
        .agg(
            F.count("*").alias("data_lines"),
            F.count_if(~present("reason")).alias("accepted"),
            *(
                F.count_if(F.col("reason") == reason).alias(reason)
                for reason in REJECTION_REASONS
            ),
            F.min(F.when(present("reason"), F.col("line_no"))).alias("first_bad_line"),
        )
    )


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return row counts, user counts and amounts per table and month, for source reconciliation."""

    def aggregate_by_user_month(
        name: str, time_column: str, *metrics: Column
    ) -> DataFrame:
        return (
            warehouse.by_name()[name]
            .groupBy(start_of_month(time_column).alias("month_start"), "user_id")
            .agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                *metrics,
            )
        )

    def sum_amount(column: str) -> Column:
        return coalesce_zero(sum_euros(column)).alias("amount_eur")

    flags = {
        "approved": "has_kyc_approved",
        "activated": "has_card_activated",
        "topped_up": "has_topup",
    }
    flag_counts = (F.count_if(flag).alias(name) for name, flag in flags.items())
    user_totals = [
        aggregate_by_user_month(
            "dim_users", "signup_at", sum_amount("total_amount_eur"), *flag_counts
        ),
        aggregate_by_user_month(
            "fct_transactions", "transaction_time", sum_amount("amount_eur")
        ),
        aggregate_by_user_month("fct_funnel", "event_time"),
    ]
    return (
        union_by_name(user_totals)
        .groupBy("table_name", "month_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("user_id").alias("users"),
            sum_euros().alias("amount_eur"),
            *(F.sum(name).alias(name) for name in flags),
        )
    )
