"""Purge dormant users from the stored warehouse.

A purge republishes all three tables without these users in a single run, so the change is atomic.
Earlier runs still contain their rows, and this library never deletes stored files: erasure is
complete only once the directories reported by the purge have been deleted.
"""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.functions.columns import coalesce_zero, present
from funnelhouse.functions.times import start_of_day, start_of_month
from funnelhouse.operators.joins import make_lookup_join, union_by_name
from funnelhouse.sources.runs import RunStore
from funnelhouse.sources.scratch import stage
from funnelhouse.warehouse.models import Warehouse
from funnelhouse.warehouse.store import read_warehouse, republish_warehouse

_LOG = logging.getLogger(__name__)
_TIME_COLUMN_BY_TABLE = {
    "dim_users": "signup_at",
    "fct_transactions": "transaction_time",
    "fct_funnel": "event_time",
}


class PurgeResult(NamedTuple):
    """Erased and retained row and user counts per table and month, plus obsolete runs to delete."""

    totals: DataFrame
    folders_to_remove: list[str]


def purge_dormant(spark: SparkSession, warehouse_dir: str, cutoff: date) -> PurgeResult:
    """Republish the warehouse without users whose last activity across tables predates ``cutoff``.

    This includes user IDs missing from ``dim_users``. All of a dormant user's rows are removed,
    even those with null timestamps. Users with no timestamps and rows with a null user ID are
    retained. An interrupted purge is safe to rerun and erases the same users. If no users are
    dormant, no run is written.
    """
    warehouse = read_warehouse(spark, warehouse_dir)
    before_df = after_df = stage(_summarize_activity(warehouse), "activity")
    dormant_df = stage(
        before_df.where(present("user_id"))
        .groupBy("user_id")
        .agg((F.max("last_seen_at") < start_of_day(cutoff)).alias("is_dormant"))
        .where("is_dormant"),
        "dormant",
    )
    if not dormant_df.isEmpty():
        flagged_dfs = map(make_lookup_join(dormant_df, ["user_id"]), warehouse)
        retained_dfs = (
            df.where(~present("is_dormant")).drop("is_dormant") for df in flagged_dfs
        )
        after_df = _summarize_activity(
            republish_warehouse(Warehouse(*retained_dfs), warehouse_dir)
        )

    if obsolete_dirs := RunStore(spark, warehouse_dir).obsolete_folders(keep=1):
        _LOG.warning(
            "Erased rows may remain until you remove: %s", ", ".join(obsolete_dirs)
        )
    return PurgeResult(
        _compute_purge_totals(before_df.join(dormant_df, "user_id"), after_df),
        obsolete_dirs,
    )


def _summarize_activity(warehouse: Warehouse) -> DataFrame:
    """Return the row count and latest timestamp per table, month and user."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        timestamps = F.array(
            *(column for column, dtype in df.dtypes if dtype == "timestamp_ntz")
        )
        return (
            df.groupBy(
                start_of_month(_TIME_COLUMN_BY_TABLE[name]).alias("month_start"),
                "user_id",
            )
            .agg(
                F.count("*").alias("rows"),
                F.max(F.array_max(timestamps)).alias("last_seen_at"),
            )
            .withColumn("table_name", F.lit(name))
        )

    return union_by_name(
        summarize_table(name, df) for name, df in warehouse.by_name().items()
    )


def _compute_purge_totals(erased_df: DataFrame, retained_df: DataFrame) -> DataFrame:
    aggs = []
    for outcome, condition in (
        ("erased", present("is_dormant")),
        ("kept", ~present("is_dormant")),
    ):
        aggs += [
            coalesce_zero(F.sum(F.when(condition, F.col("rows")))).alias(
                f"{outcome}_rows"
            ),
            F.count_if(condition & present("user_id")).alias(f"{outcome}_users"),
        ]
    return (
        union_by_name([erased_df, retained_df])
        .groupBy("table_name", "month_start")
        .agg(*aggs)
    )
