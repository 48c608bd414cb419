"""Daily job: export the raw tables to CSV, then rebuild the warehouse from those files.

Both tasks fully overwrite their output, so the job is idempotent and safe to rerun after a partial
failure. An external scheduler is expected to trigger it each morning.
"""

import logging
import time
from collections.abc import Callable
from datetime import timedelta
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.columns import coalesce_zero
from funnelhouse.plans.export import export_raw_tables
from funnelhouse.sources.feeds import RawTables
from funnelhouse.warehouse.models import Warehouse
from funnelhouse.warehouse.store import rebuild_warehouse

log = logging.getLogger(__name__)

RETRY_DELAY = timedelta(minutes=10)

Result = TypeVar("Result")


def daily_refresh(
    raw: RawTables,
    csv_dir: str,
    warehouse_dir: str,
    by_date: bool = False,
    retry_delay: timedelta = RETRY_DELAY,
) -> Warehouse:
    """Export the raw tables, then refresh the warehouse, retrying each task once on failure.

    The refresh reads the files, not ``raw``, and starts only after all five feeds are exported.
    """
    exported = _retry_once(
        "export", retry_delay, lambda: export_raw_tables(raw, csv_dir)
    )
    return _retry_once(
        "refresh",
        retry_delay,
        lambda: rebuild_warehouse(exported, warehouse_dir, by_date),
    )


def _retry_once(name: str, delay: timedelta, task: Callable[[], Result]) -> Result:
    try:
        return task()
    except Exception:
        log.warning("%s failed; trying once more in %s", name, delay, exc_info=True)
    time.sleep(delay.total_seconds())
    return task()


def summarise_user_activity(warehouse: Warehouse) -> DataFrame:
    """Return each user's milestone timestamps, total spend and row counts in both fact tables."""

    def count_by_user(fact_df: DataFrame, alias: str) -> DataFrame:
        return fact_df.groupBy("user_id").agg(F.count("*").alias(alias))

    transaction_counts = count_by_user(warehouse.fct_transactions, "transaction_rows")
    event_counts = count_by_user(warehouse.fct_funnel, "funnel_rows")
    return (
        warehouse.dim_users.join(transaction_counts, "user_id", "left")
        .join(event_counts, "user_id", "left")
        .select(
            "user_id",
            "signup_at",
            "first_kyc_completed_at",
            "card_activated_at",
            "first_transaction_at",
            "total_amount_eur",
            coalesce_zero("transaction_rows").alias("transaction_rows"),
            coalesce_zero("funnel_rows").alias("funnel_rows"),
        )
    )
