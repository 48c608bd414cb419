"""Batch job entry points that take a Spark session and a landing directory.

Jobs write under ``output_dir``, which defaults to a new scratch directory, and return results read
back from that output.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.plans import codes, daily, dashboard, export, refresh
from funnelhouse.sources.arrivals import Load
from funnelhouse.sources.csv_lines import read_landed_lines
from funnelhouse.sources.delivery import Delivery
from funnelhouse.sources.feeds import RawTables, read_raw_tables
from funnelhouse.sources.files import join_path
from funnelhouse.sources.scratch import new_scratch_dir
from funnelhouse.warehouse.changes import get_user_changes
from funnelhouse.warehouse.retention import purge_dormant
from funnelhouse.warehouse.store import rebuild_warehouse


def load_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the CSV delivery into typed rows."""
    return Delivery(read_landed_lines(spark, data_dir)).accepted()


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the invalid lines of the CSV delivery with their rejection reasons."""
    delivery = Delivery(read_landed_lines(spark, data_dir))
    return refresh.write_quarantine(
        delivery, output_dir or new_scratch_dir(spark, "delivery")
    )


def delivery_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accepted and rejected line counts per delivered CSV file, for the data supplier."""
    return refresh.file_report(Delivery(read_landed_lines(spark, data_dir)))


def refresh_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from the CSV delivery, and return control totals per month."""
    delivery = Delivery(read_landed_lines(spark, data_dir))
    warehouse_dir = output_dir or new_scratch_dir(spark, "warehouse")
    return refresh.control_totals(refresh.refresh_warehouse(delivery, warehouse_dir))


def export_raw_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw tables to CSV and profile every column of the exported files."""
    csv_dir = output_dir or new_scratch_dir(spark, "export")
    exported = export.export_raw_tables(read_raw_tables(spark, data_dir), csv_dir)
    return export.column_profile(exported)


def daily_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw tables, rebuild the warehouse from the files, and summarise user activity."""
    output_dir = output_dir or new_scratch_dir(spark, "daily")
    warehouse = daily.daily_refresh(
        read_raw_tables(spark, data_dir),
        join_path(output_dir, "csv"),
        join_path(output_dir, "warehouse"),
        retry_delay=timedelta(0),
    )
    return daily.summarise_user_activity(warehouse)


def publish_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the warehouse, publish the ten dashboard tables, and return their control totals."""
    output_dir = output_dir or new_scratch_dir(spark, "dashboard")
    warehouse_dir = join_path(output_dir, "warehouse")
    rebuild_warehouse(read_raw_tables(spark, data_dir), warehouse_dir)
    published = dashboard.publish_dashboard(
        spark, warehouse_dir, join_path(output_dir, "reports")
    )
    return dashboard.report_totals(published)


def warehouse_change_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = date(2025, 3, 1),
) -> DataFrame:
    """Publish warehouse snapshots as of load date ``since`` and now, and return changed users."""
    warehouse_dir = output_dir or new_scratch_dir(spark, "warehouse")
    raw = read_raw_tables(spark, data_dir)
    previous = rebuild_warehouse(
        RawTables(*map(Load(1, None, since).of, raw)), warehouse_dir
    )
    current = rebuild_warehouse(raw, warehouse_dir)
    return get_user_changes(previous.dim_users, current.dim_users)


def purge_dormant_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 4, 1),
) -> DataFrame:
    """Build the warehouse, republish it without dormant users, and return the purge totals."""
    warehouse_dir = output_dir or new_scratch_dir(spark, "warehouse")
    rebuild_warehouse(read_raw_tables(spark, data_dir), warehouse_dir)
    return purge_dormant(spark, warehouse_dir, cutoff).totals


def standardize_raw_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw tables with standardized codes, and return the raw-to-clean value mapping."""
    output_dir = output_dir or new_scratch_dir(spark, "clean")
    return codes.standardize_codes(read_raw_tables(spark, data_dir), output_dir)
