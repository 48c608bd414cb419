"""Export the raw tables to CSV and profile the exported data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampNTZType

from funnelhouse.functions.columns import explode_rows, coalesce_zero
from funnelhouse.operators.joins import union_by_name
from funnelhouse.sources.csv_export import read_export, write_export
from funnelhouse.sources.feeds import RawTables


def export_raw_tables(raw: RawTables, csv_dir: str) -> RawTables:
    """Write all five feeds to CSV, replacing the previous export, and read them back."""
    write_export(raw, csv_dir)
    return read_export(raw.users.sparkSession, csv_dir)


def column_profile(raw: RawTables) -> DataFrame:
    """Profile each table in a single pass, for source-to-target reconciliation.

    Returns one row per table and column with row and null counts. String columns also report their
    total length in code points, and timestamp columns their minimum and maximum.
    """

    def profile_column(table: str, field: StructField) -> dict[str, object]:
        is_string = isinstance(field.dataType, StringType)
        is_timestamp = isinstance(field.dataType, TimestampNTZType)
        return {
            "table_name": table,
            "column_name": field.name,
            "row_count": F.count("*"),
            "null_count": F.count("*") - F.count(field.name),
            "total_chars": (
                coalesce_zero(F.sum(F.length(field.name))) if is_string else None
            ),
            "earliest": F.min(field.name) if is_timestamp else None,
            "latest": F.max(field.name) if is_timestamp else None,
        }

    return union_by_name(
        df.agg(explode_rows(profile_column(feed.table, field) for field in feed.schema))
        for feed, df in raw.by_feed()
    )
