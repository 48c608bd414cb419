"""Lossless CSV export of the raw feeds, for data exchange between systems.

Every value survives the round trip, including whitespace, quotes, backslashes, line breaks and
microseconds. The one exception is the empty string, which is read back as null.
"""

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from funnelhouse.concurrency import run_concurrently
from funnelhouse.sources.feeds import FEEDS, Feed, RawTables
from funnelhouse.sources.files import join_path, list_names, touch

_MARKER_PREFIX = "_EXPORT-"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Fields may contain line breaks, so the files are not splittable on read. Cap their size instead.
_ROWS_PER_FILE = 2_000_000

# Spark formats doubles of this magnitude or larger in scientific notation.
_SCIENTIFIC_NOTATION_THRESHOLD = 1e7


class IncompleteExportError(RuntimeError):
    """An export is missing, or was interrupted while it was being written."""


def _format_as_string(field: StructField) -> Column:
    value = F.col(field.name)
    text = value.cast("string")
    if isinstance(field.dataType, DoubleType):
        as_decimal = F.when(
            F.abs(value) >= _SCIENTIFIC_NOTATION_THRESHOLD,
            value.try_cast("decimal(38,2)"),
        )
        text = F.coalesce(as_decimal.cast("string"), text)
    return text.alias(field.name)


def write_export(raw: RawTables, csv_dir: str) -> None:
    """Write each feed as CSV files with headers to ``<csv_dir>/<feed>``, overwriting old files.

    Each completed directory gets a marker file with this export's ID, so readers can distinguish a
    complete export from a mix of new, stale and partially written feeds.
    """
    spark = raw.users.sparkSession
    marker = f"{_MARKER_PREFIX}{uuid.uuid4().hex}"

    def write_feed_csv(feed: Feed, df: DataFrame) -> None:
        feed_dir = join_path(csv_dir, feed.name)
        (
            df.select(*map(_format_as_string, feed.schema))
            .write.mode("overwrite")
            .options(**_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_ROWS_PER_FILE)
            .csv(feed_dir)
        )
        touch(spark, join_path(feed_dir, marker))

    run_concurrently(
        spark, (partial(write_feed_csv, feed, df) for feed, df in raw.by_feed())
    )


def read_export(spark: SparkSession, csv_dir: str) -> RawTables:
    """Read a complete export. A header mismatch or malformed row fails the job that reads it."""
    feed_dirs = [join_path(csv_dir, feed.name) for feed in FEEDS]
    markers = [
        set(list_names(spark, feed_dir, f"{_MARKER_PREFIX}*")) for feed_dir in feed_dirs
    ]
    if not set.intersection(*markers):
        raise IncompleteExportError(
            f"{csv_dir} does not hold all five feeds of one export"
        )

    def read_feed_csv(feed: Feed, feed_dir: str) -> DataFrame:
        return (
            spark.read.schema(feed.schema)
            .options(
                **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
            )
            .csv(feed_dir)
        )

    return RawTables(*map(read_feed_csv, FEEDS, feed_dirs))
