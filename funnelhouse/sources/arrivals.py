"""Split landed tables into numbered incremental loads, so a job ingests every row exactly once.

Each file listing records the new files before any of them is loaded. A load therefore contains the
same rows when it is retried after a restart, and files that arrive later form a new load,
regardless of their ``load_date``.
"""

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.operators.joins import union_by_name
from funnelhouse.sources.feeds import Feed
from funnelhouse.sources.files import join_path
from funnelhouse.sources.versioned import VersionedTable


class Load(NamedTuple):
    """A load covering ``load_date`` in ``[first_day, end_day)``; None means unbounded."""

    number: int
    first_day: date | None
    end_day: date | None

    def of(self, landed_df: DataFrame) -> DataFrame:
        """Filter a landed table to this load's date range."""
        if self.first_day is not None:
            landed_df = landed_df.where(F.col("load_date") >= self.first_day)
        if self.end_day is not None:
            landed_df = landed_df.where(F.col("load_date") < self.end_day)
        return landed_df


def build_loads(days: Sequence[date]) -> list[Load]:
    """Build an initial load of everything before the first day, then one starting on each day."""
    bounds = [None, *sorted(days), None]
    return [
        Load(number, *span) for number, span in enumerate(pairwise(bounds), start=1)
    ]


class FileArrivalTracker:
    """Tracks which feed files in ``data_dir`` the job in ``job_folder`` has discovered.

    Files from the first listing are split into ``first_loads``. New files may be added, but a
    change in a known file's size is an error, because its earlier rows are already counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        feeds: Sequence[Feed],
        job_folder: str,
        first_loads: Sequence[Load] = (Load(1, None, None),),
    ):
        self._spark = spark
        self._tables = {
            feed.table: join_path(data_dir, f"{feed.table}.parquet") for feed in feeds
        }
        self._feeds = feeds
        self._first_loads = first_loads
        schema = "table string, file string, bytes long"
        self._visits = VersionedTable(spark, join_path(job_folder, "_arrivals"), schema)

    def loads_after(self, num_applied: int) -> Iterator[tuple[int, list[DataFrame]]]:
        """Yield the number and per-feed DataFrames of each load after the first ``num_applied``."""
        self._record_new_files()
        schedule = [(1, load) for load in self._first_loads]
        for version in range(2, self._visits.version() + 1):
            schedule.append((version, Load(len(schedule) + 1, None, None)))
        for version, load in schedule[num_applied:]:
            # This collects only file metadata, which Spark lists on the driver for any scan anyway.
            files = self._visits.written_in(version).collect()
            yield load.number, [
                load.of(self._read(feed, files)) for feed in self._feeds
            ]

    def _record_new_files(self) -> None:
        files_df = union_by_name(
            self._spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
                F.lit(table).alias("table"),
                F.substring_index("path", f"/{table}.parquet", -1).alias("file"),
                F.col("length").alias("bytes"),
            )
            for table, path in self._tables.items()
        )
        if version := self._visits.version():
            known_df = self._visits.read()
            files_df = files_df.join(known_df, files_df.columns, "left_anti")
            if modified_file := files_df.join(
                known_df, ["table", "file"], "left_semi"
            ).first():
                path = self._tables[modified_file.table] + modified_file.file
                raise ValueError(
                    f"{path} has changed since it was loaded; land new files instead"
                )
            if files_df.isEmpty():
                return
        self._visits.commit(version + 1, files_df)

    def _read(self, feed: Feed, files: Sequence) -> DataFrame:
        root = self._tables[feed.table]
        paths = [root + row.file for row in files if row.table == feed.table]
        reader = self._spark.read.schema(feed.landed_schema)
        return (reader if paths == [root] else reader.option("basePath", root)).parquet(
            *paths
        )
