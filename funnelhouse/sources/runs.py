"""Atomic publishing of multiple tables.

Each run writes to a new ``run-<number>`` directory and is published once that is marked complete.
Readers get each table from the latest complete run that wrote it, so failed or in-progress runs are
never visible and cannot corrupt earlier tables. Only one writer at a time is supported.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from funnelhouse.sources.files import is_complete, join_path, list_names, mark_complete


class IncompleteTableError(RuntimeError):
    """No complete run has written the table."""


class RunStore:
    """Manages the runs stored under one root directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield a new run's output directory, and publish its tables unless the block raises."""
        run_dir = self._path(max(self._started(), default=0) + 1)
        yield run_dir
        mark_complete(self.spark, run_dir)

    def published(self) -> Iterator[int]:
        """Iterate over the numbers of the complete runs, newest first."""
        runs = sorted(self._started(), reverse=True)
        return (run for run in runs if is_complete(self.spark, self._path(run)))

    def locate(self, tables: Iterable[str], as_of: int | None = None) -> dict[str, str]:
        """Resolve the path of each table as of the given run, by default the latest."""
        table_paths = dict.fromkeys(tables)
        for run in self.published():
            if as_of is None or run <= as_of:
                for table in table_paths.keys() & list_names(
                    self.spark, self._path(run)
                ):
                    table_paths[table] = table_paths[table] or join_path(
                        self._path(run), table
                    )
                if all(table_paths.values()):
                    return table_paths
        missing = ", ".join(table for table, path in table_paths.items() if not path)
        raise IncompleteTableError(f"{self.folder} holds no complete {missing}")

    def obsolete_folders(self, keep: int = 2) -> list[str]:
        """List old run directories that a retention job can delete.

        These contain none of any table's latest ``keep`` versions.
        """
        runs_by_table: dict[str, list[int]] = {}
        for run in self.published():
            for table in list_names(self.spark, self._path(run), "[!_.]*"):
                runs_by_table.setdefault(table, []).append(run)
        retained_runs = {run for runs in runs_by_table.values() for run in runs[:keep]}
        older_runs = (
            run
            for run in sorted(self._started())
            if run < max(retained_runs, default=0)
        )
        return [self._path(run) for run in older_runs if run not in retained_runs]

    def _started(self) -> list[int]:
        names = list_names(self.spark, self.folder, "run-*")
        suffixes = (name.removeprefix("run-") for name in names)
        return [int(suffix) for suffix in suffixes if suffix.isdigit()]

    def _path(self, run: int) -> str:
        return join_path(self.folder, f"run-{run:010d}")
