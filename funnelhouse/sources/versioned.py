"""A merge-on-read Parquet table that applies each numbered batch of changes exactly once.

Parquet cannot update rows in place, and rewriting a large table for every small load is too
expensive. The base data is therefore partitioned, for example by user bucket or month, with one
directory per partition. Each later batch is written to ``changes-<version>`` and is committed once
that directory is marked complete. Reads scan only the required partitions and merge in the changes.

Changes are periodically compacted into ``snapshot-<version>``. Compaction rewrites only partitions
with a significant number of changes relative to their size, and carries the other changes forward.

An interrupted write leaves a directory without a completion marker, which readers ignore and the
next attempt overwrites. Only one writer at a time is supported.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelhouse.functions.columns import coalesce_zero
from funnelhouse.operators.joins import make_id_filter, null_safe_join, union_by_name
from funnelhouse.sources.files import (
    is_complete,
    join_path,
    list_names,
    mark_complete,
    read_text,
    write_text,
)

_CHANGES, _SNAPSHOT = "changes", "snapshot"
_VERSION = "_version"
_DELETED = "_deleted"
_PART = "_part"
_FOLDER = "part"
_CARRIED, _HOLDERS = "carried", "parts.json"
_COMPACTION_RATIO = 0.1


def user_bucket(num_buckets: int = 32) -> Column:
    """Return a hash bucket partition expression for a table that is looked up by ``user_id``."""
    return F.pmod(F.xxhash64(F.col("user_id").cast("long")), F.lit(num_buckets))


def month_partition(time_column: str) -> Column:
    """Return a ``yyyyMM`` partition expression for a table that is looked up by time."""
    return F.year(time_column) * 100 + F.month(time_column)


class _VersionManifest(NamedTuple):
    """A version's files: the version storing each base partition, and the change directories."""

    holders: dict[int, int]
    changes: list[str]


class VersionedTable:
    """A stored table with sequential versions starting at 1; version 0 is empty.

    Args:
        spark: the session to read with.
        folder: the table's root directory.
        schema: the table schema, as a DDL string.
        key: the primary key columns, compared with null-safe equality. Without a key, the table is
            append-only.
        part: an integer partition expression. It must be determined by the key, if there is one,
            and must never change for the table. Defaults to a single partition.
        sort_by: the lookup column, by default the first key column. Files are sorted by it, so
            filters on it can skip most of the data using Parquet statistics.
        snapshot_every: the number of versions between snapshots.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str] = (),
        part: Column | None = None,
        sort_by: str | None = None,
        snapshot_every: int = 24,
    ):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.schema = StructType.fromDDL(schema)
        self._stored_schema = (
            f"{schema}, {_VERSION} long, {_DELETED} boolean, {_PART} long"
        )
        self._part = coalesce_zero(F.lit(part)).cast("long").alias(_PART)
        self._order = [sort_by] if sort_by else self.key[:1]
        self._snapshot_every = snapshot_every

    def version(self) -> int:
        """Return the latest committed version."""
        return self._last_complete(_CHANGES)

    def read(
        self, version: int | None = None, of_users: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of a committed version, by default the latest.

        With ``of_users``, the read is pruned to the partitions that those rows map to and filtered
        to their ``user_id`` values. Both are applied at the scan, so looking up a small batch does
        not shuffle the table.
        """
        base_versions, change_paths = self._layout(
            self.version() if version is None else version
        )
        if of_users is None or not (base_versions or change_paths):
            base = self._scan_parts(base_versions)
            changes = self._scan(change_paths)
        else:
            partitions = [
                p for (p,) in of_users.select(self._part).distinct().collect()
            ]
            base = self._scan_parts(
                {p: base_versions[p] for p in partitions if p in base_versions}
            )
            changes = self._scan(change_paths).where(F.col(_PART).isin(partitions))
            base, changes = map(make_id_filter(of_users, "user_id"), (base, changes))
        return self._live_rows(self._overlay(base, changes) if change_paths else base)

    def written_in(self, version: int) -> DataFrame:
        """Return the rows that a committed version inserted or updated."""
        return self._live_rows(self._scan([self._path(_CHANGES, version)]))

    def commit(
        self, version: int, rows: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``deleted``, then upsert ``rows`` (or append, if there is no key).

        Keys in ``rows`` must be unique. Committing an existing version is a no-op, so a load or
        micro-batch can be replayed. Skipping a version is an error.
        """
        current = self.version()
        if version < 1 or version > current + 1:
            raise ValueError(
                f"{self.folder} takes version {current + 1} next, not {version}"
            )
        if deleted is not None and not self.key:
            raise ValueError(
                f"{self.folder} has no key, so no rows can be deleted from it"
            )
        if version <= current:
            return

        changes = [
            rows.select(*self.schema.fieldNames()).withColumn(_DELETED, F.lit(False))
        ]
        if deleted is not None and version > 1:
            changes.append(deleted.select(*self.key).withColumn(_DELETED, F.lit(True)))
        data_cols = (F.col(field.name).cast(field.dataType) for field in self.schema)
        version_col = F.lit(version).cast("long").alias(_VERSION)
        stored = (
            union_by_name(changes)
            .select(*data_cols, version_col, _DELETED)
            .select("*", self._part)
        )

        path = self._path(_CHANGES, version)
        (self._write_parts if version == 1 else self._write_changes)(stored, path)
        mark_complete(self.spark, path)
        if version > 1 and version % self._snapshot_every == 0:
            self._snapshot(version)

    def obsolete_folders(self) -> list[str]:
        """List directories that a retention job can delete.

        Neither the latest two versions nor any future version needs them.
        """
        cutoff = self._last_complete(_SNAPSHOT, up_to=self.version() - 1)
        base_versions = self._layout(cutoff).holders
        in_use = {
            self._base_path(version): version for version in base_versions.values()
        }
        obsolete_paths = []
        for kind in (_CHANGES, _SNAPSHOT):
            for path in (
                self._path(kind, v) for v in self._versions(kind) if v < cutoff
            ):
                if path in in_use:
                    stale = (
                        p
                        for p in self._parts_in(path)
                        if base_versions.get(p) != in_use[path]
                    )
                    obsolete_paths += [join_path(path, f"{_FOLDER}={p}") for p in stale]
                else:
                    obsolete_paths.append(path)
        return obsolete_paths

    def _snapshot(self, version: int) -> None:
        base_versions, change_paths = self._layout(version)
        changes = self._scan(change_paths)
        path = self._path(_SNAPSHOT, version)
        change_counts = dict(changes.groupBy(_PART).count().collect())
        affected_base = self._scan_parts(
            {p: base_versions[p] for p in change_counts if p in base_versions}
        )
        base_counts = dict(affected_base.groupBy(_PART).count().collect())
        to_compact = [
            p
            for p, n in change_counts.items()
            if n >= _COMPACTION_RATIO * base_counts.get(p, 0)
        ]

        stale_base = self._scan_parts(
            {p: base_versions.pop(p) for p in to_compact if p in base_versions}
        )
        needs_compaction = F.col(_PART).isin(to_compact)
        self._write_parts(
            self._overlay(stale_base, changes.where(needs_compaction)), path
        )
        uncompacted = self._newest(changes.where(~needs_compaction)).hint(
            "rebalance", _PART
        )
        self._write_changes(uncompacted, join_path(path, _CARRIED))
        base_versions |= dict.fromkeys(self._parts_in(path), version)
        write_text(
            self.spark,
            join_path(path, _HOLDERS),
            json.dumps(sorted(base_versions.items())),
        )
        mark_complete(self.spark, path)

    def _layout(self, version: int) -> _VersionManifest:
        if snapshot := self._last_complete(_SNAPSHOT, up_to=version):
            path = self._path(_SNAPSHOT, snapshot)
            base_versions = dict(
                json.loads(read_text(self.spark, join_path(path, _HOLDERS)))
            )
            uncompacted_paths = [join_path(path, _CARRIED)]
        else:
            base_versions = dict.fromkeys(
                self._parts_in(self._base_path(1)) if version else [], 1
            )
            uncompacted_paths = []
        later_versions = range(max(snapshot, 1) + 1, version + 1)
        return _VersionManifest(
            base_versions,
            uncompacted_paths + [self._path(_CHANGES, v) for v in later_versions],
        )

    def _overlay(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        if self.key:
            base = null_safe_join(
                base, changes.select(*self.key), self.key, "left_anti"
            )
        return base.unionByName(self._newest(changes)).where(~F.col(_DELETED))

    def _newest(self, changes: DataFrame) -> DataFrame:
        if not self.key:
            return changes
        # A key has at most two rows per version, so the window partitions stay small.
        window = Window.partitionBy(*self.key).orderBy(F.desc(_VERSION), _DELETED)
        ranked = changes.withColumn("_rank", F.row_number().over(window))
        return ranked.where("_rank = 1").drop("_rank")

    def _write_parts(self, stored: DataFrame, path: str) -> None:
        rebalanced_df = stored.withColumn(_FOLDER, F.col(_PART)).hint(
            "rebalance", _FOLDER
        )
        sorted_df = rebalanced_df.sortWithinPartitions(_FOLDER, *self._order)
        writer = sorted_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(path, partitionBy=_FOLDER)

    def _write_changes(self, stored: DataFrame, path: str) -> None:
        stored.sortWithinPartitions(_PART, *self._order).write.mode(
            "overwrite"
        ).parquet(path)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        stored = self.spark.read.schema(self._stored_schema).parquet(*paths)
        return stored if paths else stored.limit(0)

    def _scan_parts(self, base_versions: dict[int, int]) -> DataFrame:
        return self._scan(
            [
                join_path(self._base_path(v), f"{_FOLDER}={p}")
                for p, v in base_versions.items()
            ]
        )

    def _live_rows(self, stored: DataFrame) -> DataFrame:
        return stored.where(~F.col(_DELETED)).select(*self.schema.fieldNames())

    def _parts_in(self, path: str) -> list[int]:
        names = list_names(self.spark, path, f"{_FOLDER}=*")
        return [int(name.partition("=")[2]) for name in names]

    def _base_path(self, version: int) -> str:
        return self._path(_CHANGES if version == 1 else _SNAPSHOT, version)

    def _path(self, kind: str, version: int) -> str:
        return join_path(self.folder, f"{kind}-{version:010d}")

    def _versions(self, kind: str) -> list[int]:
        entries = (name.partition("-") for name in list_names(self.spark, self.folder))
        return sorted(
            int(suffix)
            for prefix, _, suffix in entries
            if prefix == kind and suffix.isdigit()
        )

    def _last_complete(self, kind: str, up_to: float = float("inf")) -> int:
        for version in reversed(self._versions(kind)):
            if version <= up_to and is_complete(self.spark, self._path(kind, version)):
                return version
        return 0
