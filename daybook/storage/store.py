"""Versioned Parquet tables with atomic multi-table commits.

A load rewrites the table it reads, and a rollback must update customers and metrics atomically.
In-place overwrites are unsafe for both. Instead, Spark writes each change to a new directory, and
a small JSON manifest, published last, lists the directories that make up each table::

    <root>/_commits/0000000007.json
    <root>/dwh_customers/write=v7-5d41402a/part-....parquet
    <root>/transactions/write=v3-9e107d9d/partition_name=2024-03-01/part-....parquet

A job that stops before publishing has no visible effect. This module never modifies or deletes
files, so a DataFrame stays valid after later commits and earlier versions remain readable.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook.operators.frames import create_empty_df
from daybook.operators.keyed import dedupe_by_key, upsert_by_key
from daybook.schemas import LONG, build_schema
from daybook.session import run_concurrently
from daybook.storage.folders import Folder


@dataclass(frozen=True)
class Table:
    """A table definition. Partition values must be non-null dates, numbers or path-safe strings.

    ``gather`` is for writes that span many partitions: it adds a rebalance shuffle to avoid one
    small file per task and partition. ``sort_by`` sorts data within a partition, so filters on
    those columns can skip most of it. An unpartitioned table may have a unique ``key``; rows in its
    ``recent`` delta table then supersede older rows through merge-on-read (see ``upserts``).
    """

    name: str
    schema: StructType
    partition_by: str | None = None
    gather: bool = False
    sort_by: tuple[str, ...] = ()
    key: str | None = None

    @property
    def recent(self) -> Table:
        return Table(f"{self.name}_recent", build_schema(self.schema, written_in=LONG))


@dataclass(frozen=True)
class Change:
    """A pending change that drops the ``retired`` partitions (``None``: all data), then appends ``rows``."""

    table: Table
    rows: DataFrame | None
    retired: frozenset[str] | None


def append(table: Table, df: DataFrame) -> Change:
    return Change(table, df, frozenset())


def replace(
    table: Table, df: DataFrame | None, partitions: Iterable[object] | None = None
) -> Change:
    """Return a change that overwrites the table or the given partitions, even those with no rows in ``df``."""
    return Change(
        table, df, None if partitions is None else frozenset(map(str, partitions))
    )


def clear(table: Table, partitions: Iterable[object] | None = None) -> Change:
    return replace(table, None, partitions)


class TableStore:
    """A snapshot of the tables under ``root`` at the latest commit or an earlier ``version``.

    A store supports one writer at a time. A commit raises ``FileExistsError`` if another was
    published since the store was opened, because its rows were computed from a stale snapshot.
    Simultaneous commits are detected only on file systems where rename never overwrites, such as HDFS.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = Folder(spark, f"{self.root}/_commits")
        self.version = self._latest_version() if version is None else version
        manifest = (
            json.loads(self._commits.read_text(_commit_file_name(self.version)))
            if self.version
            else {}
        )
        self._folders: dict[str, list[str]] = manifest.get("tables", {})
        self.marks: Mapping[str, Any] = manifest.get("marks", {})

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> TableStore:
        """Open a store, raising if it has no commits, so a job cannot silently succeed on a mistyped path."""
        store = cls(spark, root)
        if not store.version:
            raise FileNotFoundError(f"Nothing has been stored in {root}")
        return store

    def has(self, table: Table) -> bool:
        return bool(self._folders.get(table.name))

    def read(
        self, table: Table, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read a table, pruning to ``partitions`` (if given) before listing files. A missing table reads as empty."""
        folders = self._folders.get(table.name, [])
        if partitions is not None:
            partition_values = set(map(str, partitions))
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partition_values
            ]
        if not folders:
            return create_empty_df(self.spark, table.schema)
        reader = self.spark.read.schema(table.schema)
        if table.partition_by:
            reader = reader.option("basePath", f"{self.root}/{table.name}")
        base_df = reader.parquet(*map(self._path_of, folders)).to(table.schema)
        if not self.has(table.recent):
            return base_df
        delta_df = self.read(table.recent)
        if len(self._folders[table.recent.name]) > 1:
            delta_df = dedupe_by_key(delta_df, [table.key], ["written_in"])
        return upsert_by_key(base_df, delta_df.drop("written_in"), [table.key])

    def write_sizes(self, table: Table) -> list[int]:
        """Return the size in bytes of each of the table's data directories."""
        return [
            Folder(self.spark, self._path_of(folder)).size()
            for folder in self._folders.get(table.name, [])
        ]

    def commit(self, *changes: Change, marks: Mapping[str, Any] | None = None) -> None:
        """Write all changes, then commit them atomically with ``marks``, the job's progress metadata."""
        written_folders = run_concurrently(
            self.spark, [partial(self._write, change) for change in changes]
        )
        folders = dict(self._folders)
        for change, added_folders in zip(changes, written_folders):
            previous_folders = (
                [] if change.retired is None else folders.get(change.table.name, [])
            )
            retained_folders = [
                folder
                for folder in previous_folders
                if _parse_partition_value(folder) not in change.retired
            ]
            folders[change.table.name] = retained_folders + added_folders
            if change.retired is None and self.has(change.table.recent):
                folders[change.table.recent.name] = []
        self._publish(folders, {**self.marks, **(marks or {})})

    def adopt(self, paths: Mapping[Table, str]) -> None:
        """Initialize unpartitioned tables from external Parquet data without copying or modifying it."""
        for table in paths:
            if table.partition_by or self.has(table):
                raise ValueError(f"{table.name} is partitioned or already has data")
        external_folders = {
            table.name: [Folder(self.spark, path).uri] for table, path in paths.items()
        }
        self._publish({**self._folders, **external_folders}, self.marks)

    def retired_folders(self) -> list[str]:
        """List directories from superseded or aborted writes, which a retention policy may expire.

        In-progress writes and external data registered with ``adopt`` are excluded.
        """
        active_folders = {
            folder for folders in self._folders.values() for folder in folders
        }
        active_parents = {folder.rpartition("/")[0] for folder in active_folders}
        candidates = []
        for table_name in self._folders:
            for write_dir in Folder(self.spark, f"{self.root}/{table_name}").names(
                "write=v*"
            ):
                folder = f"{table_name}/{write_dir}"
                if folder in active_parents:
                    candidates += [
                        f"{folder}/{name}"
                        for name in Folder(self.spark, f"{self.root}/{folder}").names(
                            "*=*"
                        )
                    ]
                elif (
                    int(write_dir.removeprefix("write=v").partition("-")[0])
                    <= self.version
                ):
                    candidates.append(folder)
        return [
            f"{self.root}/{folder}"
            for folder in candidates
            if folder not in active_folders
        ]

    def _latest_version(self) -> int:
        """Binary search the contiguous versions for the latest, to avoid listing a stream's large commit log."""

        def is_missing(version: int) -> bool:
            return not self._commits.has(_commit_file_name(version))

        upper_bound = next(
            2**exponent for exponent in count() if is_missing(2**exponent)
        )
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _path_of(self, folder: str) -> str:
        return folder if ":/" in folder else f"{self.root}/{folder}"

    def _write(self, change: Change) -> list[str]:
        if change.rows is None:
            return []
        table = change.table
        folder = f"{table.name}/write=v{self.version + 1}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{folder}"
        df = change.rows.selectExpr(*table.schema.names).to(table.schema)
        if not table.partition_by:
            df.write.parquet(path)
            # Keep empty streaming appends out of the manifest. Spark writes one file for an empty DataFrame.
            may_be_empty = (
                change.retired is not None
                and len(Folder(self.spark, path).names("part-*")) <= 1
            )
            return (
                []
                if may_be_empty
                and self.spark.read.schema(table.schema).parquet(path).isEmpty()
                else [folder]
            )
        if table.gather:
            # Unlike repartitioning, rebalancing splits a skewed partition across multiple tasks.
            df = df.hint("rebalance", table.partition_by)
        df = df.sortWithinPartitions(table.partition_by, *table.sort_by)
        df.write.partitionBy(table.partition_by).parquet(path)
        return [
            f"{folder}/{name}"
            for name in Folder(self.spark, path).names(f"{table.partition_by}=*")
        ]

    def _publish(self, folders: dict[str, list[str]], marks: Mapping[str, Any]) -> None:
        manifest_json = json.dumps({"tables": folders, "marks": marks}, indent=1)
        self._commits.publish_text(_commit_file_name(self.version + 1), manifest_json)
        self.version, self._folders, self.marks = self.version + 1, folders, marks


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
