"""Parquet tables with atomic multi-table commits.

Spark writes every change to a new folder, and a small versioned JSON manifest lists the folders
that make up each table. Renaming the next manifest into place is the only step visible to readers,
so a job that fails at any point leaves the previous version intact.

Jobs within one application may commit concurrently. Separate applications may do so only if rename
fails when the destination exists, as on HDFS; elsewhere, run one writing application at a time.
"""

import json
import threading
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reachline.operators.frames import literal_table
from reachline.sources.folders import Folder
from reachline.sources.scratch import create_scratch_folder

_MANIFEST_DIR = "_manifests"
_COMMIT_LOCK = threading.Lock()


class MissingTableError(LookupError):
    """The table has never been written."""


class WriteConflictError(RuntimeError):
    """A concurrent job modified the same table first. Nothing was committed; retry the job."""


class Snapshot:
    """One version of all tables, plus the job metadata stored with them in ``properties``."""

    def __init__(
        self, warehouse: "Warehouse", version: int, tables: dict, properties: dict
    ):
        self.spark = warehouse.spark
        self.version = version
        self.properties = properties
        self._warehouse = warehouse
        self._tables = tables

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def folders(self, table: str) -> list[str]:
        """Return the table's data folders, oldest first."""
        return self._tables[table]["folders"] if table in self else []

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._tables[table]["schema"])

    def partition_column(self, table: str) -> str | None:
        return self._tables.get(table, {}).get("partition_by")

    def read(self, table: str, schema: str | StructType | None = None) -> DataFrame:
        """Read a table. If it is missing and ``schema`` is given, return an empty DataFrame."""
        if table in self:
            return self.read_folders(table, self.folders(table))
        if schema is None:
            raise MissingTableError(f"{table} is not in {self._warehouse.root.uri}")
        return literal_table(self.spark, [], schema)

    def read_folders(self, table: str, folders: Collection[str]) -> DataFrame:
        """Read only the given data folders of a table."""
        schema = self.schema(table)
        if not folders:
            return literal_table(self.spark, [], schema)
        base_path = self._warehouse.location(table)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{name}" for name in folders)).selectExpr(
            *schema.names
        )


class Transaction(Snapshot):
    """Staged writes that are committed together. A transaction reads its own uncommitted writes."""

    def __init__(self, start: Snapshot):
        super().__init__(
            start._warehouse, start.version, {**start._tables}, {**start.properties}
        )
        self.start = start

    @property
    def written_tables(self) -> list[str]:
        return [
            table for table in self if self.folders(table) != self.start.folders(table)
        ]

    def replace(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back from storage."""
        return self._write(table, rows, partition_by, kept=[])

    def append(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append ``rows`` to the table and return them as read back from storage."""
        return self._write(table, rows, partition_by, kept=self.folders(table))

    def replace_partitions(
        self, table: str, rows: DataFrame, column: str, values: Iterable[int | str]
    ) -> DataFrame:
        """Write ``rows``, overwriting only the listed partitions, and return the written rows."""
        partition_suffixes = tuple(f"/{column}={value}" for value in values)
        retained_folders = [
            name
            for name in self.folders(table)
            if not name.endswith(partition_suffixes)
        ]
        return self._write(table, rows, column, retained_folders)

    def _write(
        self, table: str, rows: DataFrame, partition_by: str | None, kept: list[str]
    ) -> DataFrame:
        schema = rows.schema.toNullable()
        if kept:
            existing_schema = self.schema(table).simpleString()
            if existing_schema != schema.simpleString():
                raise ValueError(
                    f"{table} holds {existing_schema}, not {schema.simpleString()}"
                )
            if partition_by != self.partition_column(table):
                raise ValueError(
                    f"{table} is partitioned by {self.partition_column(table)}"
                )
        new_folders = self._warehouse._write_folder(table, rows, partition_by)
        self._tables[table] = {
            "schema": schema.jsonValue(),
            "partition_by": partition_by,
            "folders": [*kept, *new_folders],
        }
        return self.read_folders(table, new_folders)

    def _manifest_after(self, latest: Snapshot) -> dict | None:
        """Build a manifest with these changes applied to ``latest``, or None if there are none."""
        tables = _compute_changes(self.start._tables, self._tables, latest._tables)
        properties = _compute_changes(
            self.start.properties, self.properties, latest.properties
        )
        if not tables and not properties:
            return None
        return {
            "tables": latest._tables | tables,
            "properties": latest.properties | properties,
        }


class Warehouse:
    """A collection of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._own_folders: set[str] = set()
        self._known_version = 0

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, by default the latest. Version 0 has no tables."""
        version = self._latest_version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, {}, {})
        return Snapshot(
            self,
            version,
            **json.loads(self.root.read_text(_get_manifest_path(version))),
        )

    def read(self, table: str, schema: str | StructType | None = None) -> DataFrame:
        """Read a table's latest version. Use one snapshot for consistent reads across tables."""
        return self.snapshot().read(table, schema)

    def location(self, table: str) -> str:
        """Return the base path that contains all versions of a table."""
        return self.root.path(_get_table_folder(table))

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block atomically on exit, or none of them if it raises."""
        changes = Transaction(self.snapshot())
        yield changes
        with _COMMIT_LOCK:
            self._publish(changes)

    def superseded(self, tables: Iterable[str], keep_versions: int = 1) -> list[str]:
        """List the overwritten or uncommitted folders that no retained version references."""
        if keep_versions < 1:
            raise ValueError("the latest version is always kept")
        latest = self._latest_version()
        snapshots = [
            self.snapshot(v)
            for v in range(max(latest - keep_versions, 0) + 1, latest + 1)
        ]
        unreferenced = []
        for table in tables:
            table_folder = _get_table_folder(table)
            referenced = {
                name.partition("/")[0]
                for snapshot in snapshots
                for name in snapshot.folders(table)
            }
            unreferenced += [
                f"{table_folder}/{name}"
                for name in self.root.list(table_folder)
                if name not in referenced
            ]
        return unreferenced

    def purge(self, tables: Iterable[str], keep_versions: int = 1) -> list[str]:
        """Delete superseded folders written by this instance. No job may be writing these tables.

        Folders from earlier runs are never deleted; their paths are returned to the caller.
        """
        skipped_paths = []
        for name in self.superseded(tables, keep_versions):
            if name in self._own_folders:
                self.root.remove(name)
                self._own_folders.discard(name)
            else:
                skipped_paths.append(self.root.path(name))
        return skipped_paths

    def _latest_version(self) -> int:
        version = self._known_version
        if version == 0:
            names = (
                name.removesuffix(".json") for name in self.root.list(_MANIFEST_DIR)
            )
            version = max((int(name) for name in names if name.isdigit()), default=0)
        while self.root.exists(_get_manifest_path(version + 1)):
            version += 1
        self._known_version = version
        return version

    def _write_folder(
        self, table: str, rows: DataFrame, partition_by: str | None
    ) -> list[str]:
        name = f"write_id=w{uuid4().hex}"
        folder = f"{_get_table_folder(table)}/{name}"
        self._own_folders.add(folder)
        rows.write.parquet(self.root.path(folder), partitionBy=partition_by)
        if partition_by is None:
            return [name]
        return [
            f"{name}/{p}"
            for p in self.root.list(folder)
            if p.startswith(f"{partition_by}=")
        ]

    def _publish(self, changes: Transaction) -> None:
        latest = self.snapshot()
        manifest = changes._manifest_after(latest)
        if manifest is None:
            return
        temp_path = f"{_MANIFEST_DIR}/draft-{uuid4().hex}"
        self.root.write_text(temp_path, json.dumps(manifest))
        if not self.root.rename(temp_path, _get_manifest_path(latest.version + 1)):
            self.root.remove(temp_path)
            raise WriteConflictError(
                f"version {latest.version + 1} was published by another job"
            )


def _compute_changes(start: dict, staged: dict, latest: dict) -> dict:
    changed = {
        name: value for name, value in staged.items() if value != start.get(name)
    }
    for name in changed:
        if latest.get(name) != start.get(name):
            raise WriteConflictError(f"{name} was changed by another job")
    return changed


def _get_manifest_path(version: int) -> str:
    return f"{_MANIFEST_DIR}/{version:012d}.json"


def _get_table_folder(table: str) -> str:
    return table.replace(".", "/")
