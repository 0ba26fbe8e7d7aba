"""Parquet table store with atomic multi-table commits.

Spark commits one write at a time, but a load changes several tables. A run therefore writes to new
directories that readers cannot see, then publishes a manifest listing every table's directories.
An aborted run has no visible effect, and an already published run id can be skipped.

Tables use Spark's native ``partitionBy`` and partition pruning. Replacing a partition only removes
its old directory from the manifest. Files are never modified or deleted.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footprint_mart.runtime import (
    parquet_writer,
    scratch_dir,
    union_by_name,
    write_measured,
)
from footprint_mart.sources import files
from footprint_mart.sources.listings import ManifestLog

MAX_ROWS_PER_FILE = 5_000_000

# Spark's placeholder for a null partition value in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Each partitioned write gets a partition-style directory name so one scan can cover all writes.
_WRITE_DIR_PREFIX = "/write="


class MissingTableError(LookupError):
    """Raised when a required table does not exist in the store."""


@dataclass(frozen=True)
class Periods:
    """A set of days, weeks or months, held as string values of a low-cardinality column."""

    column: str
    values: tuple[str | None, ...]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Periods:
        """Collect the distinct periods in ``df``."""
        rows = (
            df.select(column).distinct().select(F.col(column).cast("string")).collect()
        )
        return cls(column, tuple(row[0] for row in rows))

    def condition(self, schema: StructType) -> Column:
        """Return a predicate that matches rows in these periods and never evaluates to null."""
        data_type = schema[self.column].dataType.simpleString()
        literals = ", ".join(
            f"CAST('{v}' AS {data_type})" for v in self.values if v is not None
        )
        in_clause = f"`{self.column}` IN ({literals})" if literals else "false"
        null_clause = "IS NULL OR" if None in self.values else "IS NOT NULL AND"
        return F.expr(f"`{self.column}` {null_clause} {in_clause}")


def materialize_with_periods(rows: DataFrame, column: str) -> tuple[DataFrame, Periods]:
    """Materialize ``rows`` as an intermediate table, collecting its periods in the same pass."""
    materialized_df, periods_json = write_measured(
        rows, f"to_json(collect_set(array(string(`{column}`))))"
    )
    return materialized_df, Periods(
        column, tuple(value for (value,) in json.loads(periods_json))
    )


def _parse_partition_values(folder: str) -> dict[str, str | None]:
    """Parse partition values from the path of a partitioned write or one of its subdirectories."""
    segments = folder.rpartition(_WRITE_DIR_PREFIX)[2].split("/")[1:]
    values = dict(segment.split("=") for segment in segments)
    return {
        column: None if v == _NULL_PARTITION else unquote(v)
        for column, v in values.items()
    }


def _schemas_from_json(schemas: dict[str, dict]) -> dict[str, StructType]:
    return {table: StructType.fromJson(schema) for table, schema in schemas.items()}


def _schemas_to_json(schemas: dict[str, StructType]) -> dict[str, dict]:
    return {table: schema.jsonValue() for table, schema in schemas.items()}


class Snapshot:
    """A consistent view of all tables at one published version."""

    def __init__(self, store: TableStore):
        self.spark = store.spark
        self.root = files.qualify_path(store.spark, store.root)
        self._listings = ManifestLog(self.spark, self.root)
        self.version = self._listings.latest()
        manifest = self._listings.read(self.version)
        # Maximum key per table, if a run recorded it, so the next run can avoid a scan.
        self.last_keys: dict[str, int] = manifest.get("last_keys", {})
        self.schemas = _schemas_from_json(manifest.get("schemas", {}))
        self._partitioning = _schemas_from_json(manifest.get("partitioning", {}))
        self._folders: dict[str, list[str]] = manifest.get("folders", {})

    def __contains__(self, table: str) -> bool:
        return table in self.schemas

    def read(self, table: str, periods: Periods | None = None) -> DataFrame:
        """Read a table, optionally filtered to the given periods."""
        df = self.read_with_partitions(table)
        if periods is not None:
            df = df.filter(periods.condition(df.schema))
        return df.select(*self.schemas[table].names)

    def read_with_partitions(self, table: str) -> DataFrame:
        """Read a table, appending any partition columns that are not in its schema."""
        return self._scan(table, self._folders_of(table))

    def partition_columns(self, table: str) -> list[str]:
        return self._partitioning.get(table, StructType()).names

    def is_partitioned(self, table: str) -> bool:
        """Return whether the whole table is partitioned; adopted files count as unpartitioned."""
        folders = self._folders_of(table)
        return table in self._partitioning and all(
            _WRITE_DIR_PREFIX in path for path in folders
        )

    def periods(self, table: str, column: str) -> Periods:
        """Return the values of ``column`` that have a partition directory."""
        leaf_dirs = (
            leaf
            for path in self._folders_of(table)
            for leaf in self._leaves(table, path)
        )
        return Periods(
            column, tuple({_parse_partition_values(leaf)[column] for leaf in leaf_dirs})
        )

    def unused_folders(self) -> list[str]:
        """List directories from aborted runs or replaced data, for a retention job to delete."""
        active_paths = {path for folders in self._folders.values() for path in folders}
        active_prefixes = {
            path.rsplit("/", levels)[0]
            for path in active_paths
            for levels in range(path.count("/") + 1)
        }

        def find_unused(parent: str) -> Iterable[str]:
            for name in files.list_names(self.spark, f"{self.root}/{parent}"):
                if (path := f"{parent}/{name}") not in active_prefixes:
                    yield f"{self.root}/{path}"
                elif path not in active_paths:
                    yield from find_unused(path)

        return [path for table in self.schemas for path in find_unused(table)]

    def _folders_of(self, table: str) -> list[str]:
        if table not in self:
            raise MissingTableError(f"{self.root} has no table {table}")
        return self._folders[table]

    def _path_of(self, folder: str) -> str:
        """Resolve a manifest path: managed paths are relative to the root, adopted ones are URIs."""
        return folder if ":" in folder else f"{self.root}/{folder}"

    def _leaves(self, table: str, folder: str) -> list[str]:
        """List the leaf partition directories at or below a manifest path."""
        remaining_columns = self.partition_columns(table)[
            len(_parse_partition_values(folder)) :
        ]
        if not remaining_columns:
            return [folder]
        names = files.list_names(self.spark, self._path_of(folder))
        children = [
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{remaining_columns[0]}=")
        ]
        return [leaf for child in children for leaf in self._leaves(table, child)]

    def _stored_schema(self, table: str) -> StructType:
        table_schema = self.schemas[table]
        partition_schema = self._partitioning.get(table, [])
        return StructType(
            [
                *table_schema,
                *(c for c in partition_schema if c.name not in table_schema.names),
            ]
        )

    def _scan(self, table: str, folders: Iterable[str]) -> DataFrame:
        schema = self._stored_schema(table)
        paths_by_base = defaultdict(list)
        for path in map(self._path_of, folders):
            paths_by_base[path.rpartition(_WRITE_DIR_PREFIX)[0]].append(path)
        scans = []
        for base_path, paths in paths_by_base.items():
            options = (
                {"basePath": base_path} if base_path else {"recursiveFileLookup": True}
            )
            reader = self.spark.read.schema(
                StructType([*schema]).add("write", "string")
            )
            scans.append(
                reader.options(**options).parquet(*paths).select(*schema.names)
            )
        return (
            union_by_name(scans)
            if scans
            else self.spark.range(0).select().to(schema).limit(0)
        )


class Run(Snapshot):
    """An open transaction. It reads its own writes; other readers see them after ``publish``."""

    def __init__(self, store: TableStore, run_id: str | None = None):
        super().__init__(store)
        self.run_id = run_id or uuid.uuid4().hex
        # A run with an explicit id records the versions it tried to publish, for retries to check.
        digest = hashlib.sha256(self.run_id.encode()).hexdigest()
        self._attempts = f"{self.root}/_runs/{digest}" if run_id else None

    @property
    def is_published(self) -> bool:
        """Whether this run id was already published when the run started."""
        attempted_versions = (
            map(int, files.list_names(self.spark, self._attempts))
            if self._attempts
            else ()
        )
        manifests = (
            self._listings.read(version)
            for version in attempted_versions
            if version <= self.version
        )
        return any(manifest["run_id"] == self.run_id for manifest in manifests)

    def create(
        self, table: str, schema: StructType, partition_schema: StructType | None = None
    ) -> None:
        """Create an empty table if it does not already exist."""
        self.schemas.setdefault(table, schema.toNullable())
        self._folders.setdefault(table, [])
        if partition_schema:
            self._partitioning.setdefault(table, partition_schema.toNullable())

    def adopt(self, table: str, path: str) -> None:
        """Register existing Parquet files with a table in place, without copying them."""
        self._folders_of(table).append(files.qualify_path(self.spark, path))
        self.last_keys.pop(table, None)

    def adopt_table(self, table: str, other: Snapshot) -> None:
        """Shallow-clone a table from another store, sharing its data files."""
        self._folders[table] = [*map(other._path_of, other._folders_of(table))]
        self.create(table, other.schemas[table], other._partitioning.get(table))

    def append(
        self,
        table: str,
        rows: DataFrame,
        *partition_by: str,
        watch: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Append rows to a table and return the written rows.

        A table's partition columns are fixed once set. ``watch`` can attach observed metrics to
        the write stage, where Spark counts a retried task only once.
        """
        self.create(
            table, rows.schema, StructType([rows.schema[name] for name in partition_by])
        )
        stored_schema = self._stored_schema(table)
        casts = (
            f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in stored_schema
        )
        rows, folder = rows.selectExpr(*casts), f"{table}/{uuid.uuid4().hex}"
        if partition_columns := self.partition_columns(table):
            # Rebalance to coalesce small partitions and split large ones across tasks.
            rows, folder = rows.hint("rebalance", *partition_columns), folder.replace(
                "/", _WRITE_DIR_PREFIX
            )
        writer = parquet_writer(watch(rows), MAX_ROWS_PER_FILE)
        writer.save(self._path_of(folder), partitionBy=partition_columns or None)
        self._folders[table] = [*self._folders[table], folder]
        self.last_keys.pop(table, None)
        return self._scan(table, [folder]).select(*self.schemas[table].names)

    def clear(self, table: str) -> None:
        """Truncate a table."""
        self._folders[table] = []

    def drop_periods(self, table: str, periods: Periods) -> None:
        """Drop the given partitions from a table. This is a metadata-only operation."""
        if table not in self or not periods.values:
            return
        if not self.is_partitioned(
            table
        ) or periods.column not in self.partition_columns(table):
            raise ValueError(f"{table} is not partitioned by {periods.column}")
        dropped_values = set(periods.values)
        retained_folders = []
        for folder in self._folders[table]:
            leaf_dirs = self._leaves(table, folder)
            retained_leaves = [
                f
                for f in leaf_dirs
                if _parse_partition_values(f)[periods.column] not in dropped_values
            ]
            retained_folders += (
                [folder]
                if leaf_dirs and retained_leaves == leaf_dirs
                else retained_leaves
            )
        self._folders[table] = retained_folders

    def replace(self, table: str, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite a table with ``rows`` and return the written rows."""
        self.clear(table)
        return self.append(table, rows, *partition_by)

    def replace_periods(
        self, table: str, rows: DataFrame, periods: Periods
    ) -> DataFrame:
        """Overwrite the given partitions with ``rows``, without reading or rewriting the others."""
        self.drop_periods(table, periods)
        return self.append(table, rows, periods.column)

    def publish(self) -> None:
        """Commit all changes atomically, making them visible to readers."""
        manifest = {
            "run_id": self.run_id,
            "last_keys": self.last_keys,
            "schemas": _schemas_to_json(self.schemas),
            "partitioning": _schemas_to_json(self._partitioning),
            "folders": self._folders,
        }
        if self._attempts:
            files.make_dir(self.spark, f"{self._attempts}/{self.version + 1}")
        self._listings.create(self.version + 1, manifest)


@dataclass(frozen=True)
class TableStore:
    """Tables stored under ``root``, which must be accessible to every executor."""

    spark: SparkSession
    root: str

    def latest_version(self) -> int:
        """Return the latest version, which equals the number of published runs."""
        return ManifestLog(self.spark, self.root).latest()

    def snapshot(self) -> Snapshot:
        return Snapshot(self)

    def read(self, table: str) -> DataFrame:
        """Read the latest published version of a table."""
        return self.snapshot().read(table)

    def begin(self, run_id: str | None = None) -> Run:
        return Run(self, run_id)

    def save(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows``, publish it and return the written rows."""
        run = self.begin()
        written_df = run.replace(table, rows)
        run.publish()
        return written_df


def scratch_store(spark: SparkSession) -> TableStore:
    """Create an empty store in a new scratch directory."""
    return TableStore(spark, scratch_dir(spark, "store"))
