"""A warehouse of Parquet tables with atomic multi-table commits.

Plain Parquet supports neither multi-table transactions nor row-level updates. Every write therefore
goes to a new folder, and a job commits a release by adding a small JSON manifest that lists each
table's folders. Uncommitted writes are invisible to readers. Files are never overwritten or deleted.

A warehouse supports one writer at a time and any number of readers.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidyreel.operators.dedup import keep_latest
from tidyreel.operators.filters import build_key_pruning_filter
from tidyreel.session import run_concurrently
from tidyreel.sources.folders import Folder
from tidyreel.sources.scratch import new_scratch_path, materialize_to_parquet

DELETED_COLUMN = "_deleted"
_VERSION_COLUMN = "_version"
_FINISHED_BATCHES = "finished_batches"

# Parent folder for writes that are partitioned across several target tables.
_ROUTED = "routed"

# Once a table has this many folders, the next upsert compacts the newest ones before writing.
MAX_UPSERT_FOLDERS = 32


class MissingTableError(LookupError):
    """Raised when a requested table does not exist in the warehouse."""


class Release:
    """A point-in-time snapshot of a warehouse's tables and metadata.

    ``marks`` holds small metadata values, such as ID counters, that are committed with the tables.
    """

    def __init__(self, spark: SparkSession, root: str, contents: dict[str, Any]):
        self.spark = spark
        self.number: int = contents["number"]
        self.marks: dict[str, Any] = contents["marks"]
        self._root = root
        self._tables: dict[str, dict[str, Any]] = contents["tables"]

    def table_names(self) -> list[str]:
        """Return the sorted names of all tables."""
        return sorted(self._tables)

    def has_finished(self, batch: str) -> bool:
        """Return whether ``batch`` was marked as completed in this or an earlier release."""
        return batch in self.marks.get(_FINISHED_BATCHES, [])

    def folders(self, table: str) -> list[str]:
        """Return the paths of the Parquet folders that make up a table, oldest first."""
        return [f"{self._root}/{folder}" for folder in self._entry(table)["folders"]]

    def read(self, table: str, hidden: Sequence[StructField] = ()) -> DataFrame:
        """Return a table's current rows, including the ``hidden`` columns if it has no keys."""
        keys = self._entry(table)["keys"]
        schema = self._schema(table)
        folders = self.folders(table)
        if not keys:
            return self._scan(folders, StructType([*schema, *hidden]))
        # The first folder contains most rows, so only the later upserts are deduplicated by key.
        df = self._versions(table, folders[:1])
        if folders[1:]:
            upserts = self._versions(table, folders[1:])
            unchanged = df.join(upserts, keys, "left_anti")
            df = unchanged.unionByName(keep_latest(upserts, keys, [_VERSION_COLUMN]))
        return df.filter(~F.col(DELETED_COLUMN)).select(*schema.names)

    def last_written(
        self,
        table: str,
        matching: DataFrame | None = None,
        pruning_filter: Column | None = None,
    ) -> DataFrame:
        """Return the latest row for each key, including tombstones flagged by `DELETED_COLUMN`.

        ``matching`` is a materialized DataFrame of some or all key columns that restricts the
        result to those key values. Files are sorted by key, so the scan skips Parquet pages outside
        the value ranges of its first column. A custom ``pruning_filter`` replaces that range filter
        and must match a key's latest row whenever it matches an earlier version.
        """
        folders = self.folders(table)
        df = self._versions(table, folders)
        if matching is not None and folders:
            df = df.filter(
                build_key_pruning_filter(matching)
                if pruning_filter is None
                else pruning_filter
            )
            df = df.join(matching.distinct(), matching.columns, "left_semi")
        if len(folders) > 1:
            df = keep_latest(df, self._entry(table)["keys"], [_VERSION_COLUMN])
        return df.select(*self._schema(table).names, DELETED_COLUMN)

    def look_up(
        self, table: str, matching: DataFrame, pruning_filter: Column | None = None
    ) -> DataFrame:
        """Return the rows from `last_written`, excluding tombstones."""
        return (
            self.last_written(table, matching, pruning_filter)
            .filter(~F.col(DELETED_COLUMN))
            .drop(DELETED_COLUMN)
        )

    def _entry(self, table: str) -> dict[str, Any]:
        if table not in self._tables:
            raise MissingTableError(f"{self._root} has no table {table}")
        return self._tables[table]

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self._entry(table)["schema"])

    def _versions(self, table: str, folders: Sequence[str]) -> DataFrame:
        schema = (
            self._schema(table)
            .add(DELETED_COLUMN, "boolean")
            .add(_VERSION_COLUMN, "integer")
        )
        return self._scan(folders, schema)

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if folders:
            return self.spark.read.schema(schema).parquet(*folders)
        return self.spark.createDataFrame([], schema).limit(0)


class Draft(Release):
    """An uncommitted release. The job writing it can read its own writes."""

    def declare(
        self, table: str, schema: StructType | str, keys: Sequence[str] = ()
    ) -> None:
        """Create an empty table if it does not exist. Upserts require non-null ``keys`` columns.

        Adding keys to an existing table that has none rewrites the table once.
        """
        if table not in self._tables:
            self.reset(table, schema, keys)
        elif keys and not self._entry(table)["keys"]:
            df = self.read(table)
            self.reset(table, schema, keys)
            self.upsert(table, df.repartitionByRange(*keys))

    def reset(
        self, table: str, schema: StructType | str, keys: Sequence[str] = ()
    ) -> None:
        """Create an empty table, replacing any existing table of the same name."""
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self._tables[table] = {
            "schema": parsed_schema.jsonValue(),
            "keys": list(keys),
            "folders": [],
        }

    def replace(
        self, table: str, df: DataFrame, hidden: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the materialized rows.

        The ``hidden`` columns are written and returned, but excluded from the table's schema.
        """
        self.reset(
            table,
            StructType([field for field in df.schema if field.name not in hidden]),
        )
        return self._store(table, df)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several tables concurrently."""
        writes = {name: partial(self.replace, name, df) for name, df in tables.items()}
        return run_concurrently(self.spark, writes)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table without keys and return the newly materialized rows."""
        self.declare(table, df.schema)
        if self._entry(table)["keys"]:
            raise ValueError(f"{table} has keys; upsert its rows")
        return self._store(table, df.to(self._schema(table).toNullable()))

    def route(self, df: DataFrame, table: Column) -> None:
        """Append each row to the declared table named by ``table``, evaluating ``df`` only once.

        ``df`` contains the columns of all target tables, and each table exposes only its own.
        """
        folder = self._new_folder(_ROUTED)
        df.withColumn("to", table).write.parquet(
            f"{self._root}/{folder}", partitionBy="to"
        )
        for name in Folder(self.spark, f"{self._root}/{folder}").names():
            if name.startswith("to="):
                self._entry(name.removeprefix("to="))["folders"].append(
                    f"{folder}/{name}"
                )

    def upsert(self, table: str, df: DataFrame) -> DataFrame:
        """Insert or replace one row per key, or delete it where `DELETED_COLUMN` is true.

        Only the given rows are written, and they are returned materialized.
        """
        entry = self._entry(table)
        if not entry["keys"]:
            raise ValueError(f"{table} was declared without keys")
        if len(entry["folders"]) >= MAX_UPSERT_FOLDERS:
            self._merge_upserts(table, self._first_small_folder(table))
        if DELETED_COLUMN not in df.columns:
            df = df.withColumn(DELETED_COLUMN, F.lit(False))
        df = df.to(self._schema(table).add(DELETED_COLUMN, "boolean").toNullable())
        versioned = df.withColumn(_VERSION_COLUMN, F.lit(len(entry["folders"])))
        return self._store(table, versioned.sortWithinPartitions(*entry["keys"])).drop(
            _VERSION_COLUMN
        )

    def upsert_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Upsert into several tables concurrently."""
        writes = {name: partial(self.upsert, name, df) for name, df in tables.items()}
        return run_concurrently(self.spark, writes)

    def compact(self, table: str) -> None:
        """Compact a table fragmented by appends or upserts into a single folder."""
        entry = self._entry(table)
        if len(entry["folders"]) > 1 and entry["keys"]:
            self._merge_upserts(table, 0)
        elif len(entry["folders"]) > 1:
            df, entry["folders"] = self.read(table), []
            self.append(table, df)

    def finish(self, batch: str) -> None:
        """Mark ``batch`` as completed in this release, so that a rerun can skip it."""
        self.marks[_FINISHED_BATCHES] = [*self.marks.get(_FINISHED_BATCHES, []), batch]

    def to_json(self) -> str:
        """Serialize the release manifest to JSON."""
        return json.dumps(
            {"number": self.number, "marks": self.marks, "tables": self._tables}
        )

    def _first_small_folder(self, table: str) -> int:
        """Return the index of the first folder to compact.

        Choose the first folder no larger than all later ones combined, so that large folders are
        rarely rewritten. Fall back to the second-to-last folder.
        """
        sizes = [
            Folder(self.spark, folder).size_in_bytes() for folder in self.folders(table)
        ]
        candidates = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        return next(candidates, len(sizes) - 2)

    def _merge_upserts(self, table: str, start_index: int) -> None:
        entry = self._entry(table)
        versions = self._versions(table, self.folders(table)[start_index:])
        del entry["folders"][start_index:]
        range_partitioned = versions.repartitionByRange(*entry["keys"])
        self.upsert(
            table, keep_latest(range_partitioned, entry["keys"], [_VERSION_COLUMN])
        )

    def _new_folder(self, parent: str) -> str:
        return f"{parent}/{self.number:08d}-{uuid4().hex[:12]}"

    def _store(self, table: str, df: DataFrame) -> DataFrame:
        folder = self._new_folder(table)
        materialized = materialize_to_parquet(df, f"{self._root}/{folder}")
        self._entry(table)["folders"].append(folder)
        return materialized


class Warehouse:
    """A collection of published tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._releases = Folder(spark, f"{self.root}/_releases")
        self._newest_known = 0

    def current(self) -> Release:
        """Return the latest release, a consistent snapshot that later commits do not affect."""
        return Release(self.spark, self.root, self._newest_contents())

    def read(self, table: str) -> DataFrame:
        """Return the current rows of one table."""
        return self.current().read(table)

    @contextmanager
    def publish(self) -> Iterator[Draft]:
        """Yield a writable draft and commit it if the context exits without an exception."""
        contents = self._newest_contents()
        draft = Draft(
            self.spark, self.root, {**contents, "number": contents["number"] + 1}
        )
        yield draft
        self._releases.add_text(_release_file_name(draft.number), draft.to_json())

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders, which can be deleted while no job is running."""
        release = self.current()
        referenced = {
            path for table in release.table_names() for path in release.folders(table)
        }
        referenced |= {path.rpartition("/")[0] for path in referenced}
        all_paths = [
            f"{self.root}/{parent}/{name}"
            for parent in sorted({*release.table_names(), _ROUTED})
            for name in Folder(self.spark, f"{self.root}/{parent}").names()
        ]
        return [path for path in all_paths if path not in referenced]

    def _newest_contents(self) -> dict[str, Any]:
        # Release numbers have no gaps, so exponential search finds the latest without a listing.
        step = 1
        while step:
            if self._releases.holds(_release_file_name(self._newest_known + step)):
                self._newest_known += step
                step *= 2
            else:
                step //= 2
        if not self._newest_known:
            return {"number": 0, "marks": {}, "tables": {}}
        return json.loads(
            self._releases.read_text(_release_file_name(self._newest_known))
        )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Return an empty warehouse in shared storage, deleted on scratch scope or application exit."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def _release_file_name(release_number: int) -> str:
    return f"{release_number:08d}.json"
