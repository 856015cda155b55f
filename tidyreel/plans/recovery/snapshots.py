"""Full, timestamped backups, with restore verification for the latest snapshot.

Each snapshot is a warehouse under ``<root>/snapshots``. Its tables and manifest are published
atomically in one release, so an interrupted or undersized backup is never selected for a restore.
Every run also appends its outcome to ``<root>/log``.
"""

import json
import logging
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyreel.functions.clock import timestamp_ntz_lit
from tidyreel.operators.metrics import write_with_metrics, stack_metrics
from tidyreel.operators.reconcile import compare_contents
from tidyreel.session import run_concurrently
from tidyreel.sources.folders import Folder
from tidyreel.sources.literals import create_literal_table
from tidyreel.sources.scratch import scratch_scope
from tidyreel.sources.warehouse import Warehouse, create_scratch_warehouse

MANIFEST = "manifest"
MIN_SIZE_BYTES = 1024
RETENTION_DAYS = 7

_MANIFEST_COLUMNS = (
    "snapshot_name string, table_name string, taken_at timestamp_ntz, row_count bigint, "
    "size_bytes bigint"
)
_LOG_COLUMNS = (
    "database string, action string, snapshot_name string, status string, size_bytes bigint, "
    "duration_seconds double, message string, logged_at timestamp"
)

log = logging.getLogger(__name__)


class BackupError(RuntimeError):
    """Raised when a snapshot cannot be created, found or restored."""


@dataclass(frozen=True)
class Snapshot:
    """A complete snapshot. Retired snapshots are past their retention period and never restored."""

    name: str
    taken_at: datetime
    retired: bool
    warehouse: Warehouse


class Backups:
    """Manage the snapshots of one database under a root folder."""

    def __init__(self, spark: SparkSession, root: str, database: str = "rentals"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    def take(
        self,
        tables: Mapping[str, DataFrame],
        run_time: datetime,
        level: str = "daily",
        min_size_bytes: int = MIN_SIZE_BYTES,
        retention_days: int = RETENTION_DAYS,
    ) -> DataFrame:
        """Write all ``tables`` to a new snapshot and return its manifest.

        ``level`` only labels the snapshot; every backup is full. Raises `BackupError` unless the
        snapshot exceeds ``min_size_bytes``. Expired snapshots are retired only on success.
        """
        name = f"{self.database}_{level}_{run_time:%Y%m%d_%H%M%S}"
        with self._logged("backup", name) as log_entry, self.warehouse(
            name
        ).publish() as draft:

            def write_table(table: str) -> tuple:
                metrics = write_with_metrics(
                    partial(draft.replace, table), tables[table], n=F.count("*")
                )
                size = Folder(self.spark, *draft.folders(table)).size_in_bytes()
                return name, table, run_time, metrics["n"], size

            entries = run_concurrently(
                self.spark, {table: partial(write_table, table) for table in tables}
            )
            log_entry["size_bytes"] = size = sum(
                entry[-1] for entry in entries.values()
            )
            if size <= min_size_bytes:
                raise BackupError(
                    f"{name} has {size} bytes but must exceed {min_size_bytes}"
                )
            manifest_rows = create_literal_table(
                self.spark, list(entries.values()), _MANIFEST_COLUMNS
            )
            manifest = draft.replace(MANIFEST, manifest_rows.coalesce(1))
            draft.marks.update(
                database=self.database, taken_at=run_time.isoformat(), retired=False
            )
        self._retire(run_time - timedelta(days=retention_days))
        return manifest

    def snapshots(self) -> list[Snapshot]:
        """Return the database's complete snapshots, oldest first."""
        snapshots = []
        for name in Folder(self.spark, f"{self.root}/snapshots").names():
            warehouse = self.warehouse(name)
            metadata = warehouse.current().marks
            if metadata.get("database") == self.database:
                taken_at = datetime.fromisoformat(metadata["taken_at"])
                snapshots.append(
                    Snapshot(name, taken_at, metadata["retired"], warehouse)
                )
        return sorted(snapshots, key=lambda snapshot: snapshot.taken_at)

    def restore_latest(self, target: Warehouse, *table_names: str) -> Snapshot:
        """Restore the named tables (default: all) from the latest active snapshot to ``target``."""
        active_snapshots = [
            snapshot for snapshot in self.snapshots() if not snapshot.retired
        ]
        if not active_snapshots:
            raise BackupError(
                f"{self.root} has no complete snapshot of {self.database}"
            )
        latest = active_snapshots[-1]
        release = latest.warehouse.current()
        snapshot_tables = [name for name in release.table_names() if name != MANIFEST]
        if missing_tables := sorted(set(table_names) - set(snapshot_tables)):
            raise BackupError(f"{latest.name} lacks {', '.join(missing_tables)}")
        with target.publish() as draft:
            draft.replace_all(
                {name: release.read(name) for name in table_names or snapshot_tables}
            )
        return latest

    def verify_latest(self, source_tables: Mapping[str, DataFrame]) -> DataFrame:
        """Restore the latest snapshot to scratch space and compare its rows with ``source_tables``.

        Returns one row per table. The run is logged as failed unless every table matches.
        """
        with self._logged("verify") as log_entry, scratch_scope(self.spark):
            scratch_warehouse = create_scratch_warehouse(self.spark)
            snapshot = self.restore_latest(scratch_warehouse, *source_tables)
            log_entry["snapshot_name"] = snapshot.name
            taken_at = timestamp_ntz_lit(snapshot.taken_at).alias("taken_at")
            restored = scratch_warehouse.current()
            comparisons = {
                name: compare_contents(df, restored.read(name)).select(taken_at, "*")
                for name, df in source_tables.items()
            }
            report = stack_metrics(comparisons, "table_name")
            results = sorted(report.collect())
            if mismatched := [
                result.table_name for result in results if not result.matches
            ]:
                log_entry.update(
                    status="failed", message=f"tables differ: {', '.join(mismatched)}"
                )
        return create_literal_table(self.spark, results, report.schema.toDDL())

    def history(self) -> DataFrame:
        """Return the logged outcome of every backup, retirement and verification under the root."""
        return self.spark.read.json(f"{self.root}/log", _LOG_COLUMNS)

    def warehouse(self, snapshot_name: str) -> Warehouse:
        """Return the warehouse for the named snapshot."""
        return Warehouse(self.spark, f"{self.root}/snapshots/{snapshot_name}")

    def _retire(self, cutoff: datetime) -> None:
        for snapshot in self.snapshots():
            if snapshot.taken_at < cutoff and not snapshot.retired:
                with self._logged(
                    "retire", snapshot.name
                ), snapshot.warehouse.publish() as draft:
                    draft.marks["retired"] = True

    @contextmanager
    def _logged(
        self, action: str, snapshot_name: str | None = None
    ) -> Iterator[dict[str, Any]]:
        entry = {
            "database": self.database,
            "action": action,
            "snapshot_name": snapshot_name,
            "status": "ok",
        }
        start_time = time.monotonic()
        try:
            yield entry
        except BaseException as error:
            entry.update(status="failed", message=str(error))
            raise
        finally:
            entry["duration_seconds"] = time.monotonic() - start_time
            entry["logged_at"] = datetime.now().astimezone().isoformat()
            log.log(
                logging.INFO if entry["status"] == "ok" else logging.ERROR, "%s", entry
            )
            Folder(self.spark, f"{self.root}/log").add_text(
                f"{uuid4().hex}.json", json.dumps(entry)
            )
