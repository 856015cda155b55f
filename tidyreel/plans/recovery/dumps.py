"""Export a database to dump files, restore it from a dump, and reconcile a dump with live tables.

A dump folder has one subfolder per table, each containing any number of files. Every export creates
a new dump folder, ``export-<time>``, and writes its completion marker last.
"""

import logging
from collections.abc import Mapping
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyreel.operators.constraints import VIOLATION_COUNT_COLUMN, audit_keys
from tidyreel.operators.keys import next_key
from tidyreel.operators.metrics import write_with_metrics, stack_metrics
from tidyreel.operators.reconcile import compare_by_key
from tidyreel.schemas import RENTAL_TABLES
from tidyreel.session import run_concurrently
from tidyreel.sources import dump
from tidyreel.sources.folders import Folder
from tidyreel.sources.lines import number_scans, scan_text
from tidyreel.sources.literals import create_literal_table
from tidyreel.sources.scratch import scratch_scope
from tidyreel.sources.warehouse import Draft, Warehouse
from tidyreel.tablespec import TableSpec

REJECTED_LINES = "rejected_lines"
KEY_VIOLATIONS = "key_violations"
RESTORE_SUMMARY = "restore_summary"

_EXPORT_PREFIX = "export-"
_STARTED = "_STARTED"
_COMPLETE = "_COMPLETE"
_LOAD_METRICS_SCHEMA = (
    "table_name string, loaded_rows bigint, rejected_lines bigint, next_id bigint"
)

log = logging.getLogger(__name__)


class IncompleteDumpError(RuntimeError):
    """Raised when a folder contains only incomplete exports."""


def export_dump(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> str:
    """Write the tables to a new dump folder under ``root`` and return its path."""
    path = f"{root}/{_EXPORT_PREFIX}{datetime.now(timezone.utc):%Y%m%d-%H%M%S-%f}"
    folder = Folder(spark, path)
    folder.add_text(_STARTED, "")
    write_jobs = {
        name: partial(dump.write_dump, tables[name], f"{path}/{name}")
        for name in tables
    }
    run_concurrently(spark, write_jobs)
    folder.add_text(_COMPLETE, "\n".join(tables))
    return path


def find_latest_complete_dump(spark: SparkSession, root: str) -> str:
    """Return the latest complete export under ``root``, or ``root`` if it is itself a dump."""
    exports = [
        name for name in Folder(spark, root).names() if name.startswith(_EXPORT_PREFIX)
    ]
    for path in [f"{root}/{name}" for name in reversed(exports)] or [root]:
        folder = Folder(spark, path)
        if folder.holds(_COMPLETE) or not (exports or folder.holds(_STARTED)):
            return path
    raise IncompleteDumpError(f"no export in {root} was completed")


def split_lines_by_table(lines: DataFrame, *table_names: str) -> dict[str, DataFrame]:
    """Split numbered lines by source folder into one DataFrame of data lines per table."""
    data_lines = dump.filter_data_lines(
        lines.filter(F.col("folder").isin(*table_names))
    )
    return {name: data_lines.filter(F.col("folder") == name) for name in table_names}


def load_tables(
    draft: Draft, lines: Mapping[str, DataFrame], catalogue: Mapping[str, TableSpec]
) -> dict[str, dict[str, int]]:
    """Overwrite each table with its valid records, and ``rejected_lines`` with the invalid lines.

    Each line is parsed once, and each row retains its source line's columns as hidden columns.
    Returns the metrics defined by `build_load_metrics` for each table.
    """

    def load_table(name: str) -> dict[str, int]:
        spec = catalogue[name]
        is_valid = F.isnull("problem")
        draft.reset(name, spec.schema)
        parsed = dump.parse_dump_lines(lines[name], spec.schema)
        results = parsed.withColumn("line_text", F.when(~is_valid, F.col("line_text")))
        write = partial(
            draft.route, table=F.when(is_valid, name).otherwise(REJECTED_LINES)
        )
        rows = results.select(*lines[name].columns, "problem", "record.*")
        return write_with_metrics(write, rows, **build_load_metrics(spec, is_valid))

    draft.reset(
        REJECTED_LINES, f"{next(iter(lines.values())).schema.toDDL()}, problem string"
    )
    return run_concurrently(
        draft.spark, {name: partial(load_table, name) for name in lines}
    )


def build_load_metrics(spec: TableSpec, is_loaded: Column) -> dict[str, Column]:
    """Return the aggregate expressions to collect during a table write, for `audit_load`."""
    return {
        "loaded_rows": F.count_if(is_loaded),
        "rejected_lines": F.count_if(~is_loaded),
        "next_id": next_key(F.when(is_loaded, F.col(spec.id_column))),
    }


def audit_load(
    draft: Draft,
    catalogue: Mapping[str, TableSpec],
    load_metrics: Mapping[str, Mapping[str, int]],
) -> DataFrame:
    """Write key constraint violations to ``key_violations`` and return a per-table load summary.

    The summary also includes the next id to assign in each table.
    """
    tables = {name: draft.read(name) for name in catalogue}
    violations = draft.replace(KEY_VIOLATIONS, audit_keys(tables, catalogue))
    metric_rows = [(name, *metrics.values()) for name, metrics in load_metrics.items()]
    combined = create_literal_table(
        draft.spark, metric_rows, _LOAD_METRICS_SCHEMA
    ).unionByName(violations, True)
    return (
        combined.groupBy("table_name")
        .agg(
            F.max("loaded_rows").alias("loaded_rows"),
            F.max("rejected_lines").alias("rejected_lines"),
            F.expr(
                f"sum({VIOLATION_COUNT_COLUMN} - 1) FILTER (WHERE constraint = 'primary key') AS duplicate_keys"
            ),
            F.expr(
                f"sum({VIOLATION_COUNT_COLUMN}) FILTER (WHERE constraint LIKE 'foreign key%') AS orphan_references"
            ),
            F.max("next_id").alias("next_id"),
        )
        .fillna(0)
    )


def restore_dump(
    spark: SparkSession,
    dump_folder: str,
    target_folder: str,
    catalogue: Mapping[str, TableSpec] = RENTAL_TABLES,
    line_end: str | None = None,
    table_of_file: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the warehouse tables at ``target_folder`` from the latest complete dump.

    Invalid lines go to ``rejected_lines``. Keys are audited after loading; violations are written
    to ``key_violations`` and do not fail the restore. Returns the `audit_load` summary, which is
    stored as ``restore_summary``.

    For a dump without subfolders, ``table_of_file`` maps each file name to its table.
    """
    dump_folder = find_latest_complete_dump(spark, dump_folder)
    paths = {name: [] for name in catalogue}
    for entry in Folder(spark, dump_folder).names():
        if (name := (table_of_file or {}).get(entry, entry)) in paths:
            paths[name].append(f"{dump_folder}/{entry}")
    if missing_tables := sorted(name for name in paths if not paths[name]):
        log.warning(
            "%s lacks %s, which will be empty", dump_folder, ", ".join(missing_tables)
        )

    scans = {name: scan_text(spark.read, paths[name], line_end) for name in paths}
    with scratch_scope(spark), Warehouse(spark, target_folder).publish() as draft:
        numbered_lines = number_scans(scans, dump.END_MARKER)
        lines = {
            name: df.withColumn("folder", F.lit(name))
            for name, df in numbered_lines.items()
        }
        load_metrics = load_tables(draft, lines, catalogue)
        return draft.replace(
            RESTORE_SUMMARY, audit_load(draft, catalogue, load_metrics)
        )


def reconcile_dump(
    lines: DataFrame,
    live_tables: Mapping[str, DataFrame],
    catalogue: Mapping[str, TableSpec] = RENTAL_TABLES,
) -> DataFrame:
    """Return the ids whose rows differ between ``live_tables`` and a dump's valid records."""
    differences = {}
    for name, table_lines in split_lines_by_table(lines, *live_tables).items():
        dump_rows = dump.get_valid_records(
            dump.parse_dump_lines(table_lines, catalogue[name].schema)
        )
        differences[name] = compare_by_key(
            live_tables[name], dump_rows, catalogue[name].id_column
        )
    return stack_metrics(differences, "table_name")
