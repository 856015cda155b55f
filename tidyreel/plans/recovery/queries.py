"""Queries that run the backup and recovery jobs on a folder of Parquet tables.

The queries write to scratch space and return their result. To persist the output, call the
underlying job with your own output folder.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyreel.operators.metrics import stack_metrics
from tidyreel.plans.dates import CHANGE_LOG_END, NIGHTLY_BACKUP
from tidyreel.plans.recovery import dumps, normalized, point_in_time, salvage
from tidyreel.plans.recovery.snapshots import Backups
from tidyreel.schemas import FILM, RENTAL_TABLES
from tidyreel.sources import dump
from tidyreel.sources.scratch import new_scratch_path
from tidyreel.sources.tables import read_table, read_tables
from tidyreel.sources.warehouse import create_scratch_warehouse


def _restore_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    lines = read_table(spark, data_dir, "raw_lines")
    with create_scratch_warehouse(spark).publish() as draft:
        dumps.load_tables(
            draft, dumps.split_lines_by_table(lines, *names), RENTAL_TABLES
        )
    return {
        name: draft.read(name, lines.select(*salvage.LINE_KEY).schema) for name in names
    }


def export_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rental tables as dump files and return the exported data lines."""
    tables = read_tables(spark, data_dir, *RENTAL_TABLES)
    folder = dumps.export_dump(spark, tables, new_scratch_path(spark, "dumps"))
    lines = {
        name: spark.read.text(f"{folder}/{name}").toDF("line_text")
        for name in RENTAL_TABLES
    }
    return stack_metrics(lines, "table_name").filter(
        F.col("line_text") != dump.END_MARKER
    )


def load_dump_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the film dump into typed rows, quarantining lines that do not match the schema."""
    return _restore_tables(spark, data_dir, FILM.name)[FILM.name].select(
        *salvage.LINE_KEY, *FILM.names
    )


def salvage_restored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dump rows that satisfy all constraints; return the rest and their dependants."""
    restored_tables = _restore_tables(spark, data_dir, *RENTAL_TABLES)
    return salvage.salvage_tables(
        restored_tables, create_scratch_warehouse(spark)
    ).drop("record")


def normalize_rental_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rental tables in third normal form and return the key audit summary."""
    tables = read_tables(spark, data_dir, *RENTAL_TABLES)
    return normalized.publish_normalized(create_scratch_warehouse(spark), tables)


def reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the dumped customers, rentals and payments with the live tables, row by row."""
    live_tables = read_tables(spark, data_dir, "rental_customer", "rental", "payment")
    return dumps.reconcile_dump(read_table(spark, data_dir, "raw_lines"), live_tables)


def backup_tables(
    spark: SparkSession, data_dir: str, run_time: datetime = NIGHTLY_BACKUP
) -> DataFrame:
    """Take the nightly snapshot of all rental tables and return its manifest."""
    backups = Backups(spark, new_scratch_path(spark, "backups"))
    return backups.take(read_tables(spark, data_dir, *RENTAL_TABLES), run_time)


def recover_point_in_time(
    spark: SparkSession,
    data_dir: str,
    target_time: datetime = datetime(2026, 7, 20, 12),
) -> DataFrame:
    """Recover the customer table as of ``target_time`` from its snapshot and change log."""
    snapshot, changes = read_tables(
        spark, data_dir, "rental_customer", "customer_changes"
    ).values()
    return point_in_time.recover_customers(
        snapshot, changes, target_time, create_scratch_warehouse(spark)
    )


def find_mass_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mass deletes in the change log, each with its recovery point."""
    return point_in_time.find_mass_deletes(
        read_table(spark, data_dir, "customer_changes")
    )


def undo_mass_deletes(
    spark: SparkSession, data_dir: str, target_time: datetime = CHANGE_LOG_END
) -> DataFrame:
    """Rebuild the customer table by replaying the change log without its mass deletes."""
    snapshot, changes = read_tables(
        spark, data_dir, "rental_customer", "customer_changes"
    ).values()
    filtered_changes = point_in_time.exclude_mass_deletes(changes)
    return point_in_time.recover_customers(
        snapshot, filtered_changes, target_time, create_scratch_warehouse(spark)
    )
