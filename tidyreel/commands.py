"""CLI command handlers. Returned DataFrames are printed, and docstrings are used as help text."""

import logging
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidyreel.operators.referential import build_renumber_requests
from tidyreel.plans.imports import accounts, etl, incremental, replay
from tidyreel.plans.imports.cleansing import built_in_city_lookup, clean_orders
from tidyreel.plans.integrity import films, maintenance, transactions
from tidyreel.plans.recovery import dumps, normalized, point_in_time, salvage
from tidyreel.plans.recovery.snapshots import BackupError, Backups
from tidyreel.plans.registry import default_parameters, named_queries, parse_parameters
from tidyreel.plans.rentals import reports
from tidyreel.plans.rentals.sql_functions import register_sql
from tidyreel.schemas import (
    CITY_LOOKUP,
    CUSTOMER_CHANGES,
    RENTAL_TABLES,
    STAGING_CUSTOMERS,
)
from tidyreel.sources.lines import LINE_COLUMNS
from tidyreel.sources.tables import read_table, read_tables, table_names
from tidyreel.sources.warehouse import Warehouse
from tidyreel.streaming import ingest
from tidyreel.streaming.jobs import start_stream
from tidyreel.streaming.runner import AVAILABLE_NOW, Trigger, await_all
from tidyreel.tablespec import TableSpec

log = logging.getLogger(__name__)


def import_customers(spark: SparkSession, options: Namespace) -> None:
    """Import a folder of customer CSV files, overwriting the previous import."""
    etl.run_customer_etl(
        spark,
        options.input,
        options.output,
        options.run_time,
        _load_city_lookup(spark, options),
        record_lines=options.record_lines,
    )


def load_csv(spark: SparkSession, options: Namespace) -> None:
    """Append a folder of customer CSV files to the staging table."""
    etl.load_customer_csv(
        spark,
        options.input,
        options.output,
        options.run_time,
        record_lines=options.record_lines,
    )


def transform(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the customers, rejects and quality reports from a warehouse's staging table."""
    with Warehouse(spark, options.warehouse).publish() as draft:
        etl.transform_staging(
            draft, _load_city_lookup(spark, options), options.run_time
        )


def replay_rejects(spark: SparkSession, options: Namespace) -> DataFrame:
    """Repair common data entry errors in a warehouse's rejected orders and revalidate them."""
    warehouse = Warehouse(spark, options.warehouse)
    staging_df = warehouse.read(etl.STAGING)
    city_lookup_df = _load_city_lookup(spark, options)
    return replay.replay_rejected(
        warehouse, staging_df, city_lookup_df, options.run_time
    )


def merge_load(spark: SparkSession, options: Namespace) -> None:
    """Idempotently merge a Parquet folder of staged rows into the accepted and rejected tables."""
    staging_df = _read(spark, options.staging, STAGING_CUSTOMERS)
    warehouse = Warehouse(spark, options.output)
    if not incremental.merge_load(
        warehouse, staging_df, _load_city_lookup(spark, options)
    ):
        log.info("the rows in %s have been merged before", options.staging)


def open_accounts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Create rental accounts for imported customers who do not have one."""
    staging_df, accounts_df = read_tables(
        spark, options.data, etl.STAGING, maintenance.CUSTOMERS
    ).values()
    warehouse = Warehouse(spark, options.output)
    return accounts.create_accounts(
        warehouse, clean_orders(staging_df), accounts_df, options.run_time
    )


def merge_changes(spark: SparkSession, options: Namespace) -> None:
    """Merge a batch of inserts, updates and deletes into a warehouse's customer table."""
    warehouse = Warehouse(spark, options.warehouse)
    maintenance.merge_changes(
        warehouse, _read_changes(spark, options), options.run_time
    )


def renumber_customers(spark: SparkSession, options: Namespace) -> None:
    """Apply the requested customer id changes and cascade them to rentals and payments."""
    warehouse = Warehouse(spark, options.warehouse)
    tables = read_tables(spark, warehouse.root, *maintenance.ACCOUNT_TABLES)
    maintenance.renumber_customers(
        warehouse, tables, _read_changes(spark, options), options.run_time
    )


def renumber(spark: SparkSession, options: Namespace) -> None:
    """Assign new consecutive ids to the given tables and cascade them to all foreign keys."""
    tables = read_tables(spark, options.warehouse, *RENTAL_TABLES)
    requests = {
        name: build_renumber_requests(tables, RENTAL_TABLES, name)
        for name in options.parents
    }
    warehouse = Warehouse(spark, options.warehouse)
    maintenance.renumber_keys(warehouse, tables, requests, options.run_time)


def merge_films(spark: SparkSession, options: Namespace) -> None:
    """Merge film updates and inserts into a warehouse and refresh their search terms."""
    batch = films.FilmChanges(
        *map(spark.read.parquet, (options.updates, options.inserts))
    )
    if not films.merge_film_changes(
        Warehouse(spark, options.warehouse), batch, options.run_time
    ):
        log.info("these changes have been merged before")


def post(spark: SparkSession, options: Namespace) -> None:
    """Record a batch of checkouts, returns or payments in a warehouse."""
    warehouse = Warehouse(spark, options.warehouse)
    batch_df = spark.read.parquet(options.batch)
    parent_tables = read_tables(spark, warehouse.root, *transactions.PARENT_TABLES)
    if not transactions.post_transactions(
        warehouse, parent_tables, options.kind, batch_df, options.run_time
    ):
        log.info("the rows in %s have been posted before", options.batch)


def purge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Delete closed accounts and old rentals, unless other rows still reference them."""
    warehouse = Warehouse(spark, options.warehouse)
    tables = read_tables(spark, warehouse.root, *maintenance.ACCOUNT_TABLES)
    result_df = maintenance.purge(
        warehouse,
        tables,
        _read_changes(spark, options),
        options.returned_before,
        options.run_time,
    )
    return result_df.groupBy("table_name", "deleted").count()


def export_dump(spark: SparkSession, options: Namespace) -> None:
    """Write the rental tables as tab-separated dump files."""
    tables = _rental_tables(spark, options)
    if options.normalized:
        tables = normalized.normalize(tables)
    log.info("exported to %s", dumps.export_dump(spark, tables, options.dump))


def restore_dump(spark: SparkSession, options: Namespace) -> DataFrame:
    """Restore the rental tables from dump files and audit their keys."""
    restore = (
        normalized.restore_normalized_dump if options.normalized else dumps.restore_dump
    )
    return restore(
        spark, options.dump, options.output, table_of_file=dict(options.file)
    )


def salvage_restore(spark: SparkSession, options: Namespace) -> DataFrame:
    """Copy the rows of a restored dump that satisfy all constraints and quarantine the rest."""
    release = Warehouse(spark, options.restored).current()
    line_schema = StructType.fromDDL(LINE_COLUMNS)
    line_key_fields = [line_schema[name] for name in salvage.LINE_KEY]
    restored_tables = {
        name: release.read(name, line_key_fields) for name in RENTAL_TABLES
    }
    quarantined_df = salvage.salvage_tables(
        restored_tables, Warehouse(spark, options.output)
    )
    return quarantined_df.groupBy("table_name", "reason").count()


def backup(spark: SparkSession, options: Namespace) -> DataFrame:
    """Take a snapshot of the rental tables and expire old snapshots."""
    return Backups(spark, options.root).take(
        _rental_tables(spark, options),
        options.run_time,
        options.level,
        options.min_size_bytes,
        options.retention_days,
    )


def verify_backup(spark: SparkSession, options: Namespace) -> None:
    """Restore the latest snapshot to scratch space and compare it with the rental tables."""
    report_df = Backups(spark, options.root).verify_latest(
        _rental_tables(spark, options)
    )
    report_df.show(truncate=False)
    if not report_df.filter("NOT matches").isEmpty():
        raise BackupError("the newest snapshot differs from the tables")


def restore_backup(spark: SparkSession, options: Namespace) -> None:
    """Restore the latest snapshot into a warehouse."""
    snapshot = Backups(spark, options.root).restore_latest(
        Warehouse(spark, options.output)
    )
    log.info("restored %s", snapshot.name)


def backup_log(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the outcome of every backup, expiration and verification, newest first."""
    return Backups(spark, options.root).history().orderBy("logged_at", ascending=False)


def recover(spark: SparkSession, options: Namespace) -> None:
    """Recover the customer table to a point in time from a snapshot and the change log."""
    snapshot_df = read_table(spark, options.data, maintenance.CUSTOMERS)
    changes_df = _read_changes(spark, options)
    if options.skip_mass_deletes:
        changes_df = point_in_time.exclude_mass_deletes(changes_df)
    destination = Warehouse(spark, options.output)
    point_in_time.recover_customers(
        snapshot_df, changes_df, options.to or options.run_time, destination
    )


def ingest_csv(spark: SparkSession, options: Namespace) -> DataFrame:
    """Stage the CSV files that have arrived since the last run, optionally polling for more."""
    warehouse = Warehouse(spark, options.output)
    trigger = _get_trigger(options)
    streaming_query = ingest.ingest_csv(
        options.input, warehouse, trigger, record_lines=options.record_lines
    )
    streaming_query.awaitTermination()
    return ingest.build_ingestion_report(warehouse)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Update a streaming table from newly arrived files, optionally polling for more."""
    warehouse = Warehouse(spark, options.output)
    trigger = _get_trigger(options)
    await_all(
        start_stream(options.stream, options.arrivals, options.data, warehouse, trigger)
    )


def publish_reports(spark: SparkSession, options: Namespace) -> DataFrame:
    """Refresh the materialized reports."""
    return reports.publish_reports(
        Warehouse(spark, options.output), _rental_tables(spark, options)
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact each table's small files and print the folders that are no longer used."""
    warehouse = Warehouse(spark, options.warehouse)
    with warehouse.publish() as draft:
        for table in draft.table_names():
            draft.compact(table)
    print(*warehouse.unused_folders(), sep="\n")


def list_queries(spark: SparkSession, options: Namespace) -> None:
    """Print the name, parameters and description of every query."""
    for name, query_fn in named_queries().items():
        print(
            f"{name}({', '.join(default_parameters(query_fn))})\n    {query_fn.__doc__}"
        )


def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query, and publish its full result if an output is given."""
    query_fn = named_queries()[options.query]
    result_df = query_fn(
        spark, options.data, **parse_parameters(query_fn, dict(options.set))
    )
    if not options.output:
        return result_df
    with Warehouse(spark, options.output).publish() as draft:
        return draft.replace(options.query, result_df)


def sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run Spark SQL against a folder's tables, with the rental reports and functions registered."""
    register_sql(
        spark, read_tables(spark, options.data, *table_names(spark, options.data))
    )
    return spark.sql(options.statement)


def _rental_tables(spark: SparkSession, options: Namespace) -> dict[str, DataFrame]:
    return read_tables(spark, options.data, *RENTAL_TABLES)


def _read_changes(spark: SparkSession, options: Namespace) -> DataFrame:
    return _read(spark, options.changes, CUSTOMER_CHANGES)


def _load_city_lookup(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.cities:
        return _read(spark, options.cities, CITY_LOOKUP)
    return built_in_city_lookup(spark)


def _get_trigger(options: Namespace) -> Trigger:
    return {"processingTime": options.every} if options.every else AVAILABLE_NOW


def _read(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    return spark.read.schema(spec.schema).parquet(path)
