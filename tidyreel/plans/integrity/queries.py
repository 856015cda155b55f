"""Entry points for data quality checks and maintenance jobs on a directory of Parquet tables.

Jobs do not modify the input directory. They publish to a scratch warehouse and return the result.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyreel.operators import constraints, referential
from tidyreel.operators.constraints import VIOLATION_COUNT_COLUMN
from tidyreel.operators.metrics import stack_metrics
from tidyreel.plans.dates import CHANGE_LOG_END
from tidyreel.plans.integrity import changelog, consistency, maintenance
from tidyreel.schemas import INPUT_TABLES, RENTAL, RENTAL_CUSTOMER, RENTAL_TABLES, STAFF
from tidyreel.sources.tables import read_table, read_tables
from tidyreel.sources.warehouse import create_scratch_warehouse

# Keys that should be unique in each table but are not enforced upstream.
AUDITED_KEYS = {
    "rental": RENTAL.unique[0],
    "staff": STAFF.unique[0],
    "customer_changes": ("change_id",),
    "staging_customers": ("email_raw", "phone_raw"),
}


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_changes")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report NOT NULL violations in incoming customer rows."""
    upserts = _read_changes(spark, data_dir).filter(~changelog.is_delete())
    violations = constraints.check_not_null(
        upserts, RENTAL_CUSTOMER, "change_id", "customer_id"
    )
    return violations.select(
        "change_id", "column_name", "customer_id", VIOLATION_COUNT_COLUMN
    )


def check_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid ratings, out-of-range years and length violations in the rental tables."""
    violations = {}
    for name, spec in RENTAL_TABLES.items():
        if spec.checks or spec.max_lengths:
            df = read_table(spark, data_dir, name).withColumn(
                "row_id", F.col(spec.id_column)
            )
            violations[name] = constraints.check_values(df, spec, "row_id")
    return stack_metrics(violations, "table_name").select(
        "table_name", "column_name", "row_id", VIOLATION_COUNT_COLUMN
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of rows with duplicate values for a key in ``AUDITED_KEYS``."""
    violations = {}
    for name, key_columns in AUDITED_KEYS.items():
        df = read_table(spark, data_dir, name)
        id_column = INPUT_TABLES[name].id_column
        violations[name] = constraints.check_unique(df, key_columns, id_column).drop(
            *key_columns
        )
    return stack_metrics(violations, "table_name")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign key values in the rental tables that have no parent row."""
    return constraints.check_foreign_keys(
        read_tables(spark, data_dir, *RENTAL_TABLES), RENTAL_TABLES
    )


def check_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report returns and payments dated before their rental, and payments by another customer."""
    return consistency.check_consistency(
        **read_tables(spark, data_dir, "rental", "payment")
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history from the customer table and its change log."""
    customers = read_table(spark, data_dir, "rental_customer")
    return changelog.customer_history(customers, _read_changes(spark, data_dir))


def resolve_account_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chains of account merges to their final customer id and flag cycles."""
    return changelog.resolve_account_merges(_read_changes(spark, data_dir))


def merge_customer_changes(
    spark: SparkSession, data_dir: str, run_time: datetime = CHANGE_LOG_END
) -> DataFrame:
    """Merge the change log into a copy of the customer table and return the result."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.publish() as draft:
        draft.replace(
            maintenance.CUSTOMERS, read_table(spark, data_dir, "rental_customer")
        )
    maintenance.merge_changes(warehouse, _read_changes(spark, data_dir), run_time)
    return warehouse.read(maintenance.CUSTOMERS)


def cascade_key_updates(
    spark: SparkSession, data_dir: str, run_time: datetime = CHANGE_LOG_END
) -> DataFrame:
    """Update customer ids, cascade to rentals and payments, and return the changed rows."""
    warehouse = create_scratch_warehouse(spark)
    tables = read_tables(spark, data_dir, *maintenance.ACCOUNT_TABLES)
    maintenance.renumber_customers(
        warehouse, tables, _read_changes(spark, data_dir), run_time
    )
    return warehouse.read(maintenance.MOVED_ROWS)


def renumber_parent_keys(
    spark: SparkSession,
    data_dir: str,
    parents: Sequence[str] = ("address", "film", "inventory", "rental", "staff"),
    run_time: datetime = CHANGE_LOG_END,
) -> DataFrame:
    """Assign consecutive ids to the parent tables and return all changed primary and foreign keys."""
    tables = read_tables(spark, data_dir, *RENTAL_TABLES)
    warehouse = create_scratch_warehouse(spark)
    requests = {
        name: referential.build_renumber_requests(tables, RENTAL_TABLES, name)
        for name in parents
    }
    maintenance.renumber_keys(warehouse, tables, requests, run_time)
    return warehouse.read(maintenance.CHANGED_KEYS)


def restrict_deletes(
    spark: SparkSession,
    data_dir: str,
    returned_before: datetime = datetime(2025, 4, 1),
    run_time: datetime = CHANGE_LOG_END,
) -> DataFrame:
    """Delete closed accounts and old rentals, and report whether each delete was blocked."""
    tables = read_tables(spark, data_dir, *maintenance.ACCOUNT_TABLES)
    changes = _read_changes(spark, data_dir)
    return maintenance.purge(
        create_scratch_warehouse(spark), tables, changes, returned_before, run_time
    )
