"""Reconciliation of two copies of a table, using exact, null-safe comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.logic import all_matching_labels, any_of, first_matching_label


def content_checksum(columns: Sequence[str]) -> Column:
    """Compute a checksum of a group's rows that is order-independent but counts duplicates."""
    # Hash each column separately to preserve null positions, since a single hash would skip nulls.
    return F.sum(F.xxhash64(*map(F.xxhash64, columns)).cast("decimal(28,0)"))


def fingerprint_tables(*tables: DataFrame) -> str:
    """Return a string with each table's row count and checksum, independent of row order."""
    table_stats = [
        df.agg(F.count("*"), content_checksum(df.columns)).first() for df in tables
    ]
    return ", ".join(
        f"{count} rows with checksum {checksum}" for count, checksum in table_stats
    )


def compare_contents(source: DataFrame, restored: DataFrame) -> DataFrame:
    """Return a one-row summary of whether two tables contain the same rows, including duplicates.

    ``missing_rows`` counts source rows with no matching restored row, and ``extra_rows`` the
    reverse. Both differences and both row counts are computed in a single shuffle.
    """
    combined = source.withColumn("_in_source", F.lit(True)).unionByName(
        restored.withColumn("_in_source", F.lit(False))
    )
    row_counts = combined.groupBy(*source.columns).agg(
        F.count_if("_in_source").alias("_source"),
        F.count_if(~F.col("_in_source")).alias("_copy"),
    )
    totals = row_counts.selectExpr(
        "coalesce(sum(_source), 0) AS source_count",
        "coalesce(sum(_copy), 0) AS restored_count",
        "coalesce(sum(greatest(_source - _copy, 0)), 0) AS missing_rows",
        "coalesce(sum(greatest(_copy - _source, 0)), 0) AS extra_rows",
    )
    return totals.withColumn("matches", F.expr("missing_rows = 0 AND extra_rows = 0"))


def compare_by_key(live: DataFrame, dump: DataFrame, key: str) -> DataFrame:
    """Return ``(row_id, status, dump_rows, changed_columns)`` for each key that differs.

    ``key`` is unique in ``live`` but may have duplicates in ``dump``. The status is ``repeated``,
    ``only_live``, ``only_dump`` or ``changed``; only ``changed`` rows populate ``changed_columns``.
    """
    value_cols = [column for column in live.columns if column != key]
    deduped_dump = dump.groupBy(key).agg(
        F.count("*").alias("dump_rows"),
        *[F.first(name).alias(f"_dump_{name}") for name in value_cols],
    )
    joined = (
        live.withColumn("_live", F.lit(True))
        .join(deduped_dump, key, "full")
        .fillna(0, "dump_rows")
    )

    change_flags = {
        name: F.expr(f"NOT ({name} <=> _dump_{name})") for name in value_cols
    }
    status = first_matching_label(
        {
            "repeated": F.col("dump_rows") > 1,
            "only_live": F.col("dump_rows") == 0,
            "only_dump": F.isnull("_live"),
            "changed": any_of(change_flags.values()),
        }
    )
    changed_cols = F.when(
        F.col("status") == "changed", all_matching_labels(change_flags)
    ).otherwise(F.array())
    return (
        joined.withColumn("status", status)
        .filter("status IS NOT NULL")
        .select(
            F.col(key).alias("row_id"),
            "status",
            "dump_rows",
            changed_cols.alias("changed_columns"),
        )
    )
