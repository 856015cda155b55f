"""Exact column profiles of any table. Each scans the table once, regardless of column count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.text import blank_to_null, format_mask
from tidyreel.operators.metrics import compute_metrics
from tidyreel.sources.literals import create_literal_table


def blank_count(column: str) -> Column:
    """Count the values of a text column that are null, empty or only spaces."""
    return F.count_if(blank_to_null(column).isNull())


def profile_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, null_count)``, counting blank text as null."""
    null_counts = {column: blank_count(column) for column in columns}
    return compute_metrics(df, null_counts, "column_name", "null_count")


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each text column's null, distinct and excess duplicate counts, length range and mode.

    Ties for the mode go to the first value in code point order.
    """
    # A null placeholder with a zero count ensures a row for every column, even in an empty table.
    placeholders = create_literal_table(
        df.sparkSession,
        [(column, None, 0) for column in columns],
        "column_name string, value string, count bigint",
    )
    value_counts = (
        _unpivot_columns(df, columns)
        .groupBy("column_name", "value")
        .count()
        .union(placeholders)
    )

    non_null_count = F.when(F.isnotnull("value"), F.col("count"))
    mode_sort_key = F.when(F.isnotnull("value"), F.struct(-F.col("count"), "value"))
    return value_counts.groupBy("column_name").agg(
        F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.zeroifnull(F.sum(non_null_count - 1)).alias("duplicate_excess"),
        F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"),
        F.min(mode_sort_key)["value"].alias("top_value"),
        F.max(non_null_count).alias("top_count"),
    )


def profile_value_shapes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, shape, row_count, example)`` for each format mask in each column."""
    values = _unpivot_columns(df, columns).filter("value IS NOT NULL")
    return values.groupBy("column_name", format_mask("value").alias("shape")).agg(
        F.count("*").alias("row_count"), F.min("value").alias("example")
    )


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.unpivot([], list(columns), "column_name", "value")
