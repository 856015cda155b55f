"""Write-time rules: column defaults, generated columns and last-update timestamps."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.clock import timestamp_ntz_lit
from tidyreel.tablespec import ClockDefault, TableSpec

LAST_UPDATE = "last_update"


def apply_defaults(df: DataFrame, spec: TableSpec, run_time: datetime) -> DataFrame:
    """Add the table columns missing from ``df``, filled with their default value or null.

    Nulls in existing columns are not replaced.
    """

    def get_default(column: str) -> Column:
        value = spec.defaults.get(column)
        literal = (
            timestamp_ntz_lit(run_time)
            if value is ClockDefault.RUN_TIME
            else F.lit(value)
        )
        return literal.cast(spec.schema[column].dataType)

    return df.withColumns(
        {name: get_default(name) for name in spec.names if name not in df.columns}
    )


def add_generated_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute the table's generated columns, overwriting any supplied values."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in spec.generated.items()}
    )


def conform_to_schema(df: DataFrame, spec: TableSpec, run_time: datetime) -> DataFrame:
    """Apply defaults and generated columns, then select exactly the table's columns."""
    return add_generated_columns(apply_defaults(df, spec, run_time), spec).select(
        *spec.names
    )


def stamp_last_update(
    df: DataFrame, run_time: datetime, condition: Column | None = None
) -> DataFrame:
    """Set ``last_update``, if present, to the run time where ``condition`` holds (default: all)."""
    if LAST_UPDATE not in df.columns:
        return df
    timestamp = timestamp_ntz_lit(run_time)
    if condition is not None:
        timestamp = F.when(condition, timestamp).otherwise(F.col(LAST_UPDATE))
    return df.withColumn(LAST_UPDATE, timestamp)


def apply_changes(
    table: DataFrame, changes: DataFrame, keys: Sequence[str], is_delete: Column
) -> DataFrame:
    """Apply upserts and deletes to ``table``, given at most one change per key.

    ``changes`` must contain all of the table's columns and is read twice.
    """
    unchanged = table.join(changes.select(*keys), list(keys), "left_anti").select(
        *table.columns
    )
    return unchanged.unionByName(changes.filter(~is_delete).select(*table.columns))
