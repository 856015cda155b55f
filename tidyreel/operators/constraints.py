"""Table-wide validation of constraints that a database would enforce row by row."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.logic import (
    all_matching_labels,
    all_not_null,
    any_of,
    first_matching_label,
)
from tidyreel.functions.text import to_json
from tidyreel.operators.metrics import write_with_metrics, stack_metrics, union_all
from tidyreel.tablespec import TableSpec

VIOLATION_COUNT_COLUMN = "violation_count"


class ConstraintError(ValueError):
    """Raised when rows about to be published violate their table's constraints."""


def build_null_conditions(spec: TableSpec) -> dict[str, Column]:
    """Return an is-null condition for each required column."""
    return {column: F.isnull(column) for column in spec.required}


def build_invalid_value_conditions(spec: TableSpec) -> dict[str, Column]:
    """Return per-column conditions for check or length limit violations, in schema order."""
    conditions = {column: ~F.expr(check) for column, check in spec.checks.items()}
    for column, max_length in spec.max_lengths.items():
        too_long = F.length(column) > max_length
        conditions[column] = (
            conditions[column] | too_long if column in conditions else too_long
        )
    return {column: conditions[column] for column in spec.names if column in conditions}


def build_violation_conditions(spec: TableSpec) -> dict[str, Column]:
    """Return all row-level violation conditions, keyed by a readable label."""
    return {
        **{
            f"missing {column}": condition
            for column, condition in build_null_conditions(spec).items()
        },
        **{
            f"invalid {column}": condition
            for column, condition in build_invalid_value_conditions(spec).items()
        },
    }


def check_not_null(df: DataFrame, spec: TableSpec, *id_cols: str) -> DataFrame:
    """Count the nulls in required columns, by ``id_cols`` and ``column_name``."""
    return _count_violations(df, build_null_conditions(spec), id_cols, "column_name")


def check_values(df: DataFrame, spec: TableSpec, *id_cols: str) -> DataFrame:
    """Count the values that fail a check or length limit, by ``id_cols`` and ``column_name``."""
    return _count_violations(
        df, build_invalid_value_conditions(spec), id_cols, "column_name"
    )


def check_unique(df: DataFrame, key_cols: Sequence[str], id_col: str) -> DataFrame:
    """Return each duplicate key with its minimum id, maximum id and row count.

    Rows with a null in the key are ignored.
    """
    grouped = df.filter(all_not_null(key_cols)).groupBy(*key_cols)
    return grouped.agg(
        F.min(id_col).alias("first_id"),
        F.max(id_col).alias("last_id"),
        F.count("*").alias(VIOLATION_COUNT_COLUMN),
    ).filter(F.col(VIOLATION_COUNT_COLUMN) > 1)


def check_foreign_keys(
    tables: Mapping[str, DataFrame], catalogue: Mapping[str, TableSpec]
) -> DataFrame:
    """Return ``(table_name, column_name, missing_id, violation_count)`` for all orphaned rows.

    Each parent's ids are aggregated together with the foreign keys that reference them. All foreign
    keys thus share one shuffle, and partial aggregation reduces a hot key to one row per task.
    """
    key_groups = _group_keys_by_parent(tables, catalogue)
    ids_df = union_all(
        tables[name].selectExpr(
            f"{group_idx} AS family", f"{member_idx} AS member", f"{column} AS id"
        )
        for group_idx, members in enumerate(key_groups)
        for member_idx, (name, column) in enumerate(members)
    )
    counts = [
        F.count_if(F.col("member") == member_idx)
        for member_idx in range(max(map(len, key_groups)))
    ]
    counts_df = (
        ids_df.filter("id IS NOT NULL")
        .groupBy("family", "id")
        .agg(F.array(counts).alias("counts"))
    )
    orphans_df = counts_df.filter("counts[0] = 0").select(
        "*", F.posexplode("counts").alias("member", VIOLATION_COUNT_COLUMN)
    )
    labels = F.lit([[list(member) for member in members] for members in key_groups])
    label = labels[F.col("family")][F.col("member")]
    return orphans_df.filter(F.col(VIOLATION_COUNT_COLUMN) > 0).select(
        label[0].alias("table_name"),
        label[1].alias("column_name"),
        F.col("id").alias("missing_id"),
        VIOLATION_COUNT_COLUMN,
    )


def find_key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return ``(constraint, key, violation_count)`` for duplicate primary and unique keys.

    ``key`` is the duplicate value as JSON. Nulls compare equal in the primary key. All keys are
    counted in one scan and one shuffle.
    """
    keys = {"primary key": F.struct(*spec.primary_key)}
    for key in spec.unique:
        keys[f"unique {', '.join(key)}"] = F.when(all_not_null(key), F.struct(*key))
    keys_df = df.select(*[expr.alias(name) for name, expr in keys.items()])
    counts_df = keys_df.groupingSets([[name] for name in keys], *keys).agg(
        F.count("*").alias(VIOLATION_COUNT_COLUMN)
    )
    duplicates_df = counts_df.filter(F.col(VIOLATION_COUNT_COLUMN) > 1).select(
        first_matching_label({name: F.isnotnull(name) for name in keys}).alias(
            "constraint"
        ),
        F.coalesce(*[to_json(F.col(name)) for name in keys]).alias("key"),
        VIOLATION_COUNT_COLUMN,
    )
    return duplicates_df.filter("constraint IS NOT NULL")


def audit_keys(
    tables: Mapping[str, DataFrame], catalogue: Mapping[str, TableSpec]
) -> DataFrame:
    """Return ``(table_name, constraint, key, violation_count)`` for all key violations."""
    duplicates_by_table = {
        name: find_key_violations(df, catalogue[name]) for name, df in tables.items()
    }
    violations_df = stack_metrics(duplicates_by_table, "table_name")
    if not any(catalogue[name].foreign_keys for name in tables):
        return violations_df
    orphans_df = check_foreign_keys(tables, catalogue).selectExpr(
        "table_name",
        "'foreign key ' || column_name AS constraint",
        "to_json(map(column_name, missing_id)) AS key",
        VIOLATION_COUNT_COLUMN,
    )
    return violations_df.unionByName(orphans_df)


def write_validated(
    write_fn: Callable[[DataFrame], DataFrame], df: DataFrame, spec: TableSpec
) -> int:
    """Write ``df`` with ``write_fn``, validate it and return the row count.

    ``write_fn`` must return the data as written. Raises `ConstraintError` if the data violates a
    row-level constraint (counted during the write) or a primary or unique key.
    """
    written = []
    metrics = {
        name: F.count_if(condition)
        for name, condition in build_violation_conditions(spec).items()
    }
    counts = write_with_metrics(
        lambda observed_df: written.append(write_fn(observed_df)),
        df,
        n=F.count("*"),
        **metrics,
    )
    row_count = counts.pop("n")
    counts.update(
        find_key_violations(*written, spec)
        .groupBy("constraint")
        .sum(VIOLATION_COUNT_COLUMN)
        .collect()
    )
    if details := "; ".join(
        f"{name}: {n} rows" for name, n in sorted(counts.items()) if n
    ):
        raise ConstraintError(f"{spec.name} breaks its constraints ({details})")
    return row_count


def _group_keys_by_parent(
    tables: Mapping[str, DataFrame], catalogue: Mapping[str, TableSpec]
) -> list[list[tuple[str, str]]]:
    """Return ``(table, column)`` pairs per parent: its id, then the foreign keys referencing it."""
    key_groups = {}
    for name in tables:
        for foreign_key in catalogue[name].foreign_keys:
            parent_key = (foreign_key.parent, catalogue[foreign_key.parent].id_column)
            key_groups.setdefault(foreign_key.parent, [parent_key]).append(
                (name, foreign_key.column)
            )
    return list(key_groups.values())


def _count_violations(
    df: DataFrame,
    conditions: Mapping[str, Column],
    id_cols: Sequence[str],
    label_col: str,
) -> DataFrame:
    invalid_df = df.filter(any_of(conditions.values()))
    violations_df = invalid_df.select(
        *id_cols, F.explode(all_matching_labels(conditions)).alias(label_col)
    )
    return violations_df.groupBy(*id_cols, label_col).agg(
        F.count("*").alias(VIOLATION_COUNT_COLUMN)
    )
