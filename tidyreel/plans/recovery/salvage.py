"""Validate a restored dump against table constraints and quarantine invalid rows with a reason."""

from collections.abc import Mapping, Sequence
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.logic import all_matching_labels, all_not_null, any_of
from tidyreel.functions.text import to_json
from tidyreel.operators.constraints import build_invalid_value_conditions
from tidyreel.operators.lookup import join_aggregates
from tidyreel.schemas import RENTAL_TABLES
from tidyreel.session import run_concurrently
from tidyreel.sources.warehouse import Draft, Warehouse
from tidyreel.tablespec import TableSpec

WITHHELD_ROWS = "withheld_rows"
VALUE_VIOLATIONS = "value_violations"

LINE_KEY = ("file_id", "line_no")


def salvage_tables(
    tables: Mapping[str, DataFrame],
    target: Warehouse,
    catalogue: Mapping[str, TableSpec] = RENTAL_TABLES,
) -> DataFrame:
    """Publish the rows that satisfy all constraints to ``target`` and return ``withheld_rows``.

    Each table must include the `LINE_KEY` columns. Rows are quarantined for an invalid ``value``,
    for duplicating the ``primary_key`` or a ``unique_key`` of an earlier line, or for a
    ``reference`` to a missing or quarantined row. Each check applies only to rows that passed the
    previous ones, and parent tables are processed before their children. ``value_violations``
    records the line and column of each invalid value.
    """
    parents = {
        name: {key.parent for key in spec.foreign_keys}
        for name, spec in catalogue.items()
    }
    sorter = TopologicalSorter(parents)
    sorter.prepare()
    with target.publish() as draft:
        line_key_ddl = next(iter(tables.values())).select(*LINE_KEY).schema.toDDL()
        violation_ddl = (
            "row_id bigint, reason string, bad_columns array<string>, record string"
        )
        draft.reset(
            WITHHELD_ROWS, f"table_name string, {line_key_ddl}, {violation_ddl}"
        )
        while ready := sorter.get_ready():
            jobs = {
                name: partial(_salvage_table, draft, tables[name], catalogue[name])
                for name in ready
            }
            run_concurrently(target.spark, jobs)
            sorter.done(*ready)
        quarantined = draft.read(WITHHELD_ROWS)
        bad_column = F.explode("bad_columns").alias("column_name")
        violations = quarantined.filter("reason = 'value'").select(
            "table_name", *LINE_KEY, "row_id", bad_column
        )
        draft.replace(VALUE_VIOLATIONS, violations)
    return quarantined


def _salvage_table(draft: Draft, rows: DataFrame, spec: TableSpec) -> None:
    flagged = rows.withColumns({"reason": F.lit(None), "bad_columns": F.lit(None)})
    flagged = _flag_violations(flagged, "value", build_invalid_value_conditions(spec))
    flagged = _flag_duplicates(flagged, "primary_key", spec.primary_key, F.lit(True))
    for key in spec.unique:
        flagged = _flag_duplicates(flagged, "unique_key", key, all_not_null(key))

    orphan_conditions = {}
    for key in sorted(spec.foreign_keys, key=lambda key: spec.names.index(key.column)):
        parent = draft.read(key.parent)
        parent_id_column = f"parent_of_{key.column}"
        parent_ids = parent.select(parent[0].alias(parent_id_column))
        flagged = flagged.join(
            parent_ids, F.col(key.column) == F.col(parent_id_column), "left"
        )
        orphan_conditions[key.column] = F.isnotnull(key.column) & F.isnull(
            parent_id_column
        )
    flagged = _flag_violations(flagged, "reference", orphan_conditions)

    is_valid = F.isnull("reason")
    audit_columns = [
        F.lit(spec.name).alias("table_name"),
        F.col(spec.id_column).cast("long").alias("row_id"),
        F.when(~is_valid, to_json(F.struct(*spec.names))).alias("record"),
    ]
    draft.reset(spec.name, spec.schema)
    results = flagged.select(
        *spec.names, *LINE_KEY, "reason", "bad_columns", *audit_columns
    )
    draft.route(results, F.when(is_valid, spec.name).otherwise(WITHHELD_ROWS))


def _flag_violations(
    rows: DataFrame,
    reason: str,
    conditions: Mapping[str, Column],
    is_invalid: Column | None = None,
) -> DataFrame:
    """Set ``reason`` and ``bad_columns`` on invalid rows that are not already flagged.

    ``is_invalid`` defaults to matching any of the per-column ``conditions``.
    """
    should_flag = F.isnull("reason") & (
        any_of(conditions.values()) if is_invalid is None else is_invalid
    )
    updates = {"reason": F.lit(reason), "bad_columns": all_matching_labels(conditions)}
    return rows.withColumns(
        {
            name: F.when(should_flag, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def _flag_duplicates(
    rows: DataFrame, reason: str, key_columns: Sequence[str], is_eligible: Column
) -> DataFrame:
    line_key = F.struct(*LINE_KEY)
    keyed = rows.withColumn("key", F.struct(*key_columns))
    grouped = keyed.filter(F.isnull("reason") & is_eligible).groupBy("key")
    duplicate_keys = grouped.agg(
        F.min(line_key).alias("first"), F.count("*").alias("n")
    ).filter("n > 1")
    joined = join_aggregates(keyed, duplicate_keys, "key", "left")
    return _flag_violations(joined, reason, {}, line_key > F.col("first")).select(
        *rows.columns
    )
