"""Bulk key updates and deletes that enforce foreign key ON UPDATE and ON DELETE actions."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.logic import first_matching_label
from tidyreel.operators.lookup import join_aggregates
from tidyreel.operators.metrics import stack_metrics, union_all
from tidyreel.operators.ordered import row_number, scan_groups
from tidyreel.operators.writes import LAST_UPDATE, stamp_last_update
from tidyreel.session import run_concurrently
from tidyreel.sources.scratch import materialize
from tidyreel.tablespec import ReferentialAction, ForeignKey, TableSpec


@dataclass(frozen=True)
class KeyUpdateResult:
    """The result of `update_keys`.

    Attributes:
        tables: The updated parent tables and every child table that an update cascades to.
        moved_rows: ``(table_name, column_name, row_id, old_id, new_id)`` for each updated value,
            where ``row_id`` is the row's id before the update.
        blocked: ``(table_name, old_id, new_id, reason)`` for each rejected request.
    """

    tables: dict[str, DataFrame]
    moved_rows: DataFrame
    blocked: DataFrame


@dataclass(frozen=True)
class DeleteResult:
    """The result of `delete_rows`.

    Attributes:
        tables: The new contents of each table that a delete or SET NULL action may have changed.
        verdicts: ``(table_name, row_id, referring_rows, deleted)`` for each requested row.
    """

    tables: dict[str, DataFrame]
    verdicts: DataFrame


def update_keys(
    tables: Mapping[str, DataFrame],
    catalogue: Mapping[str, TableSpec],
    requests: Mapping[str, DataFrame],
    run_time: datetime,
) -> KeyUpdateResult:
    """Update the primary keys of several parent tables at once and cascade to referencing rows.

    ``requests`` maps each parent to ``(old_id, new_id)`` pairs, one per old id; unknown ids are
    ignored. A request is blocked if its new id is in use or requested more than once, or if a
    RESTRICT foreign key references the row. ``tables`` must include every child of these parents.
    """
    validate = partial(_validate_key_updates, tables, catalogue)
    spark = next(iter(tables.values())).sparkSession
    validation_results = run_concurrently(
        spark, {name: partial(validate, name, requests[name]) for name in requests}
    )

    updated_tables, change_logs = {}, []
    for parent, validated in validation_results.items():
        id_mapping = validated.filter("reason IS NULL").drop("reason")
        references = _get_referencing_keys(parent, catalogue)
        cascade_columns = [
            (child, fk.column)
            for child, fk in references
            if fk.on_update is ReferentialAction.CASCADE
        ]
        for name, column in [(parent, catalogue[parent].id_column), *cascade_columns]:
            updated_tables[name] = _remap_foreign_key(
                updated_tables.get(name, tables[name]), column, id_mapping, run_time
            )
            key_values = tables[name].selectExpr(
                f"'{name}' AS table_name",
                f"'{column}' AS column_name",
                f"{catalogue[name].id_column} AS row_id",
                f"{column} AS old_id",
            )
            change_logs.append(
                key_values.join(id_mapping, "old_id").select(
                    *key_values.columns, "new_id"
                )
            )
    blocked = stack_metrics(validation_results, "table_name").filter(
        "reason IS NOT NULL"
    )
    return KeyUpdateResult(updated_tables, union_all(change_logs), blocked)


def build_renumber_requests(
    tables: Mapping[str, DataFrame], catalogue: Mapping[str, TableSpec], parent: str
) -> DataFrame:
    """Build requests that assign consecutive ids to all rows of ``parent``, ordered by last update.

    New ids start above every existing or referenced id, so an orphaned foreign key cannot end up
    referencing an unrelated row.
    """
    id_column = catalogue[parent].id_column
    parent_df = tables[parent].select(id_column, LAST_UPDATE)
    referenced_ids = [
        tables[child].select(fk.column)
        for child, fk in _get_referencing_keys(parent, catalogue)
    ]
    used_ids = union_all(
        ids.toDF("id") for ids in [parent_df.select(id_column), *referenced_ids]
    )
    max_id = used_ids.agg(F.max("id")).first()[0]
    numbered = scan_groups(parent_df, [], [LAST_UPDATE, id_column], place=row_number())
    return numbered.select(id_column, F.col("place") + max_id).toDF("old_id", "new_id")


def delete_rows(
    tables: Mapping[str, DataFrame],
    catalogue: Mapping[str, TableSpec],
    requests: Mapping[str, DataFrame],
    run_time: datetime,
) -> DeleteResult:
    """Delete the requested rows unless a foreign key blocks the delete.

    ``requests`` maps each table to a single column of ids, all validated against the original
    tables. ON DELETE SET NULL is applied unless the column is required, in which case it behaves
    like RESTRICT. ``tables`` must include every table that references a requested one.
    """
    updated_tables, validation_results = {}, {}
    for parent, requested_ids in requests.items():
        id_column = catalogue[parent].id_column
        references = _get_referencing_keys(parent, catalogue)
        set_null_refs = [
            (child, fk)
            for child, fk in references
            if fk.on_delete is ReferentialAction.SET_NULL
            and fk.column not in catalogue[child].required
        ]
        blocking_refs = [ref for ref in references if ref not in set_null_refs]

        parent_ids = tables[parent].select(F.col(id_column).alias("row_id"))
        matched_ids = parent_ids.join(
            requested_ids.toDF("row_id").distinct(), "row_id", "left_semi"
        )
        ref_counts = _count_referencing_rows(
            matched_ids, "row_id", tables, blocking_refs
        )
        validation_results[parent] = materialize(
            ref_counts.withColumn("deleted", F.col("referring_rows") == 0)
        )

        deleted_ids = (
            validation_results[parent]
            .filter("deleted")
            .selectExpr("row_id AS old_id", "null AS new_id")
        )
        parent_df = updated_tables.get(parent, tables[parent])
        updated_tables[parent] = parent_df.join(
            deleted_ids, F.col(id_column) == F.col("old_id"), "left_anti"
        )
        for child, fk in set_null_refs:
            updated_tables[child] = _remap_foreign_key(
                updated_tables.get(child, tables[child]),
                fk.column,
                deleted_ids,
                run_time,
            )
    return DeleteResult(updated_tables, stack_metrics(validation_results, "table_name"))


def _validate_key_updates(
    tables: Mapping[str, DataFrame],
    catalogue: Mapping[str, TableSpec],
    parent: str,
    requests: DataFrame,
) -> DataFrame:
    id_column = catalogue[parent].id_column
    references = _get_referencing_keys(parent, catalogue)
    blocking_refs = [
        (child, fk)
        for child, fk in references
        if fk.on_update is ReferentialAction.RESTRICT
    ]

    parent_ids = tables[parent].select(F.col(id_column).alias("old_id"))
    matched_requests = requests.join(parent_ids, "old_id", "left_semi")
    new_id_usage = (
        matched_requests.groupBy("new_id")
        .agg(F.count("*").alias("claims"))
        .join(
            parent_ids.selectExpr("old_id AS new_id", "true AS in_use"),
            "new_id",
            "left",
        )
    )
    reason = first_matching_label(
        {
            "new id is in use": F.col("in_use"),
            "new id is requested more than once": F.col("claims") > 1,
            "other rows refer to the old id": F.col("referring_rows") > 0,
        }
    )
    ref_counts = _count_referencing_rows(
        join_aggregates(matched_requests, new_id_usage, "new_id"),
        "old_id",
        tables,
        blocking_refs,
    )
    return materialize(ref_counts.select("old_id", "new_id", reason.alias("reason")))


def _get_referencing_keys(
    parent: str, catalogue: Mapping[str, TableSpec]
) -> list[tuple[str, ForeignKey]]:
    return [
        (name, fk)
        for name, spec in catalogue.items()
        for fk in spec.foreign_keys
        if fk.parent == parent
    ]


def _count_referencing_rows(
    df: DataFrame,
    id_column: str,
    tables: Mapping[str, DataFrame],
    references: list[tuple[str, ForeignKey]],
) -> DataFrame:
    if not references:
        return df.withColumn("referring_rows", F.lit(0).cast("long"))
    referenced_ids = union_all(
        tables[child].select(fk.column).toDF(id_column) for child, fk in references
    )
    counts = referenced_ids.groupBy(id_column).agg(F.count("*").alias("referring_rows"))
    return df.join(counts, id_column, "left").fillna(0, "referring_rows")


def _remap_foreign_key(
    df: DataFrame, column: str, id_mapping: DataFrame, run_time: datetime
) -> DataFrame:
    joined = df.join(id_mapping, F.col(column) == F.col("old_id"), "left")
    is_remapped = F.isnotnull("old_id")
    remapped = joined.withColumn(
        column, F.when(is_remapped, F.col("new_id")).otherwise(F.col(column))
    )
    return stamp_last_update(remapped, run_time, is_remapped).select(*df.columns)
