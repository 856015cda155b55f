"""Maintenance jobs for the stored rental tables. Each publishes all its tables in one release."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.clock import timestamp_ntz_lit
from tidyreel.functions.logic import first_matching_label
from tidyreel.operators.constraints import build_violation_conditions
from tidyreel.operators.referential import delete_rows, update_keys
from tidyreel.operators.writes import apply_changes, stamp_last_update
from tidyreel.plans.integrity.changelog import (
    CUSTOMER,
    LOG_ORDER,
    is_delete,
    get_latest_changes,
    get_key_change_requests,
)
from tidyreel.plans.integrity.films import FILM_TERMS, FILMS
from tidyreel.plans.rentals.catalogue import film_stems
from tidyreel.schemas import RENTAL_CUSTOMER, RENTAL_TABLES
from tidyreel.sources.scratch import materialize, scratch_scope
from tidyreel.sources.warehouse import Warehouse

CUSTOMERS = RENTAL_CUSTOMER.name
ACCOUNT_TABLES = (CUSTOMERS, "rental", "payment")

APPLIED_CHANGES = "applied_changes"
REFUSED_CHANGES = "refused_changes"
MOVED_ROWS = "moved_rows"
BLOCKED_MOVES = "blocked_moves"
CHANGED_KEYS = "changed_keys"
BLOCKED_KEY_CHANGES = "blocked_key_changes"
DELETE_VERDICTS = "delete_verdicts"
BLOCKED_DELETES = "blocked_deletes"


def merge_changes(warehouse: Warehouse, changes: DataFrame, run_time: datetime) -> None:
    """Merge a CDC batch into the customer table, setting ``last_update`` on each written row.

    Changes that violate a table constraint are not applied. Each is recorded once in
    ``refused_changes`` with the violated constraint, even if it is redelivered.

    ``applied_changes`` tracks the log position of each customer's last applied change, including
    deletes. Older changes are ignored, so batches can safely be replayed or arrive out of order.
    """
    reason = F.when(
        ~is_delete(), first_matching_label(build_violation_conditions(RENTAL_CUSTOMER))
    )
    validated = changes.withColumn("reason", reason)
    rejected = validated.filter("reason IS NOT NULL").distinct()
    accepted = stamp_last_update(
        get_latest_changes(validated.filter("reason IS NULL")), run_time
    )
    log_position = F.struct(*LOG_ORDER)
    with scratch_scope(warehouse.spark), warehouse.publish() as draft:
        draft.declare(REFUSED_CHANGES, rejected.schema, ["change_id"])
        draft.upsert(REFUSED_CHANGES, rejected)
        draft.declare(
            APPLIED_CHANGES, changes.select(*CUSTOMER, *LOG_ORDER).schema, CUSTOMER
        )
        last_applied = draft.read(APPLIED_CHANGES).select(
            *CUSTOMER, log_position.alias("applied")
        )
        joined = accepted.join(last_applied, list(CUSTOMER), "left")
        pending = materialize(
            joined.filter(F.isnull("applied") | (log_position > F.col("applied")))
        )
        draft.upsert(APPLIED_CHANGES, pending)
        draft.replace(
            CUSTOMERS,
            apply_changes(draft.read(CUSTOMERS), pending, CUSTOMER, is_delete()),
        )


def renumber_customers(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    changes: DataFrame,
    run_time: datetime,
) -> None:
    """Apply the change log's customer id updates to the customer, rental and payment ``tables``.

    Publishes the three tables, every changed row in ``moved_rows``, and the requests that would
    cause a key collision in ``blocked_moves``.
    """
    column_renames = {"old_id": "old_customer_id", "new_id": "new_customer_id"}
    with scratch_scope(warehouse.spark), warehouse.publish() as draft:
        result = update_keys(
            tables,
            RENTAL_TABLES,
            {CUSTOMERS: get_key_change_requests(changes)},
            run_time,
        )
        audit_tables = {
            MOVED_ROWS: result.moved_rows.drop("column_name").withColumnsRenamed(
                column_renames
            ),
            BLOCKED_MOVES: result.blocked.drop("table_name").withColumnsRenamed(
                column_renames
            ),
        }
        draft.replace_all(result.tables | audit_tables)


def renumber_keys(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    requests: Mapping[str, DataFrame],
    run_time: datetime,
) -> None:
    """Apply ``(old_id, new_id)`` key updates to any of the rental ``tables`` simultaneously.

    Publishes the changed tables, every changed value in ``changed_keys``, and the requests blocked
    by a key collision or foreign key constraint in ``blocked_key_changes``. Rebuilds
    ``film_terms``, if it exists, when the requests include the film table.
    """
    with scratch_scope(warehouse.spark), warehouse.publish() as draft:
        result = update_keys(tables, RENTAL_TABLES, requests, run_time)
        audit_tables = {
            CHANGED_KEYS: result.moved_rows,
            BLOCKED_KEY_CHANGES: result.blocked,
        }
        written_tables = draft.replace_all(result.tables | audit_tables)
        if FILMS in requests and FILM_TERMS in draft.table_names():
            draft.replace(FILM_TERMS, film_stems(written_tables[FILMS]))


def purge(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    changes: DataFrame,
    returned_before: datetime,
    run_time: datetime,
) -> DataFrame:
    """Apply the change log's customer deletes and delete rentals returned before the cutoff.

    Rows that are still referenced are not deleted. Publishes both tables and ``blocked_deletes``,
    and returns the stored ``delete_verdicts``.
    """
    expired_rentals = tables["rental"].filter(
        F.col("return_date") < timestamp_ntz_lit(returned_before)
    )
    requests = {
        CUSTOMERS: changes.filter(is_delete()).select(*CUSTOMER),
        "rental": expired_rentals.select("rental_id"),
    }
    with scratch_scope(warehouse.spark), warehouse.publish() as draft:
        result = delete_rows(tables, RENTAL_TABLES, requests, run_time)
        blocked = result.verdicts.filter("NOT deleted")
        audit_tables = {DELETE_VERDICTS: result.verdicts, BLOCKED_DELETES: blocked}
        return draft.replace_all(result.tables | audit_tables)[DELETE_VERDICTS]
