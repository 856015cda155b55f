"""Correct and reprocess quarantined orders without running a new import."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.operators.constraints import write_validated
from tidyreel.operators.dedup import rank_duplicates
from tidyreel.operators.keys import next_key
from tidyreel.plans.imports import routing
from tidyreel.plans.imports.cleansing import (
    CONTACT_KEY,
    RECENCY_ORDER,
    clean_orders,
    reject_reason,
    standardize_cities,
)
from tidyreel.plans.imports.etl import CUSTOMERS, REJECTED
from tidyreel.schemas import FINAL_CUSTOMERS, STAGING_CUSTOMERS
from tidyreel.sources.scratch import materialize, scratch_scope
from tidyreel.sources.warehouse import Warehouse

REPLAY_CHANGES = "replay_changes"

_REPORT_COLUMNS = (*CONTACT_KEY, "order_date", "unit_price")


def fix_common_entry_errors(staging: DataFrame) -> DataFrame:
    """Fix swapped emails and phones, ``yyyy/MM/dd`` dates, and decimal commas in prices."""
    is_swapped = F.expr(
        "contains(phone_raw, '@') AND contains(email_raw, '@') IS NOT TRUE"
    )

    def fix_swapped(column: str, other_column: str) -> Column:
        return F.when(is_swapped, F.col(other_column)).otherwise(F.col(column))

    date_pattern = r"\A( *\d{4})/(\d\d)/(\d\d *)\z"
    price_pattern = r"\A( *\d+),(\d\d? *)\z"
    return staging.withColumns(
        {
            "email_raw": fix_swapped("email_raw", "phone_raw"),
            "phone_raw": fix_swapped("phone_raw", "email_raw"),
            "order_date_raw": F.regexp_replace(
                "order_date_raw", date_pattern, "$1-$2-$3"
            ),
            "unit_price_raw": F.regexp_replace(
                "unit_price_raw", price_pattern, "$1.$2"
            ),
        }
    )


def replay_rejected(
    warehouse: Warehouse, staging: DataFrame, cities: DataFrame, run_time: datetime
) -> DataFrame:
    """Correct and revalidate the stored rejects, and deduplicate them against existing customers.

    The same rules apply as in a full import. Recovered rows get the next customer ids, and
    superseded customers are quarantined with their raw row from ``staging``. All other rows are
    unchanged. Returns the stored ``replay_changes``: each order whose outcome changed, with its
    ``old_reason`` and ``new_reason``.
    """
    with scratch_scope(warehouse.spark), warehouse.publish() as txn:
        customers = txn.read(CUSTOMERS)
        rejected = txn.read(REJECTED)
        record = F.from_json("raw_record", STAGING_CUSTOMERS.schema).alias("record")
        parsed = rejected.select(record, F.col("reject_reason").alias("old_reason"))
        corrected = fix_common_entry_errors(parsed.select("record.*", "old_reason"))
        replayed = materialize(standardize_cities(clean_orders(corrected), cities))
        changes = txn.replace(
            REPLAY_CHANGES, _find_changed_outcomes(replayed, customers)
        )

        outcomes = changes.selectExpr("staging_id", "new_reason AS reject_reason")
        recovered = replayed.join(
            outcomes.filter("reject_reason IS NULL"), "staging_id", "left_semi"
        )
        first_id = customers.agg(next_key("customer_id")).first()[0]
        unchanged = customers.join(
            outcomes, F.expr("source_staging_id = staging_id"), "left_anti"
        )
        superseded = staging.join(
            changes.filter("old_reason IS NULL"), "staging_id", "left_semi"
        )
        reprocessed = superseded.select(*STAGING_CUSTOMERS.names).unionByName(
            replayed.select(*STAGING_CUSTOMERS.names)
        )
        quarantined = reprocessed.join(
            outcomes.filter("reject_reason IS NOT NULL"), "staging_id"
        )
        accepted = unchanged.unionByName(
            routing.to_customer_rows(recovered, run_time, first_id)
        )
        write_validated(partial(txn.replace, CUSTOMERS), accepted, FINAL_CUSTOMERS)
        txn.replace(
            REJECTED, _merge_rejections(rejected, outcomes, quarantined, run_time)
        )
    return changes


def _find_changed_outcomes(replayed: DataFrame, customers: DataFrame) -> DataFrame:
    accepted = customers.select(
        F.col("source_staging_id").alias("staging_id"), *_REPORT_COLUMNS
    )
    candidates = replayed.select(
        *accepted.columns, "invalid", "old_reason"
    ).unionByName(accepted, allowMissingColumns=True)
    classified = rank_duplicates(candidates, CONTACT_KEY, RECENCY_ORDER).select(
        "staging_id",
        "old_reason",
        reject_reason(F.col("rn") > 1).alias("new_reason"),
        *_REPORT_COLUMNS
    )
    return classified.filter("NOT old_reason <=> new_reason")


def _merge_rejections(
    existing: DataFrame,
    changes: DataFrame,
    new_rejections: DataFrame,
    run_time: datetime,
) -> DataFrame:
    id_offset = existing.agg(next_key("rejected_id")).first()[0] - 1
    new_rows = routing.build_rejected_table(
        new_rejections.withColumn("raw_record", routing.raw_record()), run_time
    )
    renumbered = new_rows.withColumn("rejected_id", F.col("rejected_id") + id_offset)
    return renumbered.unionByName(existing.join(changes, "staging_id", "left_anti"))
