"""Post checkouts, returns and payments, enforcing foreign key and unique constraints."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.logic import first_matching_label
from tidyreel.functions.text import to_json
from tidyreel.operators.filters import build_key_pruning_filter
from tidyreel.operators.lookup import join_aggregates
from tidyreel.operators.metrics import union_all
from tidyreel.operators.reconcile import fingerprint_tables
from tidyreel.operators.writes import conform_to_schema, stamp_last_update
from tidyreel.schemas import PAYMENT, RENTAL
from tidyreel.sources.scratch import materialize, scratch_scope
from tidyreel.sources.warehouse import Draft, Warehouse
from tidyreel.tablespec import TableSpec

REFUSED_TRANSACTIONS = "refused_transactions"
TRANSACTION_SPECS = {"checkout": RENTAL, "return": RENTAL, "payment": PAYMENT}

# Static parent tables that transactions reference.
PARENT_TABLES = ("rental_customer", "staff", "inventory")

_REFUSED_COLUMNS = "row_id bigint, kind string, reason string, record string"


def post_transactions(
    warehouse: Warehouse,
    parent_tables: Mapping[str, DataFrame],
    kind: str,
    batch: DataFrame,
    run_time: datetime,
) -> bool:
    """Validate a batch of transactions and upsert it into ``rental`` or ``payment``.

    ``kind`` is a key of `TRANSACTION_SPECS`, and ``batch`` must have one row per id. A return
    supplies ``rental_id`` and ``return_date``. Rows that reference a missing parent, or duplicate
    the key of an earlier or existing row, are written to ``refused_transactions`` with the first
    matching reason. Dates and amounts are not validated. Posting is idempotent: it returns False
    without writing if the batch has already been posted.
    """
    spec = TRANSACTION_SPECS[kind]
    batch_fingerprint = f"{kind}: {fingerprint_tables(batch)}"
    if warehouse.current().has_finished(batch_fingerprint):
        return False

    with scratch_scope(warehouse.spark), warehouse.publish() as draft:
        for table in (RENTAL, PAYMENT):
            draft.declare(table.name, table.schema, table.primary_key)
        draft.declare(REFUSED_TRANSACTIONS, _REFUSED_COLUMNS, ["row_id", "kind"])

        df = conform_to_schema(batch, spec, run_time)
        if kind == "checkout":
            df = _validate_checkouts(draft, parent_tables, df)
        elif kind == "payment":
            df = _validate_payments(draft, parent_tables, df)
        else:
            df = _validate_returns(draft, df)
        validated = materialize(stamp_last_update(df, run_time))
        rejected = validated.filter("reason IS NOT NULL").select(
            F.col(spec.id_column).alias("row_id"),
            F.lit(kind).alias("kind"),
            "reason",
            to_json(F.struct(*spec.names)).alias("record"),
        )
        draft.upsert_all(
            {
                spec.name: validated.filter("reason IS NULL"),
                REFUSED_TRANSACTIONS: rejected,
            }
        )
        draft.finish(batch_fingerprint)
    return True


def build_posting_report(warehouse: Warehouse) -> DataFrame:
    """Return every posted checkout and payment with its stored values or rejection reason."""
    release = warehouse.current()
    rentals = release.read(RENTAL.name).selectExpr(
        "'rental' AS table_name", "rental_id AS row_id", "return_date", "last_update"
    )
    payments = release.read(PAYMENT.name).selectExpr(
        "'payment' AS table_name", "payment_id row_id"
    )
    rejected = release.read(REFUSED_TRANSACTIONS).filter("kind != 'return'")
    rejection_reasons = rejected.selectExpr(
        "if(kind = 'checkout', 'rental', kind) table_name", "row_id", "reason"
    )
    return union_all([rejection_reasons, rentals, payments], fill_missing=True)


def _validate_checkouts(
    draft: Draft, parent_tables: Mapping[str, DataFrame], df: DataFrame
) -> DataFrame:
    inventory_ids = parent_tables["inventory"].select("inventory_id")
    validated = materialize(
        _validate_inserts(draft, RENTAL, df, parent_tables, inventory=inventory_ids)
    )
    unique_key = list(RENTAL.unique[0])
    existing = draft.read(RENTAL.name).filter(
        build_key_pruning_filter(validated.select(*unique_key))
    )
    incoming = validated.filter("reason IS NULL").selectExpr(
        *unique_key, "rental_id AS holder"
    )
    # Existing rows have a null holder, which sorts first, so they take precedence over new rows.
    by_key = incoming.unionByName(
        existing.select(*unique_key), allowMissingColumns=True
    ).groupBy(*unique_key)
    first_per_key = by_key.agg(F.min(F.struct("holder"))["holder"].alias("holder"))
    is_duplicate = ~F.col("holder").eqNullSafe(F.col("rental_id"))
    reason = F.coalesce("reason", F.when(is_duplicate, "duplicate"))
    return join_aggregates(validated, first_per_key, unique_key, "left").withColumn(
        "reason", reason
    )


def _validate_payments(
    draft: Draft, parent_tables: Mapping[str, DataFrame], df: DataFrame
) -> DataFrame:
    rental_ids = draft.look_up(RENTAL.name, df.select("rental_id")).select("rental_id")
    return _validate_inserts(draft, PAYMENT, df, parent_tables, rental=rental_ids)


def _validate_returns(draft: Draft, df: DataFrame) -> DataFrame:
    existing = draft.look_up(RENTAL.name, df.select("rental_id")).drop("return_date")
    returns = df.select("rental_id", "return_date").join(existing, "rental_id", "left")
    return returns.withColumn("reason", F.when(F.isnull("rental_date"), "rental"))


def _validate_inserts(
    draft: Draft,
    spec: TableSpec,
    df: DataFrame,
    parent_tables: Mapping[str, DataFrame],
    **extra_parent_ids: DataFrame,
) -> DataFrame:
    """Set ``reason`` to the first missing parent, or else to "duplicate" if the row's id exists."""
    parent_ids = {
        "customer": parent_tables["rental_customer"].select("customer_id"),
        "staff": parent_tables["staff"].select("staff_id"),
        **extra_parent_ids,
    }
    existing_ids = draft.look_up(spec.name, df.select(spec.id_column)).select(
        spec.id_column
    )
    for name, ids in {**parent_ids, "own_id": existing_ids}.items():
        df = df.join(ids.withColumn(f"has_{name}", F.lit(True)), ids.columns, "left")
    fk_violations = {name: F.isnull(f"has_{name}") for name in parent_ids}
    reason = first_matching_label({**fk_violations, "duplicate": F.col("has_own_id")})
    return df.select(*spec.names, reason.alias("reason"))
