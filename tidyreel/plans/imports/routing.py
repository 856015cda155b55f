"""Route orders to the customer table or to quarantine.

Ranking comes before validation: if a contact's most recent order is invalid, its older orders are
still duplicates, and no customer record is created for that contact.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.clock import timestamp_ntz_lit
from tidyreel.functions.text import to_json
from tidyreel.operators.dedup import keep_latest, rank_duplicates
from tidyreel.operators.keys import assign_surrogate_keys
from tidyreel.operators.slicing import slice_hot_groups
from tidyreel.operators.writes import conform_to_schema
from tidyreel.plans.imports.cleansing import (
    CONTACT_KEY,
    RECENCY_ORDER,
    clean_orders,
    invalid_reason,
    is_valid,
    reject_reason,
    standardize_cities,
)
from tidyreel.schemas import FINAL_CUSTOMERS, STAGING_CUSTOMERS

CANDIDATE_FIELDS = (
    "staging_id",
    "first_name",
    "last_name",
    "full_name",
    "email",
    "phone",
    "age",
    "age_group",
    "customer_segment",
    "city",
    "country_code",
    "order_date",
    "product_id",
    "quantity",
    "unit_price",
)

REJECTION_COLUMNS = ("reject_reason", "raw_record")

# Fields that are renamed when stored in the candidate table.
_STORED_NAMES = {
    "staging_id": "source_staging_id",
    "first_name": "first_name_clean",
    "last_name": "last_name_clean",
}


def build_candidate_table(staging: DataFrame, cities: DataFrame) -> DataFrame:
    """Return every staged row, typed and enriched, with its per-contact rank in ``rn``."""
    return classify_candidates(staging, cities).drop(*REJECTION_COLUMNS)


def classify_candidates(staging: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the candidate table with the `REJECTION_COLUMNS`, which are null for accepted rows."""
    enriched = standardize_cities(_classify_orders(staging), cities)
    return enriched.select(
        *CANDIDATE_FIELDS, "rn", *REJECTION_COLUMNS
    ).withColumnsRenamed(_STORED_NAMES)


def build_customer_table(candidates: DataFrame, run_time: datetime) -> DataFrame:
    """Return the valid top-ranked candidates, with ids assigned from 1 in staging order."""
    accepted = _to_order_rows(candidates).filter(
        invalid_reason().isNull() & (F.col("rn") == 1)
    )
    return to_customer_rows(accepted, run_time)


def to_customer_rows(
    orders: DataFrame, run_time: datetime, first_id: int = 1
) -> DataFrame:
    """Convert accepted orders with standardized cities to customer table rows."""
    with_ids = assign_surrogate_keys(orders, "customer_id", ["staging_id"], first_id)
    return conform_to_schema(
        with_ids.withColumnsRenamed(_STORED_NAMES), FINAL_CUSTOMERS, run_time
    )


def get_candidate_rejections(classified: DataFrame) -> DataFrame:
    """Return the staging id and `REJECTION_COLUMNS` of invalid and duplicate candidates.

    ``classified`` is the output of `classify_candidates`.
    """
    return _select_rejections(_to_order_rows(classified))


def get_staged_rejections(staging: DataFrame) -> DataFrame:
    """Return the same result as `get_candidate_rejections`, directly from the staged rows."""
    return _select_rejections(_classify_orders(staging))


def build_rejected_table(rejections: DataFrame, run_time: datetime) -> DataFrame:
    """Add an id and a timestamp to each rejection. ``rejected_id`` is unique but has gaps."""
    return rejections.select(
        (F.monotonically_increasing_id() + 1).alias("rejected_id"),
        "staging_id",
        "reject_reason",
        "raw_record",
        timestamp_ntz_lit(run_time).alias("rejected_at"),
    )


def raw_record() -> Column:
    """Serialize the full staged row as a JSON object, including null fields."""
    return to_json(F.struct(*STAGING_CUSTOMERS.names))


def get_latest_orders(
    orders: DataFrame, *fields: str, **aggregates: Column
) -> DataFrame:
    """Return the latest cleaned order for each contact, with a ``valid`` flag.

    Only the contact key, the recency columns and the given ``fields`` are shuffled. When a full
    ranking is not needed, this aggregation is much cheaper than building the candidate table.
    """
    columns = dict.fromkeys([*CONTACT_KEY, *RECENCY_ORDER, *fields])
    return keep_latest(
        orders.select(*columns, is_valid().alias("valid")),
        CONTACT_KEY,
        RECENCY_ORDER,
        **aggregates
    )


def get_accepted_orders(orders: DataFrame, *fields: str) -> DataFrame:
    """Return the given fields of the cleaned orders that are accepted as customer records."""
    return get_latest_orders(orders, *fields).filter("valid").select(*fields)


def _classify_orders(staging: DataFrame) -> DataFrame:
    """Clean and rank the staged rows, and add the `REJECTION_COLUMNS`.

    The raw columns are kept through the ranking to avoid joining rejected rows back to staging.
    """
    slicing = slice_hot_groups(staging, CONTACT_KEY, RECENCY_ORDER, derive=clean_orders)
    ranked = rank_duplicates(clean_orders(staging), CONTACT_KEY, RECENCY_ORDER, slicing)
    classified = ranked.withColumn("reject_reason", reject_reason(F.col("rn") > 1))
    return classified.withColumn(
        "raw_record", F.when(F.isnotnull("reject_reason"), raw_record())
    )


def _to_order_rows(candidates: DataFrame) -> DataFrame:
    return candidates.withColumnsRenamed(
        {stored: name for name, stored in _STORED_NAMES.items()}
    )


def _select_rejections(classified: DataFrame) -> DataFrame:
    return classified.filter("reject_reason IS NOT NULL").select(
        "staging_id", *REJECTION_COLUMNS
    )
