"""Link imported customers to rental accounts by email."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.numbers import to_money
from tidyreel.functions.text import trim_and_lower
from tidyreel.operators.dedup import keep_latest
from tidyreel.operators.keys import assign_surrogate_keys, next_key
from tidyreel.operators.lookup import join_aggregates
from tidyreel.operators.writes import apply_defaults
from tidyreel.plans.imports.routing import get_accepted_orders
from tidyreel.plans.rentals.customers import customer_activity
from tidyreel.schemas import RENTAL_CUSTOMER
from tidyreel.sources.scratch import materialize, scratch_scope
from tidyreel.sources.warehouse import Warehouse

NEW_ACCOUNTS = "new_accounts"
HIGHEST_CUSTOMER_ID = "highest_customer_id"

_NEW_ACCOUNT_COLUMNS = """customer_id bigint, source_staging_id bigint, first_name string,
    last_name string, email string, activebool boolean, create_date date,
    last_update timestamp_ntz, active int"""


def create_accounts(
    warehouse: Warehouse,
    orders: DataFrame,
    rental_customer: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Create an account for each accepted email that has none, and return the new accounts.

    Ids continue after those in ``rental_customer`` and those assigned by earlier runs. The id
    high-water mark is published with the accounts, so reruns are idempotent.
    """
    with scratch_scope(warehouse.spark), warehouse.publish() as draft:
        draft.declare(NEW_ACCOUNTS, _NEW_ACCOUNT_COLUMNS)
        existing_emails = rental_customer.select(
            trim_and_lower("email").alias("email")
        ).union(draft.read(NEW_ACCOUNTS).select("email"))
        customers = get_accepted_orders(
            orders, "staging_id", "first_name", "last_name", "email"
        )
        new_customers = materialize(
            keep_latest(customers, ["email"], ["staging_id"])
            .join(existing_emails.distinct(), "email", "left_anti")
            .withColumnRenamed("staging_id", "source_staging_id")
        )

        first_id = rental_customer.agg(next_key("customer_id")).first()[0]
        if HIGHEST_CUSTOMER_ID in draft.marks:
            first_id = max(first_id, draft.marks[HIGHEST_CUSTOMER_ID] + 1)
        with_ids = assign_surrogate_keys(
            new_customers, "customer_id", ["source_staging_id"], first_id
        )
        new_accounts = draft.append(
            NEW_ACCOUNTS, apply_defaults(with_ids, RENTAL_CUSTOMER, run_time)
        )
        draft.marks[HIGHEST_CUSTOMER_ID] = first_id + new_accounts.count() - 1
    return new_accounts


def link_to_accounts(
    orders: DataFrame, rental_customer: DataFrame, rental: DataFrame, payment: DataFrame
) -> DataFrame:
    """Enrich each accepted order with the account, rental and payment totals for its email."""
    accounts = rental_customer.join(
        customer_activity(rental, payment), "customer_id", "left"
    )
    email_stats = accounts.groupBy(trim_and_lower("email").alias("email")).agg(
        F.count("*").alias("accounts"),
        F.min("customer_id").alias("first_customer_id"),
        F.sum("rentals").alias("rentals"),
        F.max("last_rental").alias("last_rental"),
        F.sum("total_paid").alias("total_paid"),
    )
    linked = join_aggregates(
        get_accepted_orders(orders, "staging_id", "email"), email_stats, "email", "left"
    )
    return (
        linked.select("staging_id", *email_stats.columns)
        .fillna(0, ["accounts", "rentals"])
        .withColumn("total_paid", to_money("total_paid"))
    )
