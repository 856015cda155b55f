"""Customer charges, payments and balances.

A rental costs its film's rate, plus a late fee for each complete day that the copy was kept beyond
the film's rental duration. The late fee is charged on return, so an open rental has none yet.
"""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyreel.functions.clock import (
    to_calendar_date,
    exact_seconds_between,
    timestamp_ntz_lit,
    month_end,
    full_days_between,
)
from tidyreel.functions.numbers import to_money, money_sum
from tidyreel.operators.ordered import lag, running_sum, scan_groups
from tidyreel.operators.slicing import slice_hot_groups
from tidyreel.plans.rentals.facts import join_rental_films
from tidyreel.sources.scratch import materialize

LATE_FEE_PER_DAY = Decimal("1.00")

# A copy counts as lost once it is overdue by more than this many rental durations.
LOST_AFTER_DURATIONS = 2

# Rewards apply to the calendar month this many months before the as-of date.
REWARD_MONTHS_BACK = 3
ZERO_MINIMUM_MESSAGE = "the minimum purchases and the minimum amount must not be 0"


def rental_charges(
    rental: DataFrame, inventory: DataFrame, film: DataFrame
) -> DataFrame:
    """Return the ``rental_fee`` and ``late_fee`` of each rental, booked on its rental date."""
    late_days = F.greatest(_days_overdue(F.col("return_date")), F.lit(0))
    return join_rental_films(rental, inventory, film).select(
        "customer_id",
        F.col("rental_date").alias("booked_at"),
        "rental_id",
        to_money("rental_rate").alias("rental_fee"),
        to_money(late_days * LATE_FEE_PER_DAY).alias("late_fee"),
    )


def build_ledger(
    rental: DataFrame, inventory: DataFrame, film: DataFrame, payment: DataFrame
) -> DataFrame:
    """Union `rental_charges` with the ``paid`` amounts so both aggregate in a single shuffle."""
    payment_entries = payment.selectExpr(
        "customer_id", "payment_date AS booked_at", "payment_id", "amount AS paid"
    )
    return rental_charges(rental, inventory, film).unionByName(
        payment_entries, allowMissingColumns=True
    )


def customer_balances(
    rental_customer: DataFrame, ledger: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each customer's fees, payments and balance at ``as_of`` from `build_ledger` output."""
    totals = (
        ledger.filter(F.col("booked_at") <= timestamp_ntz_lit(as_of))
        .groupBy("customer_id")
        .agg(
            *[
                F.sum(col_name).alias(col_name)
                for col_name in ("rental_fee", "late_fee", "paid")
            ]
        )
    )
    accounts = rental_customer.join(totals, "customer_id", "left").select(
        "customer_id",
        to_money("rental_fee").alias("rental_fees"),
        to_money("late_fee").alias("late_fees"),
        to_money("paid").alias("payments"),
    )
    return accounts.withColumn(
        "balance", to_money(F.expr("rental_fees + late_fees - payments"))
    )


def balances_as_of(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the customer's point-in-time ``balance`` to each request, using `build_ledger` output.

    ``requests`` has three columns: a unique ID, the customer ID and the as-of timestamp. A range
    join to all earlier ledger entries would be quadratic for a high-volume customer, so requests
    are unioned with the ledger and resolved with a single running sum.
    """
    amount = to_money(F.coalesce(_total_charge(), -F.col("paid"))).alias("amount")
    entry_id = F.coalesce("rental_id", "payment_id").alias("entry_id")
    request_events = requests.toDF("request_id", "customer_id", "booked_at")
    events = ledger.select("customer_id", "booked_at", entry_id, amount).unionByName(
        request_events.withColumn("amount", F.lit(0)), allowMissingColumns=True
    )
    order_cols = ["booked_at", "request_id", "entry_id"]
    running_balances = scan_groups(
        materialize(events), ["customer_id"], order_cols, owed=running_sum("amount")
    )
    request_balances = running_balances.filter("request_id IS NOT NULL").select(
        *request_events.columns, to_money("owed")
    )
    return request_balances.toDF(*requests.columns, "balance")


def monthly_statements(rental_customer: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each customer's charges, payments and closing balance for each month with entries."""
    monthly_totals = ledger.groupBy(
        "customer_id", month_end("booked_at").alias("month_end")
    ).agg(
        money_sum(_total_charge()).alias("charges"), money_sum("paid").alias("payments")
    )
    # No skew risk: each window partition has at most one row per month.
    running_window = Window.partitionBy("customer_id").orderBy("month_end")
    return monthly_totals.join(rental_customer, "customer_id", "left_semi").withColumn(
        "closing_balance",
        to_money(F.sum(F.col("charges") - F.col("payments")).over(running_window)),
    )


def receivables_aging(
    rental: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    payment: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Apply payments to charges oldest first (FIFO) and return the unpaid amounts with their age.

    Each customer's credit becomes a negative charge that sorts first, so the running sum is the
    outstanding balance up to each rental.
    """
    charges = (
        rental_charges(
            rental.filter(F.col("rental_date") <= timestamp_ntz_lit(as_of)),
            inventory,
            film,
        )
        .select(
            "customer_id",
            "booked_at",
            "rental_id",
            to_money(_total_charge()).alias("charge"),
        )
        .filter("charge > 0")
    )
    credits = (
        payment.filter(F.col("payment_date") <= timestamp_ntz_lit(as_of))
        .groupBy("customer_id")
        .agg((-money_sum("amount")).alias("charge"))
        .filter("charge < 0")
    )
    partition_cols = ["customer_id"]
    order_cols = ["booked_at", "rental_id"]
    slicing = slice_hot_groups(
        rental.withColumnRenamed("rental_date", "booked_at"), partition_cols, order_cols
    )
    entries = charges.unionByName(credits, allowMissingColumns=True)
    running_balances = scan_groups(
        entries, partition_cols, order_cols, slicing, debt=running_sum("charge")
    )
    return running_balances.filter("debt > 0").select(
        "rental_id",
        "customer_id",
        "charge",
        to_money(F.least("charge", "debt")).alias("unpaid"),
        F.datediff(
            timestamp_ntz_lit(as_of).cast("date"), to_calendar_date("booked_at")
        ).alias("age_days"),
    )


def overdue_rentals(
    rental: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    rental_customer: DataFrame,
    address: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return rentals that are open and overdue at ``as_of``, with contact details and charges."""
    as_of_ts = timestamp_ntz_lit(as_of)
    open_rentals = rental.filter(
        (F.col("rental_date") <= as_of_ts)
        & (F.isnull("return_date") | (F.col("return_date") > as_of_ts))
    )
    overdue = (
        join_rental_films(open_rentals, inventory, film)
        .withColumn("days_overdue", _days_overdue(as_of_ts))
        .filter("days_overdue > 0")
    )
    contacts = rental_customer.join(address, "address_id", "left")
    is_lost = (
        F.col("days_overdue")
        > F.col("rental_duration").cast("long") * LOST_AFTER_DURATIONS
    )
    replacement_charge = F.when(is_lost, F.col("replacement_cost"))
    return overdue.join(contacts, "customer_id", "left").select(
        "rental_id",
        "customer_id",
        "email",
        "phone",
        "title",
        "days_overdue",
        to_money(F.col("days_overdue") * LATE_FEE_PER_DAY).alias("late_fee"),
        to_money(replacement_charge, "decimal(5,2)").alias("replacement_charge"),
    )


def monthly_payments(payment: DataFrame) -> DataFrame:
    """Return ``(customer_id, month_end, purchases, amount)`` for each month a customer paid in."""
    return payment.groupBy(
        "customer_id", month_end("payment_date").alias("month_end")
    ).agg(F.count("*").alias("purchases"), money_sum("amount").alias("amount"))


def reward_months(
    payment: DataFrame, min_purchases: int, min_amount: Decimal
) -> DataFrame:
    """Return the `monthly_payments` rows that exceed both thresholds."""
    if min_purchases == 0 or min_amount == 0:
        raise ValueError(ZERO_MINIMUM_MESSAGE)
    return monthly_payments(payment).filter(
        (F.col("purchases") > min_purchases) & (F.col("amount") > min_amount)
    )


def rewards_report(
    rental_customer: DataFrame,
    payment: DataFrame,
    as_of: date,
    min_purchases: int,
    min_amount: Decimal,
) -> DataFrame:
    """Return the customers whose payments in the reward month exceed both thresholds."""
    month_index = as_of.year * 12 + as_of.month - 1 - REWARD_MONTHS_BACK
    start, end = (
        timestamp_ntz_lit(datetime(index // 12, index % 12 + 1, 1))
        for index in (month_index, month_index + 1)
    )
    payments_in_month = payment.filter(
        (F.col("payment_date") >= start) & (F.col("payment_date") < end)
    )
    eligible_customers = reward_months(payments_in_month, min_purchases, min_amount)
    return rental_customer.join(eligible_customers, "customer_id", "left_semi")


def double_charges(payment: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Return payments that repeat a customer, rental and amount within ``within_seconds``."""
    partition_cols = ["customer_id", "rental_id", "amount"]
    order_cols = ["payment_date", "payment_id"]
    positive_payments = payment.filter("amount > 0").select(
        *partition_cols, *order_cols
    )
    with_previous = scan_groups(
        positive_payments,
        partition_cols,
        order_cols,
        earlier=lag(F.struct(*order_cols)),
    )
    gap_seconds = exact_seconds_between(
        F.col("earlier.payment_date"), F.col("payment_date")
    )
    return with_previous.filter(gap_seconds <= within_seconds).selectExpr(
        "payment_id", "earlier.payment_id AS previous_payment_id", *partition_cols
    )


def _days_overdue(as_of: Column) -> Column:
    return full_days_between(F.col("rental_date"), as_of) - F.col("rental_duration")


def _total_charge() -> Column:
    return F.col("rental_fee") + F.col("late_fee")
