"""Boundary cases for the reports, with hand-calculated expected results. All data is synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal as D
from math import log

import pytest

from tests.awkward import format_dump_line, write_tables
from tests.support import NOW, assert_rows, order
from tidyreel.plans.registry import named_queries
from tidyreel.schemas import INPUT_TABLES

ONE_MICROSECOND = timedelta(microseconds=1)

# Default values for non-nullable columns that a test does not set.
DEFAULTS_BY_TYPE = {
    "string": "",
    "boolean": True,
    "date": NOW.date(),
    "timestamp_ntz": NOW,
}

# One film, at 2.50 for three days, with two copies in one store and a third in another.
BASE_TABLES = {
    "film": [
        {"film_id": 1, "title": "Red Fox", "rental_duration": 3}
        | {"rental_rate": D("2.50"), "replacement_cost": D("20.00")}
    ],
    "inventory": [
        {"inventory_id": inventory_id, "film_id": 1, "store_id": store_id}
        for inventory_id, store_id in [(1, 1), (2, 1), (3, 2)]
    ],
    "rental_customer": [{"customer_id": 7, "email": "ada@mail.test", "address_id": 1}],
    "address": [{"address_id": 1, "phone": "555"}],
    "dim_city_lookup": [
        {"city_alias": "izmir", "city_name": "Izmir", "country_code": "TR"}
    ],
}


def make_timestamp(month: int, day: int, hour: int = 0) -> datetime:
    return datetime(2026, month, day, hour)


def make_rental(rental_id, start, end=None, copy=1, customer=7) -> dict:
    keys = {"rental_id": rental_id, "inventory_id": copy, "customer_id": customer}
    return {**keys, "rental_date": start, "return_date": end}


def make_payment(payment_id, paid_at, amount, rental_id=1, customer=7) -> dict:
    keys = {"payment_id": payment_id, "rental_id": rental_id, "customer_id": customer}
    return {**keys, "payment_date": paid_at, "amount": D(amount)}


def make_row_with_defaults(table: str, overrides: dict) -> tuple:
    return tuple(
        overrides.get(
            field.name,
            (
                None
                if field.nullable
                else DEFAULTS_BY_TYPE.get(field.dataType.typeName(), 0)
            ),
        )
        for field in INPUT_TABLES[table].schema
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables: list[dict]):
        inputs = (BASE_TABLES | tables).items()
        rows = {
            table: [make_row_with_defaults(table, row) for row in records]
            for table, records in inputs
        }
        return named_queries()[name](spark, write_tables(tmp_path, rows))

    return run_query


def test_late_fee_requires_a_return_at_least_one_full_day_late(run):
    start = make_timestamp(3, 1, 10)
    return_dates = [
        make_timestamp(3, 4, 10),
        make_timestamp(3, 5, 10) - ONE_MICROSECOND,
        make_timestamp(3, 5, 10),
        None,
        make_timestamp(4, 3, 10),
    ]
    rentals = [
        make_rental(rental_id, start, end) for rental_id, end in enumerate(return_dates)
    ]
    payments = [
        make_payment(1, make_timestamp(4, 1), "5.00"),
        make_payment(2, make_timestamp(4, 1) + ONE_MICROSECOND, "9.00"),
    ]
    balance_df = run("get_customer_balance", rental=rentals, payment=payments)
    assert_rows(balance_df, [(7, D("12.50"), D("31.00"), D("5.00"), D("38.50"))])


def test_receivables_aging_applies_payments_to_oldest_charges_first(run):
    rentals = [
        make_rental(3, make_timestamp(6, 1)),
        make_rental(1, make_timestamp(6, 10, 23), make_timestamp(6, 15, 23)),
        make_rental(2, make_timestamp(6, 10, 23)),
    ]
    rentals += [make_rental(4, NOW, customer=8), make_rental(5, NOW + ONE_MICROSECOND)]
    payments = [
        make_payment(1, NOW, "4.00"),
        make_payment(2, NOW, "-0.50"),
        make_payment(3, NOW + ONE_MICROSECOND, "9.00"),
    ]
    payments.append(make_payment(4, NOW, "-1.00", customer=8))
    assert_rows(
        run("receivables_aging", rental=rentals, payment=payments),
        [
            (1, 7, D("4.50"), D("3.50"), 21),
            (2, 7, D("2.50"), D("2.50"), 21),
            (4, 8, D("2.50"), D("2.50"), 0),
        ],
    )


def test_replacement_cost_applies_when_overdue_by_more_than_twice_the_duration(run):
    rentals = [
        make_rental(1, make_timestamp(6, 27) + ONE_MICROSECOND),
        make_rental(2, make_timestamp(6, 27), NOW + ONE_MICROSECOND),
        make_rental(3, make_timestamp(6, 22)),
    ]
    rentals += [
        make_rental(4, make_timestamp(6, 21), customer=8),
        make_rental(5, make_timestamp(1, 1), NOW),
    ]
    assert_rows(
        run("overdue_rentals", rental=rentals),
        [
            (2, 7, "ada@mail.test", "555", "Red Fox", 1, D("1.00"), D("0.00")),
            (3, 7, "ada@mail.test", "555", "Red Fox", 6, D("6.00"), D("0.00")),
            (4, 8, None, None, "Red Fox", 7, D("7.00"), D("20.00")),
        ],
    )


def test_statements_book_late_fees_in_the_rental_month_and_skip_inactive_months(run):
    rentals = [
        make_rental(1, make_timestamp(2, 1) - ONE_MICROSECOND, make_timestamp(2, 6)),
        make_rental(2, make_timestamp(2, 1)),
        make_rental(3, NOW, customer=8),
    ]
    assert_rows(
        run(
            "monthly_statements",
            rental=rentals,
            payment=[make_payment(1, make_timestamp(4, 30), "10.00")],
        ),
        [
            (7, date(2026, 1, 31), D("4.50"), D("0.00"), D("4.50")),
            (7, date(2026, 2, 28), D("2.50"), D("0.00"), D("7.00")),
            (7, date(2026, 4, 30), D("0.00"), D("10.00"), D("-3.00")),
        ],
    )


def test_balance_at_checkout_includes_entries_with_the_same_timestamp(run):
    rentals = [
        make_rental(1, make_timestamp(1, 1)),
        make_rental(2, make_timestamp(1, 1)),
        make_rental(3, make_timestamp(1, 2), copy=404),
    ]
    payments = [
        make_payment(1, make_timestamp(1, 1), "1.00"),
        make_payment(2, make_timestamp(1, 1) + ONE_MICROSECOND, "3.00"),
    ]
    assert_rows(
        run("balance_at_checkout", rental=rentals, payment=payments),
        [
            (1, 7, make_timestamp(1, 1), D("4.00")),
            (2, 7, make_timestamp(1, 1), D("4.00")),
            (3, 7, make_timestamp(1, 2), D("1.00")),
        ],
    )


def test_reward_requires_more_than_five_payments_and_a_total_above_thirty(run):
    amounts_by_month = {1: ["5.00"] * 6, 2: ["9.00"] * 5, 3: ["6.00"] * 5 + ["0.01"]}
    entries = [
        (make_timestamp(month, 28), amount)
        for month, amounts in amounts_by_month.items()
        for amount in amounts
    ]
    payments = [
        make_payment(payment_id, *entry) for payment_id, entry in enumerate(entries)
    ]
    assert_rows(
        run("rewards_by_month", payment=payments),
        [(7, date(2026, 3, 31), 6, D("30.01"))],
    )


def test_duplicate_payment_window_includes_exactly_one_minute(run):
    minute = timedelta(minutes=1)
    payment_dates = {
        2: NOW,
        1: NOW,
        3: NOW + minute,
        4: NOW + 2 * minute + ONE_MICROSECOND,
    }
    payments = [
        make_payment(payment_id, paid_at, "2.50")
        for payment_id, paid_at in payment_dates.items()
    ]
    payments += [
        make_payment(5, NOW, "2.51"),
        make_payment(6, NOW, "0.00"),
        make_payment(7, NOW, "0.00"),
    ]
    duplicates_df = run("double_charges", payment=payments)
    assert_rows(duplicates_df, [(2, 1, 7, 1, D("2.50")), (3, 2, 7, 1, D("2.50"))])


def test_cohort_retention_counts_distinct_customers_per_calendar_month(run):
    visits = [
        (make_timestamp(2, 1) - ONE_MICROSECOND, 7),
        (make_timestamp(2, 1), 7),
        (make_timestamp(2, 9), 7),
        (make_timestamp(1, 1), 8),
        (make_timestamp(4, 30), 8),
    ]
    rentals = [
        make_rental(n, start, customer=customer)
        for n, (start, customer) in enumerate(visits)
    ]
    january = date(2026, 1, 1)
    assert_rows(
        run("cohort_retention", rental=rentals),
        [(january, 0, 2, 2, 1.0), (january, 1, 1, 2, 0.5), (january, 3, 1, 2, 0.5)],
    )


def test_copies_out_includes_midnight_checkouts_and_excludes_midnight_returns(run):
    rentals = [
        make_rental(1, make_timestamp(3, 1), make_timestamp(3, 3)),
        make_rental(2, make_timestamp(3, 1, 9), make_timestamp(3, 2, 9)),
    ]
    rentals += [
        make_rental(3, make_timestamp(6, 29) + ONE_MICROSECOND, copy=3),
        make_rental(4, make_timestamp(5, 2), make_timestamp(5, 1), copy=2),
    ]
    daily_df = run("copies_out_by_day", rental=rentals)
    assert daily_df.count() == 2 * (365 + 181)
    assert_rows(
        daily_df.filter("copies_out > 0"),
        [
            (1, date(2026, 3, 1), 1, 1),
            (1, date(2026, 3, 2), 1, 1),
            (2, date(2026, 6, 30), 1, 0),
        ],
    )


def test_utilization_counts_overlaps_once_and_only_within_the_period(run):
    rentals = [
        make_rental(1, datetime(2025, 12, 1), make_timestamp(1, 2)),
        make_rental(2, make_timestamp(1, 1, 12), make_timestamp(1, 2, 6)),
    ]
    rentals += [
        make_rental(3, make_timestamp(6, 30, 12)),
        make_rental(4, make_timestamp(3, 1), make_timestamp(3, 1), copy=2),
    ]
    utilization_df = run("film_utilization", rental=rentals)
    assert_rows(utilization_df, [(1, 1, 2, 1, 42.0, 42 / 8688), (1, 2, 1, 1, 0.0, 0.0)])


def test_adjacent_rental_intervals_do_not_overlap(run):
    rentals = [
        make_rental(1, make_timestamp(1, 1), make_timestamp(1, 2)),
        make_rental(4, make_timestamp(1, 2), make_timestamp(1, 3) + ONE_MICROSECOND),
    ]
    rentals += [
        make_rental(2, make_timestamp(1, 3)),
        make_rental(3, make_timestamp(1, 9)),
        make_rental(5, make_timestamp(1, 5), make_timestamp(1, 5)),
    ]
    assert_rows(
        run("overlapping_rentals", rental=rentals),
        [
            (1, 2, 4, make_timestamp(1, 3), make_timestamp(1, 3) + ONE_MICROSECOND),
            (1, 2, 3, make_timestamp(1, 9), None),
        ],
    )


def test_history_ignores_noop_and_superseded_changes_but_keeps_deletion_gaps(run):
    state = {
        "store_id": 0,
        "address_id": 1,
        "email": "ada@mail.test",
        "activebool": True,
    }
    events = [(1, "update"), (2, "delete"), (2, "update"), (3, "delete"), (4, "insert")]
    changes = [
        {
            "change_id": change_id,
            "changed_at": make_timestamp(7, day),
            "op": op,
            "customer_id": 7,
            **state,
        }
        for change_id, (day, op) in enumerate(events)
    ]
    assert_rows(
        run("customer_history", customer_changes=changes * 2),
        [
            (7, None, make_timestamp(7, 3), *state.values()),
            (7, make_timestamp(7, 4), None, *state.values()),
        ],
    )


def test_golden_record_uses_the_latest_valid_value_of_each_field(run):
    orders = [
        order(1),
        order(2, order_date="2026-02-01", email="b@mail.test", age="31", city="paris"),
        order(
            3,
            order_date="2026-03-01",
            email="b@mail.test",
            phone="",
            age="200",
            last_name="",
        ),
        order(4, order_date=None, first_name="eve", phone="5550000002"),
    ]
    assert_rows(
        run("golden_customer_records", staging_customers=orders),
        [
            (
                1,
                4,
                "Ada Lune",
                "b@mail.test",
                "+905550000001",
                31,
                "Izmir",
                date(2026, 3, 1),
                2,
                2,
            )
        ],
    )


def test_reconciliation_compares_parsed_values_instead_of_raw_text(run):
    def make_dump_line(payment_id: int, amount: str) -> str:
        return format_dump_line(
            make_row_with_defaults("payment", make_payment(payment_id, NOW, amount))
        )

    texts = [
        make_dump_line(1, "2.5"),
        make_dump_line(2, "2.51"),
        *[make_dump_line(3, "2.50")] * 2,
        make_dump_line(5, "1"),
        make_dump_line(4, "1.234"),
    ]
    lines = [
        {"folder": "payment", "line_no": n, "line_text": text}
        for n, text in enumerate(texts, 1)
    ]
    payments = [make_payment(payment_id, NOW, "2.50") for payment_id in range(1, 5)]
    assert_rows(
        run("reconcile_tables", raw_lines=lines, payment=payments, rental_customer=[]),
        [
            ("payment", 2, "changed", 1, ["amount"]),
            ("payment", 3, "repeated", 2, []),
            ("payment", 4, "only_live", 0, []),
            ("payment", 5, "only_dump", 1, []),
        ],
    )


def test_sales_rollup_counts_distinct_payers_at_each_level(run):
    payments = [
        make_payment(1, make_timestamp(2, 1) - ONE_MICROSECOND, "3.00"),
        make_payment(2, make_timestamp(2, 1), "-1.00"),
    ]
    payments += [
        make_payment(3, make_timestamp(2, 5), "5.00", 2, customer=8),
        make_payment(4, NOW, "9.00", 404),
    ]
    assert_rows(
        run(
            "sales_rollup",
            rental=[make_rental(1, NOW), make_rental(2, NOW, copy=3)],
            payment=payments,
        ),
        [
            (1, date(2026, 1, 31), 1, 1, D("3.00")),
            (1, date(2026, 2, 28), 1, 1, D("-1.00")),
            (1, None, 2, 1, D("2.00")),
            (2, date(2026, 2, 28), 1, 1, D("5.00")),
            (2, None, 1, 1, D("5.00")),
            (None, None, 3, 2, D("7.00")),
        ],
    )


def test_order_cube_aggregates_only_accepted_orders(run):
    orders = [order(1, quantity="9"), order(2), order(3, email="b@mail.test", age="35")]
    totals_by_age_group = {
        "25-34": (1, D("20.00"), 30.0),
        "35-49": (1, D("20.00"), 35.0),
        None: (2, D("40.00"), 32.5),
    }
    assert_rows(
        run("segment_order_cube", staging_customers=orders),
        [
            (city, age_group, segment, *totals)
            for age_group, totals in totals_by_age_group.items()
            for city in ("Izmir", None)
            for segment in ("Yeni", None)
        ],
    )


def test_imported_customer_links_to_all_accounts_with_matching_email(run):
    accounts = [
        *BASE_TABLES["rental_customer"],
        {"customer_id": 5, "email": " ADA@mail.test "},
    ]
    linked_df = run(
        "link_imports_to_accounts",
        staging_customers=[order(1), order(2, email="new@mail.test")],
        rental_customer=accounts,
        rental=[
            make_rental(1, make_timestamp(1, 1)),
            make_rental(2, make_timestamp(2, 1), customer=5),
            make_rental(3, NOW, customer=8),
        ],
        payment=[
            make_payment(1, NOW, "4.00"),
            make_payment(2, NOW, "-1.50", customer=5),
        ],
    )
    assert_rows(
        linked_df,
        [
            (1, "ada@mail.test", 2, 5, 2, make_timestamp(2, 1), D("2.50")),
            (2, "new@mail.test", 0, None, 0, None, D("0.00")),
        ],
    )


def test_search_scores_follow_bm25_and_stop_words_break_phrase_matches(run):
    """The three films average two terms, and two contain both query terms, so IDF is ln 1.6."""
    titles = ["Lighthouse Keeper", "Lighthouse of the keeper, KEEPER fox", "The"]
    films = [
        {"film_id": film_id, "title": title} for film_id, title in enumerate(titles)
    ]
    assert_rows(
        run("film_search", film=films),
        [
            (0, titles[0], 2, 2 * log(1.6), True),
            (1, titles[1], 2, (2.2 / 3.1 + 4.4 / 4.1) * log(1.6), False),
        ],
    )


def test_repairable_values_counts_only_invalid_values_that_become_valid(run):
    prices = ["1,50", "2,5", "1,500", "1.50"]
    orders = [order(n, unit_price=price) for n, price in enumerate(prices)]
    orders += [order(8, order_date="12/31/2026"), order(9, order_date="01/02/2026")]
    assert_rows(
        run("repairable_values", staging_customers=orders).filter("rescued_count > 0"),
        [
            ("unit_price", "decimal comma", 2, "1,50"),
            ("order_date", "month before day", 1, "12/31/2026"),
        ],
    )


def test_consistency_check_allows_events_at_the_rental_timestamp(run):
    rentals = [make_rental(1, NOW, NOW), make_rental(2, NOW, NOW - ONE_MICROSECOND)]
    payments = [
        make_payment(1, NOW, "1"),
        make_payment(2, NOW - ONE_MICROSECOND, "1", customer=8),
    ]
    assert_rows(
        run(
            "check_consistency",
            rental=rentals,
            payment=[*payments, make_payment(3, NOW, "1", 404, 8)],
        ),
        [
            ("rental", 2, "returned before it was rented"),
            ("payment", 2, "paid before the rental"),
            ("payment", 2, "paid by someone else"),
        ],
    )


def test_rating_limit_includes_lower_ratings_and_excludes_unknown_ratings(run):
    films = [
        {"film_id": n, "rating": rating}
        for n, rating in enumerate(["PG", "NC-17", "pg"])
    ]
    inventory = [
        {"inventory_id": n, "film_id": film_id, "store_id": 1}
        for n, film_id in enumerate([0, 1, 0, 2])
    ]
    offer_df = run(
        "store_offer_by_rating",
        film=films,
        inventory=inventory,
        rental=[make_rental(1, NOW, copy=1), make_rental(2, NOW, copy=2)],
        payment=[make_payment(1, NOW, "4.00"), make_payment(2, NOW, "1.00", 2)],
    )
    pg_to_r_rows = [
        (1, limit, rank, 2, 1, 1, D("1.00"))
        for rank, limit in enumerate(["PG", "PG-13", "R"], 2)
    ]
    assert_rows(
        offer_df,
        [
            (1, "G", 1, 0, 0, 0, D("0.00")),
            *pg_to_r_rows,
            (1, "NC-17", 5, 3, 2, 1, D("5.00")),
        ],
    )
