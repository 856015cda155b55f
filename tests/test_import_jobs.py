"""Tests for the customer import jobs and their output tables. All orders are synthetic."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    NOW,
    VALID_ORDER,
    assert_matches_sql,
    assert_rows,
    order,
    collect_rows,
    run_sql,
    make_table,
)
from tidyreel.operators.constraints import ConstraintError
from tidyreel.plans.imports import (
    accounts,
    drills,
    etl,
    incremental,
    profile,
    quality,
    queries,
)
from tidyreel.plans.imports.cleansing import built_in_city_lookup, clean_orders
from tidyreel.plans.imports.replay import replay_rejected
from tidyreel.plans.statements import statement
from tidyreel.schemas import (
    FINAL_CUSTOMERS,
    ORDER_FIELDS,
    RAW_COLUMNS,
    RENTAL_CUSTOMER,
    STAGING_CUSTOMERS,
)
from tidyreel.sources.literals import create_literal_table
from tidyreel.sources.scratch import materialize
from tidyreel.sources.tables import read_tables


@pytest.fixture
def delivery(tmp_path):
    """Two CSVs with a valid order, its older duplicate, an invalid order and a malformed line."""
    input_dir = tmp_path / "incoming"
    input_dir.mkdir()
    files = {
        "a.csv": [VALID_ORDER.replace("izmir", "Paris"), "too,short"],
        "b.csv": [VALID_ORDER.replace("-05", "-04"), VALID_ORDER.replace("@", "[at]")],
    }
    for name, lines in files.items():
        (input_dir / name).write_text("\n".join([",".join(ORDER_FIELDS), *lines]))
    return str(input_dir)


def test_import_routes_every_line_and_failed_rerun_leaves_tables_unchanged(
    spark, delivery, warehouse, monkeypatch
):
    assert etl.run_customer_etl(spark, delivery, warehouse.root, NOW) == (3, 1, 2)
    monkeypatch.setitem(FINAL_CUSTOMERS.checks, "age", "age > 30")
    with pytest.raises(ConstraintError, match="invalid age: 1 rows"):
        etl.run_customer_etl(spark, delivery, warehouse.root, NOW + timedelta(days=1))

    read = warehouse.read
    assert_rows(read(etl.MALFORMED).select("file_name", "line_no"), [("a.csv", 3)])
    assert_rows(
        read(etl.CUSTOMERS).select(
            "customer_id", "source_staging_id", "city", "loaded_at"
        ),
        [(1, 1, "Bilinmiyor", NOW)],
    )
    assert_rows(
        read(etl.REJECTED).select("staging_id", "reject_reason"),
        [(2, "Duplicate kayit"), (3, "Gecersiz veya eksik e-posta")],
    )
    row_counts = [
        read(name).count() for name in (etl.STAGING, etl.PROFILE, etl.QUALITY_LOG)
    ]
    assert row_counts == [3, 12, 7]


def test_staging_ids_continue_on_append_and_reset_on_full_import(
    spark, delivery, warehouse
):
    assert [
        etl.load_customer_csv(spark, delivery, warehouse.root, NOW) for _ in range(2)
    ] == [3, 6]
    staged = warehouse.read(etl.STAGING).select("staging_id", "source_file")
    assert_rows(staged, enumerate(["a.csv", "b.csv", "b.csv"] * 2, 1))
    etl.run_customer_etl(spark, delivery, warehouse.root, NOW)
    assert_rows(warehouse.read(etl.STAGING).select("staging_id"), [(1,), (2,), (3,)])


@pytest.mark.parametrize("session", ["spark", "splitting"])
def test_rejected_records_preserve_full_raw_row(
    request, session, awkward, awkward_rows
):
    rejected = queries.rejected_records(request.getfixturevalue(session), awkward)
    outcomes_sql = (
        f"SELECT staging_id, reject_reason FROM ({statement('judged_orders')})"
    )
    expected = collect_rows(
        run_sql(awkward, f"{outcomes_sql} WHERE reject_reason IS NOT NULL")
    )
    assert_rows(rejected.select("staging_id", "reject_reason"), expected)
    positive_ids = rejected.filter("rejected_id > 0").select("rejected_id")
    assert positive_ids.distinct().count() == len(expected)

    staged_by_id = {row[0]: row for row in awkward_rows["staging_customers"]}
    for staging_id, raw_record in collect_rows(
        rejected.select("staging_id", "raw_record")
    ):
        *values, loaded_at = staged_by_id[staging_id]
        values.append(loaded_at and loaded_at.isoformat(timespec="microseconds"))
        assert json.loads(raw_record) == dict(zip(STAGING_CUSTOMERS.names, values))


def test_stored_rejects_and_quality_log_match_reference_sql(spark, awkward, warehouse):
    staging, cities = read_tables(spark, awkward, etl.STAGING, etl.CITIES).values()
    with warehouse.publish() as transaction:
        transaction.replace(etl.STAGING, staging)
        etl.transform_staging(transaction, cities, NOW)
    assert_matches_sql(
        warehouse.read(etl.QUALITY_LOG), awkward, statement("quality_log")
    )
    reason_counts = warehouse.read(etl.REJECTED).groupBy("reject_reason").count()
    assert_rows(
        reason_counts, collect_rows(run_sql(awkward, statement("reject_breakdown")))
    )


def test_newer_invalid_order_supersedes_older_valid_orders_across_loads(
    spark, warehouse
):
    cities = built_in_city_lookup(spark)
    loads = [order(1), order(2, age="200", order_date="2026-02-01"), order(3)]
    for row in loads:
        incremental.merge_load(
            warehouse, make_table(spark, STAGING_CUSTOMERS, row), cities
        )
    assert_rows(
        incremental.read_order_outcomes(warehouse).select(
            "staging_id", "reject_reason"
        ),
        [(1, "Duplicate kayit"), (2, "Gecersiz yas"), (3, "Duplicate kayit")],
    )


def test_repeated_and_overlapping_loads_match_full_rebuild(spark, awkward, warehouse):
    staging, cities = read_tables(
        spark, awkward, "staging_customers", "dim_city_lookup"
    ).values()
    assert incremental.merge_load(warehouse, staging.filter("staging_id > 200"), cities)
    assert incremental.merge_load(warehouse, staging.filter("staging_id < 600"), cities)
    assert not incremental.merge_load(
        warehouse, staging.filter("staging_id > 200"), cities
    )
    expected = run_sql(awkward, statement("customer_etl_incremental"))
    assert_rows(incremental.read_order_outcomes(warehouse), collect_rows(expected))


def test_backfill_rerun_merges_late_arriving_rows_in_any_period(spark, warehouse):
    cities = built_in_city_lookup(spark)
    earlier = NOW - timedelta(1)
    load_times = [earlier, NOW, earlier, NOW + timedelta(30)]
    rows = [
        order(n, email=f"{n}@mail.test") | {"loaded_at": ts}
        for n, ts in enumerate(load_times)
    ]
    for staged in (rows[:2], rows, rows):
        incremental.backfill(
            warehouse, make_table(spark, STAGING_CUSTOMERS, *staged), cities, [NOW]
        )
    assert_rows(
        incremental.read_order_outcomes(warehouse)
        .filter("accepted")
        .select("staging_id"),
        zip(range(4)),
    )
    assert warehouse.current().number == 4


def test_replay_recovers_and_supersedes_rows_and_is_idempotent(spark, warehouse):
    swapped = {"email": "5550000003", "phone": "c@mail.test"}
    rows = [order(1), order(2, order_date="2026/02/01", age="200"), order(3, **swapped)]
    rows += [
        order(4, email="d@mail.test"),
        order(5, email="e@mail.test", unit_price="1,500"),
    ]
    staging = make_table(spark, STAGING_CUSTOMERS, *rows)
    cities = built_in_city_lookup(spark)
    with warehouse.publish() as transaction:
        etl.route_staged_rows(transaction, staging, cities, NOW)

    changes = replay_rejected(warehouse, staging, cities, NOW).select(
        "staging_id", "new_reason"
    )
    assert_rows(changes, [(1, "Duplicate kayit"), (3, None)])
    customers = warehouse.read(etl.CUSTOMERS)
    rejected = warehouse.read(etl.REJECTED)
    assert_rows(
        customers.select("customer_id", "email"),
        [(2, "d@mail.test"), (3, "c@mail.test")],
    )
    assert_rows(rejected.select("staging_id"), [(1,), (2,), (5,)])
    assert rejected.select("rejected_id").distinct().count() == 3

    assert replay_rejected(warehouse, staging, cities, NOW + timedelta(1)).isEmpty()
    assert_rows(warehouse.read(etl.CUSTOMERS), collect_rows(customers))
    assert_rows(warehouse.read(etl.REJECTED), collect_rows(rejected))


def test_duplicate_load_requires_same_records_with_same_counts(spark):
    base = {"city": None, "country": "TR"}
    shifted = {"city": "TR", "country": None}
    files = {"a": [base, {}], None: [{}, base], "c": [shifted, {}], "d": [base, {}, {}]}
    records = [(name, fields) for name, file in files.items() for fields in file]
    rows = [
        order(n, **fields) | {"source_file": name}
        for n, (name, fields) in enumerate(records)
    ]
    duplicates = profile.find_duplicate_loads(
        make_table(spark, STAGING_CUSTOMERS, *rows)
    )
    assert_rows(
        duplicates.select("source_file", "row_count", "original_file"), [(None, 2, "a")]
    )


def test_account_ids_continue_across_runs(spark, warehouse):
    existing = make_table(
        spark, RENTAL_CUSTOMER, {"customer_id": 40, "email": " ADA@mail.test"}
    )
    rows = [order(1), order(2, email="b@mail.test"), order(3, email="c@mail.test")]
    for staged in (rows[:2], rows):
        orders = clean_orders(make_table(spark, STAGING_CUSTOMERS, *staged))
        accounts.create_accounts(warehouse, orders, existing, NOW)
    new_accounts = warehouse.read(accounts.NEW_ACCOUNTS).select("customer_id", "email")
    assert_rows(new_accounts, [(41, "b@mail.test"), (42, "c@mail.test")])
    assert warehouse.current().marks[accounts.HIGHEST_CUSTOMER_ID] == 42


def test_quality_rules_detect_exactly_the_injected_errors_in_5000_rows(spark):
    """The expected counts are derived from the divisors in the error injection schedule."""

    def make_customer(n: int) -> tuple:
        contact = f"ada.lune{n}@mail.test", f"+905{n % 90 + 10}{n:07}"
        order_date = date(2026, 1, 1) + timedelta(n % 180)
        return (
            n,
            "Ada",
            "Lune",
            *contact,
            "30",
            "Izmir",
            "TR",
            str(order_date),
            "7",
            "2",
            "25.00",
        )

    schema = ", ".join(
        ["staging_id bigint", *(f"{name} string" for name in drills.EXPORTED_FIELDS)]
    )
    clean_df = create_literal_table(
        spark, [make_customer(n) for n in range(1, 5001)], schema
    )
    corrupted_df = drills.corrupt_customers(clean_df, "staging_id").toDF(
        "staging_id", *RAW_COLUMNS
    )
    staging = materialize(drills.inject_staging_duplicates(corrupted_df))
    orders = clean_orders(staging)

    failures = {
        f"{check} {field}": n
        for check, field, n in collect_rows(profile.profile_staging(staging))
    }
    assert {name: count for name, count in failures.items() if count} == {
        "blank city": 263,
        "blank email": 161,
        "blank phone": 172,
        "format email": 381,
        "format order_date": 55,
        "format phone": 285,
        "range age": 204,
        "range quantity": 51,
        "range unit_price": 63,
    }
    assert profile.profile_duplicates(staging).count() == 19
    assert collect_rows(quality.candidate_summary(orders)) == [(5000, 4018, 39)]
    assert collect_rows(quality.clean_rate(quality.load_summary(orders))) == [
        (4002, Decimal("80.04"))
    ]
    reject_counts = [
        count for _, count in collect_rows(quality.reject_breakdown(orders))
    ]
    assert reject_counts == [381, 265, 183, 56, 50, 47, 16]
