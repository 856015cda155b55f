"""Tests for validated writes to films, rentals and payments. All data is synthetic."""

from datetime import timedelta
from decimal import Decimal

from tests.support import NOW, assert_rows, make_table
from tidyreel.plans.integrity import films, transactions
from tidyreel.schemas import FILM, PAYMENT, RENTAL, RENTAL_TABLES
from tidyreel.sources.literals import create_literal_table

LATER = NOW + timedelta(days=1)


def test_film_merge_is_validated_idempotent_and_sets_defaults_timestamps_and_terms(
    spark, warehouse
):
    fee = Decimal("1.00")
    base_film = {
        "language_name": "Savulian",
        "rental_duration": 7,
        "rating": "R",
        "last_update": NOW,
    }
    base_film |= {"rental_rate": fee, "replacement_cost": fee, "title": "Old Foxes"}
    existing_films = [
        {**base_film, "film_id": 1},
        {**base_film, "film_id": 9, "rating": "X"},
    ]
    with warehouse.publish() as draft:
        draft.replace(films.FILMS, make_table(spark, FILM, *existing_films))

    def make_batch(updates, inserts):
        insert_rows = [(*row, "Savulian") for row in inserts]
        return films.FilmChanges(
            create_literal_table(spark, updates, "film_id long, title string"),
            create_literal_table(
                spark,
                insert_rows,
                "change_id long, title string, rating string, language_name string",
            ),
        )

    title_updates = [(1, "Red Foxes"), (9, "Still Unrated"), (404, "Nowhere")]
    first_batch = make_batch(
        title_updates, [(7, "Storms", None), (6, None, "G"), (5, "The", "PG")]
    )
    assert films.merge_film_changes(warehouse, first_batch, LATER)
    assert films.merge_film_changes(warehouse, make_batch([(11, "Keepers")], []), LATER)
    assert not films.merge_film_changes(warehouse, first_batch, LATER + timedelta(1))

    columns = ["film_id", "title", "rating", "rental_rate", "last_update", "terms"]
    assert_rows(
        films.read_films_with_terms(warehouse).select(*columns),
        [
            (1, "Red Foxes", "R", fee, LATER, ["fox", "red"]),
            (9, "Old Foxes", "X", fee, NOW, ["fox", "old"]),
            (10, "The", "PG", Decimal("4.99"), LATER, []),
            (11, "Keepers", None, Decimal("4.99"), LATER, ["keeper"]),
        ],
    )
    assert_rows(
        warehouse.read(films.REFUSED_FILM_CHANGES).select("op", "change_id", "reason"),
        [
            ("update", 9, "invalid rating"),
            ("update", 404, "unknown film"),
            ("insert", 6, "missing title"),
        ],
    )


def test_transactions_are_validated_against_existing_rows_and_replay_is_idempotent(
    spark, warehouse
):
    specs = [RENTAL_TABLES[name] for name in transactions.PARENT_TABLES]
    parent_tables = {
        spec.name: make_table(spark, spec, {spec.id_column: 1}) for spec in specs
    }
    base_row = {"customer_id": 1, "staff_id": 1, "inventory_id": 1, "rental_date": NOW}

    def post_batch(kind: str, *rows: dict) -> bool:
        batch_df = make_table(
            spark,
            transactions.TRANSACTION_SPECS[kind],
            *(base_row | row for row in rows)
        )
        return transactions.post_transactions(
            warehouse, parent_tables, kind, batch_df, LATER
        )

    with warehouse.publish() as draft:
        draft.replace(
            RENTAL.name,
            make_table(spark, RENTAL, base_row | {"rental_id": 9, "last_update": NOW}),
        )
    checkouts = [{"rental_id": key, "rental_date": LATER} for key in (2, 3, 9)]
    checkouts += [{"rental_id": 1}, {"rental_id": 4, "staff_id": 0, "inventory_id": 0}]
    assert post_batch("checkout", *checkouts)
    assert post_batch(
        "return", *({"rental_id": key, "return_date": LATER} for key in (2, 3))
    )
    assert post_batch(
        PAYMENT.name,
        {"payment_id": 1, "rental_id": 9},
        {"payment_id": 2, "rental_id": 3},
    )
    assert not post_batch("checkout", *checkouts)

    rejection_reasons = {1: "duplicate", 3: "duplicate", 4: "staff", 9: "duplicate"}
    assert_rows(
        transactions.build_posting_report(warehouse),
        [
            ("rental", 9, None, None, NOW),
            ("rental", 2, None, LATER, LATER),
            *[
                ("rental", key, reason, None, None)
                for key, reason in rejection_reasons.items()
            ],
            ("payment", 1, None, None, None),
            ("payment", 2, "rental", None, None),
        ],
    )
    rejected_returns_df = warehouse.read(transactions.REFUSED_TRANSACTIONS).filter(
        "kind = 'return'"
    )
    assert_rows(rejected_returns_df.select("row_id", "reason"), [(3, "rental")])
