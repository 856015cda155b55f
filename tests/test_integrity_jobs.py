"""Tests for constraints, write-time rules and table maintenance jobs."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import NOW, assert_matches_sql, assert_rows, collect_rows, make_table
from tidyreel.operators import constraints, referential, writes
from tidyreel.plans.dates import CHANGE_LOG_END
from tidyreel.plans.integrity import maintenance
from tidyreel.plans.statements import statement
from tidyreel.schemas import CUSTOMER_CHANGES, FILM, RENTAL_CUSTOMER
from tidyreel.sources.literals import create_literal_table
from tidyreel.sources.scratch import materialize
from tidyreel.sources.tables import read_table, read_tables
from tidyreel.tablespec import ReferentialAction, ForeignKey, TableSpec, build_catalogue

EARLIER = datetime(2020, 1, 1)

CLUB_TABLE_SPECS = build_catalogue(
    TableSpec("team", "id bigint NOT NULL, code varchar(2)", unique=(("code",),)),
    TableSpec(
        "fan",
        "id bigint NOT NULL, team_id bigint, last_update timestamp_ntz",
        foreign_keys=(
            ForeignKey("team_id", "team", on_delete=ReferentialAction.SET_NULL),
        ),
    ),
    TableSpec(
        "coach",
        "id bigint NOT NULL, team_id bigint NOT NULL",
        foreign_keys=(
            ForeignKey(
                "team_id",
                "team",
                ReferentialAction.RESTRICT,
                ReferentialAction.SET_NULL,
            ),
        ),
    ),
)


@pytest.fixture
def club(spark):
    rows = {
        "team": [(key, None) for key in range(1, 6)],
        "fan": [(10, 1, EARLIER), (11, 2, EARLIER)],
        "coach": [(20, 2)],
    }
    return {
        name: create_literal_table(
            spark, rows[name], CLUB_TABLE_SPECS[name].schema.toDDL()
        )
        for name in CLUB_TABLE_SPECS
    }


def test_write_validated_reports_all_violations_and_allows_optional_nulls(spark, club):
    assert (
        constraints.write_validated(materialize, club["team"], CLUB_TABLE_SPECS["team"])
        == 5
    )
    invalid_df = create_literal_table(
        spark, [(1, "a"), (1, "a"), (None, "abc")], "id bigint, code string"
    )
    message = "invalid code: 1 rows; missing id: 1 rows; primary key: 2 rows; unique code: 2 rows"
    with pytest.raises(constraints.ConstraintError, match=message):
        constraints.write_validated(materialize, invalid_df, CLUB_TABLE_SPECS["team"])


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark):
    film = writes.conform_to_schema(
        create_literal_table(spark, [(1, None)], "film_id long, rating string"),
        FILM,
        NOW,
    )
    assert film.schema.simpleString() == FILM.schema.simpleString()
    filled = film.select(
        "rental_duration", "rental_rate", "rating", "last_update", "description"
    )
    assert collect_rows(filled) == [(3, Decimal("4.99"), None, NOW, None)]


def test_key_updates_cascade_unless_conflicting_or_restricted(spark, club):
    key_changes = [(1, 7), (2, 8), (3, 1), (4, 9), (5, 9), (99, 7)]
    requests = create_literal_table(spark, key_changes, "old_id bigint, new_id bigint")
    update = referential.update_keys(club, CLUB_TABLE_SPECS, {"team": requests}, NOW)
    assert_rows(update.tables["team"].select("id"), [(7,), (2,), (3,), (4,), (5,)])
    assert_rows(update.tables["fan"], [(10, 7, NOW), (11, 2, EARLIER)])
    assert dict(collect_rows(update.blocked.select("old_id", "reason"))) == {
        2: "other rows refer to the old id",
        3: "new id is in use",
        4: "new id is requested more than once",
        5: "new id is requested more than once",
    }


def test_delete_nulls_optional_foreign_keys_and_is_blocked_by_required_ones(
    spark, club
):
    requests = {
        "team": create_literal_table(spark, [(1,), (1,), (2,), (99,)], "id bigint")
    }
    deletion = referential.delete_rows(club, CLUB_TABLE_SPECS, requests, NOW)
    assert_rows(deletion.verdicts, [("team", 1, 0, True), ("team", 2, 1, False)])
    assert_rows(deletion.tables["team"].select("id"), [(2,), (3,), (4,), (5,)])
    assert_rows(deletion.tables["fan"], [(10, None, NOW), (11, 2, EARLIER)])


def test_merge_is_idempotent_and_records_each_rejected_change_once(
    spark, awkward, warehouse
):
    customers, changes = read_tables(
        spark, awkward, "rental_customer", "customer_changes"
    ).values()
    with warehouse.publish() as transaction:
        transaction.replace(maintenance.CUSTOMERS, customers)
    for _ in range(2):
        maintenance.merge_changes(warehouse, changes, CHANGE_LOG_END)
    merged = warehouse.read(maintenance.CUSTOMERS)
    assert_matches_sql(merged, awkward, statement("merge_customer_changes"))
    rejected = collect_rows(
        warehouse.read(maintenance.REFUSED_CHANGES).select("change_id", "reason")
    )
    assert len(dict(rejected)) == len(rejected)
    assert {"missing store_id", "invalid first_name"} <= set(dict(rejected).values())


@pytest.mark.parametrize("arrival", ["older newer older", "newer older newer"])
def test_merge_ignores_stale_and_replayed_changes_in_any_batch_order(
    spark, warehouse, arrival
):
    row = {
        "store_id": 1,
        "last_name": "",
        "address_id": 1,
        "activebool": True,
        "create_date": NOW,
    }

    def make_change(
        change_id: int, changed_at: datetime, customer_id: int, op: str
    ) -> dict:
        key = {
            "change_id": change_id,
            "changed_at": changed_at,
            "customer_id": customer_id,
        }
        return {**key, **row, "op": op, "first_name": f"change {change_id}"}

    batches = {
        "older": [
            make_change(9, EARLIER, 1, "update"),
            make_change(2, NOW, 2, "delete"),
        ],
        "newer": [make_change(3, NOW, 1, "delete"), make_change(4, NOW, 2, "insert")],
    }
    with warehouse.publish() as transaction:
        transaction.replace(
            maintenance.CUSTOMERS,
            make_table(spark, RENTAL_CUSTOMER, {"customer_id": 1}),
        )
    for name, run_time in zip(arrival.split(), [NOW, NOW, CHANGE_LOG_END]):
        batch = make_table(spark, CUSTOMER_CHANGES, *batches[name])
        maintenance.merge_changes(warehouse, batch, run_time)
    merged = warehouse.read(maintenance.CUSTOMERS)
    assert_rows(
        merged.select("customer_id", "first_name", "last_update"),
        [(2, "change 4", NOW)],
    )


def test_renumbering_publishes_full_tables_and_sets_last_update(
    spark, awkward, awkward_rows, warehouse
):
    tables = read_tables(spark, awkward, "rental_customer", "rental", "payment")
    changes = read_table(spark, awkward, "customer_changes")
    maintenance.renumber_customers(warehouse, tables, changes, NOW)

    id_mapping = {
        old: new
        for _, _, old, new in collect_rows(warehouse.read(maintenance.MOVED_ROWS))
    }
    assert id_mapping and warehouse.read(maintenance.BLOCKED_MOVES).count() > 0
    for name, df in tables.items():
        expected = [dict(zip(df.columns, row)) for row in awkward_rows[name]]
        for row in expected:
            if row["customer_id"] in id_mapping:
                row.update(customer_id=id_mapping[row["customer_id"]], last_update=NOW)
        assert_rows(
            warehouse.read(name), [map(row.get, df.columns) for row in expected]
        )


def test_purge_deletes_exactly_the_reported_rows(
    spark, awkward, awkward_rows, warehouse
):
    tables = read_tables(spark, awkward, "rental_customer", "rental", "payment")
    changes = read_table(spark, awkward, "customer_changes")
    outcomes = collect_rows(
        maintenance.purge(warehouse, tables, changes, datetime(2025, 4, 1), NOW)
    )
    for name in ("rental_customer", "rental"):
        deleted_ids = {
            row_id
            for table, row_id, _, deleted in outcomes
            if table == name and deleted
        }
        assert deleted_ids
        assert_rows(
            warehouse.read(name),
            [row for row in awkward_rows[name] if row[0] not in deleted_ids],
        )
    assert_rows(
        warehouse.read(maintenance.BLOCKED_DELETES),
        [row for row in outcomes if not row[3]],
    )
