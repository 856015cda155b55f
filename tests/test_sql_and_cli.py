"""Tests for the non-Python interfaces: SQL functions and the CLI."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    NOW,
    VALID_ORDER,
    assert_rows,
    data_folder,
    collect_rows,
    run_sql,
)
from tidyreel.cli import main
from tidyreel.plans.integrity.queries import check_foreign_keys
from tidyreel.plans.registry import parse_parameters
from tidyreel.plans.rentals.queries import film_search, rewards_report
from tidyreel.plans.rentals.sql_functions import register_sql
from tidyreel.plans.statements import statement
from tidyreel.schemas import RENTAL_TABLES
from tidyreel.sources.tables import read_tables

FILM_STORE_SUBQUERY = "(SELECT DISTINCT film_id AS f, store_id AS s FROM inventory)"

# Maps each report to its Spark SQL query and the columns to compare from its reference statement.
SQL_CALLS = {
    "staff_list": ("SELECT * FROM staff_list", "*"),
    "inventory_in_stock": (
        "SELECT inventory_id, inventory_in_stock(inventory_id) FROM inventory",
        "*",
    ),
    "inventory_held_by_customer": (
        "SELECT inventory_id, inventory_held_by_customer(inventory_id) FROM inventory",
        "*",
    ),
    "film_in_stock": (
        f"SELECT * FROM {FILM_STORE_SUBQUERY}, LATERAL film_in_stock(f, s)",
        "film_id, store_id, unnest(inventory_ids)",
    ),
    "film_not_in_stock": (
        f"SELECT * FROM {FILM_STORE_SUBQUERY}, LATERAL film_not_in_stock(f, s)",
        "*",
    ),
    "get_customer_balance": (
        """SELECT customer_id, get_customer_balance(customer_id, TIMESTAMP_NTZ '2026-04-01')
        FROM rental_customer""",
        "customer_id, balance",
    ),
    "rewards_report": (
        "SELECT * FROM rewards_report(5, 30.00, DATE '2026-06-15')",
        "*",
    ),
}


@pytest.fixture(scope="module")
def sql(spark, awkward):
    session = spark.newSession()
    register_sql(session, read_tables(session, awkward, *RENTAL_TABLES))
    return session.sql


@pytest.mark.parametrize("name", SQL_CALLS)
def test_sql_calls_match_reference_results(sql, awkward, name):
    query, columns = SQL_CALLS[name]
    expected = collect_rows(
        run_sql(awkward, f"SELECT {columns} FROM ({statement(name)})")
    )
    assert expected
    assert_rows(sql(query), expected)


def test_sql_functions_return_defaults_for_unknown_ids(sql):
    result_df = sql(
        """SELECT inventory_in_stock(7777), inventory_held_by_customer(7777),
        get_customer_balance(7777, TIMESTAMP_NTZ '2026-04-01')"""
    )
    assert collect_rows(result_df) == [(True, None, 0)]


def test_rewards_report_rejects_zero_minimum(spark, sql, awkward):
    with pytest.raises(ValueError, match="must not be 0"):
        rewards_report(spark, awkward, min_purchases=0)
    with pytest.raises(PySparkException, match="must not be 0"):
        sql("SELECT * FROM rewards_report(5, 0, DATE '2026-06-15')").collect()


def test_backup_commands_exit_nonzero_on_failure(awkward, sample, tmp_path):
    root = str(tmp_path / "backups")
    assert main(["verify-backup", awkward, root]) == 1
    assert (
        main(
            [
                "--run-time",
                "2026-07-01T02:00",
                "backup",
                awkward,
                root,
                "--level",
                "full",
            ]
        )
        == 0
    )
    assert (tmp_path / "backups/snapshots/rentals_full_20260701_020000").is_dir()
    assert main(["verify-backup", awkward, root]) == 0
    assert main(["verify-backup", sample, root]) == 1


def test_query_command_prints_and_publishes_result(sample, warehouse, capsys):
    assert main(["query", sample, "staff_list", "--output", warehouse.root]) == 0
    assert "zip_code" in capsys.readouterr().out
    assert_rows(
        warehouse.read("staff_list"),
        collect_rows(run_sql(sample, statement("staff_list"))),
    )


def test_compact_command_preserves_rows_and_prints_unused_folders(
    spark, warehouse, capsys
):
    with warehouse.publish() as draft:
        for _ in range(2):
            draft.append("numbers", spark.range(2))
    assert main(["compact", warehouse.root]) == 0
    assert len(warehouse.current().folders("numbers")) == 1
    assert_rows(warehouse.read("numbers"), [(0,), (1,)] * 2)
    assert capsys.readouterr().out.split() == sorted(draft.folders("numbers"))


def test_query_parameter_types_are_inferred_from_defaults(sample):
    raw_params = {"as_of": "2026-05-01", "min_purchases": "2", "min_amount": "9.50"}
    values = parse_parameters(rewards_report, raw_params).values()
    assert list(values) == [date(2026, 5, 1), 2, Decimal("9.50")]
    assert parse_parameters(film_search, {"terms": "red,fox"}) == {
        "terms": ["red", "fox"]
    }
    for invalid_args in (["min_amount", "lots"], ["colour", "red"]):
        assert main(["query", sample, "rewards_report", "--set", *invalid_args]) == 1


def test_dump_without_subfolders_is_restored_by_file_name(tmp_path, warehouse, caplog):
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "17.dat").write_text("1\t2\t3\t2026-07-01 00:00:00\n\\.\n")
    (tmp_path / "dump" / "notes.txt").write_text("no table's file")
    restore_args = ["restore-dump", str(tmp_path / "dump"), warehouse.root]
    assert main([*restore_args, "--file", "17.dat", "inventory"]) == 0
    assert collect_rows(warehouse.read("inventory")) == [(1, 2, 3, NOW)]
    assert "lacks address, film, film_actor, payment" in caplog.text


def test_staged_files_are_transformed_in_a_later_run(tmp_path, warehouse):
    (tmp_path / "in").mkdir()
    multiline_order = VALID_ORDER.replace("lune", '"lu\nne"')
    (tmp_path / "in" / "a.csv").write_text(
        f"header\n{VALID_ORDER}\n{multiline_order}\n"
    )
    assert (
        main(
            ["ingest-csv", str(tmp_path / "in"), warehouse.root, "--record-lines", "2"]
        )
        == 0
    )
    assert (
        main(["transform", warehouse.root])
        == main(["replay-rejects", warehouse.root])
        == 0
    )
    assert collect_rows(
        warehouse.read("final_customers").select("source_staging_id")
    ) == [(2,)]


def test_warehouse_accepts_writes_after_export_restore_and_salvage(
    spark, tmp_path, warehouse
):
    data_dir = data_folder("sf0.001")
    dump_dir = str(tmp_path / "dump")
    restored_dir = str(tmp_path / "restored")
    assert (
        main(["export-dump", data_dir, dump_dir])
        == main(["restore-dump", dump_dir, restored_dir])
        == 0
    )
    assert main(["salvage-restore", restored_dir, warehouse.root]) == 0

    film_df = warehouse.read("film")
    rental_df = warehouse.read("rental")
    batches = {
        "updates": film_df.selectExpr("film_id", "'G' AS rating"),
        "inserts": spark.sql(
            "SELECT 1L change_id, 'New' title, 'Savulian' language_name"
        ),
        "returns": rental_df.selectExpr("rental_id", "rental_date AS return_date"),
    }
    updates_path, inserts_path, returns_path = paths = [
        str(tmp_path / name) for name in batches
    ]
    for path, df in zip(paths, batches.values()):
        df.write.parquet(path)
    assert main(["post", "return", returns_path, warehouse.root]) == 0
    assert main(["renumber", warehouse.root, "inventory", "rental"]) == 0
    assert main(["merge-films", updates_path, inserts_path, warehouse.root]) == 0

    assert collect_rows(warehouse.read("film").groupBy("rating").count()) == [
        ("G", film_df.count() + 1)
    ]
    assert (
        warehouse.read("rental").filter("return_date = rental_date").count()
        == rental_df.count()
        > 0
    )
    assert check_foreign_keys(spark, warehouse.root).isEmpty()
