"""Tests that dumps and snapshots round-trip data exactly and report any failure to do so."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.awkward import format_dump_line
from tests.support import NOW, assert_rows, collect_rows, make_table
from tidyreel.plans.recovery import dumps, normalized, point_in_time, queries
from tidyreel.plans.recovery.snapshots import BackupError, Backups
from tidyreel.plans.rentals import queries as reports
from tidyreel.schemas import CUSTOMER_CHANGES, FILM, RENTAL_CUSTOMER, RENTAL_TABLES
from tidyreel.sources.literals import create_literal_table
from tidyreel.sources.tables import read_tables
from tidyreel.tablespec import TableSpec, build_catalogue

# Synthetic normalized dump (the password is fake). "|" stands for a tab and "@" for a timestamp.
NORMALIZED_DUMP = {
    "actor": ["1|Ada|Lune|@", "2|Bo|Rey|@"],
    "address": [r"1|1 Quay|\N|North|1|\N||@"],
    "category": ["1|Noir|@", "2|Heist|@"],
    "city": ["1|Kiroki|1|@"],
    "country": ["1|Savulia|@"],
    "customer": [r"1|1|Cy|Moor|\N|1|t|2025-01-01|@|1"],
    "film": [r"1|Red Fox|\N|2020|1|3|4.99|90|19.99|PG|@|{Trailers}|'fox':2 'red':1"],
    "film_actor": ["1|1|@"],
    "film_category": ["1|1|@", "1|2|@", "1|9|@"],
    "inventory": ["1|1|1|@"],
    "language": ["1|Seyethese           |@"],
    "payment": ["1|1|1|1|4.99|@"],
    "rental": [r"1|@|1|1|\N|1|@"],
    "staff": [r"1|Di|Vale|1|\N|1|t|di|not-a-password|@|\\x89"],
    "store": ["1|1|1|@"],
}


@pytest.fixture
def backups(spark, tmp_path):
    return Backups(spark, str(tmp_path / "backups"))


def test_exported_lines_match_dump_format(spark, awkward, awkward_rows):
    expected = [
        (name, format_dump_line(row))
        for name in RENTAL_TABLES
        for row in awkward_rows[name]
    ]
    assert_rows(queries.export_dump(spark, awkward), expected)


def test_dump_round_trip_is_lossless(spark, awkward, awkward_rows, tmp_path, warehouse):
    tables = read_tables(spark, awkward, *RENTAL_TABLES)
    tables["film"] = tables["film"].repartition(3)
    dumps.export_dump(spark, tables, str(tmp_path / "dump"))
    files = list(tmp_path.glob("dump/*/film/part-*"))
    assert len(files) == 3 and all(
        file.read_bytes().endswith(b"\n\\.\n") for file in files
    )

    summary_df = dumps.restore_dump(spark, str(tmp_path / "dump"), warehouse.root)
    expected = []
    for name in RENTAL_TABLES:
        rows = awkward_rows[name]
        assert_rows(warehouse.read(name), rows)
        expected.append((name, len(rows), 0, 0, max(row[0] for row in rows) + 1))
    assert_rows(summary_df.drop("orphan_references"), expected)
    violations = set(
        collect_rows(
            warehouse.read(dumps.KEY_VIOLATIONS).select("table_name", "constraint")
        )
    )
    assert {
        ("staff", "unique managed_store_id"),
        ("rental", "foreign key staff_id"),
    } <= violations


def test_failed_export_is_never_restored_and_can_be_retried(spark, tmp_path, warehouse):
    root = str(tmp_path / "dump")
    catalogue = build_catalogue(TableSpec("numbers", "id bigint"))

    def run_failing_export():
        with pytest.raises(PySparkException):
            dumps.export_dump(
                spark, {"numbers": spark.range(1).selectExpr("1 div id AS id")}, root
            )

    run_failing_export()
    for folder in (root, *map(str, tmp_path.glob("dump/*"))):
        with pytest.raises(dumps.IncompleteDumpError):
            dumps.restore_dump(spark, folder, warehouse.root, catalogue)
    dumps.export_dump(
        spark, {"numbers": spark.range(2), "nothing": spark.range(0)}, root
    )
    assert [file.read_text() for file in tmp_path.glob("dump/*/nothing/part-*")] == [
        "\\.\n"
    ]
    run_failing_export()
    dumps.restore_dump(spark, root, warehouse.root, catalogue)
    assert_rows(warehouse.read("numbers"), [(0,), (1,)])


def test_reports_run_on_restored_normalized_dump(spark, tmp_path, warehouse):
    for name, lines in NORMALIZED_DUMP.items():
        text = "\n".join([*lines, "\\.", "", ""]).replace("|", "\t")
        (tmp_path / "dump" / name).mkdir(parents=True)
        (tmp_path / "dump" / name / "1.dat").write_text(
            text.replace("@", "2025-01-01 10:00:00.5")
        )
    summary_df = normalized.restore_normalized_dump(
        spark, str(tmp_path / "dump"), warehouse.root
    )

    assert_rows(
        summary_df.select("table_name", "loaded_rows", "orphan_references"),
        [
            (name, len(rows), int(name == "film_category"))
            for name, rows in NORMALIZED_DUMP.items()
        ],
    )
    assert collect_rows(warehouse.read("film").select("language_name")) == [
        ("Seyethese",)
    ]
    assert collect_rows(reports.sales_by_store(spark, warehouse.root)) == [
        (1, 1, "Kiroki,Savulia", "Di Vale", Decimal("4.99"))
    ]
    assert_rows(
        reports.actor_info(spark, warehouse.root),
        [(1, "Ada", "Lune", "Heist: Red Fox, Noir: Red Fox"), (2, "Bo", "Rey", None)],
    )


def test_normalize_and_flatten_round_trip(spark, awkward, awkward_rows, warehouse):
    normalized.publish_normalized(
        warehouse, read_tables(spark, awkward, *RENTAL_TABLES)
    )
    flat_tables = normalized.flatten(
        read_tables(spark, warehouse.root, *normalized.NORMALIZED_TABLES)
    )
    for name in RENTAL_TABLES.keys() - {"film", "film_actor"}:
        assert_rows(flat_tables[name], awkward_rows[name])

    # Each film's categories are deduplicated, and language names are stored space-padded.
    films = [dict(zip(FILM.names, row)) for row in awkward_rows["film"]]
    for film in films:
        film["categories"] = sorted(set(film["categories"] or []) - {None}) or None
        film["language_name"] = film["language_name"].rstrip(" ")
    assert_rows(flat_tables["film"], [film.values() for film in films])
    actor_film_pairs = [
        row[:2] for row in awkward_rows["film_actor"] if row[1] is not None
    ]
    assert_rows(
        flat_tables["film_actor"].select("actor_id", "film_id").dropna(),
        actor_film_pairs,
    )


def test_mass_delete_recovery_preserves_normal_deletes_and_later_changes(
    spark, warehouse
):
    burst_time = NOW + timedelta(minutes=7, seconds=30)
    change_log = [
        (NOW + timedelta(minutes=minute), "update", 0) for minute in range(100)
    ]
    change_log += [
        (NOW, "delete", 1),
        *((burst_time, "delete", key) for key in range(2, 9)),
    ]
    columns = "change_id", "changed_at", "op", "customer_id"
    entries = [
        dict(zip(columns, (key, *entry))) for key, entry in enumerate(change_log)
    ]
    changes_df = make_table(spark, CUSTOMER_CHANGES, *entries, *entries)
    snapshot_df = make_table(
        spark, RENTAL_CUSTOMER, *({"customer_id": key} for key in range(9))
    )

    mass_deletes_df = point_in_time.find_mass_deletes(changes_df)
    assert collect_rows(mass_deletes_df) == [
        (burst_time, burst_time, 7, burst_time - timedelta(microseconds=1))
    ]
    filtered_df = point_in_time.exclude_mass_deletes(changes_df)
    recovered_df = point_in_time.recover_customers(
        snapshot_df, filtered_df, NOW + timedelta(1), warehouse
    )
    assert_rows(
        recovered_df.select("customer_id", "last_update"),
        [(0, NOW + timedelta(minutes=99)), *((key, None) for key in range(2, 9))],
    )


@pytest.mark.parametrize(
    ("log_minutes", "changes_per_minute", "bursts"),
    [
        pytest.param(45, 1, [(630, 5_000, 0.0002)], id="short log"),
        pytest.param(1_440, 1, [(6_059, 5_000, 0.01)], id="across a minute"),
        pytest.param(45, 1, [(600, 900, 0.5)], id="several minutes"),
        pytest.param(45, 1, [(600, 50, 0.1), (660, 5_000, 0.01)], id="two bursts"),
        pytest.param(5, 1_200, [(100.999, 3_000, 0.001)], id="busy log"),
        pytest.param(0, 1, [(0, 100, 1)], id="nothing else"),
        pytest.param(5, 1_200, [], id="none"),
    ],
)
def test_detects_full_delete_bursts_and_their_recovery_points(
    spark, log_minutes, changes_per_minute, bursts
):
    """Each burst is (start, count, interval). One in 40 background changes is also a delete."""
    change_log = [
        (
            NOW + timedelta(minutes=i / changes_per_minute),
            "update" if i % 40 else "delete",
        )
        for i in range(log_minutes * changes_per_minute)
    ]
    normal_delete_times = [ts for ts, op in change_log if op == "delete"]
    expected = []
    for start, count, interval in bursts:
        times = [NOW + timedelta(seconds=start + i * interval) for i in range(count)]
        change_log += [(ts, "delete") for ts in times]
        # In a high-volume log, normal deletes during or near a burst are indistinguishable from it.
        margin = timedelta(seconds=1)
        times += [
            ts
            for ts in normal_delete_times
            if times[0] - margin < ts < times[-1] + margin
        ]
        expected.append(
            (min(times), max(times), len(times), min(times) - timedelta(microseconds=1))
        )
    rows = [(i, i, *entry) for i, entry in enumerate(change_log)]
    changes_df = create_literal_table(
        spark,
        rows,
        "change_id long, customer_id long, changed_at timestamp_ntz, op string",
    )
    assert_rows(point_in_time.find_mass_deletes(changes_df), expected)
    excluded_count = sum(count for _, _, count, _ in expected)
    assert (
        point_in_time.exclude_mass_deletes(changes_df).count()
        == len(change_log) - excluded_count
    )


def test_snapshot_restores_every_table_exactly(
    spark, awkward, awkward_rows, backups, warehouse
):
    tables = read_tables(spark, awkward, *RENTAL_TABLES)
    manifest_df = backups.take(tables, NOW).filter("size_bytes > 0").drop("size_bytes")
    name = "rentals_daily_20260701_000000"
    assert_rows(
        manifest_df, [(name, table, NOW, len(awkward_rows[table])) for table in tables]
    )
    backups.restore_latest(warehouse)
    for table, df in tables.items():
        assert warehouse.read(table).schema == df.schema
        assert_rows(warehouse.read(table), awkward_rows[table])


def test_manifest_includes_empty_tables(spark, empty):
    manifest_df = queries.backup_tables(spark, empty).select("table_name", "row_count")
    assert_rows(manifest_df, [(name, 0) for name in RENTAL_TABLES])


def test_failed_backups_are_logged_and_ignored_by_restore_and_retention(
    spark, backups, warehouse
):
    tables = {"numbers": spark.range(1000)}
    with pytest.raises(BackupError, match="no complete snapshot"):
        backups.verify_latest(tables)
    backups.take(tables, NOW)
    with pytest.raises(BackupError, match="must exceed"):
        backups.take(tables, NOW + timedelta(days=30), min_size_bytes=10**9)
    failing_df = spark.range(1).selectExpr("1 / id AS ratio")
    with pytest.raises(PySparkException):
        backups.take({**tables, "unreadable": failing_df}, NOW + timedelta(days=31))

    assert backups.restore_latest(warehouse).taken_at == NOW
    assert collect_rows(
        backups.history().orderBy("logged_at").select("action", "status")
    ) == [
        ("verify", "failed"),
        ("backup", "ok"),
        ("backup", "failed"),
        ("backup", "failed"),
    ]


def test_snapshots_older_than_seven_days_expire(spark, backups):
    for days in (0, 1, 8):
        backups.take({"numbers": spark.range(1000)}, NOW + timedelta(days))
    assert [snapshot.retired for snapshot in backups.snapshots()] == [
        True,
        False,
        False,
    ]


def test_verification_compares_duplicate_row_counts(spark, backups):
    def make_notes_df(*values):
        return create_literal_table(
            spark, [(value,) for value in values], "note string"
        )

    backups.take(
        {"changed": make_notes_df("a", "a", None), "same": make_notes_df(None)},
        NOW,
        min_size_bytes=0,
    )
    report_df = backups.verify_latest(
        {"same": make_notes_df(None), "changed": make_notes_df("a", None, None)}
    )
    assert collect_rows(report_df) == [
        ("changed", NOW, 3, 3, 1, 1, False),
        ("same", NOW, 1, 1, 0, 0, True),
    ]
    history_df = (
        backups.history().filter("action = 'verify'").select("status", "message")
    )
    assert collect_rows(history_df) == [("failed", "tables differ: changed")]
