"""Tests for reading text files and publishing tables. The malformed lines are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_rows, collect_rows, session_with_conf
from tidyreel.session import run_concurrently
from tidyreel.sources import csv, dump, scratch
from tidyreel.sources import warehouse as warehouses
from tidyreel.sources.lines import LINE_COLUMNS, number_scans, read_lines, scan_text
from tidyreel.sources.literals import create_literal_table
from tidyreel.sources.warehouse import DELETED_COLUMN, Warehouse
from tidyreel.tablespec import TableSpec


def make_lines_df(spark, *lines):
    rows = [
        ("file", "folder", "name", line_no, text)
        for line_no, text in enumerate(lines, 1)
    ]
    return create_literal_table(spark, rows, LINE_COLUMNS)


def parse_valid_records(lines_df):
    return csv.with_csv_fields(csv.validate_csv_lines(lines_df, 3), "abc").filter(
        "is_record"
    )


def get_malformed_lines(lines_df):
    return csv.validate_csv_lines(lines_df, 3).filter("NOT is_record")


def mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {i}" * (i % 4) for i in range(300)]
    (tmp_path / "in box").mkdir()
    (tmp_path / "in box" / "a+b 100%.csv").write_text("\r\n".join(lines))
    session = session_with_conf(spark, {"spark.sql.files.maxPartitionBytes": "300"})
    assert_rows(
        read_lines(session, str(tmp_path)).drop("file_id"),
        [
            ("in box", "a+b 100%.csv", line_no, text)
            for line_no, text in enumerate(lines, 1)
        ],
    )


def test_scan_reads_only_its_files_and_stops_at_end_marker_in_any_split(
    spark, tmp_path
):
    session = session_with_conf(spark, {"spark.sql.files.maxPartitionBytes": "100"})
    lines_by_file = {"ended": [f"line {i}" for i in range(60)], "open": ["only line"]}
    (tmp_path / "ended").write_text("\n".join([*lines_by_file["ended"], "END"] * 2))
    (tmp_path / "open").write_text("only line")
    scans = {
        name: scan_text(session.read, str(tmp_path / name)) for name in lines_by_file
    }
    numbered_scans = number_scans(scans, "END")
    for name, lines_df in numbered_scans.items():
        assert_rows(
            lines_df.select("line_no", "line_text"), enumerate(lines_by_file[name], 1)
        )
        input_files = [
            Path(file).name for file in lines_df.inputFiles() if str(tmp_path) in file
        ]
        assert input_files == [name]

    (tmp_path / "open").write_text("two\nlines")
    with pytest.raises(PySparkException, match="changed while it was read"):
        numbered_scans["open"].collect()


def test_csv_distinguishes_null_from_empty_and_classifies_every_line(spark):
    long_field = 'x,""' * 20_000
    valid_lines = [',"", c', '"a,""b""",\\,', f'"{long_field}",,']
    malformed_lines = ["", "a,b", "a,b,c,d", '"a,b,c', 'a"b,c,d', '"a" ,b,c']
    lines_df = make_lines_df(spark, "any header", *valid_lines, *malformed_lines)
    assert_rows(
        parse_valid_records(lines_df).select(*"abc"),
        [(None, "", " c"), ('a,"b"', "\\", None), ('x,"' * 20_000, None, None)],
    )
    assert_rows(
        get_malformed_lines(lines_df).select("line_no", "line_text"),
        enumerate(malformed_lines, 5),
    )


def test_merges_multiline_records_but_not_lines_after_unmatched_quote(splitting):
    unmatched_quote_lines = ['"stray,b,c', "d,e,f"]
    over_limit_lines = ['x,y,"1', "2", "3", '4"']
    multiline_records = ['a,"two', 'lines",c', '"say', '""hi""', 'there",,']
    lines_df = make_lines_df(
        splitting,
        '"header',
        *unmatched_quote_lines,
        *multiline_records,
        *over_limit_lines,
    )
    merged_df = csv.merge_multiline_records(lines_df, "abc", max_lines=3)
    assert_rows(
        parse_valid_records(merged_df).select("line_no", *"abc"),
        [
            (3, "d", "e", "f"),
            (4, "a", "two\nlines", "c"),
            (6, 'say\n"hi"\nthere', None, None),
        ],
    )
    assert_rows(
        get_malformed_lines(merged_df).select("line_text"),
        zip([unmatched_quote_lines[0], *over_limit_lines]),
    )


def test_multiline_records_do_not_overlap(spark):
    merged_df = csv.merge_multiline_records(
        make_lines_df(spark, "header", '"a', '"', 'b"'), "a", max_lines=9
    )
    assert_rows(merged_df.select("line_text"), [("header",), ('"a\n"',), ('b"',)])


def test_dump_parsing_reports_first_error_per_line_and_stops_at_end_marker(spark):
    schema = TableSpec("notes", "id int NOT NULL, note string").schema
    lines = [
        "1\t\\\\n\\n\\q",
        "2\t\\N",
        "3\t",
        "\\N\ta",
        "+4\ta",
        "5",
        "\\.",
        "6\tignored",
    ]
    parsed_df = dump.parse_dump_lines(
        dump.filter_data_lines(make_lines_df(spark, *lines)), schema
    )
    assert_rows(dump.get_valid_records(parsed_df), [(1, "\\n\nq"), (2, None), (3, "")])
    assert_rows(
        parsed_df.filter("problem IS NOT NULL").select("line_no", "problem"),
        [(4, "bad id"), (5, "bad id"), (6, "expected 2 fields")],
    )


def test_scratch_root_requires_shared_directory_on_cluster():
    conf = {scratch.CHECKPOINT_SETTING: "hdfs:///checkpoints"}
    assert scratch.get_scratch_root(mock_cluster_session(conf)) == "hdfs:///checkpoints"
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_scratch_root(mock_cluster_session({}))


def test_scratch_scope_cleans_up_only_its_own_files(spark, tmp_path):
    session = session_with_conf(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    session.conf.set(scratch.CHECKPOINT_SETTING, str(tmp_path))
    df = session.range(3, numPartitions=1)
    unscoped_df = scratch.materialize(df)
    with scratch.scratch_scope(session):
        run_concurrently(session, {"in a thread": lambda: scratch.materialize(df)})
        assert len(list(tmp_path.rglob("*.parquet"))) == 2
    assert len(list(tmp_path.rglob("*.parquet"))) == 1 and unscoped_df.count() == 3


def test_iterative_operator_cleans_up_intermediate_files(spark):
    intermediate_dfs = []

    @scratch.stores_only_result
    def double_ids(df):
        intermediate_dfs.append(scratch.materialize(df))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    assert_rows(double_ids(spark.range(2)), [(0,), (2,)])
    assert not any(
        Path(file.removeprefix("file:")).exists()
        for file in intermediate_dfs[0].inputFiles()
    )


def test_routes_rows_to_target_tables(spark, warehouse):
    df = spark.range(3).selectExpr("id", "2 * id AS twice")
    with warehouse.publish() as draft:
        draft.declare("small", "id bigint")
        draft.declare("large", "twice bigint")
        draft.route(df, F.expr("if(id < 2, 'small', 'large')"))
    assert_rows(warehouse.read("small"), [(0,), (1,)])
    assert_rows(warehouse.read("large"), [(4,)])
    assert warehouse.unused_folders() == []


def test_interrupted_job_publishes_nothing(spark, warehouse):
    with warehouse.publish() as draft:
        draft.replace("numbers", spark.range(2))
    with pytest.raises(InterruptedError), warehouse.publish() as draft:
        draft.replace_all({"numbers": spark.range(5), "others": spark.range(1)})
        draft.marks["done"] = True
        raise InterruptedError
    release = Warehouse(spark, warehouse.root).current()
    assert (release.table_names(), release.marks) == (["numbers"], {})
    assert release.read("numbers").count() == 2


def test_readers_have_snapshot_isolation_when_table_is_replaced(spark, warehouse):
    with warehouse.publish() as draft:
        draft.append("numbers", spark.range(2))
        draft.append("numbers", spark.range(1))
    old_release = warehouse.current()
    with warehouse.publish() as draft:
        draft.replace("numbers", draft.read("numbers").distinct())
    assert (old_release.read("numbers").count(), warehouse.read("numbers").count()) == (
        3,
        2,
    )
    assert warehouse.unused_folders() == sorted(old_release.folders("numbers"))
    assert all(Path(folder).exists() for folder in warehouse.unused_folders())


def test_second_concurrent_commit_fails(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.publish() as slow_draft:
        slow_draft.marks["writer"] = "slow"
        with Warehouse(spark, warehouse.root).publish() as fast_draft:
            fast_draft.marks["writer"] = "fast"
    assert warehouse.current().marks == {"writer": "fast"}


def test_new_reader_finds_latest_release(spark, warehouse):
    for release_number in range(1, 12):
        with warehouse.publish():
            pass
        assert Warehouse(spark, warehouse.root).current().number == release_number


def test_compaction_preserves_upserts_and_deletes(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouses, "MAX_UPSERT_FOLDERS", 2)
    batches = [[(1, "a", False), (2, "b", False), (3, "c", False)], [(2, "gone", True)]]
    for rows in [*batches, [(1, "new", False)], [(4, "d", False)]]:
        with warehouse.publish() as draft:
            draft.declare("notes", "id int, note string", ["id"])
            draft.upsert(
                "notes",
                create_literal_table(
                    spark, rows, f"id int, note string, {DELETED_COLUMN} boolean"
                ),
            )
    release = warehouse.current()
    assert len(release.folders("notes")) == 2
    assert_rows(release.read("notes"), [(1, "new"), (3, "c"), (4, "d")])
    assert collect_rows(release.last_written("notes", spark.range(2, 3))) == [
        (2, "gone", True)
    ]


def test_small_upserts_are_compacted_without_rewriting_large_folder(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouses, "MAX_UPSERT_FOLDERS", 3)
    with warehouse.publish() as draft:
        draft.declare("numbers", "id long, batch int", ["id"])
        draft.upsert("numbers", spark.range(50_000).withColumn("batch", F.lit(0)))
        large_folder = draft.folders("numbers")[0]
        for batch_id in range(1, 5):
            draft.upsert(
                "numbers", spark.range(batch_id, 5).withColumn("batch", F.lit(batch_id))
            )
    assert (
        draft.folders("numbers")[0] == large_folder
        and len(draft.folders("numbers")) == 3
    )
    assert_rows(
        draft.look_up("numbers", spark.range(6)), [(n, n % 5) for n in range(6)]
    )
