"""Test that decontamination matches a brute-force scan and removes only contaminated content."""

import re

import pytest

from tests.llm.texts import (
    CLASHING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
)
from tests.support import assert_rows, session_with_conf
from tidyreel.llm import decontamination
from tidyreel.sources.literals import create_literal_table


def make_benchmark_df(spark, items):
    return create_literal_table(spark, items, "item_id long, text string")


def reference_contamination(text: str | None, items: list[tuple], window: int) -> tuple:
    def split_words(value: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (value or "").encode().lower())

    doc_words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        width = min(window, len(item_words))
        item_ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if item_words
        }
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + width]) in item_ngrams:
                matched_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    starts = sorted(i for i in matched_positions if i - 1 not in matched_positions)
    stops = sorted(i + 1 for i in matched_positions if i + 1 not in matched_positions)
    return (
        len(doc_words),
        len(matched_positions),
        sorted(matched_ids - {None}),
        starts,
        stops,
    )


@pytest.mark.parametrize("broadcast_bytes", [decontamination.MAX_BROADCAST_BYTES, 0])
def test_contamination_matches_reference_with_and_without_broadcast(
    spark, broadcast_bytes
):
    session = session_with_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    items = [
        (item_id, make_random_text(item_id, item_id, vocabulary=4))
        for item_id in range(2, 12)
    ]
    items += [
        (20, None),
        (21, "..."),
        (None, "TWO, words!"),
        (22, "οδος"),
        (23, "İstanbul"),
    ]
    items += [items[3], (24, items[3][1]), (25, make_random_text(0, 20_000)[-300:])]
    rows = [
        *make_edge_case_rows(),
        *((seed, make_random_text(seed, 60, vocabulary=5)) for seed in range(100, 130)),
    ]
    contamination_df = decontamination.find_contamination(
        make_documents_df(session, rows),
        make_benchmark_df(session, items),
        5,
        broadcast_bytes,
    )
    expected = [
        (doc_id, *reference_contamination(text, items, 5)) for doc_id, text in set(rows)
    ]
    assert_rows(contamination_df.drop("text_hash"), expected)


def test_removes_only_contaminated_documents_or_spans(spark):
    benchmark_df = make_benchmark_df(spark, [(1, "What is the capital of Savulia?")])
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "what is the point"),
        (3, "what is the point"),
        (None, "Fine."),
    ]
    contaminated_cases = {
        (
            3,
            "Quiz: WHAT is the\ncapital of Savulia? Kiroki. What is the capital",
        ): "Quiz? Kiroki",
        (None, "the capital of Savulia"): "",
    }
    docs = make_documents_df(spark, [*clean_rows, *contaminated_cases])
    extra_values = ["extra"] * len(CLASHING_COLUMNS)
    filtered_df = decontamination.drop_contaminated(docs, benchmark_df, window=4)
    redacted_df = decontamination.remove_contaminated_spans(
        docs, benchmark_df, window=4
    )
    assert filtered_df.columns == redacted_df.columns == docs.columns
    assert_rows(filtered_df, [(*row, *extra_values) for row in clean_rows])
    redacted_rows = [(doc_id, text) for (doc_id, _), text in contaminated_cases.items()]
    assert_rows(
        redacted_df, [(*row, *extra_values) for row in [*clean_rows, *redacted_rows]]
    )


def test_empty_inputs_produce_no_matches(spark):
    docs = make_documents_df(spark, [(1, "one two")])
    benchmark_df = make_benchmark_df(spark, [(1, "one")])
    assert decontamination.drop_contaminated(docs, benchmark_df.limit(0)).count() == 1
    assert decontamination.find_contamination(docs.limit(0), benchmark_df).isEmpty()


def test_plan_avoids_python_udfs_and_tokenizes_once(spark, sample, capsys):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    decontamination.find_contamination(
        docs, make_benchmark_df(spark, [(1, "one")])
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == 2 and plan.count("translate(") == 1
    assert not re.search("Python|Arrow|SortMergeJoin", plan)
