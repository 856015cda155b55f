"""Test that each pipeline stage drops exactly the bad rows it targets. All texts are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.texts import make_documents_df, make_language_text
from tests.support import collect_rows
from tidyreel.llm.corpus import CORPUS_TABLES
from tidyreel.sources.literals import create_literal_table
from tidyreel.sources.scratch import materialize
from tidyreel.sources.warehouse import Warehouse

PASSAGE = make_language_text("ka", 900, 15)
CLEAN_ROWS = [
    (n, make_language_text(lang, n, 120), lang)
    for n, lang in enumerate(["ka", "ru"] * 60)
]
CLEAN_ROWS += [
    (None, make_language_text("ka", 901, 50), None),
    (150, make_language_text("ru", 902, 5_000), "ru"),
]

BAD_ROWS_BY_STAGE = {
    "toxicity": [
        (n, f"{make_language_text(lang, n, 100)} nitwit", lang)
        for n, lang in enumerate(["ka", "ru"] * 15, 200)
    ],
    "language": [(300, None, "ka"), (301, "", None), (302, "12 34 !!", "ru")],
    "near_duplicates": [
        CLEAN_ROWS[0],
        (401, CLEAN_ROWS[1][1], "ru"),
        (402, f"{CLEAN_ROWS[2][1]} kari", "ka"),
    ],
    "decontamination": [
        (500, f"{make_language_text('ka', 500, 80)}, {PASSAGE.title()}.", "ka")
    ],
}
ROWS = sum(BAD_ROWS_BY_STAGE.values(), CLEAN_ROWS)


def write_corpus(spark, folder, **tables) -> str:
    for name in ("documents", "labels", "benchmark"):
        df = create_literal_table(spark, tables.get(name, []), CORPUS_TABLES[name])
        df.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_drops_only_its_bad_rows_and_preserves_columns(spark, tmp_path):
    labels = [
        (doc_id, 1, int(doc_id >= 200)) for doc_id in [*range(100), *range(200, 224)]
    ]
    corpus_dir = write_corpus(spark, tmp_path, labels=labels, benchmark=[(1, PASSAGE)])
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    input_df = docs = make_documents_df(spark, ROWS, ", lang string")
    expected_rows = list(ROWS)
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, corpus_dir))
        for row in BAD_ROWS_BY_STAGE[name]:
            expected_rows.remove(row)
        assert docs.columns == input_df.columns
        actual_rows = collect_rows(docs.select("doc_id", "text", "lang"))
        assert sorted(actual_rows, key=repr) == sorted(expected_rows, key=repr), name

    pieces = collect_rows(pack(spark, docs, corpus_dir).select("doc_id", "piece"))
    assert {doc_id for doc_id, _ in pieces} == {doc_id for doc_id, *_ in CLEAN_ROWS}
    assert {doc_id for doc_id, piece in pieces if piece} == {150}


def test_interrupted_run_resumes_and_empty_corpus_returns_no_rows(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    corpus_dir = write_corpus(spark, tmp_path)
    output_dir = str(tmp_path / "output")
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, interrupt) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, corpus_dir, output_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    assert corpus_pipeline.run(spark, corpus_dir, output_dir).isEmpty()
    assert Warehouse(spark, output_dir).current().table_names() == sorted(dict(stages))


def test_completed_run_is_recomputed_after_documents_are_appended(
    spark, tmp_path, monkeypatch
):
    corpus_dir = write_corpus(spark, tmp_path, documents=[(1, "kari", "ka", "web", 4)])
    output_dir = str(tmp_path / "output")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    assert collect_rows(
        corpus_pipeline.run(spark, corpus_dir, output_dir).select("doc_id")
    ) == [(1,)]

    new_docs = create_literal_table(
        spark, [(2, "tomu", "ka", "web", 4)], CORPUS_TABLES["documents"]
    )
    new_docs.write.parquet(f"{corpus_dir}/documents.parquet", mode="append")
    pieces_df = corpus_pipeline.run(spark, corpus_dir, output_dir)
    assert sorted(collect_rows(pieces_df.select("doc_id"))) == [(1,), (2,)]


def test_language_filter_without_labels_drops_only_texts_without_letters(spark):
    rows = [(1, "kari", None), (2, "ёж", None), (3, "12 !", None), (4, None, None)]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, make_documents_df(spark, rows, ", lang string"), ""
    )
    assert sorted(collect_rows(filtered_df.select("doc_id"))) == [(1,), (2,)]
