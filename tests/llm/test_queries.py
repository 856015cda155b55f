"""Test the corpus queries with their production settings on the sample tables."""

import html
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_folder,
    collect_rows,
    run_sql,
)
from tidyreel.llm import queries
from tidyreel.llm.corpus import read_corpus
from tidyreel.llm.tokenizing import tokenizer_file
from tidyreel.plans.statements import statement


@pytest.fixture(scope="module")
def texts(sample):
    return dict(
        collect_rows(
            run_sql(sample, f"SELECT doc_id, text FROM '{sample}/documents.parquet'")
        )
    )


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.near_duplicate_classes]
)
def test_query_matches_reference_sql(spark, sample, query):
    sql = statement(query.__name__, queries.SQL_DIR)
    assert_matches_sql(query(spark, sample), sample, sql)


def test_page_texts_match_article_blocks(spark, sample):
    expected = []
    for page_id, url, page in collect_rows(read_corpus(spark, sample, "pages")):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        text = "\n\n".join(" ".join(words) for words in block_words if words)
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, sample), expected)


def test_token_file_index_matches_tokenizer(spark, sample, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.FILE_TOKENIZER))
    start = 0
    expected = []
    for doc_id, text in sorted(texts.items()):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert_rows(queries.token_file_index(spark, sample), expected)


def test_token_counts_match_tokenizer(spark, sample, texts):
    model = SentencePieceProcessor(tokenizer_file(queries.TOKEN_COUNT_MODEL))
    rows = collect_rows(queries.document_token_counts(spark, sample))
    assert len(rows) == len(texts)
    for doc_id, n_bytes, n_tokens, over_limit, prefix_length in rows:
        text = texts[doc_id]
        assert (n_bytes, n_tokens) == (len(text.encode()), len(model.encode(text)))
        assert over_limit == (n_tokens > 4096) == (prefix_length < len(text))
        assert len(model.encode(text[:prefix_length])) <= 4096


def test_packing_efficiency_is_at_least_99_percent(spark, sample, texts):
    pieces = queries.packed_pieces(spark, sample).orderBy("offset").collect()
    sequence_lengths = Counter()
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert {piece.doc_id for piece in pieces} == texts.keys()
    assert max(
        sequence_lengths.values()
    ) == 4096 and sequence_lengths.total() >= 0.99 * 4096 * len(sequence_lengths)


def test_language_id_accuracy_on_held_out_documents(spark, sample):
    predictions_df = queries.document_languages(spark, sample).filter("held_out")
    labelled_df = predictions_df.join(read_corpus(spark, sample, "documents"), "doc_id")
    assert labelled_df.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.98


def test_toxicity_precision_and_recall_on_held_out_documents(spark):
    folder = data_folder("sf0.1")
    predictions_df = queries.toxicity_scores(spark, folder).filter("held_out")
    labelled_df = predictions_df.join(read_corpus(spark, folder, "labels"), "doc_id")
    confusion_matrix = Counter(collect_rows(labelled_df.select("toxic", "predicted")))
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )


def test_language_model_beats_baseline_on_held_out_documents(spark, sample):
    scores_df = queries.language_model_scores(spark, sample).filter("held_out")
    assert scores_df.selectExpr("avg(int(score > base_score))").first()[0] >= 0.9
