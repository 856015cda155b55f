"""Test token files, packing and prefix counts against full-text tokenizer library output."""

from collections import Counter, defaultdict
from itertools import accumulate
from math import ceil
from random import Random
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    with_clashing_columns,
)
from tests.support import assert_rows, collect_rows
from tidyreel.llm import packing, token_counts, token_files
from tidyreel.llm.tokenizing import Encoder, WordCache, tokenizer_file
from tidyreel.sources.literals import create_literal_table

BYTE_BPE = tokenizer_file("byte_bpe_50k.json")
WORD_BPE = tokenizer_file("word_bpe_49k.json")
PIECE_BPE = tokenizer_file("piece_bpe_32k.model")

FRAGMENTS = [
    *" \n\t \u3000▁'sé1.漢𒀀Σ",
    "  ",
    "the",
    "ing",
    "'ll",
    "<|endoftext|>",
    "\u0301",
]
TRICKY_TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=20
).map("".join)


def reference_token_ids(
    path: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for text in texts
    ]


def ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE], ids=["bytes", "words"])
def test_per_word_encoding_matches_full_text_encoding(path):
    encoder = Encoder(path)
    tokenizer = Tokenizer.from_file(path)

    @given(st.lists(TRICKY_TEXTS, min_size=1, max_size=4))
    @settings(deadline=None, derandomize=True, max_examples=200)
    def check_encoding(texts):
        ids, offsets = encoder.encode(pa.array(texts), 7)
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
        ]
        assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == expected

    check_encoding()


def test_prepend_normalizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    path = str(tmp_path / "marking.json")
    tokenizer.normalizer = normalizers.Prepend(">")
    tokenizer.save(path)
    ids, _ = Encoder(path).encode(pa.array(["one two"]), 0)
    assert [ids.tolist()] == reference_token_ids(path, ["one two"], 0)


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE], ids=["bytes", "words"])
def test_uncached_words_are_batched_and_encoded_once_regardless_of_punctuation(
    path, monkeypatch
):
    encoder, tokenizer_inputs = Encoder(path), []
    encode_each = encoder._encode_each
    monkeypatch.setattr(
        encoder,
        "_encode_each",
        lambda batch: tokenizer_inputs.extend(batch) or encode_each(batch),
    )
    words = [f" q{first}{last}" for first in "abcdefghij" for last in "klmnopéüяΩ"]
    text = "".join(
        word + suffix for word in words for suffix in ["", ",", ".", "!?", ".\nSo"]
    )
    ids, _ = encoder.encode(pa.array([text]), 0)
    assert [ids.tolist()] == reference_token_ids(path, [text], 0)
    assert (
        "".join(tokenizer_inputs).count("q") == len(words)
        and len(tokenizer_inputs) < 10
    )


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE], ids=["bytes", "words"])
def test_character_punctuation_pairs_match_full_text_encoding(path):
    texts = [
        "".join(
            f" a{chr(code_point)}{suffix}"
            for suffix in [*punctuation, "\n", "'s", " ^", "=\u0338"]
        )
        for code_point in range(0x820)
    ]
    ids, offsets = Encoder(path).encode(pa.array(texts), 0)
    assert [
        row.tolist() for row in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(path, texts, 0)


def test_punctuation_is_not_split_from_word_when_tokenizer_may_merge_them(tmp_path):
    whitespace_tokenizer = Tokenizer(models.WordLevel({"?": 0, "etc.": 1, "^": 2}, "?"))
    whitespace_tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    normalizing_tokenizer = Tokenizer.from_file(BYTE_BPE)
    extended_tokenizer = Tokenizer.from_file(BYTE_BPE)
    normalizing_tokenizer.normalizer = normalizers.Replace("etc.", "etcetera")
    extended_tokenizer.add_tokens(["etc."])
    for index, tokenizer in enumerate(
        [whitespace_tokenizer, normalizing_tokenizer, extended_tokenizer]
    ):
        tokenizer.save(path := str(tmp_path / f"{index}.json"))
        ids, _ = Encoder(path).encode(pa.array(["and so, etc."]), 0)
        assert [ids.tolist()] == reference_token_ids(path, ["and so, etc."], 0)


def test_word_cache_computes_each_word_once_and_is_correct_after_eviction():
    cache_misses = []

    def encode_uppercase(words):
        cache_misses.extend(words)
        return [word.upper().encode() for word in words]

    cache = WordCache(encode_uppercase, slots=50)
    cache(pa.array(["to be or not to be", "to be"]), np.uint8)
    assert cache_misses == ["to", " be", " or", " not", " to"]
    for text in (make_random_text(seed, 40, vocabulary=60) for seed in range(5)):
        assert cache(pa.array([text]), np.uint8)[0].tobytes() == text.upper().encode()


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_token_files_contain_all_rows_in_id_order(splitting, tmp_path, end_id, id_type):
    folder = tmp_path / "token files"
    token_files.write_token_files(
        make_documents_df(splitting, make_edge_case_rows()),
        str(folder),
        BYTE_BPE,
        end_id,
    )

    rows = sorted(
        make_edge_case_rows(),
        key=lambda row: (row[0] is not None, row[0], row[1] or ""),
    )
    encoded = reference_token_ids(BYTE_BPE, [text for _, text in rows], end_id)
    starts = [0, *accumulate(map(len, encoded))]
    assert_rows(
        token_files.read_token_files(splitting, str(folder)),
        [
            (row[0], start, len(ids), ids_to_bytes(ids))
            for row, start, ids in zip(rows, starts, encoded)
        ],
    )

    shards = splitting.read.parquet(f"{folder}/manifest").orderBy("base").collect()
    tokens = [np.memmap(folder / f"{row.shard}.tokens", id_type, "r") for row in shards]
    ends = [
        np.memmap(folder / f"{row.shard}.offsets", "<u8", "r")[1:] + row.base
        for row in shards
    ]
    assert len(shards) > 1 and np.concatenate(tokens).tolist() == sum(encoded, [])
    assert np.concatenate(ends).tolist() == starts[1:]


def test_files_from_failed_task_attempts_are_ignored(spark, tmp_path, monkeypatch):
    def fail_first_attempt(batches, **kwargs):
        yield from token_files._write_shard(batches, **kwargs)
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    monkeypatch.setattr(token_files, "_write_shard", fail_first_attempt)
    token_files.write_token_files(
        make_documents_df(spark, [(1, ""), (2, "")]), str(tmp_path), BYTE_BPE, 2
    )
    assert len(list(tmp_path.glob("*.tokens"))) == 2
    assert_rows(
        token_files.read_token_files(spark, str(tmp_path)).drop("ids"),
        [(1, 0, 1), (2, 1, 1)],
    )


def test_token_files_allow_empty_input_but_raise_on_missing_files_or_overwrite(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        token_files.read_token_files(spark, str(tmp_path))
    token_files.write_token_files(
        make_documents_df(spark, []), str(tmp_path), BYTE_BPE, 2
    )
    assert token_files.read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            make_documents_df(spark, []), str(tmp_path), BYTE_BPE, 2
        )


def test_packer_minimizes_sum_of_squares_and_breaks_ties_by_best_fit():
    capacity, rng = 12, Random(0)
    packer, gaps = packing.SumOfSquaresPacker(capacity), []

    def score_placement(sequence_id: int, length: int) -> tuple[int, int]:
        new_gaps = [*gaps, capacity]
        new_gaps[sequence_id] -= length
        counts = Counter(gap for gap in new_gaps if 0 < gap < capacity)
        return sum(count**2 for count in counts.values()), new_gaps[sequence_id]

    for length in rng.choices(range(2, capacity + 1), k=300):
        candidates = [
            index for index, gap in enumerate([*gaps, capacity]) if gap >= length
        ]
        sequence_id, offset = packer.place(length)
        assert score_placement(sequence_id, length) == min(
            score_placement(index, length) for index in candidates
        )
        gaps += [capacity] * (sequence_id == len(gaps))
        assert offset == capacity - gaps[sequence_id]
        gaps[sequence_id] -= length
    with pytest.raises(ValueError, match="1 to 12 tokens"):
        packer.place(capacity + 1)


def test_packing_splits_only_long_documents_and_preserves_all_tokens(spark):
    capacity = 64
    rows = [
        *make_edge_case_rows(2_000),
        (60, "a " * (capacity - 1)),
        (61, "a " * capacity),
    ]
    packed_df = packing.pack_documents(
        make_documents_df(spark, rows), WORD_BPE, 1, capacity
    )
    expected = [
        (
            doc_id,
            start // capacity,
            start,
            len(ids[start:][:capacity]),
            ids_to_bytes(ids[start:][:capacity]),
        )
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(WORD_BPE, [text for _, text in rows], 1)
        )
        for start in range(0, len(ids), capacity)
    ]
    pieces = packed_df.toArrow()
    assert_rows(pieces.drop_columns(["sequence_id", "offset"]), expected)

    sequences = defaultdict(bytes)
    for *_, ids, sequence_id, offset in collect_rows(pieces.sort_by("offset")):
        assert 4 * offset == len(sequences[sequence_id]) <= 4 * capacity - len(ids)
        sequences[sequence_id] += ids
    assert_rows(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids"),
        sequences.items(),
    )


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = Random(1)
    lengths = [300] * 1_500 + [
        min(1024, ceil(rng.lognormvariate(5, 1))) for _ in range(3_000)
    ]
    lengths_df = create_literal_table(
        spark, list(enumerate(lengths)), "doc_id long, tokens long"
    )
    pieces_df = with_clashing_columns(lengths_df).withColumns(
        {"length": F.col("tokens"), "piece": F.lit(0)}
    )

    def pack(df):
        return collect_rows(
            packing.pack_pieces(df, 1024, 3).select("sequence_id", "offset", "doc_id")
        )

    placements = pack(pieces_df)
    assert (
        len({sequence_id for sequence_id, *_ in placements})
        <= 1.02 * sum(lengths) / 1024
    )
    assert sorted(pack(pieces_df.repartition(5))) == sorted(placements)


def test_packing_handles_empty_input(spark):
    assert packing.pack_documents(
        make_documents_df(spark, []), WORD_BPE, 1, 64
    ).isEmpty()


def test_prefix_counts_match_encoding_each_prefix():
    counter = token_counts.PrefixCounter(PIECE_BPE)
    model = SentencePieceProcessor(PIECE_BPE)

    def check_counts(texts):
        expected = [
            [len(model.encode(text[:n])) for n in range(len(text) + 1)]
            for text in texts
        ]
        assert counter.count(pa.array(texts)).to_pylist() == expected

    check_counts(
        [
            *(text[:400] for text in EDGE_CASE_TEXTS[1:]),
            " " * 70 + "x",
            "=" * 70,
            "internationalisation",
        ]
    )
    property_test = given(st.lists(TRICKY_TEXTS, min_size=1, max_size=4))(check_counts)
    settings(deadline=None, derandomize=True, max_examples=200)(property_test)()


def test_total_tokens_handles_edge_case_texts_and_empty_input(spark):
    model = SentencePieceProcessor(PIECE_BPE)
    total_col = token_counts.total_tokens(
        token_counts.prefix_token_counts("text", PIECE_BPE)
    )
    for rows in ([*make_edge_case_rows(), (70, "漢字" * 50_000)], []):
        expected = [(doc_id, len(model.encode(text or ""))) for doc_id, text in rows]
        assert_rows(
            make_documents_df(spark, rows).select("doc_id", total_col), expected
        )


def test_truncation_finds_longest_prefix_with_non_monotonic_counts(spark):
    model = SentencePieceProcessor(PIECE_BPE)
    text = "The international 𒀀 government"
    counts = [len(model.encode(text[:length])) for length in range(len(text) + 1)]
    assert counts != sorted(counts)

    def find_longest_prefix(budget: int) -> str:
        return text[
            : max((n for n, count in enumerate(counts) if count <= budget), default=0)
        ]

    budgets_df = make_documents_df(
        spark, [*((budget, text) for budget in range(-1, 12)), (None, text), (3, None)]
    )
    truncated_col = token_counts.truncate_to_budget(
        "text", token_counts.prefix_token_counts("text", PIECE_BPE), F.col("doc_id")
    )
    expected = [
        *((budget, find_longest_prefix(budget)) for budget in range(-1, 12)),
        (None, ""),
        (3, None),
    ]
    assert_rows(budgets_df.select("doc_id", truncated_col), expected)
