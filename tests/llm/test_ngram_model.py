"""Test that the Bloom filter n-gram model approximates exact counts and its baseline is exact."""

from collections import Counter
from math import log10
from random import Random

import numpy as np
import pytest

from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    reference_split_words,
    make_random_text,
)
from tests.support import assert_rows, collect_rows
from tidyreel.llm import bloom
from tidyreel.llm.ngram_model import PRIOR_COUNT, TRUST, NgramModel


def make_markov_text(seed: int) -> str:
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, word_ids = Random(seed), [0]
    for _ in range(200):
        word_ids.append((7 * word_ids[-1] + rng.randrange(3)) % 40)
    return " ".join(f"w{word_id}" for word_id in word_ids)


TRAINING_ROWS = [
    *make_edge_case_rows(),
    *((seed, make_markov_text(seed)) for seed in range(100, 200)),
]


def ngrams(text: str | None, order: int) -> list[list[tuple]]:
    """Return the n-grams ending at each token, shortest first."""
    tokens = [b"", *reference_split_words(text), b""]
    return [
        [tuple(tokens[end - length : end]) for length in range(1, min(order, end) + 1)]
        for end in range(2, len(tokens) + 1)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return NgramModel.fit(make_documents_df(spark, TRAINING_ROWS), order=3)


def test_probes_never_undercount_and_rarely_overcount():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64, (2, 20_000), np.uint64)
    counts = rng.zipf(2, len(keys))
    bloom_filter = bloom.build_filter(keys, counts)
    overcount = bloom.probe_levels(bloom_filter, keys) - bloom.quantise(counts)
    assert overcount.min() == 0 and (overcount > 0).mean() < 0.02
    assert (bloom.probe_levels(bloom_filter, absent_keys) > 0).mean() < 0.02
    assert bloom.quantise(np.array([0, 1, 2, 3, 4, 2**40])).tolist() == [
        0,
        1,
        2,
        2,
        3,
        41,
    ]


def test_baseline_matches_exact_unigram_counts(spark, model):
    counts = Counter(
        word
        for _, text in TRAINING_ROWS
        for word in [*reference_split_words(text), b""]
    )
    assert (model.totals.tokens, model.totals.vocabulary) == (
        counts.total(),
        len(counts),
    )
    rows = [*make_edge_case_rows(), (7, "w1 never seen W2")]
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[word] for word in [*reference_split_words(text), b""]]
        base_score = sum(
            log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), base_score)
        )
    assert_rows(model.score(make_documents_df(spark, rows)).drop("score"), expected)


def test_scores_approximate_reference_smoothing_over_quantised_counts(spark, model):
    exact_counts = Counter(
        gram for _, text in TRAINING_ROWS for grams in ngrams(text, 3) for gram in grams
    )
    quantised_counts = Counter(
        {
            gram: (3 * 2 ** (n.bit_length() - 1) - 1) / 2
            for gram, n in exact_counts.items()
        }
    )
    total = sum(n + 1 for gram, n in quantised_counts.items() if len(gram) == 1) + 1

    def compute_log_prob(unigram: tuple, *higher_order_grams: tuple) -> float:
        prob = (quantised_counts[unigram] + 1) / total
        for gram in higher_order_grams:
            weight = TRUST / (quantised_counts[gram[:-1]] + PRIOR_COUNT)
            prob = (
                weight * quantised_counts[gram]
                + (1 - weight * quantised_counts[gram[:-1]]) * prob
            )
        return log10(prob)

    texts = [
        make_markov_text(1),
        make_markov_text(100),
        make_random_text(1, 300),
        make_random_text(2, 300, vocabulary=40),
    ]
    scores = dict(
        collect_rows(
            model.score(make_documents_df(spark, enumerate(texts))).select(
                "doc_id", "score"
            )
        )
    )
    expected = [
        sum(compute_log_prob(*grams) for grams in ngrams(text, 3)) for text in texts
    ]
    assert scores == pytest.approx(dict(enumerate(expected)), rel=0.02)


def test_held_out_text_scores_above_shuffled_text_and_baseline(spark, model):
    words = make_markov_text(2).split()
    rows = enumerate([" ".join(words), " ".join(Random(0).sample(words, len(words)))])
    original, shuffled = (
        model.score(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < original.base_score < original.score - 100


def test_scores_match_with_and_without_broadcast(spark, model):
    docs = make_documents_df(spark, [*make_edge_case_rows(), (1, make_markov_text(3))])
    assert_rows(model.score(docs, broadcast_bytes=0), collect_rows(model.score(docs)))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_untrained_model_scores_zero_and_empty_input_returns_no_rows(
    spark, model, broadcast_bytes
):
    untrained = NgramModel.fit(make_documents_df(spark, []))
    scores_df = untrained.score(make_documents_df(spark, [(1, "a b")]), broadcast_bytes)
    assert_rows(scores_df, [(1, 3, 0, 0.0, 0.0)])
    assert model.score(make_documents_df(spark, []), broadcast_bytes).isEmpty()
