"""Test that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.texts import (
    CLASHING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    reference_split_words,
    make_random_text,
)
from tests.support import assert_rows
from tidyreel.llm import jaccard


def compare_all_pairs(rows: list[tuple], width: int, threshold: str) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (reference_split_words(text) for _, text in rows)
    ]
    clusters = [{idx} for idx in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= Fraction(threshold) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a], link_counts[b], merged = (
                link_counts[a] + 1,
                link_counts[b] + 1,
                clusters[a] | clusters[b],
            )
            for idx in merged:
                clusters[idx] = merged
    component_ids = [
        min({rows[idx][0] for idx in members} - {None}, default=None)
        for members in clusters
    ]
    return list(
        zip(
            [doc_id for doc_id, _ in rows],
            map(len, shingle_sets),
            component_ids,
            link_counts,
        )
    )


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        idx = rng.randrange(len(words))
        words[idx : idx + rng.randrange(2)] = [f"e{rng.randrange(9)}"] * rng.randrange(
            2
        )
    return " ".join(words)


def make_similar_texts() -> list[str]:
    """Build near-threshold duplicates, a transitive chain, shared passages and repetitive texts."""
    rng = Random(0)
    chain_words = make_random_text(1, 300).split()
    texts = [
        apply_random_edits(make_random_text(2, 120), rng.randrange(6), rng)
        for _ in range(70)
    ]
    texts += [
        apply_random_edits(
            make_random_text(n % 12, 15 + n % 12 * 20), rng.randrange(4), rng
        )
        for n in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 5)]
    texts += [
        f"{make_random_text(20, 80)} {make_random_text(30 + n, n)}" for n in range(30)
    ]
    return texts + [
        make_random_text(seed, rng.randrange(1, 40), vocabulary=2) for seed in range(40)
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "count_links"),
    [(3, "0.9", True), (5, "0.8", False), (1, "0.5", True)],
)
def test_clusters_and_link_counts_match_brute_force(
    splitting, monkeypatch, width, threshold, count_links
):
    monkeypatch.setattr(jaccard, "CHUNK_SETS", 7)
    rows = [
        *make_edge_case_rows(),
        *enumerate(make_similar_texts(), 100),
        (None, make_random_text(2, 120)),
    ]
    clusters_df = jaccard.cluster_near_duplicates(
        make_documents_df(splitting, rows), width, float(threshold), count_links
    )
    expected = compare_all_pairs(rows, width, threshold)
    assert_rows(
        clusters_df.drop("text_hash"), [row[: 3 + count_links] for row in expected]
    )


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    words = make_random_text(3, 14).split()
    at_threshold = " ".join(words[:12])
    below_threshold = " ".join(words[3:])
    expected_rows = [
        (1, " ".join(words)),
        (4, below_threshold),
        (5, None),
        (5, None),
        (6, "twice"),
        (None, "alone"),
    ]
    duplicate_rows = [
        (2, at_threshold),
        (3, " ".join(words).upper()),
        (6, "twice"),
        (None, "twice"),
    ]
    docs = make_documents_df(spark, [*duplicate_rows, *expected_rows])
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df,
        [(*row, *["extra"] * len(CLASHING_COLUMNS)) for row in expected_rows],
    )


def test_large_near_duplicate_cluster_needs_no_tile_comparisons(spark, monkeypatch):
    original_compare = jaccard._compare
    row_counts = []

    def spy_compare(*args):
        row_counts.append(original_compare(*args).count())
        return original_compare(*args)

    monkeypatch.setattr(jaccard, "_compare", spy_compare)
    rows = [
        (doc_id, f"{make_random_text(4, 150)} page{doc_id}") for doc_id in range(3_000)
    ]
    clusters_df = jaccard.cluster_near_duplicates(
        make_documents_df(spark, rows), count_links=True
    )
    assert_rows(clusters_df.select("component_id", "n_links").distinct(), [(0, 2_999)])
    assert row_counts == [0]


def test_pivot_overlaps_match_set_intersections():
    rng = Random(5)
    token_sets = [
        set(rng.sample(range(6_000), rng.choice([1, 3_000, 5_900]))) for _ in range(12)
    ]
    tokens = np.array([token for token_set in token_sets for token in token_set])
    sizes = np.array([*map(len, token_sets)])
    overlaps = jaccard.compute_overlaps_via_pivot(
        tokens, sizes, np.arange(5), np.arange(5, 12)
    )
    assert overlaps.tolist() == [
        [len(a & b) for b in token_sets[5:]] for a in token_sets[:5]
    ]


def test_empty_input_returns_no_clusters_and_invalid_threshold_raises(spark):
    assert jaccard.cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        jaccard.cluster_near_duplicates(make_documents_df(spark, []), threshold=0)
