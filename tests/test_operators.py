"""Tests for the skew-aware operators against brute-force results on random data."""

from collections import Counter
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, collect_rows, session_with_conf
from tidyreel.operators import (
    baskets,
    fuzzy,
    graph,
    intervals,
    linkage,
    ordered,
    ranking,
)
from tidyreel.operators.keys import assign_surrogate_keys
from tidyreel.operators.slicing import find_hot_groups, slice_hot_groups
from tidyreel.sources.literals import create_literal_table


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.fixture
def dice():
    return Random(7)


@pytest.mark.parametrize("session", ["spark", "splitting"])
def test_scan_results_are_independent_of_group_splitting(request, dice, session):
    keys = [None, None, None, "hot", "hot", "hot", *"abcdefgh"]
    rows = [
        (dice.choice(keys), step, dice.randrange(-9, 99))
        for step in dice.sample(range(999), 300)
    ]
    scanned = ordered.scan_groups(
        create_literal_table(
            request.getfixturevalue(session), rows, "key string, step int, value int"
        ),
        ["key"],
        [-F.col("step")],
        number=ordered.row_number(),
        remaining=ordered.row_number(backward=True),
        total=ordered.running_sum("value"),
        highest=ordered.max_before("value"),
        earlier=ordered.lag("value"),
        later=ordered.lead("value"),
    )
    expected = []
    for key in set(keys):
        group = sorted((row for row in rows if row[0] == key), key=lambda row: -row[1])
        values = [value for _, _, value in group]
        padded = [None, *values, None]
        for index, row in enumerate(group):
            running_aggs = sum(values[: index + 1]), max(values[:index], default=None)
            row_numbers = index + 1, len(group) - index
            expected.append(
                (*row, *row_numbers, *running_aggs, padded[index], padded[index + 2])
            )
    assert_rows(scanned, expected)


def test_only_large_groups_are_hot(spark):
    df = spark.range(300_000).selectExpr("if(id < 100000, -1, id div 1000) AS key")
    hot_hash = spark.sql("SELECT xxhash64(-1L)").first()[0]
    assert find_hot_groups(df, ["key"]) == {hot_hash: pytest.approx(100_000, rel=0.2)}


def test_hot_group_with_identical_timestamps_is_split_evenly(spark):
    df = spark.range(300_000).selectExpr(
        "if(id < 100000, null, id) AS key",
        "TIMESTAMP_NTZ '2026-03-08 02:30:00.000007' AS at",
        "id",
    )
    slicing = slice_hot_groups(df, ["key"], ["at", "id"])
    slice_sizes = dict(collect_rows(df.groupBy(slicing.number).count()))
    assert slice_sizes.pop(None) == 200_000
    assert max(slice_sizes.values()) < 100_000 / 4


@pytest.mark.parametrize("session", ["spark", "splitting"])
@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_consecutive_in_sort_order(
    request, dice, session, partitions
):
    spark = request.getfixturevalue(session)
    numbers = [
        -(2**63),
        2**63 - 1,
        *range(16_380, 16_390),
        *dice.sample(range(-(2**40), 0), 50),
    ]
    rows = sorted(product("ab", numbers))
    df = create_literal_table(spark, rows, "file string, line bigint").repartition(
        partitions
    )
    keyed_df = assign_surrogate_keys(df, "id", ["file", "line"], start=2**32)
    assert_rows(keyed_df, [(key, *row) for key, row in enumerate(rows, 2**32)])


def test_follow_pointers_resolves_long_chains_and_detects_cycles(spark):
    chain = [(node, node + 1) for node in range(70)]
    cyclic_edges = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 101)]
    resolved = graph.follow_pointers(
        create_literal_table(spark, chain + cyclic_edges, "node long, target long")
    )
    expected = [(node, 70, 70 - node) for node, _ in chain]
    assert_rows(resolved, expected + [(node, None, None) for node, _ in cyclic_edges])


@pytest.mark.parametrize("session", ["spark", "splitting"])
def test_connected_components_of_shuffled_path_and_star_graphs(request, dice, session):
    spark = request.getfixturevalue(session)
    path = dice.sample(range(-50, 50), 60)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (300, 300),
    ]
    labels = graph.connected_components(
        create_literal_table(spark, edges, "a long, b long")
    )
    expected = [(node, min(path)) for node in path if node != min(path)]
    assert_rows(labels, expected + [(node, 100) for node in [*range(101, 140), 200]])


def test_near_pairs_finds_all_pairs_in_large_blocks(spark, dice):
    def random_digits() -> str:
        return "".join(dice.choices("0123", k=dice.randint(2, 5)))

    # Synthetic emails that differ only in a few digits, so they share most blocking segments
    # (the thirds of each string).
    emails = {
        f"ada.lune{random_digits()}@{dice.choice(['mail', 'meal'])}.test"
        for _ in range(400)
    }
    short_texts = {
        "".join(letters)
        for size in range(4)
        for letters in product("ab𐐨ç", repeat=size)
    }
    groups = {"crowd": sorted(emails), "short": sorted(short_texts), "alone": ["ab"]}
    rows = [(name, text) for name, texts in groups.items() for text in texts] * 2
    expected = [
        (name, left, right, distance)
        for name, texts in groups.items()
        for left, right in combinations(texts, 2)
        if (
            distance := edit_distance(
                *(t.removeprefix("ada.lune") for t in (left, right))
            )
        )
        <= 2
    ]
    df = create_literal_table(spark, rows, "name string, text string")
    assert_rows(fuzzy.near_pairs(df, "text", ["name"]), expected)


def test_fuzzy_join_matches_shorter_and_longer_strings(spark):
    words = [
        "".join(letters) for size in range(7) for letters in product("aı", repeat=size)
    ]
    df = create_literal_table(spark, [(word,) for word in words], "word string")
    distances = [(*pair, edit_distance(*pair)) for pair in product(words, words)]
    matches = fuzzy.fuzzy_join(df, "word", df.toDF("known"), "known")
    assert_rows(matches, [row for row in distances if row[2] <= 2])


@pytest.mark.parametrize("small_basket", [1, 100])
def test_item_cooccurrence_is_independent_of_basket_size_threshold(
    spark, dice, small_basket
):
    itemsets = [
        sorted(dice.sample(range(60), size))
        for size in [50, 30, 25, 12, *[3, 2, 1] * 30]
    ]
    rows = [(basket, item) for basket, items in enumerate(itemsets) for item in items]
    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(pair for items in itemsets for pair in combinations(items, 2))
    expected = [
        (
            a,
            b,
            count,
            count / item_counts[a],
            count * len(itemsets) / item_counts[a] / item_counts[b],
        )
        for (a, b), count in pair_counts.items()
        if count >= 2
    ]
    df = create_literal_table(spark, rows * 2, "basket int, item int")
    assert_rows(
        baskets.compute_item_cooccurrence(df, ["basket"], "item", small_basket),
        expected,
    )


def test_nearby_intervals_merge_across_slices(splitting):
    spans = [
        (0, 50),
        (1, 2),
        (10, 11),
        (52, 53),
        (56, 57),
        (56, 57),
        (59, 60),
        (70, 70),
    ]
    df = create_literal_table(
        splitting, [(1, *span) for span in spans], "key int, start int, end int"
    )
    merged = intervals.merge_nearby(df, "key", F.lit(2), parts=F.count("*"))
    assert_rows(merged, [(1, 0, 53, 4), (1, 56, 60, 3), (1, 70, 70, 1)])


@pytest.mark.parametrize("threshold", ["1000", "1"])
def test_top_per_group_with_and_without_window_group_limit(spark, threshold):
    session = session_with_conf(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    )
    df = session.range(7).selectExpr("id < 6 AS key", "id")
    top_df = ranking.top_per_group(df, ["key"], [-F.col("id")], 2)
    assert_rows(top_df, [(True, 5, 1), (True, 4, 2), (False, 6, 1)])


def test_agreement_patterns_count_all_pairs_exactly(spark, dice):
    rows = [
        (key, *(dice.choice([None, 1, 2, 3]) for _ in range(3))) for key in range(60)
    ]
    expected = Counter(
        sum(
            1 << bit
            for bit, (x, y) in enumerate(zip(a[1:], b[1:]))
            if x is not None and x == y
        )
        for a, b in combinations(rows, 2)
    )
    df = create_literal_table(spark, rows, "id int, x int, y int, z int")
    groups = linkage.find_agreement_groups(df, "id", ["x", "y", "z"])
    assert linkage.count_patterns(groups, len(rows), 3) == [
        expected[mask] for mask in range(8)
    ]
