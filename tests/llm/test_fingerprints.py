"""Test that Merkle root hashes distinguish texts and that tree diffs locate edits."""

from hashlib import sha256

from pyspark.sql import functions as F

from tests.llm.texts import make_documents_df, make_edge_case_rows
from tests.support import assert_rows
from tidyreel.llm.fingerprints import (
    dice_similarity,
    find_changed_paragraphs,
    merkle_tree,
)
from tidyreel.sources.literals import create_literal_table


def reference_root_hash(text: str | None) -> str:
    def hash_node(kind: str, parts) -> str:
        return sha256(f"{kind}:{''.join(parts)}".encode()).hexdigest()

    def hash_section(section: str) -> str:
        return hash_node(
            "paragraphs", (hash_node("text", line) for line in section.split("\n"))
        )

    return hash_node("sections", map(hash_section, (text or "").split("\n\n")))


def make_versions_df(spark, rows):
    texts_df = create_literal_table(spark, rows, "doc_id long, old string, new string")
    return texts_df.withColumns({name: merkle_tree(name) for name in ("old", "new")})


def test_root_hashes_are_equal_iff_texts_are_equal(spark):
    line_break_cases = [
        "a\nb",
        "a\n\nb",
        "a\n\n\nb",
        "a\nb\n",
        "b\na",
        "a b",
        "\n",
        "line\n" * 20_000,
    ]
    rows = [*make_edge_case_rows(), *enumerate(line_break_cases, 100)]
    trees_df = make_documents_df(spark, rows).select(
        "doc_id", merkle_tree("text").alias("tree")
    )
    expected = [
        (doc_id, reference_root_hash(text), len(text or "")) for doc_id, text in rows
    ]
    assert_rows(trees_df.select("doc_id", "tree.hash", "tree.size"), expected)
    assert len({root for _, root, _ in expected}) == len(
        {text or "" for _, text in rows}
    )


def test_dice_similarity_measures_sentence_overlap_and_is_one_only_for_equal_texts(
    spark,
):
    expected = {
        ("One. Two. Three.", "One. Two. Three."): 1.0,
        (None, ""): 1.0,
        ("One. Two. Three.", "Three.\nTwo.\n\nOne."): 0.75,
        ("One. Two. Three.", "One. Two. Four."): 0.5,
        ("One.\n\n\n", "Two.\n\n\n"): 0.0,
        ("", "One."): 0.0,
    }
    versions_df = make_versions_df(
        spark, [(doc_id, *texts) for doc_id, texts in enumerate(expected)]
    )
    assert_rows(
        versions_df.select("doc_id", dice_similarity("old", "new")),
        enumerate(expected.values()),
    )


def test_diff_locates_changed_added_and_repeated_paragraphs(spark):
    text = "Title\n\nFirst line\nSecond line\n\nEnd"
    changed_row = (1, text, text.replace("Second", "2nd"))
    rows = [
        changed_row,
        changed_row,
        (2, text, text),
        (3, "a\nb", "b\na"),
        (None, "é\nb", "é\nb\n\nb"),
    ]
    assert_rows(
        find_changed_paragraphs(
            make_versions_df(spark, [*rows, (1, None, "Hello")]).withColumn(
                "node", F.lit(0)
            )
        ),
        [
            (1, "old", 1, 1, 18, 11),
            (1, "new", 1, 1, 18, 8),
            (None, "new", 1, 0, 5, 1),
            (1, "old", 0, 0, 0, 0),
            (1, "new", 0, 0, 0, 5),
        ],
    )


def test_diff_returns_all_paragraphs_for_null_version_and_none_for_empty_input(spark):
    added_df = make_versions_df(spark, [(1, "", "a\nb")]).withColumn(
        "old", F.when(F.lit(False), F.col("old"))
    )
    assert_rows(
        find_changed_paragraphs(added_df),
        [(1, "new", 0, 0, 0, 1), (1, "new", 0, 1, 2, 1)],
    )
    assert_rows(added_df.select(dice_similarity("old", "new")), [(None,)])
    assert find_changed_paragraphs(make_versions_df(spark, [])).isEmpty()
