"""Document Merkle trees: equal roots mean equal texts, and differing subtrees locate the edits.

Text is split into sections on blank lines, and sections into paragraphs on newlines. A paragraph's
hash is the SHA-256 of its text, and a parent's is the SHA-256 of its children's hashes. Paragraphs
also store short sentence hashes, so a partly edited paragraph still contributes to the similarity
of two trees. Trees are plain nested columns and can be stored instead of the text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyreel.functions.logic import ColumnOrName, as_column, let

_SECTION_BREAK, _PARAGRAPH_BREAK = "\n\n", "\n"
_SENTENCE_BREAK = " (?<=[.!?] )"


def merkle_tree(text: ColumnOrName) -> Column:
    """Build the Merkle tree ``(hash, size, sections)`` of a text. Sizes are in characters.

    A section is ``(hash, size, paragraphs)``, and a paragraph is ``(hash, size, sentences)``. Text
    is not normalised or truncated, so any edit changes the root hash. Null text is treated as an
    empty string. Ids, duplicate rows and other columns do not affect the result.
    """

    def build_paragraph(line: Column) -> Column:
        sentences = F.array_remove(F.split(line, _SENTENCE_BREAK), "")
        return F.struct(
            _hash("text", line),
            F.length(line).alias("size"),
            F.transform(sentences, lambda sentence: F.xxhash64(sentence)).alias(
                "sentences"
            ),
        )

    def build_section(section_text: Column) -> Column:
        paragraphs = F.transform(
            F.split(section_text, _PARAGRAPH_BREAK), build_paragraph
        )
        return _build_parent_node("paragraphs", paragraphs, _PARAGRAPH_BREAK)

    sections = F.transform(
        F.split(F.coalesce(text, F.lit("")), _SECTION_BREAK), build_section
    )
    return _build_parent_node("sections", sections, _SECTION_BREAK)


def dice_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Dice coefficient of two trees' sentence hashes, from 0 to 1.

    Each root counts as an extra sentence, so only equal texts score 1. A null tree returns null.
    """

    def get_hashes(node: Column) -> Column:
        paragraphs = F.flatten(node["sections"]["paragraphs"])
        sentences = F.array_distinct(F.flatten(paragraphs["sentences"]))
        return F.array_append(sentences, F.xxhash64(node["hash"]))

    def compute_dice(hash_sets: Column) -> Column:
        return (
            2
            * F.size(F.array_intersect(hash_sets[0], hash_sets[1]))
            / F.size(F.flatten(hash_sets))
        )

    return let(
        F.array(get_hashes(as_column(left)), get_hashes(as_column(right))), compute_dice
    )


def find_changed_paragraphs(versions: DataFrame) -> DataFrame:
    """Find the paragraphs that differ between the trees in ``(doc_id, old, new)``.

    Returns ``(doc_id, version, section, paragraph, start, size)`` for each paragraph found only in
    ``old`` or only in ``new``. Indices are 0-based, and ``start`` is a character offset into that
    version. Only roots and sections with no matching hash in the other tree are traversed.

    Moving a paragraph is not a change, but adding a copy is. If one tree is null, all paragraphs
    differ. Duplicate rows are reported once, and a null id is treated as a regular id.
    """
    changed = versions.filter("NOT old.hash <=> new.hash").selectExpr(
        "doc_id", "xxhash64(old.hash, '>', new.hash) AS pair", "old", "new"
    )
    roots = changed.dropDuplicates(["doc_id", "pair"]).selectExpr(
        "doc_id",
        "pair",
        "0L AS start",
        "explode(map('old', old, 'new', new)) AS (version, node)",
    )
    sections = _unmatched_children(roots, "sections", ["section"], _SECTION_BREAK)
    path_cols = ["section", "paragraph"]
    paragraphs = _unmatched_children(
        sections, "paragraphs", path_cols, _PARAGRAPH_BREAK
    )
    return paragraphs.select("doc_id", "version", *path_cols, "start", "node.size")


def _unmatched_children(
    parents: DataFrame, field: str, path_cols: list[str], separator: str
) -> DataFrame:
    """Return child nodes with no match in the other version. Windows are partitioned by document."""
    *parent_cols, index_col = path_cols
    pair_key = ["doc_id", "pair"]
    children = parents.select(
        *pair_key,
        "version",
        *parent_cols,
        "start",
        F.posexplode(f"node.{field}").alias(index_col, "node"),
    )
    sibling_window = Window.partitionBy(*pair_key, "version", *parent_cols).orderBy(
        index_col
    )
    hash_window = Window.partitionBy(*pair_key, "node.hash")
    hash_version_window = Window.partitionBy(*pair_key, "node.hash", "version").orderBy(
        *path_cols
    )

    span_length = F.col("node.size") + len(separator)
    version_counts = [
        F.count_if(F.col("version") == name).over(hash_window)
        for name in ("old", "new")
    ]
    return children.withColumns(
        {
            "start": F.col("start")
            + F.sum(span_length).over(sibling_window)
            - span_length,
            "unmatched": F.row_number().over(hash_version_window)
            > F.least(*version_counts),
        }
    ).filter("unmatched")


def _build_parent_node(field: str, children: Column, separator: str) -> Column:
    def build_node(child_nodes: Column) -> Column:
        size = F.aggregate(
            child_nodes["size"],
            F.lit(-len(separator)),
            lambda acc, x: acc + x + len(separator),
        )
        hashes = F.array_join(child_nodes["hash"], "")
        return F.struct(
            _hash(field, hashes), size.alias("size"), child_nodes.alias(field)
        )

    return let(children, build_node)


def _hash(node_type: str, content: Column) -> Column:
    """Hash with a node type prefix so that a paragraph of hashes cannot collide with a section."""
    return F.sha2(F.concat(F.lit(f"{node_type}:"), content), 256).alias("hash")
