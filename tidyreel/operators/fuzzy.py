"""Exact similarity joins within an edit distance of two, without comparing all pairs.

If a string is split into three segments, two edits leave at least one intact, at nearly the same
position (Li et al., "Pass-Join", 2011). Strings are therefore only compared within blocks that
share a segment.

Each block indexes strings of one length, flagged by ``_owner``. Its other members are probes:
strings that could match after some insertions or deletions. ``_rest`` is the part of a string not
yet used in the blocking key, and ``_extra`` is its length minus that of the indexed strings.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.operators.lookup import join_aggregates
from tidyreel.operators.metrics import union_all
from tidyreel.sources.scratch import materialize, stores_only_result

MAX_EDITS = 2

# A member is compared with at most this many indexed strings. Larger blocks are split further.
MAX_BLOCK_OWNERS = 32

_NUM_SEGMENTS = MAX_EDITS + 1


def fuzzy_join(
    df: DataFrame, text: str, lookup: DataFrame, lookup_text: str
) -> DataFrame:
    """Join distinct strings in ``df`` to ``lookup`` rows within two edits, adding ``distance``."""
    probes = _split_blocks_by_segment(
        _block_by_length(df, text, [], range(-MAX_EDITS, MAX_EDITS + 1))
    )
    indexed = _split_blocks_by_segment(
        _block_by_length(lookup, lookup_text, [], [0])
    ).filter("_owner")
    candidates = probes.join(indexed.select("_block", *lookup.columns), "_block")
    return _filter_by_edit_distance(
        candidates.select(*df.columns, *lookup.columns), text, lookup_text
    )


@stores_only_result
def near_pairs(rows: DataFrame, text: str, keys: Sequence[str]) -> DataFrame:
    """Return ``(*keys, text_a, text_b, distance)`` for near-duplicates that share non-null keys.

    Many strings may share a segment, such as an email domain. Similar strings are still similar
    without that segment, so oversized blocks are repeatedly split on segments of the remaining
    text until every block is small.
    """
    distinct = materialize(rows.select(*keys, F.col(text).alias("_text")).distinct())
    shared_keys = distinct.groupBy(*keys).count().filter("count > 1")
    texts = join_aggregates(distinct, shared_keys, keys, "left_semi")
    members = _block_by_length(texts, "_text", keys, range(MAX_EDITS + 1))

    # When the remaining text is too short to split, the alphabet size bounds the block size.
    is_oversized = F.expr(
        f"_owners > {MAX_BLOCK_OWNERS} AND length(_rest) - _extra >= {_NUM_SEGMENTS}"
    )
    candidates = []
    while True:
        members = materialize(_filter_candidate_blocks(members))
        candidates.append(
            _generate_candidate_pairs(members.filter(~is_oversized), keys)
        )
        oversized = members.filter(is_oversized).drop("_owners")
        if oversized.isEmpty():
            return _filter_by_edit_distance(union_all(candidates), "text_a", "text_b")
        members = _split_blocks_by_segment(_strip_common_affixes(oversized))


def _block_by_length(
    rows: DataFrame, text: str, keys: Sequence[str], length_diffs: Iterable[int]
) -> DataFrame:
    members = rows.withColumn("_extra", F.explode(F.lit(list(length_diffs))))
    return members.withColumns(
        {
            "_block": F.xxhash64(*keys, F.length(text) - F.col("_extra")),
            "_rest": F.col(text),
            "_owner": F.col("_extra") == 0,
        }
    )


def _split_blocks_by_segment(members: DataFrame) -> DataFrame:
    """Assign each member to one sub-block per segment that it may share with an indexed string.

    At least one intact segment has no more edits than segments before it, and likewise after it,
    which limits how far it can have shifted.
    """
    segment = F.col("_part")
    shift = F.col("_shift")
    length_diff = F.col("_extra")
    edits_after = MAX_EDITS - segment
    shifts = F.sequence(
        F.greatest(-segment, length_diff - edits_after),
        F.least(segment, length_diff + edits_after),
    )
    segments = members.withColumn("_part", F.explode(F.lit(list(range(_NUM_SEGMENTS)))))
    shifted = segments.withColumn("_shift", F.explode(shifts))
    length = F.length("_rest") - length_diff
    begin, end = (
        (length * boundary / _NUM_SEGMENTS).cast("int") + shift
        for boundary in (segment, segment + 1)
    )
    sub_blocks = shifted.filter((begin >= 0) & (end <= F.length("_rest"))).withColumns(
        {
            "_block": F.xxhash64(
                "_block", segment, F.substring("_rest", begin + 1, end - begin)
            ),
            "_rest": F.concat(F.left("_rest", begin), F.substr("_rest", end + 1)),
            "_owner": F.col("_owner") & (shift == 0),
        }
    )
    return sub_blocks.select(*members.columns)


def _filter_candidate_blocks(members: DataFrame) -> DataFrame:
    """Keep the blocks that can produce a pair, adding their indexed string count as ``_owners``."""
    block_sizes = members.groupBy("_block").agg(
        F.count_if("_owner").alias("_owners"), F.count("*").alias("_members")
    )
    candidate_blocks = block_sizes.filter("_owners > 0 AND _members > 1").drop(
        "_members"
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and could cause a broadcast.
    return join_aggregates(members.hint("merge"), candidate_blocks, "_block")


def _strip_common_affixes(members: DataFrame) -> DataFrame:
    """Strip each block's common prefix and suffix from ``_rest``, preserving edit distances."""
    affix_lengths = members.groupBy("_block").agg(
        _common_prefix_length(F.col("_rest")).alias("_head"),
        _common_prefix_length(F.reverse("_rest")).alias("_tail"),
    )
    stripped = F.expr("substr(_rest, _head + 1, length(_rest) - _head - _tail)")
    return (
        join_aggregates(members, affix_lengths, "_block")
        .withColumn("_rest", stripped)
        .drop("_head", "_tail")
    )


def _common_prefix_length(text: Column) -> Column:
    """Compute the length of a group's common prefix by comparing its minimum and maximum."""
    char_matches = F.zip_with(
        F.split(F.min(text), ""), F.split(F.max(text), ""), lambda a, b: a.eqNullSafe(b)
    )
    return F.array_position(F.array_append(char_matches, False), False) - 1


def _generate_candidate_pairs(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    indexed = members.filter("_owner").selectExpr("_block", *keys, "_text AS _other")
    pairs = members.join(indexed, ["_block", *keys]).filter(
        "_extra > 0 OR _text > _other"
    )
    return pairs.selectExpr(
        *keys, "least(_text, _other) AS text_a", "greatest(_text, _other) AS text_b"
    )


def _filter_by_edit_distance(
    candidates: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    with_distance = candidates.withColumn(
        "distance", F.levenshtein(left_col, right_col, MAX_EDITS)
    )
    return with_distance.filter("distance >= 0").distinct()
