"""An exact Jaccard similarity join on word shingles, using set relations to skip comparisons.

Based on Wang et al., "Leveraging Set Relations in Exact Set Similarity Join", 2017:

1. Deduplicate identical sets. For each distinct set, index only a prefix of its rarest tokens.
2. Assign a leader to each set that shares a prefix token. Sets similar enough to the leader form
   its core group and inherit its cluster without pairwise comparison. The rest form its fringe
   group. Any number of near duplicates thus reduces to two groups and two posting list entries.
3. Split posting lists into blocks by set size, ordered by position. A probe skips a block if its
   first entry fails the position filter, and otherwise stops at the first entry that fails.
4. Compare candidate group pairs in tiles of bounded size. Compute overlaps for one pivot set, then
   derive the other sets' overlaps from those and the few tokens in which they differ from it.

Each tile emits only a spanning forest of its links, so a group's pairs never materialize as rows.
"""

from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyreel.llm.corpus import broadcast_if_small, join_on_text_key, text_key
from tidyreel.llm.shingles import Shingler, frequency_level
from tidyreel.operators.graph import connected_components, find_component_roots
from tidyreel.operators.lookup import join_aggregates
from tidyreel.operators.slicing import search_sorted
from tidyreel.sources.scratch import materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

# Groups above these limits are split into chunks. Each tile compares two chunks.
CHUNK_SETS, CHUNK_TOKENS = 1_000, 1_000_000

# Extend each prefix by one token, plus one per this many tokens in the set. Similar sets then share
# several prefix tokens, unlike sets that share a phrase by chance.
_PREFIX_EXTENSION_DIVISOR = 50

# Posting lists of tokens above this frequency level are salted.
_UNSALTED_LEVEL = 6

_TILE_KEYS = ("host", "is_own", "host_chunk", "guest_chunk")
_TOKENS_PER_PRODUCT = 2_048


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns ``(doc_id, text_hash, n_shingles, component_id)`` for every row, where ``component_id``
    is the smallest id in the connected component. ``count_links`` adds ``n_links``, the number of
    other rows linked directly; it halves the radius of the core groups, so more sets are compared.

    Null or empty texts have no shingles and no links, and long texts are never truncated. The
    threshold is inclusive. Every row is a document, even with a null or duplicate id; a cluster
    has a null id only if all its rows do. Other columns are ignored.
    """
    clusters = _build_clusters(docs, shingle_words, threshold, count_links)
    return clusters.drop("root") if count_links else clusters.drop("root", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster found by `cluster_near_duplicates`.

    All columns are preserved. Null ids sort last, and ties are broken by a hash of the text.
    """
    key_cols = ["doc_id", "text_hash"]
    clusters = _build_clusters(docs, shingle_words, threshold, False).filter(
        "n_shingles > 0"
    )
    key_counts = clusters.groupBy("root", *key_cols).agg(F.count("*").alias("n_rows"))
    sort_key = F.struct(F.isnull("doc_id").alias("is_null"), *key_cols)
    with_first = join_aggregates(
        key_counts,
        key_counts.groupBy("root").agg(F.min(sort_key).alias("first")),
        "root",
    )
    flagged = with_first.select(
        *key_cols, "n_rows", (sort_key == F.col("first")).alias("stays")
    )
    duplicate_keys = materialize(flagged.filter("NOT stays OR n_rows > 1"))

    unique_docs = join_on_text_key(
        docs, broadcast_if_small(duplicate_keys), "left_anti"
    )
    repeated_docs = join_on_text_key(
        docs, broadcast_if_small(duplicate_keys.filter("stays")), "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _build_clusters(
    docs: DataFrame, shingle_words: int, threshold: float, count_links: bool
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be in (0, 1]"
        )
    least = Fraction(threshold).limit_denominator(10_000)
    shingler = Shingler.fit(docs, shingle_words)
    profile = shingler.profile("text", partial(_prefix_size, least=least))
    profiled_docs = docs.select(*text_key(), profile.alias("set"))
    row_id = F.monotonically_increasing_id().alias("id")
    profiles = materialize(profiled_docs.select(row_id, "doc_id", "text_hash", "set.*"))
    sets = materialize(_distinct_sets(profiles))
    duplicate_ids = materialize(profiles.select("id").join(sets, "id", "left_anti"))
    distinct_profiles = profiles.join(
        broadcast_if_small(duplicate_ids), "id", "left_anti"
    )
    entries = materialize(_shared_prefix_entries(distinct_profiles, least))
    candidates = materialize(_with_leaders_and_tokens(docs, sets, entries, shingler))

    # Jaccard distance is a metric: sets within half the maximum distance of a leader are all linked.
    members = materialize(
        _assign_groups(candidates, (1 + least) / 2 if count_links else least)
    )
    groups = materialize(_group_sizes(members))
    tile_assignments = materialize(
        _assign_tiles(_candidate_group_pairs(entries, members, least), members, groups)
    )
    tile_links = _compare(candidates, tile_assignments, least)
    core_members = members.filter("is_core").select("id", "leader", "copies", "group")
    core_links = core_members.join(groups, "group").selectExpr(
        "id", "leader AS linked", "all_copies - copies AS links"
    )
    links = materialize(tile_links.unionByName(core_links))

    roots = connected_components(links.select("id", "linked")).toDF("id", "root")
    labelled_sets = materialize(
        sets.join(roots, "id", "left")
        .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .selectExpr(
            "digest",
            "lowest_doc",
            "coalesce(root, id) AS root",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    component_ids = labelled_sets.groupBy("root").agg(
        F.min("lowest_doc").alias("component_id")
    )
    clustered_sets = join_aggregates(labelled_sets, component_ids, "root")
    return profiles.join(clustered_sets, "digest", "left").selectExpr(
        "doc_id",
        "text_hash",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
        "root",
    )


def _prefix_size(size: int, least: Fraction) -> int:
    return size - ceil(least * size) + 2 + size // _PREFIX_EXTENSION_DIVISOR


def _distinct_sets(profiles: DataFrame) -> DataFrame:
    first_row_aggs = [
        F.min_by(name, "id").alias(name) for name in ("id", "doc_id", "text_hash")
    ]
    summary_aggs = [F.count("*").alias("copies"), F.min("doc_id").alias("lowest_doc")]
    return (
        profiles.filter("size > 0")
        .groupBy("digest")
        .agg(*first_row_aggs, *summary_aggs)
    )


def _shared_prefix_entries(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return prefix tokens shared with a set of compatible size, dropping sets with too few.

    Frequent tokens are assumed to be shared and bypass the window, keeping its partitions small.
    """
    num, den = least.as_integer_ratio()
    entries = sets.select(
        "id", "size", F.posexplode("prefix").alias("position", "token")
    )
    min_size = F.expr(f"(size * {num} + {den - 1}) div {den}")
    size_window = Window.partitionBy("token").orderBy("size")
    has_larger = F.lead("size").over(size_window) * num <= F.col("size") * den
    has_smaller = F.lag("size").over(size_window) >= min_size

    is_rare = frequency_level("token") == 0
    rare_entries = entries.filter(is_rare).withColumn(
        "is_shared", has_larger | has_smaller
    )
    shared_entries = (
        rare_entries.filter("is_shared")
        .drop("is_shared")
        .union(entries.filter(~is_rare))
    )
    with_counts = shared_entries.withColumn(
        "shared", F.count("*").over(Window.partitionBy("id"))
    )
    min_shared = F.least(min_size, 2 + F.floor(min_size / _PREFIX_EXTENSION_DIVISOR))
    return with_counts.filter(F.col("shared") >= min_shared).drop("shared")


def _with_leaders_and_tokens(
    docs: DataFrame, sets: DataFrame, entries: DataFrame, shingler: Shingler
) -> DataFrame:
    """Return ``(id, copies, leader, tokens)`` for the sets that have index entries.

    The head of a posting list is the set in which the token appears earliest, i.e. the one with the
    fewest rarer tokens. A set's leader is its most common head. This choice never affects the links.
    """
    heads = entries.groupBy("token").agg(
        F.min(F.struct("position", "id"))["id"].alias("head")
    )
    heads_by_set = join_aggregates(entries, heads, "token").groupBy("id")
    leaders = heads_by_set.agg(F.mode("head", deterministic=True).alias("leader"))
    candidate_keys = materialize(
        sets.select("id", "doc_id", "text_hash", "copies").join(leaders, "id")
    )

    texts = join_on_text_key(
        docs.select("doc_id", "text"), broadcast_if_small(candidate_keys), "inner"
    )
    deduplicated = texts.select("id", "copies", "leader", "text").dropDuplicates(["id"])
    return deduplicated.withColumn("tokens", shingler.tokens("text")).drop("text")


def _assign_groups(candidates: DataFrame, core_threshold: Fraction) -> DataFrame:
    """Assign each set to its leader's core if similarity meets ``core_threshold``, else its fringe."""
    followers = candidates.filter("id != leader")
    leader_ids = broadcast_if_small(followers.select(F.col("leader").alias("id")))
    leaders = candidates.join(leader_ids, "id", "left_semi")
    pairs = followers.join(
        leaders.selectExpr("id AS leader", "tokens AS theirs"), "leader"
    )

    num, den = core_threshold.as_integer_ratio()
    overlap = F.size(F.array_intersect("tokens", "theirs")).cast("long")
    size = F.size("tokens").cast("long")
    is_core = overlap * (num + den) >= (size + F.size("theirs")) * num
    columns = ["id", "copies", "leader", size.alias("size")]
    members = pairs.select(*columns, is_core.alias("is_core")).union(
        candidates.filter("id = leader").select(*columns, F.lit(True))
    )
    return members.withColumn(
        "group", 2 * F.col("leader") + F.col("is_core").cast("int")
    )


def _group_sizes(members: DataFrame) -> DataFrame:
    load = F.greatest(F.count("*") / CHUNK_SETS, F.sum("size") / CHUNK_TOKENS)
    return members.groupBy("group").agg(
        F.sum("copies").alias("all_copies"),
        load.cast("decimal(24,6)").alias("load"),
        (F.bool_and("is_core") | (F.count("*") == 1)).alias("is_settled"),
    )


def _candidate_group_pairs(
    entries: DataFrame, members: DataFrame, least: Fraction
) -> DataFrame:
    """Probe the blocked index and return the group pairs ``low <= high`` that may contain a link.

    An entry's ``reach`` is its position filter: the largest set size that can still meet the
    threshold if this is the first token the two sets share.
    """
    num, den = least.as_integer_ratio()
    max_match_size = F.expr(f"(size - position) * {num + den} div {num} - size")
    index = materialize(
        entries.join(members.select("id", "group"), "id")
        .groupBy("token", "group")
        .agg(F.min("size").alias("size"), F.max(max_match_size).alias("reach"))
    )
    n_salts = F.pow(
        4, F.greatest(frequency_level("token") - _UNSALTED_LEVEL, F.lit(0))
    ).cast("long")
    # For a fixed set size, descending reach is equivalent to ascending position.
    entry = F.struct(F.negative("reach").alias("place"), "group")
    blocks = (
        index.filter("reach >= size")
        .groupBy(
            "token", F.col("size").alias("block_size"), F.pmod(F.hash("group"), n_salts)
        )
        .agg(F.sort_array(F.collect_list(entry)).alias("block"))
    )
    matched_blocks = join_aggregates(index, blocks, "token").filter(
        "block_size <= least(size, reach) AND block[0].place <= -size"
    )
    n_passing = search_sorted(F.negative("size"), F.col("places"), 1 << 24)
    postings = matched_blocks.selectExpr(
        "group", "size", "block.place AS places", "block.group AS groups"
    )
    pairs = postings.select(
        "group", F.explode(F.slice("groups", 1, n_passing)).alias("other")
    )
    return pairs.selectExpr(
        "least(group, other) AS low", "greatest(group, other) AS high"
    ).distinct()


def _assign_tiles(pairs: DataFrame, members: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign sets to each ``side`` of each tile.

    The larger group of a pair is the ``host`` and the smaller is the ``guest``. A host's guests are
    pooled before chunking, so a large group is not replicated for every small group paired with it.
    """
    for pair_col in ("low", "high"):
        group_stats = groups.selectExpr(
            f"group AS {pair_col}", f"struct(load, group, is_settled) {pair_col}_is"
        )
        pairs = pairs.join(group_stats, pair_col)
    comparisons = materialize(
        pairs.filter("low != high OR NOT low_is.is_settled").selectExpr(
            "low = high AS is_own",
            "greatest(low_is, high_is).group AS host",
            "greatest(low_is, high_is).load AS host_load",
            "least(low_is, high_is).group AS guest",
            "least(low_is, high_is).load AS guest_load",
        )
    )
    # Loads are decimals, so their sum does not depend on row order.
    chunk_counts = comparisons.groupBy("host", "is_own").agg(
        F.expr("ceil(max(host_load)) AS host_chunks"),
        F.expr("ceil(sum(guest_load)) AS guest_chunks"),
    )

    def assign_side(
        side: int, role: str, other_role: str, group_chunks: DataFrame
    ) -> DataFrame:
        assignments = join_aggregates(
            members.selectExpr("id", f"group AS {role}"), group_chunks, role
        ).selectExpr(
            "*",
            f"pmod(hash(id), int({role}_chunks)) AS {role}_chunk",
            f"explode(sequence(0, int({other_role}_chunks) - 1)) AS {other_role}_chunk",
        )
        # Within a group, compare each chunk pair once. A self-comparison needs only the host side.
        deduplicated = assignments.filter(
            f"NOT is_own OR host_chunk + {side} <= guest_chunk"
        )
        return deduplicated.select("id", *_TILE_KEYS, F.lit(side).alias("side"))

    guest_chunk_counts = join_aggregates(comparisons, chunk_counts, ["host", "is_own"])
    return assign_side(0, "host", "guest", chunk_counts).union(
        assign_side(1, "guest", "host", guest_chunk_counts)
    )


def _compare(candidates: DataFrame, seats: DataFrame, least: Fraction) -> DataFrame:
    """Return ``(id, linked, links)`` for each set with links in a tile assigned by ``seats``."""
    tiles = (
        candidates.drop("leader")
        .join(broadcast_if_small(seats), "id")
        .groupBy(*_TILE_KEYS)
    )
    schema = "id long, linked long, links long"
    return tiles.applyInArrow(lambda tile: _find_tile_links(tile, least), schema)


def _find_tile_links(tile: pa.Table, least: Fraction) -> pa.Table:
    ids, copies, side = (tile[name].to_numpy() for name in ("id", "copies", "side"))
    sets = tile["tokens"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    _, is_same_group, host_chunk, guest_chunk = (
        tile[name][0].as_py() for name in _TILE_KEYS
    )
    is_self_join = is_same_group and host_chunk == guest_chunk
    left = np.flatnonzero(side == 0)
    right = left if is_self_join else np.flatnonzero(side)

    num, den = least.as_integer_ratio()
    overlaps = compute_overlaps_via_pivot(sets.flatten().to_numpy(), sizes, left, right)
    is_link = overlaps * (num + den) >= np.add.outer(sizes[left], sizes[right]) * num
    rows, columns = np.nonzero(np.triu(is_link, 1) if is_self_join else is_link)
    edges = np.stack([left[rows], right[columns]])
    link_counts = np.bincount(
        edges.ravel(), copies[edges[::-1].ravel()], len(ids)
    ).astype(np.int64)
    result = pa.table(
        {
            "id": ids,
            "linked": ids[find_component_roots(edges, len(ids))],
            "links": link_counts,
        }
    )
    return result.filter(link_counts > 0)


def compute_overlaps_via_pivot(
    tokens: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise overlaps of the ``left`` and ``right`` sets from those with a pivot set P.

    ``|R & S| = |R & P| + |P & S| - |P| + |(R ^ P) & (S ^ P)|``. P is the set nearest to all others,
    and only tokens in which at least two sets differ from P contribute to the last term.
    """
    n_sets = len(sizes)
    set_indices = np.repeat(np.arange(n_sets), sizes)
    _, columns, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    pivot = np.bincount(set_indices, 2 * token_counts[columns] - n_sets).argmax()
    in_pivot = np.zeros(len(token_counts), bool)
    in_pivot[columns[set_indices == pivot]] = True
    pivot_overlaps = np.bincount(set_indices[in_pivot[columns]], minlength=n_sets)
    overlaps = np.add.outer(pivot_overlaps[left], pivot_overlaps[right]) - sizes[pivot]

    is_relevant = np.where(in_pivot, n_sets - token_counts, token_counts) > 1
    entry_mask = is_relevant[columns]
    set_indices = set_indices[entry_mask]
    columns = (np.cumsum(is_relevant) - 1)[columns[entry_mask]]
    in_pivot = in_pivot[is_relevant]
    for start in range(0, len(in_pivot), _TOKENS_PER_PRODUCT):
        diff_mask = np.tile(in_pivot[start : start + _TOKENS_PER_PRODUCT], (n_sets, 1))
        in_block = (columns >= start) & (columns < start + _TOKENS_PER_PRODUCT)
        diff_mask[set_indices[in_block], columns[in_block] - start] ^= True
        diff_matrix = diff_mask.astype(np.float32)
        overlaps += (diff_matrix[left] @ diff_matrix[right].T).astype(np.int64)
    return overlaps
