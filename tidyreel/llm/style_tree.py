"""Extract the main text of web pages by merging each host's pages into a site style tree.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining", 2003. Nodes
are matched across pages by their path from the root. Template boilerplate has low entropy, while
authored content has high entropy:

- A node's presentation importance is the entropy of its styles (the sequences of its children).
- Its content importance is one minus the entropy of its text blocks' distribution across pages.

Either score can make a node important. Entropy cannot distinguish reader comments from an article
and gives no signal for single-page hosts, so link density and boilerplate markup act as priors that
lower the score. If a headline or ``article`` identifies the article subtree, the rest is pruned.

The tree is aggregated into one row per node, so no task has to hold all of a host's pages.
"""

from collections import defaultdict
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidyreel.llm.batches import map_rows
from tidyreel.llm.page_outline import Node, parse_outline
from tidyreel.operators.lookup import join_aggregates
from tidyreel.sources.scratch import materialize

# A node's text is dropped if its importance is below this fraction of the main node's. A whole
# subtree is pruned if its average importance is below half of that cutoff.
RELATIVE_THRESHOLD = 0.8

# Entropy alone never pushes importance below the floor, so a site of duplicates keeps its text.
# The priors can still push it below the absolute threshold, e.g. on a page with only menus.
_ENTROPY_FLOOR = 0.2
_ABSOLUTE_THRESHOLD = 0.15
_FURNITURE_PRIOR = 0.1

# Minimum page count for entropy normalisation: two identical pages do not imply a template.
_MIN_PAGES = 20

# Text adjacent to an article is a continuation if it reaches this fraction of the main node's size.
_CONTINUATION_RATIO = 0.25

_PAGE_NODES_SCHEMA = (
    "site long, layout long, place int, parent int, node long, kind long, is_article boolean, "
    "has_headline boolean, is_furniture boolean, style long, chars long, link_chars long, "
    "blocks map<long, long>"
)
_PAGE_BLOCKS_SCHEMA = (
    "page_id long, url string, layout long, places array<int>, texts array<string>"
)


def extract_main_text(
    pages: DataFrame, threshold: float = RELATIVE_THRESHOLD
) -> DataFrame:
    """Return ``(page_id, url, text)`` for every row of ``(page_id, url, html)``.

    Retained blocks are joined by blank lines, with whitespace runs collapsed to one space. Null or
    empty HTML yields an empty string, and there is no limit on page length or depth. A page whose
    URL is null or has no host is treated as its own site. Null or duplicate ids get no special
    handling, and other columns are ignored. Pages are scanned twice rather than persisted.
    """
    host = F.lower(
        F.regexp_extract("url", r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    )
    site = F.xxhash64(F.coalesce(F.nullif(host, F.lit("")), "html"))
    html = F.coalesce("html", F.lit(""))
    site_pages = pages.select(
        F.col("page_id").cast("long"), "url", site.alias("site"), html.alias("html")
    )

    nodes = materialize(
        map_rows(site_pages.select("site", "html"), _page_nodes, _PAGE_NODES_SCHEMA)
    )
    keep_masks = materialize(
        _prune_layouts(nodes, build_site_style_tree(nodes), threshold)
    )
    main_blocks = F.filter(
        "texts", lambda _, block_idx: F.col("kept")[F.col("places")[block_idx]]
    )
    page_blocks = map_rows(site_pages, _page_blocks, _PAGE_BLOCKS_SCHEMA).join(
        keep_masks, "layout"
    )
    return page_blocks.select(
        "page_id", "url", F.array_join(main_blocks, "\n\n").alias("text")
    )


def build_site_style_tree(nodes: DataFrame) -> DataFrame:
    """Aggregate the nodes of all pages into ``(node, presentation, content, importance)``."""
    n_pages = F.count("*").alias("pages")
    n_chars = F.sum("chars").alias("chars")
    n_link_chars = F.sum("link_chars").alias("link_chars")
    styles = nodes.groupBy("site", "node", "is_furniture", "style").agg(
        n_pages, n_chars, n_link_chars
    )
    node_stats = styles.groupBy("site", "node", "is_furniture").agg(
        (F.ln(F.sum("pages")) - _weighted_mean(F.ln("pages"), "pages")).alias(
            "style_entropy"
        ),
        n_chars,
        n_link_chars,
    )
    # A block that appears on n pages has an entropy of ln(n).
    blocks = nodes.select("node", F.explode("blocks").alias("block", "chars"))
    block_stats = blocks.groupBy("node", "block").agg(n_pages, n_chars)
    block_entropy = block_stats.groupBy("node").agg(
        _weighted_mean(F.ln("pages"), "chars").alias("spread")
    )
    scale = F.greatest(F.ln(F.count("*")), F.lit(log(_MIN_PAGES)))
    site_scales = nodes.filter("place = 0").groupBy("site").agg(scale.alias("scale"))

    tree = join_aggregates(
        node_stats.join(block_entropy, "node", "left"), site_scales, "site"
    ).withColumns(
        {
            "presentation": F.col("style_entropy") / F.col("scale"),
            "content": F.zeroifnull(1 - F.col("spread") / F.col("scale")),
        }
    )
    redundancy = (1 - F.col("presentation")) * (1 - F.col("content"))
    link_density = F.zeroifnull(F.try_divide(F.least("link_chars", "chars"), "chars"))
    prior = F.least(F.lit(1), 2 * (1 - link_density))
    prior *= F.when(F.col("is_furniture"), _FURNITURE_PRIOR).otherwise(1)
    importance = prior * (1 - (1 - _ENTROPY_FLOOR) * redundancy)
    return tree.select(
        "node", "presentation", "content", importance.alias("importance")
    )


def prune(nodes: list[dict], threshold: float) -> list[bool]:
    """Return a mask of the layout nodes whose text should be retained.

    The main node has the highest character count weighted by importance cubed, so a short article
    outranks a long template; ties go to the first node. Nodes in an ``article`` with a headline
    take priority. Subtrees containing the main node are never pruned, and an ``article`` within the
    main content retains its own text even if that text is duplicated on other pages.
    """
    parents = [node["parent"] for node in nodes]
    eligible = [
        node["importance"] >= _ABSOLUTE_THRESHOLD and node["chars"] > 0
        for node in nodes
    ]
    has_headline = [
        node["has_headline"] and is_eligible
        for node, is_eligible in zip(nodes, eligible)
    ]
    headline_counts = _subtree_sums(parents, has_headline)
    titled_mask = _propagate_to_descendants(
        parents, [n["is_article"] and h > 0 for n, h in zip(nodes, headline_counts)]
    )
    rank_keys = [
        (is_eligible, in_titled_article, node["chars"] * node["importance"] ** 3)
        for node, is_eligible, in_titled_article in zip(nodes, eligible, titled_mask)
    ]
    main_idx = rank_keys.index(max(rank_keys))
    cutoff = max(threshold * nodes[main_idx]["importance"], _ABSOLUTE_THRESHOLD)

    is_article = [
        node["is_article"] and is_eligible for node, is_eligible in zip(nodes, eligible)
    ]
    protected_counts = _subtree_sums(
        parents, [flag or idx == main_idx for idx, flag in enumerate(is_article)]
    )
    margins = _subtree_sums(
        parents, [n["chars"] * (n["importance"] - cutoff / 2) for n in nodes]
    )
    pruned = _propagate_to_descendants(
        parents,
        [not count and margin < 0 for count, margin in zip(protected_counts, margins)],
    )
    return [
        in_article
        and (
            is_article[idx] or (not pruned[idx] and nodes[idx]["importance"] >= cutoff)
        )
        for idx, in_article in enumerate(_article_mask(nodes, main_idx, cutoff))
    ]


def _article_mask(nodes: list[dict], main_idx: int, cutoff: float) -> list[bool]:
    """Return a mask of the nodes in the main article, or of all nodes if none is marked up.

    The article is the smallest subtree with the main node and a headline, or its enclosing
    ``article`` tag. It extends to same-kind siblings and, without that tag, to long adjacent text.
    """
    parents = [node["parent"] for node in nodes]
    path = [main_idx]
    while path[-1]:
        path.append(parents[path[-1]])
    # The site name may also be an h1, but it repeats across pages and so has low importance.
    headline_counts = _subtree_sums(
        parents, [n["has_headline"] and n["importance"] >= cutoff for n in nodes]
    )
    titled_ancestors = [idx for idx in path if headline_counts[idx]]
    article_ancestors = [
        idx for idx in titled_ancestors or path if nodes[idx]["is_article"]
    ]
    article_root = nodes[(article_ancestors or titled_ancestors or [0])[0]]

    def is_article_part(idx: int, node: dict) -> bool:
        is_long = node["chars"] >= _CONTINUATION_RATIO * nodes[main_idx]["chars"]
        if (
            node["parent"] == article_root["parent"]
            and node["kind"] == article_root["kind"]
        ):
            return True
        return (
            is_long
            and article_root["parent"] in (idx, node["parent"])
            and not article_root["is_article"]
        )

    return _propagate_to_descendants(
        parents, [is_article_part(idx, node) for idx, node in enumerate(nodes)]
    )


def _subtree_sums(parents: list[int], values: list[float]) -> list[float]:
    """Sum the values in each node's subtree, including the node itself."""
    sums = list(values)
    for idx in range(len(sums) - 1, 0, -1):
        sums[parents[idx]] += sums[idx]
    return sums


def _propagate_to_descendants(parents: list[int], flags: list[bool]) -> list[bool]:
    """Return whether each node or any of its ancestors is flagged."""
    propagated = list(flags)
    for idx in range(1, len(propagated)):
        propagated[idx] |= propagated[parents[idx]]
    return propagated


def _prune_layouts(nodes: DataFrame, tree: DataFrame, threshold: float) -> DataFrame:
    """Compute one keep mask per distinct layout. Row size is bounded by a single page's outline."""
    node_stats = nodes.groupBy(
        "layout", "place", "parent", "node", "kind", "is_article"
    ).agg(
        F.sum("chars").alias("chars"), F.bool_or("has_headline").alias("has_headline")
    )
    scored_nodes = join_aggregates(node_stats, tree, "node")
    node = F.struct(
        "place", "parent", "kind", "is_article", "has_headline", "chars", "importance"
    )
    layouts = scored_nodes.groupBy("layout").agg(
        F.sort_array(F.collect_list(node)).alias("nodes")
    )
    return map_rows(
        layouts,
        lambda layout, layout_nodes: [(layout, prune(layout_nodes, threshold))],
        "layout long, kept array<boolean>",
    )


def _page_nodes(site: int, html: str) -> list[tuple]:
    nodes, blocks = parse_outline(html)
    layout, node_ids = _identify(site, nodes)
    block_chars: list[dict[int, int]] = [defaultdict(int) for _ in nodes]
    for idx, text in blocks:
        block_chars[idx][_hash(text)] += len(text)
    return [
        (
            site,
            layout,
            idx,
            node.parent,
            node_ids[idx],
            _hash(node.label.partition("#")[0]),
        )
        + (node.tag == "article", node.has_headline, node.is_furniture)
        + (
            _hash(" ".join(node.style)),
            node.chars,
            node.link_chars,
            list(block_chars[idx].items()),
        )
        for idx, node in enumerate(nodes)
    ]


def _page_blocks(
    page_id: int | None, url: str | None, site: int, html: str
) -> list[tuple]:
    nodes, blocks = parse_outline(html)
    node_indices, texts = zip(*blocks) if blocks else ((), ())
    return [(page_id, url, _identify(site, nodes)[0], node_indices, texts)]


def _identify(site: int, nodes: list[Node]) -> tuple[int, list[int]]:
    """Return the page's layout hash and the hash of each node's path from the site root."""
    node_ids = [site]
    for node in nodes[1:]:
        node_ids.append(
            _hash(f"{node_ids[node.parent]} {node.label} {node.is_furniture}")
        )
    return _hash(str(node_ids)), node_ids


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1


def _weighted_mean(value: Column, weight: str) -> Column:
    return F.sum(value * F.col(weight)) / F.sum(weight)
