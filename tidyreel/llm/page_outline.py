"""Parse a web page into a tree of layout nodes and their text blocks.

Container elements and block elements with a class become nodes. Plain paragraphs, headings and list
items are content of the enclosing node, so the outline does not depend on article length.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories.
_CONTAINERS = frozenset(
    "article aside dialog div footer form header main menu nav section table td".split()
)
_BLOCKS = _CONTAINERS | frozenset(
    """address blockquote caption center dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5
    h6 hgroup hr legend li ol p pre summary tbody tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)

# Optional end tags: start tag -> (open tags it implicitly closes, tags that limit the scope).
_IMPLICIT_CLOSE_RULES = {
    "a": (["a"], []),
    "li": (["li"], ["ul", "ol", "menu"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies footer gdpr masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies share sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post section story".split())

# Classes such as "has-sidebar" or "tag-cookies" describe a page, not the element's purpose.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """A node in a page's layout tree.

    Attributes:
        parent: Index of the parent node, which always precedes this one; -1 for the root.
        label: The tag, the words in its class, id and role, and its ordinal among matching siblings.
        style: Labels of the child blocks, in document order.
        is_furniture: Whether markup flags this node or an ancestor as boilerplate (menu, ad, etc.).
        has_headline: Whether one of the node's own blocks is an ``h1``.
        landmarks: Which of the ``main`` and ``h1`` tags occur in the node's subtree.
    """

    parent: int
    tag: str
    label: str
    is_furniture: bool = False
    has_headline: bool = False
    style: list[str] = field(default_factory=list)
    landmarks: set[str] = field(default_factory=set)
    chars: int = 0
    link_chars: int = 0


class Outline(NamedTuple):
    """A page's nodes and its text blocks, as (node index, text) pairs in document order."""

    nodes: list[Node]
    blocks: list[tuple[int, str]]


def parse_outline(html: str) -> Outline:
    """Parse a full page, tolerating malformed HTML and decoding character references."""
    parser = _OutlineParser()
    # Browsers treat "<![" as the start of a comment, but HTMLParser may raise on it.
    parser.feed(html.removeprefix("\ufeff").replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    _propagate_boilerplate_flags(parser.nodes)
    return Outline(parser.nodes, parser.blocks)


class _OpenElement(NamedTuple):
    tag: str
    node: int
    is_hidden: bool
    is_link: bool
    innermost_block: int


class _OutlineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(-1, "body", "")]
        self.blocks = []
        self._open = [_OpenElement("", 0, False, False, 0)]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._siblings: Counter = Counter()
        self._text: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCKS
        if (
            is_block
            and (depth := self._depths["p"][-1])
            and depth > self._deepest(_NON_TEXT_TAGS)
        ):
            self.handle_endtag("p")
        if tag in _IMPLICIT_CLOSE_RULES:
            close_depth, scope_depth = map(self._deepest, _IMPLICIT_CLOSE_RULES[tag])
            if close_depth > scope_depth:
                self.handle_endtag(self._open[close_depth].tag)
        _, node_idx, is_hidden, is_link, innermost_block = self._open[-1]
        if is_block and not is_hidden:
            self.end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return

        attributes = {name: value or "" for name, value in attrs}
        is_hidden = is_hidden or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        if is_block and not is_hidden:
            node_idx = self._enter(node_idx, tag, attributes)
            innermost_block = len(self._open)
        is_link = is_link or (tag == "a" and "href" in attributes)
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenElement(tag, node_idx, is_hidden, is_link, innermost_block)
        )

    def handle_endtag(self, tag: str) -> None:
        depth = self._depths[tag][-1]
        # An inline end tag (link, emphasis) does not close block elements opened inside it.
        if depth and (tag in _BLOCKS or depth > self._open[-1].innermost_block):
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        _, node_idx, is_hidden, is_link, _ = self._open[-1]
        if not is_hidden:
            self._text.append(data)
            # Headlines often link to their own page, so don't count them as link text.
            if is_link and not self._depths["h1"][-1]:
                self.nodes[node_idx].link_chars += len(data.strip())

    def end_block(self) -> None:
        """Flush the buffered text as a block of the current node."""
        if text := " ".join("".join(self._text).split()):
            node_idx = self._open[-1].node
            self.blocks.append((node_idx, text))
            self.nodes[node_idx].chars += len(text)
        self._text.clear()

    def _enter(self, parent: int, tag: str, attributes: dict[str, str]) -> int:
        """Register a new block element and return the index of the node that owns its text."""
        names = " ".join(
            attributes[name] for name in ("class", "id", "role") if name in attributes
        )
        words = [
            word.lower()
            for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", names))
        ]
        node_idx, label = parent, tag
        if (
            tag in _CONTAINERS
            or "class" in attributes
            or (words and tag in ("ul", "ol", "p"))
        ):
            node_idx = len(self.nodes)
            label = ".".join([tag, *words])
            self._siblings[parent, label] += tag in _CONTAINERS
            ordinal = self._siblings[parent, label]
            self.nodes.append(
                Node(parent, tag, f"{label}#{ordinal}", self._is_furniture(tag, words))
            )
        self.nodes[parent].style.append(label)
        if tag in ("main", "h1"):
            self.nodes[node_idx].landmarks.add(tag)
            self.nodes[node_idx].has_headline |= tag == "h1"
        return node_idx

    def _is_furniture(self, tag: str, words: list[str]) -> bool:
        if tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(words):
            return True
        is_header = (
            tag == "header" or "header" in words
        ) and _ARTICLE_WORDS.isdisjoint(words)
        return is_header and not self._deepest(["article", "main"])

    def _deepest(self, tags: Iterable[str]) -> int:
        return max((self._depths[tag][-1] for tag in tags), default=0)

    def _close_from(self, depth: int) -> None:
        if depth <= self._open[-1].innermost_block:
            self.end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _propagate_boilerplate_flags(nodes: list[Node]) -> None:
    """Propagate boilerplate flags to descendants, except from wrappers around the main content."""
    subtree_chars = [node.chars for node in nodes]
    for idx in range(len(nodes) - 1, 0, -1):
        subtree_chars[nodes[idx].parent] += subtree_chars[idx]
        nodes[nodes[idx].parent].landmarks |= nodes[idx].landmarks
    for node, chars in zip(nodes[1:], subtree_chars[1:]):
        wraps_article = "h1" in node.landmarks and 2 * chars > subtree_chars[0]
        if "main" in node.landmarks or (
            wraps_article and node.tag in ("article", "div", "form")
        ):
            node.is_furniture = False
        node.is_furniture |= nodes[node.parent].is_furniture
