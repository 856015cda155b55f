"""Test that extraction keeps the full article and removes boilerplate. All pages are synthetic."""

import pytest

from tests.llm.texts import make_random_text, with_clashing_columns
from tests.support import assert_rows
from tidyreel.llm.page_outline import parse_outline
from tidyreel.llm.style_tree import extract_main_text
from tidyreel.sources.literals import create_literal_table

# No semantic tags or class names distinguish content from boilerplate in this markup.
UNLABELLED_PAGE_TEMPLATE = """<div class="a"><div class="b">Welcome to the finest site in all of Savulia</div>
<div class="c"><h2>{title}</h2>{story}<p class="d">Please read our terms before you go on.</p></div>
<div class="e">{rotating}</div>
<div class="f"><div>All rights are reserved by the owners of this site.</div>
<div>{number}</div></div></div>"""

LABELLED_PAGE_TEMPLATE = """<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style></head>
<body class="nav-open"><form><div class="page has-sidebar"><header><h1>Site name</h1></header>
<div id="cookieNotice">We use cookies.</div><nav>Home</nav><div><a href="/a">One link</a></div>
<main><article><header><h1><a href="#">{title}</a></h1></header>
<p>{story}<div class="ad-slot">Buy now</div>
<ul><li>First<li>Second</ul><script>var end = "</p>";</script><footer>Share this</footer></article>
<section id="comments"><article><p>{comment}</p></article></section></main>
<aside>More stories</aside><form><label>Search</label></form>
<footer>Imprint</footer></div></form>"""

# Article layouts to embed among teasers and comments, which differ on every page and have no
# descriptive class names.
ARTICLE_TEMPLATES = [
    "<article><h1>{0}</h1><p>{1}</p><div><p>{2}</p></div></article>",
    '<div class="s"><h1>{0}</h1><p>{1}</p><p>{2}</p></div>',
    '<div class="s"><div><h1>{0}</h1></div><div class="t"><p>{1}</p><p>{2}</p></div></div>',
    '<div class="s"><h1>{0}</h1><p>{1}</p></div><div class="t"><p>{2}</p></div>',
    "<section><h1>{0}</h1><p>{1}</p></section><section><p>{2}</p></section>",
    '<div class="s"><div><h1>{0}</h1><p>{1}</p></div><p>{2}</p></div>',
    "<article><h2>{0}</h2><p>{1}</p><table><tr><td>{2}</table></article>",
]
BOILERPLATE_TEMPLATE = """<div class="a"><h1>The Savulia Post</h1></div><div class="b">{teaser}</div>{story}
<div class="c"><div><p>{comment}</p></div><article><p>{answer}</p></article></div>"""


def extract(spark, rows):
    pages_df = create_literal_table(
        spark, rows, "page_id long, url string, html string"
    )
    return extract_main_text(with_clashing_columns(pages_df))


def test_entropy_alone_removes_boilerplate_when_a_third_of_pages_are_duplicates(spark):
    rows, expected = [], []
    for page_id in range(90):
        seed = page_id if page_id % 3 else 0
        blocks = [
            make_random_text(seed, 4),
            *(make_random_text(1_000 * n + seed, 40) for n in range(1, 2 + seed % 4)),
        ]
        body = "".join(f"<p>{block}</p>" for block in blocks[1:])
        fields = {
            "title": blocks[0],
            "story": body,
            "rotating": make_random_text(-500 - page_id % 5, 200),
        }
        url = f"https://{'WWW' if page_id % 2 else 'www'}.plain.test:80/{page_id}"
        rows.append(
            (page_id, url, UNLABELLED_PAGE_TEMPLATE.format(number=page_id, **fields))
        )
        expected.append((page_id, url, "\n\n".join(blocks)))

    # As the only page on another host, the same page has no detectable repeated content.
    full_text = "\n\n".join(text for _, text in parse_outline(rows[1][2]).blocks)
    rows.append((99, "https://other.test/", rows[1][2]))
    assert_rows(
        extract(spark, rows), [*expected, (99, "https://other.test/", full_text)]
    )


def test_extraction_falls_back_to_markup_and_handles_edge_cases(spark):
    body = make_random_text(1, 30)
    long_text = make_random_text(2, 100_000)
    page = LABELLED_PAGE_TEMPLATE.format(
        title="Headline", story=body, comment=make_random_text(3, 200)
    )
    article = f"Headline\n\n{body}\n\nFirst\n\nSecond"
    cases = [
        (1, "https://single.test/", page, article),
        (None, None, page, article),
        *[(2, "https://copies.test/", page, article)] * 30,
        *[(3, "https://bare.test/", "<p>Always the same</p>", "Always the same")] * 30,
        (4, "no host", "Just text", "Just text"),
        (5, "https://odd.test/", None, ""),
        (6, None, "", ""),
        (7, None, "<nav>Only a menu</nav>", ""),
        (8, None, f"<p>{long_text}", long_text),
        (9, None, "<div>" * 3_000 + "Deep", "Deep"),
    ]
    extracted_df = extract(spark, [case[:3] for case in cases])
    assert_rows(extracted_df, [(page_id, url, text) for page_id, url, _, text in cases])


def test_headline_or_article_tag_separates_content_from_unlabelled_comments(spark):
    rows, expected = [], []
    for page_id in range(20 * len(ARTICLE_TEMPLATES)):
        template_index = page_id % len(ARTICLE_TEMPLATES)
        # Only an <article> with a headline takes precedence over a longer comment.
        word_counts = [4, 60, 30, 8, 40 if template_index else 300, 20]
        *blocks, teaser, comment, reply = (
            make_random_text(9 * page_id + n, k) for n, k in enumerate(word_counts)
        )
        article = ARTICLE_TEMPLATES[template_index].format(*blocks)
        url = f"https://shape{template_index}.test/{page_id}"
        html = BOILERPLATE_TEMPLATE.format(
            story=article, teaser=teaser, comment=comment, answer=reply
        )
        rows.append((page_id, url, html))
        expected.append((page_id, url, "\n\n".join(blocks)))
    assert_rows(extract(spark, rows), expected)


def test_extraction_handles_empty_input(spark):
    assert extract(spark, []).isEmpty()


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp; b&#33; &lt;p&gt; &eacute &am</p>", ["a & b! <p> é &am"]),
        ("<p> a\n\tb<br>c <b>d</b>e </p><p> </p>", ["a b c de"]),
        (
            "<p><b>open<br><p>next<div>inner</div>tail",
            ["open", "next", "inner", "tail"],
        ),
        ("<b><p>one</b> block</p></div></span>", ["one block"]),
        (
            "a<!-- <p>b --><![if x]><span hidden>c</span><i style='display: none'>d</i>e",
            ["ae"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>d<hr>e", ["a", "b", "c", "d", "e"]),
        ("<p>1 < 2<svg><text>x</text></svg><button>Go</button>", ["1 < 2"]),
        ("<p hidden>a<p>b<template><div>c</div></template> d", ["b d"]),
    ],
)
def test_parses_visible_blocks_from_malformed_html(html, blocks):
    assert [text for _, text in parse_outline(html).blocks] == blocks
