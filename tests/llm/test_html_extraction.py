"""Test HTML parsing, tree matching and wrapper induction. All sites and pages are synthetic."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsieve.llm import dom
from flowsieve.llm.html_extraction import extract_main_text
from flowsieve.session import create_small_dataframe
from tests.builders import values
from tests.llm.corpora import generate_prose, with_conflicting_columns

HTML_FRAGMENTS = "<p> </p> <div> </div> <b> </b> <li> <td> <nav> </nav> <![ <!-- --> <script> &# ; x < > <br/>".split()


def parse_block_texts(html):
    return [block.text for block in dom.parse_page(html)[1]]


def collect_extracted_text(spark, rows):
    pages_df = with_conflicting_columns(
        create_small_dataframe(
            spark, rows, {"page_id": "bigint", "url": "string", "html": "string"}
        )
    )
    return values(extract_main_text(pages_df), "page_id", "text")


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp; <b>b</b>c&#33;\n  d<br>e<p><i>f<p>g", ["a & bc! d e", "f", "g"]),
        (
            '<title>t</title><script>var p = "</p>x";</script><style>p {}</style><!-- c -->text',
            ["text"],
        ),
        (
            "<header>h</header><nav><ul><li>a<li>b</nav><p>kept<form><label>l<input></form><footer>f",
            ["kept"],
        ),
        (
            '<p>a<span class="ad-slot">x<span>y</span>z</span>b</p><div id="comments"><article>c</article></div>',
            ["ab"],
        ),
        (
            '<div class="has-sidebar"><b><p>one</b> two</p></div><aside>x</aside><p hidden>y</p>',
            ["one two"],
        ),
        (
            "<form><nav>menu</nav><main><p>inside a form</main></form>",
            ["inside a form"],
        ),
        (
            '<div class="cookieBar">x</div><p style="color: red; DISPLAY: none">y</p><p class="hasSidebar">z',
            ["z"],
        ),
        (
            '<form><nav>a</nav><div class="sidebar-left"><h1>b</h1>c<p class="ad">d</div></form>',
            ["b", "c"],
        ),
        ('<div id="masthead"><h1>The Daily Example</h1></div><form>Search</form>', []),
        pytest.param("<div>" * 5_000 + "deep", ["deep"], id="deep"),
    ],
)
def test_parses_blocks_from_malformed_html(html, blocks):
    assert parse_block_texts(html) == blocks


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_every_block_has_a_slot_for_arbitrary_html(html):
    tree, blocks = dom.parse_page(html)
    assert all(block.place < len(list(dom.slot_names(tree, tree))) for block in blocks)


def test_tree_matching_aligns_most_similar_subtrees_in_order():
    def tree(label, *children):
        return label, children

    article = tree("div", tree("h1"), tree("p"))
    listing = tree("div", tree("ul", tree("li")))
    page = tree(
        "", tree("div"), tree("div", tree("h1"), tree("table"), tree("p")), listing
    )
    assert dom.simple_tree_matching(page, tree("", article, listing)) == (
        7,
        {1: 0, 2: 1},
    )
    assert (
        dom.simple_tree_matching(
            tree("", tree("h1"), tree("p")), tree("", tree("p"), tree("h1"))
        )[0]
        == 2
    )


def test_induced_wrapper_extracts_content_without_semantic_markup(without_broadcasts):
    def render_page(page_id):
        notice = "<div><h4>Closed on Monday</h4></div>" * (page_id % 5 == 0)
        paragraphs = "".join(f"<p>{text}</p>" for text in articles[page_id][1:])
        return (
            f"<div>The Daily Example</div>{notice}<div><ul><li><a href='/x'>{generate_prose(30, -page_id)}</a></ul></div>"
            f"<div><h2>{articles[page_id][0]}</h2>{paragraphs}<p>Please tell your friends.</p></div>"
            f"<div><h5>Offer number {page_id}</h5></div>"
        )

    articles = [
        [
            f"Title {seed}",
            *(generate_prose(40, 9 * seed + i) for i in range(seed % 3 + 1)),
        ]
        for seed in range(40)
    ]
    rows = [
        (page_id, f"http://NEWS.example/{page_id}", render_page(page_id))
        for page_id in range(40)
    ]
    assert collect_extracted_text(without_broadcasts, rows) == [
        (page_id, " ".join(article)) for page_id, article in enumerate(articles)
    ]


def test_removes_unlabeled_comments_and_teasers_even_when_longer_than_article(spark):
    layouts = [
        "<div><div>{story}</div><div><div><b>Reader</b><p>{first}</div><div><b>Reader</b><p>{second}</div></div></div>",
        "<div>{story}</div><div><article><p>{first}</article><article><p>{second}</article></div>",
        "<article>{story}<div><article><p>{first}</article></div></article><article><p>{second}</article>",
        "<table><tr><td><p>{first}<td>{story}<td><h4>{second}</h4></table>",
    ]
    rows, expected = [], []
    for page_id in range(5 * len(layouts)):
        site = page_id % len(layouts)
        title = f"Title {page_id}"
        body = generate_prose(90, page_id)
        boilerplate = {
            "first": generate_prose(55, 100 + page_id),
            "second": generate_prose(55, 200 + page_id),
        }
        html = layouts[site].format(
            story=f"<h1>{title}</h1><p>{body}</p>", **boilerplate
        )
        rows.append((page_id, f"http://site{site}.example/{page_id}", html))
        expected.append((page_id, f"{title} {body}"))
    assert collect_extracted_text(spark, rows) == expected


def test_extracts_text_from_edge_case_pages(spark):
    paragraphs = [generate_prose(100, seed) for seed in range(2_000)]
    duplicate_html = "<nav>menu</nav><div><p>One story, twice.</p></div>"
    rows = [
        (None, "no host", "<p>shared</p><p>first</p>"),
        (1, None, "<p>shared</p><p>second</p>"),
        (2, "http://a.example/", None),
        (3, "http://a.example/", ""),
        *[(4, "http://a.example/4", duplicate_html)] * 2,
        (
            5,
            "http://b.example/5",
            "<article><h1>Same</h1><p>near <a href='x'>copy one</a></article><p>outside",
        ),
        (6, "http://b.example/6", "<article><h1>Same</h1><p>near copy two</article>"),
        (7, "http://c.example/", "<p>".join(paragraphs)),
    ]
    assert collect_extracted_text(spark, rows) == [
        (None, "shared first"),
        (1, "shared second"),
        (2, ""),
        (3, ""),
        *[(4, "One story, twice.")] * 2,
        (5, "Same near copy one"),
        (6, "Same near copy two"),
        (7, " ".join(paragraphs)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_extracted_text(spark, []) == []
