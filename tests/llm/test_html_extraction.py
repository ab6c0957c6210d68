"""All pages in this file are synthetic test data."""

import re
import time
from html import unescape
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickweir.llm.html_extraction import BlockClassifier, with_main_text
from clickweir.llm.min_cut import find_source_side
from clickweir.llm.queries import page_articles, read_table
from clickweir.sources.storage import create_literal_df
from tests.comparing import assert_rows, collect_rows

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower road was closed to all traffic."
SECOND_PARAGRAPH = "Engineers expect the water to fall by Friday, although more rain is forecast for the hills."
BOILERPLATE = "This long sentence belongs to the site rather than to the story, however much it may read like prose."
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>No.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_HTML = f"<h1>Flood</h1>{BODY_HTML}"
ARTICLE_TEXT = f"Flood\n\n{FIRST_PARAGRAPH}\n\nNo.\n\n{SECOND_PARAGRAPH}"
LINKS = "<ul>" + "<li><a href='/x'>Another section</a>" * 4 + "</ul>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{LINKS}</header><main><article>{ARTICLE_HTML}</article><aside><p>{BOILERPLATE}</main>",
    "named": f"<div id=topNav>{LINKS}</div><div class='post has-sidebar'>{ARTICLE_HTML}</div><div class=cookie-bar>{BOILERPLATE}",
    "unmarked": f"<div>{LINKS}</div><div><div>{ARTICLE_HTML}</div><div>{LINKS}</div></div><div>All rights reserved</div>",
    "unmarked_divs": f"<div>{LINKS}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>Imprint</div>",
    "unmarked_comments": f"<div class=a>{ARTICLE_HTML}</div><div class=b>{f'<div><b>A reader</b><p>{BOILERPLATE}</div>' * 9}</div>",
    "unmarked_notices": f"<div class=a><p>{BOILERPLATE}</div><div class=b>{ARTICLE_HTML}</div><div class=c><p>{BOILERPLATE}{LINKS}</div>",
    "site_name": f"<title>Flood | Us</title><div><h1>Us</h1><p>{BOILERPLATE}</div><div class=b>{ARTICLE_HTML.replace('h1', 'h2')}",
    "sections": f"<div>{LINKS}</div><div><div>{ARTICLE_HTML.replace('<p>No', '</div><div><p>No')}</div></div>",
    "links_in_article": f"<article>{ARTICLE_HTML}{LINKS}</article>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td><a href=/>Home</a> | <a href=/c>Contact</a></table>",
    "comments": f"<article>{ARTICLE_HTML}<section id=comments>{f'<article><p>{BOILERPLATE}</article>' * 9}</section></article>",
    "inner_noise": f"<article>{ARTICLE_HTML.replace('<p>No', f'<div class=ad><p>{BOILERPLATE}</div><form>{BOILERPLATE}</form><p>No')}",
    "own_header": f"<article>{ARTICLE_HTML.replace('<h1>Flood</h1>', '<header><h1>Flood</h1><p>By us</header>')}<footer>Tags",
    "teasers": f"<article>{ARTICLE_HTML}</article><article><h2>Elsewhere</h2><p>{BOILERPLATE}</article><p>{BOILERPLATE}",
    "page_in_form": f"<body class=sidebar><form><div class=menu>{LINKS}</div><div>{ARTICLE_HTML}</div><button>Go</form>",
    "unclosed_menu": f"<nav>{LINKS}<main>{ARTICLE_HTML}</main><footer>{BOILERPLATE}</footer>",
    "unseen": f"<title>T</title><script>a='<p>x'</SCRIPT><!-- <p>x --><article>{ARTICLE_HTML}<p hidden>{BOILERPLATE}<p></p><svg>x",
    "state_class": f"<article class='post comments-open'>{ARTICLE_HTML}</article><div id=comments>{f'<p>{BOILERPLATE}' * 9}</div>",
    "outweighed_wrapper": f"<div class=sidebar-left><article>{ARTICLE_HTML}</div><div id=comments>{f'<p>{BOILERPLATE}' * 30}</div>",
    "inline_advert": f"<article>{ARTICLE_HTML.replace('<p>No', f'<ins class=adsbygoogle>{BOILERPLATE}</ins><p>No')}</article>",
    "custom_tags": f"<article>{ARTICLE_HTML}<comment-list><p>{BOILERPLATE}</comment-list><amp-ad><div>{BOILERPLATE}</div></amp-ad>",
    "captioned_comments": f"<article>{ARTICLE_HTML}<section><h2>3 Comments</h2>{f'<div><p>{BOILERPLATE}</div>' * 3}</section>",
    "labelled_advert": f"<article aria-label='The social side'>{ARTICLE_HTML}<div aria-label=Advertisement><p>{BOILERPLATE}</div>",
    "named_own_header": f"<div class=post><div class=entry-header><h1>Flood</div><div class=entry-content>{BODY_HTML}",
    "teasers_with_h1": f"<article>{ARTICLE_HTML}</article><aside><article><h1>Elsewhere</h1><p>{BOILERPLATE}</article></aside>",
}
LAYOUTS_WITHOUT_HEADLINE = {
    "wrapper": f"<div class=content-sidebar-wrap><article>{BODY_HTML}</article><aside>{BOILERPLATE}</aside></div>",
    "form": f"<form><div class=menu>{LINKS}</div><div class=content>{BODY_HTML}</div><div class=footer>{BOILERPLATE}</form>",
    "state_class": f"<nav>{LINKS}</nav><article class='post comments-open'>{BODY_HTML}</article><footer>{BOILERPLATE}</footer>",
    "teaser": f"<div>{BODY_HTML}</div><div class=sidebar><article><p>{BOILERPLATE}</article></div>",
    "outweighed": f"<div class=a>{f'<p>{BOILERPLATE}' * 9}</div><article>{BODY_HTML}</article>",
}


@pytest.fixture(scope="module")
def classifiers(spark, tables):
    return BlockClassifier(), BlockClassifier.fit(read_table(spark, tables, "pages"))


def test_page_articles_returns_exact_article_blocks(spark, tables):
    expected = []
    for page_id, url, html in collect_rows(read_table(spark, tables, "pages")):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (" ".join(unescape(re.sub("<.*?>", "", b)).split()) for b in blocks),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(page_articles(spark, tables), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(classifiers, layout):
    assert classifiers[0] != classifiers[1]
    assert [classifier.main_text(LAYOUTS[layout]) for classifier in classifiers] == [
        ARTICLE_TEXT,
        ARTICLE_TEXT,
    ]


@pytest.mark.parametrize("layout", LAYOUTS_WITHOUT_HEADLINE)
def test_extracts_article_without_headline(classifiers, layout):
    extracted_texts = [
        classifier.main_text(LAYOUTS_WITHOUT_HEADLINE[layout])
        for classifier in classifiers
    ]
    assert extracted_texts == [ARTICLE_TEXT.removeprefix("Flood\n\n")] * 2


def test_comments_only_page_returns_empty_text(classifiers):
    comment = f"<article><div class=content><p>{BOILERPLATE}</div><footer>Reply</footer></article>"
    html = f"<nav>{LINKS}</nav><div id=comments>{comment * 3}</div>"
    assert [classifier.main_text(html) for classifier in classifiers] == ["", ""]


def test_anchor_ids_and_inline_classes_do_not_mark_content_as_boilerplate(classifiers):
    inner_html = f"<h2 id=side-effects>Side effects</h2><section id=binary-search><h2>Binary search</h2><p>{FIRST_PARAGRAPH}</section>"
    inner_html += "<pre><span class=comment># halve</span> n</pre><div>Its <span class=share>share</span> grew.</div>"
    expected = "\n\n".join(
        [
            ARTICLE_TEXT,
            "Side effects",
            "Binary search",
            FIRST_PARAGRAPH,
            "# halve n",
            "Its share grew.",
        ]
    )
    assert [
        classifier.main_text(f"<article>{ARTICLE_HTML}{inner_html}")
        for classifier in classifiers
    ] == [expected] * 2


def test_preserves_lists_quotes_code_and_inline_link(classifiers):
    inner_html = "<h2>Part</h2><ul><li>one<li>two</ul><blockquote><p>So.</blockquote>"
    inner_html += "<pre>a  = 1</pre><table><td>3<td>4</table>"
    expected = [
        ARTICLE_TEXT,
        "Part",
        "one",
        "two",
        "So.",
        "a = 1",
        "3",
        "4",
        FIRST_PARAGRAPH,
        "See the report.",
        SECOND_PARAGRAPH,
    ]
    for tag in ("article", "main", "div"):
        html = f"<div>{LINKS}</div><{tag}>{ARTICLE_HTML}{inner_html}<p>{FIRST_PARAGRAPH}<p>See <a href=/r>the report</a>.<p>{SECOND_PARAGRAPH}</{tag}>"
        assert [classifier.main_text(html) for classifier in classifiers] == [
            "\n\n".join(expected)
        ] * 2


def test_normalizes_entities_inline_markup_and_whitespace():
    html = "<article><P title='a > b'> 1 &lt; 2 <3 &amp;amp; caf&eacute;&#33;\n\t<b>bo</b>ld<br>on&nbsp;it <li>x<li>y"
    assert (
        BlockClassifier().main_text(html) == "1 < 2 <3 &amp; café! bold on it\n\nx\n\ny"
    )


def test_handles_edge_case_pages(spark):
    pages = [
        None,
        "",
        "<",
        "<nav>only a menu</nav>",
        f"<p>&#{'9' * 5000};<![x",
        *[LAYOUTS["named"]] * 2,
        FIRST_PARAGRAPH,
    ]
    pages_df = create_literal_df(
        spark, [(html, 1) for html in pages], "html string, text int"
    )
    expected_texts = ["", "", "", "", "�", ARTICLE_TEXT, ARTICLE_TEXT, FIRST_PARAGRAPH]
    assert_rows(with_main_text(pages_df), zip(pages, expected_texts))
    assert (
        BlockClassifier.fit(pages_df)
        != BlockClassifier.fit(pages_df.limit(0))
        == BlockClassifier()
    )
    assert with_main_text(pages_df.limit(0)).collect() == []


@pytest.mark.parametrize(
    "piece",
    [
        "<div>word ",
        "<b><p>A line.",
        '<a href="',
        "<!--",
        "</i>x",
        "<p><a href=/>x</a><p>y.",
        "<div><i id=ad><h2>x",
    ],
)
def test_pathological_markup_is_processed_in_linear_time(piece):
    start_time = time.process_time()
    BlockClassifier().main_text(piece * 30_000)
    assert time.process_time() - start_time < 10


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6))),
)
def test_min_cut_returns_smallest_optimal_source_side(node_scores, edges):
    def compute_cut_cost(source_side):
        unary_cost = sum(
            abs(score)
            for node, score in enumerate(node_scores)
            if (score > 0) != (node in source_side)
        )
        return unary_cost + sum(
            weight for u, v, weight in edges if (u in source_side) != (v in source_side)
        )

    subsets = (
        set(nodes) for size in range(8) for nodes in combinations(range(7), size)
    )
    assert find_source_side(node_scores, edges) == min(subsets, key=compute_cut_cost)
