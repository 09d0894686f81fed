"""Tests for main-text extraction: min-cut against brute force, and synthetic page layouts."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.extraction import fit_block_classifier
from clickloom.llm.jobs import page_texts
from clickloom.llm.tasks.cut import extract_main_blocks, solve_min_cut
from clickloom.llm.tasks.layout import PRIOR_WEIGHTS
from clickloom.sources.memory import create_local_df
from tests.support import assert_same_rows, read_rows

# Synthetic page fragments.
TITLE = "Tide tables return"
FIRST_PARAGRAPH = "The harbour office will print tide tables again from March, after a break of two years."
SECOND_PARAGRAPH = (
    "Fishing crews had asked for them, because phones are of little use on a wet deck. "
    * 2
)
SECOND_PARAGRAPH = SECOND_PARAGRAPH.strip()
READER_COMMENT = (
    "I have kept every table since I was a child, and I am glad to add to the pile again. "
    * 3
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><h2>Why</h2><p>{SECOND_PARAGRAPH}</p><ul><li>Cheap</li><li>Dry</li></ul><p>Good.</p>"
ARTICLE = [TITLE, FIRST_PARAGRAPH, "Why", SECOND_PARAGRAPH, "Cheap", "Dry", "Good."]
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
BLURB = (
    "<p>This paper has served the coast since long ago and is owned by its readers.</p>"
)
UNNAMED_COMMENTS = (
    f'<div class="k"><div>Ann, 3 May</div><p>{READER_COMMENT}</p></div>' * 4
)
LAYOUTS = {
    "semantic": f"""<header><h1>Coast Post</h1></header><nav>{MENU}</nav><main><article><header>
        <h1>{TITLE}</h1></header>{BODY}<aside>{BLURB}</aside><footer>Filed under sea</footer>
        </article><section id=comments><article><p>{READER_COMMENT}</p></article></section></main>
        <form><label>Name</label><input><button>Send</button></form><footer>{BLURB}</footer>""",
    "classes": f"""<body class="has-sidebar"><div class="cookieBanner">{BLURB}</div>
        <div class="sidebar-layout"><div class="post tag-social"><h1>{TITLE}</h1><div class="ad">
        {BLURB}</div><div class="entry-content">{BODY}</div></div><div id="sidebar">{BLURB}</div>
        </div><div class="comment-content">{BLURB}</div>""",
    "unnamed": f"""<div>{MENU}</div><div><div class="x1"><h1>{TITLE}</h1>{BODY}</div>
        <div class="x2">{BLURB}{MENU}</div></div><div>{UNNAMED_COMMENTS}</div>
        <div>We use cookies to count our visitors.</div><div>© Coast Post</div>""",
    "flat": f"""{MENU}<h1>{TITLE}</h1>{BODY}<h3>2 comments</h3><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p>""",
    "table": f"""<form><table><tr><td>{MENU}<td><h1>{TITLE}</h1>{BODY}<td>{BLURB}
        <tr><td colspan=3>All rights reserved.</table></form>""",
    "split": f"""<div><h1>{TITLE}</h1><div class="p"><p>{FIRST_PARAGRAPH}</p><h2>Why</h2></div>
        <div><a href="/buy">Buy boots</a></div><div class="p"><p>{SECOND_PARAGRAPH}</p>
        <ul><li>Cheap<li>Dry</ul><p>Good.</div></div><div>{MENU}{BLURB}</div>""",
    "continued": f"""{MENU}<div><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p></div><div><a href="/">Boots</a></div>
        <div><h2>Why</h2><p>{SECOND_PARAGRAPH}<p>Cheap<p>Dry<p>Good.</div><div>{BLURB}{MENU}</div>""",
    "unclosed": f"""<nav>{MENU}<main><article><header><h2>{TITLE}</h2></header>{BODY}</article>
        <article><h3><a href="/next">Next story</a></h3>{BLURB}</article>""",
}


def extract_blocks(page: str, smoothness: float = 1.2) -> list[str]:
    return extract_main_blocks(page, list(PRIOR_WEIGHTS.values()), smoothness)[0]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 9)), max_size=14
    ),
)
def test_min_cut_matches_brute_force_and_breaks_ties_toward_source(node_weights, edges):
    edges = [edge for edge in edges if edge[0] != edge[1]]

    def cut_cost(labels):
        unary_cost = sum(
            abs(w) for w, label in zip(node_weights, labels) if label != (w > 0)
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        ), -sum(labels)

    assert tuple(solve_min_cut(node_weights, edges)) == min(
        product([False, True], repeat=7), key=cut_cost
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_blocks(LAYOUTS[layout]) == ARTICLE


def test_falls_back_to_repeated_blocks_without_other_content():
    page = f'{MENU}<div><h1 id="social-tides">{TITLE}</h1>{UNNAMED_COMMENTS}</div>'
    assert extract_blocks(page) == [TITLE, *["Ann, 3 May", READER_COMMENT.strip()] * 4]


def test_smoothness_keeps_link_between_paragraphs():
    page = f'<article><p>{FIRST_PARAGRAPH}<p><a href="/t">The tables</a><p>{SECOND_PARAGRAPH}</article>'
    assert extract_blocks(page) == [FIRST_PARAGRAPH, "The tables", SECOND_PARAGRAPH]
    assert extract_blocks(page, smoothness=0) == [FIRST_PARAGRAPH, SECOND_PARAGRAPH]


@pytest.mark.parametrize("container", ["article", "div"])
@pytest.mark.parametrize(
    ("opening", "heading"),
    [
        ("", "Responses"),
        ("", "Comment"),
        ('<section id="discussion">', "What it means"),
        ('<section id="related-work">', "Related work"),
        ('<section id="navigation">', "Navigation at sea"),
        ('<div id="legal">', "The law"),
    ],
)
def test_keeps_article_section_with_boilerplate_like_name(container, opening, heading):
    page = f"{MENU}<{container}><h1>{TITLE}</h1>{BODY}{opening}<h2>{heading}</h2>{BODY}"
    assert extract_blocks(page) == [*ARTICLE, heading, *ARTICLE[1:]]


def test_smoothness_can_override_boilerplate_class_inside_article():
    page = f'<article><p>{FIRST_PARAGRAPH}<p class="social">{SECOND_PARAGRAPH}<p>{FIRST_PARAGRAPH}</article>'
    assert extract_blocks(page) == [FIRST_PARAGRAPH, SECOND_PARAGRAPH, FIRST_PARAGRAPH]
    assert extract_blocks(page, smoothness=0) == [FIRST_PARAGRAPH, FIRST_PARAGRAPH]


@pytest.mark.parametrize(
    "extra",
    [
        f'<div class="ad">{BLURB}</div>',
        f'<div class="related"><h3>More</h3>{MENU}</div>',
        f'<section id="discussion">{UNNAMED_COMMENTS}</section>',
        f'<section id="comments"><p>{READER_COMMENT}<p>{READER_COMMENT}</section>',
        f"<h3>2 comments</h3><p>{READER_COMMENT}<p>{READER_COMMENT}",
    ],
    ids=["advert", "links", "records", "named comments", "counted comments"],
)
def test_drops_boilerplate_inside_article(extra):
    assert (
        extract_blocks(f"<article><h1>{TITLE}</h1>{BODY}{extra}</article>") == ARTICLE
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p> a &amp;amp;\n\t<b>b</b>c&#x20AC; &lt;i&gt; 1 < 2 </p>",
            ["a &amp; bc€ <i> 1 < 2"],
        ),
        ("<p>a<br>b<br> <br/>c", ["a b", "c"]),
        (
            '<p title="x > y">a<script>"</p>"</script><!-- <p>b --><style>p{}</style>c',
            ["ac"],
        ),
        (
            '<p>a<span hidden>b</span><p style="display: none">c<P>d<svg><g>e</g></svg>',
            ["a", "d"],
        ),
        ("<p><b>a<p>b</b>c</div></span><p>d<!-- never closed", ["a", "bc", "d"]),
        (f"<p>a&#{'9' * 5000};", ["a�"]),
    ],
    ids=["references", "breaks", "not prose", "hidden", "misnested", "huge number"],
)
def test_parses_markup_like_a_browser(markup, blocks):
    assert extract_blocks(f"<article>{markup}") == blocks


@pytest.mark.parametrize(
    "page", ["", "<title>a</title>", MENU, f"<footer>{BLURB}</footer>"]
)
def test_page_without_article_returns_no_blocks(page):
    assert extract_blocks(page) == []


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from(re.findall("<[^>]*>|[^<]+", str(LAYOUTS)) + [*"<>/\"'&"]))
)
def test_handles_arbitrary_malformed_markup(fragments):
    assert all(
        block and "\n" not in block for block in extract_blocks("".join(fragments))
    )


@pytest.mark.parametrize("opening", ["<p>", "<div>", "<p><b>"])
def test_long_or_deeply_nested_page_is_not_truncated(opening):
    assert (
        extract_blocks("<article>" + f"{opening}{FIRST_PARAGRAPH}" * 20_000)
        == [FIRST_PARAGRAPH] * 20_000
    )


def test_classifier_learns_from_markup_or_falls_back_to_prior(spark):
    def fit_weights(page):
        return fit_block_classifier(
            create_local_df(spark, [(0, page)], "page_id long, html string")
        )

    assert fit_weights(BODY) == PRIOR_WEIGHTS
    assert (
        fit_weights(f"<article>{MENU}</article>")["only_links"]
        > PRIOR_WEIGHTS["only_links"] + 0.5
    )


def test_page_texts_matches_sample_articles(spark, larger_sample):
    expected = []
    for page_id, url, page in read_rows(larger_sample, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(
        page_texts(spark, larger_sample).toArrow().select(range(4)), expected
    )
