"""Test main text extraction on synthetic pages: template removal, markup-based removal and content preservation."""

from __future__ import annotations

import html
import random
import re

import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    pages,
    generate_text,
    read_raw_rows,
    with_conflicting_columns,
)
from wickgrid.llm import queries
from wickgrid.llm.site_templates import extract_main_text

SINGLE_PAGE_CASES = {
    "<p>a &amp; b&nbsp;&#233;&lt;p&gt;<p> c\n\t d<br>e<b>f</b>g ": "a & b é<p>\n\nc d efg",
    "<title>t</title><script>x='</p><p>y'</script><style>p{}</style><!-- <p>z --><p>kept": "kept",
    "<header>h</header><article><header><h1>T</h1></header><p>b<footer>f</footer></article><p>teaser": "T\n\nb",
    "<main><p>a <span class='ad-slot'>buy</span>b<div id=comments><article><p>first!</article></div><p>c": "a b\n\nc",
    "<body class=sidebar><div class='has-sidebar'><p>a</div><form><p>mail</form><p hidden>x": "a",
    "<ul><li>one<li>two<ul><li>three</ul></ul><table><tr><td>x<td>y<tr><td>z": "one\n\ntwo\n\nthree\n\nx\n\ny\n\nz",
    '</div><p title="a>b"><b>1 < 2<p>still</b> here</i><img alt="x"><svg><text>s</text></svg>': "1 < 2\n\nstill here",
    "<p class=notice>cookies<p>text</html>after": "text\n\nafter",
    "plain \U0001f600 text": "plain \U0001f600 text",
    "<div><h1>T</h1><div><p>first part</div><div><p>next</div><div><a>a</a> | <a>b</a></div></div><div><p>me too": (
        "T\n\nfirst part\n\nnext"
    ),
    "<form><main><article><p>the <a>story</a><article>a reply</article></article><div>more</div></main>": "the story",
    "<main><header><h1>T</h1></header><p>a long story</p><article>teaser</article></main>": "T\n\na long story",
    "<nav>only a menu</nav>": "",
    "<div><b>" * 30_000 + "deep": "deep",
    "<p>long " * 50_000 + '<a href="cut off': "\n\n".join(["long"] * 50_000),
    "": "",
    None: "",
}


def site(rng, host, n_pages):
    """Yield (url, html, article paragraphs) for pages whose boilerplate cannot be identified by tag or class."""
    slogan, legal_notice, quote = (
        " ".join(generate_text(rng, 12).split()) for _ in range(3)
    )
    for page_no in range(n_pages):
        paragraphs = [
            "Summary",
            *(" ".join(generate_text(rng, 40).split()) for _ in range(2)),
            *[quote] * (page_no % 3 == 0),
        ]
        body = f"<h2>{paragraphs[0]}</h2>" + "".join(
            f"<p>{text}</p>" for text in paragraphs[1:]
        )
        header = f"<div class='x{page_no}'><div><a href='/?s={page_no}'>Home</a></div><div>{slogan}</div></div>"
        yield f"https://{host}/{page_no}", f"{header}<div>{body}<p>Follow us!</p></div><div>{legal_notice}</div>", paragraphs


@pytest.mark.parametrize("use_markup", [False, True])
def test_removes_template_but_keeps_quotes_headings_and_duplicate_articles(
    spark, use_markup
):
    rng = random.Random(13)
    site_pages = [*site(rng, "a.example", 30), *site(rng, "b.example", 12)]
    site_pages += [site_pages[0]] * 200
    result_df = extract_main_text(
        pages(spark, [(page_id, *page[:2]) for page_id, page in enumerate(site_pages)]),
        use_markup=use_markup,
    )
    expected = [
        (page_id, "\n\n".join(page[2]), 4, 0) for page_id, page in enumerate(site_pages)
    ]
    assert_rows_equal(
        result_df.select("page_id", "text", "n_template_blocks", "n_markup_blocks"),
        expected,
    )


def test_templates_are_detected_per_host(spark):
    site_pages = list(site(random.Random(14), "a.example", 10))
    rows = [(page_id, *page[:2]) for page_id, page in enumerate(site_pages)]
    rows += [(90, "http://b.example", site_pages[0][1]), (91, None, site_pages[0][1])]
    no_template_df = extract_main_text(pages(spark, rows)).filter(
        "n_template_blocks = 0"
    )
    assert_rows_equal(no_template_df.select("page_id"), [(90,), (91,)])


@pytest.mark.usefixtures("tiny_limits")
def test_edge_cases_and_malformed_html(spark):
    rows = [
        (page_id, f"http://host{page_id}.example/", page)
        for page_id, page in enumerate(SINGLE_PAGE_CASES)
    ]
    rows += [rows[0], (None, None, rows[1][2]), (None, "no url", None)]
    result_df = extract_main_text(with_conflicting_columns(pages(spark, rows))).select(
        "page_id", "url", "text", "n_chars"
    )
    assert_rows_equal(
        result_df,
        [
            (page_id, url, SINGLE_PAGE_CASES[page], len(SINGLE_PAGE_CASES[page]))
            for page_id, url, page in rows
        ],
    )


def test_extracts_article_text_from_stored_pages(spark, medium_tables):
    def extract_article_text(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub(r"<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = [
        (page_id, extract_article_text(page))
        for page_id, page in read_raw_rows(
            spark, medium_tables, "pages", "page_id", "html"
        )
    ]
    assert_rows_equal(
        queries.page_main_text(spark, medium_tables).select("page_id", "text"), expected
    )


def test_empty_input(spark):
    assert_rows_equal(extract_main_text(pages(spark, [])), [])
