"""Tests for main text extraction from HTML. All pages and sites are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from matchlake.llm import site_templates
from matchlake.llm.html_page import Page
from matchlake.llm.site_templates import extract_main_text, page_main_texts
from matchlake.llm.urls import extract_host, extract_section
from tests.compare import collect_sorted_rows
from tests.llm.corpora import prose, untidy


def make_pages_df(spark, rows: list[tuple]):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return spark.createDataFrame(rows_with_ids, "page_id long, url string, html string")


def make_non_semantic_page(page_number: int, *paragraphs: str) -> str:
    """Build a page without semantic markup, so boilerplate is detectable only by repetition."""
    content = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return (
        f"<body class='page-{page_number}'><div class=a>The Daily Example</div>"
        f"<div class=b>Offer number {page_number % 4}</div><div class=c>{content}</div>"
        "<div class=d><p>Write to us<p>Since 1901</div>"
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("plain\n words", "plain words"),
        ("<p>a &amp;amp; b&nbsp;&#233;&lt;p&gt; 1 < 2", "a &amp; b é<p> 1 < 2"),
        ("<P>un<B>broken<br>line<p>next</P>after", "unbroken\nline\nnext\nafter"),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->a",
            "a",
        ),
        (
            "<p title='a > b'>one <button>no</button><span hidden><b>no</b></span>two",
            "one two",
        ),
        ("<p>a<svg><path/><text>no</text></svg>b<svg/>c", "abc"),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            "<header>h</header><nav>n</nav><p>a<aside>s</aside><form>f</form><footer>x",
            "a",
        ),
        (
            "<div class='top-ad'>no</div><div class=shadow>a</div><div id=cookie_bar>no</div>",
            "a",
        ),
        (
            "no<article><header><h1>t</h1></header><p>a</p><footer>no</footer></article>no",
            "t\na",
        ),
        (
            "<h1>t</h1><article>a</article><div id=comments><article>a long comment",
            "t\na",
        ),
        (
            "<div class=has-sidebar><main>a</main><div class=sidebar>a long aside</div></div>",
            "a",
        ),
        (
            "<form><h1>t</h1><p>a page inside a form</p><nav>no</nav></form>",
            "t\na page inside a form",
        ),
        (
            "<div><a href=/>Home</a> | <a href=/x>Archive</a></div><p>see <a href=/y>it</a>",
            "see it",
        ),
        ("<p>a<script>never closed", "a"),
        ("<p>a &#" + "9" * 5000 + ";", "a �"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:24],
)
def test_extracts_main_text_from_single_page(markup, text):
    assert Page(markup).main_text() == text


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"'&# \na", "<p>", "</p>", "<li>", "<svg>", "<main>", "<!--"]
        )
    )
)
def test_arbitrary_markup_yields_non_empty_normalized_lines(parts):
    lines = Page("".join(parts)).main_text().splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_removes_boilerplate_only_on_host_where_it_repeats(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(site_templates, "BROADCAST_KEYS", broadcast_keys)
    articles = [
        [prose(n, 9), prose(-n - 1, 9), *["A quote"] * (n % 3 == 0)] for n in range(20)
    ]
    articles += [[prose(0, 50_000), "Write to us"]]
    site_pages = [
        (f"https://News.example/{n}", make_non_semantic_page(n, *article))
        for n, article in enumerate(articles)
    ]
    other_pages = [
        (url, make_non_semantic_page(0, "Story"))
        for url in ["http://mirror.example/"] * 9 + [None, "?"]
    ]
    empty_pages = [("https://news.example/", None), ("https://news.example/", "")]
    actual = collect_sorted_rows(
        extract_main_text(
            untidy(
                make_pages_df(spark, site_pages + other_pages + empty_pages), "page_id"
            )
        )
    )
    assert [text for _, _, text in actual] == [
        *map("\n".join, articles),
        *["The Daily Example\nOffer number 0\nStory\nWrite to us\nSince 1901"]
        * len(other_pages),
        *[""] * len(empty_pages),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(extract_main_text(make_pages_df(spark, []))) == []


def test_extracts_host_and_section_from_url(spark):
    urls = ["HTTP://me@A.example:80/en/1?x=/y/", "//b.example/1", "c", None]
    result_df = make_pages_df(spark, [(url, "") for url in urls]).select(
        extract_host("url"), extract_section("url")
    )
    assert result_df.collect() == [
        ("a.example", "en"),
        ("b.example", None),
        *[(None, None)] * 2,
    ]


def test_sample_main_text_matches_article_content(spark, sample):
    expected = []
    for page in pq.read_table(f"{sample}/pages.parquet").sort_by("page_id").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(page_main_texts(spark, sample)) == expected
