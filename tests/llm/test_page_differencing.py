"""Tests for main-text extraction, using synthetic pages."""

import html
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plyworks.llm import queries
from plyworks.llm.alignment import find_shared_lines
from plyworks.llm.html_outline import outline
from plyworks.llm.page_differencing import extract_main_text, extract_article
from plyworks.runtime.session import configured
from tests.compare import assert_same_rows, read_table, normalize_rows
from tests.llm.corpus import generate_text, make_dataframe


def make_unmarked_page(*lines: str, section: str = "News") -> str:
    """Build a page whose boilerplate and article cannot be distinguished by markup."""
    return "".join(
        f"<p>{line}</p>"
        for line in [f"Welcome to {section}", *lines, "Write to us any time", "© Us"]
    )


@settings(deadline=None)
@given(st.text("abc", max_size=12), st.text("bcd", max_size=12))
def test_aligned_lines_are_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(a: str, b: str) -> int:
        if not a or not b:
            return 0
        return (
            1 + lcs_length(a[1:], b[1:])
            if a[0] == b[0]
            else max(lcs_length(a[1:], b), lcs_length(a, b[1:]))
        )

    subsequence = "".join(
        left[index] for index in sorted(find_shared_lines(left, right))
    )
    assert len(subsequence) == lcs_length(subsequence, right) == lcs_length(left, right)


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp;lt; b&#33; &eacute;\n\t x < y", "a &lt; b! é x < y"),
        ("<P>un<B>bro</B>ken<br>next<p>third", "unbroken\nnext\nthird"),
        (
            '<script>s = "</p><p>no"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes<script>no',
            "yes",
        ),
        (
            "<nav>a</nav><div class='ad'>b</div><article></article><footer>c</footer>",
            "",
        ),
        (
            "<article><header><h1>T</h1><p>by me</header><p>A<aside>x</aside><p>B<form>y</form></article>",
            "T\nA\nB",
        ),
        (
            "<article><p>A<span class=ad>x</span><i hidden>y</i><div id=userComments><p>no</div></article>",
            "A",
        ),
        (
            "<div class='has-sidebar'><h1>Title</h1><p>The text</p><div class=sidebar>x</div></div>",
            "Title\nThe text",
        ),
        (
            "<form><main><h1>Title</h1><ul><li>one<li>two</ul></main></form>",
            "Title\none\ntwo",
        ),
        (
            "<div><a href=/>Home and shop</a></div><div><h1>T</h1><p>Story</div><div><p>A longer reply</div>",
            "T\nStory",
        ),
        (
            "<article><p>Teaser</article><div><p>The real story goes on.<p>End</div>",
            "The real story goes on.\nEnd",
        ),
        (
            "<article class=comments-open><h1>T</h1><p>A</article><div class=comment_12>Far more</div>",
            "T\nA",
        ),
        (
            "<div class=x9ad3><h1><a href=/>T</a></h1><p><a name=top>A<h3>2 Comments</h3><p>no</div>",
            "T\nA",
        ),
        (
            "<div><h2>T</h2><div class=k><div><p>A bit</div><div><p>More</div></div></div>",
            "T\nA bit\nMore",
        ),
        (
            "<h1>T</h1><p>In<section><p>The first part<p>A</section><section><p>B",
            "T\nIn\nThe first part\nA\nB",
        ),
        (
            "<table><tr><td>Sale<br>now<td>The story<br>goes on</table>",
            "The story\ngoes on",
        ),
        ("<article><p><a href=/>A</a><p>B<ul>" + "<li><a href=/>tag</a>" * 3, "A\nB"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<a b='" * 20_000, ""),
    ],
    ids=range(18),
)
def test_extracts_article_using_markup_only(page, text):
    assert extract_article(outline(page), set()) == text


def test_removes_shared_lines_unless_part_of_body_text():
    page = outline(
        "<p>Top<p>Mine<p>A proverb<div class=x1>Print this</div><p>Mine too<p>Bottom"
    )
    assert extract_article(page, {0, 2, 3, 5}) == "Mine\nA proverb\nMine too"


def test_shared_heading_removes_nested_containers_but_not_text_sections():
    page = outline(
        "<article><p>Mine<div><h2>Method</h2><p>Stir</div><div><h2>You say</h2><div><p>Al<p>Nice"
    )
    assert extract_article(page, {1, 3}) == "Mine\nMethod\nStir"


@pytest.mark.parametrize("stretches", ["1", "7"])
def test_removes_boilerplate_using_nearest_page_on_same_host(spark, stretches):
    sections = enumerate(["News", "Sport", "Weather"] * 10)
    rows = [
        (
            n,
            f"http://A.org/{section}/{n}",
            make_unmarked_page(generate_text(n, 9), section=section),
        )
        for n, section in sections
    ]
    with configured(spark, {"spark.sql.shuffle.partitions": stretches}):
        extracted = extract_main_text(make_dataframe(spark, "pages", rows)).collect()
    assert sorted((row.page_id, row.text) for row in extracted) == [
        (n, generate_text(n, 9)) for n in range(30)
    ]
    assert all(
        row.partner_id % 3 == row.page_id % 3 and row.n_shared_lines == 3
        for row in extracted
    )


def test_handles_edge_case_pages(spark):
    long_page_lines = [generate_text(seed, 8) for seed in range(30_000)]
    duplicate = (5, "http://b.org/1", make_unmarked_page("Same \U0001f600"))
    rows = [
        (1, None, "<p>Alone"),
        (2, None, "<p>Alone"),
        (3, "http://a.org/", None),
        (None, "http://a.org/", ""),
    ]
    rows += [
        duplicate,
        duplicate,
        (6, "http://b.org/0", make_unmarked_page(*long_page_lines)),
        (7, "http://b.org/2", make_unmarked_page("Other")),
    ]
    expected = [
        (1, "Alone"),
        (2, "Alone"),
        (3, ""),
        (None, ""),
        (6, "\n".join(long_page_lines)),
        (7, "Other"),
    ]
    expected += [(5, "Same \U0001f600")] * 2
    result_df = extract_main_text(make_dataframe(spark, "pages", rows)).select(
        "page_id", "text", "n_chars"
    )
    assert_same_rows(
        result_df, [(page_id, text, len(text)) for page_id, text in expected]
    )


def test_extracts_articles_from_sample_pages(spark, sample):
    def extract_expected_text(page: str) -> str:
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (page_id, url, extract_expected_text(page))
        for page_id, url, page in normalize_rows(read_table(sample, "pages"))
    ]
    assert_same_rows(
        queries.page_texts(spark, sample).select("page_id", "url", "text"), expected
    )
