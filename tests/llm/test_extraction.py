"""Tests for main text extraction. All pages built here, well-formed or malformed, are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    sorted_rows,
    random_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.alignment import lcs_indices
from tillhouse.llm.extraction import extract_main_text
from tillhouse.llm.html_lines import extract_text_lines
from tillhouse.llm.main_text import main_text


def run_extraction(spark, rows):
    return extract_main_text(
        with_conflicting_columns(table(spark, "pages", rows))
    ).collect()


def make_page_without_markup_hints(site, *paragraphs):
    """Build a page whose boilerplate can only be identified by comparison with neighbouring pages."""
    lines = [
        f"Welcome to {site}",
        "Home, News, Contact",
        *paragraphs,
        f"All rights with {site}",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


@settings(max_examples=300)
@given(st.text("abc", max_size=60), st.text("abcd", max_size=60))
def test_alignment_is_a_longest_common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for left_char in left:
        previous_row = lengths[:]
        for i, right_char in enumerate(right):
            lengths[i + 1] = (
                previous_row[i] + 1
                if left_char == right_char
                else max(previous_row[i + 1], lengths[i])
            )
    indices = lcs_indices(left, right)
    remaining = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lengths[-1]
    assert all(left[i] in remaining for i in indices)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>one\n two</p><p> th<b>re</b>e<br>four", "one two three four"),
        ("a &lt;b&gt; &amp;amp; &#233;&#xE9;&eacute; 1 < 2", "a <b> &amp; ééé 1 < 2"),
        (
            '<TITLE>t</TITLE><script>x="</p>"</script><style>p{}</style><!--<p>c--><p title="a>b">text<!-- open',
            "text",
        ),
        (
            "<header>h</header><nav>n</nav><main>text<form>f</form></main><aside>a</aside><footer>f",
            "text",
        ),
        (
            "<div>teaser</div><article><header><h1>A</h1></header><p>text<div class=share>s</div></article>",
            "A text",
        ),
        (
            "<article>text</article><section id='comments'><article>reply</article></section>",
            "text",
        ),
        (
            "<body class=ads><div class='has-sidebar'><p>te<span hidden>x</span>xt<div class=ad-slot>buy</div>",
            "text",
        ),
        (
            "<form><div class=menu>m</div><h1>Title</h1><p>all in a form</p></form>",
            "Title all in a form",
        ),
        (
            "<div><a href=x>More</a></div><div><h1>A</h1><p>longer text</p></div><div>note</div>",
            "A longer text",
        ),
    ],
)
def test_extracts_main_text_from_single_page_markup(page, text):
    assert main_text(extract_text_lines(page), ()) == text


@pytest.mark.parametrize(
    "fragment",
    ["<", "<a ", '<a b="', "<!--", "<div>", "</i>x", "<script>", "&#1", "1", "<p>x"],
)
def test_parses_malformed_markup_in_linear_time(fragment):
    start_time = time.process_time()
    main_text(extract_text_lines("<h1>Title</h1>&#" + fragment * 50_000), ())
    assert time.process_time() - start_time < 5


def test_removes_boilerplate_shared_with_nearest_urls(
    spark, many_partitions, without_broadcasts
):
    sections = [
        "a.example/blog",
        "a.example/shop/tools",
        "a.example/shop/toys",
        "b.example/blog",
    ]
    rows, expected = [], []
    for page_id in range(120):
        section = sections[min(page_id % 9, 3)]
        paragraphs = [random_text(12, (page_id, i)) for i in range(3)]
        rows.append(
            (
                page_id,
                f"https://{section}/{page_id}#top",
                make_page_without_markup_hints(section, *paragraphs),
            )
        )
        expected.append((*rows[-1][:2], " ".join(paragraphs)))
    assert sorted_rows(run_extraction(spark, rows)) == sorted_rows(expected)


def test_removes_boilerplate_from_duplicates_at_adjacent_urls(
    spark, many_partitions, without_broadcasts
):
    duplicate_page = make_page_without_markup_hints("shop", "copied")
    cases = [
        (
            "a.example/blog/1",
            make_page_without_markup_hints("blog", "first post"),
            "first post",
        ),
        (
            "a.example/blog/2",
            make_page_without_markup_hints("blog", "second post"),
            "second post",
        ),
        *[
            (
                f"a.example/shop/a?utm={i}",
                f"{duplicate_page}<aside>{i % 3}</aside>",
                "copied",
            )
            for i in range(40)
        ],
        (
            "a.example/shop/a?utm=20",
            make_page_without_markup_hints("shop", "same url"),
            "same url",
        ),
        *[
            (
                f"a.example/shop/b?utm={i}",
                make_page_without_markup_hints("shop", "other"),
                "other",
            )
            for i in range(5)
        ],
        *[
            (f"b.example/{i}", "<div>nothing but copies</div>", "nothing but copies")
            for i in range(4)
        ],
    ]
    actual = run_extraction(
        spark, [(i, url, page) for i, (url, page, _) in enumerate(cases)]
    )
    assert sorted(map(tuple, actual)) == [
        (i, url, text) for i, (url, _, text) in enumerate(cases)
    ]


def test_neighbour_search_skips_distinct_pages_containing_the_same_article(spark):
    pages = [
        make_page_without_markup_hints("a", "article", f"addition {i}")
        for i in range(14)
    ]
    pages[1], pages[-1] = make_page_without_markup_hints(
        "a", "article"
    ), make_page_without_markup_hints("a", "other")
    actual = run_extraction(
        spark, [(i, f"a.example/{i:02}", page) for i, page in enumerate(pages)]
    )
    assert {row.page_id: row.text for row in actual}[1] == "article"


def test_extracts_article_text_from_sample_pages(spark, medium_lake):
    def extract_article(page):
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    expected = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_parquet_rows(medium_lake, "pages")
    ]
    assert sorted_rows(queries.page_texts(spark, medium_lake).collect()) == sorted_rows(
        (*row, len(row[-1])) for row in expected
    )


def test_handles_edge_case_rows(spark):
    many_lines = [f"line {i}" for i in range(20_000)]
    quote_template = (
        "<article><p>{}</p><p>A quotation.</p><div>Print this</div></article>"
    )
    cases = [
        (
            1,
            "http://a.example/1",
            make_page_without_markup_hints("a", "copied"),
            "copied",
        ),
        (
            1,
            "http://a.example/1",
            make_page_without_markup_hints("a", "copied"),
            "copied",
        ),
        (
            2,
            "https://A.example/2",
            make_page_without_markup_hints("a", *many_lines),
            " ".join(many_lines),
        ),
        (
            3,
            "http://a.example/3",
            make_page_without_markup_hints("a", "same url"),
            "same url",
        ),
        (
            None,
            "http://a.example/3",
            make_page_without_markup_hints("a", "no id"),
            "no id",
        ),
        (4, "http://a.example/4", None, ""),
        (5, "http://a.example/5", "", ""),
        (6, None, "<p>no url", "no url"),
        (7, "::", "<p>odd url", "odd url"),
        (8, "http://b.example/1", "<div>mirrored</div>", "mirrored"),
        (9, "http://b.example/2", "<div>mirrored</div>", "mirrored"),
        (
            10,
            "http://c.example/1",
            quote_template.format("First."),
            "First. A quotation.",
        ),
        (
            11,
            "http://c.example/2",
            quote_template.format("Second."),
            "Second. A quotation.",
        ),
    ]
    actual = run_extraction(spark, [case[:3] for case in cases])
    assert sorted_rows(actual) == sorted_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []) == []
