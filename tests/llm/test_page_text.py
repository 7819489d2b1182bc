"""Test markup-based and diff-based main text extraction on synthetic pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockwatt.llm import queries
from stockwatt.llm.kernels.alignment import longest_common_subsequence
from stockwatt.llm.kernels.markup import extract_page_lines
from stockwatt.llm.page_text import extract_main_text
from tests.llm.corpus import generate_text, read_sample_table
from tests.support import collect_sorted_rows

SEQUENCES = st.lists(st.integers(0, 4), max_size=25)


def make_pages_df(spark, rows):
    return spark.createDataFrame(list(rows), "page_id bigint, url string, html string")


def wrap_in_divs(*lines):
    return "".join(f"<div>{line}</div>" for line in lines)


def extract_page_texts(spark, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    return [
        text
        for _, _, text in collect_sorted_rows(
            extract_main_text(make_pages_df(spark, rows))
        )
    ]


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_lcs_returns_common_subsequence_of_maximum_length(left, right):
    lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, left_item in enumerate(left):
        for j, right_item in enumerate(right):
            diagonal = lengths[i][j] + (left_item == right_item)
            lengths[i + 1][j + 1] = max(diagonal, lengths[i][j + 1], lengths[i + 1][j])
    indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert len(set(indices)) == lengths[-1][-1]
    assert all(left[index] in right_iter for index in indices)


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            "<title>t</title><P>a &amp;lt; <b>b</b>c\n d<br>1 < 2 &#233;",
            ["a &lt; bc d", "1 < 2 é"],
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p> -->a<i title="b>c">d',
            ["ad"],
        ),
        (
            "<header>h</header><nav><ul><li>n</nav>a<aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            "<div class='x ad'><div>b</div>c</div>a<div id=cookie-notice>n</div><p hidden>h",
            ["a"],
        ),
        ("<body class=sidebar><div class='has-sidebar read'>a", ["a"]),
        (
            "<p><a href=/>Home</a> | <a href=/b>Shop</a><p>See <a href=/c>this</a>.",
            ["See this."],
        ),
        (
            "out<main>in<article><header><h1>T</h1>by me</header><p>a</article></main>",
            ["T", "a"],
        ),
        ("<form class=sidebar-wrap>s<div role=main>a</div>s</form>", ["a"]),
        (
            "<article>a<section class=comments><article>c</article></section>b",
            ["a", "b"],
        ),
        ("<div class=userComment>c</div><p class=ad>b<p>a<script>never closed", ["a"]),
    ],
)
def test_extracts_content_lines_from_semantic_markup(page, lines):
    assert [line.text for line in extract_page_lines(page)] == lines


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a b="', "<div>", "</p>", "<!--", "<script ", "&"]
)
def test_handles_long_runs_of_malformed_markup(piece):
    assert extract_page_lines("<p>text</p>" + piece * 200_000)[0].text == "text"


def test_removes_per_section_templates_across_partitions(spark, as_if_large):
    articles = [generate_text(seed, 30) for seed in range(60)]
    pages = [
        (
            f"https://{host}/{section}/{n}",
            wrap_in_divs(host, section, article, f"{section} end"),
        )
        for n, article in enumerate(articles)
        for host, section in [
            (f"h{n % 7 // 6}.example", ["blog", "news", "shop"][n % 3])
        ]
    ]
    assert extract_page_texts(spark, pages) == articles


def test_duplicates_other_hosts_and_quotes_do_not_cause_text_removal(spark):
    text_a = generate_text(1, 60)
    text_b = generate_text(2, 60)
    pages = [
        ("http://a.example/1", wrap_in_divs("menu", text_a)),
        ("https://A.example/2#top", wrap_in_divs("menu", text_b)),
        ("http://a.example/2?print", wrap_in_divs("menu", text_b)),
        ("http://a.example/3", wrap_in_divs("menu", text_a)),
        ("http://b.example/1", wrap_in_divs("menu", text_a)),
        (
            "http://c.example/1",
            f"<article><p>quote<p>{text_a}</p><div>Tell a friend</div>",
        ),
        (
            "http://c.example/2",
            f"<article><p>quote<p>{text_b}</p><div>Tell a friend</div>",
        ),
    ]
    expected = [
        text_a,
        text_b,
        text_b,
        text_a,
        f"menu {text_a}",
        f"quote {text_a}",
        f"quote {text_b}",
    ]
    assert extract_page_texts(spark, pages) == expected


def test_removes_template_from_consecutive_duplicates_and_versions(spark, as_if_large):
    articles = [("a", generate_text(1, 60)), ("d", generate_text(2, 60))]
    articles += [(f"b?copy={n}", generate_text(3, 60)) for n in range(12)]
    articles += [("c", generate_text(seed, 60)) for seed in range(4, 16)]
    pages = [
        (f"http://a.example/{path}", wrap_in_divs("menu", text, "end"))
        for path, text in articles
    ]
    assert extract_page_texts(spark, pages) == [text for _, text in articles]


def test_reference_page_search_skips_duplicates_and_prefers_same_section(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 60) for seed in range(4))
    pages = [
        ("http://a.example/blog/1", wrap_in_divs("menu", "blog", text_a)),
        ("http://a.example/blog/2", wrap_in_divs("menu", "blog", text_b)),
        ("http://a.example/blog/2?empty", ""),
        ("http://a.example/blog/2?print", wrap_in_divs("menu", "blog", text_b)),
        ("http://a.example/news/1", wrap_in_divs("menu", "news", text_c)),
        ("http://a.example/news/2", wrap_in_divs("menu", "news", text_d)),
    ]
    assert extract_page_texts(spark, pages) == [
        text_a,
        text_b,
        "",
        text_b,
        text_c,
        text_d,
    ]


def test_reference_page_search_skips_all_longer_pages_containing_same_text(spark):
    quoted_text = generate_text(0, 60)
    bodies = [
        [quoted_text],
        *([quoted_text, generate_text(seed, 60)] for seed in range(1, 11)),
        [generate_text(11, 60)],
    ]
    pages = [
        (f"http://a.example/{n:02}", wrap_in_divs("menu", *body))
        for n, body in enumerate(bodies)
    ]
    assert extract_page_texts(spark, pages)[0] == quoted_text


def test_extraction_handles_edge_cases_and_empty_input(spark, as_if_large):
    long_page_lines = [generate_text(seed, 10) for seed in range(5000)]
    rows = [
        (1, None, "<p>a", "a"),
        (2, "no url", "", ""),
        (3, "http://a.example/0", None, ""),
        *[(4, "http://a.example/x1", wrap_in_divs("menu", "first text"), "first text")]
        * 3,
        (
            4,
            "http://a.example/x2",
            wrap_in_divs("menu", *long_page_lines),
            " ".join(long_page_lines),
        ),
        (None, "http://a.example/x3", wrap_in_divs("menu", "third text"), "third text"),
        (None, None, None, ""),
    ]
    extra_columns = dict.fromkeys(
        ["text", "page", "lines", "shared", "host", "_block"], F.lit(1)
    )
    pages_df = make_pages_df(spark, [row[:3] for row in rows]).withColumns(
        extra_columns
    )
    assert collect_sorted_rows(extract_main_text(pages_df)) == [
        (*row[:2], row[3]) for row in rows
    ]
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, sample_folder):
    expected = []
    for page in read_sample_table(sample_folder, "pages").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.page_main_text(spark, sample_folder)) == expected
