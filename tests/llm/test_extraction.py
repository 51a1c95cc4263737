"""Test main-text extraction on synthetic pages, with and without semantic markup."""

import html
import re
from collections import Counter
from urllib.parse import urlsplit

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import in_order, prose, table, collect_sorted_tuples
from tillwatch.llm import corpus, extraction, queries
from tillwatch.llm.extraction import extract_main_text, count_pages_per_substring
from tillwatch.llm.html_blocks import FRAME, read_blocks

PAGE_SCHEMA = "page_id long, url string, html string"


def run_extraction(spark, rows, **options):
    return collect_sorted_tuples(
        extract_main_text(table(spark, rows, PAGE_SCHEMA), **options).select(
            "page_id", "text"
        )
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p>a &amp;amp; b&nbsp;&#233;\n c</p><P>d<b>e</b> <i>f",
            ["a &amp; b é c", "de f"],
        ),
        (
            '<script>x="</p><p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2<br>3',
            ["1 < 2", "3"],
        ),
        (
            "<header>top</header><article><header><h1>T</h1></header>x<footer>by</footer></article>",
            ["T", "x"],
        ),
        (
            '<p class="ad">buy<p>kept <span class=share>like</span>here<div hidden>no</div>',
            ["kept here"],
        ),
        (
            '<body class="sidebar"><div class="has-sidebar read"></span>a</div><ul><li id=menu>m<li>b</ul>',
            ["a", "b"],
        ),
        (
            "<form><main>a</main><label>name</label></form><svg/>b<script>never closed",
            ["a", "b"],
        ),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
        (
            "<div><a>Previous</a> | <a>Next</a></div><h1><a>Title</a></h1><p>See <a>this</a>.",
            ["Title", "See this."],
        ),
    ],
    ids=[
        "references",
        "unseen",
        "headers",
        "classes",
        "wrappers",
        "forms",
        "endless number",
        "links",
    ],
)
def test_read_blocks_extracts_content_text(page, expected):
    assert [
        block.text for block in read_blocks(page) if block.role != FRAME
    ] == expected


ARTICLE_TEXT = prose(77, 40)


@pytest.mark.parametrize(
    "page",
    [
        f'<article class="post category-social">{ARTICLE_TEXT}<div class="share-buttons">Like</div></article>',
        f'<div class="layout sidebar-right"><article>{ARTICLE_TEXT}</article><div class="sidebar-box">More</div></div>',
        f'<form id="aspnetForm"><article>{ARTICLE_TEXT}</article><label>Name</label></form>',
        f'<form id="aspnetForm"><div class="page nav-open"><div>{ARTICLE_TEXT}</div><p class="site-footer">Bye</div></form>',
        f'<p>{ARTICLE_TEXT[:9]}<span class="related-term">{ARTICLE_TEXT[9:30]}</span>{ARTICLE_TEXT[30:]}<form>Name</form>',
        f'<div>{ARTICLE_TEXT}</div><div class="comments-area"><article>{prose(78, 200)}</article></div>',
        f'<article>{ARTICLE_TEXT}</article><div class="related-posts"><article>{prose(79, 60)}</article></div>',
    ],
    ids=["category", "layout", "form", "plain", "inline", "comment", "teaser"],
)
def test_name_heuristics_remove_boilerplate_but_keep_article(page):
    assert [block.text for block in read_blocks(page) if block.role != FRAME] == [
        ARTICLE_TEXT
    ]


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1, max_size=5),
    st.integers(1, 5),
)
@settings(deadline=None)
def test_count_pages_per_substring_matches_brute_force(sequences, length):
    tokens = [
        token
        for page_id, sequence in enumerate(sequences)
        for token in (*sequence, 10 + page_id)
    ]
    page_ids = [
        page_id
        for page_id, sequence in enumerate(sequences)
        for _ in range(len(sequence) + 1)
    ]
    ngrams = [tokens[i : i + length] for i in range(len(tokens))]
    expected = [
        len({page_id for other, page_id in zip(ngrams, page_ids) if other == ngram})
        for ngram in ngrams
    ]
    assert (
        count_pages_per_substring(
            np.array(tokens, np.int32), np.array(page_ids), length
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("group_bytes", [1 << 20, 12_000])
def test_removes_repeated_template_without_semantic_markup(spark, group_bytes):
    notice = "We use biscuits to remember what you like on this site"
    rows, expected = [], []
    for page_id in range(60):
        blocks = [prose(page_id, 4), prose(100 + page_id, 40), prose(200 + page_id, 25)]
        body = "".join(
            f"<div>{block}</div>"
            for block in [
                "Home",
                "News",
                notice,
                *blocks,
                f"{prose(999, 12)} {page_id}",
            ]
        )
        rows.append((page_id, f"https://Plain.example/{page_id}", body))
        expected.append((page_id, "\n".join(blocks)))
    rows.append((60, "https://other.example/", f"<div>{notice}</div>"))
    assert run_extraction(spark, rows, group_bytes=group_bytes) == in_order(
        [*expected, (60, notice)]
    )


def brute_force_remove_template(pages, min_pages):
    """Yield the text of each div-only page without its template blocks, detected by counting all 6-grams."""
    tokens_by_page = {
        page: [token for block in page for token in ("<div>", *block.split())]
        for page in pages
    }
    ngrams = {
        page: list(zip(*(tokens[offset:] for offset in range(6))))
        for page, tokens in tokens_by_page.items()
    }
    counts = Counter(
        ngram for page_ngrams in ngrams.values() for ngram in set(page_ngrams)
    )
    for page in pages:
        covered = {
            i + offset
            for i, ngram in enumerate(ngrams[page])
            if counts[ngram] >= min_pages
            for offset in range(6)
        }
        content_blocks, start = [], 0
        for block in page:
            n_tokens = 1 + len(block.split())
            if (
                len(covered.intersection(range(start, start + n_tokens)))
                < 0.8 * n_tokens
            ):
                content_blocks.append(block)
            start += n_tokens
        yield "\n".join(content_blocks)


@pytest.mark.parametrize("group_bytes, max_broadcast", [(1 << 20, 1 << 20), (1, 0)])
def test_counts_pages_per_host_regardless_of_partitioning(
    spark, monkeypatch, group_bytes, max_broadcast
):
    monkeypatch.setattr(extraction, "MAX_BROADCAST_ROWS", max_broadcast)
    rng = np.random.default_rng(7)
    notices = {n_pages: prose(900 + n_pages, 15) for n_pages in (2, 8, 9, 10, 11, 40)}
    notice_page_ids = {
        n_pages: set(rng.choice(100, n_pages, replace=False).tolist())
        for n_pages in notices
    }
    pages = [
        (
            prose(page_id, 30),
            *(notices[n] for n in notices if page_id in notice_page_ids[n]),
        )
        for page_id in range(100)
    ]
    pages += [pages[min(notice_page_ids[9])]] * 50
    rows = [
        (page_id, "http://big.example/", "".join(map("<div>{}</div>".format, page)))
        for page_id, page in enumerate(pages)
    ]
    expected = list(brute_force_remove_template(pages, min_pages=3))
    assert [
        n for n, notice in notices.items() if any(notice in text for text in expected)
    ] == [2]
    assert run_extraction(spark, rows, group_bytes=group_bytes) == in_order(
        enumerate(expected)
    )


def wrap_in_divs(blocks):
    return "".join(map("<div>{}</div>".format, blocks))


@pytest.mark.parametrize("group_bytes, max_broadcast", [(1 << 20, 1 << 20), (1, 0)])
def test_removes_section_footers_and_keeps_republished_articles(
    spark, monkeypatch, group_bytes, max_broadcast
):
    monkeypatch.setattr(extraction, "MAX_BROADCAST_ROWS", max_broadcast)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", max_broadcast)
    footers = [prose(800 + section, 6 + 30 * section) for section in range(12)]
    cases = [
        (
            wrap_in_divs([prose(page_id, 30), footers[page_id % 12], "Back to top"]),
            prose(page_id, 30),
        )
        for page_id in range(120)
    ]
    article_blocks = [prose(700, 60), prose(701, 40)]
    tagged_article = prose(702, 50)
    for copy_index in range(4):
        blocks = [prose(710 + copy_index, 5), *article_blocks]
        cases.append(
            (wrap_in_divs([*blocks, footers[copy_index + 8]]), "\n".join(blocks))
        )
        cases.append(
            (
                f"<article>{tagged_article}</article>{wrap_in_divs([footers[copy_index + 4]])}",
                tagged_article,
            )
        )
    rows = [
        (page_id, "http://big.example/", page)
        for page_id, (page, _) in enumerate(cases)
    ]
    expected = [(page_id, text) for page_id, (_, text) in enumerate(cases)]
    rows.append((-1, "http://other.example/", cases[0][0]))
    expected.append((-1, f"{prose(0, 30)}\n{footers[0]}\nBack to top"))
    assert run_extraction(spark, rows, group_bytes=group_bytes) == in_order(expected)


def test_keeps_republished_article_regardless_of_host_size(spark):
    article_blocks = [prose(720, 120), prose(721, 80)]
    cases = []
    for n_pages in (2, 3, 30, 31, 100):
        for i in range(n_pages):
            blocks = (
                [prose(730 + i, 5 + 20 * i), *article_blocks]
                if i < 3
                else [prose(i, 30)]
            )
            cases.append((f"http://of-{n_pages}.example/", blocks))
    rows = [
        (page_id, url, wrap_in_divs(blocks))
        for page_id, (url, blocks) in enumerate(cases)
    ]
    assert run_extraction(spark, rows) == in_order(
        (page_id, "\n".join(blocks)) for page_id, (_, blocks) in enumerate(cases)
    )


def test_removing_notice_from_main_element_requires_suffix_array(spark, monkeypatch):
    notice = prose(740, 25)
    articles = [prose(page_id, 40) for page_id in range(30)]
    pages = [
        [article, notice] if page_id < 21 else [article]
        for page_id, article in enumerate(articles)
    ]
    rows = [
        (page_id, "http://a.example/", f"<main>{wrap_in_divs(blocks)}</main>")
        for page_id, blocks in enumerate(pages)
    ]
    assert run_extraction(spark, rows) == in_order(enumerate(articles))
    monkeypatch.setattr(
        extraction, "suffix_array", lambda tokens, enough: np.arange(len(tokens))
    )
    assert run_extraction(spark, rows) == in_order(enumerate(map("\n".join, pages)))


def test_keeps_article_repeated_on_every_page_of_host(spark):
    article = prose(5, 60)
    rows = [
        (
            page_id,
            "http://a.example/",
            f"<nav>{prose(page_id + 10, 8)}</nav><article>{article}</article>",
        )
        for page_id in range(10)
    ]
    assert run_extraction(spark, rows) == in_order(
        (page_id, article) for page_id in range(10)
    )


def test_removes_sitewide_boilerplate_from_article_but_keeps_quotation(spark):
    rows, expected = [], []
    for page_id in range(12):
        blocks = [prose(page_id, 50), *[prose(998, 20)] * (page_id < 5)]
        body = "".join(
            f"<p>{block}</p>"
            for block in [*blocks, "Tell all your friends about this story"]
        )
        comment = (
            f'<div id="comments"><article>{prose(300 + page_id, 90)}</article></div>'
        )
        teaser = f"<div>{prose(400 + page_id, 7)}</div>"
        rows.append(
            (
                page_id,
                "http://news.example/",
                f"<article>{body}</article>{teaser}{comment}",
            )
        )
        expected.append((page_id, "\n".join(blocks)))
    assert run_extraction(spark, rows) == in_order(expected)


def test_handles_edge_case_pages(spark):
    article = prose(1, 30)
    long_text = prose(2, 100_000)
    duplicate_row = (4, "http://a.example/", f"<div>{article}</div>")
    rows = [
        (1, None, None),
        (2, "no scheme", ""),
        (None, None, "text"),
        duplicate_row,
        duplicate_row,
        (5, "http://b.example", long_text),
    ]
    rows.append((6, "http://c.example", None))
    expected = [
        (1, ""),
        (2, ""),
        (None, "text"),
        (4, article),
        (4, article),
        (5, long_text),
        (6, ""),
    ]
    assert run_extraction(spark, rows) == in_order(expected)
    assert run_extraction(spark, []) == []


def extract_element_lines(tag, page):
    parts = re.split(
        "<[^>]*>", re.search(f"<{tag}>(.*)</{tag}>", page["html"], re.S)[1]
    )
    return [" ".join(html.unescape(part).split()) for part in parts if part.strip()]


def test_extracts_full_articles_from_sample_pages(spark, sample_data):
    expected = []
    for page in pq.read_table(sample_data / "sf0.01" / "pages.parquet").to_pylist():
        text = "\n".join(extract_element_lines("article", page))
        expected.append((page["page_id"], page["url"], text, len(text)))
    result_df = queries.main_texts(spark, str(sample_data / "sf0.01"))
    assert collect_sorted_tuples(
        result_df.select("page_id", "url", "text", "n_chars")
    ) == in_order(expected)


def test_sample_pages_without_semantic_markup_drop_only_lines_repeated_within_host(
    spark, sample_data
):
    pages = pq.read_table(sample_data / "sf0.01" / "pages.parquet").to_pylist()
    rows = [
        (
            page["page_id"],
            page["url"],
            re.sub("(nav|article|footer)>", "div>", page["html"]),
        )
        for page in pages
    ]
    texts = dict(run_extraction(spark, rows))
    n_dropped_chars = 0
    for page in pages:
        extracted_lines = texts[page["page_id"]].split("\n")
        article_lines = extract_element_lines("article", page)
        assert set(extracted_lines) <= {
            *article_lines,
            *extract_element_lines("footer", page),
        }
        host_pages = [
            other
            for other in pages
            if urlsplit(other["url"]).hostname == urlsplit(page["url"]).hostname
        ]
        for line in set(article_lines) - set(extracted_lines):
            assert sum(
                line in html.unescape(other["html"]) for other in host_pages
            ) >= min(3, len(host_pages))
            n_dropped_chars += len(line)
    assert 0 < n_dropped_chars < 0.002 * sum(map(len, texts.values()))
