"""Tests for main text extraction. All pages, notices and reader comments are synthetic."""

import html
import re
import time

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.builders import make_dataframe
from tests.comparison import assert_rows, to_sorted_tuples
from tests.llm.corpus import with_conflicting_columns, generate_text
from weightbook.llm import queries
from weightbook.llm.html_text import (
    classify_dense_lines,
    extract_main_text,
    extract_article_text,
)

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
OTHER = generate_text(3, 150)
STORY = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p><p>End.</p>"
TEXT = f"Title {FIRST} Yes. {SECOND} End."
NAV_LINKS = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8)) + "</ul>"
)
UNTITLED_STORY = STORY.replace("h1", "h2")
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{NAV_LINKS}</nav><article>{STORY}</article><aside>{OTHER}</aside>",
    "named": f'<div id="cookieNotice"><p>{OTHER}</div><div class="x">{STORY}</div><div class="site-footer">Ours</div>',
    "unnamed": f"<div>{NAV_LINKS}</div><div>We use cookies.</div><div>{STORY}</div><div>{NAV_LINKS}<p>Buy now</p></div>Ours",
    "bare": f"<div>{NAV_LINKS}</div><div>Hello</div><div>{NAV_LINKS}</div>{STORY}<div>{NAV_LINKS}</div><div>Ours</div>",
    "table": f"<table><tr><td>{NAV_LINKS}<td>{STORY}<td><p>Buy now<tr><td>Ours</table>",
    "comments": f'<main><div>{STORY}</div><section id="comments"><article><p>{OTHER}</article></section></main>',
    "unnamed comments": f"<div><div>{STORY}</div><div><div><b>Reader</b><p>{OTHER}</p></div></div></div>",
    "wrapped": f'<form><div class="page has-sidebar"><article class="tag-cookies">{STORY}</article></div></form>',
    "interrupted": "<article>"
    + STORY.replace(
        "<p>Yes",
        f'<div class="ad">{OTHER}</div><form>Name<button>Go</button></form>{NAV_LINKS}<p>Yes',
    )
    + "<footer>Filed under</footer></article>",
    "title box": "<article>"
    + STORY.replace("<h1>Title</h1>", "<header><h1>Title</h1>By someone</header>"),
    "title outside": NAV_LINKS
    + STORY.replace("</h1>", '</h1><div class="body">')
    + "</div><div>Ours</div>",
    "in parts": '<div class="part">'
    + STORY.replace("<p>Yes", '</div><div>Buy now</div><div class="part"><p>Yes'),
    "wrapped paragraphs": f"<div>{NAV_LINKS}</div><div>{re.sub('<p>.*?</p>', lambda p: f'<div>{p[0]}</div>', STORY)}</div>",
    "site title": f"<div><h1>Site</h1><p>Our motto</p></div>{NAV_LINKS}<div class='x'>{STORY.replace('h1', 'h2')}</div>",
    "remarks inside": f"<div>{STORY}"
    + f'<div><a href="/reader">Reader</a><p>{generate_text(4, 20)}</p></div>' * 3
    + "</div>",
    "misnamed wrapper": f'<div class="sidebar-left"><div class="sidebar">Ours</div><div>{STORY}</div></div>',
    "open for comments": f'<nav>{NAV_LINKS}</nav><article class="post comments-open">{UNTITLED_STORY}</article>',
    "shared wrapper": f'<div class="content-sidebar-wrap"><div>{UNTITLED_STORY}</div><div class="sidebar"><p>{OTHER}</div>',
    "page in a form": f"<form><div>{NAV_LINKS}</div><div>{UNTITLED_STORY}</div></form>",
    "long thread": f'<div>{UNTITLED_STORY}</div><div class="post-comments"><h3>Talk</h3><p>{OTHER}<p>{OTHER}</div>',
    "nested articles": f"<article>{STORY}<section><h2>Comments</h2>"
    + f"<article><p>{OTHER}</article>" * 2,
    "comment property": f'<article>{STORY}<div itemprop="comment"><p>{OTHER}</p></div></article>',
    "comments heading": f"<div>{STORY}<h3>2 Comments</h3><ol><li><p>{OTHER}<li><p>{OTHER}</ol></div>",
    "many bare comments": f"<div>{STORY}</div><div class='b'>"
    + f"<div><p>{OTHER}</p></div>" * 12,
    "labelled advert": "<article>"
    + STORY.replace("<p>Yes", f'<div aria-label="Advertisement">{OTHER}</div><p>Yes'),
    "advert data": "<article>"
    + STORY.replace(
        "<p>Yes", f'<div data-ad-slot="1">{OTHER}</div><p data-added="1">Yes'
    ),
    "title named header": "<div>" + STORY.replace("<h1>", '<h1 class="page-header">'),
    "header of a post": '<div class="post">'
    + STORY.replace("<h1>Title</h1>", "<header><h1>Title</h1></header>"),
    "divisions": f"<div>{NAV_LINKS}</div><div>{re.sub('(h1|p)>', 'div>', STORY)}</div><div>{NAV_LINKS}</div><div>Ours</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_from_each_layout(layout):
    head = '<!DOCTYPE html><html><head><title>Site</title><style>p {}</style><script>a = "</p>"</script></head><body>'
    assert extract_article_text(head + LAYOUTS[layout]) == TEXT


@pytest.mark.parametrize("layout", LAYOUTS)
def test_ignores_teaser_in_aside(layout):
    teaser = "<aside><article><h1>Other</h1><p>Teaser</p></article></aside>"
    assert (
        extract_article_text(LAYOUTS[layout] + teaser)
        == extract_article_text(teaser + LAYOUTS[layout])
        == TEXT
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{STORY}</div><article><h1>Other</h1><p>{generate_text(5, 80)}</p></article>",
        f"<article><h1>Other</h1><p>Teaser</p></article><div>{UNTITLED_STORY}</div>",
        f"<article><h1>Other</h1><p>{generate_text(5, 30)}<p>{generate_text(6, 30)}</article><div>{STORY}</div>",
        f'<div>{UNTITLED_STORY}</div><div class="related"><article><h1>Other</h1><p>{generate_text(5, 30)}<p>{generate_text(6, 30)}',
        f"<div>Hello</div><aside><article>{STORY}</article></aside>",
    ],
    ids=range(5),
)
def test_selects_region_by_text_density_not_article_tag(page):
    assert extract_article_text(page) == TEXT


def test_title_score_boost_is_bounded():
    short_article = f"<article><h1>Other</h1><p>{generate_text(5, 30)}<p>{generate_text(6, 30)}</article>"
    assert extract_article_text(
        f"{short_article}<div><h2>Title</h2>" + f"<p>{OTHER}" * 6
    ) == " ".join(["Title", *[OTHER] * 6])


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#x1F600;&nbsp;\n c", "a&b <i> é\U0001f600 c"),
        (
            "<p>un<b>bro</b>ken<br>line<p><b>open<p>next <a href=x>link</a>.",
            "unbroken line open next link.",
        ),
        (
            "<p>seen<!-- no --><span hidden>no</span><i style='display: none'>no</i><svg><text>no</text></svg>",
            "seen",
        ),
        ("</div></p>plain <![odd[ x ]]>text", "plain text"),
        ("<p>a&#" + "9" * 5000 + ";", "a\N{REPLACEMENT CHARACTER}"),
        ("<div>" * 5000 + "deep", "deep"),
        (f"<nav>{NAV_LINKS}</nav><footer>Ours</footer>", ""),
        (f'<div class="sidebar">{UNTITLED_STORY}</div>', ""),
        (
            '<p>a <span class="search-term">found</span> word <span class="ad">Buy</span>',
            "a found word",
        ),
        ("<p>fish &amp chips, 1 < 2 &amp", "fish & chips, 1 < 2 &"),
        (
            "<article><h1>C</h1><h2>Comments</h2><p>Use //.<h2>Loops</h2><p>Use do.",
            "C Comments Use //. Loops Use do.",
        ),
    ],
    ids=range(11),
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_article_text(page) == text


@pytest.mark.parametrize("opening", ["<!--", "<a b='", "<a ", "</", "<?", "<!["])
def test_parses_unterminated_markup_in_linear_time(opening):
    start = time.process_time()
    assert extract_article_text("<p>seen" + opening * 50_000) == "seen"
    assert time.process_time() - start < 2


def test_smoothing_keeps_short_line_between_long_lines_but_drops_isolated_one():
    assert np.flatnonzero(
        classify_dense_lines(np.array([0, 4, 0, 0, 0, 200, 4, 300, 0, 0]))
    ).tolist() == [5, 6, 7]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(4, 400_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<p>a"),
        (3, "u", "<p>a"),
        (None, "u", f"<p>{long_text}"),
    ]
    pages = with_conflicting_columns(
        make_dataframe(spark, queries.SCHEMAS["pages"], rows)
    ).withColumnRenamed("url", "text")
    extracted = extract_main_text(pages)
    assert extracted.columns == pages.columns
    assert_rows(
        extracted.select("page_id", "text"),
        [(1, ""), (2, ""), (3, "a"), (3, "a"), (None, long_text)],
    )
    assert extract_main_text(pages.filter("page_id < 0")).isEmpty()


def test_query_extracts_article_text_from_each_page(spark, medium_tables):
    expected = []
    for page in pq.read_table(f"{medium_tables}/pages.parquet").to_pylist():
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_sorted_tuples(queries.page_main_text(spark, medium_tables)) == sorted(
        expected
    )
