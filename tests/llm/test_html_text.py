"""Tests for main text extraction from HTML pages. All test pages are synthetic."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stencilmart.llm import queries
from stencilmart.llm.html_text import (
    select_content_lines,
    compute_density_threshold,
    extract_main_text,
    extract_page_lines,
    gaussian_smooth,
)
from tests.llm.conftest import generate_text
from tests.support import assert_rows, get_physical_plan

FIRST = generate_text(1, 80)
SECOND = generate_text(2, 60)
NOISE = generate_text(3, 70)
NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))


def main_text(page: str) -> str:
    return " ".join(
        line.text for line in select_content_lines(extract_page_lines(page), sigma=1.0)
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample):
    expected = []
    for page_id, url, page in spark.read.parquet(f"{sample}/pages.parquet").collect():
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    texts_df = queries.page_texts(spark, sample)
    assert_rows(texts_df.drop("n_blocks"), expected)
    assert "Exchange" not in get_physical_plan(texts_df)


def test_text_density_finds_content_without_semantic_markup():
    page = f"""<body><div><ul>{NAV_LINKS_HTML}</ul></div><div><b>Sign in</b> | <i>Help</i></div>
        <div><h2>Title</h2><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p></div>
        <div><h3>More</h3><ul>{NAV_LINKS_HTML}</ul></div><div><span>&copy; 2020</span> <a>Terms</a></div>"""
    assert main_text(page) == f"Title {FIRST} Short. {SECOND}"


def test_sibling_div_paragraphs_are_extracted_together():
    page = f"<ul>{NAV_LINKS_HTML}</ul><div><div>{FIRST}</div><div>No.</div><div>{SECOND}</div></div>"
    assert main_text(page) == f"{FIRST} No. {SECOND}"


def test_prefers_headline_region_over_unlabeled_comments_and_notices():
    page = f"""<div><div><p>{NOISE}</p></div>
        <div><div><h1><a href=/>Title</a></h1></div><div><p>{FIRST}</p><div>The end.</div></div>
          <ul>{NAV_LINKS_HTML}</ul></div>
        <div><div><p>{SECOND}</p></div></div></div>"""
    assert main_text(page) == f"Title {FIRST} The end."


@pytest.mark.parametrize(
    "furniture",
    [
        "<aside><p>{}</p></aside>",
        "<footer>{}</footer>",
        '<div class="cookie-notice"><p>{}</p></div>',
        '<section id="comments"><article><p>{}</p></article></section>',
        '<div class="adSlot">{}</div>',
        "<form><label>{}</label></form>",
        '<p style="display: none">{}</p>',
        '<script>let text = "<p>{}</p>"</script>',
        "<!-- {} -->",
        f"<ul>{NAV_LINKS_HTML}</ul>",
    ],
)
def test_removes_dense_boilerplate_at_any_position(furniture):
    boilerplate = furniture.format(NOISE)
    for wrapper in ("article", "div"):
        content = f"<{wrapper}><p>{FIRST}</p>{boilerplate}<p>{SECOND}</p></{wrapper}>"
        assert (
            main_text(f'<body class="has-sidebar">{boilerplate}{content}{boilerplate}')
            == f"{FIRST} {SECOND}"
        )


@pytest.mark.parametrize(
    "wrapper", ['<form id="page">', '<div class="content-sidebar-wrap">']
)
def test_finds_article_inside_page_level_wrapper(wrapper):
    boilerplate = f'<p class="sidebar">{NOISE}</p><div id="comments"><article>{NOISE}</article></div>'
    article = f"<article><h1>Title</h1><p>{FIRST}</p><form>{NOISE}</form></article>"
    assert (
        main_text(f"{wrapper}{boilerplate}{article}{boilerplate}") == f"Title {FIRST}"
    )
    assert main_text(f"{wrapper}{boilerplate}") == ""


def test_preserves_text_of_article_title_lists_links_and_inline_markup():
    page = f"""<title>Site</title><article><header><h1>A <em>big</em> day</h1><p>Kim</p></header>
        <p>Un<b>break</b>able &amp;&#x20;caf&eacute;,\n\t<a href=x>see</a><br>next
        <ul><li>one<li>two</ul><p>{FIRST}</article><article><a href="/next">Read on</a></article>"""
    assert main_text(page) == f"A big day Unbreakable & café, see next one two {FIRST}"


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(4, 3.0), 2.0) == pytest.approx([3.0] * 4)
    assert gaussian_smooth(np.array([0, 0, 0, 9.0, 0, 0, 0]), 1.0)[3] == pytest.approx(
        3.59, abs=0.01
    )
    assert compute_density_threshold(np.array([0.5, 6.0, 1.0, 5.0, 0.2])) == 5.0
    assert compute_density_threshold(np.array([5.0, 5.5, 6.0])) == 5.0


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <a <![ <!-- </ &# > x <nav>".split()
        )
    )
)
def test_malformed_html_never_raises(fragments):
    assert main_text(" ".join(fragments)) == main_text(" ".join(fragments)).strip()


def test_handles_edge_case_rows(frame):
    schema = "page_id bigint, html string, text int, `a.b` string"
    long_text = f"{FIRST} " * 4000
    rows = [
        (1, None),
        (None, ""),
        (2, f"<ul>{NAV_LINKS_HTML}</ul>"),
        (3, "plain"),
        (3, "plain"),
    ]
    pages_df = frame(
        schema, *((*row, 7, None) for row in [*rows, (4, "<div>" * 5000 + long_text)])
    )
    result_df = extract_main_text(pages_df).select("page_id", "text")
    assert_rows(
        result_df,
        [(1, ""), (None, ""), (2, ""), (3, "plain"), (3, "plain"), (4, long_text[:-1])],
    )
    assert extract_main_text(frame(schema)).collect() == []
