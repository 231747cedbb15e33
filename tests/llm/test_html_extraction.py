"""Tests for HTML main text extraction. The pages are synthetic, and some are intentionally malformed."""

import html
import re

import pytest

from edgewise.llm import queries
from edgewise.llm.html_extraction import extract_main_text, main_text
from edgewise.llm.tables import SCHEMAS
from edgewise.plans.frames import create_local_df
from tests.llm.support import (
    conflicting_columns_intact,
    prose,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_rows

FIRST, SECOND, THIRD, OTHER = (prose(seed, 30, 30) for seed in range(4))
TITLE = "<h1>A title</h1>"
PARAGRAPHS = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
BODY = TITLE + PARAGRAPHS
ARTICLE = f"A title\n{FIRST}\nShort.\n{SECOND}"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
COMMENTS_HTML = f"<p>{OTHER}</p>" * 12

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article><aside>{OTHER}</aside>",
    "named boxes": f'<div id="cookie-notice">{OTHER}</div><div>{BODY}</div><div class="commentList">{OTHER * 9}</div>',
    "nameless boxes": f"<div>{LINKS}</div><div>{OTHER}</div><div>{BODY}</div><div><p>{OTHER}<p>{THIRD}</div>(c)",
    "a table": f"<table><tr><td>{LINKS}</td><td>{BODY}</td><td><p>Buy now</p><p>{OTHER}</p></td></tr></table>",
    "no boxes": f"<p>Welcome</p>{LINKS}{BODY}{LINKS}<p>All rights reserved</p>",
    "a misleading wrapper": f'<form><div class="has-sidebar"><div>{BODY}</div><div class="sidebar">{OTHER}</div></div>',
    "long comments": f"<article>{BODY}</article><section id=comments><article><p>{OTHER * 9}</article></section>",
    "an advert inside": f'<div>{BODY.replace("<p>Short", f"<div class=ad>{OTHER}</div><p>Short")}</div><p>Bye',
    "a title apart": f"<div>{TITLE}</div><div>{PARAGRAPHS}</div><div>{OTHER}</div>",
    "a header in the article": f"<article><header>{TITLE}</header>{PARAGRAPHS}",
    "links and comments within": f"<article>{BODY}{LINKS}<article><p>{OTHER}</p></article></article>",
    "a header of the post": f'<div class="no-ads"><div class="post-header">{TITLE}</div>{PARAGRAPHS}</div>',
    "an unclosed advert": f"<article>{TITLE}<p class=ad><a href=/>{OTHER}{PARAGRAPHS}</article>",
    "scripts and hidden text": f'<script>a = "</p><p>{OTHER}"</script><!-- <p>{OTHER} -->{BODY}<p hidden>{OTHER}</p>',
    "text hidden otherwise": f'{BODY}<p aria-hidden="true">{OTHER}</p><p style="Visibility: Hidden">{OTHER}</p>',
    "generated class names": f'<div>{TITLE}<div class="css-1ad3f">{PARAGRAPHS}</div><p class="ad2">{OTHER}</div>',
    "captioned comments": f"<main><section>{BODY}</section><section><h2>12 Comments</h2>{COMMENTS_HTML}</section></main>",
    "comments without a box": f"<article>{BODY}<h3>Kommentare (12)</h3>{COMMENTS_HTML}</article>",
    "a captioned advert": f"<article>{TITLE}<div><small>Advertisement</small><p>Buy it.</div>{PARAGRAPHS}</article>",
    "a caption over the article": f"<div>{TITLE}</div><div><p>Advertisement</p>{PARAGRAPHS}</div>",
    "content by role": f'<div role="main"><div>{BODY}</div></div><div>{COMMENTS_HTML}</div>',
    "a title apart and comments": f"<div>{TITLE}</div><div>{PARAGRAPHS}</div><div>{f'<p>{OTHER}' * 4}</div>",
    "a lead over the body": f"<div>{TITLE}<p>{FIRST}<div><p>Short.<p>{SECOND}</div><div><p>{OTHER}<p>Hi</div></div>c",
    "a named body": f'{TITLE}<p>{FIRST}<div class="entry-text"><p>Short.<p>{SECOND}</div><div><p>{OTHER}<p>(c)</div>',
    "nameless comments inside": f"<div>{BODY}<div><p>{OTHER}<p>{THIRD}</div></div>(c)",
    "boxes around loose text": f"<div>{OTHER}</div>{BODY}<div><h3>Also</h3><p>{THIRD}</div><div><p>{OTHER}</div>",
    "boxes of links inside": f"<article>{TITLE}<div><a href=/>{OTHER}</a></div>{PARAGRAPHS}<div><a href=/>Mail</a>",
    "a wrapper and long comments": f'<div class="sidebar-right">{BODY}</div><div id="comments">{COMMENTS_HTML}</div>',
}
MALFORMED_FRAGMENTS = [
    "<",
    "<a ",
    "<!--",
    "<div>",
    "</div>",
    '<a b="',
    "<![x",
    "&#9",
    "<script>",
    "<b>x",
    "<title",
]
MALFORMED_FRAGMENTS += ["<div>Comments", "<div><h1>x</h1>y</div>"]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert (
        main_text(
            f"<!DOCTYPE html><html><head><title>Site</title></head><body>{LAYOUTS[layout]}"
        )
        == ARTICLE
    )


def test_merges_article_split_across_containers():
    quote = "<div><p>Quoted.</p><p>And more.</p></div>"
    page = f'<div class="part">{BODY}{quote}<p>{THIRD}</div><div class="part"><p>{OTHER}<p>End.</div><div>(c) me</div>'
    assert main_text(page) == f"{ARTICLE}\nQuoted.\nAnd more.\n{THIRD}\n{OTHER}\nEnd."


@pytest.mark.parametrize("length", [1, 30])
def test_merges_lead_paragraph_with_following_sections(length):
    sections = f"<section><h2>One</h2>{f'<p>{SECOND}' * length}<section><h3>Two</h3><p>End.</section></section>"
    page = f"<main>{TITLE}<p>{FIRST}</p>{sections}</main><div><p>{OTHER}<p>(c) me</div>"
    assert main_text(page).split("\n") == [
        "A title",
        FIRST,
        "One",
        *[SECOND] * length,
        "Two",
        "End.",
    ]


def test_selects_article_by_css_class_when_title_is_missing():
    page = f'<div class="content">{PARAGRAPHS}</div><div>{f"<p>{OTHER}" * 4}</div>'
    assert main_text(page) == ARTICLE.removeprefix("A title\n")


def test_merges_unlabeled_containers_under_same_title():
    page = f"<div>{TITLE}<div>{PARAGRAPHS}</div><div><p>{THIRD}<p>End.</div></div><div><p>{OTHER}<p>(c) me</div>"
    assert main_text(page) == f"{ARTICLE}\n{THIRD}\nEnd."


@pytest.mark.parametrize(
    "name",
    [
        "Owls &amp; where they nest | Site",
        "Site: Owls & where they nest",
        "Owls & where",
    ],
)
def test_article_starts_at_heading_matching_page_title(name):
    body = f"<div><h1>Site</h1><p>Birds.</div><div><h2>Owls & where they nest</h2>{PARAGRAPHS}</div><div>{COMMENTS_HTML}"
    assert main_text(f"<title>{name}</title>{body}") == ARTICLE.replace(
        "A title", "Owls & where they nest"
    )


def test_keeps_short_article_with_long_title_in_separate_container():
    page = f"<div><h1>{FIRST}</h1></div><div><p>Short.<p>The end.</div>"
    assert main_text(page) == f"{FIRST}\nShort.\nThe end."


def test_boilerplate_section_ends_at_next_heading_of_same_level():
    page = f"<article>{BODY}<h2>Related articles</h2><h3>Owls</h3><p>{OTHER}<h2>More</h2><p><b>Comments</b> vary."
    assert main_text(page) == f"{ARTICLE}\nMore\nComments vary."


def test_handles_html_entities_whitespace_and_inline_markup():
    page = '<p title="a > b"> caf&eacute; &amp;amp;\n\t<b>bo</b>ld &lt;p&gt; 1 < 2 <a href=x>link</a>&#x1F600;<br>next'
    assert main_text(page) == "café &amp; bold <p> 1 < 2 link\U0001f600\nnext"


@pytest.mark.parametrize("piece", MALFORMED_FRAGMENTS)
def test_long_malformed_markup_does_not_hang(piece):
    assert isinstance(main_text(piece * 100_000), str)


def test_handles_edge_case_rows(spark):
    long_text = "\n".join([FIRST] * 20_000)
    text_by_page = {
        None: "",
        "": "",
        "<nav>Home</nav>": "",
        "plain": "plain",
        "&#" + "9" * 5000: "\ufffd",
    }
    text_by_page["<p>" + long_text.replace("\n", "<p>")] = long_text
    rows = [(None, None, page) for page in text_by_page] * 2
    extracted = extract_main_text(
        with_conflicting_columns(create_local_df(spark, rows, SCHEMAS["pages"]))
    )
    assert_rows(
        extracted.select("text", "n_chars"),
        [(text, len(text)) for text in text_by_page.values()] * 2,
    )
    assert conflicting_columns_intact(extracted)
    assert extract_main_text(extracted.limit(0)).collect() == []


def test_sample_matches_article_element_text(spark, sample):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = run_sql(sample, "FROM pages")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_rows(queries.html_extraction(spark, sample), expected)
