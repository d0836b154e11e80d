"""Tests that HTML extraction returns the full article text without boilerplate."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrun.llm import queries
from tallyrun.llm.extraction import extract_pages, extract_text
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    write_data_dir,
    create_dataframe,
    generate_text,
    read_table_rows,
)

PARAGRAPHS = [
    " ".join(generate_text(seed, 40).split()).replace(" ", ", ", 2) for seed in range(4)
]
A, B, C, D = (f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
UNRELATED_PARAGRAPH = f"<p>{generate_text('other', 300).replace(' ', ', ')}</p>"
SHORT_PARAGRAPH = f"<p>{generate_text('note', 14)}</p>"
LINKS = (
    "<ul>"
    + "<li><a href='/x'>Read on, there is more, much more, to see</a>" * 20
    + "</ul>"
)
MARKUP_FRAGMENTS = [*"<>/&;#![-='\" x", *"<p> </p> <li> <h1> </h2> <a <svg>".split()]

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{A}{B}{C}{D}"
    f"</article><aside>{UNRELATED_PARAGRAPH}</aside></main><footer>{UNRELATED_PARAGRAPH}</footer>",
    "named": f"<div id='topMenu'>{UNRELATED_PARAGRAPH}</div><div class='post-body'>{A}{B}{C}{D}</div>"
    f"<div class='sidebar'>{UNRELATED_PARAGRAPH}</div><div class='cookie-notice'>{UNRELATED_PARAGRAPH}</div>",
    "joined names": f"<div id='topnav'>{UNRELATED_PARAGRAPH}</div><div>{A}{B}{C}{D}</div>"
    f"<ol class='commentlist'><li>{UNRELATED_PARAGRAPH}</ol>",
    "unnamed": f"<div>{LINKS}</div><div><div>{A}{B}{C}{D}</div></div><div>All rights held.</div>",
    "meaningless names": f"<div class='c1'>{SHORT_PARAGRAPH}</div><div class='c2'>{A}{B}{C}{D}</div><h3>Said"
    f"</h3><div class='c3'>{f'<div>{SHORT_PARAGRAPH}</div>' * 3}</div><p>All rights held.</p>",
    "unnamed parts": f"<div>{A}{B}</div><div>{LINKS}</div><div>{C}{D}</div>",
    "comments": f"<article>{A}{B}{C}{D}</article><section id='comments'><article>{UNRELATED_PARAGRAPH}{UNRELATED_PARAGRAPH}"
    "</article></section>",
    "inserts": f"<article>{A}<div class='ad-slot'>{UNRELATED_PARAGRAPH}</div>{B}<form>{UNRELATED_PARAGRAPH}</form>{C}"
    f"<div>{LINKS}</div><div style='display: none'>{UNRELATED_PARAGRAPH}</div>{D}</article>",
    "split": f"<div><div class='part'>{A}{B}{C}</div><div>{LINKS}</div><div class='part'>{D}</div>",
    "sections": f"<article><section>{A}</section><section><div>{B}{C}{D}</div></section></article>",
    "lead": f"<div>{A}<div class='text'>{B}{C}{D}</div></div>",
    "table": f"<table><tr><td>{LINKS}<td>{A}{B}{C}{D}<tr><td>Imprint</table>",
    "breaks": f"<div>{LINKS}</div><div>{'<br> <br/>'.join(PARAGRAPHS)}</div>",
    "unclosed": f"<article><p><b>{'<br><p>'.join(PARAGRAPHS)}</article><footer>{UNRELATED_PARAGRAPH}",
    "wrapped": f"<form><div class='has-sidebar'><main>{A}{B}{C}{D}</main></div></form>",
    "scripts": f"<title>T</title><style>p {{}}</style><div>{A}<script>a = '</p><p>x'</script>"
    f"<!-- <p>y</p> -->{B}<noscript>{UNRELATED_PARAGRAPH}</noscript>{C}<![if x]>{D}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_text(f"<html><body>{LAYOUTS[layout]}") == "\n\n".join(PARAGRAPHS)


def test_handles_blocks_entities_and_whitespace():
    page = (
        "<article><h1> Fish &amp;\n chips</h1><p>One <a href='/'>li</a><i>nk</i>&#33;<br>&lt;b&gt;"
        "<ul><li>x<li>x</ul>Loose<blockquote>Said</blockquote><p><a href='/'>Source</a></article>"
    )
    expected = ["Fish & chips", "One link! <b>", "x", "x", "Loose", "Said", "Source"]
    assert extract_text(page) == "\n\n".join(expected)


def test_code_classes_and_heading_ids_are_not_treated_as_boilerplate():
    page = "<h2 id='related-work'>Related work</h2><pre>x = 1 <i class='comment'># one</i></pre>"
    assert extract_text(page) == "Related work\n\nx = 1 # one"


def test_headline_identifies_article_and_is_included():
    assert extract_text(f"<h1>Title</h1><div>{A}{B}</div>{LINKS}").split("\n\n") == [
        "Title",
        *PARAGRAPHS[:2],
    ]
    page_with_replies = f"<div><div class='a'><h1>Title</h1>{A}</div>{LINKS}</div><div>{SHORT_PARAGRAPH * 4}</div>"
    assert extract_text(page_with_replies) == f"Title\n\n{PARAGRAPHS[0]}"


@pytest.mark.parametrize("box", ["masthead", "sidebar", "comments"])
@pytest.mark.parametrize(
    "layout",
    [
        "{box}<article>{story}</article>",
        "<main><article>{story}{box}</article></main>",
        "<form><div id='content'>{story}</div>{box}</form>",
    ],
)
def test_removes_boilerplate_with_its_own_headline(layout, box):
    boilerplate = f"<div class='{box}'><h1>More</h1>{UNRELATED_PARAGRAPH}</div>"
    page = layout.format(story=f"<h1>Title</h1>{A}", box=boilerplate)
    assert extract_text(page) == f"Title\n\n{PARAGRAPHS[0]}"


def test_site_name_does_not_override_headline():
    site_header = "<header><h1>Site</h1></header>"
    page = f"<div class='main'>{site_header}<div class='sidebar-layout'><h1>Title</h1>{A}</div></div>"
    assert extract_text(page) == f"Title\n\n{PARAGRAPHS[0]}"


def test_selects_first_container_on_tie():
    page = "<div><div><p>First one</div></div><div><div><p>Other one</div></div>"
    assert extract_text(page) == "First one"


def test_handles_deeply_nested_and_long_pages():
    assert extract_text("<div><span>" * 20_000 + A) == PARAGRAPHS[0]
    assert extract_text(A * 5_000) == "\n\n".join(PARAGRAPHS[:1] * 5_000)


@pytest.mark.parametrize(
    "unclosed", ["<a ", "<!--", "</", "<a b='", "<![", "<script>", "<b></i>"]
)
def test_parses_unclosed_markup_in_linear_time(unclosed):
    assert extract_text(A + unclosed * 100_000) == PARAGRAPHS[0]


def test_handles_quoted_attributes_mixed_case_and_invalid_entities():
    page = (
        f"<DIV title='a>b' CLASS=\"ad\">x</Div><svg/><P data-x=>1 < 2 &#{'9' * 5000};"
    )
    assert extract_text(page) == "1 < 2 \N{REPLACEMENT CHARACTER}"


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_handles_arbitrary_malformed_markup(fragments):
    assert extract_text("".join(fragments)) == extract_text("".join(fragments)).strip()


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def get_expected_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = read_table_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, get_expected_text(page), len(get_expected_text(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)


def test_handles_edge_case_rows_and_empty_table(spark, tmp_path):
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", "😀 é"),
        (2, "u", "😀 é"),
        (3, "", LINKS),
    ]
    texts = extract_pages(
        create_dataframe(spark, rows, "pages").selectExpr("*", "'old' AS text")
    )
    assert texts.columns == ["page_id", "url", *COLLIDING_COLUMN_NAMES, "text"]
    expected = [(None, ""), (1, ""), (2, "😀 é"), (2, "😀 é"), (3, "")]
    assert_same_rows(texts.select("page_id", "text"), expected)
    assert queries.page_texts(spark, write_data_dir(tmp_path)).isEmpty()
