"""Tests for main text extraction. All pages here are synthetic."""

import html
import itertools
import random
import re

import pytest

from tailgauge.llm.pages.blocks import parse_page
from tailgauge.llm.pages.evidence import extract_block_features
from tailgauge.llm.pages.extraction import (
    PRIOR,
    extract_main_text,
    fit_block_classifier,
    main_text,
)
from tailgauge.llm.pages.min_cut import solve_min_cut
from tailgauge.llm.queries import main_text_extraction
from tailgauge.llm.tables import read_table
from tests.llm.corpus import table

PAGES_SCHEMA = "page_id long, html string"
FIRST_PARAGRAPH = "The harbour reopened on Monday after a week of storms, and the first ferries left before dawn."
SECOND_PARAGRAPH = "Repairs to the northern pier will take until spring, according to the engineers who inspected it."
READER_COMMENT = "I took that ferry every day for years, and I must say that nothing about this surprises me at all. "
ARTICLE_HTML = f"<h1>Harbour opens</h1><p>{FIRST_PARAGRAPH}</p><p>At last</p><p>{SECOND_PARAGRAPH}</p>"
EXPECTED_TEXT = f"Harbour opens {FIRST_PARAGRAPH} At last {SECOND_PARAGRAPH}"
MENU_HTML = "<ul>" + "<li><a href=/a>Some section</a>" * 5 + "</ul>"

LAYOUTS = {
    "landmarks": f"<header><h1>Daily</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments>{f'<article><p>{READER_COMMENT}</p></article>' * 9}</section></main>"
    f"<aside><p>{READER_COMMENT}</p></aside><footer>{READER_COMMENT}</footer>",
    "class names": f"<body class=has-sidebar><div class=cookieBar>{READER_COMMENT}</div><div class=story>{ARTICLE_HTML}</div>"
    f"<div id=side-bar class=sidebar><p>{READER_COMMENT}</p></div><div class=comment_list><p>{READER_COMMENT * 5}</p></div>",
    "no names": f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div><div>Most read</div>{MENU_HTML}</div></div>"
    "<div>© Daily. All rights reserved.</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>Contact us</table>",
    "wrapping form": f"<form><div class=menu>{MENU_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "interruptions": f"<article><header><h1>Harbour opens</h1></header><p>{FIRST_PARAGRAPH}<div class=ad-slot>{READER_COMMENT}</div>"
    f"<p>At last<form><label>{READER_COMMENT}</label></form><p hidden>{READER_COMMENT}<p>{SECOND_PARAGRAPH}<script>a='</p><p>x'</script>"
    f"<!-- <p>x --><div class=share>Share this</div></article>",
}


@pytest.fixture(scope="module")
def learnt_weights(spark, sample_data):
    return fit_block_classifier(read_table(spark, sample_data, "pages"))


def test_min_cut_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        terminals = [rng.randint(-6, 6) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 4)) for _ in range(10)]

        def cut_cost(labels):
            unary_cost = sum(
                abs(terminal)
                for terminal, label in zip(terminals, labels)
                if label != (terminal > 0)
            )
            return unary_cost + sum(
                capacity for a, b, capacity in edges if labels[a] != labels[b]
            ), sum(labels)

        assert cut_cost(solve_min_cut(terminals, edges)) == min(
            map(cut_cost, itertools.product([False, True], repeat=7))
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout, learnt_weights):
    assert main_text(LAYOUTS[layout], PRIOR) == EXPECTED_TEXT
    assert main_text(LAYOUTS[layout], learnt_weights) == EXPECTED_TEXT


def test_classifies_ambiguous_block_by_its_neighbours():
    ambiguous_block = "<p>See <a href=/x>the map of it</a></p>"
    prose_page = (
        f"<div><p>{FIRST_PARAGRAPH}</p>{ambiguous_block}<p>{SECOND_PARAGRAPH}</p></div>"
    )
    _, features = extract_block_features(parse_page(prose_page))
    assert features[1] @ PRIOR < 0 and "map" in main_text(prose_page)
    assert "map" not in main_text(
        f"<div><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><div>{MENU_HTML}{ambiguous_block}{MENU_HTML}</div></div>"
    )


def test_handles_html_entities_whitespace_and_inline_markup(learnt_weights):
    page = (
        "<article><h2>Caf&eacute; &amp;\n bar</h2><p>un<b>believ</b>able&nbsp;&#x1F600;"
    )
    page += "<br>&lt;p&gt;<ul><li>a<li>b</ul>"
    assert main_text(page, learnt_weights) == "Café & bar unbelievable 😀 <p> a b"


def test_malformed_html_does_not_raise():
    rng = random.Random(2)
    fragments = [*"<>/&#;=\"' x", "<p>", "</p>", "<b>", "</b>", "<div", "</div>"]
    fragments += ["<![", "<!--", "<svg>", "<li>", "&#" + "9" * 5000]
    for _ in range(3000):
        text = main_text("".join(rng.choices(fragments, k=25)))
        assert text == " ".join(text.split())


def test_handles_long_nested_null_and_duplicate_pages_and_column_collision(spark):
    long_page = "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000
    nested_page = "<div>" * 20_000 + ARTICLE_HTML
    rows = [
        (1, long_page, 0),
        (2, nested_page, 0),
        (2, nested_page, 0),
        (None, None, 0),
        (3, "", 0),
        (4, MENU_HTML, 0),
    ]
    extracted = extract_main_text(table(spark, rows, f"{PAGES_SCHEMA}, text int"))
    assert [row.text for row in extracted.collect()] == [
        " ".join([FIRST_PARAGRAPH] * 20_000),
        EXPECTED_TEXT,
        EXPECTED_TEXT,
        "",
        "",
        "",
    ]


def test_handles_empty_input(spark):
    pages = table(spark, [], PAGES_SCHEMA)
    assert (fit_block_classifier(pages) == PRIOR).all()
    assert extract_main_text(pages).isEmpty()


def test_report_matches_article_text(spark, sample_data):
    expected = set()
    for page in read_table(spark, sample_data, "pages").collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.add((page.page_id, page.url, text, len(text)))
    assert set(main_text_extraction(spark, sample_data).collect()) == expected
