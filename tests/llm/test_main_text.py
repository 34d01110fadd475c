"""Tests for HTML text block extraction and classification, using synthetic pages."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from backspool.llm import jobs
from backspool.llm.decision_tree import Leaf, fit_tree
from backspool.llm.example_pages import example_pages
from backspool.llm.html_blocks import extract_text_blocks
from backspool.llm.main_text import (
    SHALLOW_FEATURES,
    block_features,
    default_block_classifier,
    extract_main_text,
)
from tests.builders import table, values
from tests.llm.texts import LONG_TEXT, make_random_text

FIRST = make_random_text(1, 60)
SECOND = make_random_text(2, 45)
REMARK = make_random_text(3, 90)
MENU = "<ul>" + '<li><a href="/">Front page</a>' * 4 + "</ul>"
HTML_FRAGMENTS = [
    "<",
    ">",
    "</",
    "p",
    "a ",
    "li",
    "h1",
    "article",
    "form",
    "script",
    "=",
    '"',
    "!--",
    "&#",
    " x",
]
STORY = f"<h1>Big news</h1><p>{FIRST}<p>Yes.<p>{SECOND}</p>"
STORY_TEXT = f"Big news\n{FIRST}\nYes.\n{SECOND}"


@pytest.fixture(scope="module")
def classifier(spark):
    return default_block_classifier(spark)


def extract_texts(spark, classifier, pages: list[str | None]) -> list[str]:
    pages_df = table(
        spark,
        "page_id INT, html STRING, text INT",
        [(*page, 0) for page in enumerate(pages)],
    )
    return [text for _, text in values(extract_main_text(pages_df, classifier))]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a&nbsp;&amp;\n b<br>c</p>d<b>e</b>f", ["a & b c", "def"]),
        (
            "<title>t</title><script>x='</p>'</SCRIPT ><!-- <p>c -->1 < 2 &lt;p&gt;",
            ["1 < 2 <p>"],
        ),
        (
            '<a title="a>b" href=x>link</a><div hidden>no<p>no</div>yes<svg><text>no</text></svg>',
            ["link", "yes"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div></p>d<p class='cut off",
            ["a", "b", "c", "d"],
        ),
        ("<div>" * 5000 + "deep &#" + "9" * 5000 + ";<!-- open", ["deep �"]),
    ],
)
def test_extracts_blocks_from_malformed_html(page, expected):
    assert [block.text for block in extract_text_blocks(page)] == expected


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_produces_normalized_blocks(fragments):
    for block in extract_text_blocks("".join(fragments)):
        assert (
            block.text == " ".join(block.text.split()) != ""
            and 0 <= block.link_density <= 1
        )


def test_decision_tree_learns_two_feature_rule():
    features = np.random.default_rng(0).integers(10, size=(400, 3)).astype(float)
    labels = (features[:, 0] > 4) & (features[:, 2] < 7)
    assert (
        fit_tree(features[:300], labels[:300], 4, 2).predict(features) == labels
    ).all()
    assert fit_tree(features[:0], labels[:0], 4, 2) == Leaf(False)


def test_removes_boilerplate_across_markup_styles(spark, classifier):
    pages = [
        f"<header>Daily Paper{MENU}</header><div class=cookie-banner><p>{make_random_text(4, 25)}</div><main><article>{STORY}"
        f"<div class='ad'>Buy now</div><footer>Share this</footer></article><section id=comments><article><p>{REMARK}"
        f"</article></section></main><aside><p>{make_random_text(5, 40)}</aside><form><label>Your mail</label></form>",
        f"<body class='has-sidebar'><div id=nav>{MENU}</div><div class='post tag-social'>{STORY}</div>"
        f"<div class=commentList><p>{REMARK}</p></div><div class=footer>{make_random_text(6, 20)}</div>",
        f"<form><div class=sidebar-layout><nav>{MENU}</nav><article>{STORY}</article>"
        f"<aside>{REMARK}</aside></div></form>",
        f"<div>{MENU}</div><div>{STORY}</div><div>{MENU}</div><div>All rights reserved by the publisher</div>",
    ]
    assert extract_texts(spark, classifier, pages) == [STORY_TEXT] * 4


def test_preserves_content_with_boilerplate_like_markup(spark, classifier):
    sections = f'<section id="discussion"><h2>Talk</h2><p>{REMARK}</section><section id="related-work"><p>{FIRST}'
    expected_by_page = {
        f'<div class="content-sidebar-wrap"><div class="post">{STORY}</div><div class=sidebar><p>{REMARK}': STORY_TEXT,
        f'<div class="layout-sidebar"><article>{STORY.replace("h1", "h2")}</article></div>': STORY_TEXT,
        f"<article>{STORY}{sections}</section></article>": f"{STORY_TEXT}\nTalk\n{REMARK}\n{FIRST}",
        f"<article><header>{STORY.replace('</h1>', '</h1></header><div class=entry>')}</div></article>": STORY_TEXT,
        f"<div>{STORY}</div><div id=comments><article><p>{REMARK}</article></div>": STORY_TEXT,
    }
    assert extract_texts(spark, classifier, list(expected_by_page)) == list(
        expected_by_page.values()
    )


def test_features_include_word_count_and_link_density_of_block_and_neighbours():
    blocks = extract_text_blocks(
        "<li><a href=x>one two</a><p>one <a href=y>two</a> three four</p><div>one</div>"
    )
    assert [row[: len(SHALLOW_FEATURES)] for row in block_features(blocks)] == [
        (2, 1, 0, 0, 4, 0.25),
        (4, 0.25, 2, 1, 1, 0),
        (1, 0, 4, 0.25, 0, 0),
    ]


def test_edge_case_pages(spark, classifier):
    pages = [
        None,
        "",
        "<html></html>",
        f"<nav>{MENU}</nav><footer>{FIRST}</footer>",
        LONG_TEXT,
        LONG_TEXT,
    ]
    assert extract_texts(spark, classifier, pages) == [
        "",
        "",
        "",
        "",
        LONG_TEXT,
        LONG_TEXT,
    ]
    assert extract_texts(spark, classifier, []) == []


def anonymous(page: str) -> str:
    """Strip class and id attributes and replace semantic elements with divs."""
    generic_html = re.sub(
        "<(/?)(?:article|main|nav|aside|header|footer|section)", r"<\1div", page
    )
    return re.sub(' (?:class|id)="[^"]*"', "", generic_html)


def article(page: str) -> str:
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                for block in blocks
            ),
        )
    )


@pytest.mark.parametrize(
    ("disguise", "least_overlap"), [(str, 0.93), (anonymous, 0.87)]
)
def test_held_out_accuracy(spark, classifier, disguise, least_overlap):
    pages, expected_texts = zip(*example_pages(200, seed=1))
    actual_texts = extract_texts(spark, classifier, [*map(disguise, pages)])
    pairs = [
        (set(actual.split()), set(expected.split()))
        for actual, expected in zip(actual_texts, expected_texts)
    ]
    assert sum(len(a & b) for a, b in pairs) > least_overlap * sum(
        len(a | b) for a, b in pairs
    )


def test_neighbour_features_reduce_errors_without_semantic_markup(classifier):
    pages = [
        (extract_text_blocks(anonymous(page)), text.split("\n"))
        for page, text in example_pages(200, seed=2)
    ]
    features = np.array(
        [row for blocks, _ in pages for row in block_features(blocks)], float
    )
    is_main = np.array(
        [block.text in main_lines for blocks, main_lines in pages for block in blocks]
    )
    n_errors = np.sum(classifier.predict(features) != is_main)
    features[:, 2 : len(SHALLOW_FEATURES)] = 0
    assert np.sum(classifier.predict(features) != is_main) > 1.5 * n_errors


def test_extracts_sample_articles_without_semantic_markup(
    spark, classifier, sample_dir
):
    pages = values(spark.read.parquet(f"{sample_dir}/pages.parquet"), "html")
    assert extract_texts(spark, classifier, [*map(anonymous, pages)]) == [
        *map(article, pages)
    ]


def test_job_extracts_article_text_from_every_sample_page(spark, sample_dir):
    pages = values(spark.read.parquet(f"{sample_dir}/pages.parquet"), "page_id", "html")
    actual = values(jobs.extract_page_texts(spark, sample_dir), "page_id", "text")
    assert actual == [(page_id, article(page)) for page_id, page in pages]
