"""Tests for HTML block parsing, tree CRF marginals and main-text extraction on held-out pages."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import LONG_TEXT, with_conflicting_columns
from tests.rows import frame, collect_sorted_rows
from tunetrail.llm.corpus import read_table
from tunetrail.llm.dom import parse_blocks
from tunetrail.llm.extraction import extract_main_text, fit_extractor, starter_extractor
from tunetrail.llm.page_examples import generate_synthetic_pages
from tunetrail.llm.queries import main_texts
from tunetrail.llm.tree_crf import Forest, compute_marginals

SENTENCE = "The band played until the last train had left, and nobody in the hall seemed to mind."
HTML_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <b> </b> <li> <td> <br/> </body> x &amp; </h1>".split()


def extract_page_text(page: str) -> str:
    return "\n".join(
        text
        for text, probability in starter_extractor().blocks([page])[0]
        if probability >= 0.5
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f", ["a bc d", "e", "f"]),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x41;&nbsp;&unknown;",
            ["<b> &amp; éA &unknown;"],
        ),
        (
            "<title>t</title><script>'</p><p>x'</script><style>p{}</style>a<!-- <p>c -->b",
            ["ab"],
        ),
        (
            "<div>a<div hidden><p>x</div><span style='display: none'>y</span>b</div>",
            ["ab"],
        ),
        ("<b>a<p>b</b>c</p>d</i></div>", ["a", "bc", "d"]),
        (
            "<ul><li>a<li>b<ul><li>c</ul><li>d</ul><h2>e</h3>f",
            ["a", "b", "c", "d", "e", "f"],
        ),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A �"]),
    ],
    ids=range(7),
)
def test_parse_blocks_handles_malformed_html(page: str, blocks: list[str]):
    assert [node.text for node in parse_blocks(page) if node.text] == blocks


@settings(max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parse_blocks_preserves_text_for_any_nesting(fragments: list[str]):
    expected = "".join(
        html.unescape(fragment) for fragment in fragments if fragment[0] != "<"
    )
    assert "".join(node.text for node in parse_blocks("".join(fragments))) == expected


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    forest = Forest(
        np.array([0, 0, 0, 1, 1, 5, 5]),
        np.array([0, 1, 1, 2, 2, 0, 1]),
        rng.integers(2, size=7),
    )
    features = rng.integers(6, size=(7, 2))
    weights = {"features": rng.normal(size=(6, 3)), "edges": rng.normal(size=(2, 3, 3))}

    states = np.array(list(product(range(3), repeat=7)))
    node_scores = weights["features"][features].sum(axis=1)[np.arange(7), states]
    edge_scores = weights["edges"][forest.kinds, states[:, forest.parents], states] * (
        forest.depths > 0
    )
    unnormalized_probs = np.exp((node_scores + edge_scores).sum(axis=1))
    expected = np.tensordot(
        unnormalized_probs / unnormalized_probs.sum(), np.eye(3)[states], 1
    )
    assert compute_marginals(weights, forest, features)[0] == pytest.approx(expected)


def test_removes_boilerplate_around_article():
    page = f"""<body class="with-sidebar"><div class="cookieNotice">We use cookies. <button>OK</button></div>
        <header><h1>The Daily Tune</h1><nav><a href="/">Home</a> <a href="/news">News</a></nav></header>
        <main><article><header><h1>Late show</h1></header><p>{SENTENCE}</p>
        <div class="ad-slot">Buy new strings today</div><h2>Encore</h2><ul><li>Two songs</li></ul>
        <p>See <a href="/more">the set list</a> for more.</p><form><label>Your mail</label><input></form></article>
        <section id="comments"><article><p>{SENTENCE * 9}</p></article></section></main>
        <aside><p>{SENTENCE * 3}</p></aside><footer>All rights reserved</footer>"""
    assert (
        extract_page_text(page)
        == f"Late show\n{SENTENCE}\nEncore\nTwo songs\nSee the set list for more."
    )


def test_keeps_content_with_boilerplate_like_class_or_id():
    page = f"""<nav><a href="/">Home</a></nav><div class="content-sidebar-wrap"><main><h1>Late show</h1>
        <p>{SENTENCE}</p><h2 id="related-work">Related work</h2><p>{SENTENCE}</p></main>
        <aside>More news</aside></div><footer>{SENTENCE}</footer>"""
    assert extract_page_text(page) == f"Late show\n{SENTENCE}\nRelated work\n{SENTENCE}"


def test_exact_match_rate_on_held_out_layouts():
    pages = generate_synthetic_pages(300, seed=7)
    assert sum(extract_page_text(page) == text for page, text in pages) > 0.93 * len(
        pages
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = collect_sorted_rows(
        read_table(spark, sample_dir, "pages"), "page_id", "html"
    )
    expected = [(page_id, extract_article_text(page)) for page_id, page in pages]
    assert (
        collect_sorted_rows(main_texts(spark, sample_dir), "page_id", "text")
        == expected
    )


def test_handles_edge_case_pages(spark):
    expected = {
        None: "",
        "": "",
        "<nav><a href=x>Home</a></nav>": "",
        "<article>x": "x",
        f"<article><p>{LONG_TEXT}</article>": LONG_TEXT,
        f"{'<div>' * 3000}<article><p>{SENTENCE}": SENTENCE,
    }
    pages_df = with_conflicting_columns(
        frame(spark, "html string", [(page,) for page in [*expected, *expected]]),
        "text",
    )
    extracted = collect_sorted_rows(
        extract_main_text(pages_df, starter_extractor()), "html", "text"
    )
    assert len(extracted) == 2 * len(expected) and set(extracted) == set(
        expected.items()
    )
    assert extract_main_text(pages_df.limit(0), starter_extractor()).isEmpty()


def test_fit_extractor_learns_custom_layout_from_labelled_pages(spark):
    rows = [
        (
            f"<article><p>teaser {n}</article><aside><p>{SENTENCE} {n}</aside>",
            f"{SENTENCE} {n}",
        )
        for n in range(20)
    ]
    training_df = frame(
        spark, "html string, text string", [*rows, (None, "x"), ("", "")]
    )
    assert collect_sorted_rows(
        extract_main_text(frame(spark, "html string", rows), fit_extractor(training_df))
    ) == sorted(rows)
    with pytest.raises(ValueError):
        fit_extractor(training_df.limit(0))
