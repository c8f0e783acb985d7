"""Tests for main-text extraction using hand-written pages, held-out layouts and a brute-force decoder."""

from __future__ import annotations

from itertools import chain, product

import numpy as np
import pytest

from terrace.llm.html.dom import parse_pages
from terrace.llm.html.extraction import (
    decode_hierarchy,
    extract_main_text,
    general_extractor,
    predict_main_texts,
)
from terrace.llm.html.features import node_features
from terrace.llm.html.layouts import generate_training_pages
from terrace.sources.literals import literal_frame
from tests.llm.corpus import to_multiset, generate_text, with_conflicting_columns

# All pages are synthetic.
TITLE = "A title of the day"
FIRST = generate_text(60, 1)
SECOND = generate_text(25, 2)
OTHER = generate_text(45, 3)
ARTICLE_TEXT = f"{TITLE}\n{FIRST}\n{SECOND}"
BODY_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
LINKS_HTML = "".join(f'<li><a href="/{n}">Page {n}</a>' for n in range(5))

PAGES = {
    "semantic": f"""<!DOCTYPE html><head><title>Tab</title><style>p {{}}</style><script>x = "</p>"</script></head>
        <header><h2>Site</h2><nav><ul>{LINKS_HTML}</ul></nav></header><div class="ad">Buy this now.</div>
        <main><article>{BODY_HTML}</article></main><aside><p>{OTHER}</p></aside><footer>&copy; Site</footer>""",
    "named boxes": f"""<div id="cookie-bar">We use cookies. <button>Fine</button></div>
        <div class="topMenu">{LINKS_HTML}</div>
        <div class="wrap has-sidebar"><div class="post">{BODY_HTML}</div><div class="sidebar"><p>{OTHER}</div></div>
        <div id="comments"><div class="comment"><p>{OTHER}</p><p>{OTHER}</p></div></div>""",
    "nameless boxes": f"""<div class="x1"><ul>{LINKS_HTML}</ul></div><div class="x2">{BODY_HTML}</div>
        <div class="x3">All rights reserved. <a href="/">Terms</a></div>""",
    "nameless replies": f"""<div><ul>{LINKS_HTML}</ul></div><div>{BODY_HTML}</div>
        <div><ol><li><span>Ana</span>: {OTHER}<li><span>Bo</span>: {SECOND}</ol></div><div>Site</div>""",
    "linked blocks": f"""<nav>{LINKS_HTML}</nav>
        <article><h1><a href="/">{TITLE}</a></h1><p>{FIRST}<p><a href="/source">{SECOND}</a></article>""",
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{BODY_HTML}<tr><td><a href='/'>Home</a> | <a href='/c'>Mail</a></table>",
    "clutter inside": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p><div class="advert">{OTHER}</div>
        <p hidden>Unseen</p><p>{SECOND}<span style="display: none">Unseen</span></p>
        <div class="share"><a href="/s">Share</a></div><form><label>Your address</label><input></form>
        <section class="comments"><h3>Replies</h3><article><p>{OTHER}</p></article></section></article>""",
    "one large form": f"<form><nav>{LINKS_HTML}</nav><div id='content'>{BODY_HTML}</div><footer>Site</footer><input></form>",
    "unclosed tags": f"<nav>{LINKS_HTML}</nav><article><h1>{TITLE}</h2><p><b>{FIRST}<br><p>{SECOND}</article><footer>Site",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_text(layout):
    assert predict_main_texts([PAGES[layout]], general_extractor()) == [ARTICLE_TEXT]


@pytest.mark.parametrize(
    "frame",
    ["{}", f"<nav>{LINKS_HTML}</nav><main>{{}}</main><aside><p>{OTHER}</aside>"],
    ids=len,
)
@pytest.mark.parametrize(
    "chapter",
    [
        "<h2>{}</h2><p>{}</p><ul><li>{}<ul><li>{}</ul></ul>",
        "<div class='chapter'><div><h1>{}</h1></div><p>{}</p><div class='sect1'><h2>{}</h2><pre>{}</pre></div></div>",
        "<section><h2>{}</h2><p>{}</p><dl><dt>{}<dd><p>{}</dl></section>",
    ],
    ids=["release notes", "book", "manual"],
)
def test_extracts_every_chapter_of_long_document(frame, chapter):
    chapters = [
        (
            generate_text(3, n),
            generate_text(30 * n, n + 10),
            generate_text(4, n + 20),
            generate_text(40, n + 30),
        )
        for n in range(1, 8)
    ]
    page = frame.format(
        f"<h1>{TITLE}</h1>" + "".join(chapter.format(*blocks) for blocks in chapters)
    )
    assert predict_main_texts([page], general_extractor()) == [
        "\n".join([TITLE, *chain.from_iterable(chapters)])
    ]


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<article><p>\n Fish &amp;amp; <i>ch</i>ips,\t&#233;&nbsp;&lt;b&gt;<!-- no --> </p><p> <p>1 < 2</article>"
    assert predict_main_texts([page], general_extractor()) == [
        "Fish &amp; chips, é <b>\n1 < 2"
    ]


def test_accuracy_on_held_out_layouts():
    forest = parse_pages(generate_training_pages(400, first_seed=1_000_000))
    predicted_mask = decode_hierarchy(
        forest, general_extractor().log_odds(node_features(forest))
    )
    assert np.mean((predicted_mask == forest.marked)[forest.chars > 0]) > 0.99


def test_features_do_not_depend_on_other_pages():
    pages = ["", *PAGES.values(), "<p>No headline</p>"]
    per_page_features = np.hstack(
        [node_features(parse_pages([page])) for page in pages]
    )
    assert np.array_equal(node_features(parse_pages(pages)), per_page_features)


@pytest.mark.parametrize("seed", range(10))
def test_decoding_finds_optimal_labels_consistent_with_hierarchy(seed):
    forest = parse_pages(["<div>a<div><p>b<p>c</div></div><p>d"])
    log_odds = np.random.default_rng(seed).normal(size=len(forest.parent))
    all_masks = np.array(list(product([False, True], repeat=len(log_odds))))
    valid_masks = all_masks[(all_masks <= all_masks[:, forest.parent]).all(axis=1)]
    assert np.array_equal(
        decode_hierarchy(forest, log_odds),
        valid_masks[np.argmax(valid_masks @ log_odds)],
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    cases = [
        ((1, None, None), ""),
        ((2, "u", ""), ""),
        ((None, "u", FIRST), FIRST),
        ((3, "u", f"<nav>{LINKS_HTML}</nav><footer>Site</footer>"), ""),
        ((3, "u", f"<nav>{LINKS_HTML}</nav><footer>Site</footer>"), ""),
        ((4, "u", "<div>" * 5000 + f"<article>{BODY_HTML}"), ARTICLE_TEXT),
        (
            (5, "u", f"<article>{BODY_HTML}" + f"<p>{SECOND}" * 20_000),
            ARTICLE_TEXT + f"\n{SECOND}" * 20_000,
        ),
        (
            (
                6,
                "u",
                f"</div></p><![x <?y ><article>{BODY_HTML}</article><script>never closed",
            ),
            ARTICLE_TEXT,
        ),
    ]
    pages_df = literal_frame(
        spark, [row for row, _ in cases], "page_id long, url string, html string"
    )
    pages_df = with_conflicting_columns(pages_df).withColumnRenamed("key", "text")
    actual = extract_main_text(pages_df, general_extractor()).collect()
    assert to_multiset(actual) == to_multiset(
        (page_id, url, text, len(text)) for (page_id, url, _), text in cases
    )
