"""Tests for main text extraction: parsing, boosting, decoding and accuracy on held-out synthetic pages."""

import random
import time
from itertools import groupby, product

import numpy as np
import pytest

from plotveil.llm.extraction.boosting import fit_trees
from plotveil.llm.extraction.dom import Forest
from plotveil.llm.extraction.main_text import (
    choose_nodes,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
)
from plotveil.llm.frames import create_local_df
from tests.llm.support import (
    conflicting_columns_preserved,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
)

# Tags for the article, menu, sidebar, comments and footer in each of three markup styles.
BOILERPLATE_MARKUP = {
    "elements": ["article", "nav", "aside", 'section id="comments"', "footer"],
    "classes": [
        f'div class="{name}"' for name in "post topMenu side-bar replies foot".split()
    ],
    "none": ["div"] * 5,
}


def page(rng, markup):
    """Generate a synthetic page and return its HTML and expected main text."""

    def generate_paragraphs(n, min_words, max_words):
        return [generate_text(rng, rng.randint(min_words, max_words)) for _ in range(n)]

    def generate_links():
        items = (
            f'<li><a href="/x">{text}</a>'
            for text in generate_paragraphs(rng.randint(3, 8), 1, 3)
        )
        return f"<ul>{''.join(items)}</ul>"

    title = generate_text(rng, 5)
    texts = generate_paragraphs(rng.randint(4, 9), 20, 120)
    body = [f"<p>{text}</p>" for text in texts]
    if markup != "none":
        advert = f'<div class="ad"><p>{generate_text(rng, 30)}</p></div>'
        body.insert(rng.randrange(len(body)), advert)
    replies = generate_paragraphs(rng.randint(0, 5), 3, 40)
    comments = "".join(f"<div><p>{text}</p></div>" for text in replies)
    contents = [
        f"<h1>{title}</h1>{''.join(body)}",
        generate_links(),
        generate_links(),
        comments,
        generate_text(rng, 8),
    ]
    article, menu, sidebar, comments, footer = (
        f"<{tag}>{content}</{tag.split()[0]}>"
        for tag, content in zip(BOILERPLATE_MARKUP[markup], contents)
    )
    middle = "".join(rng.sample([article + comments, sidebar], 2))
    html = f"<html><title>{title}</title><body>{menu}<div>{middle}</div>{footer}</body></html>"
    return html, "\n".join([title, *texts])


def pages(spark, seed, n, markups):
    rng = random.Random(seed)
    rows = [page(rng, rng.choice(markups)) for _ in range(n)]
    return create_local_df(spark, rows, "html string, answer string")


def exact_match_rate(df, model):
    return np.mean(
        [row.text == row.answer for row in extract_main_text(df, model).collect()]
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(pages(spark, 0, 200, ["elements", "classes"]))


@pytest.mark.parametrize(
    "html, lines",
    [
        ("<p>a <b>b</b>c\n\t d<br>e<p>f</p>g", ["a bc d e", "f", "g"]),
        (
            "<P title='>'>&lt;p&gt; &amp;amp; &#x41;&#66;&eacute;&nbsp;x",
            ["<p> &amp; ABé x"],
        ),
        ('a<script>"</p><p>"</script ><style>p{}</style><!-- <p>x --><!-->b', ["ab"]),
        ("<?xml?><!DOCTYPE html><head><title>t</title>1 < 2 <3", ["1 < 2 <3"]),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul></div></b>d<hr>e",
            ["a", "b", "c", "d", "e"],
        ),
        ("<b><p>a</b>b</p><table><tr><td>c<td>d<tr><td>e", ["ab", "c", "d", "e"]),
        ("a&#" + "9" * 5000 + ";<script>never closed", ["a\ufffd"]),
    ],
)
def test_parses_html_into_text_blocks(html, lines):
    forest = Forest([html])
    assert [
        forest.line(nodes) for _, nodes in groupby(forest.text, forest.block.get)
    ] == lines


def test_implied_end_tags_keep_siblings_at_same_depth():
    forest = Forest(["<div><p>a<p>b<ul><li>c<li>d</ul></div>", "e"])
    assert [forest.depth[node] for node in forest.text] == [3, 3, 4, 4, 1]
    assert forest.subtree_sum(forest.chars)[forest.roots].tolist() == [4, 1]


@pytest.mark.parametrize(
    "piece", ["<div>x", "<b></p>", "<a b='", "<!--", "<script ", "</i>", "<"]
)
def test_pathological_html_is_processed_in_linear_time(model, piece):
    start = time.process_time()
    predict_main_texts([piece * 50_000], model)
    assert time.process_time() - start < 5


def test_boosting_learns_xor():
    features = np.random.default_rng(0).random((3, 6000), np.float32)
    targets = (features[0] > 0.3) ^ (features[1] > 0.6)
    trees = fit_trees(
        features[:, :1500], targets[:1500], np.ones(1500), n_trees=20, depth=3
    )
    assert ((trees.log_odds(features[:, 1500:]) > 0) == targets[1500:]).mean() > 0.96


def test_decoding_finds_optimal_consistent_node_selection():
    rng = np.random.default_rng(1)
    for _ in range(100):
        parents = np.array([0, *(rng.integers(node) for node in range(1, 8))])
        log_odds = rng.normal(size=8)
        masks = map(np.array, product([False, True], repeat=8))
        valid_masks = (mask for mask in masks if mask[parents[mask]].all())
        assert (
            choose_nodes(parents, log_odds) == max(valid_masks, key=log_odds.dot)
        ).all()


@pytest.mark.parametrize(
    "markup, share", [("elements", 1), ("classes", 1), ("none", 0.9)]
)
def test_extracts_held_out_pages_with_and_without_semantic_markup(
    spark, model, markup, share
):
    assert exact_match_rate(pages(spark, 1, 100, [markup]), model) >= share


def test_semantic_markup_takes_precedence_on_unseen_layouts(model):
    long_text = generate_text(random.Random(5), 400)
    article = (
        '<article class="post has-comments"><h2 id="related-work">A</h2><ul><li>b<li>c</ul>'
        '<table><tr><td><a href="/">d</a></table><p>e <button>Share</button> f<p hidden>g</article>'
    )
    boilerplate = f'<aside><p>{long_text}</aside><article class="comment"><p>{long_text}</article>'
    assert predict_main_texts([article + boilerplate], model) == ["A\nb\nc\nd\ne f"]


def test_trains_on_ground_truth_instead_of_markup_labels(spark):
    model = fit_extractor(
        pages(spark, 2, 100, ["none"]), answer_column="answer", sample_pages=60
    )
    assert exact_match_rate(pages(spark, 3, 100, ["none"]), model) >= 0.95


def test_handles_null_empty_and_very_long_pages(spark, model):
    rng = random.Random(4)
    texts = [generate_text(rng, 40) for _ in range(10_000)]
    long_html = f"<nav><a>home</a></nav><article><p>{'<p>'.join(texts)}</article><footer>end</footer>"
    htmls = [None, "", "<script>x</script>", long_html, long_html]
    df = add_conflicting_columns(
        create_local_df(spark, zip(htmls), "html string"), "text"
    )
    extracted_df = extract_main_text(df, model)
    rows = extracted_df.collect()
    assert [row.text for row in rows] == ["", "", "", *["\n".join(texts)] * 2]
    assert conflicting_columns_preserved(rows) and "Exchange" not in get_physical_plan(
        extracted_df
    )


@pytest.mark.parametrize(
    "htmls, texts",
    [
        ([], []),
        ([None, ""], ["", ""]),
        (["<nav>menu</nav><p>Only page.</p>"], ["Only page."]),
    ],
)
def test_fits_on_empty_or_minimal_input(spark, htmls, texts):
    df = create_local_df(spark, zip(htmls), "html string")
    assert [
        row.text for row in extract_main_text(df, fit_extractor(df)).collect()
    ] == texts
