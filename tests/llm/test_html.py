import html
import random
import re
import time

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedbrief.llm.html.blocks import split_blocks, vectorize
from feedbrief.llm.html.examples import SyntheticPage
from feedbrief.llm.html.extraction import (
    fit_block_labeller,
    extract_main_texts,
    train_labeller,
)
from feedbrief.llm.html.network import BiLstm
from feedbrief.llm.queries import page_main_text
from tests.llm import layouts
from tests.llm.support import generate_prose, words
from tests.support import create_df, collect_rows, read_table_rows

# Synthetic test page.
NEWS_PAGE = """<!DOCTYPE html><html><head><title>Harbour Post</title><style>p > b {color: red}</style></head>
<body class="has-sidebar"><header><h1>Harbour Post</h1>
<nav><a href="/">Home</a> <a href="/a?x=1>2">World</a></nav></header>
<div id="cookieNotice">We use cookies to improve your experience on this site. Please accept them.</div>
<main><ARTICLE><header><h1>Tides &amp; times</h1></header>
<p>The harbour   reopened on <b>Mon</b>day,
after the <a href="/storm">storm</a>&nbsp;had passed.<script>document.write("<p>no</p>")</script>
<div class="ad-slot">Buy a boat today and save a great deal of money.</div>
<h2>What next?</h2><ul><li>Repairs<li>A new pier for &#8364;2 million</ul><!-- <p>draft</p> -->
<aside><p>Did you know that the harbour is older than the town that surrounds it?</p></aside><p>1 < 2.</p>
<form><label>Your address</label><input name="mail"><button>Subscribe</button></form>
<section class="comments"><article><p>I was there and it was not that bad at all, believe me.</p></article></section>
</ARTICLE></main><aside><h3>Popular</h3><a href="/x">Ten piers to see</a></aside><footer>&copy; Harbour Post</footer>"""


@pytest.fixture(scope="module")
def labeller():
    return train_labeller()


def test_removes_all_boilerplate_types(labeller):
    assert extract_main_texts([NEWS_PAGE, "", "<nav><a>Home</a></nav>"], labeller) == [
        "Tides & times\nThe harbour reopened on Monday, after the storm had passed.\n"
        "What next?\nRepairs\nA new pier for €2 million\n1 < 2.",
        "",
        "",
    ]


def test_extracts_wrapped_articles_without_splitting_on_inline_controls(labeller):
    article = '<article><p>One <button>Share</button>two <svg><text>x</text></svg>three<span class="ad">Buy</span>.'
    pages = [
        f"<form><nav><a>Home</a></nav>{article}",
        f'<div class="content-sidebar-wrap">{article}',
        f"<aside>{article}",
    ]
    assert extract_main_texts(pages, labeller) == [
        "One two three.",
        "One two three.",
        "",
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<article>{headline}{body}</article><section>{teasers}</section>",
        "<div>{teasers}</div><article>{headline}{body}</article>",
        "<form><div role='main'>{headline}{body}</div></form>",
        "<form id='page'><div id='content'>{headline}{body}</div></form>",
        "<div class='page comments-open'><article>{headline}{body}</article></div>",
        "<div class='post'><div class='entry-header'>{headline}</div>{body}</div>",
        "<main><header>{headline}</header>{body}</main>",
        "<div id='main'><div class='main-header'><h1>Harbour Post</h1></div><article>{headline}{body}</article></div>",
        "<article>{headline}{body}<form><div class='content'>Tell us what you think.</div></form></article>",
        "<article>{headline}{body}</article><form class='newsletter'><div class='content'>Sign up.</div></form>",
        "<article>{headline}{body}<p style='VISIBILITY: hidden'>Not shown.</p></article>",
    ],
)
def test_extracts_only_article_from_common_layouts(labeller, layout):
    paragraphs = [generate_prose(random.Random(seed), 4) for seed in range(3)]
    page = "<nav><a>Home</a> <a>World</a></nav>" + layout.format(
        headline="<h1>Tides and times</h1>",
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        teasers="<article><h3><a href='/piers'>Ten piers to see</a></h3></article>" * 3,
    )
    assert extract_main_texts([page], labeller) == [
        "\n".join(["Tides and times", *paragraphs])
    ]


def test_preserves_text_only_pages(labeller):
    text = generate_prose(random.Random(0), 3)
    pages = [
        text,
        f"<p>{text}",
        f"<div>{text}</div>",
        "<html><body><p>Hello, world</p></body></html>",
        "<article>Hi</article>",
    ]
    assert extract_main_texts(pages, labeller) == [
        text,
        text,
        text,
        "Hello, world",
        "Hi",
    ]


def test_long_article_is_not_truncated(labeller):
    paragraphs = [generate_prose(random.Random(i), 1 + i % 3) for i in range(5000)]
    page = (
        "<nav><a>Home</a></nav><article><p>"
        + "<p>".join(paragraphs)
        + "</article><footer>Imprint</footer>"
    )
    assert extract_main_texts([page], labeller) == ["\n".join(paragraphs)]


@pytest.mark.parametrize("naming, least_exact", [(0, 0.98), (1, 0.98), (2, 0.9)])
def test_accuracy_on_held_out_layouts_with_named_and_unnamed_elements(
    labeller, naming, least_exact
):
    vocabulary = words(random.Random(1), 5000)
    pages = [SyntheticPage(vocabulary, 30_000 + 3 * i + naming) for i in range(100)]
    extracted = extract_main_texts([page.html for page in pages], labeller)
    assert (
        np.mean(
            [
                text == "\n".join(page.main_blocks)
                for text, page in zip(extracted, pages)
            ]
        )
        >= least_exact
    )


def test_accuracy_on_held_out_layouts_with_misleading_and_missing_names(labeller):
    pages = [
        SyntheticPage(words(random.Random(1), 500), 30_000 + i, deceptive=True)
        for i in range(300)
    ]
    extracted = extract_main_texts([page.html for page in pages], labeller)
    assert (
        np.mean(
            [
                text == "\n".join(page.main_blocks)
                for text, page in zip(extracted, pages)
            ]
        )
        >= 0.92
    )


@pytest.mark.parametrize(
    "pages, least_exact",
    [
        (layouts.MISLEADING_LAYOUTS, 1),
        (layouts.COMMON_LAYOUTS, 0.7),
        (layouts.HELD_OUT_LAYOUTS, 0.7),
    ],
)
def test_accuracy_on_hand_written_pages(labeller, pages, least_exact):
    extracted = extract_main_texts(
        [page.format(*layouts.MAIN_BLOCKS) for page in pages], labeller
    )
    assert (
        all(extracted)
        and np.mean([text == "\n".join(layouts.MAIN_BLOCKS) for text in extracted])
        >= least_exact
    )


def test_training_examples_are_capped_at_max_page_blocks(spark, monkeypatch):
    monkeypatch.setattr(
        "feedbrief.llm.html.extraction.train_labeller", lambda examples, *_: examples
    )
    page = (
        "<nav><a>Home</a></nav><article>"
        + f"<p>{generate_prose(random.Random(0), 4)}" * 1000
        + "</article><footer>Imprint"
    )
    examples = fit_block_labeller(
        create_df(spark, "page_id long, html string", [(1, page)]), max_page_blocks=6
    )
    assert [labels.tolist() for _, labels in examples] == [[0, 1, 1, 1, 1, 0]]


def test_extracts_exact_article_text_from_sample_pages(spark, sample):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split(r"<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_table_rows(sample, "pages")
    }
    assert {
        row["page_id"]: row["text"]
        for row in collect_rows(page_main_text(spark, sample))
    } == expected


@given(st.lists(st.sampled_from([*'<>/=" &#xpa', "li", "script", "!--", "9" * 5000])))
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    blocks = split_blocks("".join(fragments))
    assert all(block.text and block.text == block.text.strip() for block in blocks)
    assert np.isfinite(vectorize(blocks)).all()


@pytest.mark.parametrize(
    "piece", ["<div>", "<a b='", "</x><b>", "<!--", "<script>", "<p><b>x", "<"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    split_blocks(piece * 100_000)
    assert time.process_time() - start_time < 10


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(
        {
            name: w.astype(float)
            for name, w in BiLstm.untrained(3, rng, 4, 2).weights.items()
        }
    )
    features = rng.normal(size=(8, 3))
    lengths = np.array([2, 0, 5, 1])
    labels = np.array([1, 0, 0, 1, np.nan, 1, 0, 1])

    def compute_loss():
        probs = network.probabilities(network.embed(features), lengths)
        return -np.nansum(
            labels * np.log(probs) + (1 - labels) * np.log(1 - probs)
        ) / len(labels)

    for name, gradient in network.gradients(features, lengths, labels).items():
        base_loss = compute_loss()
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        network.weights[name] += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        network.weights[name] -= perturbation


def test_bilstm_matches_unbatched_reference_lstm():
    def iter_hidden_states(embeddings, direction):
        hidden = cell = np.zeros(2)
        for x in embeddings:
            gates = (
                x @ weights[f"{direction}_input"]
                + hidden @ weights[f"{direction}_state"]
                + weights[f"{direction}_bias"]
            )
            input_gate, forget_gate, output_gate = 1 / (
                1 + np.exp(-gates[:6].reshape(3, 2))
            )
            cell = input_gate * np.tanh(gates[6:]) + forget_gate * cell
            yield (hidden := output_gate * np.tanh(cell))

    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 1])
    expected = []
    network = BiLstm.untrained(3, rng, 4, 2)
    features = rng.normal(size=(8, 3))
    weights = network.weights
    for seq in np.split(np.tanh(features @ weights["embed"]), np.cumsum(lengths)[:-1]):
        concatenated = np.hstack(
            [
                seq,
                list(iter_hidden_states(seq, "forward")),
                list(iter_hidden_states(seq[::-1], "backward"))[::-1],
            ]
        )
        expected += list(1 / (1 + np.exp(-concatenated @ weights["output"])))
    assert network.probabilities(network.embed(features), lengths) == pytest.approx(
        expected
    )
