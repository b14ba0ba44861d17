"""Tests for HTML parsing, BiLSTM gradients and main text extraction on unseen layouts. All pages are synthetic."""

import html
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebell.llm import jobs
from closebell.llm.pages.blocks import block_vectors, parse_blocks
from closebell.llm.pages.layouts import generate_synthetic_pages
from closebell.llm.pages.lstm import BiLstm
from closebell.llm.pages.main_text import extract_main_text, train_block_labeller
from tests.llm.corpus import collect_sorted_by_id, table
from tests.support import get_data_dir

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower town had moved its chairs and tables up the hill."
SECOND = "Nobody could remember a wetter spring, although the miller said that his grandmother had often spoken of one."
ARTICLE_TEMPLATE = f"<h1>High water</h1><p>{FIRST_PARAGRAPH}</p>{{}}<p>{SECOND}</p>"
LINKS = '<ul><li><a href="/">Start</a><li><a href="/a">Weather</a><li><a href="/b">Sport</a></ul>'
COMMENT = "<p>I was there that day and it was much worse than this report makes it sound, believe me.</p>"
ADVERT = "Half-price boots for everyone who orders before the end of the week."
SITE_TEMPLATE = f"<header><h1>Valley Post</h1><nav>{LINKS}</nav></header>{{}}<footer>Since 1900</footer>"

LAYOUTS = [
    f"<header><h1>Valley Post</h1>{LINKS}</header><main><article>{ARTICLE_TEMPLATE.format('')}</article>"
    f'<section id="comments"><article>{COMMENT}</article></section></main><footer>Since 1900</footer>',
    f'<body class="has-sidebar"><div class="cookie-banner">We store cookies.</div><div id="topNav">{LINKS}</div>'
    f'<div class="post-body">{ARTICLE_TEMPLATE.format("")}</div><div class="sidebar">{COMMENT}</div>',
    "<article>"
    + ARTICLE_TEMPLATE.format(
        '<div class="ad-slot">Half-price boots.</div><aside>See also</aside>'
    )
    + "</article>"
    "<form><label>Your name</label><input><button>Send</button></form>",
    f"<div>{LINKS}</div><div>{ARTICLE_TEMPLATE.format('')}</div><div>{LINKS}</div>",
    ARTICLE_TEMPLATE.format(""),
    SITE_TEMPLATE.format(
        f'<article class="post comments-open" title="The hidden cost">{ARTICLE_TEMPLATE.format("")}</article>'
    ),
    SITE_TEMPLATE.format(
        f'<div class="overflow-hidden hidden-xs"><article>{ARTICLE_TEMPLATE.format("")}</article></div>'
    ),
    SITE_TEMPLATE.format(
        f'<div class="content-sidebar-wrap"><main>{ARTICLE_TEMPLATE.format("")}</main><aside>{COMMENT}</aside></div>'
    ),
    SITE_TEMPLATE.format(
        "<article>"
        + ARTICLE_TEMPLATE.format(
            f"<amp-ad>{ADVERT}</amp-ad><ins class=ad>{ADVERT}</ins>"
        )
        + "</article>"
    ),
    '<form id="aspnetForm">'
    + SITE_TEMPLATE.format(
        f"<article>{ARTICLE_TEMPLATE.format('')}</article><label>Name</label>"
    )
    + "</form>",
    "<form>"
    + SITE_TEMPLATE.format(f'<div id="content">{ARTICLE_TEMPLATE.format("")}</div>')
    + "</form>",
    SITE_TEMPLATE.format(
        "<article>"
        + ARTICLE_TEMPLATE.format(f"<form><p>{ADVERT}</p><input></form>")
        + "</article>"
    ),
]


@pytest.fixture(scope="module")
def labeller(spark):
    return train_block_labeller(
        jobs.read_table(spark, get_data_dir("sf0.001"), "pages")
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a <b>b</b>c<br>d\n\t e<p>f</div>g", ["a bc d e", "f", "g"]),
        (
            '<title>t</title><SCRIPT>x="</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">x',
            ["x"],
        ),
        (
            "<p>&lt;b&gt; &amp;amp; &#x1F600;&#10;&copy 1 < 2</p><p>&nbsp;</p>",
            ["<b> &amp; 😀 © 1 < 2"],
        ),
        ("<p>&#" + "9" * 5000 + ";<!-- never closed <p>", ["\ufffd"]),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
        (
            "<p>a<svg><svg/><svg></svg><text>icon</text></svg>b<script>'<script'</script>c",
            ["abc"],
        ),
        (
            '<p>a<span style="display: none">x<span>y</span>z</span>b<i hidden>never closed<p>c',
            ["ab", "c"],
        ),
        (
            '<p>a <span title="a hidden ad" class=comment>b</span> <local-time>c</local-time><img hidden>d',
            ["a b cd"],
        ),
    ],
    ids=[
        "inline",
        "unshown",
        "references",
        "broken",
        "deep",
        "nested",
        "hidden",
        "shown",
    ],
)
def test_parse_blocks_extracts_visible_text(page, texts):
    assert [block.text for block in parse_blocks(page)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = BiLstm(5, width=4, hidden=3)
    network.parameters = {
        name: value.astype(np.float64) for name, value in network.parameters.items()
    }
    lengths = np.array([3, 0, 6, 1])
    features = rng.normal(size=(10, 5))
    labels = rng.integers(0, 2, 10)

    def compute_loss() -> float:
        logits = network.log_odds(features, lengths)
        return np.sum(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(
        features, lengths, labels, np.ones(10)
    ).items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        baseline_loss = compute_loss()
        network.parameters[name] += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3
        ), name
        network.parameters[name] -= perturbation


def test_block_scores_use_bidirectional_context_within_page_only():
    network, lengths = BiLstm(5), np.array([3, 2])
    features = np.random.default_rng(2).normal(size=(5, 5)).astype(np.float32)
    perturbed_features = features.copy()
    perturbed_features[1] += 1
    score_changed = network.log_odds(features, lengths) != network.log_odds(
        perturbed_features, lengths
    )
    assert score_changed.tolist() == [True] * 3 + [False] * 2


def test_extracts_main_text_from_unseen_layouts_and_edge_cases(spark, labeller):
    long_page = f"<nav>{LINKS}</nav><article>{f'<p>{FIRST_PARAGRAPH}' * 5000}</article><footer>End</footer>"
    pages_df = table(
        spark,
        enumerate([*LAYOUTS, None, "", f"<nav>{LINKS}</nav>", long_page]),
        "page_id long, html string",
    )
    rows = collect_sorted_by_id(
        extract_main_text(pages_df.withColumn("text", F.lit(1)), labeller), "page_id"
    )
    expected = [
        *[f"High water\n\n{FIRST_PARAGRAPH}\n\n{SECOND}"] * len(LAYOUTS),
        "",
        "",
        "",
        "\n\n".join([FIRST_PARAGRAPH] * 5000),
    ]
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for text in expected
    ]


def test_accuracy_on_held_out_synthetic_pages(labeller):
    pages = list(generate_synthetic_pages(300, seed=1))
    vectors = block_vectors([block for blocks, _ in pages for block in blocks])
    predictions = (
        labeller.log_odds(vectors, np.array([len(blocks) for blocks, _ in pages])) > 0
    )
    assert (
        np.mean(predictions == np.concatenate([labels for _, labels in pages])) > 0.99
    )


def test_extracts_article_text_from_every_page_of_larger_crawl(spark, labeller):
    for row in extract_main_text(
        jobs.read_table(spark, get_data_dir("sf0.1"), "pages"), labeller
    ).collect():
        fragments = re.split(
            r"</?(?:h1|p)>",
            re.search(r"<article>(.*)</article>", row.html, re.DOTALL)[1],
        )
        blocks = (
            " ".join(html.unescape(re.sub(r"<br?>", "", fragment)).split())
            for fragment in fragments
        )
        assert row.text == "\n\n".join(filter(None, blocks))
