from __future__ import annotations

import html
import re

import numpy as np
import pytest

from shoptrail.llm import queries
from shoptrail.llm.extraction import extract_main_text, train_block_labeller
from shoptrail.llm.html_blocks import split_blocks
from shoptrail.llm.lstm import SequenceLabeller
from tests.llm.support import collect_sorted_by_id, get_test_data_dir, generate_text

ARTICLE = [
    generate_text(1, 6),
    generate_text(2, 70),
    generate_text(3, 3),
    generate_text(4, 45),
    generate_text(5, 90),
]
LINKS = "".join(
    f'<li><a href="/{n}">{generate_text(n, 1)}</a></li>' for n in range(10, 16)
)
# Synthetic page templates for the same article: with semantic tags, with class names, and with neither.
LAYOUTS = [
    """<body class="has-sidebar"><header><h1>Site</h1><nav><ul>{links}</ul></nav></header>
    <div id="cookieNotice"><p>{other}</p><button>OK</button></div>
    <main><article><header><h1>{0}</h1></header><p>{1}<h2>{2}</h2><div class="ad-slot">{other}</div><p>{3}<p>{4}
    <footer>Filed under things</footer></article>
    <section id="comments"><article><p>{other}</p></article><form><label>Name</label><input></form></section></main>
    <aside><h3>More</h3><p>{other}</p></aside><footer><p>{other}</p></footer>""",
    """<div class="top-menu"><ul>{links}</ul></div><div class="wrap"><div class="sidebar"><p>{other}</p></div>
    <div class="entry"><h2>{0}</h2><div>{1}</div><ul><li>{2}</ul><p>{3}</p><p style="display: none">{other}</p>
    <blockquote>{4}</blockquote></div><div class="comment-list"><div><p>{other}</p></div></div></div>
    <div id="footer">&copy; 2020</div>""",
    """<div><ul>{links}</ul></div><div><h1>{0}</h1><p>{1}</p><p>{2}</p><p>{3}</p><p>{4}</p></div>
    <div><h3>Related</h3><ul>{links}</ul></div><div>&copy; 2020 someone, somewhere</div>""",
]


def make_pages_df(spark, html_pages):
    rows = [(page_id, None, page) for page_id, page in enumerate(html_pages)]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def extract_tagged_article(page):
    inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())


@pytest.fixture(scope="module")
def labeller(spark):
    return train_block_labeller(queries.read_table(spark, get_test_data_dir(), "pages"))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a<b>b</b>c<br>d\n\te&nbsp;<p>f", ["abc d e", "f"]),
        (
            "<title>t</title><SCRIPT>x='</p>'</SCRIPT ><style>p{}</style>a<!-- <p>b -->c<svg/>d",
            ["acd"],
        ),
        (
            "<p title='1>2' x=\">\">1 < 2 &amp;amp; &#65;&#x42;&copy &bogus; &#; <3",
            ["1 < 2 &amp; AB© &bogus; &#; <3"],
        ),
        (
            "</div>a</p>b<span class=ad>c<span>d</span></span>e<script>never closed",
            ["a", "b", "c", "d", "e"],
        ),
        ("a<div class='cut", ["a"]),
        ("&#" + "9" * 5_000 + ";", ["\ufffd"]),
        ("<a " * 50_000, []),
        ("<div>" * 50_000 + "deep", ["deep"]),
    ],
    ids=range(8),
)
def test_split_blocks_handles_edge_case_markup(page, texts):
    assert [block.text for block in split_blocks(page)] == texts


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    network = SequenceLabeller(3, hidden=4, dtype=np.float64)
    features = rng.normal(size=(9, 3))
    offsets = np.array([0, 2, 2, 8, 9])
    labels = rng.random(9) < 0.5

    def compute_loss():
        predicted = network.predict(features, offsets)
        return -np.log(np.where(labels, predicted, 1 - predicted)).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(features, offsets, labels), strict=True
    ):
        perturbation = rng.normal(size=parameter.shape) * 1e-7
        loss_before = compute_loss()
        parameter += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(perturbation * gradient), rel=1e-3
        )


def test_labeller_learns_bidirectional_context():
    def make_example(seed):
        features = np.zeros((6 + seed % 5, 2), np.float32)
        features[0, 0], features[-1, 1] = seed % 2, seed // 2 % 2
        return features, np.full(len(features), seed % 4 == 3)

    network = SequenceLabeller(2, hidden=8)
    network.fit([make_example(seed) for seed in range(320)], epochs=15)
    for features, labels in map(make_example, range(20)):
        assert (
            (network.predict(features, np.array([0, len(labels)])) > 0.5) == labels
        ).all()


def test_extracts_article_from_unseen_layouts(spark, labeller):
    html_pages = [
        layout.format(*ARTICLE, links=LINKS, other=generate_text(6, 40))
        for layout in LAYOUTS
    ]
    assert [
        row.text
        for row in collect_sorted_by_id(
            extract_main_text(make_pages_df(spark, html_pages), labeller)
        )
    ] == [" ".join(ARTICLE)] * 3


def test_extracts_plain_text_unless_page_has_article_tag(spark, labeller):
    page_with_article = f"<div>{generate_text(7, 12)}</div><article><p>{ARTICLE[1]}</article><div><p>{generate_text(8, 30)}</div>"
    actual = collect_sorted_by_id(
        extract_main_text(
            make_pages_df(spark, [ARTICLE[1], "<p>Hello world</p>", page_with_article]),
            labeller,
        )
    )
    assert [row.text for row in actual] == [ARTICLE[1], "Hello world", ARTICLE[1]]


def test_empty_pages_yield_empty_text_and_long_pages_are_not_truncated(spark, labeller):
    paragraphs = [generate_text(seed, 12) + " 🙂" for seed in range(20_000)]
    long_page = f"<nav><ul>{LINKS}</ul></nav><article><p>{'<p>'.join(paragraphs)}</article><footer>end</footer>"
    actual = collect_sorted_by_id(
        extract_main_text(
            make_pages_df(spark, [None, "", f"<nav><ul>{LINKS}</ul></nav>", long_page]),
            labeller,
        )
    )
    expected = ("", "", "", " ".join(paragraphs))
    assert [(row.text, row.n_chars) for row in actual] == [
        (text, len(text)) for text in expected
    ]


def test_extracts_exact_text_from_held_out_pages(spark, labeller):
    held_out = queries.read_table(spark, get_test_data_dir("sf0.1"), "pages")
    actual = collect_sorted_by_id(extract_main_text(held_out, labeller))
    assert [row.text for row in actual] == [
        extract_tagged_article(row.html) for row in collect_sorted_by_id(held_out)
    ]


def test_query_returns_article_for_every_page(spark):
    rows = collect_sorted_by_id(
        queries.read_table(spark, get_test_data_dir("sf0.01"), "pages")
    )
    expected = [
        (row.page_id, row.url, extract_tagged_article(row.html)) for row in rows
    ]
    assert [
        tuple(row)[:3]
        for row in collect_sorted_by_id(
            queries.html_extraction(spark, get_test_data_dir("sf0.01"))
        )
    ] == expected
