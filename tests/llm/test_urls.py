from __future__ import annotations

import random

import pytest

from shoptrail.llm.urls import ALLOW, BLOCK, Rule, UrlClassifier, classify_urls
from tests.llm.support import collect_sorted_by_id, generate_text

TOPICS = {
    True: ("casino", "poker", "pills", "jackpot"),
    False: ("library", "garden", "recipes", "science"),
}
LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def made_up_url(seed):
    """Generate a labelled URL whose host or path contains a random word concatenated with a topic keyword."""
    rng = random.Random(seed)
    blocked = rng.random() < 0.2
    parts = [
        generate_text(seed, 1) + rng.choice(TOPICS[blocked]),
        generate_text(seed + 10_000, 1),
    ]
    rng.shuffle(parts)
    return f"https://{parts[0]}.example/{parts[1]}/{seed}", blocked


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [*map(made_up_url, range(600)), (None, True), ("https://a.example/", None)]
    return UrlClassifier.train(
        spark.createDataFrame(rows, LABELLED_URLS_SCHEMA), max_examples_per_class=300
    )


def test_classifies_held_out_urls_by_ngrams(spark, classifier):
    urls, labels = zip(*map(made_up_url, range(1_000, 1_400)), strict=True)
    predictions = collect_sorted_by_id(
        classify_urls(make_pages_df(spark, urls), classifier)
    )
    assert sum(
        (row.verdict == BLOCK) == label
        for row, label in zip(predictions, labels, strict=True)
    ) >= 0.97 * len(urls)


def test_longest_matching_rule_overrides_classifier(spark, classifier):
    rules = [
        Rule(ALLOW, "org"),
        Rule(BLOCK, "example.org", "/es/"),
        Rule(ALLOW, "tie.net"),
        Rule(BLOCK, "tie.net"),
    ]
    cases = {
        "HTTP://Casino.Example.ORG/Poker?x=/es/": (
            "casino.example.org",
            "/Poker",
            "org/",
            ALLOW,
        ),
        "https://library.example.org/es/garden#top": (
            "library.example.org",
            "/es/garden",
            "example.org/es/",
            BLOCK,
        ),
        "https://example.org/es/": ("example.org", "/es/", "example.org/es/", BLOCK),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "https://tie.net/": ("tie.net", "/", "tie.net/", BLOCK),
        "https://casino.org?x=/": ("casino.org", "", None, BLOCK),
        "https://casino.borg/poker": ("casino.borg", "/poker", None, BLOCK),
        "a/b://Élibrary.org:80/x://y\ngarden": (
            "Élibrary.org:80",
            "/x://y\ngarden",
            None,
            ALLOW,
        ),
    }
    predictions = collect_sorted_by_id(
        classify_urls(make_pages_df(spark, cases), classifier, rules)
    )
    assert [tuple(row)[1:5] for row in predictions] == list(cases.values())


def test_classifier_without_training_data_allows_edge_case_urls(spark):
    urls = [
        None,
        "",
        "no-scheme.example/x",
        "://",
        "https://a.example/" + "x" * 300_000,
    ]
    predictions = collect_sorted_by_id(
        classify_urls(
            make_pages_df(spark, urls),
            UrlClassifier.train(spark.createDataFrame([], LABELLED_URLS_SCHEMA)),
        )
    )
    expected = [*[("", 0, ALLOW)] * 4, ("a.example", 300_001, ALLOW)]
    assert [(row.host, len(row.path), row.verdict) for row in predictions] == expected
