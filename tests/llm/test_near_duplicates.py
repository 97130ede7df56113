from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import queries
from shoptrail.llm.near_duplicates import NearDuplicateSettings, near_duplicate_classes
from shoptrail.llm.probminhash import (
    shingle,
    compute_signatures,
    similarity,
    similarity_bounds,
)
from tests.llm.support import (
    collect_sorted_by_id,
    make_documents_df,
    get_test_data_dir,
    generate_text,
)


def count_shingles(text, width=5):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def compute_exact_similarity(x, y):
    if x.keys().isdisjoint(y):
        return 0.0
    left, right = np.array([(x[key], y[key]) for key in x | y]).T
    return sum(
        1 / np.maximum(left / x[key], right / y[key]).sum()
        for key in x.keys() & y.keys()
    )


def brute_force_classes(texts):
    shingle_sets, classes = [count_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for left, right in combinations(range(len(texts)), 2):
        if (
            classes[left] != classes[right]
            and compute_exact_similarity(shingle_sets[left], shingle_sets[right])
            >= 0.8 - 1e-9
        ):
            low, high = sorted((classes[left], classes[right]))
            classes = [low if label == high else label for label in classes]
    return classes


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def repetitive_texts():
    rng = random.Random(0)
    return [
        " ".join(rng.choices("abcdefgh", [rng.random() ** 3 for _ in range(8)], k=40))
        for _ in range(12)
    ]


def test_similarity_matches_definition_and_respects_upper_bound(repetitive_texts):
    shingle_sets = shingle(pa.array(repetitive_texts), 2)
    bounds = similarity_bounds(shingle_sets)
    for left, right in combinations(range(len(shingle_sets)), 2):
        expected = compute_exact_similarity(
            *(count_shingles(repetitive_texts[i], 2) for i in (left, right))
        )
        assert similarity(shingle_sets[left], shingle_sets[right]) == pytest.approx(
            expected
        )
        assert expected <= bounds[left, right] + 1e-12


def test_signature_collision_rate_approximates_weighted_similarity(repetitive_texts):
    shingle_sets = shingle(pa.array(repetitive_texts), 1)
    signatures = compute_signatures(shingle_sets, 4096)
    for left, right in combinations(range(len(shingle_sets)), 2):
        assert np.mean(signatures[left] == signatures[right]) == pytest.approx(
            similarity(shingle_sets[left], shingle_sets[right]), abs=0.03
        )


def test_signatures_are_independent_of_batching():
    texts = [generate_text(seed, 1 + 7 * seed) for seed in range(150)]
    batch_signatures = compute_signatures(shingle(pa.array(texts), 5), 192)
    for i in (0, 1, 149):
        assert (
            compute_signatures(shingle(pa.array([texts[i]]), 5), 192)[0]
            == batch_signatures[i]
        ).all()


@pytest.mark.parametrize("block_documents", [512, 7])
def test_classes_equal_brute_force_for_large_clusters_chains_and_boilerplate(
    spark, block_documents
):
    original = generate_text(1, 120)
    boilerplate = generate_text(2, 70)
    chain = [generate_text(3, 150)]
    for step in range(15):
        chain.append(apply_random_edits(chain[-1], step, 3))
    threshold_words = [f"w{i}" for i in range(14)]
    texts = [
        *(apply_random_edits(original, seed, 1 + seed % 4) for seed in range(100)),
        *[apply_random_edits(original, 0, 1)] * 40,
        *(
            f"{boilerplate} {generate_text(seed, 6 + seed % 30)}"
            for seed in range(200, 260)
        ),
        *reversed(chain),
        *(" ".join(threshold_words[:num_words]) for num_words in (14, 12, 10)),
        *(None, None, "", " ", "two words", "Two\nWORDS", "two more"),
    ]
    actual = near_duplicate_classes(
        make_documents_df(spark, texts),
        NearDuplicateSettings(block_documents=block_documents),
    )
    assert [tuple(row) for row in collect_sorted_by_id(actual)] == list(
        enumerate(brute_force_classes(texts))
    )


def test_query_equals_brute_force_on_generated_documents(spark):
    rows = collect_sorted_by_id(
        queries.read_table(spark, get_test_data_dir(), "documents")
    )
    classes = [rows[i].doc_id for i in brute_force_classes([row.text for row in rows])]
    expected = [
        (row.doc_id, class_id, row.doc_id == class_id)
        for row, class_id in zip(rows, classes, strict=True)
    ]
    assert [
        tuple(row)
        for row in collect_sorted_by_id(
            queries.minhash_near_dedup(spark, get_test_data_dir())
        )
    ] == expected
