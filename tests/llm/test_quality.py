from __future__ import annotations

import duckdb
import numpy as np
import pytest

from shoptrail.llm import queries
from shoptrail.llm.isolation_forest import IsolationForest
from shoptrail.llm.quality import evaluate_quality, compute_rule_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    get_test_data_dir,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def assert_equals_sql(result_df, docs_df):
    connection = duckdb.connect()
    connection.register("documents", docs_df.toArrow())
    expected = connection.sql(queries.RULE_STATISTICS_SQL)
    assert [
        tuple(row) for row in collect_sorted_by_id(result_df.select(expected.columns))
    ] == sorted(expected.fetchall())


def test_rule_statistics_match_hand_computed_values(spark):
    (row,) = compute_rule_statistics(
        make_documents_df(spark, ["a b ç\n \na b ç\n \nGO GO, #1 #1\na b ç\r"])
    ).collect()
    assert row.asDict() == {
        "doc_id": 0,
        "n_words": 13,
        "word_chars": 18,
        "n_symbols": 2,
        "n_dup_lines": 1,
        "n_repeat_words": 9,
        "n_lines": 4,
        "n_marks": 3,
        "n_upper_words": 2,
        "n_plain_words": 11,
        "n_doubled_words": 1,
    }


def test_base_rules_handle_edge_cases_and_boundaries_without_labels(spark):
    distinct_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        distinct_words[:49],
        distinct_words,
        distinct_words[:25] + ["r"] * 25,
        distinct_words[:25] + ["r"] * 26,
    ]
    docs_df = make_documents_df(
        spark,
        [
            *map(" ".join, boundary_cases),
            "a b",
            "c a b c",
            *EDGE_CASE_TEXTS,
            generate_text(1, 150_000),
        ],
    )
    result_df = evaluate_quality(
        docs_df, spark.createDataFrame([(1, None), (None, 0)], LABELS_SCHEMA)
    )
    assert_equals_sql(result_df, docs_df)
    assert [row.kept for row in collect_sorted_by_id(result_df)][:4] == [
        False,
        True,
        True,
        False,
    ]
    assert result_df.filter("kept = base_failed").isEmpty()


def test_isolation_forest_scores_outliers_above_inliers():
    rng = np.random.default_rng(0)
    forest = IsolationForest.fit(rng.normal(size=(2_000, 3)), trees=100)
    inlier_p95 = np.quantile(forest.score(rng.normal(size=(500, 3))), 0.95)
    assert forest.score(np.array([[9.0, 0, 0], [0, -6, 6]])).min() > inlier_p95
    assert IsolationForest.fit(np.ones((50, 2)), trees=3).score(
        np.ones((1, 2))
    ) == pytest.approx(0.5)


def test_threshold_is_calibrated_on_lowest_label_per_document(spark):
    uppercase_texts = [
        generate_text(seed, 200).upper().replace(" ", "!! ") for seed in (1, 2)
    ]
    docs_df = make_documents_df(
        spark, [generate_text(seed, 200) for seed in range(40)] + uppercase_texts
    )
    positive_labels = [(doc_id, 1) for doc_id in range(41)]
    assert all(
        row.kept
        for row in evaluate_quality(
            docs_df, spark.createDataFrame(positive_labels, LABELS_SCHEMA)
        ).collect()
    )
    result_df = evaluate_quality(
        docs_df, spark.createDataFrame([*positive_labels, (40, 0)], LABELS_SCHEMA)
    )
    assert [row.doc_id for row in collect_sorted_by_id(result_df) if not row.kept] == [
        40,
        41,
    ]


def test_predictions_match_held_out_labels(spark):
    docs_df, labels_df = (
        queries.read_table(spark, get_test_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    result_df = evaluate_quality(docs_df, labels_df.filter("doc_id % 2 = 0")).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    rows = result_df.filter("NOT base_failed").collect()
    pass_rates = [
        np.mean([row.kept for row in rows if row.quality == quality])
        for quality in (0, 1)
    ]
    assert pass_rates[0] <= 0.03 and pass_rates[1] >= 0.99, pass_rates


def test_quality_rules_query_matches_sql(spark):
    data_dir = get_test_data_dir("sf0.01")
    assert_equals_sql(
        queries.quality_rules(spark, data_dir),
        queries.read_table(spark, data_dir, "documents"),
    )
