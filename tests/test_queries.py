"""Check that each built-in query with a SQL equivalent returns the same rows as that SQL."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from shoptrail.plans import available_queries, equivalent_sql
from shoptrail.primitives.skew import HEAVY_ROWS_SETTING
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted,
    get_sample_data_dir,
    write_tables,
)

QUERIES = available_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if equivalent_sql(name)]
ORDERED_BY_KEY = [
    "ad_payment_attribution",
    "crawler_sessions",
    "frequent_page_sequences",
    "guest_identity_stitching",
    "next_page_prediction",
    "ordered_page_funnel",
    "page_conversion",
    "page_dwell_times",
    "page_payment_probability",
    "page_transitions",
    "product_click_distance",
    "purchase_funnel",
    "search_click_products",
    "search_refinements",
    "stream_page_conversion",
    "top_session_paths",
]
# Covers each job type: a report, a backfill, a stream, two iterative algorithms, pattern mining and two models.
NONEMPTY_ON_EMPTY_INPUT = [
    "session_report",
    "late_action_backfill",
    "ad_realtime_report",
    "product_click_distance",
    "page_removal_effect",
    "frequent_page_sequences",
    "user_segments",
    "hourly_session_forecast",
]


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^### (\w+)$", query_docs, re.MULTILINE)) == sorted(
        QUERIES
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir) > 0


@pytest.mark.parametrize("name", ORDERED_BY_KEY)
def test_splitting_heavy_keys_preserves_results(spark, awkward_dir, name):
    low_threshold_spark = spark.newSession()
    low_threshold_spark.conf.set(HEAVY_ROWS_SETTING, "4")
    assert_same_rows(
        collect_sorted(QUERIES[name](low_threshold_spark, awkward_dir)),
        collect_sorted(QUERIES[name](spark, awkward_dir)),
    )


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_generated_data(spark, name):
    data_dir = get_sample_data_dir("sf0.01")
    assert assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir) > 0


@pytest.mark.parametrize(
    "name",
    [
        (
            name
            if name in NONEMPTY_ON_EMPTY_INPUT
            else pytest.param(name, marks=pytest.mark.exhaustive)
        )
        for name in QUERIES
    ],
)
def test_query_handles_empty_tables(spark, tmp_path, name):
    rows = QUERIES[name](spark, write_tables(tmp_path)).collect()
    assert len(rows) == (6 if name == "approx_session_ratios" else 0)
