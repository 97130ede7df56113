"""Model tests on small synthetic datasets, covering data leakage and sparse training data."""

from __future__ import annotations

import math
from datetime import datetime
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail import ShopTables
from shoptrail.functions.constants import timestamp_literal
from shoptrail.models.ad_fraud import score_ad_fraud
from shoptrail.models.anomalies import score_session_anomalies
from shoptrail.models.forecast import forecast_hourly_sessions
from shoptrail.models.keyword_intent import predict_keyword_categories
from shoptrail.models.next_page import predict_next_pages
from shoptrail.models.product_graph import embed_products, find_communities
from shoptrail.models.propensity import predict_payment, predict_return
from shoptrail.models.recommendations import recommend_products
from shoptrail.models.segments import segment_users
from shoptrail.operators.actions import normalize_actions
from shoptrail.operators.similarity import find_similar_users
from shoptrail.primitives.skew import HEAVY_ROWS_SETTING
from shoptrail.schemas import ACTION_LOG, USERS
from tests.support import (
    assert_same_rows,
    run_sql_with_definitions,
    make_df,
    collect_sorted,
)

CUTOFF = datetime(2025, 3, 24)
BEFORE, AFTER = "2025-03-20", "2025-03-25"


@pytest.fixture(scope="module")
def tables(spark, awkward_dir) -> ShopTables:
    return ShopTables.in_folder(spark, awkward_dir)


def session(session_id: object, day: str, *steps: dict, **common_fields) -> list[dict]:
    """Build the action log rows for one session, spaced two minutes apart."""
    return [
        {
            "date": day,
            "session_id": str(session_id),
            "action_time": f"{day} 10:{2 * n:02}:00",
            **common_fields,
            **step,
        }
        for n, step in enumerate(steps)
    ]


def clicks(*products: int) -> list[dict]:
    return [
        {"click_product_id": product, "click_category_id": product // 10}
        for product in products
    ]


def make_normalized_actions(spark, *sessions: list[dict]) -> DataFrame:
    return normalize_actions(
        make_df(spark, ACTION_LOG, [{}, *(row for rows in sessions for row in rows)])
    )


def test_payment_scores_ignore_actions_after_observation_window(spark):
    cart = {"page_id": 5}
    home = {"page_id": 1}
    pay = {"pay_product_ids": "1"}
    actions = make_normalized_actions(
        spark,
        *(session(f"paid {n}", BEFORE, cart, pay) for n in range(9)),
        *(session(f"left {n}", BEFORE, home, home) for n in range(9)),
        session("a", AFTER, cart, pay),
        session("b", AFTER, cart, home, home),
        session("c", AFTER, home, pay),
        session("pays at once", AFTER, pay),
    )
    a, b, c = collect_sorted(predict_payment(actions, USERS.empty(spark), CUTOFF))
    assert (a[1], b[1], c[1]) == (True, False, True)
    assert a[2] == b[2] > 0.5 > c[2]


def test_payment_scores_are_unchanged_when_skewed_sessions_are_split(
    spark, tables, awkward_dir
):
    skew_spark = spark.newSession()
    skew_spark.conf.set(HEAVY_ROWS_SETTING, "4")
    unsplit_scores, split_scores = (
        {
            row[:2]: row[2]
            for row in collect_sorted(predict_payment(shop.actions, shop.users, CUTOFF))
        }
        for shop in (tables, ShopTables.in_folder(skew_spark, awkward_dir))
    )
    assert unsplit_scores and split_scores == pytest.approx(unsplit_scores)


def test_return_scores_ignore_rows_at_or_after_cutoff(tables):
    pre_cutoff_actions = tables.actions.filter(
        F.col("action_time") < timestamp_literal(CUTOFF)
    )
    full_scores, pre_cutoff_scores = (
        dict(
            collect_sorted(
                predict_return(actions, tables.users, CUTOFF, horizon_days=1),
                "user_id",
                "score",
            )
        )
        for actions in (tables.actions, pre_cutoff_actions)
    )
    assert len(set(pre_cutoff_scores.values())) > 1
    assert full_scores == pytest.approx(pre_cutoff_scores)


def test_forecasts_ignore_rows_at_or_after_cutoff(tables):
    pre_cutoff_actions = tables.actions.filter(
        F.col("action_time") < timestamp_literal(CUTOFF)
    )
    full_forecasts, pre_cutoff_forecasts = (
        collect_sorted(
            forecast_hourly_sessions(actions, tables.cities, CUTOFF).drop("sessions")
        )
        for actions in (tables.actions, pre_cutoff_actions)
    )
    assert full_forecasts == pre_cutoff_forecasts and any(
        forecast > 0 for _, _, forecast in pre_cutoff_forecasts
    )


def test_forecasts_use_old_history_but_ignore_clock_reset_timestamps(spark):
    def forecast_by_city(*visits: tuple[str, int]) -> dict[int, float]:
        actions = make_normalized_actions(
            spark,
            *(
                session(n, day, {}, city_id=city)
                for n, (day, city) in enumerate(visits)
            ),
        )
        cities = make_df(spark, "city_id bigint", [(1,), (2,)])
        return dict(
            collect_sorted(
                forecast_hourly_sessions(actions, cities, CUTOFF)
                .groupBy("city_id")
                .sum("forecast")
            )
        )

    recent_visits = [(BEFORE, 1)] * 10
    assert forecast_by_city(*recent_visits) == {1: 70, 2: 0}
    assert forecast_by_city(*recent_visits, *[("2024-12-20", 2)] * 10)[2] > 5
    assert forecast_by_city(
        *recent_visits, *((f"2001-01-0{day}", 1) for day in range(1, 8))
    )[1] == pytest.approx(70)


def test_fraud_score_does_not_leak_own_ban_label(tables):
    (banned,), (unbanned,) = (
        collect_sorted(
            score_ad_fraud(tables.ad_clicks, bans).filter("user_id = 2"),
            "banned",
            "score",
        )
        for bans in (
            tables.users.filter("user_id in (2, 4, 5, 7)"),
            tables.users.filter("user_id in (4, 5, 7)"),
        )
    )
    assert (banned[0], unbanned[0]) == (True, False)
    assert banned[1] == pytest.approx(unbanned[1])


def test_next_page_positions_include_duplicates_and_ties(tables, awkward_dir):
    rows = collect_sorted(predict_next_pages(tables.actions, datetime(1990, 1, 1)))
    expected_sql = "SELECT session_id, place, page_id, next_page, NULL FROM path_views WHERE next_page IS NOT NULL"
    assert_same_rows(rows, run_sql_with_definitions(awkward_dir, expected_sql))


def test_next_page_uses_two_pages_of_context_and_falls_back(spark):
    def make_page_views(session_id: object, day: str, *pages: int) -> list[dict]:
        return session(session_id, day, *({"page_id": page} for page in pages))

    history = [
        make_page_views(n, BEFORE, *((1, 2, 3) if n % 3 else (4, 2, 5)))
        for n in range(150)
    ]
    actions = make_normalized_actions(
        spark, *history, make_page_views("x", AFTER, 4, 2, 9, 2, 1)
    )
    predictions = collect_sorted(
        predict_next_pages(actions, CUTOFF), "position", "predicted_page_id"
    )
    assert predictions == [(1, 2), (2, 5), (3, 2), (4, 3)]


def test_unseen_keywords_are_classified_by_known_tokens(spark):
    def make_search_session(
        session_id: object, day: str, keyword: str, *products: int
    ) -> list[dict]:
        return session(session_id, day, {"search_keyword": keyword}, *clicks(*products))

    actions = make_normalized_actions(
        spark,
        make_search_session(1, BEFORE, "green tea", 10, 11),
        make_search_session(2, BEFORE, "green socks", 20, 21, 22),
        make_search_session(3, AFTER, " Green TEA|size=2", 30),
        make_search_session(4, AFTER, "???", 30, 30),
    )
    assert collect_sorted(predict_keyword_categories(actions, CUTOFF)) == [
        (" Green TEA|size=2", 1, 1),
        ("???", 2, 2),
    ]


def test_recommendations_rank_by_preference_and_return_all_when_few_candidates(spark):
    actions = make_normalized_actions(
        spark,
        session(1, BEFORE, *clicks(10), user_id=1),
        session(2, BEFORE, *clicks(10, 11, 20), {"click_product_id": 7}, user_id=2),
        session(3, BEFORE, *clicks(20, 20), user_id=3),
        session(4, AFTER, *clicks(30), user_id=4),
    )
    recommendations = collect_sorted(
        recommend_products(actions, CUTOFF), "user_id", "rank", "product_id"
    )
    assert recommendations == [
        (1, 1, 11),
        (1, 2, 20),
        (1, 3, 7),
        (3, 1, 10),
        (3, 2, 7),
        (3, 3, 11),
    ]


def test_identical_profiles_share_segment_with_few_users(spark):
    products_by_user = {1: (10, 20), 2: (11, 12, 21, 22), 3: (30,)}
    actions = make_normalized_actions(
        spark,
        *(
            session(user, BEFORE, *clicks(*products), user_id=user)
            for user, products in products_by_user.items()
        ),
    )
    first, second, third = collect_sorted(segment_users(actions))
    assert first[2] == second[2] != third[2]
    assert [row[3] for row in (first, second, third)] == [0, 0, 0]


def test_segments_separate_users_by_rare_categories_at_high_cardinality(spark):
    categories_by_user = {0: [*range(600)] * 2} | {
        user: [600 + user] for user in range(1, 8)
    }
    log = [
        {"user_id": user, "click_product_id": 1, "click_category_id": category}
        for user, categories in categories_by_user.items()
        for category in categories
    ]
    assert collect_sorted(
        segment_users(make_normalized_actions(spark, log)), "segment"
    ) == [(segment,) for segment in range(8)]


def test_co_clicked_products_share_community_and_have_closer_embeddings(spark):
    click_paths = (
        [(10, 11, 12, 10)] * 6 + [(20, 21, 22, 20)] * 6 + [(12, 20), (30,) * 5]
    )
    actions = make_normalized_actions(
        spark,
        *(session(n, BEFORE, *clicks(*path)) for n, path in enumerate(click_paths)),
    )
    communities = dict(
        collect_sorted(find_communities(actions), "product_id", "community_id")
    )
    assert communities == {10: 10, 11: 10, 12: 10, 20: 20, 21: 20, 22: 20}

    vectors = dict(collect_sorted(embed_products(actions), "product_id", "embedding"))
    assert math.dist(vectors[10], vectors[11]) < math.dist(vectors[10], vectors[21])
    assert math.hypot(*vectors[30]) == pytest.approx(1)


def test_anomalous_session_scores_highest_and_reports_reason(spark):
    normal_sessions = (
        session(n, BEFORE, {"search_keyword": "tea"}, *clicks(10)) for n in range(20)
    )
    actions = make_normalized_actions(
        spark,
        *normal_sessions,
        session("odd", BEFORE, {"search_keyword": "x" * 4000}, *clicks(10)),
    )
    top_anomaly = (
        score_session_anomalies(actions, USERS.empty(spark))
        .orderBy(F.desc("score"))
        .first()
    )
    assert (top_anomaly.session_id, top_anomaly.reason, top_anomaly.reason_value) == (
        "odd",
        "keyword_length",
        4000,
    )


def test_similar_users_require_five_products_and_ignore_duplicate_clicks(spark):
    products_by_user = {
        1: range(5),
        2: [*range(5), 0, 0],
        3: range(1, 6),
        4: range(4),
        5: range(25),
        None: range(5),
    }
    actions = make_normalized_actions(
        spark,
        *(
            session(user, BEFORE, *clicks(*products), user_id=user)
            for user, products in products_by_user.items()
        ),
    )
    assert collect_sorted(find_similar_users(actions)) == [
        (1, 2, 5, 1.0),
        (1, 3, 4, 4 / 6),
        (2, 3, 4, 4 / 6),
    ]


@pytest.mark.parametrize(("threshold", "min_products"), [(0.5, 5), (0.3, 1), (1, 2)])
def test_similar_users_match_brute_force_jaccard(spark, threshold, min_products):
    rng = Random(5)
    product_sets = {
        user: {0, *rng.choices(range(24), range(24, 0, -1), k=rng.randrange(16))}
        for user in range(120)
    }
    product_sets |= {user + 200: product_sets[user % 3] for user in range(9)}
    eligible_users = sorted(
        user for user, products in product_sets.items() if len(products) >= min_products
    )
    overlaps = (
        (
            a,
            b,
            len(product_sets[a] & product_sets[b]),
            len(product_sets[a] | product_sets[b]),
        )
        for a, b in combinations(eligible_users, 2)
    )
    expected = [
        (a, b, intersection, intersection / union)
        for a, b, intersection, union in overlaps
        if intersection / union >= threshold
    ]

    skew_spark = spark.newSession()
    skew_spark.conf.set(HEAVY_ROWS_SETTING, "10")
    log = [
        {"user_id": user, "click_product_id": product}
        for user, products in product_sets.items()
        for product in products
    ]
    assert (
        collect_sorted(
            find_similar_users(
                make_df(skew_spark, ACTION_LOG, log), threshold, min_products
            )
        )
        == expected
    )
