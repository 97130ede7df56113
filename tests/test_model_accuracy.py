"""Model tests on the generated dataset: check deterministic columns against SQL and accuracy on held-out data."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from shoptrail.plans import predictions
from tests.support import (
    assert_same_rows,
    run_sql_with_definitions,
    get_sample_data_dir,
)

CUTOFF = "TIMESTAMP '2025-03-24'"


@pytest.fixture(scope="module")
def data() -> str:
    return get_sample_data_dir("sf0.01")


def area_under_curve(labels: list[bool], scores: list[float]) -> float:
    assert all(0 <= score <= 1 for score in scores)
    is_positive = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def get_product_categories(data_dir: str) -> dict[int, int]:
    return dict(
        run_sql_with_definitions(
            data_dir,
            """SELECT click_product_id, first(click_category_id ORDER BY n DESC, click_category_id)
            FROM (
                SELECT click_product_id, click_category_id, count(*) AS n FROM actions
                WHERE click_product_id IS NOT NULL AND click_category_id IS NOT NULL GROUP BY ALL
            ) GROUP BY ALL""",
        )
    )


def test_payment_scores_rank_paying_sessions_higher(spark, data):
    rows = predictions.session_payment_propensity(spark, data).collect()
    expected = run_sql_with_definitions(
        data,
        f"""SELECT session_id, bool_or(is_payment) FROM actions JOIN sessions USING (session_id)
        WHERE time IS NOT NULL AND start_time >= {CUTOFF} GROUP BY session_id
        HAVING NOT bool_or(is_payment AND time <= start_time + INTERVAL 60 SECONDS)""",
    )
    assert_same_rows((row[:2] for row in rows), expected)
    assert (
        area_under_curve([row.paid for row in rows], [row.score for row in rows])
        >= 0.65
    )


def test_return_scores_rank_returning_users_higher(spark, data):
    rows = predictions.user_return_prediction(spark, data).collect()
    expected = run_sql_with_definitions(
        data,
        f"""SELECT user_id, bool_or(time >= {CUTOFF} AND time < {CUTOFF} + INTERVAL 7 DAYS)
        FROM actions WHERE user_id IS NOT NULL GROUP BY user_id HAVING min(time) < {CUTOFF}""",
    )
    assert_same_rows((row[:2] for row in rows), expected)
    assert (
        area_under_curve([row.returned for row in rows], [row.score for row in rows])
        >= 0.68
    )


def test_fraud_scores_rank_banned_users_higher(spark, data):
    rows = predictions.ad_fraud_scores(spark, data).collect()
    expected = run_sql_with_definitions(
        data,
        "SELECT user_id, count(DISTINCT click_id), banned FROM clicks GROUP BY user_id, banned",
    )
    assert_same_rows((row[:3] for row in rows), expected)
    assert (
        area_under_curve([row.banned for row in rows], [row.score for row in rows])
        >= 0.85
    )


def test_next_page_prediction_beats_majority_class_baseline(spark, data):
    rows = predictions.next_page_prediction(spark, data).collect()
    expected = run_sql_with_definitions(
        data,
        f"""SELECT session_id, place, page_id, next_page FROM path_views
        WHERE time >= {CUTOFF} AND next_page IS NOT NULL""",
    )
    assert_same_rows((row[:4] for row in rows), expected)
    model_hits = sum(row.next_page_id == row.predicted_page_id for row in rows)
    baseline_hits = max(Counter(row.next_page_id for row in rows).values())
    assert (model_hits - baseline_hits) / len(rows) >= 0.07


def test_keyword_category_prediction_meets_accuracy_threshold(spark, data):
    rows = predictions.keyword_category_prediction(spark, data).collect()
    holdout_clicks = run_sql_with_definitions(
        data,
        f"""SELECT keyword, click_category_id FROM credited_clicks
        WHERE time >= {CUTOFF} AND click_category_id IS NOT NULL""",
    )
    assert_same_rows(
        (row[:2] for row in rows),
        Counter(keyword for keyword, _ in holdout_clicks).items(),
    )
    predicted = {row.keyword: row.predicted_category for row in rows}
    assert (
        np.mean(
            [predicted[keyword] == category for keyword, category in holdout_clicks]
        )
        >= 0.45
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data):
    rows = predictions.hourly_session_forecast(spark, data).collect()
    hourly_sql = "SELECT city_id, date_trunc('hour', time), count(DISTINCT session_id) FROM actions GROUP BY ALL"
    actual = Counter(
        {
            (city, hour): sessions
            for city, hour, sessions in run_sql_with_definitions(data, hourly_sql)
        }
    )
    assert (
        len({row[:2] for row in rows})
        == len(rows)
        == 168 * len(run_sql_with_definitions(data, "FROM city_info"))
    )
    assert all(
        row.sessions == actual[row.city_id, row.hour_start] and row.forecast >= 0
        for row in rows
    )
    model_sse = sum((row.forecast - row.sessions) ** 2 for row in rows)
    baseline_sse = sum(
        (actual[row.city_id, row.hour_start - pd.Timedelta(weeks=1)] - row.sessions)
        ** 2
        for row in rows
    )
    assert model_sse / baseline_sse <= 0.95


def test_recommendations_exclude_seen_products_and_beat_popularity_baseline(
    spark, data
):
    rows = predictions.product_recommendations(spark, data).collect()
    clicks_sql = "SELECT DISTINCT user_id, click_product_id FROM actions WHERE user_id + click_product_id IS NOT NULL"
    train_clicks = set(
        run_sql_with_definitions(data, f"{clicks_sql} AND time < {CUTOFF}")
    )
    holdout_clicks = set(
        run_sql_with_definitions(data, f"{clicks_sql} AND time >= {CUTOFF}")
    )
    popularity = Counter(product for _, product in train_clicks)
    popular_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )

    recs_by_user = defaultdict(list)
    for row in sorted(rows):
        recs_by_user[row.user_id].append(row)
    baseline_hits = 0
    for user in {user for user, _ in train_clicks}:
        unseen = [
            product
            for product in popular_products
            if (user, product) not in train_clicks
        ]
        recommended = {row.product_id for row in recs_by_user[user]}
        assert recommended <= set(unseen) and len(recommended) == min(10, len(unseen))
        assert [row.rank for row in recs_by_user[user]] == list(
            range(1, len(recommended) + 1)
        )
        assert recs_by_user[user] == sorted(
            recs_by_user[user], key=lambda row: -row.score
        )
        baseline_hits += sum(
            (user, product) in holdout_clicks for product in unseen[:10]
        )
    assert (
        sum((row.user_id, row.product_id) in holdout_clicks for row in rows)
        / baseline_hits
        >= 1.5
    )


def test_segments_are_compact_and_centroid_distances_are_exact(spark, data):
    result = (
        predictions.user_segments(spark, data)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    clicks = run_sql_with_definitions(
        data,
        """SELECT user_id, click_category_id FROM actions
        WHERE user_id + click_category_id + click_product_id IS NOT NULL""",
    )
    counts = pd.crosstab(*map(np.array, zip(*clicks)))
    profiles = counts.div(counts.sum(axis=1), axis=0)
    assert result.click_count.to_dict() == counts.sum(axis=1).to_dict()
    assert set(result.segment) == set(range(8))
    distances = (
        (profiles - profiles.groupby(result.segment).transform("mean")) ** 2
    ).sum(axis=1)
    assert result.distance.tolist() == pytest.approx(distances.tolist(), abs=1e-9)
    assert distances.sum() / ((profiles - profiles.mean()) ** 2).sum().sum() <= 0.88


def test_community_modularity_is_comparable_to_category_baseline(spark, data):
    rows = predictions.product_communities(spark, data).collect()
    edges = run_sql_with_definitions(data, "FROM product_moves")
    degrees = Counter(product for edge in edges for product in edge)

    def compute_modularity(membership: dict[int, object]) -> float:
        degree_shares = Counter()
        for product, degree in degrees.items():
            degree_shares[membership[product]] += degree / (2 * len(edges))
        return np.mean(
            [membership[src] == membership[dst] for src, dst in edges]
        ) - sum(share**2 for share in degree_shares.values())

    assert_same_rows((row[:2] for row in rows), degrees.items())
    communities = {row.product_id: row.community_id for row in rows}
    assert all(
        communities[community_id] == community_id <= product
        for product, community_id in communities.items()
    )
    singletons = {product: ("alone", product) for product in degrees}
    assert (
        compute_modularity(communities)
        / compute_modularity(singletons | get_product_categories(data))
        >= 0.9
    )


def test_embedding_nearest_neighbours_mostly_share_category(spark, data):
    rows = predictions.product_embeddings(spark, data).collect()
    expected = run_sql_with_definitions(
        data,
        """SELECT click_product_id, count(*) FROM actions
        WHERE click_product_id IS NOT NULL AND time IS NOT NULL AND session_id IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 5""",
    )
    assert_same_rows((row[:2] for row in rows), expected)
    vectors = np.array([row.embedding for row in rows])
    assert vectors.shape[1] == 32
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1)
    similarity = vectors @ vectors.T - 3 * np.eye(len(rows))
    category_by_product = get_product_categories(data)
    categories = np.array([category_by_product[row.product_id] for row in rows])
    assert np.mean(categories[similarity.argmax(axis=1)] == categories) >= 0.7


def test_crawler_anomaly_scores_are_mostly_in_top_percentile(spark, data):
    rows = predictions.session_anomaly_scores(spark, data).collect()
    sessions = run_sql_with_definitions(
        data, "SELECT session_id, step_length >= 100 FROM sessions"
    )
    assert sorted(row.session_id for row in rows) == sorted(
        session_id for session_id, _ in sessions
    )
    scores = {row.session_id: row.score for row in rows}
    p99_score = np.quantile(list(scores.values()), 0.99)
    assert (
        np.mean(
            [
                scores[session_id] >= p99_score
                for session_id, is_crawler in sessions
                if is_crawler
            ]
        )
        >= 0.9
    )
