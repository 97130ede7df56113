"""Machine learning queries for scoring, clustering and forecasting."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.models.ad_fraud import score_ad_fraud
from shoptrail.models.anomalies import score_session_anomalies
from shoptrail.models.forecast import forecast_hourly_sessions
from shoptrail.models.keyword_intent import predict_keyword_categories
from shoptrail.models.next_page import predict_next_pages
from shoptrail.models.product_graph import embed_products, find_communities
from shoptrail.models.propensity import predict_payment, predict_return
from shoptrail.models.recommendations import recommend_products
from shoptrail.models.segments import segment_users
from shoptrail.sources.tables import ShopTables

# The default backtest trains on all data before this Monday and predicts the week starting on it.
BACKTEST_CUTOFF = datetime(2025, 3, 24)


def session_payment_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKTEST_CUTOFF
) -> DataFrame:
    """Predict each post-cutoff session's payment probability from its first minute of activity.

    The shop can offer help or an incentive while the session is still active. ``paid`` is the actual outcome.
    """
    tables = ShopTables.in_folder(spark, data_dir)
    return predict_payment(tables.actions, tables.users, cutoff)


def user_return_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKTEST_CUTOFF
) -> DataFrame:
    """Predict each user's probability of returning in the seven days starting at the cutoff.

    Low scores identify users to target with win-back campaigns. ``returned`` is the actual outcome.
    """
    tables = ShopTables.in_folder(spark, data_dir)
    return predict_return(tables.actions, tables.users, cutoff)


def ad_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ban probability of each user who clicked an ad, using other users' bans as training labels.

    High-scoring accounts that are not yet banned should be reviewed first.
    """
    tables = ShopTables.in_folder(spark, data_dir)
    return score_ad_fraud(tables.ad_clicks, tables.banned_users)


def next_page_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKTEST_CUTOFF
) -> DataFrame:
    """Return the predicted and actual next page for each post-cutoff page view.

    A page that is likely to come next can be prefetched.
    """
    return predict_next_pages(ShopTables.in_folder(spark, data_dir).actions, cutoff)


def keyword_category_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKTEST_CUTOFF
) -> DataFrame:
    """Predict the intended category of each post-cutoff search phrase.

    Search results can then open in the right category, even for unseen phrases.
    """
    return predict_keyword_categories(
        ShopTables.in_folder(spark, data_dir).actions, cutoff
    )


def hourly_session_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKTEST_CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly session counts per city for the week starting at the cutoff.

    Used for capacity planning and scheduling support shifts.
    """
    tables = ShopTables.in_folder(spark, data_dir)
    return forecast_hourly_sessions(tables.actions, tables.cities, cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKTEST_CUTOFF
) -> DataFrame:
    """Recommend ten products per user, excluding those the user clicked before the cutoff.

    Candidates are popular products from the user's preferred categories.
    """
    return recommend_products(ShopTables.in_folder(spark, data_dir).actions, cutoff)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by the categories they click.

    Each segment can be targeted with its own campaigns. A large ``distance`` indicates an outlier within a segment.
    """
    return segment_users(ShopTables.in_folder(spark, data_dir).actions)


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of products that shoppers browse together.

    Communities are based only on behaviour, so they show where the catalogue's categories do not match how people
    shop.
    """
    return find_communities(ShopTables.in_folder(spark, data_dir).actions)


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 32-dimensional embedding for each product with at least five clicks.

    Products browsed together get similar embeddings, for use in related-product lists and as model features.
    """
    return embed_products(ShopTables.in_folder(spark, data_dir).actions)


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's anomaly score and most anomalous feature.

    Scoring is unsupervised, so it can detect abuse and tracking errors that existing rules do not cover.
    """
    tables = ShopTables.in_folder(spark, data_dir)
    return score_session_anomalies(tables.actions, tables.users)
