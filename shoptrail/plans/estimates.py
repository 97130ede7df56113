"""Approximate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.ad_totals import DAILY_AUDIENCES, store_daily_audiences
from shoptrail.operators import estimates
from shoptrail.operators.similarity import find_similar_users
from shoptrail.plans.workspace import open_workspace
from shoptrail.sources.tables import ShopTables


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and sessions per day and clicked category.

    Only small sketches are shuffled, so this costs about as much as a plain count. The typical error is 1%.
    """
    return estimates.estimate_category_reach(
        ShopTables.in_folder(spark, data_dir).actions
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of session duration and depth per day.

    Tracks daily changes in engagement without sorting sessions.
    """
    return estimates.estimate_session_quantiles(
        ShopTables.in_folder(spark, data_dir).actions
    )


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keywords that account for at least 0.5% of all searches, with estimated counts.

    Most keywords are rare, so a sketch finds the heavy hitters without counting the long tail.
    """
    return estimates.estimate_frequent_keywords(
        ShopTables.in_folder(spark, data_dir).actions
    )


def approx_weekly_ad_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a daily audience sketch for each ad, then merge the stored sketches to estimate weekly reach.

    Daily distinct user counts are not additive, but sketches are mergeable, which avoids rescanning the clicks.
    """
    tables, store = open_workspace(spark, data_dir)
    store_daily_audiences(tables.ad_clicks, store)
    return estimates.estimate_weekly_reach(store.table(DAILY_AUDIENCES).read())


def approx_ad_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of ads.

    Shows planners whether a second ad adds incremental reach.
    """
    return estimates.estimate_audience_overlap(
        ShopTables.in_folder(spark, data_dir).ad_clicks
    )


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts with similar sets of clicked products.

    Such accounts often belong to the same person. Sets must have at least five products and 50% overlap to qualify.
    All qualifying pairs are returned, with exact metrics.
    """
    return find_similar_users(ShopTables.in_folder(spark, data_dir).log)


def approx_session_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the session depth report from a 10% random sample of sessions.

    Provides a preview with a tenth of the shuffle volume. Whole sessions are sampled to avoid biasing their depth.
    """
    return estimates.estimate_step_ratios(ShopTables.in_folder(spark, data_dir).log)
