"""Streaming queries over the action log. Each processes all available data and returns the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.actions import normalize_actions
from shoptrail.operators.tasks import load_valid_tasks
from shoptrail.plans.workspace import open_workspace
from shoptrail.schemas import ACTION_LOG, AD_CLICKS
from shoptrail.streaming import browsing, follow_ups, sessions


def stream_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session metrics per start date, updated incrementally as actions arrive.

    Allows monitoring today's traffic without waiting for the nightly load. Each session is counted once, using all
    its rows received so far.
    """
    tables, store = open_workspace(spark, data_dir)
    sessions.start_session_stats(
        normalize_actions(tables.stream(ACTION_LOG)), store
    ).awaitTermination()
    return store.table(sessions.DAILY_SESSIONS).read()


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's actions into visits using a 30-minute inactivity gap.

    Unlike a browser session, a visit spans a user's devices and ends on inactivity.
    """
    tables, store = open_workspace(spark, data_dir)
    sessions.start_user_visits(
        normalize_actions(tables.stream(ACTION_LOG)), store
    ).awaitTermination()
    return store.table(sessions.VISITS).read().drop("visit_day")


def stream_category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories per day.

    Merchandisers can react to a trending category on the same day. Categories are ranked by clicks, then orders,
    then payments.
    """
    tables, store = open_workspace(spark, data_dir)
    browsing.start_category_leaders(
        normalize_actions(tables.stream(ACTION_LOG)), store
    ).awaitTermination()
    return store.table(browsing.TOP_CATEGORIES).read()


def stream_page_conversion(
    spark: SparkSession, data_dir: str, task_id: int = 3
) -> DataFrame:
    """Return a task's daily page-to-page conversion rates, corrected for late-arriving page views.

    A release that breaks a step of the flow shows up within one trigger interval.
    """
    tables, store = open_workspace(spark, data_dir)
    tasks = load_valid_tasks(tables.tasks, [task_id])
    browsing.start_page_conversion(
        tables.stream(ACTION_LOG), tasks, store
    ).awaitTermination()
    return browsing.read_page_conversion(store).drop("task_id")


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with no matching payment from the same user within 24 hours.

    Lines that are not yet ``overdue`` are candidates for a reminder. Stock held for overdue lines can be released.
    """
    tables, store = open_workspace(spark, data_dir)
    follow_ups.start_unpaid_orders(
        normalize_actions(tables.stream(ACTION_LOG)), store
    ).awaitTermination()
    return follow_ups.read_unpaid_lines(store)


def stream_ad_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks followed by an order within 30 minutes, per day and ad.

    Shows whether clicks convert to orders while a campaign is still running.
    """
    tables, store = open_workspace(spark, data_dir)
    actions = normalize_actions(tables.stream(ACTION_LOG))
    follow_ups.start_ad_conversions(
        tables.stream(AD_CLICKS), actions, store
    ).awaitTermination()
    return follow_ups.read_ad_conversions(store)
