"""Queries for visitor segments, visit frequency and session concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import payments, traffic, users
from shoptrail.sources.tables import ShopTables


def session_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session metrics for every combination of sex, age band and profession.

    Lets a dashboard drill down without another query; ``grouped_by`` lists each row's grouping columns.
    """
    tables = ShopTables.in_folder(spark, data_dir)
    return traffic.segment_cube(tables.actions, tables.users)


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions per hour.

    Servers are sized for the busiest second, which hourly totals hide.
    """
    return traffic.hourly_peaks(ShopTables.in_folder(spark, data_dir).actions)


def crawler_sessions(
    spark: SparkSession, data_dir: str, threshold: int = 30
) -> DataFrame:
    """Return sessions with at least ``threshold`` actions within one minute.

    This rate indicates bot traffic, which distorts averages. Each row includes the session's largest burst.
    """
    return traffic.find_crawlers(
        ShopTables.in_folder(spark, data_dir).actions, threshold
    )


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency, purchases and favourite category for each registered user.

    These customer profiles are used for campaign targeting. Inactive users have zero counts.
    """
    tables = ShopTables.in_folder(spark, data_dir)
    return users.profile_users(tables.actions, tables.users)


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily retention for user cohorts defined by first-seen date.

    Shows whether new users return, and whether retention improves from one cohort to the next.
    """
    return users.measure_retention(ShopTables.in_folder(spark, data_dir).actions)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact 1-day, 7-day and 28-day active user counts for each day.

    The DAU/WAU ratio measures stickiness. New users are also counted.
    """
    return users.count_active_users(ShopTables.in_folder(spark, data_dir).actions)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of accounts linked by shared sessions.

    A group is usually one person or household, which matters for one-per-customer offers. Each unlinked account
    forms its own group.
    """
    return users.link_accounts(ShopTables.in_folder(spark, data_dir).log)


def order_payment_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily statistics on the delay between ordering a product and paying for it.

    Used to decide how long to reserve stock and when to send a payment reminder.
    """
    return payments.measure_payment_delays(
        ShopTables.in_folder(spark, data_dir).actions
    )
