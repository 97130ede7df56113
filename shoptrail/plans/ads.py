"""Ad click queries. Streaming queries process all available data and return the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.jobs import ad_totals
from shoptrail.operators.ad_abuse import (
    OFFENCE_THRESHOLD,
    find_click_rings,
    find_click_spikes,
    evaluate_thresholds,
)
from shoptrail.operators.ads import CLICK_FIELDS
from shoptrail.operators.payments import attribute_payments
from shoptrail.plans.workspace import open_workspace
from shoptrail.schemas import AD_CLICKS, AD_MESSAGES
from shoptrail.sinks import ResultStore
from shoptrail.sources.tables import ShopTables
from shoptrail.streaming import ad_counts, ad_feedback, ad_intake


def ad_click_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the click stream and return every delivered record as stored.

    Broker retention is limited. An archive partitioned by arrival date allows any ad job to be replayed later.
    """
    tables, store = open_workspace(spark, data_dir)
    ad_intake.start_click_archive(tables.stream(AD_CLICKS), store).awaitTermination()
    return store.table(ad_intake.DELIVERED_CLICKS).read().drop("received_day")


def ad_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the broker message stream and return each message's status and, if valid, its click fields.

    Invalid payloads are quarantined with the first error found, so they neither fail the stream nor get silently
    dropped.
    """
    tables, store = open_workspace(spark, data_dir)
    ad_intake.start_message_decoding(
        tables.stream(AD_MESSAGES), store
    ).awaitTermination()
    decoded = (
        store.table(ad_intake.DECODED_CLICKS).read().withColumn("status", F.lit("ok"))
    )
    quarantined = (
        store.table(ad_intake.MESSAGE_QUARANTINE)
        .read()
        .select("message_id", F.col("reason").alias("status"))
    )
    return decoded.select("message_id", "status", *CLICK_FIELDS).unionByName(
        quarantined, allowMissingColumns=True
    )


def ad_click_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the click stream and return the unique clicks.

    The broker may redeliver a click at any time, but billing must count it once. Late and incomplete clicks are kept.
    """
    tables, store = open_workspace(spark, data_dir)
    ad_intake.start_click_dedup(tables.stream(AD_CLICKS), store).awaitTermination()
    return store.table(ad_intake.UNIQUE_CLICKS).read().drop("received_day")


def ad_realtime_report(
    spark: SparkSession, data_dir: str, threshold: int = OFFENCE_THRESHOLD
) -> DataFrame:
    """Run the full real-time ad job and return a daily summary of its five output tables.

    This job feeds the live ad dashboards. The daily summary is a quick consistency check across its tables.
    """
    tables, store = open_workspace(spark, data_dir)
    ad_counts.start_ad_report(
        tables.stream(AD_CLICKS), tables.banned_users, store, threshold
    ).awaitTermination()
    return ad_counts.summarize_ad_report(store)


def ad_broker_to_database(
    spark: SparkSession,
    data_dir: str,
    threshold: int = OFFENCE_THRESHOLD,
    target: ResultStore | None = None,
) -> DataFrame:
    """Stream raw broker messages into the five live ad tables and return all stored rows, tagged by table name.

    If ``target`` is a database, dashboards see each micro-batch as soon as it is aggregated. If it is omitted,
    results are written to a new directory. Invalid messages are quarantined.
    """
    tables, default_store = open_workspace(spark, data_dir)
    store = target or default_store
    ad_intake.start_ad_dashboard(
        tables.stream(AD_MESSAGES), tables.banned_users, store, threshold
    ).awaitTermination()
    return ad_counts.read_report_tables(store)


def ad_user_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running click counts per day, user and ad.

    Banned users are included because these counts are used to detect repeated clicks on the same ad.
    """
    tables, store = open_workspace(spark, data_dir)
    ad_counts.start_user_counts(tables.stream(AD_CLICKS), store).awaitTermination()
    return store.table(ad_counts.USER_COUNTS).read()


def ad_blacklist(
    spark: SparkSession, data_dir: str, threshold: int = OFFENCE_THRESHOLD
) -> DataFrame:
    """Return users who clicked the same ad at least ``threshold`` times in a day.

    Each offender has one row with their first offence, offence count, largest offence and ban status. Offenders who
    are not yet banned need review.
    """
    tables, store = open_workspace(spark, data_dir)
    ad_counts.start_blacklist(
        tables.stream(AD_CLICKS), tables.banned_users, store, threshold
    ).awaitTermination()
    return store.table(ad_counts.BLACKLIST).read()


def ad_blacklist_feedback(
    spark: SparkSession, data_dir: str, threshold: int = OFFENCE_THRESHOLD
) -> DataFrame:
    """Count accepted and rejected clicks per user when offenders are blocked immediately.

    Advertisers are not charged for a user's clicks after the offending one. Clicks are processed in broker arrival
    order.
    """
    tables, store = open_workspace(spark, data_dir)
    ad_feedback.start_blacklist_feedback(
        tables.stream(AD_CLICKS), store, threshold
    ).awaitTermination()
    return ad_feedback.summarize_feedback(store)


def ad_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running click counts per day, province, city and ad, excluding banned users.

    Advertisers use this table to track campaign clicks by location.
    """
    tables, store = open_workspace(spark, data_dir)
    ad_counts.start_city_totals(
        tables.stream(AD_CLICKS), tables.banned_users, store
    ).awaitTermination()
    return store.table(ad_totals.CITY_TOTALS).read()


def ad_province_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three ads by clicks per day and province, excluding banned users.

    Shows regional teams which ads currently perform best. Ads that drop out of the top three are removed, and ties
    are broken by lowest ad ID.
    """
    tables, store = open_workspace(spark, data_dir)
    ad_counts.start_province_leaders(
        tables.stream(AD_CLICKS), tables.banned_users, store
    ).awaitTermination()
    return store.table(ad_counts.PROVINCE_TOP_ADS).read()


def ad_click_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running click counts per minute and ad, excluding banned users.

    Feeds the live campaign chart. Minutes without clicks are omitted.
    """
    tables, store = open_workspace(spark, data_dir)
    ad_counts.start_minute_trend(
        tables.stream(AD_CLICKS), tables.banned_users, store
    ).awaitTermination()
    return store.table(ad_counts.MINUTE_TREND).read()


def ad_last_hour_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per ad over a one-hour window that slides every ten minutes.

    Sliding windows are less noisy than per-minute counts, which makes them better suited to budget pacing.
    """
    tables, store = open_workspace(spark, data_dir)
    ad_counts.start_trailing_hour(tables.stream(AD_CLICKS), store).awaitTermination()
    return store.table(ad_counts.TRAILING_HOUR).read().drop("window_day")


def ad_late_click_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly clicks per ad, split by whether they reached the broker within an hour.

    Hourly counts can be finalized after an hour, while late-arriving clicks are stored in a separate table for
    reconciliation.
    """
    tables, store = open_workspace(spark, data_dir)
    ad_counts.start_late_split(tables.stream(AD_CLICKS), store).awaitTermination()
    return store.table(ad_counts.HOURLY_CLICK_COUNTS).read().drop("click_day")


def ad_stats_ban_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write click totals for all users, subtract banned users' clicks, and return the totals that changed.

    Bans are issued after the abuse, so previously reported totals need correcting. Each row has the count before
    and after the correction.
    """
    tables, store = open_workspace(spark, data_dir)
    ad_totals.store_city_totals(tables.ad_clicks, store)
    return ad_totals.apply_bans(tables.ad_clicks, tables.banned_users, store)


def ad_payment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments per day and ad using last-click attribution with a one-day lookback window.

    Shows which ads drive revenue. Unattributed payments are grouped under a null ad, so the rows sum to the total
    of all payments.
    """
    tables = ShopTables.in_folder(spark, data_dir)
    return attribute_payments(tables.log, tables.ad_clicks)


def ad_click_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect click rings: groups of accounts that repeatedly click the same ads in the same second.

    Bot accounts can each stay below the blacklist threshold, but their clicks are synchronized. Banned members of a
    ring make its other accounts suspect.
    """
    tables = ShopTables.in_folder(spark, data_dir)
    return find_click_rings(tables.ad_clicks, tables.banned_users)


def ad_blacklist_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the blacklist against manual bans at each of nine thresholds.

    Use this to tune the threshold: a lower value catches more abusers but produces more false positives.
    """
    tables = ShopTables.in_folder(spark, data_dir)
    return evaluate_thresholds(tables.ad_clicks, tables.banned_users)


def ad_click_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which an ad's clicks far exceed the count expected from its share of the day's clicks.

    A spike from one or two users is likely abuse, while a spike from many suggests organic interest.
    """
    return find_click_spikes(ShopTables.in_folder(spark, data_dir).ad_clicks)
