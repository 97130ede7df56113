"""Streaming ad metrics: click counts per user, location and minute, the blacklist and the top ads per province.

Duplicate and late clicks are counted. Jobs that take a ban list read it once, at startup.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.numbers import HOUR
from shoptrail.jobs.ad_totals import CITY_TOTALS
from shoptrail.operators import ads
from shoptrail.operators.ad_abuse import (
    OFFENCE_THRESHOLD,
    BanList,
    find_offenders,
    offender_changes,
)
from shoptrail.primitives.joins import semi_join_keys
from shoptrail.runtime import run_concurrently
from shoptrail.schemas import AD_CLICKS, TableSpec
from shoptrail.sinks import ResultStore
from shoptrail.sinks.folder import FolderStore
from shoptrail.streaming.runner import (
    update_top_k,
    start_batches,
    start_upserts,
    upsert,
    with_optional_watermark,
)

USER_COUNTS = TableSpec(
    "ad_user_click_count",
    "date string, user_id bigint, ad_id bigint, click_count bigint",
    key=("date", "user_id", "ad_id"),
    partition_by="date",
    merge={"click_count": "max"},
    codes=("date",),
)
# The user counts that have reached the threshold.
OFFENCES = replace(USER_COUNTS, name="ad_offence")
BLACKLISTED_USERS = TableSpec("ad_blacklist", "user_id bigint", key=("user_id",))
BLACKLIST = TableSpec(
    "ad_blacklist",
    "user_id bigint, first_offence_day date, offences bigint, max_clicks bigint, already_banned boolean",
    key=("user_id",),
    merge={"first_offence_day": "min", "max_clicks": "max", "already_banned": "max"},
)
PROVINCE_TOP_ADS = TableSpec(
    "ad_province_top3",
    "date string, province string, rank int, ad_id bigint, click_count bigint",
    partition_by="date",
)
MINUTE_TREND = TableSpec(
    "ad_click_trend",
    "date string, hour string, minute string, ad_id bigint, click_count bigint",
    key=("date", "hour", "minute", "ad_id"),
    partition_by="date",
    merge={"click_count": "max"},
    codes=("date", "hour", "minute"),
)
TRAILING_HOUR = TableSpec(
    "ad_last_hour_click",
    "window_day date, window_end timestamp, ad_id bigint, click_count bigint",
    key=("window_day", "window_end", "ad_id"),
    partition_by="window_day",
    merge={"click_count": "max"},
)
HOURLY_CLICK_COUNTS = TableSpec(
    "ad_hourly_click",
    "click_day date, hour_start timestamp, ad_id bigint, on_time_clicks bigint, late_clicks bigint",
    key=("click_day", "hour_start", "ad_id"),
    partition_by="click_day",
)
LATE_CLICKS = TableSpec("ad_late_click", AD_CLICKS.ddl)

REPORT_TABLES = (
    USER_COUNTS,
    BLACKLISTED_USERS,
    CITY_TOTALS,
    PROVINCE_TOP_ADS,
    MINUTE_TREND,
)


def start_ad_report(
    clicks: DataFrame,
    banned: DataFrame,
    target: ResultStore,
    threshold: int = OFFENCE_THRESHOLD,
    *,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Maintain all five ad report tables from a single read of the stream.

    User counts and the blacklist cover all users. City totals, top ads per province and the minute trend
    exclude users in ``banned``. If the job stops between table writes, the replayed batch completes the rest.
    """
    totals = aggregate_report_totals(
        with_optional_watermark(clicks, "click_time", max_lateness), banned
    )
    return start_batches(
        totals,
        target,
        "ad_report",
        partial(store_report, threshold=threshold),
        interval,
    )


def aggregate_report_totals(clicks: DataFrame, banned: DataFrame) -> DataFrame:
    """Build the single streaming aggregate that feeds all five report tables."""
    return ads.count_at_every_level(
        BanList.snapshot(banned).mark(ads.filter_complete_clicks(clicks))
    )


def store_report(changed: DataFrame, store: ResultStore, threshold: int) -> None:
    """Write the :func:`aggregate_report_totals` rows that a batch changed, without reading stored user counts."""
    user_counts, city_counts, province_counts, minute_counts = (
        changed.filter(F.col("level") == level) for level in ads.AGGREGATION_LEVELS
    )
    run_concurrently(
        store.spark,
        lambda: upsert(store.table(USER_COUNTS), user_counts),
        lambda: upsert(
            store.table(BLACKLISTED_USERS), find_offenders(user_counts, threshold)
        ),
        lambda: upsert(store.table(CITY_TOTALS), city_counts),
        lambda: _update_province_top_k(province_counts, store),
        lambda: upsert(store.table(MINUTE_TREND), minute_counts),
    )


def read_report_tables(target: ResultStore) -> DataFrame:
    """Union the five report tables, tagging rows with ``table_name`` and filling missing columns with nulls."""
    tables = (
        target.table(spec).read().withColumn("table_name", F.lit(spec.name))
        for spec in REPORT_TABLES
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    ).select(
        "table_name",
        "date",
        "hour",
        "minute",
        "province",
        "city",
        "user_id",
        "ad_id",
        "click_count",
    )


def summarize_ad_report(target: ResultStore) -> DataFrame:
    """Return daily click totals and row counts for reconciling the :func:`start_ad_report` tables."""

    def aggregate_daily(spec: TableSpec, clicks: str, rows: str) -> DataFrame:
        by_day = target.table(spec).read().groupBy("date")
        return by_day.agg(F.sum("click_count").alias(clicks), F.count("*").alias(rows))

    blacklisted_counts = (
        target.table(USER_COUNTS)
        .read()
        .join(target.table(BLACKLISTED_USERS).read(), "user_id", "left_semi")
        .groupBy("date")
        .agg(F.count_distinct("user_id").alias("blacklisted_users"))
    )
    return (
        aggregate_daily(USER_COUNTS, "all_clicks", "user_count_rows")
        .join(aggregate_daily(CITY_TOTALS, "kept_clicks", "stat_rows"), "date", "left")
        .join(
            aggregate_daily(PROVINCE_TOP_ADS, "top_clicks", "top_rows"), "date", "left"
        )
        .join(
            aggregate_daily(MINUTE_TREND, "trend_clicks", "trend_rows"), "date", "left"
        )
        .join(blacklisted_counts, "date", "left")
        .fillna(0)
        .select(
            F.to_date("date").alias("click_day"),
            *("all_clicks", "kept_clicks", "top_clicks"),
            *("user_count_rows", "stat_rows", "top_rows", "trend_rows"),
            "blacklisted_users",
        )
    )


def start_user_counts(
    clicks: DataFrame,
    target: ResultStore,
    *,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Maintain click counts per day, user and ad."""
    counts = ads.count_per_user(
        with_optional_watermark(clicks, "click_time", max_lateness)
    )
    return start_upserts(counts, target, USER_COUNTS, interval)


def start_blacklist(
    clicks: DataFrame,
    banned: DataFrame,
    target: FolderStore,
    threshold: int = OFFENCE_THRESHOLD,
    *,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Blacklist users as soon as they have clicked one ad ``threshold`` times in a day.

    Only counts at or above the threshold are emitted, and only those users' blacklist entries are written.
    """
    ban_list = BanList.snapshot(banned)

    def process_batch(changed: DataFrame, store: FolderStore) -> None:
        offences_table = store.table(OFFENCES)
        existing_offences = semi_join_keys(
            offences_table.read_alongside(changed), changed, ["user_id"]
        )
        blacklist_updates = ban_list.mark(offender_changes(changed, existing_offences))
        store.table(BLACKLIST).add_counts(
            blacklist_updates.withColumnRenamed("banned", "already_banned")
        )
        upsert(offences_table, changed)

    counts = ads.count_per_user(
        with_optional_watermark(clicks, "click_time", max_lateness)
    )
    return start_batches(
        counts.filter(F.col("click_count") >= threshold),
        target,
        BLACKLIST.name,
        process_batch,
        interval,
    )


def start_city_totals(
    clicks: DataFrame,
    banned: DataFrame,
    target: ResultStore,
    *,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Maintain click counts per day, province, city and ad, excluding banned users."""
    return start_upserts(
        ads.count_per_city(_filter_clicks(clicks, banned, max_lateness)),
        target,
        CITY_TOTALS,
        interval,
    )


def start_minute_trend(
    clicks: DataFrame,
    banned: DataFrame,
    target: ResultStore,
    *,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Maintain click counts per minute and ad, excluding banned users."""
    return start_upserts(
        ads.count_per_minute(_filter_clicks(clicks, banned, max_lateness)),
        target,
        MINUTE_TREND,
        interval,
    )


def start_province_leaders(
    clicks: DataFrame,
    banned: DataFrame,
    target: ResultStore,
    k: int = 3,
    *,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Maintain the top ``k`` ads by clicks per day and province, excluding banned users."""
    totals = ads.count_per_province(_filter_clicks(clicks, banned, max_lateness))
    return start_batches(
        totals,
        target,
        PROVINCE_TOP_ADS.name,
        partial(_update_province_top_k, k=k),
        interval,
    )


def start_trailing_hour(
    clicks: DataFrame,
    target: ResultStore,
    *,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Maintain click counts per ad over a one-hour window that slides every ten minutes."""
    counts = ads.count_per_sliding_window(
        with_optional_watermark(clicks, "click_time", max_lateness)
    )
    return start_upserts(
        counts.withColumn("window_day", F.to_date("window_end")),
        target,
        TRAILING_HOUR,
        interval,
    )


def start_late_split(
    clicks: DataFrame,
    target: FolderStore,
    limit_seconds: int = HOUR,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain hourly counts per ad, and write clicks that reached the broker late to a separate table.

    Lateness is derived from the row itself rather than a watermark, so it is deterministic across replays.
    """
    is_late = ads.is_late(limit_seconds)

    def process_batch(batch: DataFrame, store: FolderStore) -> None:
        by_hour = batch.groupBy(
            F.to_date("click_time").alias("click_day"),
            F.date_trunc("hour", "click_time").alias("hour_start"),
            "ad_id",
        )
        counts = by_hour.agg(
            F.count_if(~is_late).alias("on_time_clicks"),
            F.count_if(is_late).alias("late_clicks"),
        )
        store.table(HOURLY_CLICK_COUNTS).add_counts(counts)
        store.table(LATE_CLICKS).append(batch.filter(is_late))

    return start_batches(
        ads.filter_complete_clicks(clicks),
        target,
        "ad_late_split",
        process_batch,
        interval,
    )


def _filter_clicks(
    clicks: DataFrame, banned: DataFrame, max_lateness: str | None
) -> DataFrame:
    return BanList.snapshot(banned).drop_from(
        with_optional_watermark(clicks, "click_time", max_lateness)
    )


def _update_province_top_k(changed: DataFrame, store: ResultStore, k: int = 3) -> None:
    key_cols = ["date", "province", "ad_id"]
    rank_fn = partial(ads.top_ads_by_province, k=k)
    update_top_k(
        store.table(PROVINCE_TOP_ADS),
        changed.select(*key_cols, "click_count"),
        key_cols,
        rank_fn,
    )
