"""Decoding and counting ad clicks.

All functions except the ranking support both batch and streaming DataFrames. Counts use event-time windows,
so a watermark on ``click_time`` lets a stream evict state for closed windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.json import is_string, parse_json_object, parse_json_shapes
from shoptrail.functions.kinds import has_user
from shoptrail.functions.numbers import HOUR, MICROS_PER_SECOND
from shoptrail.functions.text import DAY_FORMAT, parse_id, parse_time
from shoptrail.primitives.ranking import top_k_per_group

CLICK_FIELDS = ("click_time", "province", "city", "user_id", "ad_id")
# Grouping keys for each level of the ad report, in addition to day and ad.
AGGREGATION_LEVELS = {
    "user": ("user_id",),
    "city": ("province", "city"),
    "province": ("province",),
    "minute": ("hour", "minute"),
}


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse the JSON ``payload`` of broker messages, adding a ``status`` and the five click fields.

    The status is the first validation failure (``not_object``, ``bad_time`` or ``bad_id``), or ``ok``. Click
    fields are null for invalid messages. Ids may be quoted. A non-string province or city becomes null.
    """
    raw_fields = F.col("_json")

    def parse_location(key: str) -> Column:
        return F.when(
            is_string(raw_fields[key], parse_json_shapes(F.col("payload"), [key])[key]),
            raw_fields[key],
        )

    fields = {
        "click_time": parse_time(raw_fields["click_time"]),
        "province": parse_location("province"),
        "city": parse_location("city"),
        "user_id": parse_id(raw_fields["user_id"]),
        "ad_id": parse_id(raw_fields["ad_id"]),
    }
    status = (
        F.when(raw_fields.isNull(), "not_object")
        .when(F.col("click_time").isNull(), "bad_time")
        .when(F.col("user_id").isNull() | F.col("ad_id").isNull(), "bad_id")
        .otherwise("ok")
    )
    return (
        messages.withColumn("_json", parse_json_object(F.col("payload"), CLICK_FIELDS))
        .withColumns(fields)
        .withColumn("status", status)
        .select(
            *messages.columns,
            "status",
            *(
                F.when(F.col("status") == "ok", F.col(name)).alias(name)
                for name in fields
            ),
        )
    )


def filter_complete_clicks(clicks: DataFrame) -> DataFrame:
    """Return clicks that have a timestamp, a user and an ad. Only these are included in counts."""
    return clicks.filter(
        F.col("click_time").isNotNull() & has_user() & F.col("ad_id").isNotNull()
    )


def is_late(max_delay_seconds: int = HOUR) -> Column:
    """Check whether the broker received the click more than ``max_delay_seconds`` after its event time."""
    return (
        F.unix_micros("received_time") - F.unix_micros("click_time")
        > max_delay_seconds * MICROS_PER_SECOND
    )


def _count_per_period(
    clicks: DataFrame, period: str, time_formats: dict[str, str], *keys: str
) -> DataFrame:
    """Count complete clicks per period and key; ``time_formats`` maps output columns to window start formats."""
    counts = (
        filter_complete_clicks(clicks)
        .groupBy(F.window("click_time", period), *keys)
        .count()
    )
    time_cols = (
        F.date_format("window.start", pattern).alias(name)
        for name, pattern in time_formats.items()
    )
    return counts.select(*time_cols, *keys, F.col("count").alias("click_count"))


def count_per_user(clicks: DataFrame) -> DataFrame:
    """Count clicks per day, user and ad."""
    return _count_per_period(clicks, "1 day", {"date": DAY_FORMAT}, "user_id", "ad_id")


def count_per_city(clicks: DataFrame) -> DataFrame:
    """Count clicks per day, province, city and ad. Locations match exactly, and null forms its own group."""
    return _count_per_period(
        clicks, "1 day", {"date": DAY_FORMAT}, "province", "city", "ad_id"
    )


def count_per_province(clicks: DataFrame) -> DataFrame:
    """Count clicks per day, province and ad."""
    return _count_per_period(clicks, "1 day", {"date": DAY_FORMAT}, "province", "ad_id")


def count_per_minute(clicks: DataFrame) -> DataFrame:
    """Count clicks per calendar minute and ad."""
    return _count_per_period(
        clicks, "1 minute", {"date": DAY_FORMAT, "hour": "HH", "minute": "mm"}, "ad_id"
    )


def count_at_every_level(clicks: DataFrame) -> DataFrame:
    """Count complete clicks per day and ad at each ``level`` of :data:`AGGREGATION_LEVELS`.

    Keys that do not apply to a level are null. Clicks flagged ``banned`` are counted only at the user level.
    """
    level = F.col("level")
    grouping_cols = {
        key: F.when(
            level.isin(
                [name for name, keys in AGGREGATION_LEVELS.items() if key in keys]
            ),
            F.col(key),
        )
        for level_keys in AGGREGATION_LEVELS.values()
        for key in level_keys
    }
    counts = (
        clicks.withColumns(
            {
                "hour": F.date_format("click_time", "HH"),
                "minute": F.date_format("click_time", "mm"),
            }
        )
        .withColumn("level", F.explode(F.lit(list(AGGREGATION_LEVELS))))
        .filter(~F.col("banned") | (level == "user"))
        .withColumns(grouping_cols)
        .groupBy(F.window("click_time", "1 day"), "ad_id", "level", *grouping_cols)
        .agg(F.count("*").alias("click_count"))
    )
    return counts.withColumn("date", F.date_format("window.start", DAY_FORMAT)).drop(
        "window"
    )


def count_per_sliding_window(
    clicks: DataFrame, length: str = "60 minutes", slide: str = "10 minutes"
) -> DataFrame:
    """Count clicks per ad in sliding windows, each identified by its exclusive ``window_end``."""
    counts = (
        filter_complete_clicks(clicks)
        .groupBy(F.window("click_time", length, slide), "ad_id")
        .count()
    )
    return counts.select(
        F.col("window.end").alias("window_end"),
        "ad_id",
        F.col("count").alias("click_count"),
    )


def top_ads_by_province(totals: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most clicked ads per day and province, given city-level or province-level totals."""
    province_totals = totals.groupBy("date", "province", "ad_id").agg(
        F.sum("click_count").alias("click_count")
    )
    top_ads = top_k_per_group(
        province_totals, ["date", "province"], [F.desc("click_count"), "ad_id"], k
    )
    return top_ads.select("date", "province", "rank", "ad_id", "click_count")
