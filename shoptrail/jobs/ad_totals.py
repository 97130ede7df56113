"""Batch jobs that maintain the stored ad aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.ad_abuse import BanList
from shoptrail.operators.ads import (
    filter_complete_clicks,
    count_per_city,
    count_per_user,
)
from shoptrail.operators.estimates import sketch_daily_audiences
from shoptrail.runtime import cached, materialize_with_metrics
from shoptrail.schemas import AD_CLICKS, TableSpec
from shoptrail.sinks.folder import FolderStore

CITY_TOTALS = TableSpec(
    "ad_stat",
    "date string, province string, city string, ad_id bigint, click_count bigint",
    key=("date", "province", "city", "ad_id"),
    partition_by="date",
    merge={"click_count": "max"},
)
# Clicks already included in the totals. Counts alone cannot distinguish late-arriving clicks from replayed ones.
PROCESSED_CLICKS = TableSpec(
    "ad_stat_click", f"{AD_CLICKS.ddl}, click_day date", partition_by="click_day"
)
DAILY_AUDIENCES = TableSpec(
    "ad_daily_audience",
    "click_day date, ad_id bigint, audience binary",
    partition_by="click_day",
)


def store_city_totals(clicks: DataFrame, target: FolderStore) -> None:
    """Incrementally update the click counts per day, city and ad, including clicks from banned users.

    Previously loaded clicks are not double-counted. Every date partition with clicks in the input is recomputed,
    so bans must be reapplied to those dates afterwards.
    """
    processed_table = target.table(PROCESSED_CLICKS)
    incoming = PROCESSED_CLICKS.conform(
        filter_complete_clicks(clicks).withColumn("click_day", F.to_date("click_time"))
    )
    days = processed_table.partitions_of(incoming)
    processed_table.append(incoming.exceptAll(processed_table.read(days)))
    target.table(CITY_TOTALS).replace(count_per_city(processed_table.read(days)))


def apply_bans(
    clicks: DataFrame, banned_users: DataFrame, target: FolderStore
) -> DataFrame:
    """Remove banned users' clicks from the stored totals and return the totals that changed.

    ``clicks`` must be the source of the stored totals and ``banned_users`` the complete ban list. Dates with
    clicks from a banned user are recomputed rather than decremented, so reapplying the same bans is
    idempotent. Totals that reach zero are deleted.
    """
    totals = target.table(CITY_TOTALS)
    bans = BanList.snapshot(banned_users)
    days = totals.partitions_of(count_per_user(clicks).join(bans.users, "user_id"))
    affected_clicks = clicks.filter(F.to_date("click_time").cast("string").isin(days))
    old_counts = totals.read(days).withColumnRenamed("click_count", "old_count")
    new_counts = count_per_city(bans.drop_from(affected_clicks)).withColumnRenamed(
        "click_count", "new_count"
    )
    changes, metrics = materialize_with_metrics(
        old_counts.unionByName(new_counts, allowMissingColumns=True)
        .groupBy(*CITY_TOTALS.key)
        .agg(
            F.max("old_count").alias("old_count"),
            F.coalesce(F.max("new_count"), F.lit(0)).alias("new_count"),
        )
        .filter(F.col("old_count") != F.col("new_count"))
        .withColumn(
            "change", F.when(F.col("new_count") == 0, "delete").otherwise("update")
        ),
        rows=F.count("*"),
    )
    if metrics["rows"]:
        totals.swap(
            changes,
            changes.filter(F.col("new_count") > 0).withColumnRenamed(
                "new_count", "click_count"
            ),
        )
    return changes


def store_daily_audiences(clicks: DataFrame, target: FolderStore) -> None:
    """Merge the clicks' users into the stored HyperLogLog sketch per day and ad. Reloading clicks is idempotent."""
    audiences = target.table(DAILY_AUDIENCES)
    with cached(sketch_daily_audiences(clicks)) as new_sketches:
        sketches = audiences.read_alongside(new_sketches).unionByName(new_sketches)
        audiences.replace(
            sketches.groupBy("click_day", "ad_id").agg(
                F.hll_union_agg("audience").alias("audience")
            )
        )
