"""Click fraud detection: bans, blacklisting, threshold evaluation, click rings and traffic spikes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.ads import filter_complete_clicks, count_per_user
from shoptrail.primitives.graphs import connected_components
from shoptrail.primitives.joins import lookup_join
from shoptrail.primitives.pairs import connecting_pairs
from shoptrail.runtime import materialize, materialize_with_metrics

OFFENCE_THRESHOLD = 20
CANDIDATE_THRESHOLDS = (2, 3, 5, 10, 15, 20, 30, 50, 100)
MAX_BROADCAST_BANS = 5_000_000
BAN_SALTS = 64
# An (ad, second) group with more accounts than this is not compared pairwise.
LARGE_GROUP_SIZE = 32


@dataclass(frozen=True)
class BanList:
    """A snapshot of the banned users and its row count."""

    users: DataFrame
    size: int

    @classmethod
    def snapshot(cls, banned_users: DataFrame) -> BanList:
        users, metrics = materialize_with_metrics(
            banned_users.select("user_id").distinct(), size=F.count("*")
        )
        return cls(users, metrics["size"])

    def mark(self, df: DataFrame, max_broadcast: int = MAX_BROADCAST_BANS) -> DataFrame:
        """Add a ``banned`` flag indicating whether the row's user is on the list.

        Stateful streams have no adaptive query execution to handle skewed users, so the list is broadcast if it
        has at most ``max_broadcast`` rows. Otherwise the join is salted.
        """
        flags = self.users.withColumn("banned", F.lit(True))
        if self.size <= max_broadcast:
            joined = df.join(F.broadcast(flags), "user_id", "left")
        else:
            salted_df = df.withColumn("_salt", F.spark_partition_id() % BAN_SALTS)
            salted_flags = flags.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), F.lit(BAN_SALTS - 1)))
            )
            joined = salted_df.join(salted_flags, ["user_id", "_salt"], "left").drop(
                "_salt"
            )
        return joined.withColumn("banned", F.col("banned").isNotNull())

    def drop_from(
        self, clicks: DataFrame, max_broadcast: int = MAX_BROADCAST_BANS
    ) -> DataFrame:
        """Filter out clicks from banned users."""
        return self.mark(clicks, max_broadcast).filter(~F.col("banned")).drop("banned")


def flag_banned_users(
    df: DataFrame, banned_users: DataFrame, flag_col: str = "banned"
) -> DataFrame:
    """Add a flag indicating whether the row's user is on the ban list, which may contain duplicates."""
    flags = banned_users.select("user_id", F.lit(True).alias(flag_col)).distinct()
    return lookup_join(df, flags, "user_id", "left").fillna(False, [flag_col])


def find_offenders(
    user_counts: DataFrame, threshold: int = OFFENCE_THRESHOLD
) -> DataFrame:
    """Find users with at least ``threshold`` clicks on one ad in a day, given :func:`count_per_user` output."""
    return (
        user_counts.filter(F.col("click_count") >= threshold)
        .groupBy("user_id")
        .agg(
            F.min(F.to_date("date")).alias("first_offence_day"),
            F.count("*").alias("offences"),
            F.max("click_count").alias("max_clicks"),
        )
    )


def offender_changes(offences: DataFrame, known_offences: DataFrame) -> DataFrame:
    """Compute the incremental update to :func:`find_offenders` output from new and updated offences.

    Offences already in ``known_offences`` are not counted again.
    """
    join_keys = ["date", "user_id", "ad_id"]
    return (
        offences.join(
            known_offences.select(*join_keys, F.lit(True).alias("known")),
            join_keys,
            "left",
        )
        .groupBy("user_id")
        .agg(
            F.min(F.to_date("date")).alias("first_offence_day"),
            F.count_if(F.col("known").isNull()).alias("offences"),
            F.max("click_count").alias("max_clicks"),
        )
    )


def find_click_rings(
    clicks: DataFrame, banned_users: DataFrame, min_co_clicks: int = 3
) -> DataFrame:
    """Find click rings as connected components of accounts.

    Two accounts are linked if they click the same ad in the same second at least ``min_co_clicks`` times.
    """
    events = filter_complete_clicks(clicks).select(
        "ad_id", F.unix_seconds("click_time").alias("second"), "user_id"
    )
    edges = connecting_pairs(
        materialize(events.distinct()),
        ["ad_id", "second"],
        "user_id",
        min_co_clicks,
        LARGE_GROUP_SIZE,
    )
    components = connected_components(edges.toDF("src", "dst"))
    members = flag_banned_users(components.toDF("user_id", "ring_id"), banned_users)
    rings = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_size"), F.count_if("banned").alias("banned_members")
    )
    return lookup_join(members, rings, "ring_id").select(
        "user_id", "ring_id", "ring_size", "banned_members"
    )


def evaluate_thresholds(
    clicks: DataFrame,
    banned_users: DataFrame,
    thresholds: Sequence[int] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Evaluate the blacklist against manual bans at each of the ``thresholds``.

    ``precision`` is the share of blacklisted users who are banned, and ``recall`` the share of banned users with
    clicks who are blacklisted. All thresholds are evaluated in one pass from each user's peak daily count on one ad.
    """
    peak_counts = (
        count_per_user(clicks)
        .groupBy("user_id")
        .agg(F.max("click_count").alias("peak"))
    )
    threshold_counts = (
        F.struct(
            F.lit(threshold).alias("threshold"),
            F.count_if(F.col("peak") >= threshold).alias("listed_users"),
            F.count_if((F.col("peak") >= threshold) & F.col("banned")).alias(
                "listed_banned_users"
            ),
        )
        for threshold in thresholds
    )
    return (
        flag_banned_users(peak_counts, banned_users)
        .agg(
            F.count("*").alias("users"),
            F.count_if("banned").alias("banned_users"),
            F.array(*threshold_counts).alias("rows"),
        )
        .filter(F.col("users") > 0)
        .select(F.inline("rows"), "banned_users")
        .withColumn("precision", F.try_divide("listed_banned_users", "listed_users"))
        .withColumn("recall", F.try_divide("listed_banned_users", "banned_users"))
    )


def find_click_spikes(
    clicks: DataFrame, min_score: float = 4.0, min_clicks: int = 10
) -> DataFrame:
    """Find hours in which an ad's clicks far exceed the count expected from its share of daily traffic.

    ``expected_clicks`` is the hourly total across all ads times the ad's daily share, so daily seasonality and
    day-long campaigns are not flagged. ``score`` is the z-score under a Poisson model. A spike with few ``users``
    suggests abuse, while many suggest organic interest. Redelivered clicks are deduplicated by ``click_id``.
    """
    day = F.to_date("hour_start")
    hourly_total, ad_daily_total, daily_total = (
        F.sum("click_count").over(Window.partitionBy(*keys))
        for keys in ([day, "hour_start"], [day, "ad_id"], [day])
    )
    return (
        filter_complete_clicks(clicks)
        .groupBy(F.date_trunc("hour", "click_time").alias("hour_start"), "ad_id")
        .agg(
            F.count_distinct("click_id").alias("click_count"),
            F.count_distinct("user_id").alias("users"),
        )
        .withColumn("expected_clicks", ad_daily_total / daily_total * hourly_total)
        .withColumn(
            "score",
            (F.col("click_count") - F.col("expected_clicks"))
            / F.sqrt("expected_clicks"),
        )
        .filter((F.col("score") >= min_score) & (F.col("click_count") >= min_clicks))
    )
