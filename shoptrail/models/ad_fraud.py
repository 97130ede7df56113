"""Detect ad click fraud using manual bans as training labels."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.models.logistic import fit_and_score
from shoptrail.operators.ad_abuse import flag_banned_users
from shoptrail.operators.ads import filter_complete_clicks
from shoptrail.primitives.joins import lookup_join
from shoptrail.runtime import materialize, run_concurrently

FEATURES = (
    "volume",
    "clicks_per_ad",
    "clicks_per_day",
    "largest_burst",
    "night_share",
    "in_step_share",
)
NIGHT_ENDS_AT_HOUR = 6


def score_ad_fraud(
    clicks: DataFrame, banned_users: DataFrame, num_folds: int = 4
) -> DataFrame:
    """Estimate the ban probability of each user with clicks, using only click features.

    Scores are out-of-fold: users are hashed into folds, and each fold is scored by a model trained on the others.
    This prevents label leakage, so a high score for an unbanned user suggests undetected fraud.
    """
    user_features = _build_user_click_features(clicks).withColumn(
        "fold", F.pmod(F.xxhash64("user_id"), num_folds)
    )
    labeled = materialize(flag_banned_users(user_features, banned_users))

    def score_fold(fold: int) -> DataFrame:
        is_holdout = F.col("fold") == fold
        return fit_and_score(
            labeled.filter(~is_holdout),
            labeled.filter(is_holdout),
            "banned",
            FEATURES,
            penalty=0.2,
        )

    scored_folds = run_concurrently(
        clicks.sparkSession, *(partial(score_fold, fold) for fold in range(num_folds))
    )
    return reduce(DataFrame.unionByName, scored_folds).select(
        "user_id", "click_count", "banned", "score"
    )


def _build_user_click_features(clicks: DataFrame) -> DataFrame:
    """Build per-user fraud features: bursts on one ad, night clicks and clicks synchronized with other users."""
    slot_keys = ["ad_id", "second"]
    unique_clicks = materialize(
        filter_complete_clicks(clicks)
        .select(
            "click_id",
            "user_id",
            "ad_id",
            F.date_trunc("second", "click_time").alias("second"),
        )
        .distinct()
    )
    shared_slots = (
        unique_clicks.groupBy(*slot_keys)
        .agg((F.min("user_id") < F.max("user_id")).alias("in_step"))
        .filter("in_step")
    )
    total_clicks = F.sum("clicks")
    return (
        lookup_join(unique_clicks, shared_slots, slot_keys, "left")
        .groupBy("user_id", "ad_id", F.to_date("second").alias("day"))
        .agg(
            F.count("*").alias("clicks"),
            F.count_if(F.hour("second") < NIGHT_ENDS_AT_HOUR).alias("at_night"),
            F.count("in_step").alias("in_step"),
        )
        .groupBy("user_id")
        .agg(
            total_clicks.alias("click_count"),
            F.log(total_clicks).alias("volume"),
            F.log(total_clicks / F.count_distinct("ad_id")).alias("clicks_per_ad"),
            F.log(total_clicks / F.size(F.collect_set("day"))).alias("clicks_per_day"),
            F.log(F.max("clicks")).alias("largest_burst"),
            # Smooth the denominator so that users with very few clicks don't get extreme ratios by chance.
            (F.sum("at_night") / (total_clicks + 5)).alias("night_share"),
            (F.sum("in_step") / (total_clicks + 5)).alias("in_step_share"),
        )
    )
