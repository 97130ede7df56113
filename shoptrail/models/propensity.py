"""Propensity models for payment conversion and user retention."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.constants import timestamp_literal
from shoptrail.functions.kinds import (
    has_session,
    has_user,
    is_click,
    is_order,
    is_payment,
    is_search,
)
from shoptrail.functions.numbers import DAY, MINUTE, seconds_between
from shoptrail.models.logistic import fit_and_score
from shoptrail.operators.actions import filter_valid_times
from shoptrail.operators.sessions import find_heavy_sessions
from shoptrail.primitives.joins import lookup_join
from shoptrail.primitives.skew import HeavyKeys
from shoptrail.runtime import materialize, materialize_with_metrics

USER_FEATURES = ("known", "sex", "age_band", "professional")
# Number of sessions at which a user's own payment rate has the same weight as the global rate.
HISTORY_PRIOR_SESSIONS = 10


def predict_payment(
    actions: DataFrame, users: DataFrame, cutoff: datetime, window_seconds: int = MINUTE
) -> DataFrame:
    """Predict the probability of payment after the first ``window_seconds`` of each session from the cutoff onward.

    Features come from that initial window, the user's attributes and the user's payment rate before the cutoff.
    Sessions with a payment inside the window are excluded. ``paid`` is the actual outcome.
    """
    is_train = F.col("start_time") < timestamp_literal(cutoff)
    early_features, metrics = materialize_with_metrics(
        _build_early_session_features(actions, window_seconds),
        rate=F.avg(F.when(is_train, F.col("paid").cast("int"))),
    )
    history = (
        early_features.filter(is_train)
        .groupBy("user_id")
        .agg(F.count("*").alias("tried"), F.count_if("paid").alias("won"))
    )
    # Leave-one-out: exclude each training session from its user's history to prevent label leakage.
    paid_count = F.coalesce(
        F.col("won") - (is_train & F.col("paid")).cast("int"), F.lit(0)
    )
    session_count = F.coalesce(F.col("tried") - is_train.cast("int"), F.lit(0))
    base_rate = metrics["rate"] or 0.5
    log_lift = F.log(
        (paid_count + HISTORY_PRIOR_SESSIONS * base_rate)
        / (session_count + HISTORY_PRIOR_SESSIONS)
        / base_rate
    )
    with_history = lookup_join(early_features, history, "user_id", "left").withColumn(
        "habit", log_lift
    )
    sessions = materialize(_with_user_features(with_history, users))

    feature_cols = [
        "first_page",
        "last_page",
        "steps",
        "searches",
        "clicks",
        "orders",
        "span",
        "habit",
        *USER_FEATURES,
    ]
    scored = fit_and_score(
        sessions.filter(is_train), sessions.filter(~is_train), "paid", feature_cols
    )
    return scored.select("session_id", "paid", "score")


def _build_early_session_features(actions: DataFrame, window_seconds: int) -> DataFrame:
    """Build features from each session's first ``window_seconds``, labeled with whether it ``paid`` later.

    Sessions with a payment inside the window are excluded.
    """
    action_flags = {"searches": is_search(), "clicks": is_click(), "orders": is_order()}
    events = (
        filter_valid_times(actions)
        .filter(has_session())
        .withColumns({**action_flags, "pays": is_payment()})
        .select(
            "session_id", "user_id", "action_time", "page_id", "pays", *action_flags
        )
    )
    elapsed = seconds_between("start_time", "action_time")
    sort_key = F.struct("action_time", "page_id")
    return (
        _with_start_and_payment_times(events, find_heavy_sessions(actions))
        .filter(
            F.col("paid_at").isNull()
            | (seconds_between("start_time", "paid_at") > window_seconds)
        )
        .filter(elapsed <= window_seconds)
        .groupBy("session_id", "start_time", F.col("paid_at").isNotNull().alias("paid"))
        .agg(
            F.min("user_id").alias("user_id"),
            F.min(sort_key)["page_id"].cast("string").alias("first_page"),
            F.max(sort_key)["page_id"].cast("string").alias("last_page"),
            F.log(F.count("*")).alias("steps"),
            (F.max(elapsed) / window_seconds).alias("span"),
            *(F.log1p(F.count_if(name)).alias(name) for name in action_flags),
        )
    )


def _with_start_and_payment_times(
    events: DataFrame, heavy_sessions: HeavyKeys
) -> DataFrame:
    """Add the session's ``start_time`` and first payment time, ``paid_at``, to each row."""
    time_aggs = {
        "start_time": F.min("action_time"),
        "paid_at": F.min(F.when(F.col("pays"), F.col("action_time"))),
    }

    def add_via_window(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: agg.over(Window.partitionBy("session_id"))
                for name, agg in time_aggs.items()
            }
        )

    def add_via_broadcast(df: DataFrame) -> DataFrame:
        # The number of heavy sessions is bounded, so broadcast their timestamps to avoid shuffling their rows.
        session_times = df.groupBy("session_id").agg(
            *(agg.alias(name) for name, agg in time_aggs.items())
        )
        return df.join(F.broadcast(session_times), "session_id")

    return heavy_sessions.route(events, whole=add_via_window, split=add_via_broadcast)


def predict_return(
    actions: DataFrame, users: DataFrame, cutoff: datetime, horizon_days: int = 7
) -> DataFrame:
    """Predict the probability that each user seen before the cutoff returns within ``horizon_days``.

    The model is trained on recency and frequency features from a snapshot one horizon before the cutoff.
    ``returned`` is the actual outcome.
    """
    # Day offsets are relative to the cutoff, so -1 is the last day before it.
    day_offset = F.floor(
        seconds_between(timestamp_literal(cutoff), "action_time") / DAY
    )
    active_days = materialize(
        filter_valid_times(actions)
        .filter(
            has_user()
            & (
                F.col("action_time")
                < timestamp_literal(cutoff + timedelta(days=horizon_days))
            )
        )
        .groupBy("user_id", day_offset.alias("day"))
        .agg(F.count("*").alias("rows"))
    )

    def build_snapshot(as_of_day: int) -> DataFrame:
        days_ago = as_of_day - F.col("day")

        def log_decayed_sum(half_life_days: int, value: Column) -> Column:
            return F.log1p(
                F.sum(
                    F.when(days_ago > 0, value * F.pow(0.5, days_ago / half_life_days))
                )
            )

        user_activity = active_days.groupBy("user_id").agg(
            F.bool_or(days_ago.between(1 - horizon_days, 0)).alias("returned"),
            F.log(
                F.min(F.when(days_ago > 0, F.least(days_ago, F.lit(8 * horizon_days))))
            ).alias("absence"),
            log_decayed_sum(3, F.lit(1)).alias("recent_days"),
            log_decayed_sum(10, F.lit(1)).alias("regular_days"),
            log_decayed_sum(10, F.col("rows")).alias("volume"),
        )
        return _with_user_features(
            user_activity.filter(F.col("absence").isNotNull()), users
        )

    feature_cols = ["absence", "recent_days", "regular_days", "volume", "known"]
    scored = fit_and_score(
        materialize(build_snapshot(-horizon_days)),
        build_snapshot(0),
        "returned",
        feature_cols,
    )
    return scored.select("user_id", "returned", "score")


def _with_user_features(df: DataFrame, users: DataFrame) -> DataFrame:
    age_band = F.floor(F.col("age") / 10).cast("string")
    profiles = users.select(
        "user_id",
        F.lit(1.0).alias("known"),
        "sex",
        age_band.alias("age_band"),
        "professional",
    )
    return df.join(profiles, "user_id", "left")
