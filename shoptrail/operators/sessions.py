"""Rolling actions up into sessions.

A session is all rows that share a non-null ``session_id``; no pause splits it. Its user is the smallest
user id on those rows, ``visit_length`` the seconds from its first to its last valid time (0 without one),
and ``step_length`` its number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.kinds import has_session, is_search
from shoptrail.functions.numbers import seconds_between
from shoptrail.primitives.skew import HeavyKeys

USER_ATTRIBUTES = ("age", "professional", "city", "sex")


def find_heavy_sessions(rows: DataFrame) -> HeavyKeys:
    """The sessions too large to sort in one task, such as the one id that all clients without cookies share."""
    return HeavyKeys.find(rows, "session_id")


def roll_up_sessions(
    actions: DataFrame, *extra: Column, by: Sequence[str] = ()
) -> DataFrame:
    """One row per session, and per value of ``by``, with its user, times, lengths and ``extra`` aggregates.

    All measures have a fixed size and combine before the shuffle, so a huge session costs nothing more.
    """
    sessions = (
        actions.filter(has_session())
        .groupBy(*by, "session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("action_time").alias("start_time"),
            F.max("action_time").alias("end_time"),
            F.count("*").alias("step_length"),
            *extra,
        )
    )
    return _with_visit_length(sessions)


def merge_sessions(
    parts: DataFrame, *extra: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Combine roll-ups of disjoint sets of rows into the roll-up of all those rows."""
    sessions = parts.groupBy(*by, "session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("step_length").alias("step_length"),
        *extra,
    )
    return _with_visit_length(sessions)


def _with_visit_length(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn(
        "visit_length", F.coalesce(seconds_between("start_time", "end_time"), F.lit(0))
    )


def session_interests(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The sorted distinct ``search_keywords`` and ``click_category_ids`` of sessions that have any.

    Values are made distinct across the cluster first, so a session's task receives only what its two
    arrays will hold.
    """
    keyword = F.col("search_keyword")
    category = F.col("click_category_id")
    separately = F.stack(F.lit(2), keyword, F.lit(None), F.lit(None), category).alias(
        "keyword", "category"
    )
    return (
        actions.filter(has_session() & (is_search() | category.isNotNull()))
        .select(*by, "session_id", separately)
        .dropna(how="all", subset=["keyword", "category"])
        .distinct()
        .groupBy(*by, "session_id")
        .agg(
            F.sort_array(F.collect_list("keyword")).alias("search_keywords"),
            F.sort_array(F.collect_list("category")).alias("click_category_ids"),
        )
    )


def summarize_sessions(actions: DataFrame) -> DataFrame:
    """One record per session with its user, keywords, categories, times, duration and depth."""
    return (
        roll_up_sessions(actions)
        .join(session_interests(actions), "session_id", "left")
        .select(
            "session_id",
            "user_id",
            F.coalesce("search_keywords", F.array()).alias("search_keywords"),
            F.coalesce("click_category_ids", F.array()).alias("click_category_ids"),
            "start_time",
            "end_time",
            "visit_length",
            "step_length",
        )
    )


def join_user_attributes(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Attach the user's age, profession, home city and sex; sessions of unknown users drop out.

    The user table grows with the shop, so there is no broadcast hint. Adaptive execution splits the
    partition of the guest account.
    """
    joined = sessions.join(users.select("user_id", *USER_ATTRIBUTES), "user_id")
    return joined.select(*sessions.columns, *USER_ATTRIBUTES)
