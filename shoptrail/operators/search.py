"""Search conversion, click attribution, trends and refinements. Keywords are compared without normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.kinds import has_session, is_click, is_payment, is_search
from shoptrail.operators.actions import filter_valid_times
from shoptrail.operators.sessions import find_heavy_sessions
from shoptrail.primitives.joins import as_of_join, lookup_join
from shoptrail.primitives.ranking import top_k_per_group
from shoptrail.primitives.sequences import with_next
from shoptrail.runtime import materialize


def _select_searches(actions: DataFrame) -> DataFrame:
    searches = filter_valid_times(actions).filter(has_session() & is_search())
    return searches.select(
        "session_id", "action_time", F.col("search_keyword").alias("keyword")
    )


def measure_keyword_conversion(actions: DataFrame) -> DataFrame:
    """Count sessions per keyword, and how many clicked or paid at or after their first search for it."""
    first_searches = (
        _select_searches(actions)
        .groupBy("session_id", "keyword")
        .agg(F.count("*").alias("searches"), F.min("action_time").alias("first_search"))
    )
    last_conversions = (
        actions.filter(has_session() & (is_click() | is_payment()))
        .groupBy("session_id")
        .agg(
            F.max(F.when(is_click(), F.col("action_time"))).alias("last_click"),
            F.max(F.when(is_payment(), F.col("action_time"))).alias("last_payment"),
        )
    )
    return (
        lookup_join(first_searches, last_conversions, "session_id", "left")
        .groupBy("keyword")
        .agg(
            F.sum("searches").alias("searches"),
            F.count("*").alias("sessions"),
            F.count_if(F.col("last_click") >= F.col("first_search")).alias(
                "clicking_sessions"
            ),
            F.count_if(F.col("last_payment") >= F.col("first_search")).alias(
                "paying_sessions"
            ),
        )
        .withColumn("pay_rate", F.col("paying_sessions") / F.col("sessions"))
    )


def attribute_clicks_to_searches(actions: DataFrame) -> DataFrame:
    """Attribute each click to the ``keyword`` of its session's latest search at or before the click.

    Returns ``action_time``, the clicked product and category, and their count in ``clicks``. Ties between
    simultaneous searches are broken by the smallest keyword. Clicks without a matching search are dropped.
    """
    clicks = filter_valid_times(actions).filter(has_session() & is_click())
    clicks = clicks.select(
        "session_id", "action_time", "click_product_id", "click_category_id"
    )
    searches = _select_searches(actions)
    heavy_keys = find_heavy_sessions(actions)
    attributed = as_of_join(
        clicks,
        searches,
        ["session_id"],
        "action_time",
        "keyword",
        heavy_keys,
        smallest_wins=True,
    )
    return attributed.filter(F.col("keyword").isNotNull()).withColumnRenamed(
        "copies", "clicks"
    )


def top_products_per_keyword(actions: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` products per keyword by attributed clicks, with the keyword's total clicks."""
    counts = materialize(
        attribute_clicks_to_searches(actions)
        .groupBy("keyword", F.col("click_product_id").alias("product_id"))
        .agg(F.sum("clicks").alias("click_count"))
    )
    totals = counts.groupBy("keyword").agg(F.sum("click_count").alias("keyword_clicks"))
    top_products = top_k_per_group(
        counts, ["keyword"], [F.desc("click_count"), "product_id"], k
    )
    return top_products.join(totals, "keyword").select(
        "keyword", "rank", "product_id", "click_count", "keyword_clicks"
    )


def find_trending_keywords(actions: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` keywords per day by day-over-day increase in distinct sessions."""
    keyword_window = Window.partitionBy("keyword").orderBy("search_day")
    searched_day_before = (
        F.datediff("search_day", F.lag("search_day").over(keyword_window)) == 1
    )
    increase = F.col("sessions") - F.col("previous_sessions")
    trending = (
        _select_searches(actions)
        .groupBy(F.to_date("action_time").alias("search_day"), "keyword")
        .agg(F.count_distinct("session_id").alias("sessions"))
        .withColumn(
            "previous_sessions",
            F.when(
                searched_day_before, F.lag("sessions").over(keyword_window)
            ).otherwise(0),
        )
        .filter(increase > 0)
    )
    top_keywords = top_k_per_group(
        trending, ["search_day"], [increase.desc(), "keyword"], k
    )
    return top_keywords.select(
        "search_day", "rank", "keyword", "sessions", "previous_sessions"
    )


def count_refinements(actions: DataFrame) -> DataFrame:
    """Count transitions between different keywords in consecutive searches within a session."""
    counts = materialize(
        with_next(
            _select_searches(actions),
            ["session_id"],
            ["action_time", "keyword"],
            find_heavy_sessions(actions),
        )
        .filter(F.col("keyword") != F.col("next_keyword"))
        .groupBy("keyword", "next_keyword")
        .agg(
            F.count("*").alias("refinements"),
            F.count_distinct("session_id").alias("sessions"),
        )
    )
    totals = counts.groupBy("keyword").agg(F.sum("refinements").alias("total"))
    share = F.col("refinements") / F.col("total")
    return lookup_join(counts, totals, "keyword").select(
        *counts.columns, share.alias("share")
    )
