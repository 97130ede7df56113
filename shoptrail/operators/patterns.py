"""Frequent pattern mining for category itemsets and page sequences."""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.kinds import has_session, is_category_click
from shoptrail.functions.text import join_values
from shoptrail.operators.pages import PATH_ORDER, ROUTE_SEPARATOR, page_views
from shoptrail.operators.sessions import find_heavy_sessions
from shoptrail.primitives.joins import as_of_join
from shoptrail.primitives.partitioning import repartition_for_expansion
from shoptrail.primitives.sequences import collect_in_order, with_event_position
from shoptrail.primitives.skew import HeavyKeys
from shoptrail.runtime import materialize, materialize_with_metrics


def mine_category_sets(
    actions: DataFrame, min_support: float = 0.002, min_sessions: int = 10
) -> DataFrame:
    """Mine frequent itemsets of categories clicked in the same session, using parallel FP-growth."""
    baskets, metrics = materialize_with_metrics(
        actions.filter(has_session() & is_category_click())
        .groupBy("session_id")
        .agg(F.collect_set("click_category_id").alias("items")),
        total=F.count("*"),
    )
    min_count = _min_support_count(metrics["total"], min_support, min_sessions)
    if min_count > metrics["total"]:
        itemsets = baskets.limit(0).select(
            "items", F.lit(0).cast("bigint").alias("freq")
        )
    else:
        # Subtract 0.5 so that floating-point error cannot change the minimum support count.
        fp_growth = FPGrowth(minSupport=(min_count - 0.5) / metrics["total"])
        itemsets = fp_growth.fit(
            repartition_for_expansion(baskets, "session_id")
        ).freqItemsets
    return itemsets.select(
        join_values(F.sort_array("items")).alias("category_ids"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("sessions"),
        (F.col("freq") / metrics["total"]).alias("support"),
    )


def mine_page_sequences(
    actions: DataFrame,
    min_support: float = 0.05,
    min_sessions: int = 5,
    max_length: int = 5,
) -> DataFrame:
    """Mine frequent sequences of two to ``max_length`` pages from session paths, with gaps allowed.

    Implements PrefixSpan with joins. A *match* is a sequence (one column per page) and the path suffix after its
    earliest occurrence. Each pass extends the matches of frequent sequences by one page and counts their support.
    Work is partitioned by path rather than by prefix to avoid skew: a prefix like the home page occurs in most paths.
    """
    views = page_views(actions)
    heavy_keys = find_heavy_sessions(actions)
    path = collect_in_order("page_id", "action_time")
    paths = (
        views.filter(heavy_keys.is_ordinary)
        .groupBy("session_id")
        .agg(path.alias("rest"))
    )
    distinct_paths = repartition_for_expansion(
        paths.groupBy("rest").agg(F.count("*").alias("sessions")), "rest"
    )
    matches, metrics = materialize_with_metrics(distinct_paths, total=F.sum("sessions"))
    total_sessions = metrics["total"] or 0
    if heavy_keys.values:
        heavy_matches, extend_heavy_matches = _match_heavy_sessions(
            views.filter(heavy_keys.is_heavy), heavy_keys
        )
        total_sessions += heavy_matches.count()
    min_count = _min_support_count(total_sessions, min_support, min_sessions)

    prefix_cols, frequent_by_length = [], []
    for page_col in (f"page_{i}" for i in range(max_length)):
        prefix_cols.append(page_col)
        extended = matches.withColumn(page_col, F.explode(F.array_distinct("rest")))
        candidates = extended.select(*prefix_cols, "sessions")
        if heavy_keys.values:
            heavy_matches = materialize(
                extend_heavy_matches(heavy_matches).withColumnRenamed(
                    "page_id", page_col
                )
            )
            candidates = candidates.union(heavy_matches.select(*prefix_cols, F.lit(1)))
        support_counts = candidates.groupBy(*prefix_cols).agg(
            F.sum("sessions").alias("sessions")
        )
        frequent = materialize(support_counts.filter(F.col("sessions") >= min_count))
        frequent_by_length.append(
            frequent.select(F.array(*prefix_cols).alias("pages"), "sessions")
        )
        suffix = F.slice(
            "rest", F.array_position("rest", F.col(page_col)) + 1, F.size("rest")
        )
        matches = extended.join(frequent.select(*prefix_cols), prefix_cols).withColumn(
            "rest", suffix
        )
        if heavy_keys.values:
            heavy_matches = heavy_matches.join(frequent, prefix_cols, "left_semi")
    return (
        reduce(DataFrame.union, frequent_by_length)
        .filter(F.size("pages") > 1)
        .select(
            join_values(F.col("pages"), ROUTE_SEPARATOR).alias("page_sequence"),
            F.size("pages").alias("sequence_length"),
            "sessions",
            (F.col("sessions") / total_sessions).alias("support"),
        )
    )


def _match_heavy_sessions(
    views: DataFrame, heavy_keys: HeavyKeys
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return the empty-prefix matches for heavy sessions and a function that extends matches by one ``page_id``.

    These paths are too long to collect into an array, so a match stores its end ``position`` instead of a suffix.
    The next view of each page is found with an as-of join on the negated position.
    """
    indexed_views = with_event_position(views, ["session_id"], PATH_ORDER, heavy_keys)
    indexed_views = materialize(
        indexed_views.select("session_id", "page_id", "position")
    )
    session_pages = materialize(
        indexed_views.select("session_id", "page_id").distinct()
    )
    events = indexed_views.withColumn("clock", F.timestamp_seconds(-F.col("position")))

    def extend_matches(matches: DataFrame) -> DataFrame:
        candidates = matches.join(session_pages, "session_id").withColumn(
            "clock", F.timestamp_seconds(-F.col("position") - 1)
        )
        extended = as_of_join(
            candidates.drop("position"),
            events,
            session_pages.columns,
            "clock",
            "position",
            heavy_keys,
        )
        return extended.dropna().drop("clock", "copies")

    return (
        session_pages.select("session_id", F.lit(0).alias("position")).distinct(),
        extend_matches,
    )


def _min_support_count(
    total_sessions: int, min_support: float, min_sessions: int
) -> int:
    return max(math.ceil(Fraction(str(min_support)) * total_sessions), min_sessions, 1)
