"""Predict the next page of an active session with a second-order Markov model."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.constants import timestamp_literal
from shoptrail.functions.numbers import max_by_weight
from shoptrail.operators.pages import PATH_ORDER, page_views
from shoptrail.operators.sessions import find_heavy_sessions
from shoptrail.primitives.joins import lookup_join
from shoptrail.primitives.sequences import with_event_position
from shoptrail.runtime import materialize

# Number of observed transitions at which a two-page context has the same weight as the first-order prior.
CONTEXT_PRIOR_TRANSITIONS = 100


def predict_next_pages(actions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the actual and predicted next page for each non-final page view at or after the cutoff.

    Predicts the most likely page given the last two, trained on transitions completed before the cutoff.
    Unseen contexts back off to the last page alone, then to the most viewed page.
    """
    views = materialize(
        with_event_position(
            page_views(actions),
            ["session_id"],
            PATH_ORDER,
            find_heavy_sessions(actions),
        ).select(
            "session_id",
            "position",
            "previous_page_id",
            "page_id",
            "next_page_id",
            (F.col("action_time") < timestamp_literal(cutoff)).alias("past"),
            F.when(
                F.col("next_action_time") < timestamp_literal(cutoff),
                F.col("next_page_id"),
            ).alias("went_to"),
        )
    )
    transitions = materialize(
        views.filter("past").groupBy("previous_page_id", "page_id", "went_to").count()
    )
    second_order, first_order = _most_likely_next_pages(
        transitions.filter(F.col("went_to").isNotNull())
    )
    view_counts = transitions.groupBy("page_id").agg(F.sum("count").alias("views"))
    top_page = view_counts.agg(max_by_weight("page_id", F.col("views"))).first()[0]

    test_df = views.filter(~F.col("past") & F.col("next_page_id").isNotNull())
    joined_df = lookup_join(
        test_df, second_order, ["previous_page_id", "page_id"], "left"
    )
    joined_df = lookup_join(joined_df, first_order, "page_id", "left")
    prediction = F.coalesce("after_two", "after_one", F.lit(top_page).cast("bigint"))
    return joined_df.select(
        "session_id",
        "position",
        "page_id",
        "next_page_id",
        prediction.alias("predicted_page_id"),
    )


def _most_likely_next_pages(transitions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the most likely next page per page pair (second order) and per page (first order)."""
    transition_probs = (
        transitions.groupBy("page_id", "went_to")
        .agg(F.sum("count").alias("moves"))
        .withColumn(
            "chance",
            F.col("moves") / F.sum("moves").over(Window.partitionBy("page_id")),
        )
    )
    first_order = transition_probs.groupBy("page_id").agg(
        max_by_weight("went_to", F.col("chance")).alias("after_one"),
        F.max("chance").alias("top_chance"),
    )
    smoothed_count = F.col("count") + CONTEXT_PRIOR_TRANSITIONS * F.col("chance")
    second_order = (
        transitions.join(transition_probs, ["page_id", "went_to"])
        .join(first_order, "page_id")
        .filter(smoothed_count > CONTEXT_PRIOR_TRANSITIONS * F.col("top_chance"))
        .groupBy("previous_page_id", "page_id")
        .agg(max_by_weight("went_to", smoothed_count).alias("after_two"))
    )
    return second_order, first_order.drop("top_chance")
