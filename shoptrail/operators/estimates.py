"""Fast approximate reports using bounded-size sketches and sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.buckets import STEP_BUCKETS
from shoptrail.functions.kinds import is_category_click, is_search
from shoptrail.operators.actions import filter_valid_times
from shoptrail.operators.ads import filter_complete_clicks
from shoptrail.operators.sessions import roll_up_sessions
from shoptrail.primitives.pairs import tiled_pairs
from shoptrail.runtime import materialize

# A HyperLogLog (HLL) sketch with 2**13 registers takes 8 KiB and has a standard error of about 1.2%.
HLL_LG_CONFIG_K = 13
QUANTILE_ACCURACY = 2_000
MERGE_GROUPS = 256


def _hll_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, HLL_LG_CONFIG_K)


def _hll_estimate(sketch: Column) -> Column:
    # Union the sketch with itself, because an unmerged sketch's estimate depends on input order.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_category_reach(actions: DataFrame) -> DataFrame:
    """Compute exact click counts and approximate distinct users and sessions per day and category."""
    return (
        filter_valid_times(actions)
        .filter(is_category_click())
        .groupBy(
            F.to_date("action_time").alias("action_day"),
            F.col("click_category_id").alias("category_id"),
        )
        .agg(
            F.count("*").alias("click_count"),
            _hll_estimate(_hll_sketch("user_id")).alias("users"),
            _hll_estimate(_hll_sketch("session_id")).alias("sessions"),
        )
    )


def estimate_session_quantiles(
    actions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate visit and step length percentiles per session start day, with a rank error of at most 0.05%."""
    measures = ("visit_length", "step_length")
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        roll_up_sessions(actions)
        .filter(F.col("start_time").isNotNull())
        .groupBy(F.to_date("start_time").alias("start_day"))
        .agg(
            F.count("*").alias("sessions"),
            *(
                F.percentile_approx(name, quantiles, QUANTILE_ACCURACY).alias(name)
                for name in measures
            ),
        )
        .unpivot(["start_day", "sessions"], list(measures), "measure", "estimates")
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates")).alias(
                "percent", "estimate"
            ),
        )
        .select("start_day", "measure", "percent", "sessions", "estimate")
    )


def estimate_frequent_keywords(
    actions: DataFrame, support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return every keyword whose share of searches is at least ``support``, and none below ``support - error``.

    Counts are accurate to within ``error`` times the total. Only sketches are shuffled, not the long tail of
    keywords, and they are merged in two stages.
    """
    # The sketch's error is below 3.5 / max_tracked of the total; this size keeps it under error / 2.
    max_tracked = math.ceil(8 / error)
    max_results = math.ceil(1 / (support - error))
    partial_sketches = (
        actions.filter(is_search())
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("search_keyword"), F.lit(max_tracked)
            ).alias("sketch"),
            F.count("*").alias("searches"),
        )
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
    )
    return (
        # Group by a constant so that empty input yields no rows; a global merge would fail.
        partial_sketches.groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("searches").alias("total_searches"))
        .select(
            F.inline(
                F.call_function(
                    "approx_top_k_estimate", F.col("sketch"), F.lit(max_results)
                )
            ),
            "total_searches",
        )
        .toDF("keyword", "searches", "total_searches")
        .filter(F.col("searches") >= (support - error / 2) * F.col("total_searches"))
    )


def sketch_daily_audiences(clicks: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of users per day and ad."""
    by_day = filter_complete_clicks(clicks).groupBy(
        F.to_date("click_time").alias("click_day"), "ad_id"
    )
    return by_day.agg(_hll_sketch("user_id").alias("audience"))


def estimate_weekly_reach(audiences: DataFrame) -> DataFrame:
    """Estimate distinct users per ad and week (starting Monday) by merging :func:`sketch_daily_audiences` output."""
    return audiences.groupBy(
        F.trunc("click_day", "week").alias("week_start"), "ad_id"
    ).agg(
        F.count("*").alias("active_days"),
        _hll_estimate(F.hll_union_agg("audience")).alias("users"),
    )


def estimate_audience_overlap(clicks: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of ads.

    Clicks are first aggregated to one sketch per ad, so the pairwise join never processes user-level rows.
    """
    audiences = materialize(
        filter_complete_clicks(clicks)
        .groupBy(F.col("ad_id").alias("ad"))
        .agg(_hll_sketch("user_id").alias("audience"))
        .withColumn("users", _hll_estimate(F.col("audience")))
    )
    pairs = tiled_pairs(
        audiences.select("ad", F.lit("all").alias("ads")), ["ads"], "ad", tile_size=16
    )
    for side in "ab":
        pairs = pairs.join(
            audiences.toDF(f"ad_{side}", f"audience_{side}", f"users_{side}"),
            f"ad_{side}",
        )
    union_size = F.greatest(
        F.hll_sketch_estimate(F.hll_union("audience_a", "audience_b")),
        "users_a",
        "users_b",
    )
    overlap = F.greatest(
        F.col("users_a") + F.col("users_b") - F.col("either_users"), F.lit(0)
    )
    return pairs.withColumn("either_users", union_size).select(
        "ad_a", "ad_b", "either_users", overlap.alias("shared_users")
    )


def estimate_step_ratios(
    log: DataFrame, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Estimate the share of sessions in each step length bucket from a random ``fraction`` of whole sessions.

    Sampling uses a hash of the session id, so rows of unsampled sessions are dropped during the scan.
    """
    uniform_hash = F.xxhash64(F.lit(seed), "session_id") / 2.0**64 + 0.5
    sessions = log.filter(
        F.col("session_id").isNotNull() & (uniform_hash < fraction)
    ).groupBy("session_id")
    labels = [bucket.label for bucket in STEP_BUCKETS]
    return (
        sessions.agg(F.count("*").alias("step_length"))
        .agg(F.count("*"), *(bucket.count() for bucket in STEP_BUCKETS))
        .toDF("sampled_sessions", *labels)
        .unpivot("sampled_sessions", labels, "bucket", "sessions")
        .select(
            "bucket",
            "sampled_sessions",
            F.try_divide("sessions", "sampled_sessions").alias("ratio"),
        )
    )
