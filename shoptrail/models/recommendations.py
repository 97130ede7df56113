"""Product recommendations based on user category affinity and product popularity within each category."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.constants import timestamp_literal
from shoptrail.functions.kinds import has_user, is_click
from shoptrail.operators.actions import filter_valid_times
from shoptrail.primitives.joins import lookup_join
from shoptrail.primitives.partitioning import expand
from shoptrail.primitives.ranking import top_k_per_group, with_exclusive_prefix_sum
from shoptrail.runtime import materialize, materialize_with_metrics

GLOBAL_SCOPE = "all"
TIE_BUCKETS = 64


def recommend_products(actions: DataFrame, cutoff: datetime, k: int = 10) -> DataFrame:
    """Return the top ``k`` products per user, excluding those the user clicked before the cutoff.

    The model assumes a user picks a scope (the ``shelf`` column: a category or the whole catalog), then a product
    in proportion to its distinct user count. Each category is weighted by the number of products the user
    clicked in it, and the global scope has weight 1.

    The top ``k`` is exact without a user-product cross join: if a user clicked ``n`` products in a scope,
    its ``k`` best unclicked products are among its top ``n + k``.
    """
    user_products = materialize(
        filter_valid_times(actions)
        .filter(
            has_user() & is_click() & (F.col("action_time") < timestamp_literal(cutoff))
        )
        .groupBy("user_id", F.col("click_product_id").alias("product_id"))
        .agg(F.min("click_category_id").alias("category"))
    )
    products, metrics = materialize_with_metrics(
        user_products.groupBy("product_id").agg(
            F.count("*").alias("users"),
            F.mode("category", deterministic=True).cast("string").alias("category"),
        ),
        clicks=F.sum("users"),
    )
    product_scopes = products.select(
        "product_id",
        "users",
        F.explode(F.array_compact(F.array(F.lit(GLOBAL_SCOPE), "category"))).alias(
            "shelf"
        ),
    )
    affinities = (
        user_products.join(product_scopes, "product_id")
        .groupBy("user_id", "shelf")
        .agg(F.count("*").alias("clicked"))
    )

    category_score = F.when(
        F.col("shelf") != GLOBAL_SCOPE, F.col("clicked") * F.col("share")
    ).otherwise(0.0)
    candidates = (
        expand(affinities, F.col("clicked") + k, "place")
        .join(
            materialize(_rank_products_by_popularity(product_scopes)),
            ["shelf", "place"],
        )
        .groupBy("user_id", "product_id")
        .agg(
            F.max(category_score + F.col("users") / F.lit(metrics["clicks"])).alias(
                "score"
            )
        )
        .join(user_products, ["user_id", "product_id"], "left_anti")
    )
    top_products = top_k_per_group(
        candidates, ["user_id"], [F.desc("score"), "product_id"], k
    )
    return top_products.select("user_id", "rank", "product_id", "score")


def _rank_products_by_popularity(product_scopes: DataFrame) -> DataFrame:
    """Compute each product's popularity rank (``place``) and ``share`` of clicks within each scope."""
    sort_bucket = F.struct(
        (-F.col("users")).alias("rarity"),
        F.pmod(F.xxhash64("product_id"), TIE_BUCKETS).alias("tie"),
    )
    ranked = with_exclusive_prefix_sum(
        product_scopes, ["shelf"], sort_bucket, ["product_id"], F.lit(1)
    )
    totals = product_scopes.groupBy("shelf").agg(F.sum("users").alias("total"))
    return lookup_join(ranked, totals, "shelf").select(
        "shelf",
        (F.col("total_before") + 1).alias("place"),
        "product_id",
        "users",
        (F.col("users") / F.col("total")).alias("share"),
    )
