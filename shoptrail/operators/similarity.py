"""Set similarity join to find accounts that click nearly the same products.

Sufficiently similar sets must share some of their rarest products (prefix and positional filtering, Xiao et al.
2008). Sets are joined only on those products, so a best seller clicked by everyone generates no candidate pairs.
MinHash, in contrast, would put a fixed fraction of the users who clicked it into one bucket.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.kinds import has_user, is_click
from shoptrail.primitives.joins import lookup_join
from shoptrail.primitives.pairs import tiled_pairs
from shoptrail.primitives.ranking import with_exclusive_prefix_sum
from shoptrail.primitives.skew import HeavyKeys
from shoptrail.runtime import materialize

# Requiring two prefix matches instead of one leaves about a tenth as many candidates to verify.
PREFIX_MATCHES = 2
TIE_BUCKETS = 256


def find_similar_users(
    log: DataFrame, threshold: float = 0.5, min_products: int = 5
) -> DataFrame:
    """Find all user pairs whose sets of clicked products have a Jaccard similarity of at least ``threshold``.

    Only users with at least ``min_products`` distinct products are compared. A user's products are never
    collected into a single row, because the guest account has clicked nearly every product.
    """
    clicks = log.filter(has_user() & is_click())
    user_products = materialize(
        clicks.select("user_id", "click_product_id").distinct().toDF("user", "product")
    )
    user_sets = materialize(_assign_set_ids(user_products, min_products))
    set_products = user_products.join(
        user_sets.filter(F.col("user") == F.col("set")), "user"
    ).drop("user")
    ranked = materialize(_rank_by_rarity(set_products, user_products))

    min_jaccard = Fraction(threshold).limit_denominator()
    similar_pairs = _verify_candidates(
        _find_candidates(ranked, min_jaccard), user_products, min_jaccard
    )
    for side in "ab":
        similar_pairs = similar_pairs.join(
            user_sets.select("user", "set").toDF(side, f"set_{side}"), f"set_{side}"
        )
    identical_pairs = tiled_pairs(user_sets, ["set"], "user").join(
        user_sets.withColumnRenamed("user", "user_a"), "user_a"
    )
    return (
        similar_pairs.select(
            F.least("a", "b"), F.greatest("a", "b"), "shared", "jaccard"
        )
        .union(identical_pairs.select("user_a", "user_b", "size", F.lit(1.0)))
        .toDF("user_a", "user_b", "shared_products", "jaccard")
    )


def _assign_set_ids(user_products: DataFrame, min_products: int) -> DataFrame:
    """Return each ``user`` with their set ``size`` and ``set`` id, the minimum user id with the same products.

    Sets are deduplicated by a 128-bit fingerprint, so a bot farm of identical accounts is compared only once.
    """
    hashes = {
        name: F.bit_xor(F.xxhash64(F.lit(name), "product")).alias(name)
        for name in ("high", "low")
    }
    fingerprints = user_products.groupBy("user").agg(
        F.count("*").alias("size"), *hashes.values()
    )
    fingerprints = fingerprints.filter(F.col("size") >= min_products)
    set_ids = fingerprints.groupBy("size", *hashes).agg(F.min("user").alias("set"))
    return lookup_join(fingerprints, set_ids, ["size", *hashes]).select(
        "user", "set", "size"
    )


def _rank_by_rarity(set_products: DataFrame, user_products: DataFrame) -> DataFrame:
    """Rank the products in each set by ascending user count; ``place`` is the 1-based rank."""
    rarity = (
        F.count("*") * TIE_BUCKETS + F.pmod(F.xxhash64("product"), TIE_BUCKETS)
    ).alias("rarity")
    scored = lookup_join(
        set_products, user_products.groupBy("product").agg(rarity), "product"
    )

    def rank_regular(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "place",
            F.row_number().over(Window.partitionBy("set").orderBy("rarity", "product")),
        )

    def rank_skewed(df: DataFrame) -> DataFrame:
        with_offsets = with_exclusive_prefix_sum(
            df, ["set"], F.col("rarity"), ["product"], F.lit(1)
        )
        return with_offsets.withColumn("place", F.col("total_before") + 1).drop(
            "total_before"
        )

    heavy_keys = HeavyKeys.find(user_products.withColumnRenamed("user", "set"), "set")
    return heavy_keys.route(scored, whole=rank_regular, split=rank_skewed).select(
        "product", "set", "size", "place"
    )


def _find_candidates(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of sets that pass prefix and positional filtering, with the smaller set first."""

    def max_overlap(side: str) -> Column:
        return F.col(f"size_{side}") - F.col(f"place_{side}") + PREFIX_MATCHES

    size_a, size_b = F.col("size_a"), F.col("size_b")
    smaller, larger = (
        ranked.toDF("product", f"set_{side}", f"size_{side}", f"place_{side}")
        for side in "ab"
    )
    # Prune before the join by assuming the best case for the other set: equal size, or a subset.
    smaller = smaller.filter(
        _meets_jaccard_threshold(threshold, max_overlap("a"), size_a, size_a)
    )
    larger = larger.filter(
        _meets_jaccard_threshold(threshold, max_overlap("b"), max_overlap("b"), size_b)
    )
    return (
        smaller.join(larger, "product")
        .filter(
            (size_a < size_b) | ((size_a == size_b) & (F.col("set_a") < F.col("set_b")))
        )
        .filter(
            _meets_jaccard_threshold(
                threshold,
                F.least(max_overlap("a"), max_overlap("b"), size_a),
                size_a,
                size_b,
            )
        )
        .groupBy("set_a", "set_b", "size_a", "size_b")
        .count()
        .filter(
            (F.col("count") >= PREFIX_MATCHES)
            | _meets_jaccard_threshold(threshold, F.col("count"), size_a, size_b)
        )
        .drop("count")
    )


def _verify_candidates(
    candidates: DataFrame, user_products: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidates that meet the threshold, with their exact ``shared`` product count and ``jaccard``."""
    overlap = F.col("shared")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    return (
        candidates.join(user_products.toDF("set_a", "product"), "set_a")
        .join(user_products.toDF("set_b", "product"), ["set_b", "product"])
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared"))
        .filter(_meets_jaccard_threshold(threshold, overlap, size_a, size_b))
        .select(
            "set_a",
            "set_b",
            overlap,
            (overlap / (size_a + size_b - overlap)).alias("jaccard"),
        )
    )


def _meets_jaccard_threshold(
    threshold: Fraction, overlap: Column, size: Column, other_size: Column
) -> Column:
    """Check whether two sets with the given overlap meet the Jaccard threshold, using integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )
