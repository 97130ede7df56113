"""Clustering users by the categories they click."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.operators.users import user_category_clicks
from shoptrail.primitives.joins import lookup_join
from shoptrail.runtime import materialize, materialize_with_metrics, run_concurrently


def segment_users(
    actions: DataFrame, num_segments: int = 8, restarts: int = 3
) -> DataFrame:
    """Cluster users with k-means on their profiles: each category's share of their clicks.

    ``distance`` is the squared distance from a user's profile to their segment's centroid. Training runs
    ``restarts`` times with different seeds, and the model with the lowest training cost is used.
    """
    clicks = materialize(user_category_clicks(actions))
    category_index, category_metrics = materialize_with_metrics(
        _index_categories(clicks), total=F.count("*")
    )
    profiles = materialize(
        _build_user_profiles(clicks.join(category_index, "category_id"))
    )
    features = _sparse_vector(F.col("profile"), category_metrics["total"])
    points, point_metrics = materialize_with_metrics(
        profiles.groupBy("profile").count(), distinct=F.count("*")
    )
    k = min(num_segments, point_metrics["distinct"])

    def fit(seed: int) -> KMeansModel:
        # MLlib fails without k distinct initial centroids, which only sampling from deduplicated points guarantees.
        kmeans = KMeans(
            k=k,
            initMode="random",
            seed=seed,
            weightCol="count",
            predictionCol="segment",
            tol=1e-3,
        )
        return kmeans.fit(points.withColumn("features", features))

    if k < 2:
        assignments = profiles.withColumn("segment", F.lit(0))
    else:
        models = run_concurrently(
            actions.sparkSession, *(partial(fit, seed) for seed in range(restarts))
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        assignments = best_model.transform(profiles.withColumn("features", features))
    return _with_centroid_distance(
        materialize(assignments.select("user_id", "click_count", "segment")), clicks
    )


def _index_categories(clicks: DataFrame) -> DataFrame:
    """Assign each category a vector index (``slot``). The single window partition is no larger than one centroid."""
    window = Window.partitionBy(F.lit(0)).orderBy("category_id")
    return (
        clicks.select("category_id")
        .distinct()
        .withColumn("slot", F.row_number().over(window) - 1)
    )


def _build_user_profiles(clicks: DataFrame) -> DataFrame:
    """Build a sparse ``profile`` per user with the index (``slot``) and ``share`` of each clicked category."""
    users = clicks.groupBy("user_id").agg(
        F.sum("clicks").alias("click_count"),
        F.sort_array(F.collect_list(F.struct("slot", "clicks"))).alias("own"),
    )
    shares = F.transform(
        "own.clicks", lambda category_clicks: category_clicks / F.col("click_count")
    )
    profile = F.struct(F.col("own.slot").alias("slot"), shares.alias("share"))
    return users.select("user_id", "click_count", profile.alias("profile"))


def _sparse_vector(profile: Column, size: int) -> Column:
    """Convert a profile to an MLlib sparse vector. Deserialization is the only way to build one within the JVM."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": profile["slot"],
        "values": profile["share"],
    }
    udt_struct = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.from_json(
        F.to_json(F.struct(udt_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def _with_centroid_distance(assignments: DataFrame, clicks: DataFrame) -> DataFrame:
    """Add each user's squared distance to their segment's centroid across all categories.

    Uses ``|mean|^2 + sum(share * (share - 2 * mean))``, so the sum only needs the categories the user clicked.
    """
    share = F.col("clicks") / F.col("click_count")
    mean = F.col("mean")
    segment_clicks = clicks.join(assignments, "user_id")
    centroids = (
        segment_clicks.groupBy("segment", "category_id")
        .agg(F.sum(share).alias("shares"))
        .join(assignments.groupBy("segment").count(), "segment")
        .select(
            "segment", "category_id", (F.col("shares") / F.col("count")).alias("mean")
        )
    )
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(mean * mean).alias("mean_square")
    )
    return (
        lookup_join(
            segment_clicks,
            centroids.join(squared_norms, "segment"),
            ["segment", "category_id"],
        )
        .groupBy(*assignments.columns)
        .agg(
            F.greatest(
                F.max("mean_square") + F.sum(share * (share - 2 * mean)), F.lit(0.0)
            ).alias("distance")
        )
    )
