"""Communities and vectors of products, learned only from how shoppers move between them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.kinds import has_session, is_click, has_valid_time
from shoptrail.operators.products import count_product_transitions
from shoptrail.primitives.joins import lookup_join
from shoptrail.runtime import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)


def find_communities(actions: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Group products that are browsed together; ``community_id`` is the smallest product of the group.

    Greedy modularity agglomeration: at each level every group joins the neighbour that it gains most from,
    and the graph is contracted. It stops once a level raises modularity by less than ``min_gain``.
    """
    graph = materialize(_to_undirected(count_product_transitions(actions)))
    degrees, total, modularity = _compute_graph_stats(graph)
    members = degrees.select(
        F.col("node").alias("product_id"), F.col("degree").alias("moves"), "node"
    )
    gain = math.inf if total else 0.0
    while gain >= min_gain:
        mergers = materialize(_select_community_merges(graph, degrees, total))
        contracted = _relabel(_relabel(graph, mergers, "src"), mergers, "dst")
        finer = graph
        graph = materialize(
            contracted.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        )
        release_scratch_tables(finer)
        degrees, _, reached = _compute_graph_stats(graph)
        gain, modularity = reached - modularity, reached
        if gain > 0:
            members = _relabel(members, mergers, "node")
    members = materialize(members)
    names = members.groupBy("node").agg(F.min("product_id").alias("community_id"))
    return lookup_join(members, names, "node").select(
        "product_id", "moves", "community_id"
    )


def _to_undirected(moves: DataFrame) -> DataFrame:
    both_ways = moves.select(
        F.stack(F.lit(2), "src", "dst", "dst", "src").alias("src", "dst"), "weight"
    )
    return both_ways.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _compute_graph_stats(graph: DataFrame) -> tuple[DataFrame, float, float]:
    """Each node's degree, the total of those, and the modularity of taking each node as a community."""
    inside = F.when(F.col("src") == F.col("dst"), F.col("weight")).otherwise(0)
    degrees, seen = materialize_with_metrics(
        graph.groupBy(F.col("src").alias("node")).agg(
            F.sum("weight").alias("degree"), F.sum(inside).alias("inside")
        ),
        total=F.sum("degree"),
        inside=F.sum("inside"),
        squares=F.sum(F.pow("degree", 2)),
    )
    total = float(seen["total"] or 0)
    modularity = seen["inside"] / total - seen["squares"] / total**2 if total else 0.0
    return degrees.drop("inside"), total, modularity


def _select_community_merges(
    graph: DataFrame, degrees: DataFrame, total: float
) -> DataFrame:
    """The ``label`` of each ``node`` that joins another. Two that choose each other take the smaller id."""
    gain = F.col("weight") - F.col("src_degree") / total * F.col("dst_degree")
    # Both ends of an edge break ties alike, so that even a uniform graph has many mutual choices.
    tie = F.xxhash64(F.least("src", "dst"), F.greatest("src", "dst"))
    choices = (
        graph.filter(F.col("src") != F.col("dst"))
        .join(degrees.toDF("src", "src_degree"), "src")
        .join(degrees.toDF("dst", "dst_degree"), "dst")
        .filter(gain > 0)
        .groupBy(F.col("src").alias("node"))
        .agg(F.max_by("dst", F.struct(gain, tie)).alias("choice"))
    )
    mutual = F.col("onward") == F.col("node")
    return lookup_join(choices, choices.toDF("choice", "onward"), "choice").select(
        "node",
        F.when(mutual, F.least("node", "choice"))
        .otherwise(F.col("choice"))
        .alias("label"),
    )


def _relabel(rows: DataFrame, mergers: DataFrame, column: str) -> DataFrame:
    relabelled = rows.join(mergers.toDF(column, "label"), column, "left")
    return relabelled.withColumn(column, F.coalesce("label", column)).drop("label")


def embed_products(
    actions: DataFrame, dimensions: int = 32, min_clicks: int = 5, steps: int = 3
) -> DataFrame:
    """A unit vector for each product with at least ``min_clicks``; products browsed together lie close.

    Fast random projection (Chen et al. 2019): every product starts from a random vector and repeatedly takes
    the mean of its neighbours'. Unlike Word2Vec, it holds no table of all products on one machine.
    """
    clicked = materialize(
        actions.filter(has_session() & is_click() & has_valid_time())
        .groupBy(F.col("click_product_id").alias("src"))
        .agg(F.count("*").alias("click_count"))
    )
    # A loop on each product lets one that has no moves keep its random vector.
    loops = clicked.select("src", F.col("src").alias("dst"), F.lit(1).alias("weight"))
    graph = materialize(
        _to_undirected(count_product_transitions(actions)).unionByName(loops)
    )

    # A column per axis keeps the arithmetic in generated code.
    axes = [f"x{axis}" for axis in range(dimensions)]
    # Best sellers border on everything, so they start out faint.
    vectors = clicked.selectExpr(
        "src",
        *(f"xxhash64('{x}', src) / 1e19 / sqrt(click_count) as {x}" for x in axes),
    )
    length = F.expr(f"sqrt({' + '.join(f'{x} * {x}' for x in axes)})")
    for _ in range(steps):
        vectors = materialize(
            graph.join(vectors, "src")
            .groupBy(F.col("dst").alias("src"))
            .agg(*(F.expr(f"sum(weight * {x}) as {x}") for x in axes))
            .withColumn("length", length)
            .selectExpr("src", *(f"{x} / length as {x}" for x in axes))
        )
    embedded = clicked.filter(F.col("click_count") >= min_clicks).join(vectors, "src")
    return embedded.select(
        F.col("src").alias("product_id"),
        "click_count",
        F.array(*axes).alias("embedding"),
    )
