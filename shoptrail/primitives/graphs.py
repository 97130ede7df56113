"""Graph algorithms implemented as iterative joins over an edge table with ``src`` and ``dst`` columns.

Each algorithm materializes its state between iterations and runs until convergence.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.primitives.joins import lookup_join
from shoptrail.primitives.sequences import collect_in_order
from shoptrail.runtime import (
    cached,
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

logger = logging.getLogger(__name__)

EDGES_PER_PARTITION = 50_000
MAX_EDGES_PER_PARTITION = 1_000_000
STEPS_PER_CHECKPOINT = 6

# How a distance was found in the latest iteration. For equal distances, the lowest value takes precedence.
_KNOWN, _BY_EDGE, _BY_SHORTCUT = range(3)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with the smallest node id in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). The edge count never grows, and
    even long chains converge in a logarithmic number of iterations.
    """
    links = materialize(
        edges.filter(F.col("src") != F.col("dst"))
        .select(
            F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
        )
        .distinct()
    )

    def get_min_neighbours(df: DataFrame, key_col: str) -> DataFrame:
        return df.groupBy("high").agg(F.min("low")).toDF(key_col, "lowest")

    while True:
        large_star = lookup_join(
            links, get_min_neighbours(links, key_col="low"), "low", "left"
        ).select(
            "high",
            F.coalesce("lowest", "low").alias("low"),
            F.col("lowest").isNotNull().alias("moved"),
        )
        is_rewired = F.col("low") != F.col("lowest")
        small_star = (
            lookup_join(
                large_star, get_min_neighbours(large_star, key_col="high"), "high"
            )
            .select(
                F.when(is_rewired, F.col("low")).otherwise(F.col("high")).alias("high"),
                F.col("lowest").alias("low"),
                (F.col("moved") | is_rewired).alias("moved"),
            )
            .groupBy("high", "low")
            .agg(F.bool_or("moved").alias("moved"))
        )
        previous_links = links
        links, metrics = materialize_with_metrics(small_star, moves=F.count_if("moved"))
        release_scratch_tables(previous_links)
        logger.info("connected components: %d links moved", metrics["moves"])
        if not metrics["moves"]:
            break
    labelled = links.select(
        F.explode(F.array("high", "low")).alias("node"), F.col("low").alias("component")
    )
    return labelled.distinct()


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute shortest paths from the ``node`` values in ``origins``, with no depth limit.

    Returns each reachable ``node``, its distance in ``hops`` and ``via``, its smallest shortest-path predecessor.

    Each iteration relaxes the outgoing edges of nodes whose distance just decreased. Every node also has one
    shortcut from an ancestor, which doubles in length while shortcuts keep improving distances (pointer jumping),
    so a long chain takes a logarithmic number of iterations.
    """
    edges = materialize(
        edges.select(F.col("src").alias("via"), F.col("dst").alias("node"))
    )
    parents = materialize(edges.groupBy("node").agg(F.min("via").alias("via")))
    distances = materialize(
        origins.select("node", F.lit(0).alias("hops"), F.lit(_BY_EDGE).alias("how"))
    )

    def propagate_distances(
        edge_df: DataFrame, sources: DataFrame, length: int, found_by: int
    ) -> DataFrame:
        next_hops = sources.select(
            F.col("node").alias("via"), (F.col("hops") + length).alias("hops")
        )
        return edge_df.join(next_hops, "via").withColumn("how", F.lit(found_by))

    shortcuts, length = parents.limit(0), 1
    while True:
        candidates = propagate_distances(
            edges, distances.filter(F.col("how") != _KNOWN), 1, _BY_EDGE
        )
        candidates = candidates.unionByName(
            propagate_distances(shortcuts, distances, length, _BY_SHORTCUT)
        ).drop("via")
        by_node = candidates.unionByName(
            distances.withColumn("how", F.lit(_KNOWN))
        ).groupBy("node")
        previous_state = distances, shortcuts
        distances, metrics = materialize_with_metrics(
            by_node.agg(F.min(F.struct("hops", "how")).alias("best")).select(
                "node", "best.*"
            ),
            how=F.max("how"),
        )
        if metrics["how"] in (None, _KNOWN):
            break
        if metrics["how"] != _BY_SHORTCUT:
            shortcuts, length = parents, 1
        doubled = shortcuts.toDF("node", "middle").join(
            shortcuts.toDF("middle", "via"), "middle"
        )
        shortcuts, length = materialize(doubled.select("node", "via")), 2 * length
        release_scratch_tables(*previous_state)
    predecessors = (
        propagate_distances(edges, distances, 1, _BY_EDGE)
        .groupBy("node", "hops")
        .agg(F.min("via").alias("via"))
    )
    return distances.join(predecessors, ["node", "hops"], "left").select(
        "node", "via", "hops"
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    edges_per_part: int = EDGES_PER_PARTITION,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with a ``weight`` column. Scores sum to 1.

    Dangling nodes (those without outgoing edges) distribute their score across all nodes. Every score converges
    to within the relative ``tolerance`` of its limit.

    The graph is partitioned once and the routing between partitions is precomputed, so each iteration shuffles
    only numeric arrays, without node ids. Fewer partitions shuffle less data: once there is one per core, they grow
    from ``edges_per_part`` to :data:`MAX_EDGES_PER_PARTITION` edges before more are added.
    """
    edges, edge_metrics = materialize_with_metrics(edges, edges=F.count("*"))
    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    num_parts = max(
        min(num_cores, math.ceil(edge_metrics["edges"] / edges_per_part)),
        edge_metrics["edges"] // MAX_EDGES_PER_PARTITION + 1,
    )
    nodes, node_metrics = materialize_with_metrics(
        _partition_nodes(edges, num_parts),
        nodes=F.count("*"),
        stuck=F.count_if(F.col("out_weight") == 0),
    )
    num_nodes = node_metrics["nodes"]
    if not num_nodes:
        return nodes.select("node", F.lit(0.0).alias("score"))

    routes = _build_routing_table(edges, nodes, num_parts)
    scores = nodes.groupBy("part").agg(
        F.array_repeat(F.lit(1.0), F.count("*").cast("int")).alias("scores")
    )
    metrics = {"total": num_nodes, "stuck": node_metrics["stuck"], "change": math.inf}
    with cached(_build_send_table(routes, num_parts)) as senders, cached(
        _build_receive_table(routes, num_parts)
    ) as receivers:
        # Spark only knows a cached table's partitioning once the cache is populated.
        senders.count()
        receivers.count()
        while _relative_error_bound(metrics["change"], num_nodes, damping) > tolerance:
            teleport = (
                (1 - damping) * metrics["total"] + damping * metrics["stuck"]
            ) / num_nodes
            previous_scores, scores = scores, scores.repartitionById(num_parts, "part")
            for _ in range(STEPS_PER_CHECKPOINT):
                scores = _update_scores(
                    receivers,
                    _send_messages(senders, scores, num_parts),
                    damping,
                    teleport,
                )
            scores, metrics = materialize_with_metrics(
                _with_convergence_metrics(scores),
                total=F.sum("total"),
                stuck=F.sum("stuck"),
                change=F.max("change"),
            )
            release_scratch_tables(previous_scores)
            logger.info(
                "page rank: scores changed by at most %.1e in the last step",
                metrics["change"],
            )
    slot_scores = scores.select(
        "part", F.posexplode("scores").alias("slot", "score")
    ).hint("shuffle_hash")
    return nodes.join(slot_scores, ["part", "slot"]).select(
        "node", (F.col("score") / metrics["total"]).alias("score")
    )


def _relative_error_bound(max_change: float, num_nodes: int, damping: float) -> float:
    """Return an upper bound on any score's relative error, given the last iteration's largest relative change.

    ``max_change`` never increases between iterations, while the sum of all changes shrinks by the damping factor.
    """
    return max_change * (
        math.log(num_nodes / (1 - damping)) / -math.log(damping) + 1 / (1 - damping)
    )


def _partition_id(node_col: str, num_parts: int) -> Column:
    return F.pmod(F.xxhash64(node_col), F.lit(num_parts)).cast("int")


def _partition_nodes(edges: DataFrame, num_parts: int) -> DataFrame:
    """Return each node's ``out_weight``, ``out_edges``, partition (``part``) and score array index (``slot``)."""
    endpoints = edges.select(
        F.stack(F.lit(2), "src", "weight", "dst", F.lit(None)).alias("node", "weight")
    )
    return (
        endpoints.groupBy("node")
        .agg(
            F.coalesce(F.sum("weight"), F.lit(0)).alias("out_weight"),
            F.count("weight").alias("out_edges"),
        )
        .withColumn("part", _partition_id("node", num_parts))
        .repartitionById(num_parts, "part")
        .withColumn(
            "slot", F.row_number().over(Window.partitionBy("part").orderBy("node")) - 1
        )
    )


def _build_routing_table(
    edges: DataFrame, nodes: DataFrame, num_parts: int
) -> DataFrame:
    """Assign each edge a ``link``, which carries one value per iteration from ``from_part`` to ``to_part``.

    Edges into the same node share a link, and the sender pre-aggregates their contributions. A hub (a node with a
    high out-degree) sends only its score and the receivers apply the weights, which spreads its edges across all
    partitions. Either ``sent_share`` or ``received_share`` holds the transition probability; the other is null.
    A zero-probability self-loop retains every node and records whether it is dangling (``stuck``).
    """
    is_hub = F.col("out_edges") > num_parts
    probability = F.col("weight") / F.col("out_weight")
    transitions = edges.join(nodes.withColumnRenamed("node", "src"), "src").select(
        "part",
        "slot",
        "dst",
        is_hub.alias("hub"),
        probability.alias("chance"),
        F.lit(False).alias("stuck"),
    )
    self_loops = nodes.select(
        "part", F.lit(0), "node", F.lit(True), F.lit(0.0), F.col("out_weight") == 0
    )
    is_hub = F.col("hub")
    probability = F.col("chance")
    return transitions.union(self_loops).select(
        F.col("part").alias("from_part"),
        _partition_id("dst", num_parts).alias("to_part"),
        F.struct(
            F.when(is_hub, F.col("slot")).alias("slot"),
            F.when(~is_hub, F.col("dst")).alias("dst"),
        ).alias("link"),
        F.when(~is_hub, probability).alias("sent_share"),
        F.when(is_hub, probability).alias("received_share"),
        "slot",
        "dst",
        "stuck",
    )


def _build_send_table(routes: DataFrame, num_parts: int) -> DataFrame:
    """For each ``part`` and ``to_part``, build the ``terms`` that compute link values from the partition's scores."""
    return (
        routes.select(
            F.col("from_part").alias("part"), "to_part", "link", "slot", "sent_share"
        )
        .repartitionById(num_parts, "part")
        .groupBy("part", "to_part", "link")
        .agg(_weighted_sum_terms("slot", "sent_share"))
        .groupBy("part", "to_part")
        .agg(collect_in_order("terms", "link").alias("terms"))
    )


def _build_receive_table(routes: DataFrame, num_parts: int) -> DataFrame:
    """For each ``part``, build the ``terms`` that sum incoming links per node, plus dangling flags (``stuck``)."""
    return (
        routes.select(
            F.col("to_part").alias("part"),
            "from_part",
            "link",
            "dst",
            "received_share",
            "stuck",
        )
        .repartitionById(num_parts, "part")
        .withColumn(
            "position",
            F.dense_rank().over(Window.partitionBy("part").orderBy("from_part", "link"))
            - 1,
        )
        .groupBy("part", "dst")
        .agg(
            _weighted_sum_terms("position", "received_share"),
            F.bool_or("stuck").alias("stuck"),
        )
        .groupBy("part")
        .agg(
            *(collect_in_order(name, "dst").alias(name) for name in ("terms", "stuck"))
        )
    )


def _weighted_sum_terms(position_col: str, weight_col: str) -> Column:
    """Collect the terms of a weighted sum: one per weighted edge, and one of weight 1 per link with a null weight."""
    term = F.struct(
        F.col(position_col).alias("position"),
        F.coalesce(weight_col, F.lit(1.0)).alias("share"),
    )
    has_weight = F.col(weight_col).isNotNull()
    return F.concat(
        F.collect_list(F.when(has_weight, term)),
        F.collect_set(F.when(~has_weight, term)),
    ).alias("terms")


def _weighted_sum(terms: Column, values_col: str) -> Column:
    return F.aggregate(
        terms,
        F.lit(0.0),
        lambda acc, term: acc + term["share"] * F.col(values_col)[term["position"]],
    )


def _send_messages(senders: DataFrame, scores: DataFrame, num_parts: int) -> DataFrame:
    """Compute the values of all ``links`` and group them by target ``part``. This is an iteration's only shuffle."""
    link_values = F.transform("terms", lambda terms: _weighted_sum(terms, "scores"))
    local_scores = F.when(F.col("part") == F.col("to_part"), F.col("scores"))
    return (
        senders.join(scores.select("part", "scores").hint("shuffle_hash"), "part")
        .select("part", "to_part", link_values, local_scores)
        .toDF("from_part", "part", "links", "previous")
        .repartitionById(num_parts, "part")
        .groupBy("part")
        .agg(
            F.flatten(collect_in_order("links", "from_part")).alias("links"),
            F.first("previous", ignorenulls=True).alias("previous"),
        )
    )


def _update_scores(
    receivers: DataFrame, messages: DataFrame, damping: float, teleport: float
) -> DataFrame:
    """Return each partition's updated ``scores`` alongside the ``previous`` ones."""
    scores = F.transform(
        "terms", lambda terms: teleport + damping * _weighted_sum(terms, "links")
    )
    joined = receivers.join(messages.hint("shuffle_hash"), "part")
    return joined.select("part", scores.alias("scores"), "previous", "stuck")


def _with_convergence_metrics(scores: DataFrame) -> DataFrame:
    """Return each partition's scores with their ``total``, dangling mass (``stuck``) and max relative ``change``."""

    def sum_array(values: Column | str) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    return scores.select(
        "part",
        "scores",
        sum_array("scores").alias("total"),
        sum_array(
            F.zip_with(
                "scores",
                "stuck",
                lambda score, is_dangling: F.when(is_dangling, score).otherwise(0.0),
            )
        ).alias("stuck"),
        F.array_max(
            F.zip_with("scores", "previous", lambda new, old: F.abs(new - old) / new)
        ).alias("change"),
    )
