"""Product attributes, sales area metrics, market basket analysis and product-to-product transitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.json import (
    is_string_or_integer,
    parse_json_object,
    parse_json_shapes,
)
from shoptrail.functions.kinds import has_session, has_user, is_click
from shoptrail.functions.text import join_values, parse_id_list
from shoptrail.operators.actions import filter_valid_times
from shoptrail.operators.categories import EVENT_COUNTS, explode_item_events, sum_events
from shoptrail.operators.sessions import find_heavy_sessions
from shoptrail.operators.tasks import Task, explode_by_task, filter_to_task_dates
from shoptrail.primitives.graphs import page_rank, shortest_paths
from shoptrail.primitives.joins import lookup_join
from shoptrail.primitives.pairs import co_occurring_pairs
from shoptrail.primitives.ranking import top_k_per_group
from shoptrail.primitives.sequences import with_next
from shoptrail.primitives.skew import count_duplicates
from shoptrail.runtime import materialize, materialize_with_metrics
from shoptrail.schemas import ACTION_LOG


def with_product_status(products: DataFrame) -> DataFrame:
    """Replace the ``extend_info`` JSON column with its top-level ``product_status`` field as a string.

    The status is null unless the JSON value is a string or an integer.
    """
    info, key = F.col("extend_info"), "product_status"
    return (
        products.withColumn(key, parse_json_object(info, [key])[key])
        .withColumn(
            key,
            F.when(
                is_string_or_integer(F.col(key), parse_json_shapes(info, [key])[key]),
                F.col(key),
            ),
        )
        .drop("extend_info")
    )


def top_products_by_area(
    log: DataFrame,
    cities: DataFrame,
    products: DataFrame,
    tasks: Sequence[Task],
    k: int = 3,
) -> DataFrame:
    """Return the ``k`` most clicked products per sales area within each task's date range.

    ``city_infos`` lists the cities that the clicks came from. Products missing from the catalogue are
    still ranked, with a null name and status.
    """
    cities_with_area = cities.filter(F.col("area").isNotNull())
    area_levels = cities_with_area.groupBy("area").agg(
        F.min("area_level").alias("area_level")
    )
    area_clicks = (
        explode_by_task(filter_to_task_dates(log, tasks).filter(is_click()), tasks)
        .groupBy("task_id", "city_id", F.col("click_product_id").alias("product_id"))
        .count()
        .join(cities_with_area, "city_id")
        .groupBy("task_id", "area", "product_id")
        .agg(
            F.sum("count").alias("click_count"),
            F.collect_set("city_name").alias("city_names"),
        )
    )
    top_products = top_k_per_group(
        area_clicks, ["task_id", "area"], [F.desc("click_count"), "product_id"], k
    )
    return with_product_status(
        top_products.join(area_levels, "area").join(products, "product_id", "left")
    ).select(
        "task_id",
        "area",
        "area_level",
        "rank",
        "product_id",
        join_values(F.sort_array("city_names")).alias("city_infos"),
        "click_count",
        "product_name",
        "product_status",
    )


def roll_up_by_place_and_status(
    actions: DataFrame, cities: DataFrame, products: DataFrame
) -> DataFrame:
    """Count product events and distinct products by status at the city, area and overall levels."""
    statuses = with_product_status(products.select("product_id", "extend_info"))
    level = (
        F.when(F.grouping("city_id") == 0, "city")
        .when(F.grouping("area") == 0, "area")
        .otherwise("all")
    )
    rollup_keys = ["level", "area", "city_id", "product_status"]
    product_keys = ["product_id", "product_status"]
    return (
        explode_item_events(actions, "product", ["city_id"])
        .groupBy("city_id", "product_id")
        .agg(*sum_events())
        .join(cities.select("city_id", "area"), "city_id")
        .join(statuses, "product_id", "left")
        .groupingSets(
            [[*product_keys, "area", "city_id"], [*product_keys, "area"], product_keys],
            *product_keys,
            "area",
            "city_id",
        )
        .agg(level.alias("level"), *sum_events())
        .groupBy(*rollup_keys)
        .agg(*sum_events(), F.count("*").alias("products"))
        .select(*rollup_keys, *EVENT_COUNTS, "products")
    )


def measure_product_conversion(actions: DataFrame) -> DataFrame:
    """Count the users at each stage of each product's click, order, payment funnel.

    A user counts as ordering if they ordered the product at or after their first click on it, in any session, and as
    paying if they also paid for it at or after that click. Rows without a valid timestamp or a user are ignored.
    """
    events = explode_item_events(
        filter_valid_times(actions).filter(has_user()),
        "product",
        ["user_id", "action_time"],
    )
    click_time, order_time, pay_time = (
        F.when(F.col(name) > 0, F.col("action_time")) for name in EVENT_COUNTS
    )
    has_ordered = F.col("last_order") >= F.col("first_click")
    return (
        events.groupBy("product_id", "user_id")
        .agg(
            F.min(click_time).alias("first_click"),
            F.max(order_time).alias("last_order"),
            F.max(pay_time).alias("last_payment"),
        )
        .filter(F.col("first_click").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("clicking_users"),
            F.count_if(has_ordered).alias("ordering_users"),
            F.count_if(
                has_ordered & (F.col("last_payment") >= F.col("first_click"))
            ).alias("paying_users"),
        )
        .withColumn("order_rate", F.col("ordering_users") / F.col("clicking_users"))
    )


def find_products_ordered_together(log: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` orders, with their support and lift.

    Duplicate log rows count as one basket, and there is no limit on basket size. Baskets with identical contents,
    such as a popular bundle, are exploded only once and weighted by their count.
    """
    basket_contents = (
        log.filter(F.col("order_product_ids").isNotNull())
        .select(*ACTION_LOG.columns)
        .distinct()
        .select(
            F.sort_array(
                F.array_distinct(parse_id_list(F.col("order_product_ids")))
            ).alias("products")
        )
        .filter(F.size("products") > 0)
    )
    # Generated ids are nondeterministic across task retries, so materialize them before any downstream use.
    baskets, metrics = materialize_with_metrics(
        count_duplicates(basket_contents).withColumn(
            "basket", F.monotonically_increasing_id()
        ),
        total=F.sum("copies"),
    )
    line_items = baskets.select(
        "basket", "copies", F.explode("products").alias("product")
    )
    support = line_items.groupBy("product").sum("copies")
    pairs = co_occurring_pairs(
        line_items, ["basket", "copies"], "product", min_baskets, weight="copies"
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, support.toDF(f"product_{side}", f"baskets_{side}"), f"product_{side}"
        )
    pair_count = F.col("shared")
    total_baskets = F.lit(metrics["total"]).cast("double")
    lift = (
        pair_count
        * total_baskets
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    return pairs.withColumns({"baskets": pair_count, "lift": lift}).select(
        "product_a", "product_b", "baskets", "baskets_a", "baskets_b", "lift"
    )


def count_product_transitions(actions: DataFrame) -> DataFrame:
    """Count consecutive clicks on different products within a session, as (``src``, ``dst``, ``weight``) edges."""
    clicks = filter_valid_times(actions).filter(has_session() & is_click())
    clicks = clicks.select(
        "session_id", "action_time", F.col("click_product_id").alias("src")
    )
    return (
        with_next(
            clicks, ["session_id"], ["action_time", "src"], find_heavy_sessions(actions)
        )
        .filter(F.col("src") != F.col("next_src"))
        .groupBy("src", F.col("next_src").alias("dst"))
        .agg(F.count("*").alias("weight"))
    )


def compute_product_page_rank(actions: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each product's PageRank in the graph built by :func:`count_product_transitions`."""
    return page_rank(count_product_transitions(actions), damping).withColumnRenamed(
        "node", "product_id"
    )


def distance_from_top_product(actions: DataFrame) -> DataFrame:
    """Compute the shortest path length (``hops``) from the most clicked product to each clicked product.

    ``via_product`` is the smallest predecessor id on a shortest path. Both columns are null for unreachable products.
    """
    click_counts = materialize(
        actions.filter(is_click())
        .groupBy(F.col("click_product_id").alias("node"))
        .count()
    )
    source_node = click_counts.orderBy(F.desc("count"), "node").limit(1).select("node")
    distances = shortest_paths(count_product_transitions(actions), source_node)
    return click_counts.join(distances, "node", "left").select(
        F.col("node").alias("product_id"), "hops", F.col("via").alias("via_product")
    )
