"""Clickstream analysis of pages, searches, categories and products across the full action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import (
    categories,
    funnels,
    page_values,
    pages,
    patterns,
    products,
    search,
)
from shoptrail.operators.tasks import load_valid_tasks
from shoptrail.sources.tables import ShopTables


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions, including exits from the shop.

    Shows how visitors navigate the shop. Transition probabilities sum to 1 for each source page.
    """
    return pages.count_transitions(ShopTables.in_folder(spark, data_dir).actions)


def entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each page's entries, exits and bounces, and the sessions that paid after landing on it.

    Distinguishes effective landing pages from those with high bounce rates.
    """
    return pages.count_entries_and_exits(ShopTables.in_folder(spark, data_dir).actions)


def page_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time statistics per page.

    A few idle tabs can skew the mean, so the exact median and 90th percentile are also reported.
    """
    return pages.measure_dwell_times(ShopTables.in_folder(spark, data_dir).actions)


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common full session paths.

    Each path includes its number of paying sessions, to show which journeys are worth shortening.
    """
    return pages.rank_routes(ShopTables.in_folder(spark, data_dir).actions)


def ordered_page_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions reaching each funnel stage for every page task, allowing other pages between stages.

    Shoppers rarely follow a page flow exactly, so allowing gaps identifies the true drop-off stage.
    """
    tables = ShopTables.in_folder(spark, data_dir)
    return funnels.page_funnel(
        tables.log, load_valid_tasks(tables.tasks, task_type="page")
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions reaching each stage of the search, click, order and payment funnel, by start date.

    A drop in conversion between two stages on a given day is an early sign of a broken search or checkout.
    """
    return funnels.search_to_payment_funnel(
        ShopTables.in_folder(spark, data_dir).actions
    )


def page_payment_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a visitor on each page eventually pays.

    Ranks pages by likelihood of conversion and reports the expected number of remaining page views.
    """
    return page_values.payment_probability(
        ShopTables.in_folder(spark, data_dir).actions
    )


def page_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's removal effect: the share of payments that would be lost without it.

    Unlike last-touch attribution, this also credits earlier pages on the path to a payment.
    """
    return page_values.removal_effect(ShopTables.in_folder(spark, data_dir).actions)


def frequent_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent page sequences as candidates for new target flows.

    Sequences have two to five pages, may contain gaps, and require a minimum support of 5% of paths.
    """
    return patterns.mine_page_sequences(ShopTables.in_folder(spark, data_dir).actions)


def keyword_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that searched for each keyword and subsequently clicked or paid.

    A popular keyword with few clicks or payments suggests poor results or a gap in the catalogue.
    """
    return search.measure_keyword_conversion(
        ShopTables.in_folder(spark, data_dir).actions
    )


def search_click_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products clicked after a search for each keyword.

    These products reflect search intent, so they should rank first in the results.
    """
    return search.top_products_per_keyword(
        ShopTables.in_folder(spark, data_dir).actions
    )


def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten keywords by day-over-day growth.

    Gives buyers early notice of rising demand. Sessions are counted rather than searches, so one highly active
    visitor does not create a trend.
    """
    return search.find_trending_keywords(ShopTables.in_folder(spark, data_dir).actions)


def search_refinements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the follow-up searches for each keyword.

    Common refinements are good candidates for query suggestions and spelling corrections.
    """
    return search.count_refinements(ShopTables.in_folder(spark, data_dir).actions)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, orders and payments per log day and category.

    This is the daily base table for category management. Rows without a valid date are grouped under a null day.
    """
    actions = ShopTables.in_folder(spark, data_dir).actions
    return categories.count_categories(
        actions.withColumnRenamed("date", "log_day"), ["log_day"]
    )


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of categories clicked within the same session.

    Categories that are browsed together can be grouped in navigation and campaigns.
    """
    return patterns.mine_category_sets(ShopTables.in_folder(spark, data_dir).actions)


def area_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up product clicks, orders and payments by product status at the city, area and shop levels.

    Sales managers can compare product statuses at any level from one table; ``level`` identifies each row's grain.
    """
    tables = ShopTables.in_folder(spark, data_dir)
    return products.roll_up_by_place_and_status(
        tables.actions, tables.cities, tables.products
    )


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who clicked each product and how many of them ordered and paid for it.

    A low click-to-order rate suggests a pricing problem or a poor description.
    """
    return products.measure_product_conversion(
        ShopTables.in_folder(spark, data_dir).actions
    )


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with support and lift.

    Pairs with a lift well above 1 are candidates for bundles and cart recommendations.
    """
    return products.find_products_ordered_together(
        ShopTables.in_folder(spark, data_dir).log
    )


def product_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the product transition graph.

    Unlike a click count, PageRank favours products that browsing paths converge on. Scores sum to 1.
    """
    return products.compute_product_page_rank(
        ShopTables.in_folder(spark, data_dir).actions
    )


def product_click_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's distance in hops from the most clicked product.

    Distant or unreachable products need better links.
    """
    return products.distance_from_top_product(
        ShopTables.in_folder(spark, data_dir).actions
    )
