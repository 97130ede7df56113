"""User profiles, retention and account linking. Rows are attributed to their own user id, not the session's."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.kinds import (
    has_session,
    has_user,
    is_category_click,
    is_order,
    is_payment,
)
from shoptrail.operators.actions import filter_valid_times
from shoptrail.primitives.graphs import connected_components
from shoptrail.primitives.joins import lookup_join
from shoptrail.runtime import materialize


def user_category_clicks(actions: DataFrame) -> DataFrame:
    """Count ``clicks`` per user and ``category_id``."""
    return (
        actions.filter(has_user() & is_category_click())
        .groupBy("user_id", F.col("click_category_id").alias("category_id"))
        .agg(F.count("*").alias("clicks"))
    )


def profile_users(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute recency, frequency, purchases and favourite category for all registered users, including inactive ones."""
    user_actions = actions.filter(has_user()).withColumns(
        {"orders": is_order(), "pays": is_payment()}
    )

    def make_entry(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"))

    # Unpivot to (kind, value) entries to compute all distinct counts in one scan. Every row emits a day entry,
    # even if its value is null, so row-level metrics are summed over those entries.
    row_entries = F.array(
        make_entry("day", F.unix_date(F.to_date("action_time"))),
        make_entry("session", F.col("session_id")),
        make_entry("category", F.when(is_category_click(), F.col("click_category_id"))),
    )
    product_entries = F.transform(
        "pay_product_ids", lambda product: make_entry("product", product)
    )
    kind = F.col("kind")
    has_value = F.col("value").isNotNull()
    entry_stats = (
        user_actions.select(
            "user_id",
            "action_time",
            "orders",
            "pays",
            F.inline(F.concat(row_entries, product_entries)),
        )
        .filter(has_value | (kind == "day"))
        .groupBy("user_id", "kind", "value")
        .agg(
            F.count("*").alias("actions"),
            F.count_if("orders").alias("order_rows"),
            F.count_if("pays").alias("payment_rows"),
            F.max("action_time").alias("last_seen"),
        )
    )
    distinct_metrics = {
        "sessions": "session",
        "active_days": "day",
        "paid_products": "product",
    }
    category_sort_key = F.struct(
        -F.col("actions"), F.col("value").try_cast("bigint").alias("id")
    )
    top_category = F.min(F.when(kind == "category", category_sort_key))
    activity = entry_stats.groupBy("user_id").agg(
        *(
            F.sum(F.when(kind == "day", F.col(name))).alias(name)
            for name in ("actions", "order_rows", "payment_rows")
        ),
        *(
            F.count_if((kind == entry_kind) & has_value).alias(name)
            for name, entry_kind in distinct_metrics.items()
        ),
        F.max("last_seen").alias("last_seen"),
        top_category["id"].alias("favourite_category"),
    )
    count_columns = [
        "actions",
        "sessions",
        "order_rows",
        "payment_rows",
        "paid_products",
        "active_days",
    ]
    profiles = (
        users.select("user_id")
        .join(activity, "user_id", "left")
        .fillna(0, count_columns)
    )
    return profiles.select("user_id", *count_columns, "last_seen", "favourite_category")


def _active_days(actions: DataFrame) -> DataFrame:
    """Deduplicate to one row per user and day, which bounds per-user window partitions by the number of days."""
    return (
        filter_valid_times(actions)
        .filter(has_user())
        .select("user_id", F.to_date("action_time").alias("day"))
        .distinct()
    )


def measure_retention(actions: DataFrame) -> DataFrame:
    """Compute day-N retention for cohorts of users grouped by their first active day."""
    cohort_size = F.max("active_users").over(Window.partitionBy("first_day"))
    return (
        _active_days(actions)
        .withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy("first_day", F.datediff("day", "first_day").alias("days_later"))
        .agg(F.count("*").alias("active_users"))
        .withColumn("first_day_users", cohort_size)
        .withColumn("retention", F.col("active_users") / F.col("first_day_users"))
    )


def count_active_users(
    actions: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count new users and exact distinct users over each trailing window in ``window_days``, per active day.

    Each user is counted only through their latest active day, which stays in effect until their next one. This
    turns distinct counts into sums and lets users with the same day and gap be aggregated before the explode.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_covered = F.least(
        F.datediff(F.lead("day").over(user_window), "day"), F.lit(max(window_days))
    )
    days_since_active = F.col("age")
    return (
        _active_days(actions)
        .select(
            "day",
            days_covered.alias("days"),
            F.lag("day").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("day", "days")
        .agg(F.count("*").alias("users"), F.count_if("is_new").alias("new_users"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .groupBy(F.date_add("day", "age").alias("action_day"))
        .agg(
            *(
                F.sum(F.when(days_since_active < days, F.col("users"))).alias(
                    f"users_{days}d"
                )
                for days in window_days
            ),
            F.sum(F.when(days_since_active == 0, F.col("new_users"))).alias(
                "new_users"
            ),
        )
        .filter(F.col("new_users").isNotNull())
    )


def link_accounts(log: DataFrame) -> DataFrame:
    """Group accounts that are linked by shared sessions, directly or transitively.

    Each account gets an edge only to the minimum user id in its session, which yields the same connected
    components as linking every pair.
    """
    session_users = materialize(
        log.filter(has_user()).select("session_id", "user_id").distinct()
    )
    shared_sessions = (
        session_users.filter(has_session())
        .groupBy("session_id")
        .agg(F.min("user_id").alias("dst"), F.count("*").alias("accounts"))
        .filter(F.col("accounts") > 1)
    )
    edges = lookup_join(session_users, shared_sessions, "session_id").select(
        F.col("user_id").alias("src"), "dst"
    )
    components = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (
        session_users.select("user_id")
        .distinct()
        .join(lookup_join(components, group_sizes, "group_id"), "user_id", "left")
        .select(
            "user_id",
            F.coalesce("group_id", "user_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
