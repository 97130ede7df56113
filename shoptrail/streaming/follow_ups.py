"""Streaming jobs that match events to follow-up events: orders to payments, and ad clicks to orders.

Either side may arrive first, with unbounded delay. Both are partitioned by day, and a batch is joined only
with stored rows for the same users on adjacent days.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.kinds import has_user, is_order
from shoptrail.functions.numbers import DAY, MINUTE
from shoptrail.operators.actions import filter_valid_times
from shoptrail.operators.ads import filter_complete_clicks
from shoptrail.primitives.joins import (
    flag_followed_within,
    semi_join_keys,
    anti_join_keys,
)
from shoptrail.runtime import cached, run_concurrently
from shoptrail.schemas import TableSpec
from shoptrail.sinks.changes import aggregate_deltas, compute_deltas
from shoptrail.sinks.folder import FolderStore, FolderTable
from shoptrail.streaming.runner import get_surrounding_days, start_batches

# Each stored order line has alerts = 1; a delta of -1 retracts it.
UNPAID_LINES = TableSpec(
    "unpaid_order_line",
    "user_id bigint, product_id bigint, order_time timestamp, overdue boolean, order_day date, alerts bigint",
    key=("user_id", "product_id", "order_time", "overdue", "order_day"),
    partition_by="order_day",
)
PAID_PRODUCTS = TableSpec(
    "paid_product",
    "user_id bigint, product_id bigint, time timestamp, day date",
    partition_by="day",
)

AD_CONVERSIONS = TableSpec(
    "ad_conversion",
    "click_day date, ad_id bigint, click_count bigint, converted_clicks bigint",
    key=("click_day", "ad_id"),
)
SEEN_CLICKS = TableSpec(
    "ad_conversion_click",
    "click_id bigint, user_id bigint, ad_id bigint, time timestamp, day date",
    partition_by="day",
)
SEEN_ORDERS = TableSpec(
    "ad_conversion_order",
    "user_id bigint, time timestamp, day date",
    partition_by="day",
)


def start_unpaid_orders(
    actions: DataFrame,
    target: FolderStore,
    deadline_seconds: int = DAY,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of order lines with no matching payment from the same user within the deadline.

    A line becomes ``overdue`` once the stream's maximum event time passes its deadline. It is retracted when a
    payment made within the deadline arrives, however late it is delivered.
    """
    events = _select_user_events(
        filter_valid_times(actions).filter(has_user()),
        "action_time",
        "order_product_ids",
        "pay_product_ids",
    )
    return start_batches(
        events,
        target,
        UNPAID_LINES.name,
        partial(_update_unpaid, seconds=deadline_seconds),
        interval,
    )


def _update_unpaid(batch: DataFrame, store: FolderStore, seconds: int) -> None:
    """Match the batch's order lines to payments, and re-evaluate stored lines that may now be paid or overdue."""
    unpaid_table = store.table(UNPAID_LINES)
    paid_table = store.table(PAID_PRODUCTS)
    window_days = _ceil_days(seconds)
    batch_max_ts = batch.agg(F.max(F.unix_seconds("time"))).first()[0]
    previous_max_ts = unpaid_table.notes.get("latest_second", batch_max_ts)
    join_keys = ["user_id", "product_id"]
    max_ts = max(batch_max_ts, previous_max_ts)
    status_cols = {
        "overdue": F.unix_seconds("order_time") + seconds < max_ts,
        "alerts": F.lit(1),
    }

    with (
        cached(_explode_product_lines(batch, "order_product_ids")) as orders,
        cached(_explode_product_lines(batch, "pay_product_ids")) as payments,
    ):
        new_events = orders.union(payments)
        stored_lines = unpaid_table.read_before_batch(
            get_surrounding_days(new_events, "time", before=window_days, after=0)
        )
        newly_overdue = _filter_by_order_time(
            unpaid_table, previous_max_ts - seconds, max_ts - seconds
        )
        affected_lines = (
            semi_join_keys(stored_lines, new_events, join_keys)
            .unionByName(newly_overdue)
            .distinct()
        )
        order_lines = affected_lines.drop(*status_cols).union(orders).distinct()
        stored_payments = semi_join_keys(
            paid_table.read_before_batch(
                get_surrounding_days(orders, "time", before=0, after=window_days)
            ),
            orders,
            join_keys,
        )
        flagged_lines = flag_followed_within(
            order_lines,
            stored_payments.unionByName(payments),
            join_keys,
            "order_time",
            "time",
            seconds,
        )
        deltas = compute_deltas(
            affected_lines,
            flagged_lines.filter(~F.col("followed")).withColumns(status_cols),
            UNPAID_LINES,
        )
        run_concurrently(
            store.spark,
            lambda: unpaid_table.add_counts(deltas, latest_second=max_ts),
            lambda: paid_table.append(payments),
        )


def read_unpaid_lines(target: FolderStore) -> DataFrame:
    """Read the current output of :func:`start_unpaid_orders`."""
    return target.table(UNPAID_LINES).read().drop("order_day", "alerts")


def _filter_by_order_time(unpaid_table: FolderTable, start: int, end: int) -> DataFrame:
    """Read the stored lines with ``order_time`` in ``[start, end)``, given in epoch seconds."""
    days = (
        datetime.fromtimestamp(ts, UTC).date()
        for ts in range(start - start % DAY, end, DAY)
    )
    lower_bound, upper_bound = (
        F.timestamp_seconds(F.lit(ts)) for ts in (start, end - 1)
    )
    return unpaid_table.read_before_batch(days).filter(
        F.col("order_time").between(lower_bound, upper_bound)
    )


def _explode_product_lines(batch: DataFrame, products_col: str) -> DataFrame:
    """Explode a product id array into one row per distinct user, product and time."""
    return batch.select(
        "user_id", F.explode(products_col).alias("product_id"), "time", "day"
    ).distinct()


def start_ad_conversions(
    clicks: DataFrame,
    actions: DataFrame,
    target: FolderStore,
    window_seconds: int = 30 * MINUTE,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain distinct and converted click counts per day and ad.

    A click converts if the same user places an order within ``window_seconds`` after it.
    The two streams share one checkpoint, so they resume together.
    """
    click_events = _select_user_events(
        filter_complete_clicks(clicks), "click_time", "click_id", "ad_id"
    )
    order_events = _select_user_events(
        filter_valid_times(actions).filter(has_user() & is_order()), "action_time"
    )
    combined = click_events.unionByName(order_events, allowMissingColumns=True)
    process_batch = partial(_update_conversions, seconds=window_seconds)
    return start_batches(combined, target, AD_CONVERSIONS.name, process_batch, interval)


def _update_conversions(batch: DataFrame, store: FolderStore, seconds: int) -> None:
    """Count the batch's new clicks, and the stored clicks that its orders convert for the first time."""
    clicks_table = store.table(SEEN_CLICKS)
    orders_table = store.table(SEEN_ORDERS)
    window_days = _ceil_days(seconds)
    days = get_surrounding_days(batch, "time", before=window_days, after=window_days)
    stored_events = clicks_table.read_before_batch(days).unionByName(
        orders_table.read_before_batch(days), True
    )
    is_click = F.col("click_id").isNotNull()
    new_orders = SEEN_ORDERS.conform(batch.filter(~is_click))

    def flag_converted(clicks: DataFrame, orders: DataFrame) -> DataFrame:
        return flag_followed_within(
            clicks.drop("followed"), orders, ["user_id"], "time", "time", seconds
        )

    with (
        cached(semi_join_keys(stored_events, batch, ["user_id"])) as history,
        cached(
            anti_join_keys(
                batch.filter(is_click).distinct(),
                history.filter(is_click),
                ["click_id"],
            )
        ) as new_clicks,
    ):
        stored_orders = SEEN_ORDERS.conform(history.filter(~is_click))
        flagged_new_clicks = flag_converted(new_clicks, stored_orders.union(new_orders))
        matched_stored_clicks = flag_converted(
            history.filter(is_click), new_orders
        ).filter("followed")
        newly_converted = flag_converted(matched_stored_clicks, stored_orders).filter(
            ~F.col("followed")
        )
        deltas = flagged_new_clicks.select(
            "day", "ad_id", F.lit(1), F.col("followed").cast("int")
        ).union(newly_converted.select("day", "ad_id", F.lit(0), F.lit(1)))
        counts = aggregate_deltas(deltas.toDF(*AD_CONVERSIONS.columns), AD_CONVERSIONS)
        run_concurrently(
            store.spark,
            lambda: store.table(AD_CONVERSIONS).add_counts(counts),
            lambda: clicks_table.append(new_clicks),
            lambda: orders_table.append(new_orders.distinct()),
        )


def read_ad_conversions(target: FolderStore) -> DataFrame:
    """Read the current output of :func:`start_ad_conversions`, adding the conversion rate per day and ad."""
    counts = target.table(AD_CONVERSIONS).read()
    return counts.withColumn(
        "conversion_rate", F.col("converted_clicks") / F.col("click_count")
    )


def _select_user_events(df: DataFrame, time_col: str, *extra_cols: str) -> DataFrame:
    return df.select(
        "user_id",
        F.col(time_col).alias("time"),
        F.to_date(time_col).alias("day"),
        *extra_cols,
    )


def _ceil_days(seconds: int) -> int:
    return -(-seconds // DAY)
