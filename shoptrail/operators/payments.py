"""Last-click payment attribution and order-to-payment delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.kinds import has_user, is_payment, has_valid_time
from shoptrail.functions.numbers import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    seconds_between,
)
from shoptrail.operators.actions import normalize_actions, filter_valid_times
from shoptrail.operators.ads import filter_complete_clicks
from shoptrail.primitives.joins import as_of_join
from shoptrail.primitives.skew import HeavyKeys
from shoptrail.schemas import ACTION_LOG

DELAY_LIMITS = {"within_minute": MINUTE, "within_hour": HOUR, "within_day": DAY}


def attribute_payments(
    log: DataFrame, clicks: DataFrame, lookback_seconds: int = DAY
) -> DataFrame:
    """Attribute each payment to the user's last ad click in the lookback window, and aggregate by day and ad.

    Log rows are deduplicated first. Unattributed payments are grouped under a null ``ad_id``.
    """
    raw_payments = log.filter(
        has_user()
        & (F.col("pay_category_ids").isNotNull() | F.col("pay_product_ids").isNotNull())
    )
    payments = (
        normalize_actions(raw_payments.select(*ACTION_LOG.columns).distinct())
        .filter(is_payment() & has_valid_time())
        .select(
            "user_id",
            F.col("action_time").alias("time"),
            F.size("pay_product_ids").alias("entries"),
        )
    )
    # Payment times have second precision, so click times can be rounded up to the second. Ties go to the latest click.
    click_micros = F.unix_micros("click_time")
    candidate_clicks = filter_complete_clicks(clicks).select(
        "user_id",
        F.timestamp_micros(
            click_micros + F.pmod(-click_micros, MICROS_PER_SECOND)
        ).alias("time"),
        F.struct("click_time", "click_id", "ad_id").alias("click"),
    )
    heavy_keys = HeavyKeys.find(
        clicks.select("user_id").union(raw_payments.select("user_id")), "user_id"
    )
    click_age_micros = F.unix_micros("time") - F.unix_micros("click.click_time")
    attributed_ad_id = F.when(
        click_age_micros <= lookback_seconds * MICROS_PER_SECOND, F.col("click.ad_id")
    )
    return (
        as_of_join(payments, candidate_clicks, ["user_id"], "time", "click", heavy_keys)
        .groupBy(F.to_date("time").alias("pay_day"), attributed_ad_id.alias("ad_id"))
        .agg(
            F.sum("copies").alias("payments"),
            F.count_distinct("user_id").alias("paying_users"),
            F.sum(F.col("copies") * F.col("entries")).alias("paid_entries"),
        )
    )


def measure_payment_delays(actions: DataFrame) -> DataFrame:
    """Aggregate the delay between a user's latest order of a product and its payment, by payment day.

    A paid line is a distinct (user, time, product) combination. ``ordered_lines`` counts those with a matching order
    at or before the payment time, in any session. The mean delay and the three threshold counts cover only those lines.
    """

    def explode_line_items(product_ids_col: str) -> DataFrame:
        product_actions = filter_valid_times(actions).filter(
            has_user() & (F.size(product_ids_col) > 0)
        )
        return product_actions.select(
            "user_id", F.explode(product_ids_col).alias("product_id"), "action_time"
        )

    paid_items = explode_line_items("pay_product_ids").distinct()
    ordered_items = explode_line_items("order_product_ids").withColumn(
        "order_time", F.col("action_time")
    )
    heavy_keys = HeavyKeys.find(actions, "user_id")
    delay = seconds_between("order_time", "action_time")
    weight = F.col("copies")
    ordered_line_count = F.sum(F.when(delay.isNotNull(), weight).otherwise(0))
    return (
        as_of_join(
            paid_items,
            ordered_items,
            ["user_id", "product_id"],
            "action_time",
            "order_time",
            heavy_keys,
        )
        .groupBy(F.to_date("action_time").alias("pay_day"))
        .agg(
            F.sum(weight).alias("paid_lines"),
            ordered_line_count.alias("ordered_lines"),
            *(
                F.sum(F.when(delay <= limit, weight).otherwise(0)).alias(name)
                for name, limit in DELAY_LIMITS.items()
            ),
            F.try_divide(
                F.sum(delay.cast("double") * weight), ordered_line_count
            ).alias("mean_delay_seconds"),
        )
    )
