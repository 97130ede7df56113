"""Forecast hourly sessions per city."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.constants import timestamp_literal
from shoptrail.functions.kinds import has_session
from shoptrail.operators.actions import filter_valid_times
from shoptrail.runtime import materialize

# Weight of the most recent day of history. The weighted median requires integer weights, and the minimum is 1.
FULL_WEIGHT = 10_000


def forecast_hourly_sessions(
    actions: DataFrame,
    cities: DataFrame,
    cutoff: datetime,
    horizon_hours: int = 168,
    half_life_days: float = 28,
) -> DataFrame:
    """Return forecast and actual distinct session counts per city and hour, from an hour-aligned ``cutoff``.

    The forecast is the site-wide weighted median volume for the weekday, times the hour's share of daily traffic,
    times the city's share of total traffic. Pooling reduces noise for small cities, and the median is robust to
    spikes on sale days. All history is used, but a day's weight halves every ``half_life_days``, so old timestamps
    from reset clocks have negligible effect.
    """
    end = timestamp_literal(cutoff + timedelta(hours=horizon_hours))
    actuals = materialize(
        filter_valid_times(actions)
        .filter(has_session() & (F.col("action_time") < end))
        .groupBy("city_id", F.date_trunc("hour", "action_time").alias("hour_start"))
        .agg(F.count_distinct("session_id").alias("sessions"))
    )
    calendar_cols = {"hour": F.hour("hour_start"), "weekday": F.weekday("hour_start")}
    decay = F.pow(
        0.5, F.date_diff(timestamp_literal(cutoff), "hour_start") / half_life_days
    )
    weight = F.greatest(F.ceil(FULL_WEIGHT * decay), F.lit(1))
    history = actuals.filter(
        F.col("hour_start") < timestamp_literal(cutoff)
    ).withColumns(calendar_cols | {"weight": weight})
    daily_totals = history.groupBy(F.to_date("hour_start"), "weekday", "weight").agg(
        F.sum("sessions").alias("sessions")
    )
    weighted_sum = F.sum(F.col("sessions") * F.col("weight"))
    median = F.percentile("sessions", 0.5, F.col("weight"))
    weighted_total, overall_median, max_weight = daily_totals.agg(
        weighted_sum, median, F.max("weight")
    ).first()
    # Weekdays with only stale history are unreliable and fall back to the overall daily median.
    has_recent_data = F.sum("weight") * 100 >= F.lit(max_weight)
    weekday_volumes = daily_totals.groupBy("weekday").agg(
        F.when(has_recent_data, median).alias("weekday_volume")
    )

    def compute_shares(key: str) -> DataFrame:
        return history.groupBy(key).agg(
            (weighted_sum / F.lit(weighted_total)).alias(f"{key}_share")
        )

    one_hour = F.expr("interval 1 hour")
    forecast = (
        F.coalesce("weekday_volume", F.lit(overall_median))
        * F.col("hour_share")
        * F.col("city_id_share")
    )
    return (
        cities.select(
            "city_id",
            F.explode(
                F.sequence(timestamp_literal(cutoff), end - one_hour, one_hour)
            ).alias("hour_start"),
        )
        .withColumns(calendar_cols)
        .join(actuals, ["city_id", "hour_start"], "left")
        .join(compute_shares("city_id"), "city_id", "left")
        .join(compute_shares("hour"), "hour", "left")
        .join(weekday_volumes, "weekday", "left")
        .select("city_id", "hour_start", "sessions", forecast.alias("forecast"))
        .fillna(0)
    )
