"""Session traffic analysis: user segments, peak concurrency and crawler detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.kinds import has_session, is_payment
from shoptrail.functions.numbers import HOUR, MINUTE, max_by_weight
from shoptrail.operators.sessions import find_heavy_sessions, roll_up_sessions
from shoptrail.primitives.sequences import SLICE_SECONDS

SEGMENT_COLUMNS = ("sex", "age_band", "professional")
AGE_BAND_YEARS = 10


def segment_cube(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute session volume, payment, duration and depth metrics over a cube of sex, age band and profession.

    Sessions are pre-aggregated per user, so the join has no hot key, the cube expands user rows instead of
    session rows, and counting users needs no distinct aggregation.
    """
    metrics = ("sessions", "paying_sessions", "seconds", "steps")
    user_totals = (
        roll_up_sessions(actions, F.bool_or(is_payment()).alias("pays"))
        .groupBy("user_id")
        .agg(
            F.count("*"),
            F.count_if("pays"),
            F.sum("visit_length"),
            F.sum("step_length"),
        )
        .toDF("user_id", *metrics)
    )
    grouping_set = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in SEGMENT_COLUMNS)
    )
    return (
        user_totals.join(users, "user_id")
        .withColumn("age_band", F.floor(F.col("age") / AGE_BAND_YEARS) * AGE_BAND_YEARS)
        .cube(*SEGMENT_COLUMNS)
        .agg(
            grouping_set.alias("grouped"),
            F.count("*").alias("users"),
            *(F.sum(name).alias(name) for name in metrics),
        )
        .select(
            F.when(F.col("grouped") == "", "all")
            .otherwise(F.col("grouped"))
            .alias("grouped_by"),
            *SEGMENT_COLUMNS,
            "sessions",
            "users",
            "paying_sessions",
            (F.col("seconds") / F.col("sessions")).alias("mean_visit_length"),
            (F.col("steps") / F.col("sessions")).alias("mean_step_length"),
        )
    )


def hourly_peaks(actions: DataFrame) -> DataFrame:
    """Return peak concurrent sessions and the first second of that peak, for each hour in which a session starts.

    Session starts and ends become +1 and -1 deltas, summed per second. The running sum is computed within each
    hour and carried across hours by a window over one row per hour.
    """
    start = F.unix_seconds("start_time")
    end_exclusive = F.unix_seconds("end_time") + 1
    # The zero delta makes the hour's first second a peak candidate, to account for sessions that started earlier.
    deltas = F.stack(
        F.lit(3),
        start,
        F.lit(1),
        end_exclusive,
        F.lit(-1),
        start - F.pmod(start, HOUR),
        F.lit(0),
    )
    hour_window = Window.partitionBy("hour").orderBy("second")
    prior_hours_window = Window.orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        roll_up_sessions(actions)
        .filter(F.col("start_time").isNotNull())
        .select(deltas.alias("second", "change"))
        .groupBy("second")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") == 1).alias("starts"),
        )
        .withColumn("hour", F.col("second") - F.pmod("second", HOUR))
        .withColumn("rise", F.sum("change").over(hour_window))
        .groupBy("hour")
        .agg(
            F.sum("starts").alias("sessions_started"),
            F.sum("change").alias("change"),
            F.max("rise").alias("rise"),
            max_by_weight("second", F.col("rise")).alias("peak_second"),
        )
        .withColumn(
            "peak_open",
            F.col("rise")
            + F.coalesce(F.sum("change").over(prior_hours_window), F.lit(0)),
        )
        .filter(F.col("sessions_started") > 0)
        .select(
            F.timestamp_seconds("hour").alias("hour_start"),
            "sessions_started",
            "peak_open",
            F.timestamp_seconds("peak_second").alias("peak_time"),
        )
    )


def find_crawlers(
    actions: DataFrame, threshold: int = 30, seconds: int = MINUTE
) -> DataFrame:
    """Find sessions with at least ``threshold`` actions in a sliding window of ``seconds``, with their largest burst."""
    second = F.col("second")

    def with_burst(second_counts: DataFrame, *partition_cols: str) -> DataFrame:
        sliding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(second)
            .rangeBetween(0, seconds - 1)
        )
        return second_counts.withColumn(
            "burst",
            F.sum(F.when(second.isNotNull(), F.col("rows"))).over(sliding_window),
        )

    def count_per_second(df: DataFrame) -> DataFrame:
        return df.groupBy("session_id", "second").agg(
            F.count("*").alias("rows"), F.min("user_id").alias("user_id")
        )

    def count_regular_bursts(df: DataFrame) -> DataFrame:
        # Prefilter with a cheap fixed-offset lead, so the sliding sum runs only on sessions that reach the threshold.
        session_window = Window.partitionBy("session_id")
        is_burst_start = (
            F.lead(second, max(threshold - 1, 0)).over(session_window.orderBy(second))
            - second
            < seconds
        )
        flagged = df.withColumn("fast", is_burst_start).withColumn(
            "fast", F.bool_or("fast").over(session_window)
        )
        return with_burst(count_per_second(flagged.filter("fast")), "session_id")

    def count_skewed_bursts(df: DataFrame) -> DataFrame:
        # Replicate the start of each time slice into the previous one, so bursts across a boundary are counted in full.
        slice_width = max(SLICE_SECONDS, seconds)
        row_slice = F.floor(second / slice_width)
        earliest_slice = F.floor((second - seconds + 1) / slice_width)
        replicated = count_per_second(df).withColumn(
            "slice", F.explode_outer(F.sequence(earliest_slice, row_slice))
        )
        return (
            with_burst(replicated, "session_id", "slice")
            .filter(F.col("slice").eqNullSafe(row_slice))
            .drop("slice")
        )

    events = actions.filter(has_session()).select(
        "session_id", "user_id", F.unix_seconds("action_time").alias("second")
    )
    qualifying_burst = F.when(F.col("burst") >= threshold, F.col("burst"))
    return (
        find_heavy_sessions(actions)
        .route(events, whole=count_regular_bursts, split=count_skewed_bursts)
        .groupBy("session_id", qualifying_burst.alias("burst"))
        .agg(
            F.min("user_id").alias("user_id"),
            F.min(second).alias("second"),
            F.sum("rows").alias("rows"),
        )
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.max("burst").alias("peak_actions"),
            F.timestamp_seconds(F.max_by(second, "burst")).alias("peak_start"),
            F.sum("rows").alias("step_length"),
        )
        .filter(F.col("peak_actions").isNotNull())
    )
