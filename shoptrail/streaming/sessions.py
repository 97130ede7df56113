"""Streaming aggregations over in-progress sessions and visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.kinds import has_user, is_payment
from shoptrail.functions.numbers import DAY, HOUR, MINUTE, period_index, seconds_between
from shoptrail.operators.actions import filter_valid_times
from shoptrail.operators.sessions import roll_up_sessions
from shoptrail.primitives.joins import semi_join_keys
from shoptrail.primitives.ranking import top_k_per_group
from shoptrail.runtime import cached, run_concurrently
from shoptrail.schemas import TableSpec
from shoptrail.sinks.changes import aggregate_deltas, compute_deltas
from shoptrail.sinks.folder import FolderStore, FolderTable
from shoptrail.streaming.runner import get_surrounding_days, start_batches

LONG_SESSION_SECONDS = 30 * MINUTE
VISIT_GAP_SECONDS = 30 * MINUTE
ARRIVAL_PERIOD_SECONDS = HOUR

DAILY_SESSIONS = TableSpec(
    "daily_session_stat",
    """start_day date, sessions bigint, actions bigint, visit_seconds bigint, one_step_sessions bigint,
    long_sessions bigint, paying_sessions bigint""",
    key=("start_day",),
)
# A snapshot of each session after every batch that changed it, partitioned by the hour it first arrived.
SESSION_VERSIONS = TableSpec(
    "session_version",
    "session_id string, start_time timestamp, visit_length bigint, step_length bigint, pays boolean, arrival bigint",
    partition_by="arrival",
    gather=False,
)
# Visits are partitioned by start day. Those longer than a day go in the null partition, which is always read.
VISITS = TableSpec(
    "user_visit",
    "user_id bigint, visit_start timestamp, visit_end timestamp, actions bigint, payments bigint, visit_day date",
    key=("user_id", "visit_start", "visit_end", "visit_day"),
    partition_by="visit_day",
)


def start_session_stats(
    actions: DataFrame, target: FolderStore, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain session metrics per start day, replacing a session's previous contribution when it changes.

    Sessions are aggregated in the state store, which also tracks each session's first arrival hour. A batch
    reads previous versions from those hourly partitions only, avoiding a scan of the full history.
    """

    def process_batch(updated: DataFrame, store: FolderStore) -> None:
        versions = store.table(SESSION_VERSIONS)
        history = semi_join_keys(
            versions.read_alongside(updated), updated, ["session_id"]
        )
        superseded = top_k_per_group(
            history, ["session_id"], [F.desc("step_length")], 1
        )
        deltas = _compute_daily_contributions(updated, sign=1).union(
            _compute_daily_contributions(superseded, sign=-1)
        )
        run_concurrently(
            store.spark,
            lambda: store.table(DAILY_SESSIONS).add_counts(
                aggregate_deltas(deltas, DAILY_SESSIONS)
            ),
            lambda: versions.append(updated),
        )

    actions_with_arrival = with_arrival(actions)
    sessions = roll_up_sessions(
        actions_with_arrival,
        F.bool_or(is_payment()).alias("pays"),
        F.min("arrival").alias("arrival"),
    )
    return start_batches(
        SESSION_VERSIONS.conform(sessions),
        target,
        DAILY_SESSIONS.name,
        process_batch,
        interval,
    )


def with_arrival(stream: DataFrame) -> DataFrame:
    """Add ``arrival``, the hour index of the micro-batch start time. The value is stable across replays."""
    return stream.withColumn(
        "arrival", period_index(F.current_timestamp(), ARRIVAL_PERIOD_SECONDS)
    )


def _compute_daily_contributions(sessions: DataFrame, sign: int) -> DataFrame:
    metrics = {
        "sessions": F.lit(1),
        "actions": F.col("step_length"),
        "visit_seconds": F.col("visit_length"),
        "one_step_sessions": F.col("step_length") == 1,
        "long_sessions": F.col("visit_length") > LONG_SESSION_SECONDS,
        "paying_sessions": F.col("pays"),
    }
    return sessions.select(
        F.to_date("start_time").alias("start_day"),
        *(
            (sign * metric.cast("bigint")).alias(name)
            for name, metric in metrics.items()
        ),
    )


def start_user_visits(
    actions: DataFrame,
    target: FolderStore,
    gap_seconds: int = VISIT_GAP_SECONDS,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize each user's actions into visits that end after more than ``gap_seconds`` of inactivity.

    A late-arriving row can extend a stored visit or merge two visits; the outdated rows are then replaced.
    """
    if not 0 < gap_seconds <= DAY:
        raise ValueError("gap_seconds must be between one second and one day")

    def process_batch(batch: DataFrame, store: FolderStore) -> None:
        # A user's rows in one gap-sized time bucket always share a visit, so pre-aggregate them before the shuffle.
        buckets = batch.groupBy(
            "user_id", period_index("action_time", gap_seconds).alias("period")
        ).agg(
            F.min("action_time").alias("visit_start"),
            F.max("action_time").alias("visit_end"),
            F.count("*").alias("actions"),
            F.count_if("pays").alias("payments"),
        )
        with cached(buckets.drop("period")) as intervals:
            _upsert_visits(intervals, store.table(VISITS), gap_seconds)

    user_actions = (
        filter_valid_times(actions)
        .filter(has_user())
        .select("user_id", "action_time", is_payment().alias("pays"))
    )
    return start_batches(
        user_actions, target, VISITS.name, process_batch, interval, cache=False
    )


def _upsert_visits(intervals: DataFrame, visits: FolderTable, gap_seconds: int) -> None:
    # Dated visits, intervals and gaps each span at most a day, so merge candidates start within two days.
    candidates = visits.read_before_batch(
        [None, *get_surrounding_days(intervals, "visit_start", before=2, after=2)]
    )
    with cached(semi_join_keys(candidates, intervals, ["user_id"])) as existing:
        merged = merge_visits(
            existing.drop("visit_day").unionByName(intervals), gap_seconds
        )
        is_short_visit = seconds_between("visit_start", "visit_end") <= DAY
        updated = merged.withColumn(
            "visit_day", F.when(is_short_visit, F.to_date("visit_start"))
        )
        visits.add_counts(compute_deltas(existing, updated, VISITS))


def merge_visits(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each user's activity intervals that overlap or are at most ``gap_seconds`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("visit_start", "visit_end")
    last_activity = F.max("visit_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens", seconds_between(last_activity, "visit_start") > gap_seconds
        )
        .withColumn("visit", F.count_if("opens").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("actions").alias("actions"),
            F.sum("payments").alias("payments"),
        )
        .drop("visit")
    )
