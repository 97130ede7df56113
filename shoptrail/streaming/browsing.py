"""Streaming jobs for top categories and page-to-page conversion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.actions import normalize_actions, filter_valid_times
from shoptrail.operators.categories import (
    EVENT_COUNTS,
    category_order,
    explode_item_events,
    sum_events,
)
from shoptrail.operators.pages import (
    PATH_ORDER,
    count_flow_steps,
    page_transitions,
    page_views,
    with_convert_rate,
)
from shoptrail.operators.sessions import find_heavy_sessions
from shoptrail.operators.tasks import Task, explode_by_task, filter_to_task_dates
from shoptrail.primitives.joins import semi_join_keys
from shoptrail.primitives.ranking import top_k_per_group
from shoptrail.runtime import cached, run_concurrently
from shoptrail.schemas import TableSpec
from shoptrail.sinks.folder import FolderStore
from shoptrail.streaming.runner import (
    update_top_k,
    start_batches,
    with_optional_watermark,
)
from shoptrail.streaming.sessions import with_arrival

TOP_CATEGORIES = TableSpec(
    "category_leader",
    "action_day date, rank int, category_id bigint, click_count bigint, order_count bigint, pay_count bigint",
    partition_by="action_day",
)
DAILY_CONVERSION = TableSpec(
    "daily_page_conversion",
    """task_id bigint, view_day date, step int, from_page bigint, to_page bigint,
    from_views bigint, transitions bigint""",
    key=("task_id", "view_day", "step", "from_page", "to_page"),
)
_VIEW_SCHEMA = "task_id bigint, session_id string, view_day date, action_time timestamp, page_id bigint"
PATH_VIEWS = TableSpec("path_view", _VIEW_SCHEMA, partition_by="view_day", gather=False)
# Each batch's first and last view per session and day, partitioned by the session's first arrival hour.
PATH_ENDPOINTS = TableSpec(
    "path_end", f"{_VIEW_SCHEMA}, arrival bigint", partition_by="arrival", gather=False
)

_PATH_KEY = ["session_id", "task_id"]


def start_category_leaders(
    actions: DataFrame,
    target: FolderStore,
    k: int = 10,
    *,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Maintain the top ``k`` categories per day, ranked by clicks, then orders, then payments."""

    def rank_categories(totals: DataFrame) -> DataFrame:
        return top_k_per_group(totals, ["action_day"], category_order(), k)

    def process_batch(changed: DataFrame, store: FolderStore) -> None:
        update_top_k(
            store.table(TOP_CATEGORIES),
            changed,
            ["action_day", "category_id"],
            rank_categories,
        )

    events = explode_item_events(
        filter_valid_times(actions), "category", ["action_time"]
    )
    totals = (
        with_optional_watermark(events, "action_time", max_lateness)
        .groupBy(F.window("action_time", "1 day"), "category_id")
        .agg(*sum_events())
        .select(
            F.to_date("window.start").alias("action_day"), "category_id", *EVENT_COUNTS
        )
    )
    return start_batches(totals, target, TOP_CATEGORIES.name, process_batch, interval)


def start_page_conversion(
    log: DataFrame,
    tasks: Sequence[Task],
    target: FolderStore,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily conversion counts for each task's page flow. Late views are ordered by event time.

    Each batch applies a delta: a path's step counts with the new views minus its counts without them. This only
    needs the stored views adjacent to the new ones: all views from the same days, and the endpoints of other days.
    Spurious transitions caused by gaps in this subset appear in both counts and cancel out.

    The state store tracks each session's first arrival hour, so endpoint lookups read only that partition.
    It emits only sessions returning from an earlier hour; all others use the batch's arrival hour.
    """

    def process_batch(batch: DataFrame, store: FolderStore) -> None:
        with cached(batch):
            # This action populates the cache and fully evaluates the batch, as the state store requires.
            arrival_hour, returning_count = batch.agg(
                F.max("arrival"), F.count("first_arrival")
            ).first()
            if arrival_hour is not None:
                add_views(batch, arrival_hour, returning_count > 0, store)

    def add_views(
        batch: DataFrame,
        arrival_hour: int,
        has_returning_sessions: bool,
        store: FolderStore,
    ) -> None:
        new_views = PATH_VIEWS.conform(batch.filter(F.col("first_arrival").isNull()))
        endpoints, arrival = _get_daily_endpoints(new_views), F.lit(arrival_hour)
        if has_returning_sessions:
            endpoints = endpoints.join(
                batch.select("session_id", "first_arrival").dropna(),
                "session_id",
                "left",
            )
            arrival = F.coalesce("first_arrival", arrival)
        with cached(
            _read_adjacent_views(new_views, batch.withColumn("arrival", arrival), store)
        ) as adjacent_views:
            run_concurrently(
                store.spark,
                lambda: store.table(DAILY_CONVERSION).add_counts(
                    _compute_step_deltas(adjacent_views, new_views, tasks)
                ),
                lambda: store.table(PATH_VIEWS).append(new_views),
                lambda: store.table(PATH_ENDPOINTS).append(
                    endpoints.withColumn("arrival", arrival)
                ),
            )

    filtered_log = filter_to_task_dates(log, tasks)
    views = explode_by_task(page_views(normalize_actions(filtered_log), "date"), tasks)
    views_with_arrival = with_arrival(
        PATH_VIEWS.conform(views.withColumn("view_day", F.to_date("action_time")))
    )
    combined = views_with_arrival.unionByName(
        _find_returning_sessions(filtered_log), allowMissingColumns=True
    )
    return start_batches(
        combined, target, DAILY_CONVERSION.name, process_batch, interval, cache=False
    )


def read_page_conversion(target: FolderStore) -> DataFrame:
    """Read the current output of :func:`start_page_conversion`, adding each step's conversion rate."""
    return with_convert_rate(target.table(DAILY_CONVERSION).read())


def _find_returning_sessions(log: DataFrame) -> DataFrame:
    """Return the sessions in each batch whose ``first_arrival`` precedes the current ``arrival`` hour.

    Spark rescans the source for this branch of the stream, so it avoids reading or parsing timestamps.
    """
    views = with_arrival(log.select("session_id", "page_id").dropna())
    sessions = views.groupBy("session_id").agg(F.min("arrival").alias("first_arrival"))
    return with_arrival(sessions).filter(F.col("first_arrival") < F.col("arrival"))


def _compute_step_deltas(
    stored_views: DataFrame, new_views: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    all_views = stored_views.unionByName(new_views)
    heavy_sessions = find_heavy_sessions(all_views)
    retractions = page_transitions(
        stored_views, heavy_sessions, by=["task_id"]
    ).withColumn("views", -F.col("views"))
    return count_flow_steps(
        page_transitions(all_views, heavy_sessions, by=["task_id"]).unionByName(
            retractions
        ),
        tasks,
        by=["view_day"],
    )


def _read_adjacent_views(
    new_views: DataFrame, arrivals: DataFrame, store: FolderStore
) -> DataFrame:
    """Read stored views that may be adjacent to new ones, deduplicated because duplicates would cancel out."""
    same_day_views = semi_join_keys(
        store.table(PATH_VIEWS).read_alongside(new_views),
        new_views,
        [*_PATH_KEY, "view_day"],
    )
    endpoints = semi_join_keys(
        store.table(PATH_ENDPOINTS).read_alongside(arrivals), new_views, _PATH_KEY
    )
    return same_day_views.unionByName(endpoints.drop("arrival")).distinct()


def _get_daily_endpoints(views: DataFrame) -> DataFrame:
    sort_key = F.struct(*PATH_ORDER)
    endpoints = views.groupBy(*_PATH_KEY, "view_day").agg(
        F.array_distinct(F.array(F.min(sort_key), F.max(sort_key))).alias("ends")
    )
    return endpoints.select(*_PATH_KEY, "view_day", F.inline("ends"))
