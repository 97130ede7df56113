"""Page navigation analysis: transitions, conversion, entries and exits, dwell times and routes.

A session's path consists of its rows with a valid timestamp and a page id, ordered by time and then by page id.
Each such row is a page view. Rows are not deduplicated.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.constants import create_literal_df
from shoptrail.functions.kinds import has_session, is_payment, is_page_view
from shoptrail.functions.numbers import seconds_between
from shoptrail.functions.text import join_values
from shoptrail.operators.actions import normalize_actions, filter_valid_times
from shoptrail.operators.sessions import find_heavy_sessions
from shoptrail.operators.tasks import Task, explode_by_task, filter_to_task_dates
from shoptrail.primitives.ranking import top_k_per_group
from shoptrail.primitives.sequences import collect_in_order, with_neighbours, with_next
from shoptrail.primitives.skew import HeavyKeys
from shoptrail.runtime import materialize

PATH_ORDER = ("action_time", "page_id")
ROUTE_SEPARATOR = ">"


def page_views(actions: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``extra_cols`` and the session id, timestamp and page id of every page view."""
    return (
        filter_valid_times(actions)
        .filter(is_page_view())
        .select(*extra_cols, "session_id", *PATH_ORDER)
    )


def page_transitions(
    views: DataFrame,
    heavy_keys: HeavyKeys,
    by: Sequence[str] = (),
    per_session: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Convert :func:`page_views` rows to transitions: ``from_page``, ``to_page``, ``dwell`` and a ``views`` count.

    Paths are partitioned by session and the ``by`` columns. ``to_page`` and ``dwell`` are null for the last view
    of a path. Other input columns are preserved. ``per_session`` can aggregate each session's transitions while
    reusing the partitioning from the sort.
    """

    def to_transitions(views_with_next: DataFrame) -> DataFrame:
        return views_with_next.select(
            *views.drop("page_id").columns,
            F.col("page_id").alias("from_page"),
            F.col("next_page_id").alias("to_page"),
            seconds_between("action_time", "next_action_time").alias("dwell"),
            F.col("copies").alias("views"),
        ).transform(per_session)

    return with_next(views, ["session_id", *by], PATH_ORDER, heavy_keys, to_transitions)


def flow_steps(spark: SparkSession, tasks: Sequence[Task]) -> DataFrame:
    """Return the consecutive page pairs in each task's target flow, numbered from 1."""
    steps = (
        {
            "task_id": task.task_id,
            "step": step,
            "from_page": from_page,
            "to_page": to_page,
        }
        for task in tasks
        for step, (from_page, to_page) in enumerate(
            pairwise(task.target_page_flow or ()), start=1
        )
    )
    return create_literal_df(
        spark, steps, "task_id bigint, step int, from_page bigint, to_page bigint"
    )


def count_flow_steps(
    transitions: DataFrame, tasks: Sequence[Task], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``from_views`` and ``transitions`` per flow step whose source page occurs in :func:`page_transitions`."""
    converted_views = F.when(
        F.col("went_to") == F.col("to_page"), F.col("views")
    ).otherwise(0)
    return (
        _flow_destinations(transitions, tasks, by)
        .groupBy(*by, "task_id", "step", "from_page", "to_page")
        .agg(
            F.sum("views").alias("from_views"),
            F.sum(converted_views).alias("transitions"),
        )
    )


def _flow_destinations(
    transitions: DataFrame, tasks: Sequence[Task], by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``views`` of each flow step's source page by actual destination (``went_to``, null for an exit)."""
    grouped = transitions.groupBy(
        *by, "task_id", "from_page", F.col("to_page").alias("went_to")
    )
    target_steps = flow_steps(transitions.sparkSession, tasks)
    return grouped.agg(F.sum("views").alias("views")).join(
        target_steps, ["task_id", "from_page"]
    )


def _task_page_transitions(log: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Aggregate :func:`page_transitions` by page pair, using the rows in each task's date range.

    Tasks with the same date range have the same paths, so views are sorted only once per distinct range.
    """
    tasks = [task for task in tasks if len(task.target_page_flow or ()) > 1]
    by_range = {(task.start_date, task.end_date): task for task in tasks}
    actions = normalize_actions(filter_to_task_dates(log, tasks))
    views = explode_by_task(page_views(actions, "date"), list(by_range.values())).drop(
        "date"
    )
    transitions = page_transitions(
        views, find_heavy_sessions(actions), by=["task_id"]
    ).withColumnRenamed("task_id", "range_id")
    ranges = (
        {
            "task_id": task.task_id,
            "range_id": by_range[task.start_date, task.end_date].task_id,
        }
        for task in tasks
    )
    counts = transitions.groupBy("range_id", "from_page", "to_page").agg(
        F.sum("views").alias("views")
    )
    return counts.join(
        create_literal_df(log.sparkSession, ranges, "task_id bigint, range_id bigint"),
        "range_id",
    )


def with_convert_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("convert_rate", F.try_divide("transitions", "from_views"))


def measure_page_conversion(log: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Compute each flow step's conversion rate: the fraction of source page views followed directly by the target page.

    Paths are built from the rows in each task's date range. Steps with no transitions are included in the output.
    """
    target_steps = flow_steps(log.sparkSession, tasks)
    counts = count_flow_steps(_task_page_transitions(log, tasks), tasks)
    return with_convert_rate(
        target_steps.join(counts, target_steps.columns, "left").fillna(0)
    )


def find_flow_detours(log: DataFrame, tasks: Sequence[Task], k: int = 5) -> DataFrame:
    """Return the top ``k`` destinations other than the target page for each step of each task's flow.

    ``went_to`` is null for an exit. Ties are broken by ascending page id, with exits first. ``share`` is relative
    to all views of the step's source page.
    """
    step_keys = ["task_id", "step"]
    detours = (
        _flow_destinations(_task_page_transitions(log, tasks), tasks)
        .withColumn(
            "share",
            F.col("views") / F.sum("views").over(Window.partitionBy(*step_keys)),
        )
        .filter(~F.col("went_to").eqNullSafe(F.col("to_page")))
    )
    top_detours = top_k_per_group(
        detours, step_keys, [F.desc("views"), F.asc_nulls_first("went_to")], k
    )
    return top_detours.select(
        *step_keys, "from_page", "to_page", "rank", "went_to", "views", "share"
    )


def count_transitions(actions: DataFrame) -> DataFrame:
    """Count transitions and distinct sessions for each page pair. A null ``to_page`` is an exit."""

    def aggregate_by_session(transitions: DataFrame) -> DataFrame:
        return transitions.groupBy("session_id", "from_page", "to_page").agg(
            F.sum("views").alias("views")
        )

    page_total = F.sum("transitions").over(Window.partitionBy("from_page"))
    return (
        page_transitions(
            page_views(actions),
            find_heavy_sessions(actions),
            per_session=aggregate_by_session,
        )
        .groupBy("from_page", "to_page")
        .agg(F.sum("views").alias("transitions"), F.count("*").alias("sessions"))
        .withColumn("probability", F.col("transitions") / page_total)
    )


def count_entries_and_exits(actions: DataFrame) -> DataFrame:
    """Count each page's views, landings, exits, bounces and landings in sessions with a payment."""
    view = F.when(is_page_view(), F.struct(*PATH_ORDER))
    # Aggregate by session and by page in one pass. Page-level rows have a null session id and that page as both ends.
    summaries = (
        actions.filter(has_session())
        .select(
            "session_id",
            view.alias("view"),
            view["page_id"].alias("page"),
            is_payment().alias("pays"),
        )
        .groupingSets([["session_id"], ["page"]], "session_id", "page")
        .agg(
            F.array(F.min("view")["page_id"], F.max("view")["page_id"]).alias("ends"),
            F.count("view").alias("length"),
            F.bool_or("pays").alias("pays"),
        )
    )
    is_session_row = F.col("session_id").isNotNull()
    is_first = F.col("end") == 0
    return (
        summaries.filter("length > 0")
        .select(
            "session_id", "length", "pays", F.posexplode("ends").alias("end", "page_id")
        )
        .groupBy("page_id")
        .agg(
            F.sum(F.when(~is_session_row & is_first, F.col("length"))).alias("views"),
            F.count_if(is_session_row & is_first).alias("landings"),
            F.count_if(is_session_row & ~is_first).alias("exits"),
            F.count_if(is_session_row & is_first & (F.col("length") == 1)).alias(
                "bounces"
            ),
            F.count_if(is_session_row & is_first & F.col("pays")).alias(
                "paying_landings"
            ),
        )
        .withColumn("bounce_rate", F.try_divide("bounces", "landings"))
    )


def measure_dwell_times(actions: DataFrame) -> DataFrame:
    """Compute each page's mean, median and 90th percentile dwell time (seconds until the next view).

    Percentiles are exact and are computed from a histogram with one row per distinct dwell time.
    """
    window = Window.partitionBy("page_id")
    histogram = (
        page_transitions(page_views(actions), find_heavy_sessions(actions))
        .filter(F.col("dwell").isNotNull())
        .groupBy(F.col("from_page").alias("page_id"), "dwell")
        .agg(F.sum("views").alias("views"))
        .withColumns(
            {
                "so_far": F.sum("views").over(window.orderBy("dwell")),
                "total": F.sum("views").over(window),
            }
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("so_far") >= percent * F.col("total"), F.col("dwell"))
        )

    return histogram.groupBy("page_id").agg(
        F.sum("views").alias("dwells"),
        (F.sum(F.col("dwell").cast("double") * F.col("views")) / F.sum("views")).alias(
            "mean_seconds"
        ),
        percentile(50).alias("median_seconds"),
        percentile(90).alias("p90_seconds"),
    )


def rank_routes(actions: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most common routes shared by at least two sessions.

    A route is a session's full path with consecutive duplicate pages collapsed.
    """
    heavy_keys = find_heavy_sessions(actions)
    views = heavy_keys.route(
        page_views(actions),
        whole=lambda df: df,
        split=lambda df: _collapse_heavy_route_candidates(
            df, actions.filter(has_session() & heavy_keys.is_ordinary)
        ),
    )
    collapsed_pages = F.filter(
        "pages", lambda page, i: ~page.eqNullSafe(F.get("pages", i - 1))
    )
    payment_counts = (
        actions.filter(is_payment())
        .groupBy("session_id")
        .agg(F.count("*").alias("payments"))
    )
    sort_order = [F.desc("sessions"), F.asc("route")]
    return (
        views.groupBy("session_id")
        .agg(collect_in_order("page_id", "action_time").alias("pages"))
        .join(payment_counts, "session_id", "left")
        .groupBy(join_values(collapsed_pages, ROUTE_SEPARATOR).alias("route"))
        .agg(
            F.count("*").alias("sessions"), F.count("payments").alias("paying_sessions")
        )
        .filter(F.col("sessions") > 1)
        .orderBy(*sort_order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*sort_order)).alias("rank"), "*")
    )


def _collapse_heavy_route_candidates(
    heavy_views: DataFrame, ordinary_actions: DataFrame
) -> DataFrame:
    """Collapse consecutive views of the same page, keeping only heavy sessions whose route could be shared.

    A route cannot be shared if no other session can match its length. Pruning it does not affect the result and
    avoids collecting the unbounded route of a shared session id into one array.
    """
    linked = with_neighbours(heavy_views.distinct(), ["session_id"], PATH_ORDER)
    runs = materialize(
        linked.filter(~F.col("page_id").eqNullSafe(F.col("next_page_id"))).select(
            *heavy_views.columns
        )
    )
    # Safe to collect: there is one row per heavy session, and the number of heavy sessions is bounded.
    route_lengths = dict(runs.groupBy("session_id").count().collect())
    length_counts = Counter(route_lengths.values())
    max_ordinary_length = (
        ordinary_actions.groupBy("session_id").count().agg(F.max("count")).first()[0]
        or 0
    )
    candidate_ids = [
        session
        for session, n in route_lengths.items()
        if n <= max_ordinary_length or length_counts[n] > 1
    ]
    return runs.filter(F.col("session_id").isin(candidate_ids))
