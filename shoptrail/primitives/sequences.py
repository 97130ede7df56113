"""Skew-aware operations on time-ordered events grouped by a key, such as a session.

Non-heavy keys are sorted in a single shuffle. Heavy keys are deduplicated with counts and split into short time
slices. Each slice is processed independently, and a second stage combines the per-slice summaries. The first
stage is bounded by the slice duration and the second by the number of slices in the date range.

Throughout, ``order`` starts with a non-null timestamp, and events that tie on key and order are duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from shoptrail.functions.numbers import MINUTE, period_index
from shoptrail.primitives.partitioning import expand, repartition_for_sort
from shoptrail.primitives.ranking import with_exclusive_prefix_sum
from shoptrail.primitives.skew import HeavyKeys, count_duplicates, unit_count

SLICE_SECONDS = 15 * MINUTE


def time_slice(time_col: Column | str) -> Column:
    return period_index(time_col, SLICE_SECONDS)


def collect_in_order(value: Column | str, *order: Column | str) -> Column:
    """Collect non-null values into an array sorted by ``order``, then by ``value``. Not suitable for heavy keys."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sort_array(
        F.collect_list(
            F.when(value.isNotNull(), F.struct(*order, value.alias("_value")))
        )
    )["_value"]


def with_next(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    heavy_keys: HeavyKeys,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add ``next_<column>`` for each ordering column, equivalent to ``lead``.

    Each output row represents ``copies`` identical events with the same successor. List the highest-cardinality
    key first, because Spark sorts fastest on the leading column.

    ``transform`` is an additional transformation that processes each key independently. It is applied while
    non-heavy rows are still partitioned by key, so grouping by the keys needs no second shuffle.
    """

    def process_regular(df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*keys).orderBy(*order)
        df = repartition_for_sort(df, heavy_keys.total_rows, *keys)
        return transform(
            df.withColumns({**_leads(order, key_window), "copies": unit_count()})
        )

    return heavy_keys.route(
        events,
        whole=process_regular,
        split=lambda df: transform(with_next_in_slices(df, keys, order)),
    )


def with_next_in_slices(
    events: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Compute :func:`with_next` by time slice, for input that contains only heavy keys."""
    next_cols = [f"next_{name}" for name in order]
    last_copy = (*next_cols, unit_count())
    earlier_copies = (*order, F.col("copies") - 1)
    return (
        with_neighbours(count_duplicates(events), keys, order)
        .select(
            *events.columns,
            F.stack(F.lit(2), *last_copy, *earlier_copies).alias(*next_cols, "copies"),
        )
        .filter(F.col("copies") > 0)
    )


def with_event_position(
    events: DataFrame, keys: Sequence[str], order: Sequence[str], heavy_keys: HeavyKeys
) -> DataFrame:
    """Add each event's 1-based ``position`` within its key, plus the ``previous_`` and ``next_`` columns."""

    def process_regular(df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*keys).orderBy(*order)
        position = F.row_number().over(key_window).cast("bigint")
        return df.withColumns(
            {
                "position": position,
                **_lags(order, key_window),
                **_leads(order, key_window),
            }
        )

    def process_heavy(df: DataFrame) -> DataFrame:
        copy_index = F.col("_copy")
        copies = F.col("copies")
        offsets_df = with_exclusive_prefix_sum(
            count_duplicates(df), keys, time_slice(order[0]), order, copies
        )
        neighbour_cols = {
            f"{prefix}_{name}": F.when(has_duplicate, F.col(name)).otherwise(
                F.col(f"{prefix}_{name}")
            )
            for prefix, has_duplicate in (
                ("previous", copy_index > 1),
                ("next", copy_index < copies),
            )
            for name in order
        }
        return (
            expand(with_neighbours(offsets_df, keys, order), copies, "_copy")
            .withColumns(
                {"position": F.col("total_before") + copy_index, **neighbour_cols}
            )
            .drop("_copy", "copies", "total_before")
        )

    return heavy_keys.route(events, whole=process_regular, split=process_heavy)


def with_neighbours(
    events: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>`` and ``next_<column>`` to deduplicated events using per-slice windows.

    Only the first and last event of each slice go through the per-key window.
    """
    time_col = order[0]
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    df = events.withColumn("_slice", time_slice(time_col)).withColumns(
        _lags(order, slice_window) | _leads(order, slice_window)
    )

    key_window = Window.partitionBy(*keys).orderBy(*order)
    is_first = F.col(f"previous_{time_col}").isNull()
    is_last = F.col(f"next_{time_col}").isNull()
    cross_slice_cols = {
        name: F.when(is_boundary, neighbour).otherwise(F.col(name))
        for is_boundary, neighbours in (
            (is_first, _lags(order, key_window)),
            (is_last, _leads(order, key_window)),
        )
        for name, neighbour in neighbours.items()
    }
    boundary_df = df.filter(is_first | is_last).withColumns(cross_slice_cols)
    return df.filter(~is_first & ~is_last).unionByName(boundary_df).drop("_slice")


def count_funnel_steps(
    events: DataFrame, keys: Sequence[str], funnel: Column, heavy_keys: HeavyKeys
) -> DataFrame:
    """Count how many leading steps of ``funnel`` each key completes in order, allowing other events in between.

    ``events`` has the key columns, ``action_time`` and ``symbol``, and is ordered by the last two. ``funnel`` is an
    array of symbols that may depend on the keys. Returns the keys, ``steps_reached`` and ``start_time``, the time of
    the key's first event. Events with a null symbol only contribute to ``start_time``.
    """
    start_time = F.min("action_time").alias("start_time")

    def advance(step: Column) -> Column:
        return F.aggregate(
            "_symbols",
            step,
            lambda n, symbol: F.when(F.get("_flow", n) == symbol, n + 1).otherwise(n),
        )

    def process_regular(df: DataFrame) -> DataFrame:
        paths = df.groupBy(*keys).agg(
            collect_in_order("symbol", "action_time").alias("_symbols"), start_time
        )
        return paths.withColumn("_flow", funnel).select(
            *keys, advance(F.lit(0)).alias("steps_reached"), "start_time"
        )

    def process_heavy(df: DataFrame) -> DataFrame:
        # Reduce each slice to a transition table mapping steps completed before it to steps completed after it.
        symbol_run = F.array_repeat(
            "symbol", F.least(F.col("copies"), F.size(funnel)).cast("int")
        )
        slices = (
            count_duplicates(df)
            .groupBy(*keys, time_slice("action_time").alias("_slice"))
            .agg(
                F.flatten(collect_in_order(symbol_run, "action_time", "symbol")).alias(
                    "_symbols"
                ),
                start_time,
            )
            .withColumn("_flow", funnel)
            .withColumn(
                "_after", F.transform(F.sequence(F.lit(0), F.size("_flow")), advance)
            )
        )
        final_step = F.aggregate(
            collect_in_order("_after", "_slice"),
            F.lit(0),
            lambda n, transitions: transitions[n],
        )
        return slices.groupBy(*keys).agg(
            final_step.alias("steps_reached"), F.min("start_time").alias("start_time")
        )

    return heavy_keys.route(events, whole=process_regular, split=process_heavy)


def _lags(order: Sequence[str], window: WindowSpec) -> dict[str, Column]:
    return {f"previous_{name}": F.lag(name).over(window) for name in order}


def _leads(order: Sequence[str], window: WindowSpec) -> dict[str, Column]:
    return {f"next_{name}": F.lead(name).over(window) for name in order}
