"""Ingest collector output into date-partitioned tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.text import parse_day
from shoptrail.operators.actions import (
    has_valid_date,
    normalize_actions,
    parse_log_lines,
)
from shoptrail.operators.identity import GUEST_NAME, SHARED_SESSION_ID, resolve_guests
from shoptrail.primitives.joins import anti_join_keys
from shoptrail.primitives.partitioning import ROWS_PER_SORT, ensure_min_parallelism
from shoptrail.runtime import cached, small_splits
from shoptrail.schemas import ACTION_LOG, TableSpec
from shoptrail.sinks.folder import FolderStore, FolderTable

LOADED_ACTIONS = TableSpec(
    "user_visit_action", f"line_id bigint, {ACTION_LOG.ddl}", partition_by="date"
)
LINE_QUARANTINE = TableSpec(
    "action_log_quarantine",
    "line_id bigint, file_name string, line_text string, reason string",
)
TYPED_ACTIONS = TableSpec(
    "typed_action",
    """date date, user_id bigint, session_id string, page_id bigint, action_time timestamp,
    search_keyword string, click_category_id bigint, click_product_id bigint,
    order_category_ids array<bigint>, order_product_ids array<bigint>,
    pay_category_ids array<bigint>, pay_product_ids array<bigint>, city_id bigint""",
    partition_by="date",
    gather=False,
)
# The raw source rows for the typed table's null date partition.
UNDATED_SOURCE_ROWS = TableSpec(
    "typed_action_undated", f"log_day date, {ACTION_LOG.ddl}", partition_by="log_day"
)
RESOLVED_ACTIONS = TableSpec(
    "resolved_action", f"{ACTION_LOG.ddl}, resolved_user_id bigint, basis string"
)

# The maximum number of log rows a Spark task may write without repartitioning.
MAX_ROWS_IN_PLACE = 3_000_000


def ingest_log_lines(lines: DataFrame, target: FolderStore) -> None:
    """Append raw collector lines to the action table, quarantining those that do not match its schema.

    Lines are deduplicated against stored rows by ``line_id``, so reloading all or part of a file is idempotent.
    Only the incoming lines' date partitions are checked.
    """
    actions = target.table(LOADED_ACTIONS)
    quarantine = target.table(LINE_QUARANTINE)
    is_valid = F.col("status") == "loaded"
    parsed = parse_log_lines(ensure_min_parallelism(lines)).withColumn(
        "line_text", F.when(~is_valid, F.col("line_text"))
    )
    with cached(parsed):
        valid = parsed.filter(is_valid)
        invalid = parsed.filter(~is_valid).withColumnRenamed("status", "reason")
        actions.append(
            anti_join_keys(valid, actions.read_alongside(valid), ["line_id"])
        )
        quarantine.append(anti_join_keys(invalid, quarantine.read(), ["line_id"]))


def store_typed_actions(log: DataFrame, target: FolderStore) -> None:
    """Write the log with typed dates, timestamps and id arrays, overwriting the date partitions it covers.

    Collectors already partition the log by date, so it is written without a shuffle unless it cannot be read in
    small splits. Rows without a valid date accumulate in the null partition across loads.
    """
    dates = list_log_dates(log)
    undated_table = target.table(UNDATED_SOURCE_ROWS)
    quarantine_rows(log.filter(~has_valid_date()), dates, undated_table)
    rows = (
        ACTION_LOG.conform(log)
        .filter(F.col("date").isin(dates))
        .union(ACTION_LOG.conform(undated_table.read()))
    )
    target.table(TYPED_ACTIONS).replace(
        normalize_actions(_repartition_if_oversized(rows))
    )


def _repartition_if_oversized(log: DataFrame) -> DataFrame:
    """Repartition the log if an input partition is too large, e.g. from a database read or a huge row group."""
    with small_splits(log.sparkSession):
        total_rows, max_rows = (
            log.groupBy(F.spark_partition_id())
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
    if not total_rows or max_rows <= MAX_ROWS_IN_PLACE:
        return log
    num_partitions = math.ceil(total_rows / ROWS_PER_SORT)
    return log.repartitionByRange(
        num_partitions, "date", "session_id", "action_time", F.xxhash64(*log.columns)
    )


def store_resolved_actions(
    log: DataFrame,
    users: DataFrame,
    target: FolderStore,
    guest_name: str = GUEST_NAME,
    shared_session: str = SHARED_SESSION_ID,
) -> None:
    """Write the log with signed-out rows resolved to user accounts. A rerun overwrites the whole table."""
    target.table(RESOLVED_ACTIONS).replace(
        resolve_guests(log, users, guest_name, shared_session)
    )


def quarantine_rows(rows: DataFrame, dates: list[str], table: FolderTable) -> None:
    """Append a load's invalid rows to a quarantine table, skipping those already stored.

    ``dates`` lists the load's valid dates; the earliest is the load id. Rows are partitioned by their own date,
    falling back to the load id. Identical rows from unrelated loads are all kept, but a load is deduplicated
    against earlier loads that share a date with it. A load with no valid dates is compared with all stored rows.
    """
    dates_by_load = table.notes.get("dates_of_loads", {})
    load_id = min(dates, default=None)
    overlapping_loads = [
        prior_id
        for prior_id, prior_dates in dates_by_load.items()
        if not set(dates).isdisjoint(prior_dates)
    ]
    existing = table.read([*dates, *overlapping_loads, None] if dates else None)
    new_rows = ACTION_LOG.conform(rows).exceptAll(ACTION_LOG.conform(existing))
    if dates:
        dates_by_load[load_id] = sorted({*dates, *dates_by_load.get(load_id, ())})
    partition_date = F.coalesce(parse_day(F.col("date")), F.lit(load_id).cast("date"))
    table.append(
        new_rows.withColumn("log_day", partition_date), dates_of_loads=dates_by_load
    )


def list_log_dates(log: DataFrame) -> list[str]:
    """Return the log's distinct valid dates, sorted. Aggregates first so each date string is parsed only once."""
    day_counts = (
        log.groupBy("date")
        .count()
        .groupBy(parse_day(F.col("date")))
        .sum("count")
        .collect()
    )
    return sorted(day.isoformat() for day, _ in day_counts if day is not None)


def split_into_loads(log: DataFrame, num_loads: int) -> list[DataFrame]:
    """Split the log into consecutive date ranges, in order. Rows without a valid date go into the first load."""
    dates = list_log_dates(log)
    num_loads = max(1, min(num_loads, len(dates)))
    date_chunks = [
        dates[len(dates) * i // num_loads : len(dates) * (i + 1) // num_loads]
        for i in range(num_loads)
    ]
    is_undated = F.col("date").isNull() | ~F.col("date").isin(dates)
    return [
        log.filter(F.col("date").isin(chunk) | (is_undated if i == 0 else False))
        for i, chunk in enumerate(date_chunks)
    ]
