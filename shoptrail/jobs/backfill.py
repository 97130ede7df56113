"""Backfill a deduplicated action table, partitioned by event date (``action_day``) instead of ingestion date.

Rows that match on every column except ``date`` are duplicates, and the earliest ingested one is kept. The table's
metadata, written together with its rows, tracks the loaded log dates and the rows received per action day.
"""

from __future__ import annotations

import logging
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.constants import create_literal_df
from shoptrail.functions.text import DAY_FORMAT, parse_day, parse_time
from shoptrail.jobs.loading import quarantine_rows
from shoptrail.primitives.joins import anti_join_keys
from shoptrail.runtime import materialize, run_concurrently
from shoptrail.schemas import ACTION_LOG, TableSpec
from shoptrail.sinks.folder import FolderStore

logger = logging.getLogger(__name__)

_CONTENT_COLUMN_TYPES = {
    name: dtype for name, dtype in ACTION_LOG.types.items() if name != "date"
}
CLEAN_ACTIONS = TableSpec(
    "clean_action",
    f"action_day date, date date, {', '.join(f'{name} {dtype}' for name, dtype in _CONTENT_COLUMN_TYPES.items())}",
    key=("action_day", *_CONTENT_COLUMN_TYPES),
    partition_by="action_day",
    gather=False,
)
UNDATED_ACTIONS = TableSpec(
    "undated_action", f"log_day date, {ACTION_LOG.ddl}", partition_by="log_day"
)


def backfill_actions(batch: DataFrame, target: FolderStore) -> None:
    """Merge complete log dates into the clean table and quarantine rows without a valid date or timestamp.

    Previously loaded dates are skipped. An in-order batch is append-only, so a few late rows do not trigger a
    partition rewrite. An out-of-order batch may contain the earlier of two duplicates, so it rewrites its partitions.
    """
    clean_table = target.table(CLEAN_ACTIONS)
    undated_table = target.table(UNDATED_ACTIONS)
    loaded = clean_table.notes.get("loaded_dates", [])
    received = Counter(clean_table.notes.get("received_rows", {}))
    counts_by_date = _count_by_log_and_action_day(batch)
    new_dates = sorted(counts_by_date.keys() - loaded)
    incoming_counts = sum(
        (counts_by_date[log_date] for log_date in new_dates), Counter()
    )
    logger.info(
        "dates %s bring rows for the action days %s", new_dates, sorted(incoming_counts)
    )

    has_time = parse_time(F.col("action_time")).isNotNull()
    is_invalid = (
        F.col("date").isNull() | ~F.col("date").isin(list(counts_by_date)) | ~has_time
    )
    in_existing_partition = _action_day().isin(
        sorted(incoming_counts.keys() & received.keys())
    )
    # Use a single scan to extract the few rows that need more than deduplication within the batch.
    late_or_invalid = materialize(batch.filter(in_existing_partition | is_invalid))

    def select_new_actions(df: DataFrame) -> DataFrame:
        valid_rows = df.filter(F.col("date").isin(new_dates) & has_time)
        return CLEAN_ACTIONS.conform(valid_rows.withColumn("action_day", _action_day()))

    late_rows = select_new_actions(late_or_invalid)
    existing_rows = clean_table.read(incoming_counts)
    in_date_order = sorted(loaded + new_dates) == loaded + new_dates
    if in_date_order:
        partition_updates, days_to_rewrite = (
            anti_join_keys(late_rows.distinct(), existing_rows, CLEAN_ACTIONS.key),
            [],
        )
    else:
        partition_updates, days_to_rewrite = late_rows.unionByName(existing_rows), list(
            incoming_counts
        )
    rows = _deduplicate_actions(
        select_new_actions(batch.filter(~in_existing_partition)).unionByName(
            partition_updates
        )
    )
    metadata = {
        "loaded_dates": sorted(loaded + new_dates),
        "received_rows": dict(received + incoming_counts),
    }

    writes = [
        lambda: quarantine_rows(
            late_or_invalid.filter(is_invalid), sorted(counts_by_date), undated_table
        )
    ]
    if new_dates:
        writes.append(lambda: clean_table.replace(rows, days_to_rewrite, **metadata))
    run_concurrently(target.spark, *writes)


def summarize_backfill(target: FolderStore) -> DataFrame:
    """Return the counts of stored rows, late rows and dropped duplicates, and the latest log date, per action day."""
    table = target.table(CLEAN_ACTIONS)
    log_date = F.col("date")
    received = (
        {"action_day": day, "received": count}
        for day, count in table.notes.get("received_rows", {}).items()
    )
    return (
        table.read()
        .groupBy("action_day")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_if(log_date > F.col("action_day")).alias("late_rows"),
            F.max(log_date).alias("last_date"),
        )
        .join(
            create_literal_df(
                target.spark, received, "action_day date, received bigint"
            ),
            "action_day",
        )
        .withColumn("dropped_copies", F.col("received") - F.col("stored_rows"))
        .select("action_day", "stored_rows", "late_rows", "dropped_copies", "last_date")
    )


def _count_by_log_and_action_day(batch: DataFrame) -> dict[str, Counter[str]]:
    """Count rows with a valid timestamp by valid log date and action day.

    Both keys are low-cardinality dates, so the result is safe to collect to the driver.
    """
    action_day = F.to_date(parse_time(F.col("action_time"))).alias("action_day")
    counts = (
        batch.groupBy("date", action_day)
        .count()
        .groupBy(parse_day(F.col("date")), "action_day")
        .sum("count")
    )
    counts_by_date: dict[str, Counter[str]] = defaultdict(Counter)
    for log_date, day, row_count in counts.collect():
        if log_date:
            counts_by_date[str(log_date)].update({str(day): row_count} if day else {})
    return counts_by_date


def _action_day() -> Column:
    """Return the date part of a valid ``action_time`` as a string."""
    return F.substring("action_time", 1, len(DAY_FORMAT))


def _deduplicate_actions(actions: DataFrame) -> DataFrame:
    return actions.groupBy(*CLEAN_ACTIONS.key).agg(F.min("date").alias("date"))
