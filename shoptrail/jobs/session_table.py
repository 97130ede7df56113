"""Maintain the session table incrementally, one load at a time."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.kinds import has_session, is_search
from shoptrail.jobs.loading import list_log_dates
from shoptrail.operators.actions import normalize_actions
from shoptrail.operators.sessions import merge_sessions, roll_up_sessions
from shoptrail.primitives.joins import semi_join_keys
from shoptrail.runtime import cached, materialize, release_scratch_tables
from shoptrail.schemas import TableSpec
from shoptrail.sinks.folder import FolderStore, FolderTable

logger = logging.getLogger(__name__)

# Partitioned by last date, so a load rewrites only the recent partitions whose sessions it updates.
SESSIONS = TableSpec(
    "session",
    """session_id string, user_id bigint, start_time timestamp, end_time timestamp, visit_length bigint,
    step_length bigint, keyword_count bigint, first_date date, last_date date""",
    key=("session_id",),
    partition_by="last_date",
)

# Keywords already counted, one per row, so that session records do not grow with the number of searches.
# Partitioned by the session's first date. A row takes effect only once its ``date`` has been merged.
SESSION_KEYWORDS = TableSpec(
    "session_keyword",
    "session_id string, search_keyword string, date date, first_date date",
    partition_by="first_date",
)

_SESSION_KEYWORD_KEY = ["session_id", "search_keyword"]


def merge_session_load(log: DataFrame, target: FolderStore) -> None:
    """Upsert sessions from a load containing complete dates of the log.

    Earlier log rows are not rescanned. The stored id column acts as an index, so full records and keywords are
    read only from partitions with matching sessions. Previously merged dates are skipped, and the table is
    committed atomically with its list of merged dates.
    """
    session_table = target.table(SESSIONS)
    keyword_table = target.table(SESSION_KEYWORDS)
    loaded_dates = session_table.notes.get("loaded_dates", [])
    new_dates = sorted(set(list_log_dates(log)) - set(loaded_dates))
    logger.info("dates to merge into the session table: %s", new_dates)
    if not new_dates:
        return
    actions = normalize_actions(
        log.filter(F.col("date").isin(new_dates) & has_session())
    )
    dated_actions = actions.withColumns(
        {"first_date": F.col("date"), "last_date": F.col("date")}
    )
    # Get sessions and keywords in one scan: a session has a partial aggregate per keyword, plus one for non-searches.
    partial_aggs = roll_up_sessions(
        dated_actions, *_date_range_aggs(), by=["search_keyword"]
    )
    incoming_keywords = partial_aggs.filter(is_search()).select(
        *_SESSION_KEYWORD_KEY, F.col("first_date").alias("date")
    )
    incoming = merge_sessions(
        partial_aggs,
        F.count("search_keyword").alias("keyword_count"),
        *_date_range_aggs(),
    )

    with cached(partial_aggs), cached(incoming), cached(
        _find_existing_sessions(session_table, incoming)
    ) as existing:
        existing_keywords = semi_join_keys(
            keyword_table.read_alongside(existing), existing, ["session_id"]
        )
        existing_keywords = (
            materialize(existing_keywords.filter(F.col("date").isin(loaded_dates)))
            if loaded_dates
            else existing_keywords
        )
        with cached(
            _merge_session_records(
                existing,
                incoming,
                incoming_keywords.join(
                    existing_keywords, _SESSION_KEYWORD_KEY, "left_semi"
                ),
            )
        ) as updated:
            merged = incoming.join(existing, "session_id", "left_anti").unionByName(
                updated
            )
            _upsert_keywords(
                incoming_keywords, existing_keywords, merged, keyword_table
            )
            session_table.swap(
                existing, merged, loaded_dates=sorted(loaded_dates + new_dates)
            )
        release_scratch_tables(existing_keywords)


def _date_range_aggs() -> tuple[Column, Column]:
    return F.min("first_date").alias("first_date"), F.max("last_date").alias(
        "last_date"
    )


def _merge_session_records(
    existing: DataFrame, incoming: DataFrame, duplicate_keywords: DataFrame
) -> DataFrame:
    """Merge incoming records into existing sessions, subtracting ``duplicate_keywords`` to avoid double counting."""
    combined = existing.unionByName(incoming.join(existing, "session_id", "left_semi"))
    corrections = duplicate_keywords.select(
        "session_id", F.lit(-1).alias("keyword_count")
    )
    keyword_count = F.sum("keyword_count").alias("keyword_count")
    return merge_sessions(
        combined.unionByName(corrections, allowMissingColumns=True),
        keyword_count,
        *_date_range_aggs(),
    )


def _upsert_keywords(
    incoming: DataFrame,
    existing: DataFrame,
    sessions: DataFrame,
    keyword_table: FolderTable,
) -> None:
    """Append new keywords, and copy existing ones to the new partition if a backfill moved the session's first date."""
    # Only multi-day sessions need a lookup. For the rest, the keyword's date is the session's first date.
    multi_day_sessions = materialize(
        sessions.filter(F.col("first_date") < F.col("last_date")).select(
            "session_id", "first_date"
        )
    )
    keywords = incoming.unionByName(existing.drop("first_date")).join(
        multi_day_sessions, "session_id", "left"
    )
    keywords = keywords.withColumn("first_date", F.coalesce("first_date", "date"))
    keyword_table.append(
        keywords.join(existing, [*_SESSION_KEYWORD_KEY, "first_date"], "left_anti")
    )
    release_scratch_tables(multi_day_sessions)


def _find_existing_sessions(
    session_table: FolderTable, incoming: DataFrame
) -> DataFrame:
    """Return the stored records whose ``session_id`` appears in ``incoming``."""
    matched_keys = materialize(
        semi_join_keys(
            session_table.read().select("session_id", "last_date"),
            incoming,
            ["session_id"],
        )
    )
    return semi_join_keys(
        session_table.read_alongside(matched_keys), matched_keys, ["session_id"]
    )
