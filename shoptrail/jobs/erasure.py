"""Erase closed accounts from the actions, ad clicks and sessions tables, and audit the deletions.

An account is closed if it is missing from the user table. Its actions and ad clicks are deleted, along with the
anonymous actions of any session it appears in. Those sessions are recomputed from their remaining actions.

Erased rows disappear from the tables immediately, but the underlying files stay on disk because this library never
physically deletes stored data. An erasure is complete only when the folders it reports have been purged.
"""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.text import parse_day
from shoptrail.operators.actions import normalize_actions
from shoptrail.operators.sessions import summarize_sessions
from shoptrail.primitives.joins import SALT_FROM_ROWS, salted_join, semi_join_keys
from shoptrail.primitives.skew import MAX_HEAVY_KEYS, HeavyKeys
from shoptrail.runtime import materialize, release_scratch_tables, run_concurrently
from shoptrail.schemas import ACTION_LOG, AD_CLICKS, TableSpec
from shoptrail.sinks.folder import FolderStore

logger = logging.getLogger(__name__)

ACTIONS = TableSpec(
    "actions",
    f"{ACTION_LOG.ddl}, stored_day date",
    partition_by="stored_day",
    gather=False,
)
CLICKS = TableSpec(
    "ad_clicks",
    f"{AD_CLICKS.ddl}, stored_day date",
    partition_by="stored_day",
    gather=False,
)
SESSIONS = TableSpec(
    "sessions",
    """session_id string, user_id bigint, search_keywords array<string>, click_category_ids array<bigint>,
    start_time timestamp, end_time timestamp, visit_length bigint, step_length bigint, stored_day date""",
    key=("session_id",),
    partition_by="stored_day",
)
PERSONAL_DATA_TABLES = (ACTIONS, CLICKS, SESSIONS)

# Each erasure run records counts per table and day twice, with ``phase`` set to "before" and "after".
AUDIT = TableSpec(
    "erasure_audit",
    "erasure int, phase string, table_name string, stored_day date, rows bigint, users bigint",
    partition_by="erasure",
)

# The action columns needed to recompute a session record.
_SESSION_INPUT_COLUMNS = (
    "session_id",
    "user_id",
    "action_time",
    "search_keyword",
    "click_category_id",
)


def store_personal_data_tables(
    log: DataFrame, clicks: DataFrame, target: FolderStore
) -> None:
    """Write actions, ad clicks and sessions, partitioned by log, arrival and start date (null if there is none)."""
    sessions = summarize_sessions(normalize_actions(log))
    dfs_by_spec = {
        ACTIONS: log.withColumn("stored_day", parse_day(F.col("date"))),
        CLICKS: clicks.withColumn("stored_day", F.to_date("received_time")),
        SESSIONS: sessions.withColumn("stored_day", F.to_date("start_time")),
    }
    run_concurrently(
        target.spark,
        *(partial(target.table(spec).replace, df) for spec, df in dfs_by_spec.items()),
    )


def erase_closed_accounts(users: DataFrame, target: FolderStore) -> list[str]:
    """Rewrite the partitions containing closed accounts' rows and return the folders that still need purging.

    The next call resumes an interrupted erasure and keeps its original "before" counts. No other job may write
    to the three tables in the meantime.
    """
    audit = target.table(AUDIT)
    erasure_id = audit.notes.get("finished", 0) + 1
    owners = materialize(_count_rows_per_owner(target))
    if audit.notes.get("begun") != erasure_id:
        audit.append(
            _compute_audit_counts(owners, erasure_id, "before"), begun=erasure_id
        )
    closed = _find_closed_accounts(owners, users)
    heavy = _find_skewed_owner_hashes(owners)
    run_concurrently(
        target.spark,
        partial(_erase_actions, owners, closed, heavy, target),
        partial(_erase_clicks, closed, heavy, target),
    )
    release_scratch_tables(owners, closed)
    audit.append(
        _compute_audit_counts(_count_rows_per_owner(target), erasure_id, "after"),
        finished=erasure_id,
    )
    to_purge = [
        folder
        for spec in PERSONAL_DATA_TABLES
        for folder in target.table(spec).outdated_folders()
    ]
    if to_purge:
        logger.warning(
            "erased rows stay on disk until %d outdated folder(s) are purged",
            len(to_purge),
        )
    return to_purge


def latest_audit(target: FolderStore) -> DataFrame:
    """Return row and distinct user counts per table and day, before and after the last completed erasure."""
    audit = target.table(AUDIT)
    count_aggs = (
        F.sum(F.when(F.col("phase") == phase, F.col(metric)).otherwise(0)).alias(
            f"{metric}_{phase}"
        )
        for metric in ("rows", "users")
        for phase in ("before", "after")
    )
    return (
        audit.read([audit.notes.get("finished", 0)])
        .groupBy("table_name", "stored_day")
        .agg(*count_aggs)
    )


def _erase_actions(
    owners: DataFrame, closed: DataFrame, heavy: list[int], target: FolderStore
) -> None:
    actions = target.table(ACTIONS)
    sessions = target.table(SESSIONS)
    closed = closed.filter(F.col("table_name") == ACTIONS.name)
    if not (days := actions.partitions_of(closed)):
        return
    closed_user_ids = materialize(closed.select("user_id").distinct())
    affected_sessions = materialize(
        semi_join_keys(actions.read(days), closed_user_ids, ["user_id"])
        .select("session_id")
        .dropna()
        .distinct()
    )
    days = list(
        {
            *days,
            *actions.partitions_of(
                owners.join(affected_sessions, "session_id", "left_semi")
            ),
        }
    )

    def keep_open_accounts(rows: DataFrame) -> DataFrame:
        return _salted_anti_join(
            rows.filter(F.col("user_id").isNotNull()), closed_user_ids, "user_id", heavy
        )

    # Update sessions first: once the actions are deleted, a retry could not identify the stale sessions.
    remaining = normalize_actions(
        keep_open_accounts(
            semi_join_keys(actions.read(), affected_sessions, ["session_id"])
        )
    )
    remaining = materialize(remaining.select(*_SESSION_INPUT_COLUMNS))
    recomputed = summarize_sessions(remaining).withColumn(
        "stored_day", F.to_date("start_time")
    )
    stale = materialize(
        semi_join_keys(
            sessions.read().select("session_id", "stored_day"),
            affected_sessions,
            ["session_id"],
        )
    )
    sessions.swap(stale, recomputed)

    # Join only anonymous actions to the affected sessions, which may be too large to broadcast.
    existing = actions.read(days)
    anonymous = _salted_anti_join(
        existing.filter(F.col("user_id").isNull()),
        affected_sessions,
        "session_id",
        heavy,
    )
    actions.replace(keep_open_accounts(existing).unionByName(anonymous), days)
    release_scratch_tables(closed_user_ids, affected_sessions, remaining, stale)


def _erase_clicks(closed: DataFrame, heavy: list[int], target: FolderStore) -> None:
    clicks = target.table(CLICKS)
    closed = closed.filter(F.col("table_name") == CLICKS.name)
    if days := clicks.partitions_of(closed):
        closed_user_ids = materialize(closed.select("user_id").distinct())
        clicks.replace(
            _salted_anti_join(clicks.read(days), closed_user_ids, "user_id", heavy),
            days,
        )
        release_scratch_tables(closed_user_ids)


def _find_closed_accounts(owners: DataFrame, users: DataFrame) -> DataFrame:
    """Return the closed accounts in each table, with the day partitions that contain their rows."""
    accounts = owners.select("table_name", "stored_day", "user_id").filter(
        F.col("user_id").isNotNull()
    )
    return materialize(accounts.join(users, "user_id", "left_anti"))


def _salted_anti_join(
    rows: DataFrame, excluded_keys: DataFrame, key: str, heavy: list[int]
) -> DataFrame:
    return salted_join(
        rows, excluded_keys, [key], "left_anti", HeavyKeys(F.xxhash64(key), heavy)
    )


def _count_rows_per_owner(target: FolderStore) -> DataFrame:
    """Count each table's rows by day and owner (the user, or the session for anonymous actions).

    This single scan provides the audit counts and identifies the owners to erase, their partitions and skewed keys.
    """

    def read_owner_keys(spec: TableSpec) -> DataFrame:
        session_id = (
            F.when(F.col("user_id").isNull(), F.col("session_id"))
            if spec is ACTIONS
            else F.lit(None)
        )
        table_name = F.lit(spec.name).alias("table_name")
        return (
            target.table(spec)
            .read()
            .select(table_name, "stored_day", "user_id", session_id.alias("session_id"))
        )

    owner_keys = reduce(DataFrame.union, map(read_owner_keys, PERSONAL_DATA_TABLES))
    return owner_keys.groupBy(*owner_keys.columns).agg(F.count("*").alias("rows"))


def _find_skewed_owner_hashes(owners: DataFrame) -> list[int]:
    """Return the hashes of the users and sessions with enough rows to need salting in a join."""
    # xxhash64 skips nulls, so hashing both columns is equivalent to hashing the non-null one.
    totals = owners.groupBy(F.xxhash64("user_id", "session_id")).agg(
        F.sum("rows").alias("rows")
    )
    skewed_owners = (
        totals.filter(F.col("rows") >= SALT_FROM_ROWS)
        .orderBy(F.desc("rows"))
        .take(MAX_HEAVY_KEYS)
    )
    return [owner_hash for owner_hash, _ in skewed_owners]


def _compute_audit_counts(owners: DataFrame, erasure: int, phase: str) -> DataFrame:
    return (
        owners.groupBy("table_name", "stored_day")
        .agg(F.sum("rows").alias("rows"), F.count("user_id").alias("users"))
        .withColumns({"erasure": F.lit(erasure), "phase": F.lit(phase)})
    )
