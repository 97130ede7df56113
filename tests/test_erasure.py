"""Tests for closed-account erasure, using datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail import ShopTables, cli, schemas
from shoptrail.jobs import erasure
from shoptrail.jobs.erasure import (
    ACTIONS,
    CLICKS,
    SESSIONS,
    erase_closed_accounts,
    latest_audit,
    store_personal_data_tables,
)
from shoptrail.sinks.folder import FolderTable
from tests.support import make_df, sort_rows, collect_sorted, write_tables
from tests.test_batch_cost import measure_row_io

CLOSED, OPEN = 1, 2
MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (3, 4, 5))
# Each action is (session_id, user_id, day).
ERASED_ACTIONS = [
    ("alone", CLOSED, MONDAY),
    ("alone", None, None),
    ("shared", CLOSED, MONDAY),
    ("shared", None, TUESDAY),
    (None, CLOSED, TUESDAY),
]
RETAINED_ACTIONS = [
    ("shared", OPEN, TUESDAY),
    ("shared", OPEN, TUESDAY),
    (None, None, TUESDAY),
    ("other", None, WEDNESDAY),
]
AD_CLICKS = [(CLOSED, 3), (OPEN, 3), (OPEN, 3), (None, 3), (OPEN, 5), (CLOSED, None)]
EXPECTED_COUNTS = [
    ("actions", None, 1, 0, 0, 0),
    ("actions", MONDAY, 2, 0, 1, 0),
    ("actions", TUESDAY, 5, 3, 2, 1),
    ("actions", WEDNESDAY, 1, 1, 0, 0),
    ("ad_clicks", None, 1, 0, 1, 0),
    ("ad_clicks", MONDAY, 4, 3, 2, 1),
    ("ad_clicks", WEDNESDAY, 1, 1, 1, 1),
    ("sessions", MONDAY, 2, 0, 1, 0),
    ("sessions", TUESDAY, 0, 1, 0, 1),
    ("sessions", WEDNESDAY, 1, 1, 0, 0),
]


@pytest.fixture
def users(spark, store, tmp_path):
    """Write the actions, clicks and sessions tables, and return the open accounts."""
    actions = [
        {
            "session_id": session_id,
            "user_id": user_id,
            "date": str(day),
            "action_time": f"{day} 9:00:00",
        }
        | {
            "search_keyword": (
                "kept" if (session_id, user_id, day) in RETAINED_ACTIONS else "erased"
            )
        }
        for session_id, user_id, day in ERASED_ACTIONS + RETAINED_ACTIONS
    ]
    clicks = [
        {"user_id": user_id, "received_time": day and datetime(2025, 3, day)}
        for user_id, day in AD_CLICKS
    ]
    data_dir = write_tables(
        tmp_path / "in",
        user_visit_action=actions,
        ad_clicks=clicks,
        user_info=[{"user_id": OPEN}],
    )
    tables = ShopTables.in_folder(spark, data_dir)
    store_personal_data_tables(tables.log, tables.ad_clicks, store)
    return tables.users


def assert_erased(store):
    assert collect_sorted(
        store.table(ACTIONS).read(), "session_id", "user_id", "stored_day"
    ) == sort_rows(RETAINED_ACTIONS)
    assert collect_sorted(store.table(CLICKS).read(), "user_id") == [
        (None,),
        (OPEN,),
        (OPEN,),
        (OPEN,),
    ]
    sessions = collect_sorted(
        store.table(SESSIONS).read(),
        "session_id",
        "user_id",
        "search_keywords",
        "step_length",
    )
    assert sessions == [("other", None, ["kept"], 1), ("shared", OPEN, ["kept"], 2)]


def test_rewrites_only_affected_partitions_and_reports_all_paths_to_purge(store, users):
    unaffected_files = set(Path(store.path).rglob(f"stored_day={WEDNESDAY}/*.parquet"))
    purge_dirs = erase_closed_accounts(users, store)
    assert_erased(store)
    assert collect_sorted(latest_audit(store)) == EXPECTED_COUNTS
    assert (
        set(Path(store.path).rglob(f"stored_day={WEDNESDAY}/*.parquet"))
        == unaffected_files
    )

    retained_files = {
        file
        for file in Path(store.path).rglob("*.parquet")
        if not any(map(file.is_relative_to, purge_dirs))
    }
    rows = [
        row
        for file in retained_files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert unaffected_files and unaffected_files <= retained_files
    assert not [
        row
        for row in rows
        if row.get("user_id") == CLOSED or "erased" in str(row.values())
    ]

    assert erase_closed_accounts(users, store) == purge_dirs
    assert_erased(store)


@pytest.mark.parametrize("failing", [ACTIONS, CLICKS], ids=lambda spec: spec.name)
def test_interrupted_erasure_resumes_with_original_audit_counts(
    store, users, monkeypatch, failing
):
    original_replace = FolderTable.replace

    def replace_or_fail(table, *args, **kwargs):
        if table.spec == failing:
            raise InterruptedError
        original_replace(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FolderTable, "replace", replace_or_fail)
        erase_closed_accounts(users, store)
    erase_closed_accounts(users, store)
    assert_erased(store)
    assert collect_sorted(latest_audit(store)) == EXPECTED_COUNTS


def test_salting_hot_users_and_sessions_does_not_change_result(
    store, users, monkeypatch
):
    monkeypatch.setattr(erasure, "SALT_FROM_ROWS", 1)
    erase_closed_accounts(users, store)
    assert_erased(store)
    assert collect_sorted(latest_audit(store)) == EXPECTED_COUNTS


def test_rewrites_partition_with_only_anonymous_rows_of_closed_account_session(
    spark, store
):
    retained = [("other", None, TUESDAY), (None, None, TUESDAY), ("", OPEN, WEDNESDAY)]
    erased = [("", CLOSED, MONDAY), ("", None, TUESDAY), ("", None, TUESDAY)]
    actions = [
        {"session_id": session_id, "user_id": user_id, "date": str(day)}
        for session_id, user_id, day in retained + erased
    ]
    store_personal_data_tables(
        make_df(spark, schemas.ACTION_LOG, actions),
        make_df(spark, schemas.AD_CLICKS, []),
        store,
    )
    erase_closed_accounts(
        make_df(
            spark,
            schemas.USERS,
            [{"user_id": user_id} for user_id in (OPEN, OPEN, None)],
        ),
        store,
    )
    assert collect_sorted(
        store.table(ACTIONS).read(), "session_id", "user_id", "stored_day"
    ) == sort_rows(retained)
    assert collect_sorted(store.table(SESSIONS).read(), "session_id", "user_id") == [
        ("", OPEN),
        ("other", None),
    ]


def test_erasure_scans_actions_at_most_six_times(spark, store):
    actions = [
        {
            "session_id": f"s{user_id}",
            "user_id": user_id if step else None,
            "date": str(MONDAY),
        }
        for user_id in range(20)
        for step in range(500)
    ]
    store_personal_data_tables(
        make_df(spark, schemas.ACTION_LOG, actions),
        make_df(spark, schemas.AD_CLICKS, []),
        store,
    )
    users_df = make_df(
        spark,
        schemas.USERS,
        [{"user_id": user_id} for user_id in range(20) if user_id % 2],
    )
    row_io = measure_row_io(spark, lambda: erase_closed_accounts(users_df, store))
    assert store.table(ACTIONS).read().count() == len(actions) // 2
    assert row_io["read"] <= 6 * len(actions), row_io


def test_erase_command_lists_purge_dirs_and_rejects_target_without_tables(
    store, users, tmp_path, capsys
):
    command = ["erase", "--data", str(tmp_path / "in"), "--target"]
    with pytest.raises(SystemExit, match="there is no table actions"):
        cli.main([*command, str(tmp_path / "elsewhere")])
    cli.main([*command, store.path])
    purge_dirs = capsys.readouterr().out.split()
    assert len(purge_dirs) == 6 and all(
        Path(directory).is_dir() for directory in purge_dirs
    )
