"""Tests for batch job task validation, idempotency and failure recovery."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoptrail import ShopTables
from shoptrail.jobs import ad_totals, backfill, loading, reports, results, session_table
from shoptrail.jobs.backlog import run_session_backlog
from shoptrail.operators.actions import DETAIL_COLUMNS, normalize_actions
from shoptrail.operators.ads import count_per_city
from shoptrail.operators.estimates import estimate_weekly_reach, sketch_daily_audiences
from shoptrail.operators.tasks import Task, TaskError, filter_to_task_dates, load_task
from shoptrail.schemas import ACTION_LOG, TableSpec
from shoptrail.sinks.folder import FolderTable
from tests.support import (
    assert_matches_sql,
    run_sql_with_definitions,
    make_df,
    collect_sorted,
)


@pytest.fixture(scope="module")
def tables(spark, awkward_dir) -> ShopTables:
    return ShopTables.in_folder(spark, awkward_dir)


@contextmanager
def stop_at(spec: TableSpec, after_commits: int = 0) -> Iterator[None]:
    """Inject a commit failure on the given table after ``after_commits`` successful commits to it."""
    original_commit = FolderTable._commit
    allowed_commits = iter(range(after_commits))

    def commit_or_fail(table: FolderTable, *args) -> None:
        if table.spec == spec and next(allowed_commits, None) is None:
            raise OSError("stopped by the test")
        original_commit(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patch.setattr(FolderTable, "_commit", commit_or_fail)
        yield


@pytest.mark.parametrize(
    ("job", "task_id"),
    [
        (reports.run_session_report, 13),
        (reports.run_session_report, 404),
        (reports.run_top_categories, 16),
        (reports.run_page_conversion, 17),
        (reports.run_area_products, 12),
    ],
)
def test_invalid_task_is_rejected_before_any_write(tables, store, job, task_id):
    with pytest.raises(TaskError):
        job(task_id, tables, store)
    assert not Path(store.path).exists()


def test_rerun_completes_failed_report(tables, store, awkward_dir):
    reports.run_session_report(1, tables, store)
    with stop_at(results.SESSION_SAMPLE):
        reports.run_session_report(2, tables, store, seed=7)
    reports.run_session_report(2, tables, store)
    assert_matches_sql(
        store.table(results.SESSION_STATS).read(), "session_report", awkward_dir
    )
    assert_matches_sql(
        store.table(results.SESSION_DETAIL).read([2]),
        "sampled_session_detail",
        awkward_dir,
    )
    detail_keys = (
        store.table(results.SESSION_DETAIL)
        .read()
        .select("task_id", "session_id")
        .distinct()
    )
    assert collect_sorted(
        store.table(results.SESSION_SAMPLE).read(), "task_id", "session_id"
    ) == collect_sorted(detail_keys)

    reports.run_session_report([Task(2, sex="nobody")], tables, store)
    for spec in (results.SESSION_SAMPLE, results.SESSION_DETAIL):
        assert set(collect_sorted(store.table(spec).read(), "task_id")) == {(1,)}


def test_backlog_resumes_from_tasks_without_recorded_outcome(
    tables, store, awkward_dir
):
    with stop_at(results.TASK_OUTCOMES, after_commits=1):
        run_session_backlog(tables, store, tasks_per_pass=4)
    assert collect_sorted(store.table(results.TASK_OUTCOMES).read(), "task_id") == [
        (1,),
        (2,),
        (5,),
        (7,),
    ]
    first_report_files = store.table(results.SESSION_STATS).read([1]).inputFiles()

    run_session_backlog(tables, store)
    outcomes = store.table(results.TASK_OUTCOMES).read()
    assert_matches_sql(outcomes.drop("reason"), "session_task_backlog", awkward_dir)
    assert all(
        (outcome == "rejected") == bool(reason)
        for outcome, reason in collect_sorted(outcomes, "outcome", "reason")
    )
    assert (
        store.table(results.SESSION_STATS).read([1]).inputFiles() == first_report_files
    )


def test_reingesting_files_does_not_duplicate_lines(tables, store):
    lines = tables.log_lines
    loading.ingest_log_lines(lines.filter("file_name = 'file-0.tsv'"), store)
    with stop_at(loading.LINE_QUARANTINE):
        loading.ingest_log_lines(lines.filter("file_name = 'file-1.tsv'"), store)
    loading.ingest_log_lines(lines, store)
    stored_ids = [
        collect_sorted(store.table(spec).read(), "line_id")
        for spec in (loading.LOADED_ACTIONS, loading.LINE_QUARANTINE)
    ]
    assert all(stored_ids) and sorted(stored_ids[0] + stored_ids[1]) == collect_sorted(
        lines, "line_id"
    )
    assert set(
        collect_sorted(store.table(loading.LINE_QUARANTINE).read(), *lines.columns)
    ) < set(collect_sorted(lines))


def test_typed_actions_can_be_read_by_date_partition(tables, store):
    loading.store_typed_actions(tables.log, store)
    loading.store_typed_actions(tables.log.filter("date = '2025-03-22'"), store)
    partition_df = store.table(loading.TYPED_ACTIONS).read(["2025-03-22"])
    assert all("date=2025-03-22" in path for path in partition_df.inputFiles())
    assert collect_sorted(partition_df) == collect_sorted(
        tables.actions.filter("date = '2025-03-22'")
    )
    assert store.table(loading.TYPED_ACTIONS).read().count() == tables.log.count()


def test_session_merge_is_recoverable_idempotent_and_order_independent(
    tables, store, awkward_dir
):
    early_batch, middle_batch, late_batch = loading.split_into_loads(tables.log, 3)
    session_table.merge_session_load(middle_batch, store)
    rows_before = collect_sorted(store.table(session_table.SESSIONS).read())
    with stop_at(session_table.SESSIONS):
        session_table.merge_session_load(late_batch, store)
    session_table.merge_session_load(middle_batch, store)
    assert collect_sorted(store.table(session_table.SESSIONS).read()) == rows_before

    for batch in (early_batch, tables.log):
        session_table.merge_session_load(batch, store)
    assert_matches_sql(
        store.table(session_table.SESSIONS).read(), "session_table_merge", awkward_dir
    )


def test_backfill_is_recoverable_idempotent_and_order_independent(
    tables, store, awkward_dir
):
    clean_table = store.table(backfill.CLEAN_ACTIONS)
    is_first_day = F.col("date").eqNullSafe("2025-03-21")
    with stop_at(backfill.CLEAN_ACTIONS):
        backfill.backfill_actions(tables.log, store)
    backfill.backfill_actions(tables.log.filter(~is_first_day), store)
    later_day_files = clean_table.read(["2025-03-25"]).inputFiles()
    backfill.backfill_actions(tables.log, store)

    assert_matches_sql(
        backfill.summarize_backfill(store), "late_action_backfill", awkward_dir
    )
    assert clean_table.read(["2025-03-25"]).inputFiles() == later_day_files
    expected_quarantined = run_sql_with_definitions(
        awkward_dir, "SELECT 1 FROM actions WHERE time IS NULL OR log_day IS NULL"
    )
    assert store.table(backfill.UNDATED_ACTIONS).read().count() == len(
        expected_quarantined
    )


def test_late_rows_are_appended_without_rewriting_partition(tables, store, awkward_dir):
    clean_table = store.table(backfill.CLEAN_ACTIONS)
    early_batch, late_batch = loading.split_into_loads(tables.log, 2)
    backfill.backfill_actions(early_batch, store)
    initial_files = set(clean_table.read().inputFiles())
    for _ in range(2):
        backfill.backfill_actions(late_batch, store)
    assert initial_files < set(clean_table.read().inputFiles())
    assert_matches_sql(
        backfill.summarize_backfill(store), "late_action_backfill", awkward_dir
    )


def test_applying_bans_to_totals_is_idempotent(tables, store, awkward_dir):
    ad_totals.store_city_totals(tables.ad_clicks, store)
    assert not ad_totals.apply_bans(
        tables.ad_clicks, tables.banned_users, store
    ).isEmpty()
    assert ad_totals.apply_bans(tables.ad_clicks, tables.banned_users, store).isEmpty()
    assert_matches_sql(
        store.table(ad_totals.CITY_TOTALS).read(), "ad_stats", awkward_dir
    )


def test_undated_rows_are_retained_across_batches_and_reloads_are_idempotent(
    spark, store
):
    undated_rows = [
        {"user_id": 1},
        {"user_id": 1},
        {"date": "03/01/2025", "user_id": 2},
    ]
    first, second = (
        make_df(
            spark,
            ACTION_LOG,
            [
                {"date": day, "action_time": f"{day} 10:00:00"},
                *undated_rows,
                {"session_id": day},
            ],
        )
        for day in ("2025-03-01", "2025-03-02")
    )
    undated_batch = make_df(spark, ACTION_LOG, [{"user_id": 3}])
    for batch in (
        first,
        second,
        first,
        first.union(second),
        second.filter("action_time is null").union(undated_batch),
        undated_batch,
    ):
        backfill.backfill_actions(batch, store)
        loading.store_typed_actions(batch, store)
    full_log = first.union(second).union(undated_batch)
    quarantined = store.table(backfill.UNDATED_ACTIONS).read().drop("log_day")
    assert collect_sorted(quarantined) == collect_sorted(
        full_log.filter("action_time is null")
    )
    assert collect_sorted(store.table(loading.TYPED_ACTIONS).read()) == collect_sorted(
        normalize_actions(full_log)
    )


def test_incremental_ad_loads_by_arrival_time_match_full_load(tables, store):
    clicks = tables.ad_clicks
    is_early = (
        F.col("received_time")
        < clicks.agg(F.percentile_approx("received_time", 0.5)).first()[0]
    )
    for batch in (
        clicks.filter(is_early),
        clicks.filter(~is_early),
        clicks.filter(is_early),
    ):
        ad_totals.store_daily_audiences(batch, store)
        ad_totals.store_city_totals(batch, store)
    reach = estimate_weekly_reach(store.table(ad_totals.DAILY_AUDIENCES).read())
    assert collect_sorted(reach) == collect_sorted(
        estimate_weekly_reach(sketch_daily_audiences(clicks))
    )
    assert collect_sorted(store.table(ad_totals.CITY_TOTALS).read()) == collect_sorted(
        count_per_city(clicks)
    )


def test_top_session_actions_are_not_duplicated(tables, store):
    reports.run_top_sessions(1, tables, store)
    top_sessions = store.table(results.TOP_SESSIONS).read()
    assert (
        top_sessions.count() > top_sessions.select("session_id").distinct().count() > 0
    )
    expected_actions = filter_to_task_dates(
        tables.log, [load_task(tables.tasks, 1)]
    ).join(top_sessions, "session_id", "left_semi")
    assert collect_sorted(
        store.table(results.TOP_SESSION_DETAIL).read()
    ) == collect_sorted(expected_actions.select(F.lit(1), *DETAIL_COLUMNS))
