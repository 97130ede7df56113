"""Check that streams match batch results exactly, regardless of arrival order, micro-batch boundaries or restarts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shoptrail import ShopTables
from shoptrail.jobs.ad_totals import CITY_TOTALS
from shoptrail.operators.actions import normalize_actions
from shoptrail.operators.tasks import Task
from shoptrail.schemas import (
    ACTION_LOG,
    AD_CLICKS,
    AD_MESSAGES,
    BANNED_USERS,
    INPUT_TABLES,
    SchemaError,
    TableSpec,
)
from shoptrail.sinks.folder import FolderTable
from shoptrail.streaming import ad_counts, browsing, follow_ups, sessions
from tests.support import collect_sorted

STREAMED_TABLES = (ACTION_LOG, AD_CLICKS, AD_MESSAGES)
STREAMING_QUERIES = [
    "ad_click_stream",
    "ad_message_decode",
    "ad_click_dedup",
    "ad_realtime_report",
    "ad_broker_to_database",
    "ad_user_click_counts",
    "ad_blacklist",
    "ad_blacklist_feedback",
    "ad_stats",
    "ad_province_top",
    "ad_click_trend",
    "ad_last_hour_clicks",
    "ad_late_click_split",
    "stream_session_stats",
    "stream_user_visits",
    "stream_category_leaders",
    "stream_page_conversion",
    "stream_unpaid_orders",
    "stream_ad_conversions",
]
NOON = datetime(2025, 3, 10, 12)
REFUSED_MESSAGES = """SELECT ad_click_messages.*, status
    FROM ad_click_messages JOIN decoded_messages USING (message_id) WHERE status != 'ok'"""


@contextmanager
def stop_after_first_table() -> Iterator[None]:
    """Simulate an application crash by failing the stream after the first table commit."""
    original_commit = FolderTable._commit
    attempts = count()

    def commit_then_fail(table: FolderTable, *args) -> None:
        if next(attempts) == 0:
            original_commit(table, *args)
        raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(FolderTable, "_commit", commit_then_fail)
        yield


def action(seconds: int, **columns) -> dict:
    timestamp = NOON + timedelta(seconds=seconds)
    return {
        "date": f"{timestamp.date()}",
        "user_id": 1,
        "session_id": "s",
        "action_time": f"{timestamp}",
    } | columns


def make_click(click_id: int, days: int = 0, ad_id: int = 1) -> tuple:
    return click_id, NOON + timedelta(days=days), "North", "Oslo", 1, ad_id, NOON


def test_backlog_is_processed_in_bounded_micro_batches(
    spark, inbox, store, monkeypatch
):
    monkeypatch.setattr("shoptrail.sources.streams.BATCH_BYTES_PER_PARTITION", 1)
    for click_id in range(3):
        inbox.deliver(AD_CLICKS, [make_click(click_id)])
    query = ad_counts.start_user_counts(
        ShopTables.in_folder(spark, inbox.path).stream(AD_CLICKS), store
    )
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    assert collect_sorted(store.table(ad_counts.USER_COUNTS).read(), "click_count") == [
        (3,)
    ]


def test_late_event_merges_two_visits(spark, inbox, store):
    def ingest_and_get_visits(*seconds: int) -> list[tuple]:
        inbox.deliver(ACTION_LOG, map(action, seconds))
        actions_df = normalize_actions(
            ShopTables.in_folder(spark, inbox.path).stream(ACTION_LOG)
        )
        sessions.start_user_visits(actions_df, store).awaitTermination()
        return collect_sorted(
            store.table(sessions.VISITS).read(), "visit_start", "actions"
        )

    five_day_offsets = range(0, 5 * 86_400 + 1, 1800)
    assert ingest_and_get_visits(*five_day_offsets, five_day_offsets[-1] + 1801) == [
        (NOON, 241),
        (NOON + timedelta(5, 1801), 1),
    ]
    assert ingest_and_get_visits(five_day_offsets[-1] + 1) == [(NOON, 243)]


def test_late_event_moves_session_to_earlier_start_day(
    spark, inbox, store, monkeypatch
):
    monkeypatch.setattr(sessions, "ARRIVAL_PERIOD_SECONDS", 1)

    def ingest_and_get_daily_stats(*seconds: int) -> list[tuple]:
        inbox.deliver(ACTION_LOG, map(action, seconds))
        actions_df = normalize_actions(
            ShopTables.in_folder(spark, inbox.path).stream(ACTION_LOG)
        )
        sessions.start_session_stats(actions_df, store).awaitTermination()
        return collect_sorted(
            store.table(sessions.DAILY_SESSIONS).read(),
            "start_day",
            "sessions",
            "actions",
        )

    assert ingest_and_get_daily_stats(0) == [(NOON.date(), 1, 1)]
    assert ingest_and_get_daily_stats(5) == [(NOON.date(), 1, 2)]
    assert ingest_and_get_daily_stats(-86_400) == [
        (NOON.date() - timedelta(days=1), 1, 3)
    ]


def test_late_page_view_corrects_transition_across_days(spark, inbox, store):
    def ingest_and_get_steps(*rows: dict) -> list[tuple]:
        inbox.deliver(ACTION_LOG, rows)
        log_df = ShopTables.in_folder(spark, inbox.path).stream(ACTION_LOG)
        browsing.start_page_conversion(
            log_df, [Task(1, target_page_flow=[1, 2])], store
        ).awaitTermination()
        return collect_sorted(
            browsing.read_page_conversion(store), "from_views", "transitions"
        )

    assert ingest_and_get_steps(
        action(0, page_id=1), action(9 * 86_400, page_id=2)
    ) == [(1, 1)]
    assert ingest_and_get_steps(action(4 * 86_400, page_id=3)) == [(1, 0)]


def test_unpaid_alert_becomes_overdue_and_is_retracted_by_late_arriving_payment(
    spark, inbox, store
):
    def ingest_and_get_alerts(*rows: dict) -> list[tuple]:
        inbox.deliver(ACTION_LOG, rows)
        actions_df = normalize_actions(
            ShopTables.in_folder(spark, inbox.path).stream(ACTION_LOG)
        )
        follow_ups.start_unpaid_orders(actions_df, store).awaitTermination()
        return collect_sorted(
            store.table(follow_ups.UNPAID_LINES).read(), "product_id", "overdue"
        )

    assert ingest_and_get_alerts(
        action(0, order_product_ids="7,8"), action(86_400)
    ) == [(7, False), (8, False)]
    assert ingest_and_get_alerts(action(9 * 86_400)) == [(7, True), (8, True)]
    assert ingest_and_get_alerts(
        action(86_400, pay_product_ids="7"), action(86_401, pay_product_ids="8")
    ) == [(8, True)]


def test_watermark_drops_late_clicks_for_closed_days(spark, inbox, store):
    for rows in (
        [make_click(1), make_click(2, days=5)],
        [make_click(3, days=5)],
        [make_click(4), make_click(5, days=5)],
    ):
        inbox.deliver(AD_CLICKS, rows)
        clicks_df = ShopTables.in_folder(spark, inbox.path).stream(AD_CLICKS)
        ad_counts.start_city_totals(
            clicks_df, BANNED_USERS.empty(spark), store, max_lateness="1 hour"
        ).awaitTermination()
    assert collect_sorted(store.table(CITY_TOTALS).read(), "date", "click_count") == [
        ("2025-03-10", 1),
        ("2025-03-15", 3),
    ]


def test_running_stream_replaces_ads_that_leave_top_k(spark, inbox, store):
    Path(inbox.path, "ad_clicks.parquet").mkdir(parents=True)
    clicks_df = ShopTables.in_folder(spark, inbox.path).stream(AD_CLICKS)
    inbox.deliver(AD_CLICKS, [make_click(1, ad_id=5)])
    query = ad_counts.start_province_leaders(
        clicks_df, BANNED_USERS.empty(spark), store, k=1, interval="1 second"
    )
    try:
        query.processAllAvailable()
        assert collect_sorted(
            store.table(ad_counts.PROVINCE_TOP_ADS).read(), "ad_id"
        ) == [(5,)]
        inbox.deliver(AD_CLICKS, [make_click(2, ad_id=4)])
        query.processAllAvailable()
        assert collect_sorted(
            store.table(ad_counts.PROVINCE_TOP_ADS).read(), "ad_id"
        ) == [(4,)]
    finally:
        query.stop()


def test_stream_rejects_files_with_missing_column(spark, inbox):
    inbox.deliver(TableSpec("ad_clicks", "click_id bigint"), [(1,)])
    with pytest.raises(SchemaError, match="click_time"):
        ShopTables.in_folder(spark, inbox.path).stream(AD_CLICKS)
