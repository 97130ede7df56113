"""Tests for streaming page conversion, with hand-computed expected results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from shoptrail import FolderStore, ShopTables
from shoptrail.operators.tasks import load_valid_tasks
from shoptrail.schemas import ACTION_LOG, TASKS
from shoptrail.streaming import browsing
from tests.awkward_shop import task
from tests.support import collect_sorted
from tests.test_batch_cost import measure_row_io


def view(
    session_id: str | None, day: int, page_id: int | None, time_of_day: str = "9:00:00"
) -> dict:
    day = f"2025-03-{day:02d}"
    return {
        "session_id": session_id,
        "date": day,
        "action_time": f"{day} {time_of_day}",
        "page_id": page_id,
    }


def run_conversion_stream(spark, inbox, store) -> None:
    tables = ShopTables.in_folder(spark, inbox.path)
    browsing.start_page_conversion(
        tables.stream(ACTION_LOG), load_valid_tasks(tables.tasks, [3]), store
    ).awaitTermination()


def test_arrival_hour_lookup_does_not_shuffle_new_sessions(spark, inbox, tmp_path):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = FolderStore(spark, str(tmp_path / "results"))
    num_sessions = 2_000
    inbox.deliver(TASKS, [task(3, targetPageFlow="1,2")])
    inbox.deliver(ACTION_LOG, [view(f"s{n}", 3, 1) for n in range(num_sessions)])
    assert ShopTables.in_folder(spark, inbox.path).log.count() == num_sessions
    row_io = measure_row_io(spark, lambda: run_conversion_stream(spark, inbox, store))
    assert collect_sorted(
        browsing.read_page_conversion(store), "from_views", "transitions"
    ) == [(num_sessions, 0)]
    # Expect one shuffle each for the state store, path ordering and path endpoints.
    assert row_io["shuffled"] < 3.2 * num_sessions, row_io


def test_sessions_are_stitched_across_days_and_arrival_hours(
    spark, inbox, store, monkeypatch
):
    batches = [
        [
            view("long", 3, 1),
            view("untimed", 3, 1, "late"),
            view("pageless", 3, None),
            view("", 7, 2),
        ],
        [view("untimed", 4, 2, "late"), view(None, 3, 1)],
        [
            view("long", 7, 2),
            view("untimed", 4, 1),
            view("pageless", 4, 1),
            view("", 3, 1),
            view("", 3, 1),
        ],
        [
            view("long", 5, 1),
            view("untimed", 7, 2),
            view("pageless", 7, 2),
            view(None, 7, 2),
        ],
    ]
    inbox.deliver(TASKS, [task(3, targetPageFlow="1,2")])
    for hour, rows in enumerate(batches):
        monkeypatch.setattr(
            browsing,
            "with_arrival",
            lambda df, hour=hour: df.withColumn("arrival", F.lit(hour)),
        )
        inbox.deliver(ACTION_LOG, rows)
        run_conversion_stream(spark, inbox, store)
    assert collect_sorted(
        browsing.read_page_conversion(store), "view_day", "from_views", "transitions"
    ) == [
        (date(2025, 3, 3), 3, 1),
        (date(2025, 3, 4), 2, 2),
        (date(2025, 3, 5), 1, 1),
    ]
