"""Check incremental merges into the session table against hand-computed results."""

from __future__ import annotations

from datetime import date

from shoptrail.jobs.session_table import SESSIONS, merge_session_load
from shoptrail.schemas import ACTION_LOG
from tests.support import make_df, collect_sorted
from tests.test_batch_cost import measure_row_io


def log(spark, *rows: tuple[str | None, int, str | None]):
    """Build an action log without timestamps from (session ID, day in March, keyword) tuples."""
    actions = [
        {
            "session_id": session_id,
            "date": f"2025-03-{day:02d}",
            "search_keyword": keyword,
        }
        for session_id, day, keyword in rows
    ]
    return make_df(spark, ACTION_LOG, actions)


def test_merge_scans_input_once_for_dates_and_once_for_sessions_and_keywords(
    spark, store, tmp_path
):
    rows = [(f"s{n % 10}", 3, "tea" if n % 3 else None) for n in range(5_000)]
    log(spark, *rows).write.parquet(path := str(tmp_path / "load"))
    load_df = spark.read.parquet(path)
    row_io = measure_row_io(spark, lambda: merge_session_load(load_df, store))
    assert (
        collect_sorted(store.table(SESSIONS).read(), "step_length", "keyword_count")
        == [(500, 1)] * 10
    )
    assert row_io["read"] < 2.1 * len(rows), row_io


def test_keywords_are_deduplicated_across_dates_and_out_of_order_loads(spark, store):
    loads = [
        [
            ("long", 4, None),
            ("long", 5, "tea"),
            ("long", 5, "tea"),
            ("", 5, ""),
            ("", 5, None),
            (None, 6, "tea"),
        ],
        [
            ("long", 2, "tea"),
            ("long", 3, "tea"),
            ("long", 3, "Tea"),
            ("", 2, "jam"),
            ("short", 3, "tea"),
        ],
        [
            ("long", 7, "Tea"),
            ("long", 7, "tea"),
            ("long", 7, "jam"),
            ("short", 7, "tea"),
            ("skipped", 6, "tea"),
        ],
    ]
    for rows in loads:
        merge_session_load(log(spark, *rows), store)
    columns = (
        "session_id",
        "user_id",
        "visit_length",
        "step_length",
        "keyword_count",
        "first_date",
        "last_date",
    )
    assert collect_sorted(store.table(SESSIONS).read(), *columns) == [
        ("", None, 0, 3, 1, date(2025, 3, 2), date(2025, 3, 5)),
        ("long", None, 0, 9, 3, date(2025, 3, 2), date(2025, 3, 7)),
        ("short", None, 0, 2, 1, date(2025, 3, 3), date(2025, 3, 7)),
    ]
