"""Compare the I/O cost of a small batch or incremental load when the stored data grows tenfold."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest

from shoptrail import FolderStore
from shoptrail.jobs.session_table import merge_session_load
from shoptrail.plans import available_queries, workspace
from shoptrail.schemas import ACTION_LOG, AD_CLICKS, BANNED_USERS, TASKS
from tests.awkward_shop import task
from tests.support import LandingZone, make_df

START = datetime(2025, 3, 10)
STORED_USER_COUNTS = (100, 1_000)
# These queries keep their counts or IDs in the state store, so they also avoid reading unrelated stored rows.
STATE_ONLY_QUERIES = [
    "ad_realtime_report",
    "ad_blacklist",
    "ad_blacklist_feedback",
    "ad_click_dedup",
    "ad_click_trend",
]
LOOKUP_QUERIES = [
    "stream_page_conversion",
    "stream_ad_conversions",
    "stream_unpaid_orders",
    "stream_user_visits",
]


def measure_row_io(spark, job) -> Counter:
    """Run a job and count the rows it reads, shuffles and writes, using Spark's stage metrics."""
    context = spark.sparkContext._jsc.sc()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def iter_stages_newest_first():
        context.listenerBus().waitUntilEmpty()
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    baseline_stage_id = next(iter_stages_newest_first()).stageId()
    row_io = Counter()
    job()
    for stage in iter_stages_newest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        row_io.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            written=stage.outputRecords(),
        )
    return row_io


def actions(user_ids: range, delay: timedelta = timedelta()) -> list[dict]:
    action_times = {
        user_id: START + timedelta(minutes=user_id) + delay for user_id in user_ids
    }
    common_fields = {"page_id": 1, "order_product_ids": "7"}
    return [
        {
            "date": str(time.date()),
            "user_id": user_id,
            "session_id": f"s{user_id}",
            "action_time": str(time),
        }
        | common_fields
        for user_id, time in action_times.items()
    ]


def clicks(user_ids: range, first_id: int) -> list[tuple]:
    return [
        (first_id + n, START + timedelta(minutes=n), "North", "Oslo", n, 1, START)
        for n in user_ids
    ]


@pytest.mark.parametrize("name", STATE_ONLY_QUERIES + LOOKUP_QUERIES)
def test_batch_does_not_shuffle_or_rewrite_unrelated_same_day_rows(
    spark, tmp_path, monkeypatch, name
):
    def measure_batch_io(user_count: int) -> Counter:
        landing_zone = LandingZone(tmp_path / f"inbox-{user_count}")
        query = available_queries()[name]
        monkeypatch.setattr(
            workspace,
            "scratch_path",
            lambda *_: str(tmp_path / f"results-{user_count}"),
        )
        landing_zone.deliver(BANNED_USERS, [])
        landing_zone.deliver(TASKS, [task(3, targetPageFlow="1,2")])
        landing_zone.deliver(ACTION_LOG, actions(range(user_count)))
        landing_zone.deliver(AD_CLICKS, clicks(range(user_count), 0))
        query(spark, landing_zone.path)
        landing_zone.deliver(ACTION_LOG, actions(range(5), timedelta(seconds=9)))
        landing_zone.deliver(AD_CLICKS, clicks(range(5), 5_000))
        return measure_row_io(spark, lambda: query(spark, landing_zone.path))

    small_io, large_io = map(measure_batch_io, STORED_USER_COUNTS)
    for metric in ["shuffled", "written"] + ["read"] * (name in STATE_ONLY_QUERIES):
        assert large_io[metric] <= small_io[metric] + 20, (small_io, large_io)


def test_session_load_does_not_shuffle_or_rewrite_completed_days(spark, tmp_path):
    def make_log_df(user_ids: range, day_offset: int):
        return make_df(
            spark,
            ACTION_LOG,
            [
                row | {"search_keyword": "tea"}
                for row in actions(user_ids, timedelta(day_offset))
            ],
        )

    def measure_load_io(user_count: int) -> Counter:
        store = FolderStore(spark, str(tmp_path / f"results-{user_count}"))
        merge_session_load(
            make_log_df(range(5, user_count), 0).union(make_log_df(range(5), 3)), store
        )
        return measure_row_io(
            spark, lambda: merge_session_load(make_log_df(range(5), 4), store)
        )

    small_io, large_io = map(measure_load_io, STORED_USER_COUNTS)
    assert (
        large_io["written"] == small_io["written"]
        and large_io["shuffled"] <= small_io["shuffled"] + 20
    ), (small_io, large_io)
