"""Tests for the I/O cost of guest identity resolution when most rows come from signed-in users."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoptrail.operators.identity import resolve_guests
from shoptrail.schemas import ACTION_LOG, USERS
from tests.support import make_df, collect_sorted
from tests.test_batch_cost import measure_row_io


def test_sessions_without_guests_are_not_materialized_or_reshuffled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    visits = [
        {
            "session_id": f"s{user_id}",
            "user_id": user_id,
            "action_time": f"2025-03-01 9:{minute}:00",
        }
        for user_id in range(1, 201)
        for minute in range(10, 30)
    ]
    visits.append(
        {"session_id": "s1", "user_id": None, "action_time": "2025-03-01 9:00:00"}
    )
    visits.append(
        {"session_id": "s2", "user_id": 0, "action_time": "2025-03-01 9:45:00"}
    )
    log = make_df(session, ACTION_LOG, visits)
    users = make_df(session, USERS, [{"user_id": 0, "username": "guest"}])

    def resolve_and_verify() -> None:
        stats_by_basis = (
            resolve_guests(log, users)
            .groupBy("basis")
            .agg(F.count("*"), F.max("resolved_user_id"))
        )
        assert collect_sorted(stats_by_basis) == [
            ("earlier", 1, 2),
            ("later", 1, 1),
            ("own", 4_000, 200),
        ]

    assert log.count() == len(visits)
    row_io = measure_row_io(spark, resolve_and_verify)
    assert row_io["written"] < 100 and row_io["shuffled"] < 1.2 * len(visits), row_io
