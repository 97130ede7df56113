"""Test query edge cases on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import datetime, timedelta

import pytest

from shoptrail.plans import available_queries
from tests.awkward_shop import task
from tests.support import assert_same_rows, collect_sorted, write_tables

NOON = datetime(2025, 3, 10, 12)
TODAY = NOON.date()
SECONDS_PER_DAY = 86_400


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., list[tuple]]:
    return lambda name, **tables: collect_sorted(
        available_queries()[name](spark, write_tables(tmp_path, **tables))
    )


def timestamp_at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def make_action(seconds: int = 0, **columns) -> dict:
    return {
        "date": str(timestamp_at(seconds).date()),
        "action_time": str(timestamp_at(seconds)),
    } | columns


def make_click(
    click_id: int, seconds: float = 0, user_id: int = 1, ad_id: int = 1
) -> tuple:
    return (
        click_id,
        timestamp_at(seconds),
        None,
        None,
        user_id,
        ad_id,
        timestamp_at(seconds),
    )


def test_blacklist_accepts_twentieth_click_and_rejects_its_duplicate(run):
    offender_clicks = [
        *(make_click(n, n) for n in range(1, 21)),
        make_click(20, 20),
        make_click(21, 21, ad_id=2),
        make_click(0, -1, ad_id=2),
    ]
    below_threshold_clicks = [
        *(make_click(100 + n, n, user_id=2) for n in range(19)),
        make_click(200, SECONDS_PER_DAY, user_id=2),
    ]
    actual = run(
        "ad_blacklist_feedback", ad_clicks=offender_clicks + below_threshold_clicks
    )
    assert actual == [(1, 21, 2, 20, timestamp_at(20)), (2, 20, 0, None, None)]


def test_attribution_window_includes_click_exactly_one_day_before_payment(run):
    clicks = [
        make_click(1, -SECONDS_PER_DAY, 1, 11),
        make_click(2, -SECONDS_PER_DAY - 1e-6, 2, 12),
        make_click(3, 1e-6, 2, 12),
    ]
    clicks += [make_click(5, 0, 3, 13), make_click(4, 0, 3, 14)]
    payments = [
        make_action(user_id=user, pay_product_ids="7,8,x") for user in (1, 1, 2, 3)
    ]
    actual = run("ad_payment_attribution", ad_clicks=clicks, user_visit_action=payments)
    assert actual == [
        (TODAY, None, 1, 1, 2),
        (TODAY, 11, 1, 1, 2),
        (TODAY, 13, 1, 1, 2),
    ]


def test_area_ranking_includes_unknown_products_and_breaks_ties_by_id(run):
    product_city_pairs = [
        (9, 1),
        (9, 2),
        (9, 3),
        (4, 3),
        (3, 1),
        (5, 1),
        (6, 4),
        (6, 4),
        (6, 99),
    ]
    actual = run(
        "area_top_products",
        task=[task(1, "product")],
        city_info=[
            (1, "b", "East", "B"),
            (2, "Z", "East", None),
            (3, None, "East", "A"),
            (4, "c", None, None),
        ],
        product_info=[(9, "tea", '{"product_status": 1}'), (3, "jam", "{")],
        user_visit_action=[
            make_action(click_product_id=product, city_id=city)
            for product, city in product_city_pairs
        ],
    )
    assert actual == [
        (1, "East", "A", 1, 9, "Z,b", 3, "tea", "1"),
        (1, "East", "A", 2, 3, "b", 1, "jam", None),
        (1, "East", "A", 3, 4, "", 1, None, None),
    ]


def test_session_concurrency_includes_start_and_end_seconds(run):
    session_offsets = {
        "a": (-10, 5),
        "b": (5, 6),
        "c": (5,),
        "d": (7, 3600),
        "e": (3601,),
    }
    actions = [
        make_action(offset, session_id=session_id)
        for session_id, offsets in session_offsets.items()
        for offset in offsets
    ]
    actual = run("peak_concurrent_sessions", user_visit_action=actions)
    assert actual == [
        (timestamp_at(-3600), 1, 1, timestamp_at(-10)),
        (NOON, 3, 3, timestamp_at(5)),
        (timestamp_at(3600), 1, 1, timestamp_at(3600)),
    ]


def test_quality_audit_counts_row_under_each_failed_check(run):
    invalid_action = make_action(
        -SECONDS_PER_DAY, user_id=2, click_product_id=5, city_id=5, pay_product_ids="1,"
    ) | {"date": str(TODAY)}
    actions = [
        invalid_action,
        invalid_action,
        make_action(user_id=1, session_id="s", order_product_ids=""),
        {"date": "x"},
        {},
    ]
    actual = run(
        "log_quality_audit",
        user_visit_action=actions,
        user_info=[{"user_id": 1}],
        city_info=[{"city_id": 5}],
    )
    assert actual == [
        (None, 2, 0, 2, 2, 0, 0, 0, 0, 0),
        (TODAY, 3, 1, 2, 0, 2, 2, 2, 2, 0),
    ]


def test_lift_compares_cohort_with_other_sessions(run):
    sessions = [(1, 7), (1, 7), (2, 7), (2, 8)]
    actions = [
        make_action(
            session_id=str(n),
            user_id=user,
            click_category_id=category,
            click_product_id=1,
        )
        for n, (user, category) in enumerate(sessions)
    ]
    users = [{"user_id": 1, "sex": "female"}]
    actual = run(
        "cohort_category_lift",
        task=[task(1, sex="female")],
        user_info=users,
        user_visit_action=actions,
    )
    z_score = 0.5 / math.sqrt(0.75 * 0.25)
    assert_same_rows(
        actual,
        [(1, 7, 2, 1, 1.0, 0.5, 2.0, z_score), (1, 8, 0, 1, 0.0, 0.5, 0.0, -z_score)],
    )


def test_exit_ranks_first_among_tied_detours_for_tasks_sharing_date_range(run):
    paths = [(1, 2), (1, 5), (1,), (1, 4, 1, 4)]
    actions = [
        make_action(offset, session_id=str(n), page_id=page)
        for n, path in enumerate(paths)
        for offset, page in enumerate(path)
    ]
    tasks = [
        task(1, "page", targetPageFlow="1,2"),
        task(2, "page", targetPageFlow="4,1"),
    ]
    actual = run("page_flow_detours", task=tasks, user_visit_action=actions)
    expected_first_task = [
        (1, 1, 1, 2, *detour)
        for detour in ((1, 4, 2, 0.4), (2, None, 1, 0.2), (3, 5, 1, 0.2))
    ]
    assert actual == [*expected_first_task, (2, 1, 4, 1, 1, None, 1, 0.5)]


def test_higher_threshold_trades_recall_for_precision(run):
    clicks = [make_click(n, user_id=user) for n, user in enumerate([1, 1, 1, 2, 2, 3])]
    actual = run(
        "ad_blacklist_thresholds",
        ad_clicks=clicks,
        ad_banned_users=[(1,), (1,), (3,), (4,)],
    )
    assert actual[:3] == [
        (2, 2, 1, 2, 0.5, 0.5),
        (3, 1, 1, 2, 1.0, 0.5),
        (5, 0, 0, 2, None, 0.0),
    ]


def test_spike_baseline_uses_ad_share_of_daily_clicks(run):
    clicks = [
        *(make_click(n, user_id=n % 2) for n in (*range(10), 0)),
        *(make_click(n, 3600, ad_id=2) for n in range(10, 100)),
    ]
    assert run("ad_click_spikes", ad_clicks=clicks) == [(NOON, 1, 10, 2, 1.0, 9.0)]


def test_product_conversion_counts_only_orders_at_or_after_first_click(run):
    actions = [
        make_action(user_id=user, click_product_id=7) for user in (1, 1, 2, 3, 4)
    ]
    actions += [
        make_action(offset, user_id=user, order_product_ids="7")
        for user, offset in ((1, 0), (2, 9), (3, -1))
    ]
    actions += [make_action(10, user_id=user, pay_product_ids="7") for user in (1, 3)]
    assert run("product_conversion", user_visit_action=actions) == [(7, 4, 2, 1, 0.5)]


def test_payment_delay_is_measured_from_latest_preceding_order(run):
    actions = [
        make_action(offset, user_id=1, order_product_ids=ids)
        for offset, ids in ((-61, "1,2"), (-60, "1"), (1, "3"))
    ]
    actions.append(make_action(user_id=1, pay_product_ids="1,2,3,3"))
    assert run("order_payment_delays", user_visit_action=actions) == [
        (TODAY, 3, 2, 1, 2, 2, 60.5)
    ]


def test_guest_stitching_prefers_previous_user_and_falls_back_to_next(run):
    offset_user_pairs = [(0, 9), (1, 5), (1, 4), (1, None), (500, 9), (501, 3)]
    actions = [
        make_action(offset, session_id="s", user_id=user)
        for offset, user in offset_user_pairs
    ]
    actions += [make_action(session_id="0" * 32, user_id=user) for user in (9, 1)] + [
        {"session_id": "s"}
    ]
    indexed_actions = [row | {"page_id": index} for index, row in enumerate(actions)]
    actual = run(
        "guest_identity_stitching",
        user_visit_action=indexed_actions,
        user_info=[{"user_id": 9, "username": "guest"}],
    )
    user_ids, identity_sources = zip(
        *(row[-2:] for row in sorted(actual, key=lambda row: row[3])), strict=True
    )
    assert user_ids == (4, 5, 4, 4, 4, 3, None, 1, None)
    assert identity_sources == (
        "later",
        "own",
        "own",
        "earlier",
        "earlier",
        "own",
        "none",
        "own",
        "none",
    )
