"""Check the skew-tolerant primitives and large-input code paths against brute-force results."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from shoptrail import ShopTables
from shoptrail.operators.ad_abuse import BanList
from shoptrail.operators.page_values import payment_probability, removal_effect
from shoptrail.operators.patterns import mine_page_sequences
from shoptrail.primitives.graphs import connected_components, page_rank, shortest_paths
from shoptrail.primitives.joins import as_of_join, flag_followed_within
from shoptrail.primitives.pairs import co_occurring_pairs, connecting_pairs, tiled_pairs
from shoptrail.primitives.partitioning import expand
from shoptrail.primitives.ranking import with_exclusive_prefix_sum
from shoptrail.primitives.sequences import (
    with_event_position,
    count_funnel_steps,
    time_slice,
    with_neighbours,
    with_next,
)
from shoptrail.primitives.skew import HEAVY_ROWS_SETTING, HeavyKeys
from tests.brute_force import (
    find_connected_components,
    solve_page_chain,
    solve_page_rank,
)
from tests.support import (
    assert_same_rows,
    make_df,
    sort_rows,
    collect_sorted,
    write_tables,
)

EVENTS_SCHEMA = "key int, action_time timestamp, symbol int"


def generate_random_events(seed: int, count: int = 300) -> list[tuple]:
    """Return sorted, distinct events, about a third of them on one key and some before the Unix epoch."""
    rng = Random(seed)
    start = datetime(1969, 12, 31, 21)
    times = [
        start + timedelta(seconds=300 * rng.randrange(72) - rng.randrange(2))
        for _ in range(count)
    ]
    return sorted(
        {(max(0, rng.randint(-9, 20)), time, rng.randrange(3)) for time in times}
    )


def add_duplicates(events: list[tuple]) -> list[tuple]:
    """Return one to three copies of each event, preserving order."""
    return [event for index, event in enumerate(events) for _ in range(1 + index % 3)]


def expand_by_count(rows: list[tuple]) -> list[tuple]:
    """Repeat each row by the count in its last column, drop that column and sort the result."""
    return sort_rows(tuple(row) for *row, copies in rows for _ in range(copies))


@pytest.fixture(
    params=[[], [0], list(range(21))],
    ids=["no heavy key", "one heavy key", "only heavy keys"],
)
def heavy(request, spark) -> HeavyKeys:
    return HeavyKeys(F.col("key"), request.param)


def test_heavy_keys_are_detected_by_sampling(spark):
    key = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 3 == 1, F.col("id") % 50)
    assert HeavyKeys.find(
        spark.range(900_000).select(key.alias("key")), "key"
    ).values == [-1]
    assert HeavyKeys.find(spark.range(0), "id").values == []


def test_routing_preserves_rows_with_null_keys(spark, heavy):
    rows = [(None,), (0,), (1,), (99,)]
    assert (
        collect_sorted(
            heavy.route(
                make_df(spark, "key int", rows),
                whole=lambda df: df,
                split=lambda df: df,
            )
        )
        == rows
    )


def test_successors_and_positions_match_for_heavy_and_regular_keys(spark, heavy):
    events = add_duplicates(generate_random_events(9))
    order_by = ["action_time", "symbol"]
    expected = []
    for key in {event[0] for event in events}:
        path = [
            (None, None),
            *(event[1:] for event in events if event[0] == key),
            (None, None),
        ]
        expected += [
            (key, *path[n], n, *path[n - 1], *path[n + 1])
            for n in range(1, len(path) - 1)
        ]
    events_df = make_df(spark, EVENTS_SCHEMA, events)
    assert collect_sorted(
        with_event_position(events_df, ["key"], order_by, heavy)
    ) == sort_rows(expected)
    successors = expand_by_count(
        collect_sorted(with_next(events_df, ["key"], order_by, heavy))
    )
    assert successors == sort_rows((*row[:3], *row[-2:]) for row in expected)


def test_neighbours_and_positions_span_time_slices(spark):
    events = generate_random_events(1)
    indexed_df = with_exclusive_prefix_sum(
        make_df(spark, EVENTS_SCHEMA, events),
        ["key"],
        time_slice("action_time"),
        ["action_time", "symbol"],
        F.lit(1),
    )
    expected = []
    for key in {event[0] for event in events}:
        path = [
            (None, None),
            *(event[1:] for event in events if event[0] == key),
            (None, None),
        ]
        expected += [
            (key, *path[n], n - 1, *path[n - 1], *path[n + 1])
            for n in range(1, len(path) - 1)
        ]
    assert collect_sorted(
        with_neighbours(indexed_df, ["key"], ["action_time", "symbol"])
    ) == sort_rows(expected)


def test_funnel_steps_span_time_slices_and_count_duplicates(spark, heavy):
    funnel = [0, 1, 1, 2, 0, 0, 0]
    events = add_duplicates(generate_random_events(2))
    steps_by_key = Counter()
    for key, _, symbol in events:
        steps_by_key[key] += funnel[steps_by_key[key] : steps_by_key[key] + 1] == [
            symbol
        ]
    steps_df = count_funnel_steps(
        make_df(spark, EVENTS_SCHEMA, events), ["key"], F.lit(funnel), heavy
    )
    assert collect_sorted(steps_df.drop("start_time")) == sorted(steps_by_key.items())


def test_null_symbol_sets_start_time_without_advancing_funnel(spark, heavy):
    night = datetime(2025, 3, 3, 23, 50)
    morning = datetime(2025, 3, 4, 8)
    events = [
        (0, night, None),
        (0, morning, 0),
        (0, morning, None),
        (0, morning, 1),
        (1, morning, None),
    ]
    steps_df = count_funnel_steps(
        make_df(spark, EVENTS_SCHEMA, events), ["key"], F.lit([0, 1, 2]), heavy
    )
    assert collect_sorted(steps_df) == [(0, 2, night), (1, 0, morning)]


@pytest.mark.parametrize("smallest_wins", [False, True])
def test_as_of_join_matches_across_empty_slices_and_breaks_ties(
    spark, heavy, smallest_wins
):
    rows = add_duplicates(generate_random_events(3))
    events = [
        (key, time, mark)
        for mark, (key, time, _) in enumerate(
            add_duplicates(generate_random_events(4, count=60))
        )
    ]

    def get_latest_mark(key: int, time: datetime) -> int | None:
        candidates = [
            (ts, -mark if smallest_wins else mark)
            for k, ts, mark in events
            if k == key and ts <= time
        ]
        return abs(max(candidates)[1]) if candidates else None

    right_df = make_df(spark, "key int, action_time timestamp, mark int", events)
    left_df = make_df(spark, EVENTS_SCHEMA, rows)
    joined_df = as_of_join(
        left_df,
        right_df,
        ["key"],
        "action_time",
        "mark",
        heavy,
        smallest_wins=smallest_wins,
    )
    actual = expand_by_count(
        collect_sorted(joined_df, *left_df.columns, "mark", "copies")
    )
    assert actual == [
        (key, time, symbol, get_latest_mark(key, time)) for key, time, symbol in rows
    ]


def test_flag_followed_within_uses_inclusive_bounds(spark):
    rows = generate_random_events(5)
    events = generate_random_events(6)
    max_gap = timedelta(seconds=600)
    expected = [
        (
            *row,
            any(
                key == row[0] and row[1] <= time <= row[1] + max_gap
                for key, time, _ in events
            ),
        )
        for row in rows
    ]
    flagged_df = flag_followed_within(
        make_df(spark, EVENTS_SCHEMA, rows),
        make_df(spark, EVENTS_SCHEMA, events),
        ["key"],
        "action_time",
        "action_time",
        600,
    )
    assert collect_sorted(flagged_df) == expected


def test_expand_numbers_repeated_rows_across_partitions(spark):
    expanded_df = expand(
        make_df(spark, "times bigint", [(1,), (50_001,)]), F.col("times"), "n"
    )
    grouped = expanded_df.withColumn("task", F.spark_partition_id()).groupBy("times")
    summary_df = grouped.agg(
        F.count("*"), F.count_distinct("n"), F.max("n"), F.count_distinct("task") > 1
    )
    assert collect_sorted(summary_df) == [
        (1, 1, 1, 1, False),
        (50_001, 50_001, 50_001, 50_001, True),
    ]


def test_tiled_pairs_emits_each_pair_once_per_group(spark):
    members_df = make_df(
        spark,
        "team int, item int",
        [(0, item) for item in range(23)] + [(1, 4), (1, 9), (2, 4)],
    )
    assert collect_sorted(
        tiled_pairs(members_df, ["team"], "item", tile_size=4)
    ) == sorted([*combinations(range(23), 2), (4, 9)])


@pytest.mark.parametrize("min_shared", [2, 3])
def test_co_occurrence_counts_are_exact_when_large_groups_are_pruned(spark, min_shared):
    rng = Random(min_shared)
    groups = [
        sorted(rng.sample(range(40), size))
        for size in [40, 25, 12, 12, 6, *[3] * 30, 1]
    ]
    members_df = make_df(
        spark,
        "team int, item int",
        [(n, item) for n, group in enumerate(groups) for item in group],
    )
    pair_counts = Counter(pair for group in groups for pair in combinations(group, 2))
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_shared
    )
    assert (
        collect_sorted(
            co_occurring_pairs(members_df, ["team"], "item", min_shared, tile_size=5)
        )
        == expected
    )


def test_weighted_group_is_equivalent_to_repeated_groups(spark):
    rng = Random(10)
    groups = [
        (1 + n % 2, sorted(rng.sample(range(30), size)))
        for n, size in enumerate([25, 12, 9, 9, 8, *[3] * 20])
    ]
    rows = [
        (n, copies, item) for n, (copies, group) in enumerate(groups) for item in group
    ]
    pair_counts = Counter(
        pair
        for copies, group in groups
        for pair in list(combinations(group, 2)) * copies
    )
    members_df = make_df(spark, "team int, copies int, item int", rows)
    pairs_df = co_occurring_pairs(
        members_df, ["team", "copies"], "item", 3, tile_size=5, weight="copies"
    )
    assert collect_sorted(pairs_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 3
    )


def test_large_group_is_not_expanded_into_pairs(spark):
    members_df = spark.range(300_000).select(
        F.lit(0).alias("team"), F.col("id").alias("item")
    )
    members_df = members_df.union(
        make_df(spark, "team int, item bigint", [(1, 5), (1, 7)])
    )
    assert collect_sorted(co_occurring_pairs(members_df, ["team"], "item", 2)) == [
        (5, 7, 2)
    ]


def test_tiled_pairs_skips_pairs_where_both_members_are_settled(spark):
    members_df = make_df(
        spark,
        "team int, item int, known boolean",
        [(0, item, item % 3 > 0) for item in range(23)],
    )
    expected = [
        (a, b) for a, b in combinations(range(23), 2) if a % 3 == 0 or b % 3 == 0
    ]
    assert (
        collect_sorted(
            tiled_pairs(members_df, ["team"], "item", tile_size=4, settled="known")
        )
        == expected
    )


def test_connecting_pairs_prunes_edges_but_preserves_components(spark):
    rng = Random(11)
    large_groups = [
        sorted(rng.sample(range(low, low + 30), 18))
        for low in (0, 25, 70)
        for _ in range(5)
    ]
    groups = large_groups + [sorted(rng.sample(range(100), 5)) for _ in range(60)]
    members_df = make_df(
        spark,
        "team int, item int",
        [(n, item) for n, group in enumerate(groups) for item in group],
    )
    pair_counts = Counter(pair for group in groups for pair in combinations(group, 2))
    all_edges = {pair for pair, count in pair_counts.items() if count >= 3}
    actual = set(
        collect_sorted(connecting_pairs(members_df, ["team"], "item", 3, tile_size=5))
    )
    assert actual < all_edges and find_connected_components(
        actual
    ) == find_connected_components(all_edges)


def test_connecting_pair_count_is_linear_for_identical_groups(spark):
    members_df = spark.range(400_000).select(
        (F.col("id") % 4).alias("team"), F.floor(F.col("id") / 4).alias("item")
    )
    assert connecting_pairs(members_df, ["team"], "item", 3).count() == 99_999


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = Random(7).sample(range(100), 100)
    edges = [*pairwise(chain), *((250, leaf) for leaf in range(200, 210)), (300, 300)]
    expected = [(node, 0) for node in range(100)] + [
        (node, 200) for node in [*range(200, 210), 250]
    ]
    assert (
        collect_sorted(
            connected_components(make_df(spark, "src bigint, dst bigint", edges))
        )
        == expected
    )


def test_shortest_paths_traverses_long_chain_with_branch(spark):
    edges_df = make_df(
        spark,
        "src bigint, dst bigint",
        [*pairwise(range(5_000)), (99, -1), (-1, 101), (-2, 200), (300, 50)],
    )
    expected = [
        (-1, 100, 99),
        (0, 0, None),
        *((n, n, -1 if n == 101 else n - 1) for n in range(1, 5_000)),
    ]
    assert (
        collect_sorted(
            shortest_paths(edges_df, make_df(spark, "node bigint", [(0,)])),
            "node",
            "hops",
            "via",
        )
        == expected
    )


def test_shortest_paths_follows_directed_edges_to_any_depth(spark):
    edges_df = make_df(
        spark,
        "src bigint, dst bigint",
        [*pairwise(range(9)), (0, 20), (20, 2), (8, 0), (30, 0)],
    )
    paths_df = shortest_paths(edges_df, make_df(spark, "node bigint", [(0,)]))
    assert collect_sorted(paths_df, "node", "hops", "via") == [
        (0, 0, None),
        *((n, n, n - 1) for n in range(1, 9)),
        (20, 1, 0),
    ]


def test_page_rank_handles_split_hub_and_dangling_nodes(spark):
    weights = (
        {(0, node): node for node in range(1, 20)}
        | {(node, 0): 1 for node in range(1, 6)}
        | {(3, 4): 7}
    )
    edges_df = make_df(
        spark,
        "src bigint, dst bigint, weight bigint",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    assert dict(collect_sorted(page_rank(edges_df, edges_per_part=4))) == pytest.approx(
        solve_page_rank(weights), rel=1e-3
    )


@pytest.mark.parametrize("heavy_rows", [500, 100_000])
def test_page_sequences_match_brute_force_with_skewed_session(
    spark, tmp_path, heavy_rows
):
    def get_subsequences(path: list[int]) -> set[tuple]:
        subsequences = {()}
        for page in path:
            subsequences |= {
                (*prefix, page) for prefix in subsequences if len(prefix) < 3
            }
        return subsequences

    rng = Random(8)
    paths = [
        rng.choices(range(6), [60, 20, 8, 3, 1, 1], k=rng.randint(1, 30))
        for _ in range(60)
    ]
    paths.append(
        [5, *rng.choices(range(3), k=20_000), 4, 4, *rng.choices(range(2), k=5_000), 3]
    )
    start = datetime(2025, 3, 1)
    log_rows = [
        {
            "session_id": f"s{n}",
            "page_id": page,
            "action_time": str(start + timedelta(seconds=second)),
        }
        for n, path in enumerate(paths)
        for second, page in enumerate(path)
    ]
    spark_session = spark.newSession()
    spark_session.conf.set(HEAVY_ROWS_SETTING, str(heavy_rows))
    actions_df = ShopTables.in_folder(
        spark_session, write_tables(tmp_path, user_visit_action=log_rows)
    ).actions
    sequences_df = mine_page_sequences(
        actions_df, min_support=0, min_sessions=2, max_length=3
    )
    counts = Counter(
        ">".join(map(str, seq))
        for path in paths
        for seq in get_subsequences(path)
        if len(seq) > 1
    )
    assert dict(collect_sorted(sequences_df, "page_sequence", "sessions")) == {
        seq: n for seq, n in counts.items() if n >= 2
    }


@pytest.mark.parametrize("pages_per_block", [2, 512])
def test_page_values_match_markov_chain_solution_for_any_block_size(
    spark, tmp_path, monkeypatch, pages_per_block
):
    monkeypatch.setattr(
        "shoptrail.operators.page_values.PAGES_PER_BLOCK", pages_per_block
    )
    paths = [
        [(1, False), (2, False), (1, False), (3, True), (4, False)],
        [(1, False), (5, False), (6, False)],
        [(2, True)],
        [(3, False)],
    ]
    log_rows = [
        {
            "session_id": f"s{n}",
            "page_id": page,
            "action_time": f"2025-03-01 {hour}:00:00",
            "pay_product_ids": "1" * is_payment,
        }
        for n, path in enumerate(paths)
        for hour, (page, is_payment) in enumerate(path)
    ]
    actions_df = ShopTables.in_folder(
        spark, write_tables(tmp_path, user_visit_action=log_rows)
    ).actions
    expected_probabilities, expected_effects = solve_page_chain(paths)
    assert_same_rows(
        collect_sorted(payment_probability(actions_df)), expected_probabilities
    )
    actual_effects = collect_sorted(removal_effect(actions_df))
    assert_same_rows(actual_effects, expected_effects)
    assert [page for page, _, effect in actual_effects if effect == 0] == [5, 6]


def test_ban_list_filters_clicks_when_too_large_to_broadcast(spark, awkward_dir):
    tables = ShopTables.in_folder(spark, awkward_dir)
    ban_list = BanList.snapshot(tables.banned_users)
    expected = collect_sorted(
        tables.ad_clicks.filter("user_id is null or user_id not in (2, 5)"), "click_id"
    )
    assert (
        collect_sorted(
            ban_list.drop_from(tables.ad_clicks, max_broadcast=0), "click_id"
        )
        == expected
    )
