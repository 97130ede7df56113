"""Tests that PageRank's shuffle volume is bounded and that graph partitioning does not change its scores."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from shoptrail.primitives.graphs import page_rank
from tests.brute_force import solve_page_rank
from tests.support import make_df, collect_sorted
from tests.test_batch_cost import measure_row_io

EDGES_SCHEMA = "src bigint, dst bigint, weight bigint"


def test_iterations_do_not_shuffle_one_row_per_node(spark):
    rng = Random(3)
    # The absorbing two-node cycle converges slowly, so PageRank needs dozens of iterations.
    edges = [
        (node, rng.randrange(1_000)) for node in range(1_000) for _ in range(2)
    ] + [(0, -1), (-1, -2), (-2, -1)]
    edges_df = make_df(spark, EDGES_SCHEMA, [(*edge, 1) for edge in edges])
    scores = {}
    shuffle_limit = 10 * edges_df.count()
    row_io = measure_row_io(
        spark,
        lambda: scores.update(collect_sorted(page_rank(edges_df, edges_per_part=700))),
    )
    assert scores == pytest.approx(solve_page_rank(Counter(edges)), rel=1e-3)
    assert row_io["shuffled"] < shuffle_limit


def test_duplicate_edges_are_counted_for_hub_and_non_hub_sources(spark):
    edges = [(0, node) for node in (1, 1, 2, 3, 4, 5, 6)] + [
        (1, 2),
        (1, 2),
        (2, 0),
        (7, 0),
    ]
    edges_df = make_df(spark, EDGES_SCHEMA, [(*edge, 1) for edge in edges])
    assert dict(collect_sorted(page_rank(edges_df, edges_per_part=3))) == pytest.approx(
        solve_page_rank(Counter(edges)), rel=1e-3
    )
