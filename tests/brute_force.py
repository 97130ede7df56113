"""Single-machine reference implementations used to verify the distributed algorithms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np


def solve_page_rank(
    weights: Mapping[tuple[int, int], int], damping: float = 0.85
) -> dict[int, float]:
    nodes, endpoints = np.unique(list(weights), return_inverse=True)
    source, target = endpoints.reshape(-1, 2).T
    weight = np.array(list(weights.values()), dtype=float)
    transition_probs = weight / np.bincount(source, weight)[source]
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        link_scores = damping * np.bincount(
            target, scores[source] * transition_probs, len(nodes)
        )
        scores = link_scores + (1 - link_scores.sum()) / len(nodes)
    return dict(zip(nodes.tolist(), scores.tolist()))


def solve_page_chain(
    paths: Sequence[Sequence[tuple[int, bool]]],
) -> tuple[list[tuple], list[tuple]]:
    """Return payment probability and removal effect rows, re-solving the Markov chain with each page removed."""
    truncated_paths = []
    for path in paths:
        payment_indices = [i for i, (_, is_payment) in enumerate(path) if is_payment]
        truncated_paths.append(
            path[: payment_indices[0] + 1] if payment_indices else path
        )
    pages = sorted({page for path in truncated_paths for page, _ in path})
    index = {page: n for n, page in enumerate(pages)}
    transitions = np.zeros((len(pages), len(pages)))
    views, payments, start_probs = np.zeros((3, len(pages)))
    for path in truncated_paths:
        start_probs[index[path[0][0]]] += 1 / len(truncated_paths)
        for i, (page, is_payment) in enumerate(path):
            views[index[page]] += 1
            payments[index[page]] += is_payment
            if i + 1 < len(path):
                transitions[index[page], index[path[i + 1][0]]] += 1

    def solve(rewards: np.ndarray, removed_index: int | None = None) -> np.ndarray:
        row_weights = (np.arange(len(pages)) != removed_index) / views
        return np.linalg.solve(
            np.eye(len(pages)) - transitions * row_weights[:, None],
            rewards * row_weights,
        )

    baseline = float(start_probs @ solve(payments))
    page_stats = list(
        zip(
            pages,
            views.astype(int).tolist(),
            solve(payments).tolist(),
            solve(views).tolist(),
        )
    )
    removal_effects = [
        (
            page,
            baseline,
            float(1 - start_probs @ solve(payments, n) / baseline) if baseline else 0.0,
        )
        for page, n in index.items()
    ]
    return page_stats, removal_effects


def find_connected_components(edges: set[tuple[int, int]]) -> set[frozenset[int]]:
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node: dict[int, frozenset[int]] = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())
