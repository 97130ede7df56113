"""Weighted word shingles, their probability Jaccard similarity, and signatures that estimate it.

The similarity follows Moulton and Jiang (2018). It equals the standard Jaccard index when no shingle repeats
within a text. Signatures use the ProbMinHash1a algorithm (Ertl, 2020).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shoptrail.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    window_hashes,
)
from shoptrail.llm.words import Words

_SETS_PER_BATCH = 128
_SHINGLES_PER_BATCH = 2048


class Shingles(NamedTuple):
    """The distinct shingle hashes of one text in ascending order, with their occurrence counts."""

    hashes: np.ndarray
    weights: np.ndarray


def shingle(texts: pa.Array, width: int) -> list[Shingles]:
    """Return each text's shingles of ``width`` lower-cased words. A shorter text yields one, or none if blank."""
    words = Words.split(texts)
    lengths = np.diff(words.offsets)
    starts = lengths_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = words.hashes()[words.codes]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    hashes, offsets = window_hashes(padded, width)[
        concat_ranges(starts[:-1], counts)
    ], lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_run_start = run_start_mask(hashes)
    is_run_start[offsets[:-1][counts > 0]] = True
    run_starts = np.flatnonzero(is_run_start)
    hashes, weights = hashes[run_starts], np.diff(
        run_starts, append=len(is_run_start)
    ).astype(np.float64)
    bounds = pairwise(np.searchsorted(run_starts, offsets).tolist())
    return [Shingles(hashes[start:end], weights[start:end]) for start, end in bounds]


def compute_signatures(
    shingle_sets: Sequence[Shingles], n_registers: int
) -> np.ndarray:
    """Return one signature row per set. The per-register collision probability of two sets equals their similarity."""
    batches = (
        shingle_sets[start : start + _SETS_PER_BATCH]
        for start in range(0, len(shingle_sets), _SETS_PER_BATCH)
    )
    return np.concatenate([_fill_registers(batch, n_registers) for batch in batches])


def _fill_registers(shingle_sets: Sequence[Shingles], n_registers: int) -> np.ndarray:
    """Simulate each shingle's arrivals at random registers as a Poisson process with its weight as the rate.

    Each register stores the shingle with the minimum arrival time. A shingle is dropped once its time reaches the
    largest of its set's register minima, so a text costs about one arrival per shingle instead of one per shingle
    and register.
    """
    shingles, rates, set_ids = _flatten(shingle_sets)
    min_times = np.full(len(shingle_sets) * n_registers, np.inf)
    signatures = np.zeros(len(shingle_sets) * n_registers, np.uint64)
    last_times, n_draws = np.zeros(len(shingles)), 0
    while len(shingles):
        draw_indices = np.arange(n_draws, n_draws + 1 + n_draws // 3, dtype=np.uint64)
        random_bits = mix64(shingles + draw_indices[:, None] * GOLDEN_GAMMA)
        wait_times = -np.log(((random_bits >> 32).view(np.int64) + 0.5) / 2**32) / rates
        times = (
            last_times + np.cumsum(wait_times, axis=0)
            if len(draw_indices) > 1
            else last_times + wait_times
        )
        register_ids = (
            set_ids * n_registers
            + ((random_bits & 0xFFFFFFFF).view(np.int64) * n_registers >> 32)
        ).ravel()
        np.minimum.at(min_times, register_ids, times.ravel())
        min_indices = np.flatnonzero(min_times[register_ids] == times.ravel())
        signatures[register_ids[min_indices]] = shingles[min_indices % len(shingles)]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, n_registers).max(axis=1)[set_ids]
        )
        shingles = shingles[active]
        rates = rates[active]
        set_ids = set_ids[active]
        last_times = times[-1][active]
        n_draws += len(draw_indices)
    return signatures.reshape(-1, n_registers)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return an LSH bucket key for each band of each signature, seeded by band index to keep bands distinct."""
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for register in signatures.reshape(len(signatures), n_bands, -1).transpose(2, 0, 1):
        keys = mix64(keys + register)
    return keys.view(np.int64)


def similarity(left: Shingles, right: Shingles) -> float:
    """Return the exact probability Jaccard similarity: the sum over shared i of 1 / sum_j max(x_j / x_i, y_j / y_i)."""
    _, left_indices, right_indices = np.intersect1d(
        left.hashes, right.hashes, assume_unique=True, return_indices=True
    )
    x = left.weights[left_indices]
    y = right.weights[right_indices]
    # After sorting by y / x, the maximum is x_j / x_i for j <= i and y_j / y_i for j > i.
    order = np.argsort(y / x)
    x, y = x[order], y[order]
    prefix_sums = left.weights.sum() - x.sum() + np.cumsum(x)
    suffix_sums = right.weights.sum() - np.cumsum(y)
    return float(np.sum(1 / (prefix_sums / x + suffix_sums / y)))


def similarity_bounds(shingle_sets: Sequence[Shingles]) -> np.ndarray:
    """Return pairwise upper bounds on similarity, which are exact if no shingle repeats.

    The bound is the similarity after merging all shared shingles into one element, so it needs only the fraction
    of each set's weight that the other set covers.
    """
    shingles, weights, set_ids = _flatten(shingle_sets)
    weight_fractions = weights / np.bincount(set_ids, weights)[set_ids]
    order = np.argsort(shingles, kind="stable")
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    order = order[is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    coverage = np.zeros((len(shingle_sets), len(shingle_sets)))
    batch_starts = np.flatnonzero(run_start_mask(columns // _SHINGLES_PER_BATCH))
    for start, end in pairwise([*batch_starts, len(columns)]):
        entries = order[start:end]
        batch_columns = columns[start:end] - columns[start]
        dense = np.zeros((len(shingle_sets), batch_columns[-1] + 1))
        dense[set_ids[entries], batch_columns] = weight_fractions[entries]
        coverage += dense @ np.sign(dense).T
    product = coverage * coverage.T
    return np.divide(
        product, coverage + coverage.T - product, out=product, where=product > 0
    )


def _flatten(
    shingle_sets: Sequence[Shingles],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, weights = zip(*shingle_sets, strict=True)
    return (
        np.concatenate(hashes),
        np.concatenate(weights),
        np.repeat(np.arange(len(shingle_sets)), list(map(len, hashes))),
    )
