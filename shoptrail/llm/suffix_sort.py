"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

Only suffixes whose position is in the cover are ranked up front. The others are sorted one bucket at a time by
their first ``PERIOD`` bytes, with ties broken by a single rank comparison. Memory use is about one rank per seven
bytes plus one bucket of keys, and the comparison cost does not depend on the length of a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shoptrail.llm.arrays import run_start_mask

# A minimum difference cover modulo 64: every residue is the difference of two of these values.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

BUCKET_SUFFIXES = 1 << 14
# Suffixes with a common prefix of this many bytes always share a bucket.
BUCKET_KEY_BYTES = 8

_RESIDUES = np.arange(PERIOD)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, _RESIDUES)
_SHIFT_IN_COVER = np.isin((_RESIDUES[:, None] + _RESIDUES) % PERIOD, DIFFERENCE_COVER)
# For each pair of residues, the smallest shift that moves both into the cover.
_COMMON_SHIFT = (_SHIFT_IN_COVER[:, None, :] & _SHIFT_IN_COVER[None, :, :]).argmax(
    axis=2
)


class SuffixSorter:
    """Sorts the suffixes of a text, each identified by its start position."""

    def __init__(self, text: bytes, bucket_size: int = BUCKET_SUFFIXES) -> None:
        self._bucket_suffixes = bucket_size
        padded = text + bytes(PERIOD)
        self._prefixes = np.ndarray(len(text), f"S{PERIOD}", padded, strides=1)
        self._bucket_keys = np.ndarray(
            len(text), f">u{BUCKET_KEY_BYTES}", padded, strides=1
        )
        sample = (np.arange(0, len(padded), PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
        # Ranks decrease from 0 past the end of the text, so a suffix sorts before any suffix it is a prefix of.
        self._ranks = len(text) - sample
        self._rank_sample(sample[sample < len(text)])

    def sorted_buckets(self, suffixes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given positions, one bucket at a time."""
        for bucket, is_run_start in self._buckets_by_prefix(suffixes):
            self._break_ties(bucket, is_run_start)
            yield bucket

    def _buckets_by_prefix(
        self, suffixes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each bucket sorted by the first ``PERIOD`` bytes, with a mask of where equal-prefix runs start."""
        if not len(suffixes):
            return
        keys = self._bucket_keys[suffixes].astype(np.uint64)
        stride = max(self._bucket_suffixes // 64, 1)
        splitters = np.unique(
            np.sort(keys[::stride])[:: self._bucket_suffixes // stride]
        )
        bucket_ids = np.searchsorted(splitters, keys, side="right").astype(
            np.min_scalar_type(len(splitters))
        )
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)).tolist():
            bucket = suffixes[bucket_ids == bucket_id]
            prefixes = self._prefixes[bucket]
            order = np.argsort(prefixes, kind="stable")
            yield bucket[order], run_start_mask(prefixes[order])

    def _rank_sample(self, sample: np.ndarray) -> None:
        """Rank the cover's suffixes by prefix doubling. Shifting by a multiple of the period stays in the cover."""
        if not len(sample):
            return
        sample, is_run_start = map(
            np.concatenate, zip(*self._buckets_by_prefix(sample), strict=True)
        )
        indices, step = np.arange(len(sample)), PERIOD
        while len(indices):
            self._ranks[_sample_index(sample[indices])] = (
                np.maximum.accumulate(indices * is_run_start) + 1
            )
            indices, is_run_start = _filter_unresolved_ties(indices, is_run_start)
            next_ranks = self._ranks[_sample_index(sample[indices] + step)]
            is_run_start = _reorder(
                sample, indices, (np.cumsum(is_run_start) << 32) + next_ranks
            )
            step *= 2

    def _break_ties(self, bucket: np.ndarray, is_run_start: np.ndarray) -> None:
        """Quicksort all runs of equal prefixes at once, comparing each suffix with its run's pivot by rank."""
        indices, is_run_start = _filter_unresolved_ties(
            np.arange(len(bucket)), is_run_start
        )
        while len(indices):
            tied = bucket[indices]
            run_ids = np.cumsum(is_run_start) - 1
            run_bounds = np.flatnonzero(np.append(is_run_start, True))
            pivots = tied[(run_bounds[:-1] + run_bounds[1:]) // 2][run_ids]
            shift = _COMMON_SHIFT[tied & (PERIOD - 1), pivots & (PERIOD - 1)]
            comparison = np.sign(
                self._ranks[_sample_index(tied + shift)]
                - self._ranks[_sample_index(pivots + shift)]
            )
            indices, is_run_start = _filter_unresolved_ties(
                indices, _reorder(bucket, indices, 3 * run_ids + comparison)
            )


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER)
        + _COVER_INDEX[positions & (PERIOD - 1)]
    )


def _filter_unresolved_ties(
    indices: np.ndarray, is_run_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop single-suffix runs, which are already in their final position."""
    is_singleton = is_run_start & np.roll(is_run_start, -1)
    return indices[~is_singleton], is_run_start[~is_singleton]


def _reorder(suffixes: np.ndarray, indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sort the suffixes at ``indices`` in place by ``keys``, and return a mask of where equal-key runs start."""
    order = np.argsort(keys, kind="stable")
    suffixes[indices] = suffixes[indices[order]]
    return run_start_mask(keys[order])
