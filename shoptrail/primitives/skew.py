"""Detect heavy keys (too many rows for one task) so that only they use the more expensive skew-handling path."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

HEAVY_ROWS_SETTING = "spark.shoptrail.heavyKeyRows"
DEFAULT_HEAVY_ROWS = 100_000
# Expected sample count for a key at the threshold. High enough that a key twice that size is never missed.
SAMPLED_ROWS_AT_LIMIT = 100
# Caps the heavy key list. Any key excluded by the cap has less than 1/10,000 of the rows.
MAX_HEAVY_KEYS = 10_000


@dataclass(frozen=True, eq=False)
class HeavyKeys:
    """The ``values`` of a ``key`` that have too many rows to sort or collect in a single task.

    They only determine which execution path a row takes. Results do not depend on ``values`` or on
    ``total_rows``, the estimated row count across all keys.
    """

    key: Column
    values: Sequence[Any] = ()
    total_rows: int = 0

    @classmethod
    def find(
        cls, df: DataFrame, key: Column | str, min_rows: int | None = None
    ) -> HeavyKeys:
        """Find keys with roughly ``min_rows`` rows or more (default: ``spark.shoptrail.heavyKeyRows``).

        Scans the key column and shuffles only a small sample of it. Pass ``df`` before applying any
        filter that requires parsing, since Spark does not push a sample below a filter.
        """
        key = F.col(key) if isinstance(key, str) else key
        min_rows = min_rows or int(
            df.sparkSession.conf.get(HEAVY_ROWS_SETTING, str(DEFAULT_HEAVY_ROWS))
        )
        sample_threshold = min(min_rows, SAMPLED_ROWS_AT_LIMIT)
        sample = (
            df.select(key.alias("key"))
            .sample(sample_threshold / min_rows, seed=0)
            .dropna()
        )
        counts = sample.rollup("key").count().filter(F.col("count") >= sample_threshold)
        top_counts = counts.orderBy(F.desc("count")).take(MAX_HEAVY_KEYS + 1)
        values = [value for value, _ in top_counts if value is not None]
        sample_size = next((count for value, count in top_counts if value is None), 0)
        if values:
            logger.info(
                "splitting %d key(s) with about %d rows or more", len(values), min_rows
            )
        return cls(key, values, sample_size * min_rows // sample_threshold)

    @cached_property
    def is_heavy(self) -> Column:
        return self.key.isin(list(self.values))

    @cached_property
    def is_ordinary(self) -> Column:
        return self.key.isNull() | ~self.is_heavy

    def route(
        self,
        *inputs: DataFrame,
        whole: Callable[..., DataFrame],
        split: Callable[..., DataFrame],
    ) -> DataFrame:
        """Apply ``whole`` to rows with non-heavy keys and ``split`` to any with heavy keys, then union the results."""
        if not self.values:
            return whole(*inputs)
        regular_df = whole(*(df.filter(self.is_ordinary) for df in inputs))
        return regular_df.unionByName(
            split(*(df.filter(self.is_heavy) for df in inputs))
        )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows and count occurrences in ``copies``. Partial aggregation merges them before the shuffle."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def unit_count() -> Column:
    """Return a bigint literal 1, the ``copies`` value of a single occurrence."""
    return F.lit(1).cast("bigint")
