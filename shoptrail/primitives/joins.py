"""Skew-tolerant equi-joins, as-of joins and time-range joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.numbers import MICROS_PER_SECOND, period_index
from shoptrail.primitives.sequences import time_slice
from shoptrail.primitives.skew import HeavyKeys, count_duplicates, unit_count

NUM_SALTS = 1_024
# Salting a key only replicates its single lookup row, so the threshold can be low.
SALT_FROM_ROWS = 20_000
MAX_BROADCAST_KEYS = 1_000_000
MAX_PUSHDOWN_KEYS = 1_000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows that may have hot keys to an aggregate with one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle.
    An aggregate on the join key is already partitioned by that key and is not reshuffled, which would leave
    each hot key in a single task. Rebalancing the lookup restores the shuffle, and provides runtime size
    statistics so Spark can switch to a broadcast join when the lookup is small.
    """
    return rows.join(
        lookup.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Join like :func:`lookup_join`, but salt hot keys. Use for raw rows that cannot be pre-aggregated.

    AQE detects skew by byte size, so it misses duplicate rows that compress well. Hot keys are instead detected by
    row count, unless passed as ``heavy``. Their rows are salted across tasks, each with a copy of the lookup row.
    """
    heavy = heavy or HeavyKeys.find(rows, F.xxhash64(*on), SALT_FROM_ROWS)
    if not heavy.values:
        return rows.join(lookup, list(on), how)
    # Align the join key types, because equal numbers of different types hash differently.
    lookup = lookup.withColumns(
        {name: F.col(name).cast(rows.schema[name].dataType) for name in on}
    )
    salt_count = F.when(heavy.is_heavy, NUM_SALTS).otherwise(1)
    salted_rows = rows.withColumn("_salt", F.spark_partition_id() % salt_count)
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_rows.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def semi_join_keys(
    table_df: DataFrame, include_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of a stored table whose key is in ``include_df``, which is usually much smaller.

    The keys are counted first. Small key sets are pushed down to the scan to skip row groups, and up to a million
    keys are broadcast. Neither case shuffles unmatched rows. Counting is skipped if the table has no input files.
    """
    if not table_df.inputFiles():
        return table_df.join(include_df.select(*key_cols), list(key_cols), "left_semi")
    keys = include_df.select(*key_cols).distinct()
    if len(collected_keys := keys.take(MAX_PUSHDOWN_KEYS + 1)) <= MAX_PUSHDOWN_KEYS:
        table_df = table_df.filter(
            F.col(key_cols[0]).isin({row[0] for row in collected_keys})
        )
    elif keys.count() > MAX_BROADCAST_KEYS:
        return salted_join(table_df, keys, key_cols, "left_semi")
    return table_df.join(F.broadcast(keys), list(key_cols), "left_semi")


def anti_join_keys(
    rows: DataFrame, exclude_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``exclude_df``, using null-safe equality."""
    keys = exclude_df.select(
        *(F.col(name).alias(f"_unwanted_{name}") for name in key_cols)
    )
    return rows.join(
        keys,
        [F.col(name).eqNullSafe(F.col(f"_unwanted_{name}")) for name in key_cols],
        "left_anti",
    )


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    value_col: str,
    heavy: HeavyKeys,
    *,
    smallest_wins: bool = False,
) -> DataFrame:
    """Add ``value_col`` from the latest event with the same key at or before each row's time, or null if none.

    Event values must not be null. Timestamp ties resolve to the largest value, or the smallest if ``smallest_wins``
    is set. Each output row represents ``copies`` identical input rows.
    """
    rows = rows.withColumn("_is_row", F.lit(True))
    events = events.select(
        *key_cols, time_col, value_col, F.lit(False).alias("_is_row")
    )
    tiebreak_agg, tiebreak_order = (
        (F.min(value_col), F.desc(value_col))
        if smallest_wins
        else (F.max(value_col), F.asc(value_col))
    )

    def forward_fill(combined: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.asc_nulls_first(time_col), "_is_row", tiebreak_order
        )
        latest = F.last(value_col, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            combined.withColumn(value_col, latest)
            .filter("_is_row")
            .drop("_is_row", "_slice")
        )

    def join_regular_keys(rows: DataFrame, events: DataFrame) -> DataFrame:
        return forward_fill(
            rows.withColumn("copies", unit_count()).unionByName(
                events, allowMissingColumns=True
            ),
            *key_cols,
        )

    def join_hot_keys(rows: DataFrame, events: DataFrame) -> DataFrame:
        deduped_events = events.groupBy(*key_cols, time_col, "_is_row").agg(
            tiebreak_agg.alias(value_col)
        )
        combined = (
            count_duplicates(rows)
            .unionByName(deduped_events, allowMissingColumns=True)
            .withColumn("_slice", time_slice(time_col))
        )
        # Seed each time slice with the last value from earlier slices so it can be sorted independently.
        earlier_slices = (
            Window.partitionBy(*key_cols)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        seed_values = (
            combined.groupBy(*key_cols, "_slice")
            .agg(
                F.max_by(value_col, F.when(~F.col("_is_row"), F.col(time_col))).alias(
                    value_col
                )
            )
            .withColumn(
                value_col, F.last(value_col, ignorenulls=True).over(earlier_slices)
            )
        )
        return forward_fill(
            combined.unionByName(seed_values, allowMissingColumns=True),
            *key_cols,
            "_slice",
        )

    return heavy.route(rows, events, whole=join_regular_keys, split=join_hot_keys)


def flag_followed_within(
    rows: DataFrame,
    events: DataFrame,
    key_cols: Sequence[str],
    row_time_col: str,
    event_time_col: str,
    seconds: int,
) -> DataFrame:
    """Add ``followed``: whether the key has an event between the row's time and ``seconds`` later, inclusive.

    Avoids joining rows to individual events. Time is bucketed into periods of length ``seconds``, so each range
    covers the end of the row's period and the start of the next. Only two timestamps need checking: the last
    event in the row's period and the first event in the next.
    """
    event_micros = F.unix_micros(event_time_col)
    period = period_index(event_time_col, seconds)

    def build_entry(
        index: Column, current_time: Column | None, next_time: Column | None
    ) -> Column:
        return F.struct(
            index.alias("_period"),
            F.lit(current_time).alias("_own"),
            F.lit(next_time).alias("_next"),
        )

    boundary_events = (
        events.select(
            *key_cols,
            F.inline(
                F.array(
                    build_entry(period, event_micros, None),
                    build_entry(period - 1, None, event_micros),
                )
            ),
        )
        .groupBy(*key_cols, "_period")
        .agg(F.max("_own").alias("_own"), F.min("_next").alias("_next"))
    )
    start_micros = F.unix_micros(row_time_col)
    is_followed = (F.col("_own") >= start_micros) | (
        F.col("_next") <= start_micros + seconds * MICROS_PER_SECOND
    )
    bucketed_rows = rows.withColumn("_period", period_index(row_time_col, seconds))
    return lookup_join(
        bucketed_rows, boundary_events, [*key_cols, "_period"], "left"
    ).select(*rows.columns, F.coalesce(is_followed, F.lit(False)).alias("followed"))
