"""DataFrame utilities shared by several operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SAMPLE_HASH_RANGE = 1 << 62
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per non-null ``key_col``, keeping the row with the greatest ``content_col``.

    Keys are nearly always unique, so uniqueness is checked on the key column first to avoid shuffling the content.
    """
    keyed_df = df.filter(F.col(key_col).isNotNull())
    if (
        keyed_df.groupBy(key_col)
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1")
        .isEmpty()
    ):
        return keyed_df
    rank_col = unique_column_name(df, "place")
    key_window = Window.partitionBy(key_col).orderBy(
        F.desc(content_col), F.struct("*").cast("string")
    )
    return (
        keyed_df.withColumn(rank_col, F.row_number().over(key_window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def bounded_sample(df: DataFrame, size: int, *key_cols: str) -> DataFrame:
    """Return the ``size`` rows with the smallest hash of ``key_cols``, in hash order, regardless of partitioning.

    The scan filters the input to about twice that many rows, so the final sort stays small on any cluster.
    """
    key_hash = F.pmod(F.xxhash64(*key_cols), F.lit(_SAMPLE_HASH_RANGE))
    fraction = min(1.0, (2 * size + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(key_hash, *df.columns)
        .limit(size)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


@contextmanager
def freeing_shuffles() -> Iterator[None]:
    """Make Spark delete each action's shuffle files on completion instead of waiting for garbage collection.

    Use this for steps that materialize their results, since they never reread their shuffle output.
    """
    conf = SparkSession.active().conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
