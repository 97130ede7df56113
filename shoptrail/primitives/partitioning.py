"""Repartitioning helpers for stages where input size in bytes underestimates the processing cost."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.runtime import shuffle_partitions

EXPANSION_BLOCK = 10_000
ROWS_PER_SORT = 500_000


def expand(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row ``count`` times (at least once), with a 1-based index in ``index_col``.

    Large counts are split into blocks that are distributed across tasks.
    """
    block_start = F.explode(F.sequence(F.lit(1), count, F.lit(EXPANSION_BLOCK)))
    blocks = repartition_for_expansion(
        df.withColumn("_first", block_start), *df.columns, "_first"
    )
    block_end = F.least(F.col("_first") + (EXPANSION_BLOCK - 1), count)
    return blocks.withColumn(
        index_col, F.explode(F.sequence(F.col("_first"), block_end))
    ).drop("_first")


def repartition_for_expansion(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a step that multiplies the row count.

    AQE sizes partitions by their input and would otherwise coalesce them into a few slow tasks.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *partition_cols)


def repartition_for_sort(
    df: DataFrame, total_rows: int, *partition_cols: str
) -> DataFrame:
    """Hash-partition an estimated ``total_rows`` rows so each task sorts at most about :data:`ROWS_PER_SORT`.

    AQE sizes partitions by compressed bytes, which greatly underestimates the memory needed for sorting.
    """
    num_tasks = math.ceil(total_rows / ROWS_PER_SORT)
    return (
        df.repartition(
            max(num_tasks, shuffle_partitions(df.sparkSession)), *partition_cols
        )
        if num_tasks > 1
        else df
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than the cluster has cores. Use before expensive parsing."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
