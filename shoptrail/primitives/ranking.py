"""Top-k and running totals for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP_K_SALTS = 256


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark limits each input partition to ``k`` rows per group before the shuffle, but only for ``k`` up to
    ``windowGroupLimitThreshold``. Above that, a salted first pass applies the limit.
    """

    def keep_top_k(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        return input_df.withColumn(rank, row_number).filter(F.col(rank) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = keep_top_k(df, *group_cols, F.pmod(F.xxhash64(*df.columns), TOP_K_SALTS))
    return keep_top_k(df, *group_cols)


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_cols: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Add ``total_before``: the sum of ``weight`` over all preceding rows in the group.

    Rows are ordered by ``bucket``, which splits a group into moderately sized ranges, and then by ``order_cols``.
    The group-wide window processes only one row per bucket. The group columns and the bucket must not be null.
    """
    df = df.withColumns({"_cell": bucket, "_weight": weight})

    def sum_preceding(*partition_cols: str, order_by: Sequence[Column | str]) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_weight").over(window) - F.col("_weight")

    offsets = (
        df.groupBy(*group_cols, "_cell")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *group_cols,
            "_cell",
            sum_preceding(*group_cols, order_by=["_cell"]).alias("_offset"),
        )
    )
    return (
        df.join(offsets, [*group_cols, "_cell"])
        .withColumn(
            "total_before",
            F.col("_offset") + sum_preceding(*group_cols, "_cell", order_by=order_cols),
        )
        .drop("_cell", "_weight", "_offset")
    )
