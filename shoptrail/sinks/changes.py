"""Compute deltas and affected partitions for incremental table updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.schemas import TableSpec


def aggregate_deltas(deltas: DataFrame, spec: TableSpec) -> DataFrame:
    """Aggregate deltas per key using the table's merge functions, dropping keys whose sums all net to zero."""
    agg_funcs = {
        name: spec.merge.get(name, "sum")
        for name in spec.columns
        if name not in spec.key
    }
    if not agg_funcs:
        return deltas.select(*spec.columns).distinct()
    return (
        deltas.groupBy(*spec.key)
        .agg(
            *(F.expr(f"{func}({name})").alias(name) for name, func in agg_funcs.items())
        )
        .filter(
            " or ".join(
                f"{name} != 0" for name, func in agg_funcs.items() if func == "sum"
            )
            or "true"
        )
        .select(*spec.columns)
    )


def compute_deltas(old_df: DataFrame, new_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the deltas from ``old_df`` to ``new_df`` for an additive table. Unchanged rows are omitted."""
    negated_df = spec.conform(old_df).withColumns(
        {name: -F.col(name) for name in spec.columns if name not in spec.key}
    )
    return aggregate_deltas(spec.conform(new_df).union(negated_df), spec)


def partition_values(df: DataFrame, partition_col: Column) -> list[str | None]:
    """Collect the distinct partition values as strings. The result is bounded by the number of dates or task ids."""
    return [
        row[0] for row in df.select(partition_col.cast("string")).distinct().collect()
    ]
