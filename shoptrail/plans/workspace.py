"""Shared setup for the predefined queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shoptrail.runtime import scratch_path
from shoptrail.sinks.folder import FolderStore
from shoptrail.sources.tables import ShopTables


def open_workspace(
    spark: SparkSession, data_dir: str
) -> tuple[ShopTables, FolderStore]:
    """Return the source tables in ``data_dir`` and a new, empty result store."""
    return ShopTables.in_folder(spark, data_dir), FolderStore(
        spark, scratch_path(spark, "results")
    )
