"""Test rows per task when writing a table partitioned by day. Each task writes one file per day."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail import FolderStore, runtime
from shoptrail.jobs import loading
from shoptrail.operators.actions import normalize_actions
from shoptrail.schemas import ACTION_LOG, TableSpec
from tests.support import make_df, collect_sorted

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def count_rows_per_file(df: DataFrame) -> list[int]:
    return [
        row_count for _, row_count in df.groupBy(F.input_file_name()).count().collect()
    ]


def test_large_input_file_is_split_into_smaller_output_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    source_df = session.range(6_000_000, numPartitions=1).selectExpr(
        "1 AS day", "xxhash64(id) AS value"
    )
    source_df.write.option("parquet.block.size", 1 << 20).parquet(
        str(tmp_path / "source")
    )
    spec = TableSpec(
        "values", "day int, value bigint", partition_by="day", gather=False
    )
    table = FolderStore(session, str(tmp_path / "results")).table(spec)
    table.replace(session.read.parquet(str(tmp_path / "source")))
    row_counts = count_rows_per_file(table.read())
    assert sum(row_counts) == 6_000_000 and max(row_counts) < 2_500_000


def test_unsplittable_log_is_repartitioned(spark, store, monkeypatch):
    monkeypatch.setattr(loading, "MAX_ROWS_IN_PLACE", 1_000)
    monkeypatch.setattr(loading, "ROWS_PER_SORT", 500)
    actions_df = make_df(
        spark,
        ACTION_LOG,
        [{"date": "2025-03-01", "page_id": page} for page in range(2_000)],
    ).coalesce(1)
    loading.store_typed_actions(actions_df, store)
    stored_df = store.table(loading.TYPED_ACTIONS).read()
    assert collect_sorted(stored_df) == collect_sorted(normalize_actions(actions_df))
    assert max(count_rows_per_file(stored_df)) < 1_000


@pytest.mark.parametrize(
    ("own", "inside"),
    [("1GB", 16 << 20), ("2m", 2 << 20), ("4096b", 4_096), ("4096", 4_096)],
)
def test_split_size_is_restored_after_last_overlapping_write(spark, own, inside):
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, own)
    with runtime.small_splits(session):
        with pytest.raises(OSError), runtime.small_splits(session):
            raise OSError
        assert session.conf.get(MAX_PARTITION_BYTES_KEY) == str(inside)
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == own
