"""Tests for sources and result stores. Database tests use an in-memory Derby instance in the test JVM."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from shoptrail import Database, DatabaseStore, ShopTables
from shoptrail.filesystem import FileSystem
from shoptrail.jobs import results
from shoptrail.jobs.publishing import publish_to_catalog, publish_to_database
from shoptrail.jobs.reports import run_session_report
from shoptrail.runtime import (
    materialize,
    materialize_with_cleanup,
    release_scratch_tables,
    run_concurrently,
    scratch_path,
)
from shoptrail.schemas import TASKS, USERS, SchemaError, TableSpec
from shoptrail.sinks.folder import MicroBatch, WriteConflictError
from shoptrail.sources.tables import read_table
from tests.support import assert_matches_sql, make_df, collect_sorted

NOTES = TableSpec(
    "note", "task_id bigint, rank int, text string", partition_by="task_id"
)
COUNTS = TableSpec(
    "tally",
    "day string, place string, total bigint",
    key=("day", "place"),
    partition_by="day",
)


@pytest.fixture(params=["folder", "database"])
def target(request, spark, store, database):
    return store if request.param == "folder" else DatabaseStore(spark, database)


def test_replace_overwrites_only_given_partitions_even_without_new_rows(spark, target):
    table = target.table(NOTES)
    assert collect_sorted(table.read()) == []
    table.replace(
        make_df(spark, NOTES, [(1, 1, "old"), (2, 1, None), (3, 1, "old")]), [1, 2, 3]
    )
    table.replace(make_df(spark, NOTES, [(1, 2, "新")]), [1, 3])
    assert collect_sorted(table.read()) == [(1, 2, "新"), (2, 1, None)]
    assert collect_sorted(table.read([2, 3])) == [(2, 1, None)]


def test_failed_write_preserves_existing_rows(spark, target):
    table = target.table(NOTES)
    table.replace(make_df(spark, NOTES, [(1, 1, "kept")]), [1])
    text = F.when(F.col("id") == 3, F.raise_error("stopped by the test")).otherwise(
        "new"
    )
    failing_df = spark.range(4).select(
        F.lit(1).alias("task_id"), F.col("id").alias("rank"), text.alias("text")
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped by the test"):
        table.replace(failing_df, [1])
    assert collect_sorted(table.read()) == [(1, 1, "kept")]


def test_staged_rows_are_deduplicated_after_task_retry(spark, database, monkeypatch):
    original_append = Database.append
    attempt_counts = iter([2])

    def append_with_one_retry(self, rows, table):
        for _ in range(1 if rows.isEmpty() else next(attempt_counts, 1)):
            original_append(self, rows, table)

    monkeypatch.setattr(Database, "append", append_with_one_retry)
    table = DatabaseStore(spark, database).table(NOTES)
    table.replace(make_df(spark, NOTES, [(1, 1, "once")]), [1])
    assert collect_sorted(table.read()) == [(1, 1, "once")]


@pytest.mark.parametrize(
    "columns",
    [
        'taskid BIGINT, "1st" INT, remark VARCHAR(20)',
        "text VARCHAR(20), rank INT, task_id BIGINT",
    ],
    ids=["by position", "by name"],
)
def test_writes_to_externally_created_table(spark, database, columns):
    database.transact(spark, f"CREATE TABLE note ({columns})")
    table = DatabaseStore(spark, database).table(NOTES)
    table.replace(make_df(spark, NOTES, [(1, 5, "old"), (2, 6, None)]), [1, 2])
    table.replace(make_df(spark, NOTES, [(1, 7, "new")]), [1])
    assert collect_sorted(table.read()) == [(1, 7, "new"), (2, 6, None)]


def test_rejects_table_with_conflicting_column_names_and_positions(spark, database):
    database.transact(
        spark, "CREATE TABLE note (rank INT, task_id BIGINT, remark VARCHAR(20))"
    )
    with pytest.raises(SchemaError, match="text"):
        DatabaseStore(spark, database).table(NOTES).replace(
            make_df(spark, NOTES, [(1, 1, "a")]), [1]
        )


def test_session_report_uses_database_as_source_and_sink(spark, database, awkward_dir):
    database.append(ShopTables.in_folder(spark, awkward_dir).tasks, TASKS.name)
    tables = ShopTables.in_folder(spark, awkward_dir, task=database)
    db_store = DatabaseStore(spark, database)
    for task_id in (1, 2):
        run_session_report(task_id, tables, db_store)
    assert_matches_sql(
        db_store.table(results.SESSION_STATS).read(), "session_report", awkward_dir
    )
    assert_matches_sql(
        db_store.table(results.SESSION_DETAIL).read([2]),
        "sampled_session_detail",
        awkward_dir,
    )


def test_concurrent_writes_to_different_partitions_succeed(spark, store):
    run_concurrently(
        spark,
        *(
            partial(
                store.table(NOTES).replace, make_df(spark, NOTES, [(n, 1, "")]), [n]
            )
            for n in range(6)
        ),
    )
    assert collect_sorted(store.table(NOTES).read(), "task_id") == [
        (n,) for n in range(6)
    ]


def test_create_if_absent_succeeds_for_exactly_one_concurrent_writer(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    for trial in range(25):
        path = str(tmp_path / f"race-{trial}")
        created = run_concurrently(
            spark,
            *(partial(fs.create_if_absent, path, str(writer)) for writer in range(8)),
        )
        assert created.count(True) == 1 and fs.read_text(path) == str(
            created.index(True)
        )
    assert len(list(tmp_path.iterdir())) == 25


def test_swap_matches_null_keys_and_rewrites_only_affected_partitions(spark, store):
    table = store.table(COUNTS)
    table.append(
        make_df(
            spark, COUNTS, [("2025-03-01", "a", 1), (None, None, 1), (None, "a", 1)]
        )
    )
    unaffected_files = table.read(["2025-03-01"]).inputFiles()
    updates_df = make_df(spark, COUNTS, [(None, None, 5)])
    table.swap(updates_df, updates_df)
    table.add_counts(make_df(spark, COUNTS, [(None, None, 2), (None, "a", -1)]))
    assert collect_sorted(table.read()) == [(None, None, 7), ("2025-03-01", "a", 1)]
    assert table.read(["2025-03-01"]).inputFiles() == unaffected_files


def test_swap_raises_write_conflict_on_concurrent_append(spark, store, monkeypatch):
    table = store.table(COUNTS)
    row_df = make_df(spark, COUNTS, [("2025-03-01", "a", 1)])
    table.append(row_df)
    original_write = table._write

    def write_with_concurrent_append(rows):
        store.table(COUNTS).append(row_df.withColumn("place", F.lit("b")))
        return original_write(rows)

    monkeypatch.setattr(table, "_write", write_with_concurrent_append)
    with pytest.raises(WriteConflictError):
        table.swap(row_df, row_df.withColumn("total", F.lit(5)))
    assert collect_sorted(table.read(), "place", "total") == [("a", 1), ("b", 1)]


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, store):
    store.table(NOTES).append(make_df(spark, NOTES, [(1, 1, "a")]))
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(store.table(NOTES).path)


def test_micro_batch_is_committed_exactly_once(spark, store):
    delta_df = make_df(spark, COUNTS, [("2025-03-01", "a", 1)])
    for batch_id in (0, 1, 1):
        table = replace(store, batch=MicroBatch("clicks", batch_id)).table(COUNTS)
        table.add_counts(delta_df)
    assert collect_sorted(table.read(), "total") == [(2,)]
    assert collect_sorted(table.read_before_batch(), "total") == [(1,)]
    for invalid_batch in (MicroBatch("clicks", 0), MicroBatch("views", 2)):
        with pytest.raises(RuntimeError, match="cannot take"):
            replace(store, batch=invalid_batch).table(COUNTS).add_counts(delta_df)


def test_counts_are_written_as_deltas_until_compaction_threshold(
    spark, store, monkeypatch
):
    monkeypatch.setattr("shoptrail.sinks.folder.CHANGES_PER_COMPACTION", 3)
    deltas = [[("d", "a", 1), ("d", "b", 1)], [("d", "a", -1)], [("d", "b", 4)]]
    snapshots = []
    for batch_id, rows in enumerate(deltas):
        table = replace(store, batch=MicroBatch("clicks", batch_id)).table(COUNTS)
        table.add_counts(make_df(spark, COUNTS, rows))
        snapshots.append(
            (
                collect_sorted(table.read(), "place", "total"),
                len(table.outdated_folders()),
            )
        )
    assert snapshots == [([("a", 1), ("b", 1)], 0), ([("b", 1)], 0), ([("b", 5)], 3)]
    assert collect_sorted(table.read_before_batch(), "place", "total") == [("b", 1)]


def test_compaction_preserves_rows_and_marks_old_folders_outdated(spark, store):
    table = store.table(COUNTS)
    for place in "ab":
        table.append(make_df(spark, COUNTS, [("2025-03-01", place, 1)]))
    assert table.outdated_folders() == []
    table.compact()
    assert collect_sorted(table.read(), "place") == [("a",), ("b",)]
    assert len(table.read().inputFiles()) == 1
    assert [Path(folder).is_dir() for folder in table.outdated_folders()] == [
        True,
        True,
    ]


def test_only_replaced_partition_of_multi_partition_write_is_outdated(spark, store):
    table = store.table(COUNTS)
    table.append(
        make_df(spark, COUNTS, [("2025-03-01", "a", 1), ("2025-03-02", "a", 1)])
    )
    (replaced_dir,) = Path(table.path).rglob("*=2025-03-01")
    table.replace(make_df(spark, COUNTS, [("2025-03-01", "b", 1)]))
    assert table.outdated_folders() == [str(replaced_dir)]


def test_compaction_preserves_concurrent_append(spark, store, monkeypatch):
    def append_row(place: str) -> None:
        store.table(COUNTS).append(make_df(spark, COUNTS, [("2025-03-01", place, 1)]))

    append_row("a")
    append_row("b")
    table = store.open(COUNTS.name)
    original_write = table._write

    def write_with_concurrent_append(rows):
        append_row("c")
        return original_write(rows)

    monkeypatch.setattr(table, "_write", write_with_concurrent_append)
    table.compact()
    assert collect_sorted(table.read(), "place") == [("a",), ("b",), ("c",)]


def test_concurrent_compactions_preserve_counts(spark, store, monkeypatch):
    monkeypatch.setattr("shoptrail.sinks.folder.CHANGES_PER_COMPACTION", 2)
    table = store.table(COUNTS)
    delta_df = make_df(spark, COUNTS, [("2025-03-01", "a", 1)])
    table.add_counts(delta_df)
    original_write = table._write

    def write_with_concurrent_compaction(rows):
        store.table(COUNTS).compact()
        return original_write(rows)

    monkeypatch.setattr(table, "_write", write_with_concurrent_compaction)
    table.add_counts(delta_df)
    assert collect_sorted(table.read(), "total") == [(2,)]


def test_publish_to_database_supports_partition_and_full_refresh(
    spark, store, database
):
    table = store.table(COUNTS)
    db_store = DatabaseStore(spark, database)
    table.add_counts(
        make_df(spark, COUNTS, [("2025-03-01", "a", 1), ("2025-03-02", None, 1)])
    )
    publish_to_database(table, db_store)
    table.add_counts(
        make_df(spark, COUNTS, [("2025-03-01", "a", -1), ("2025-03-02", None, 4)])
    )
    publish_to_database(table, db_store, ["2025-03-01"])
    assert collect_sorted(db_store.table(COUNTS).read()) == [("2025-03-02", None, 1)]
    publish_to_database(table, db_store)
    assert collect_sorted(db_store.table(COUNTS).read()) == [("2025-03-02", None, 5)]
    with pytest.raises(ValueError, match="isoformat"):
        publish_to_database(table, db_store, ["not a day"])


def test_catalog_table_shows_published_version_and_retains_old_files(
    spark, store, namespace
):
    table = store.table(NOTES)
    table.append(make_df(spark, NOTES, [(1, 1, "a"), (2, 1, "b"), (None, 1, "c")]))
    original_files = table.read().inputFiles()
    publish_to_catalog(table, namespace)
    table.replace(make_df(spark, NOTES, [(1, 2, "d"), (3, 1, "e")]), [2])
    assert collect_sorted(spark.table(f"{namespace}.note"), "text") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    publish_to_catalog(table, namespace)
    assert collect_sorted(
        spark.table(f"{namespace}.note"), *NOTES.columns
    ) == collect_sorted(table.read())
    assert spark.read.parquet(*original_files).count() == 3


def test_published_count_table_contains_totals_not_deltas(spark, store, namespace):
    table = store.table(replace(COUNTS, partition_by=None))
    for _ in range(2):
        table.add_counts(make_df(spark, COUNTS, [("2025-03-01", "a", 1)]))
    publish_to_catalog(table, namespace)
    assert collect_sorted(spark.table(f"{namespace}.tally")) == [("2025-03-01", "a", 2)]


def test_publish_to_catalog_does_not_overwrite_unrelated_table(spark, store, namespace):
    spark.range(1).write.saveAsTable(f"{namespace}.note")
    with pytest.raises(ValueError, match="exists already"):
        publish_to_catalog(store.table(NOTES), namespace)


def test_catalog_tables_are_read_by_column_name(spark):
    users_df = make_df(spark, USERS, [(1, "ann", "Ann", 30, "cook", "Oslo", "female")])
    users_df.select(
        F.lit(0).alias("extra"), *reversed(USERS.columns)
    ).createOrReplaceGlobalTempView("user_info")
    assert collect_sorted(
        ShopTables.in_catalog(spark, "global_temp").users
    ) == collect_sorted(users_df)


def test_rejects_source_with_missing_column(spark, tmp_path):
    USERS.empty(spark).drop("sex").write.parquet(str(tmp_path / "users"))
    with pytest.raises(SchemaError, match="user_info lacks the column.*sex"):
        read_table(spark, USERS, str(tmp_path / "users"))


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = scratch_path(spark, "test")
    second_path = scratch_path(spark, "test")
    assert first_path != second_path
    assert first_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_release_deletes_only_tables_materialized_by_current_run(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    dfs = spark.read.parquet(str(tmp_path / "given")), materialize(spark.range(3))
    files = [Path(df.inputFiles()[0].removeprefix("file://")) for df in dfs]
    release_scratch_tables(*dfs)
    assert [file.exists() for file in files] == [True, False]


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    input_df = materialize(spark.range(3))
    intermediate_files = []

    def build():
        intermediate_df = materialize(input_df.filter("id > 0"))
        intermediate_files.extend(
            Path(file.removeprefix("file://")) for file in intermediate_df.inputFiles()
        )
        return intermediate_df

    assert (
        collect_sorted(materialize_with_cleanup(build)) == [(1,), (2,)]
        and input_df.count() == 3
    )
    assert intermediate_files and not any(file.exists() for file in intermediate_files)
