"""Helpers for running ``foreachBatch`` handlers with exactly-once semantics per table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.primitives.joins import anti_join_keys
from shoptrail.runtime import cached
from shoptrail.schemas import TableSpec
from shoptrail.sinks import ResultStore, ResultTable
from shoptrail.sinks.changes import partition_values
from shoptrail.sinks.folder import FolderStore, FolderTable, MicroBatch

BatchHandler = Callable[[DataFrame, ResultStore], None]


def start_batches(
    stream: DataFrame,
    target: ResultStore,
    name: str,
    handler: BatchHandler,
    interval: str | None,
    *,
    cache: bool = True,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch's new or updated rows and the target store bound to that batch.

    On restart, Spark replays the unfinished batch. Tables that already committed it skip the write, so a handler
    is idempotent if it writes each table once and reads prior state with ``read_before_batch``. A database
    reapplies the write, so database handlers may only upsert and replace.

    A handler that reads its batch once can disable ``cache``, unless the stream is an aggregate: the state
    store requires every batch to be fully evaluated, even if its writes are skipped.
    """
    if not target.path:
        raise ValueError(
            "a stream into a database needs a folder to keep its progress in"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = (
            replace(target, batch=MicroBatch(name, batch_id))
            if isinstance(target, FolderStore)
            else target
        )
        if not cache:
            handler(batch, store)
            return
        with cached(batch):
            if batch.count():
                handler(batch, store)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{target.path}/_checkpoints/{name}"
    ).start()


def start_upserts(
    totals: DataFrame, target: ResultStore, spec: TableSpec, interval: str | None
) -> StreamingQuery:
    """Materialize a streaming aggregate in a table by upserting the rows that each batch changes."""
    return start_batches(
        totals,
        target,
        spec.name,
        lambda batch, store: upsert(store.table(spec), batch),
        interval,
    )


def upsert(table: ResultTable, df: DataFrame) -> None:
    """Upsert new rows and increased totals without rewriting other rows. The table must merge totals by ``max``."""
    if isinstance(table, FolderTable):
        table.add_counts(df)
    else:
        table.upsert(df)


def with_optional_watermark(
    stream: DataFrame, time_col: str, max_lateness: str | None
) -> DataFrame:
    """Add a watermark if ``max_lateness`` is set, e.g. ``"2 days"``. Without one, late rows are never dropped."""
    return stream.withWatermark(time_col, max_lateness) if max_lateness else stream


def update_top_k(
    table: ResultTable,
    changed: DataFrame,
    key_cols: Sequence[str],
    rank_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Update a top-k table from the totals that a batch changed.

    Totals never decrease, so only the previous top-k rows and the changed rows need to be ranked.
    """
    days = partition_values(changed, F.col(table.spec.partition_by))
    unchanged = anti_join_keys(table.read(days), changed, key_cols).select(
        *changed.columns
    )
    table.replace(rank_fn(unchanged.unionByName(changed)), days)


def get_surrounding_days(
    df: DataFrame, time_col: Column | str, before: int, after: int
) -> list[str | None]:
    """Return the distinct dates in ``time_col``, plus the ``before`` preceding and ``after`` following days of each."""
    day_offsets = df.select(
        F.to_date(time_col).alias("day"),
        F.explode(F.sequence(F.lit(-before), F.lit(after))).alias("shift"),
    )
    return partition_values(day_offsets, F.date_add("day", "shift"))
