"""Spark session configuration, scratch storage and materialization of intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shoptrail.filesystem import FileSystem

# Applied to every session: correct results depend on the first setting, and skew handling on the second.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike the INT96 default, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Loops and micro-batches rerun the same plans; these two settings keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SMALL_SPLIT_BYTES = 16 << 20

# Scratch path of each DataFrame returned by materialize() in this process.
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_intermediates: ContextVar[list[DataFrame]] = ContextVar("intermediates")
# Per session: the reference count of active small_splits() contexts and the original split size to restore.
_split_size_overrides: dict[SparkSession, tuple[int, str]] = {}
_split_lock = Lock()


def build_session(
    app_name: str = "shoptrail",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session with the library's settings. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {}), **REQUIRED_SETTINGS}
    ).getOrCreate()


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`REQUIRED_SETTINGS` to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, a proxy for the data volume it was configured for."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit each task's file input to :data:`SMALL_SPLIT_BYTES`, or one Parquet row group.

    Use this for tasks that sort their entire input, since rows are many times larger in memory than on disk. The
    original split size is restored when the session's last active context exits, across all threads.
    """
    with _split_lock:
        ref_count, original_size = _split_size_overrides.get(spark) or (
            0,
            spark.conf.get(SPLIT_SETTING),
        )
        spark.conf.set(
            SPLIT_SETTING, str(min(_parse_size_bytes(original_size), SMALL_SPLIT_BYTES))
        )
        _split_size_overrides[spark] = ref_count + 1, original_size
    try:
        yield
    finally:
        with _split_lock:
            if ref_count := _split_size_overrides.pop(spark)[0] - 1:
                _split_size_overrides[spark] = ref_count, original_size
            else:
                spark.conf.set(SPLIT_SETTING, original_size)


def _parse_size_bytes(size: str) -> int:
    """Parse a Spark size string, such as ``128MB``, into bytes."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="shoptrail-")
        sc.setCheckpointDir(root)
    return f"{root.rstrip('/')}/shoptrail-{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table and return a DataFrame that reads it back.

    This truncates lineage and tolerates executor loss. Unlike ``checkpoint()``, it also gives the planner
    the actual data size, so estimation errors do not compound across iterative self-joins.
    The table is deleted by :func:`release_scratch_tables`, or otherwise when the application exits.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, "stage")
    frame.write.parquet(path)
    FileSystem(spark, path).remove_at_exit(path)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    _scratch_tables[materialized_df] = path
    _intermediates.get([]).append(materialized_df)
    return materialized_df


def release_scratch_tables(*frames: DataFrame) -> None:
    """Delete the scratch tables backing DataFrames from :func:`materialize`. They must not be read afterwards.

    Other DataFrames are ignored, so a loop can safely start from its caller's input.
    """
    for frame in frames:
        if path := _scratch_tables.pop(frame, None):
            FileSystem(frame.sparkSession, path).remove(path)


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """:func:`materialize` the result of ``build``, then delete the intermediate scratch tables it created."""
    token = _intermediates.set(intermediates := [])
    try:
        frame = build()
    finally:
        _intermediates.reset(token)
    result = materialize(frame)
    release_scratch_tables(*intermediates)
    return result


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """:func:`materialize` ``frame`` and compute the aggregates in ``metrics`` in the same pass."""
    observation = Observation()
    observed = frame.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed), observation.get


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle.

    Waits for all of them, then returns their results or raises the first error.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
