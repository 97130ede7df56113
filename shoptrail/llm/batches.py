"""Apply vectorized functions to a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import Any

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.filesystem import FileSystem
from shoptrail.runtime import configure, scratch_path

# Intermediate arrays use tens of bytes per byte of text, so this limit bounds Python worker memory.
BATCH_BYTES = 4 << 20

Columns = Mapping[str, Any]


def configure_session(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size and make this package importable on its executors."""
    configure(spark).conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )
    _ship_package(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each record batch. It must return the columns of ``schema``, keyed by name."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_batches`, but ``func`` iterates over a partition and can keep state between batches."""
    arrow_schema = _ddl_to_arrow_schema(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(columns, arrow_schema).to_batches()
        # Workers are reused across tasks, so avoid holding peak memory while idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = _ddl_to_arrow_schema(df, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(func(group), arrow_schema), schema
    )


def _ddl_to_arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    configure_session(df.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


@cache
def _ship_package(context: SparkContext) -> None:
    spark = SparkSession.active()
    package = __name__.partition(".")[0]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(files(package), package):
            archive.writestr(name, source)
    folder = scratch_path(spark, "code")
    path = f"{folder}/{package}-{uuid.uuid4().hex}.zip"
    fs = FileSystem(spark, folder)
    fs.write_bytes(path, zip_buffer.getvalue())
    fs.remove_at_exit(folder)
    context.addPyFile(fs.qualified(path))


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
