"""Versioned Parquet result tables with atomic commits.

A plain Parquet overwrite deletes the old rows first, so an interrupted write loses data, and it cannot read from
its own output path. Here every write goes to a new folder, and a small numbered manifest then records which
folders make up the table::

    <table>/_data/write=<id>/<partition column>=<value>/*.parquet
    <table>/_versions/0000000007.json

If a write fails before committing its manifest, the previous version remains current. No data is ever deleted:
:meth:`FolderTable.outdated_folders` lists what a retention policy may remove. The underscore prefixes make a plain
Parquet read fail instead of mixing versions; external tools should use :mod:`shoptrail.jobs.publishing`.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import nullcontext, suppress
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.filesystem import FileSystem
from shoptrail.primitives.joins import anti_join_keys
from shoptrail.runtime import small_splits
from shoptrail.schemas import TableSpec
from shoptrail.sinks.changes import aggregate_deltas, partition_values

logger = logging.getLogger(__name__)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
CHANGES_PER_COMPACTION = 32

# The folders of each partition, oldest first.
PartitionFolders = dict[str, list[str]]


class WriteConflictError(RuntimeError):
    """Raised when a concurrent writer modifies a partition during a rewrite. That writer's commit is preserved."""


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch, identified by its stream name and batch id."""

    stream: str
    number: int


@dataclass(frozen=True)
class FolderStore:
    """A folder of result tables. Micro-batch writes are idempotent: each table commits a given batch only once."""

    spark: SparkSession
    path: str
    batch: MicroBatch | None = None

    def table(self, spec: TableSpec) -> FolderTable:
        return FolderTable(self.spark, f"{self.path}/{spec.name}", spec, self.batch)

    def has(self, name: str) -> bool:
        """Return whether the named table has a committed version."""
        first_version_path = _version_path(f"{self.path}/{name}", 1)
        return FileSystem(self.spark, first_version_path).exists(first_version_path)

    def open(self, name: str) -> FolderTable:
        """Open an existing table using the spec it was created with."""
        path = f"{self.path}/{name}"
        if not self.has(name):
            raise FileNotFoundError(f"there is no table at {path}")
        spec_fields = _TableSnapshot.read(FileSystem(self.spark, path), path, 1).layout
        return FolderTable(self.spark, path, TableSpec(**spec_fields), self.batch)


@dataclass(frozen=True)
class _TableSnapshot:
    """Table metadata at a specific version. Version 0 is the empty table before its first write."""

    number: int = 0
    layout: dict[str, Any] = field(default_factory=dict)
    folders: PartitionFolders = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def read(cls, fs: FileSystem, table_path: str, version: int) -> _TableSnapshot:
        return (
            cls(**json.loads(fs.read_text(_version_path(table_path, version))))
            if version
            else cls()
        )


class FolderTable:
    """A table in a :class:`FolderStore`. Supports concurrent writes to disjoint partitions.

    Methods take partitions as a list of partition column values. An unpartitioned table has the single
    partition ``None``.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, batch: MicroBatch | None
    ) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self._batch = batch
        self._files = FileSystem(spark, path)

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the latest snapshot of the given partitions (default: all). Later writes do not affect the result."""
        return self._scan(self._latest(), partitions)

    def read_alongside(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` belong to, excluding the current micro-batch."""
        return self.read_before_batch(
            self.partitions_of(rows) if self._latest().folders else []
        )

    def read_before_batch(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the snapshot preceding the current micro-batch, even when that batch is being replayed."""
        snapshot = self._latest()
        while self._holds_batch(snapshot):
            snapshot = _TableSnapshot.read(self._files, self.path, snapshot.number - 1)
        return self._scan(snapshot, partitions)

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata committed together with the data, such as the dates loaded so far."""
        return self._latest().notes

    def partitions_of(self, rows: DataFrame) -> list[str | None]:
        """Return the distinct partition values in ``rows``."""
        if self.spec.partition_by is None:
            return [None]
        return partition_values(rows, F.col(self.spec.partition_by))

    def append(self, rows: DataFrame, **metadata: Any) -> None:
        """Append rows to the table."""
        self.replace(rows, [], **metadata)

    def replace(
        self, rows: DataFrame, partitions: Iterable[Any] | None = None, **metadata: Any
    ) -> None:
        """Truncate the given partitions and insert ``rows``. Defaults to the partitions present in ``rows``."""
        self._exchange(rows, partitions, metadata)

    def swap(self, deletes: DataFrame, inserts: DataFrame, **metadata: Any) -> None:
        """Delete the keys in ``deletes`` and add ``inserts``. Only the partitions in ``deletes`` are rewritten."""
        snapshot = self._latest()
        partitions = self.partitions_of(deletes)
        retained_df = anti_join_keys(
            self._scan(snapshot, partitions), deletes, self.spec.key
        )
        self._exchange(
            retained_df.unionByName(self.spec.conform(inserts)),
            partitions,
            metadata,
            snapshot,
        )

    def add_counts(self, counts: DataFrame, **metadata: Any) -> None:
        """Merge the non-key columns of ``counts``, which must have one row per key, into the stored values.

        Rows that net to all zeros are dropped. Only the deltas are written, and they are merged on read. A
        partition is compacted once per :data:`CHANGES_PER_COMPACTION` writes.
        """
        self.append(counts, additive=True, **metadata)
        with suppress(WriteConflictError):
            self.compact(from_folders=CHANGES_PER_COMPACTION)

    def compact(self, from_folders: int = 2) -> dict[str, str]:
        """Compact each partition that has at least ``from_folders`` folders. Concurrent appends are safe.

        Returns the path of every partition that now has a single folder, ignoring concurrent appends.
        """
        snapshot = self._latest()
        fragmented = {
            name: folders
            for name, folders in snapshot.folders.items()
            if len(folders) >= from_folders
        }

        def drop_compacted(folders: PartitionFolders) -> PartitionFolders:
            if any(
                folders.get(name, [])[: len(old)] != old
                for name, old in fragmented.items()
            ):
                raise WriteConflictError(
                    f"{self.path} was rewritten while it was being compacted"
                )
            return {
                name: current[len(fragmented.get(name, [])) :]
                for name, current in folders.items()
            }

        compacted = {
            name: folders[0]
            for name, folders in snapshot.folders.items()
            if len(folders) == 1
        }
        if fragmented:
            new_folders = self._write(self._gathered(self._scan(snapshot, fragmented)))
            self._commit(new_folders, {}, drop_compacted)
            compacted |= new_folders
        return {name: f"{self.path}/{folder}" for name, folder in compacted.items()}

    def outdated_folders(self) -> list[str]:
        """List folders not referenced by the current version. They can be deleted once no job is using the table."""
        referenced = {
            f"{self.path}/{folder}"
            for folders in self._latest().folders.values()
            for folder in folders
        }
        parents = {
            f"{self.path}/_data",
            *(folder.rpartition("/")[0] for folder in referenced),
        }
        existing = {
            f"{parent}/{name}"
            for parent in parents
            for name in self._files.names_in(parent)
            if "=" in name
        }
        return sorted(existing - parents - referenced)

    def _exchange(
        self,
        rows: DataFrame,
        partitions: Any,
        metadata: dict[str, Any],
        snapshot: _TableSnapshot | None = None,
    ) -> None:
        if self._holds_batch(self._latest()):
            return
        new_folders = self._write(rows)
        overwritten = (
            set(new_folders)
            if partitions is None
            else set(map(_partition_name, partitions))
        )

        def drop_overwritten(folders: PartitionFolders) -> PartitionFolders:
            if snapshot and any(
                folders.get(name) != snapshot.folders.get(name) for name in overwritten
            ):
                raise WriteConflictError(
                    f"{self.path} was changed while it was being rewritten"
                )
            return {name: folders[name] for name in folders.keys() - overwritten}

        batch_metadata = (
            {"stream": self._batch.stream, "batch": self._batch.number}
            if self._batch
            else {}
        )
        self._commit(new_folders, metadata | batch_metadata, drop_overwritten)

    def _scan(
        self, snapshot: _TableSnapshot, partitions: Iterable[Any] | None
    ) -> DataFrame:
        names = (
            snapshot.folders
            if partitions is None
            else set(map(_partition_name, partitions))
        )
        paths = [
            f"{self.path}/{folder}"
            for name in names
            for folder in snapshot.folders.get(name, [])
        ]
        if not paths:
            return self.spec.empty(self.spark)
        reader = self.spark.read.schema(f"{self.spec.ddl}, write string").option(
            "basePath", f"{self.path}/_data"
        )
        rows = reader.parquet(*paths).select(*self.spec.columns)
        has_deltas = snapshot.notes.get("additive") and any(
            len(snapshot.folders.get(name, [])) > 1 for name in names
        )
        return aggregate_deltas(rows, self.spec) if has_deltas else rows

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write rows to a new folder and return its subfolder for each partition."""
        folder = f"_data/write={uuid.uuid4().hex}"
        partition_col = self.spec.partition_by
        # The union makes the write run in this table's session, since a stateful stream's session cannot rebalance.
        rows = self.spec.empty(self.spark).unionByName(self.spec.conform(rows))
        if partition_col is None:
            rows.write.parquet(f"{self.path}/{folder}")
            return {NULL_PARTITION: folder}
        if self.spec.gather:
            rows = self._gathered(rows)
        # Each task sorts its rows by partition before writing. Without a shuffle, only the split size limits that sort.
        with nullcontext() if self.spec.gather else small_splits(self.spark):
            rows.write.partitionBy(partition_col).parquet(f"{self.path}/{folder}")
        subfolders = (
            name
            for name in self._files.names_in(f"{self.path}/{folder}")
            if "=" in name
        )
        return {
            unquote(name.split("=", 1)[1]): f"{folder}/{name}" for name in subfolders
        }

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows to reduce the number of files per partition. Spark splits oversized partitions."""
        return (
            rows.hint("rebalance", self.spec.partition_by)
            if self.spec.partition_by
            else rows.hint("rebalance")
        )

    def _commit(
        self,
        new_folders: Mapping[str, str],
        metadata: dict[str, Any],
        filter_folders: Callable[[PartitionFolders], PartitionFolders],
    ) -> None:
        """Commit a new version containing the current folders retained by ``filter_folders``, plus ``new_folders``.

        Uses optimistic concurrency: if another writer commits the same version first, retries on top of that version.
        """
        while True:
            latest = self._latest()
            folders = filter_folders(latest.folders)
            for name, folder in new_folders.items():
                folders[name] = [*folders.get(name, []), folder]
            snapshot = _TableSnapshot(
                latest.number + 1, asdict(self.spec), folders, latest.notes | metadata
            )
            if self._files.create_if_absent(
                _version_path(self.path, snapshot.number), json.dumps(asdict(snapshot))
            ):
                logger.info(
                    "%s: version %d wrote to %d partition(s)",
                    self.path,
                    snapshot.number,
                    len(new_folders),
                )
                return

    def _holds_batch(self, snapshot: _TableSnapshot) -> bool:
        """Return whether the current micro-batch is already committed in ``snapshot``."""
        if self._batch is None or "stream" not in snapshot.notes:
            return False
        last_batch = MicroBatch(snapshot.notes["stream"], snapshot.notes["batch"])
        if (
            last_batch.stream != self._batch.stream
            or last_batch.number > self._batch.number
        ):
            raise RuntimeError(
                f"{self.path} was last written by {last_batch} and cannot take {self._batch}"
            )
        return last_batch == self._batch

    def _latest(self) -> _TableSnapshot:
        """Find the latest snapshot by exponential search, since streams create too many versions to list."""
        version, stride = 0, 1
        while stride:
            if self._files.exists(_version_path(self.path, version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return _TableSnapshot.read(self._files, self.path, version)


def _version_path(table_path: str, version: int) -> str:
    return f"{table_path}/_versions/{version:010d}.json"


def _partition_name(value: Any) -> str:
    return NULL_PARTITION if value is None else str(value)
