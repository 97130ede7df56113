"""Batch readers for the shop's tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas
from shoptrail.operators.actions import normalize_actions
from shoptrail.runtime import configure
from shoptrail.schemas import TableSpec
from shoptrail.sinks.folder import FolderStore, FolderTable
from shoptrail.sources.database import Database
from shoptrail.sources.streams import stream_table

Location = str | Database


def read_table(spark: SparkSession, spec: TableSpec, location: Location) -> DataFrame:
    """Read a table, resolving columns by name and raising if a declared column is missing.

    ``location`` is a database, the name of a catalog table, or a path (anything with a slash). A path points to
    Parquet files or a table written by one of this library's jobs, such as the action log loaded from collector lines.
    """
    if isinstance(location, Database):
        df = location.read(spark, spec.name)
    elif "/" in location:
        folder_table = _find_folder_table(spark, location)
        df = folder_table.read() if folder_table else spark.read.parquet(location)
    else:
        df = spark.table(location)
    return spec.conform(df)


def _find_folder_table(spark: SparkSession, path: str) -> FolderTable | None:
    folder, _, name = path.rstrip("/").rpartition("/")
    store = FolderStore(spark, folder or ".")
    return store.open(name) if store.has(name) else None


class ShopTables:
    """Registry of input table locations. Tables are opened lazily, so unused ones need not exist.

    Creating an instance applies :data:`shoptrail.runtime.REQUIRED_SETTINGS` to the session: all times are UTC.
    """

    def __init__(self, spark: SparkSession, locations: Mapping[str, Location]) -> None:
        if unknown := set(locations) - {spec.name for spec in schemas.INPUT_TABLES}:
            raise ValueError(f"unknown table(s): {', '.join(sorted(unknown))}")
        self.spark = configure(spark)
        self.locations = dict(locations)

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, **overrides: Location
    ) -> ShopTables:
        """Resolve tables to ``<folder>/<name>.parquet``, with optional per-table location overrides."""
        paths = {
            spec.name: f"{folder}/{spec.name}.parquet" for spec in schemas.INPUT_TABLES
        }
        return cls(spark, paths | overrides)

    @classmethod
    def in_catalog(
        cls, spark: SparkSession, namespace: str, **overrides: Location
    ) -> ShopTables:
        """Resolve tables to ``<namespace>.<name>``, with optional per-table location overrides."""
        names = {spec.name: f"{namespace}.{spec.name}" for spec in schemas.INPUT_TABLES}
        return cls(spark, names | overrides)

    def read(self, spec: TableSpec) -> DataFrame:
        return read_table(self.spark, spec, self._location(spec))

    def stream(self, spec: TableSpec, **options: str | int) -> DataFrame:
        """Read a table as a stream, passing ``options`` such as ``maxFilesPerTrigger=100`` to the source."""
        location = self._location(spec)
        if isinstance(location, Database) or (
            "/" in location and _find_folder_table(self.spark, location)
        ):
            raise ValueError(
                f"{spec.name} is in a database or result store, which cannot be read as a stream"
            )
        return stream_table(self.spark, spec, location, **options)

    def _location(self, spec: TableSpec) -> Location:
        if spec.name not in self.locations:
            raise ValueError(f"no location was given for {spec.name}")
        return self.locations[spec.name]

    @cached_property
    def log(self) -> DataFrame:
        """The raw action log, with dates, timestamps and id lists as strings."""
        return self.read(schemas.ACTION_LOG)

    @cached_property
    def actions(self) -> DataFrame:
        """The action log with parsed dates, timestamps and id arrays."""
        return normalize_actions(self.log)

    @cached_property
    def log_lines(self) -> DataFrame:
        return self.read(schemas.LOG_LINES)

    @cached_property
    def users(self) -> DataFrame:
        return self.read(schemas.USERS)

    @cached_property
    def products(self) -> DataFrame:
        return self.read(schemas.PRODUCTS)

    @cached_property
    def cities(self) -> DataFrame:
        return self.read(schemas.CITIES)

    @cached_property
    def tasks(self) -> DataFrame:
        return self.read(schemas.TASKS)

    @cached_property
    def ad_clicks(self) -> DataFrame:
        return self.read(schemas.AD_CLICKS)

    @cached_property
    def banned_users(self) -> DataFrame:
        return self.read(schemas.BANNED_USERS)
