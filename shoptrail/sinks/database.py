"""Relational database sink for result tables."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.primitives.joins import anti_join_keys
from shoptrail.runtime import cached
from shoptrail.schemas import TableSpec
from shoptrail.sinks.changes import partition_values
from shoptrail.sources.database import Database

logger = logging.getLogger(__name__)

STAGING_ATTEMPTS = 3

# Builds the DELETE predicate from the staging table name and each column's quoted name in the target table.
ScopePredicate = Callable[[str, dict[str, str]], str]


@dataclass(frozen=True)
class DatabaseStore:
    """A database of result tables.

    Missing tables are created. Columns of an existing table are matched by name, or by position if the column
    count matches but the names differ. Streams that write here store their progress in the directory ``path``.
    """

    spark: SparkSession
    database: Database
    path: str | None = None

    def table(self, spec: TableSpec) -> DatabaseTable:
        return DatabaseTable(self.spark, self.database, spec)


@dataclass(frozen=True)
class DatabaseTable:
    """A table in a :class:`DatabaseStore`, logically partitioned by the task id or date in its partition column."""

    spark: SparkSession
    database: Database
    spec: TableSpec

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        if not self.database.has_table(self.spark, self.spec.name):
            return self.spec.empty(self.spark)
        df = self.database.read(self.spark, self.spec.name)
        column_map = self._match_columns(df.columns)
        rows = self.spec.conform(
            df.select(
                *(
                    F.col(f"`{db_col}`").alias(name)
                    for name, db_col in column_map.items()
                )
            )
        )
        return (
            rows
            if partitions is None
            else rows.filter(F.col(self.spec.partition_by).isin(list(partitions)))
        )

    def replace(self, rows: DataFrame, partitions: Iterable[Any]) -> None:
        """Overwrite the given partitions in one transaction. All ``rows`` must belong to those partitions."""
        if literals := ", ".join(map(self._literal, partitions)):
            self._exchange(
                rows,
                lambda _, target_cols: f"{target_cols[self.spec.partition_by]} IN ({literals})",
            )

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows`` in one transaction."""
        self._exchange(rows, lambda *_: "1 = 1")

    def upsert(self, rows: DataFrame) -> None:
        """Upsert rows by key in one transaction.

        Databases may ignore case and trailing spaces, so free-text keys are matched in Spark and the affected date
        partitions are overwritten. Other keys are matched in the database and must not be null.
        """
        if not self.spec.has_plain_key:
            days = partition_values(rows, F.col(self.spec.partition_by))
            self.replace(
                anti_join_keys(self.read(days), rows, self.spec.key).union(
                    self.spec.conform(rows)
                ),
                days,
            )
            return

        def build_key_predicate(staging: str, target_cols: dict[str, str]) -> str:
            key_cols = zip(
                self.spec.key,
                self.database.quote(self.spark, self.spec.key),
                strict=True,
            )
            condition = " AND ".join(
                f"s.{quoted} = {self.spec.name}.{target_cols[name]}"
                for name, quoted in key_cols
            )
            return f"EXISTS (SELECT 1 FROM {staging} s WHERE {condition})"

        self._exchange(rows, build_key_predicate)

    def _exchange(self, rows: DataFrame, delete_predicate: ScopePredicate) -> None:
        """Write rows to a staging table in parallel, then delete and insert into the target in one transaction.

        Losing an executor just after its commit stages its rows twice, so the row count is validated first.
        """
        self.database.create(self.spark, self.spec, self.spec.name)
        column_map = self._match_columns(
            self.database.read(self.spark, self.spec.name).columns
        )
        with cached(self.spec.conform(rows)) as rows:
            expected_count = rows.count()
            for _ in range(STAGING_ATTEMPTS):
                with self._staged(rows) as (staging, staged_count):
                    if staged_count == expected_count:
                        self._move(staging, column_map, delete_predicate)
                        logger.info(
                            "%s: stored %d rows in the database",
                            self.spec.name,
                            expected_count,
                        )
                        return
                logger.warning(
                    "%s: staged %d rows instead of %d",
                    self.spec.name,
                    staged_count,
                    expected_count,
                )
        raise RuntimeError(
            f"could not stage exactly {expected_count} rows for {self.spec.name}"
        )

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[tuple[str, int]]:
        """Write rows to a new staging table, yield its name and row count, and drop it on exit."""
        staging = f"staging_{uuid.uuid4().hex[:20]}"
        self.database.create(self.spark, self.spec, staging)
        try:
            self.database.append(rows, staging)
            yield staging, self.database.read(
                self.spark, f"(SELECT COUNT(*) AS n FROM {staging}) counted"
            ).first()[0]
        finally:
            self.database.transact(self.spark, f"DROP TABLE {staging}")

    def _move(
        self, staging: str, column_map: dict[str, str], delete_predicate: ScopePredicate
    ) -> None:
        sources = self.database.quote(self.spark, list(column_map))
        targets = dict(
            zip(
                column_map,
                self.database.quote(self.spark, list(column_map.values())),
                strict=True,
            )
        )
        self.database.transact(
            self.spark,
            f"DELETE FROM {self.spec.name} WHERE {delete_predicate(staging, targets)}",
            f"INSERT INTO {self.spec.name} ({', '.join(targets.values())}) SELECT {', '.join(sources)} FROM {staging}",
        )

    def _match_columns(self, db_cols: list[str]) -> dict[str, str]:
        """Map declared columns to database columns. Name matches take precedence over positional matches."""
        declared_cols = self.spec.columns
        by_name = {db_col.lower(): db_col for db_col in db_cols}
        if len(db_cols) == len(declared_cols):
            by_position = dict(zip(declared_cols, db_cols, strict=True))
            if all(
                by_name.get(name, db_col) == db_col
                for name, db_col in by_position.items()
            ):
                return by_position
        self.spec.require_columns(db_cols)
        return {name: by_name[name] for name in declared_cols}

    def _literal(self, partition: Any) -> str:
        """Format a task id or date as a SQL literal, parsing it first to prevent SQL injection."""
        if self.spec.types[self.spec.partition_by] in ("int", "bigint"):
            return str(int(partition))
        return f"'{date.fromisoformat(str(partition))}'"
