"""Publish stored tables for dashboards, SQL users and other consumers that do not use this library."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any
from urllib.parse import unquote

from shoptrail.sinks.database import DatabaseStore
from shoptrail.sinks.folder import NULL_PARTITION, FolderTable


def publish_to_database(
    table: FolderTable, target: DatabaseStore, partitions: Sequence[Any] | None = None
) -> None:
    """Overwrite the database table of the same name, or only the given partitions, in one transaction."""
    if partitions is None:
        target.table(table.spec).replace_all(table.read())
    elif table.spec.partition_by is None:
        raise ValueError(f"{table.spec.name} has no partitions to choose from")
    else:
        target.table(table.spec).replace(table.read(partitions), partitions)


def publish_to_catalog(table: FolderTable, namespace: str) -> None:
    """Register a stored table's current Parquet folders as an external catalog table of the same name.

    No data is copied, except to compact partitions that span multiple folders. The catalog points to this
    version until the table is published again.
    """
    spark = table.spark
    spec = table.spec
    qualified_name = f"{namespace}.{table.spec.name}"
    if spark.catalog.tableExists(qualified_name) and spark.catalog.getTable(
        qualified_name
    ).description != _table_comment(table):
        raise ValueError(
            f"{qualified_name} exists already and was not published from {table.path}"
        )
    locations = table.compact()
    placeholder = f"{table.path}/_catalog"
    partition_clause = (
        f"PARTITIONED BY ({spec.partition_by})" if spec.partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({spec.ddl}) USING parquet {partition_clause} "
        f"COMMENT {_text(_table_comment(table))} LOCATION {_text(placeholder)}"
    )
    if spec.partition_by:
        _sync_partition_locations(table, qualified_name, locations)
    else:
        spark.sql(
            f"ALTER TABLE {qualified_name} SET LOCATION {_text(locations.get(NULL_PARTITION, placeholder))}"
        )


def _sync_partition_locations(
    table: FolderTable, qualified_name: str, locations: dict[str, str]
) -> None:
    def partition_spec(value: str) -> str:
        return f"PARTITION ({table.spec.partition_by} = {'null' if value == NULL_PARTITION else _text(value)})"

    registered = {
        unquote(row[0].partition("=")[2])
        for row in table.spark.sql(f"SHOW PARTITIONS {qualified_name}").collect()
    }
    for value, location in locations.items():
        alter_clause = (
            f"{partition_spec(value)} SET"
            if value in registered
            else f"ADD {partition_spec(value)}"
        )
        table.spark.sql(
            f"ALTER TABLE {qualified_name} {alter_clause} LOCATION {_text(location)}"
        )
    # The table is external, so dropping a partition removes it from the catalog without deleting its files.
    for value in registered - locations.keys():
        table.spark.sql(f"ALTER TABLE {qualified_name} DROP {partition_spec(value)}")


def _table_comment(table: FolderTable) -> str:
    return f"Published from {table.path}"


def _text(value: str) -> str:
    """Quote and escape a value as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
