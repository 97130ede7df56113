"""JDBC access to a relational database."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shoptrail.schemas import TableSpec


@dataclass(frozen=True)
class Database:
    """A JDBC URL with options for Spark's JDBC source, such as ``user``, ``password`` and ``batchsize``.

    ``numPartitions`` limits concurrent connections during a write. With ``partitionColumn``, ``lowerBound`` and
    ``upperBound``, it also parallelizes reads of large tables.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table. Spark pushes filters and column pruning down to the database."""
        return spark.read.jdbc(self.url, table, properties=dict(self.options))

    def append(self, rows: DataFrame, table: str) -> None:
        """Insert rows in batches, one transaction per partition, creating the table if it does not exist."""
        rows.write.jdbc(self.url, table, mode="append", properties=dict(self.options))

    def create(self, spark: SparkSession, spec: TableSpec, table: str) -> None:
        """Create a table with the schema of ``spec`` if it does not exist."""
        if self.has_table(spark, table):
            return
        writer = spec.empty(spark).write
        # These columns are used in lookup predicates, and some databases cannot compare unbounded text.
        if varchar_cols := [
            name
            for name in {*spec.codes, spec.partition_by}
            if spec.types.get(name) == "string"
        ]:
            writer = writer.option(
                "createTableColumnTypes",
                ", ".join(f"`{col}` varchar(10)" for col in varchar_cols),
            )
        writer.jdbc(self.url, table, mode="append", properties=dict(self.options))
        if spec.has_plain_key:
            self.transact(
                spark,
                f"CREATE INDEX {table}_key ON {table} ({', '.join(self.quote(spark, spec.key))})",
            )

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists in the connection's current schema."""
        with self._connect(spark) as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            return metadata.getTables(
                connection.getCatalog(), connection.getSchema(), stored_name, None
            ).next()

    def quote(self, spark: SparkSession, names: Iterable[str]) -> list[str]:
        """Quote column names with the database's identifier quote character."""
        with self._connect(spark) as connection:
            quote_char = connection.getMetaData().getIdentifierQuoteString().strip()
        return [f"{quote_char}{name}{quote_char}" for name in names]

    def transact(self, spark: SparkSession, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with self._connect(spark) as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _connect(self, spark: SparkSession) -> Iterator[Any]:
        # Use Spark's connection factory, since DriverManager cannot find JDBC drivers added with --jars.
        jvm = spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self.options, "url": self.url, "dbtable": "unused"}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        connection.setAutoCommit(False)
        try:
            yield connection
        finally:
            connection.rollback()
            connection.close()
