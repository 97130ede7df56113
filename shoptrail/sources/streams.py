"""Streaming readers for Parquet directories, catalog tables and Kafka topics.

Micro-batch size scales with ``spark.sql.shuffle.partitions``, so that backfilling months of data
makes steady, resumable progress. Explicit source options, such as ``maxFilesPerTrigger``, override this.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.filesystem import FileSystem
from shoptrail.runtime import shuffle_partitions
from shoptrail.schemas import TableSpec

BATCH_BYTES_PER_PARTITION = 128 * 2**20
BATCH_MESSAGES_PER_PARTITION = 1_000_000

# A message id holds the Kafka offset in its low bits and the topic partition in its high bits.
OFFSET_BITS = 48


def stream_table(
    spark: SparkSession, spec: TableSpec, location: str, **options: str | int
) -> DataFrame:
    """Stream a Parquet directory, a single Parquet file or a catalog table with the declared schema."""
    if not {"maxfilespertrigger", "maxbytespertrigger"} & set(map(str.lower, options)):
        options["maxBytesPerTrigger"] = BATCH_BYTES_PER_PARTITION * shuffle_partitions(
            spark
        )
    reader = spark.readStream.options(**options)
    if "/" not in location:
        return spec.conform(reader.table(location))
    _validate_file_schema(spark, spec, location)
    if FileSystem(spark, location).is_file(location):
        # The file source only accepts directories and globs, so match the single file with a glob.
        folder, filename = location.rsplit("/", 1)
        location = f"{folder}/{{{filename}}}"
    return reader.schema(spec.ddl).parquet(location).select(*spec.columns)


def _validate_file_schema(spark: SparkSession, spec: TableSpec, path: str) -> None:
    """Raise if the files are missing a column, which an explicit schema would silently fill with nulls."""
    try:
        spec.require_columns(spark.read.parquet(path).columns)
    except AnalysisException as error:
        is_source_empty = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if not is_source_empty:
            raise


def stream_topic(
    spark: SparkSession, brokers: str, topic: str, **options: str | int
) -> DataFrame:
    """Stream ad messages from a Kafka topic. Requires Spark's Kafka connector on the classpath."""
    default_options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": BATCH_MESSAGES_PER_PARTITION
        * shuffle_partitions(spark),
    }
    return kafka_records_to_messages(
        spark.readStream.format("kafka").options(**default_options | options).load()
    )


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records from a single topic to the ``ad_click_messages`` schema."""
    return records.select(
        (
            F.shiftleft(F.col("partition").cast("bigint"), OFFSET_BITS)
            + F.col("offset")
        ).alias("message_id"),
        F.col("timestamp").alias("received_time"),
        F.col("value").cast("string").alias("payload"),
    )
