"""Streaming sources: files, replayed events and Kafka topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tidehouse.functions.times import instant_to_ntz
from tidehouse.warehouse.folders import Folder

TOPIC_RECORD_SCHEMA = "msg_offset bigint, topic_partition bigint, broker_time timestamp_ntz, msg_key string, payload string"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or folder with an explicit schema, oldest files first. Set at most one batch limit."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    # Spark can stream a single file only if its path is a glob pattern.
    pattern = f"{parent}{slash}{{{name}}}" if name.endswith(".parquet") else path
    rate_limit = {"maxBytesPerTrigger": bytes_per_batch} if bytes_per_batch else {}
    return (
        _build_file_reader(spark, files_per_batch)
        .options(**rate_limit)
        .schema(schema)
        .parquet(pattern)
    )


def write_replay_files(
    events: DataFrame, order: Sequence[str], replay_folder: Folder, files: int
) -> bool:
    """Write events to replay files range-partitioned by ``order``. Return False if they were already written."""
    is_new = replay_folder.publish(events.repartitionByRange(files, *order))
    replay_folder.date_files_by_name()
    return is_new


def replay_as_stream(
    events: DataFrame,
    order: Sequence[str],
    replay_folder: Folder,
    batches: int,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Replay a batch DataFrame as a bounded stream whose micro-batches follow ``order``.

    Stored files are rarely in arrival order, so the rows are first range-partitioned and written
    to ``replay_folder``, which a restarted job reuses. The stream has about ``batches`` micro-batches,
    each with one file per core by default.
    """
    spark = events.sparkSession
    files_per_batch = files_per_batch or spark.sparkContext.defaultParallelism
    write_replay_files(events, order, replay_folder, batches * files_per_batch)
    return read_parquet_stream(
        spark, replay_folder.path, events.schema, files_per_batch
    )


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the text files in a folder as ``file_name`` and ``line`` columns."""
    lines = _build_file_reader(spark, files_per_batch).text(path, lineSep="\n")
    return lines.select("_metadata.file_name", col("value").alias("line"))


def read_topic_stream(
    spark: SparkSession,
    brokers: str,
    topic: str,
    records_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream a Kafka topic from its earliest offsets. Requires Spark's Kafka connector.

    A restarted job resumes from its checkpoint instead. ``options`` are passed to the connector, for
    example ``kafka.group.id``.
    """
    reader = spark.readStream.format("kafka").options(
        **build_topic_options(brokers, topic, records_per_batch)
    )
    # Without this, each topic partition is read by a single task, regardless of its volume.
    reader = reader.option("minPartitions", spark.sparkContext.defaultParallelism)
    return parse_topic_records(reader.options(**options).load())


def build_topic_options(
    brokers: str, topic: str, records_per_batch: int | None = None
) -> dict[str, str]:
    """Build the Kafka connector options for consuming a topic from its earliest offsets."""
    rate_limit = (
        {"maxOffsetsPerTrigger": str(records_per_batch)} if records_per_batch else {}
    )
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        **rate_limit,
    }


def parse_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to ``TOPIC_RECORD_SCHEMA``, with UTF-8 keys and payloads and UTC broker timestamps."""
    return kafka_df.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("topic_partition"),
        instant_to_ntz(col("timestamp")).alias("broker_time"),
        make_valid_utf8(col("key").cast("string")).alias("msg_key"),
        make_valid_utf8(col("value").cast("string")).alias("payload"),
    )


def _build_file_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
