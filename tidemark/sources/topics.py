"""Message topics: Kafka when a broker is configured, otherwise a folder of Parquet records.

The folder form has the columns a Kafka source delivers (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``), so the
same decoding and streaming code runs on both.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import list_dir
from tidemark.sources.tables import LOGIN_MESSAGES


@dataclass(frozen=True)
class Topic:
    """A topic on a broker (``bootstrap_servers`` set) or in a folder (``path``).

    ``file_name`` narrows a folder source to one file pattern, for folders that
    hold other tables too.
    """

    name: str
    path: str | None = None
    bootstrap_servers: str | None = None
    file_name: str | None = None
    options: dict[str, str] = field(default_factory=dict)


def publish_messages(messages: DataFrame, topic: Topic) -> None:
    """Write one keyless message per row of ``messages`` (column ``value``, UTF-8 text or bytes)."""
    records = messages.select(F.lit(None).cast("binary").alias("key"),
                              F.col("value").cast("binary").alias("value"))
    if topic.bootstrap_servers:
        writer = (records.write.format("kafka")
                  .option("kafka.bootstrap.servers", topic.bootstrap_servers)
                  .option("topic", topic.name))
        for key, value in topic.options.items():
            writer = writer.option(key, value)
        writer.save()
        return
    # Each publish run appends one segment folder; its number plays the role of
    # the partition, and offsets are unique within it.
    runs = [n for n in list_dir(messages.sparkSession, topic.path) if n.startswith("segment-")]
    segment = len(runs) + 1
    stamped = records.select(
        "key", "value", F.lit(topic.name).alias("topic"),
        F.lit(segment).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    stamped.write.mode("errorifexists").parquet(f"{topic.path}/segment-{segment:08d}")


def read_messages(spark: SparkSession, topic: Topic) -> DataFrame:
    """All records of the topic, as a batch."""
    if topic.bootstrap_servers:
        return (spark.read.format("kafka")
                .option("kafka.bootstrap.servers", topic.bootstrap_servers)
                .option("subscribe", topic.name)
                .option("startingOffsets", "earliest").options(**topic.options).load())
    reader = spark.read.schema(LOGIN_MESSAGES).option("recursiveFileLookup", "true")
    return reader.parquet(f"{topic.path}/{topic.file_name}" if topic.file_name else topic.path)


def stream_messages(spark: SparkSession, topic: Topic, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream, from the earliest offset."""
    if topic.bootstrap_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", topic.bootstrap_servers)
                  .option("subscribe", topic.name)
                  .option("startingOffsets", "earliest"))
        for key, value in topic.options.items():
            reader = reader.option(key, value)
        return reader.load()
    reader = spark.readStream.schema(LOGIN_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if topic.file_name:
        return reader.option("recursiveFileLookup", "true").parquet(f"{topic.path}/{topic.file_name}")
    return reader.option("pathGlobFilter", "*.parquet").parquet(f"{topic.path}/segment-*")
