"""Publishing rows to message topics.

The Kafka writer is Spark's built-in sink: it takes ``key``, ``value`` and an
optional ``partition`` column. Spark's Kafka sink is at-least-once, so every
message carries a key that is unique per source position or per result key,
and readers deduplicate on it. Where no broker is reachable, the same frame
can be written to a Parquet folder that stands in for the topic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

MESSAGE_COLUMNS = ("key", "value", "partition")


def position_key(partition: Column, offset: Column) -> Column:
    """Message key naming a source position, ``<partition>:<offset>``."""
    return F.concat_ws(":", partition.cast("string"), offset.cast("string"))


def fixed_partition(target_partitions: int) -> Column:
    """Send every row of one writer task to one target partition."""
    return F.pmod(F.spark_partition_id(), F.lit(target_partitions))


def to_json_keep_nulls(*cols: Column) -> Column:
    """A JSON object of the given columns that writes nulls instead of dropping them."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def kafka_frame(df: DataFrame, key: Column, value: Column, partition: Column | None = None) -> DataFrame:
    """Shape rows into Kafka sink columns."""
    cols = [key.cast("string").alias("key"), value.cast("string").alias("value")]
    if partition is not None:
        cols.append(partition.cast("int").alias("partition"))
    return df.select(*cols)


def write_kafka(frame: DataFrame, servers: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Batch-publish a Kafka frame."""
    writer = frame.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def start_kafka_stream(
    frame: DataFrame,
    servers: str,
    topic: str,
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Publish a streaming Kafka frame, resuming from ``checkpoint`` after a stop."""
    writer = (
        frame.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def kafka_publisher(servers: str, topic: str, options: dict[str, str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``publish(frame, batch_id)`` function that writes each micro-batch to Kafka."""
    return lambda frame, batch_id: write_kafka(frame, servers, topic, options)


def folder_publisher(path: str) -> Callable[[DataFrame, int], None]:
    """A ``publish(frame, batch_id)`` function that appends each micro-batch, with its id, to a stand-in topic."""
    return lambda frame, batch_id: write_topic_folder(frame.withColumn("batch_id", F.lit(batch_id)), path)


def write_topic_folder(frame: DataFrame, path: str) -> None:
    """Append a Kafka frame to a Parquet folder that stands in for a topic."""
    frame.write.mode("append").parquet(path)


def read_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read back a stand-in topic, one row per key: repeats after a retry are dropped."""
    return spark.read.parquet(path).dropDuplicates(["key"])
