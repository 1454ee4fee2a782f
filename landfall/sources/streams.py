"""Streaming sources: broker topics, sockets and text folders.

Every source yields the message text in ``record_value`` (or ``line``) next
to its transport position, so stored topic dumps and live brokers feed the
same jobs.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_starting_offsets(topic: str, committed: Mapping[int, int]) -> str:
    """``startingOffsets`` JSON that resumes each partition at its committed offset."""
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(committed.items())}})


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    start: str | Mapping[int, int] = "earliest",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Kafka topic as a stream of envelopes.

    ``start`` is ``earliest``, ``latest`` or committed offsets per partition
    (for example those a consumer group committed); after the first run the
    query resumes from its own checkpoint. ``options`` pass through, such as
    ``kafka.security.protocol`` and ``kafka.sasl.*`` settings.
    """
    starting = start if isinstance(start, str) else kafka_starting_offsets(topic, start)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_value"),
        F.col("timestamp").alias("record_ts"),
    )


def from_committed_offsets(records: DataFrame, committed: DataFrame) -> DataFrame:
    """Records of a stored topic at or after each partition's committed offset.

    ``committed`` holds ``partition_id, committed_offset``, one row per topic
    partition, which Spark broadcasts by its size.
    Partitions without a committed offset start at their earliest record.
    """
    joined = records.join(committed, "partition_id", "left")
    return joined.where(F.col("committed_offset").isNull() | (F.col("record_offset") >= F.col("committed_offset"))).drop(
        "committed_offset"
    )


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a socket, one ``line`` per row (not replayable after a failure)."""
    return (spark.readStream.format("socket").option("host", host).option("port", port).load()
            .select(F.col("value").alias("line")))


def read_text(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Text files as one ``line`` per row, as a batch or as a stream of new files."""
    reader = spark.readStream if stream else spark.read
    return reader.text(path).select(F.col("value").alias("line"))


def from_rows(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A bounded table of literal rows with a DDL schema."""
    return spark.createDataFrame(rows, schema)
