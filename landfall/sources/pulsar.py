"""Pulsar topics through the public Spark connector for Pulsar (package ``pulsar-spark-connector``).

The connector keeps its position in the query's checkpoint and moves the named
subscription's cursor as batches are committed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def source_options(service_url: str, topic: str, subscription: str, start: str = "earliest") -> dict[str, str]:
    """Connector options that read ``topic`` under ``subscription``, first from ``earliest`` or ``latest``."""
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
    return {"service.url": service_url, "topic": topic, "predefinedSubscription": subscription, "startingOffsets": start}


def pulsar_messages(raw: DataFrame) -> DataFrame:
    """The connector's rows as ``message_id, publish_time, topic, payload``.

    The connector gives message ids in their serialised form; ``message_id`` is that in base64.
    """
    return raw.select(
        F.base64("__messageId").alias("message_id"), F.col("__publishTime").alias("publish_time"),
        F.col("__topic").alias("topic"), F.col("value").cast("binary").alias("payload"),
    )


def read_pulsar(spark: SparkSession, service_url: str, topic: str, subscription: str, start: str = "earliest",
                options: Mapping[str, str] | None = None) -> DataFrame:
    """Stream a Pulsar topic; ``options`` pass through, such as ``pulsar.client.authParams``."""
    settings = source_options(service_url, topic, subscription, start) | dict(options or {})
    return pulsar_messages(spark.readStream.format("pulsar").options(**settings).load())
