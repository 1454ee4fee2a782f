"""Publishing rows to Pulsar topics through the public Spark connector for Pulsar.

Delivery is at least once: a replayed batch sends its rows again, so consumers
drop repeated keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pulsar_frame(frame: DataFrame) -> DataFrame:
    """Rows of ``key, value`` as the columns that the connector writes."""
    return frame.select(F.col("key").cast("string").alias("__key"), F.col("value").cast("string").alias("value"))


def pulsar_publisher(service_url: str, topic: str,
                     options: Mapping[str, str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``publish(frame, batch_id)`` function that writes each micro-batch of ``key, value`` rows to ``topic``."""
    settings = {"service.url": service_url, "topic": topic} | dict(options or {})
    return lambda frame, batch_id: pulsar_frame(frame).write.format("pulsar").options(**settings).save()
