"""Relaying one topic to another, once per source record and in source order.

Spark's Kafka sink is at-least-once, so every relayed message is keyed by
its source position (``<partition>:<offset>``); a consumer that drops repeated
keys sees each source record once, also after a restart from the checkpoint.
The record's own key travels in the header ``source_key``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.operators.delivery import first_deliveries
from landfall.sinks.topics import position_key

SOURCE_KEY_HEADER = "source_key"


def relay_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages as Kafka columns, with their source position."""
    header = F.struct(F.lit(SOURCE_KEY_HEADER).alias("key"), F.col("record_key").cast("binary").alias("value"))
    return first_deliveries(messages.select("partition_id", "record_offset", "record_key", "record_value")).select(
        "partition_id", "record_offset",
        position_key(F.col("partition_id"), F.col("record_offset")).alias("key"),
        F.col("record_value").alias("value"), F.array(header).alias("headers"),
    )


def start_relay(messages: DataFrame, publish: Callable[[DataFrame, int], None], checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Relay a message stream through ``publish(frame, batch_id)``, resuming from ``checkpoint``.

    One writer sends all messages that a micro-batch holds of a source
    partition, by offset. Bound the batches at the source
    (``maxOffsetsPerTrigger`` or ``maxFilesPerTrigger``) to keep writers small.
    """
    def emit(batch: DataFrame, batch_id: int) -> None:
        ordered = batch.repartition("partition_id").sortWithinPartitions("partition_id", "record_offset")
        publish(ordered.select("key", "value", "headers"), batch_id)

    return (relay_messages(messages).writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
