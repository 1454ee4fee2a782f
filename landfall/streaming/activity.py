"""Republishing activity messages with their id and publish time added to the payload."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.functions import json as J
from landfall.session import prepare
from landfall.sources.tables import distinct_records

MESSAGE_ID_KEY = "messageId"
PUBLISH_TIME_KEY = "publishTime"


def with_metadata(obj: Column, message_id: Column, publish_time: Column) -> Column:
    """JSON text of an object with the message's id and publish time (epoch ms) in place of keys of those names."""
    own = F.map_filter(J.object_map(obj), lambda k, v: ~k.isin(MESSAGE_ID_KEY, PUBLISH_TIME_KEY))
    added = F.create_map(F.lit(MESSAGE_ID_KEY), message_id.cast("variant"),
                         F.lit(PUBLISH_TIME_KEY), F.unix_millis(publish_time).cast("variant"))
    return F.to_json(F.map_concat(own, added))


def start_activity_republisher(messages: DataFrame, publish: Callable[[DataFrame, int], None], checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Publish each activity message once through ``publish(frame, batch_id)``, resuming from ``checkpoint``.

    ``messages`` has ``message_id, publish_time, payload``, from
    :func:`landfall.sources.pulsar.read_pulsar` or a stored topic. Payloads that
    are not valid UTF-8 or not a JSON object are left out; the query's progress
    counts them as ``rejected`` under the observed metric ``republish``.
    """
    prepare(messages.sparkSession)
    text = F.col("payload").cast("string")
    unique = distinct_records(messages, ["message_id"]).select(
        "message_id", "publish_time", F.when(F.is_valid_utf8(text), text).alias("value"))
    parsed = J.with_parsed_object(unique, "value").observe(
        "republish", F.count("obj").alias("published"), F.count(F.when(F.col("obj").isNull(), 1)).alias("rejected"))
    frame = parsed.where(F.col("obj").isNotNull()).select(
        F.col("message_id").alias("key"),
        with_metadata(F.col("obj"), F.col("message_id"), F.col("publish_time")).alias("value"))
    return (frame.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
