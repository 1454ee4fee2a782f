"""Message frames for topics, committed-offset starts, and strict access-log parsing."""

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F
from landfall.sinks.topics import fixed_partition, kafka_frame, position_key, to_json_keep_nulls
from landfall.sources.streams import from_committed_offsets, kafka_starting_offsets

ENVELOPE = "partition_id int, record_offset bigint, record_key string, record_value string, record_ts timestamp"


def test_json_keeps_nulls_and_keys(spark):
    df = spark.createDataFrame([("u1", None, "2025-03-01", "08")], "user_id string, order_amount double, dt string, hr string")
    payload = df.select(to_json_keep_nulls(*[F.col(c) for c in df.columns]).alias("p")).first()["p"]
    assert json.loads(payload) == {"user_id": "u1", "order_amount": None, "dt": "2025-03-01", "hr": "08"}


def test_kafka_frame_and_keys(spark):
    df = spark.createDataFrame([(3, 17, "v")], "partition_id int, record_offset bigint, value string").repartition(2)
    frame = kafka_frame(df, position_key(F.col("partition_id"), F.col("record_offset")), F.col("value"), fixed_partition(4))
    row = frame.first()
    assert frame.columns == ["key", "value", "partition"] and row["key"] == "3:17" and 0 <= row["partition"] < 4


def test_committed_offsets(spark):
    assert json.loads(kafka_starting_offsets("contact_info", {1: 40, 0: 7})) == {"contact_info": {"0": 7, "1": 40}}
    records = spark.createDataFrame([(0, o) for o in range(10)] + [(1, o) for o in range(5)], "partition_id int, record_offset bigint")
    committed = spark.createDataFrame([(0, 6)], "partition_id int, committed_offset bigint")
    kept = from_committed_offsets(records, committed)
    assert sorted(tuple(r) for r in kept.collect()) == [(0, 6), (0, 7), (0, 8), (0, 9)] + [(1, o) for o in range(5)]


def write_access_topic(spark, folder, values):
    t0 = dt.datetime(2025, 3, 3)
    rows = [(0, i, None, v, t0 + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(os.path.join(folder, "access_msgs.parquet"))


def test_relay_frame_drops_copies(spark, tmp):
    from landfall.streaming.relay import relay_messages
    t0 = dt.datetime(2025, 3, 3)
    rows = [(0, 1, "k", "a", t0), (0, 1, "k", "a", t0), (1, 1, None, None, t0)]
    folder = os.path.join(tmp, "in")
    spark.createDataFrame(rows, ENVELOPE).write.parquet(folder)
    stream = spark.readStream.schema(ENVELOPE).parquet(folder)
    out = os.path.join(tmp, "out")
    (relay_messages(stream).writeStream.format("parquet").option("checkpointLocation", os.path.join(tmp, "c"))
     .trigger(availableNow=True).start(out)).awaitTermination()
    assert sorted((r["key"], r["value"]) for r in spark.read.parquet(out).collect()) == [("0:1", "a"), ("1:1", None)]
