"""Activity messages of the second broker: connector options and columns, lineage landing, republishing."""

import json

import pytest
from landfall.sinks.pulsar import pulsar_frame
from landfall.sinks.topics import folder_publisher, read_topic_folder
from landfall.sources.pulsar import pulsar_messages, source_options
from landfall.streaming.activity import start_activity_republisher

# Activity messages made up for the tests; one is not JSON, one not UTF-8, one repeats a message id.
MESSAGES = [
    ("1:0:0:-1", 1741000000, b'{"id":7,"activity_name":"\xe6\xba\x80\xe6\xb8\x9b sale","event_time":"1741000000123"}'),
    ("1:1:0:-1", 1741000001, b"not json"),
    ("1:2:0:-1", 1741000001, b'{"id":"\xff"}'),
    ("1:0:0:-1", 1741000000, b'{"id":7,"activity_name":"\xe6\xba\x80\xe6\xb8\x9b sale","event_time":"1741000000123"}'),
]
SCHEMA = "message_id string, publish_time timestamp, payload binary"


def store(spark, folder, messages):
    rows = spark.createDataFrame(messages, "message_id string, seconds bigint, payload binary")
    rows.selectExpr("message_id", "timestamp_seconds(seconds) AS publish_time", "payload").write.mode("append").parquet(folder)


def test_source_options_name_subscription_and_start():
    assert source_options("pulsar://broker:6650", "promo", "landing", "latest") == {
        "service.url": "pulsar://broker:6650", "topic": "promo", "predefinedSubscription": "landing",
        "startingOffsets": "latest"}
    with pytest.raises(ValueError):
        source_options("pulsar://broker:6650", "promo", "landing", "yesterday")


def test_connector_columns(spark):
    raw = spark.sql("SELECT X'0801' AS __messageId, TIMESTAMP_SECONDS(5) AS __publishTime, 'promo' AS __topic, 'x' AS value")
    row = pulsar_messages(raw).selectExpr("message_id", "unix_seconds(publish_time)", "topic", "payload").first()
    assert tuple(row) == ("CAE=", 5, "promo", b"x")
    assert pulsar_frame(spark.sql("SELECT 'k' AS key, '{}' AS value, 3 AS more")).first().asDict() == {"__key": "k", "value": "{}"}


def test_republishing_adds_metadata_and_resumes(spark, tmp):
    def run():
        query = start_activity_republisher(spark.readStream.schema(SCHEMA).parquet(f"{tmp}/in"),
                                           folder_publisher(f"{tmp}/topic"), f"{tmp}/ckpt")
        query.awaitTermination()
        return [p["observedMetrics"]["republish"] for p in query.recentProgress if p["numInputRows"]]

    store(spark, f"{tmp}/in", MESSAGES)
    assert [(m["published"], m["rejected"]) for m in run()] == [(1, 2)]
    store(spark, f"{tmp}/in", [
        MESSAGES[0], ("2:0:0:-1", 1741000002, b'{"publishTime":"x","a":1,"a":{"z":null,"b":[2]},"n":null,"messageId":0}')])
    run()
    assert spark.read.parquet(f"{tmp}/topic").count() == 2
    sent = {r["key"]: json.loads(r["value"]) for r in read_topic_folder(spark, f"{tmp}/topic").collect()}
    assert sent == {
        "1:0:0:-1": {"id": 7, "activity_name": "満減 sale", "event_time": "1741000000123", "messageId": "1:0:0:-1",
                     "publishTime": 1741000000000},
        "2:0:0:-1": {"a": {"z": None, "b": [2]}, "n": None, "messageId": "2:0:0:-1", "publishTime": 1741000002000},
    }
