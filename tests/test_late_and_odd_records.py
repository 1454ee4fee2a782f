"""Records that come late, and messages whose shape or values are unusual."""

import json
import os
import time
import uuid
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from landfall.functions import json as J
from landfall.functions.text import plain_decimal
from landfall.functions.time import CHINA_ZONE, local_day_text
from landfall.operators.changes import parse_changes
from landfall.plans import archive, keyed_windows, orders
from landfall.sinks.topics import folder_publisher
from landfall.streaming.relay import start_relay

ENVELOPE = "partition_id int, record_offset bigint, record_key string, record_value string, record_ts timestamp"
NOON = datetime(2025, 3, 10, 12)


def message(offset, days_late=0, partition=0, key="k"):
    return partition, offset, key, json.dumps({"id": offset, "event_time": 1741608000000}), NOON - timedelta(days=days_late)


def stream_of(spark, folder, *batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(os.path.join(folder, f"chunk={i}"))
        time.sleep(0.02)
    return spark.readStream.schema(ENVELOPE).option("maxFilesPerTrigger", 1).parquet(f"{folder}/chunk=*")


def test_relay_keeps_order_and_keys_of_each_source_partition(spark, tmp):
    first = [message(o, partition=p, key=None if o % 2 else f"k{o}") for o in range(50, 0, -1) for p in range(3)]
    second = [message(o, partition=p) for o in range(60, 40, -1) for p in range(3)]
    start_relay(stream_of(spark, f"{tmp}/in", first, second), folder_publisher(f"{tmp}/topic"), f"{tmp}/ckpt").awaitTermination()
    sent = spark.read.parquet(f"{tmp}/topic").select(
        "batch_id", F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("n"), F.split("key", ":").alias("at"), "headers")
    for p in range(3):
        rows = sorted(sent.where(F.col("at")[0] == str(p)).collect(), key=lambda r: (r["batch_id"], r["n"]))
        assert [int(r["at"][1]) for r in rows] == list(range(1, 61))
        assert len({(r["batch_id"], r["file"]) for r in rows}) == 2
        assert [r["headers"][0]["value"] for r in rows[:2]] == [None, b"k2"]


def test_only_one_complete_object_is_json(spark):
    good = ['{"a":1}', ' {"a":{"b":[1]}}\r\n', '{"a":"}"}', "{}"]
    bad = ['{"a":1}}', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1} x', '{"a":1', "[1]", "1", "null", "", None, '{"a":1}]', '{"a":1},"b":2}']
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    parsed = {r["t"]: r["ok"] for r in df.select("t", J.parse_object(F.col("t")).isNotNull().alias("ok")).collect()}
    assert [t for t, ok in parsed.items() if ok] == good


def test_every_integer_event_time_has_a_day(spark):
    times = {1741608000000: "20250310", 0: "19700101", -1: "19700101", -86_400_000: "19691231", None: None}
    # A day past year 9999 is checked against the same day some whole 400-year cycles earlier.
    cycle = 146_097 * 86_400_000
    cycles, rest = divmod(1741608000000000, cycle)
    same = datetime(1970, 1, 1) + timedelta(milliseconds=rest, hours=8)
    times[1741608000000000] = f"{same.year + 400 * cycles}{same:%m%d}"
    df = spark.createDataFrame([(t,) for t in times], "t bigint")
    assert {r["t"]: r["d"] for r in df.select("t", local_day_text(F.col("t"), CHINA_ZONE).alias("d")).collect()} == times


def test_decimals_have_no_exponent(spark):
    values = {12345678.5: "12345678.5", 1e22: "10000000000000000000000.0", 0.00001: "0.00001", 67.0: "67.0", 0.1: "0.1", -2.5e7: "-25000000.0"}
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert {r["v"]: r["t"] for r in df.select("v", plain_decimal(F.col("v")).alias("t")).collect()} == values


def test_change_events_of_tables_with_text_ids_are_kept(spark):
    rows = [(json.dumps({"op": "c", "after": {"id": i, "name": "n"}, "source": {"db": "d", "table": "t"}}),) for i in (7, "a-7")]
    events = parse_changes(spark.createDataFrame(rows, "record_value string")).collect()
    assert sorted((r["op"], r["after_id"] or 0) for r in events) == [("c", 0), ("c", 7)]


def test_order_hours_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT explode(array(TIMESTAMP_NTZ'2025-03-09 02:30:00', TIMESTAMP_NTZ'2025-03-09 03:30:00')) AS t")
        assert times.select(orders.order_hour(F.col("t"))).distinct().count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def in_arrival_order(spark, path, folder, chunks=3):
    """A stored topic as a stream of several batches, in arrival order."""
    rows = spark.read.parquet(path).select("partition_id", "record_offset", "record_key", "record_value", "record_ts")
    rows = sorted(rows.collect(), key=lambda r: (r["record_ts"], r["partition_id"], r["record_offset"]))
    size = -(-len(rows) // chunks)
    return stream_of(spark, folder, *(rows[i:i + size] for i in range(0, len(rows), size)))


def test_every_keyed_event_is_counted_or_late(spark, smallest, tmp):
    stream = in_arrival_order(spark, f"{smallest}/keyed_msgs.parquet", f"{tmp}/in")
    keyed_windows.start_counted_or_late(stream, f"{tmp}/out", f"{tmp}/ckpt").awaitTermination()
    counts = spark.read.parquet(f"{tmp}/out/window_counts").groupBy(
        F.timestamp_millis("window_start_ms").alias("start"), "id").agg(F.sum("count").alias("n"))
    expected = keyed_windows.sliding_keyed_counts(spark, smallest).select("window_start", "id", "count")
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, expected.collect()))
    outcome = keyed_windows.keyed_stream_counted_or_late(spark, smallest)
    late = spark.read.parquet(f"{tmp}/out/records").where("late = 'true'").select("partition_id", "record_offset")
    position = lambda df: sorted((r["partition_id"], r["record_offset"]) for r in df.collect())
    assert position(late) == position(outcome.where("late")) == position(keyed_windows.late_keyed_records(spark, smallest))
    assert outcome.agg(F.sum("counted_windows")).first()[0] == expected.agg(F.sum("count")).first()[0]


def test_archive_holds_every_record_unchanged(spark, smallest):
    got = archive.archive_broker_topics(spark, smallest)
    for name in ("order_msgs", "change_msgs"):
        stored = spark.read.parquet(f"{smallest}/{name}.parquet").dropDuplicates(["partition_id", "record_offset"])
        columns = ["partition_id", "record_offset", "record_key", "record_value"]
        want = stored.select(*columns, F.col("record_ts").alias("arrived_at"), F.date_format(
            F.col("record_ts") + F.expr("INTERVAL 8 HOURS"), "yyyy-MM-dd HH").alias("hour"))
        have = got.where(F.col("topic") == name).select(*columns, "arrived_at", F.concat_ws(" ", "dt", "hr"))
        assert have.count() == want.count() and have.exceptAll(want).isEmpty()
