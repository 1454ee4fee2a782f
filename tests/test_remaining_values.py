"""Values of small queries, recomputed in plain Python from the stored tables."""

import datetime as dt
import json
from collections import Counter, defaultdict

from landfall.plans import changes, multiplexed, readings

HOUR = dt.timedelta(hours=1)


def records(spark, root, table):
    """Distinct records of a topic, by position."""
    return {(r.partition_id, r.record_offset): r for r in spark.read.parquet(f"{root}/{table}.parquet").collect()}.values()


def parsed(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def whole_hour(at):
    return at.replace(minute=0, second=0, microsecond=0)


def test_stream_volume(spark, odd):
    expected = defaultdict(lambda: [0, 0])
    for r in records(spark, odd, "mux_msgs"):
        stream = (parsed(r.record_value) or {}).get("streamId")
        cell = expected[stream if stream is None or isinstance(stream, str) else str(stream), whole_hour(r.record_ts)]
        cell[0] += 1
        cell[1] += len((r.record_value or "").encode())
    found = multiplexed.mux_stream_volume_hourly(spark, odd).collect()
    assert {(r.stream_id, r.hour): [r.records, r.bytes] for r in found} == dict(expected)


def test_change_lag(spark, odd):
    expected = defaultdict(list)
    for r in records(spark, odd, "change_msgs"):
        event = parsed(r.record_value)
        if event and event.get("source") and event.get("ts_ms") is not None:
            source = event["source"]
            expected[source["db"], source["table"], source["ts_ms"] // 3_600_000].append(event["ts_ms"] - source["ts_ms"])
    found = {(r.db, r.table_name, int(r.hour.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600): r for r in changes.change_feed_lag(spark, odd).collect()}
    assert {k: (r.events, r.max_lag_ms) for k, r in found.items()} == {k: (len(v), max(v)) for k, v in expected.items()}
    assert all(min(expected[k]) <= r.p50_lag_ms <= r.p95_lag_ms <= r.max_lag_ms for k, r in found.items())


def test_sensor_days_and_export(spark, odd):
    days = defaultdict(list)
    for r in readings.topic_lines(spark, odd, "water_sensor_csv").collect():
        fields = (r.line or "").split(",")
        if len(fields) > 2 and all(f.removeprefix("-").isdecimal() for f in fields[1:3]):
            days[f"{r.record_ts + 8 * HOUR:%Y-%m-%d}"].append(r.record_ts)
    found = readings.sensor_partition_commit_by_arrival(spark, odd).collect()
    assert {tuple(r) for r in found} == {(d, min(v), min(v) + dt.timedelta(seconds=5), len(v)) for d, v in days.items()}
    lines = Counter(":::".join(map(str, r)) for r in readings.load_sensor_table(spark, odd).collect())
    assert Counter(r.line for r in readings.export_sensor_readings_single_file(spark, odd).collect()) == lines


def test_fixed_partition(spark, odd):
    expected = Counter((r.id, r.name, "2025-03-10", "00") for r in readings.named_ids_csv_table(spark, odd).collect())
    assert Counter(map(tuple, readings.named_ids_fixed_partition(spark, odd).collect())) == expected
