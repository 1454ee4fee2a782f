"""Remaining derived reports against plain Python."""

import datetime as dt
import json
from collections import Counter

from landfall.operators.changes import file_sequence
from landfall.plans import changes, contact_landing, words
from pyspark.sql import functions as F
from tests.test_brute_force_more import rows_of, unique
from tests.test_changes import replay


def test_users_as_of_time(spark, odd):
    events = changes.capture_changes(spark, odd).withColumn("seq", file_sequence(F.col("binlog_file"))).collect()
    history, _ = replay([e.asDict() for e in events])
    instant = int(dt.datetime(2025, 3, 9, tzinfo=dt.timezone.utc).timestamp() * 1000)
    live = {}
    for (rid, version), (name, start, end, _) in history.items():
        if start <= instant and (end is None or end > instant) and version > live.get(rid, (0, None))[0]:
            live[rid] = (version, name)
    got = {r["id"]: (r["version"], r["name"]) for r in changes.users_as_of_time(spark, odd).collect()}
    assert got == live


def test_window_count_payloads(spark, odd):
    counts = {(r["window_start"], r["word"]): r for r in words.sliding_word_counts(spark, odd).collect()}
    published = words.publish_window_counts_json(spark, odd).collect()
    assert len(published) == len(counts)
    for r in published:
        source = counts[(r["window_start"], r["word"])]
        epoch = dt.datetime(1970, 1, 1)
        assert json.loads(r["payload"]) == {
            "word": source["word"], "count": source["count"],
            "window_start": (source["window_start"] - epoch) // dt.timedelta(milliseconds=1),
            "window_end": (source["window_end"] - epoch) // dt.timedelta(milliseconds=1)}


def test_reject_counts_by_hour(spark, odd):
    times = {(r["partition_id"], r["record_offset"]): r["record_ts"] for r in unique(rows_of(spark, odd, "contact_msgs"))}
    expected = Counter()
    for r in contact_landing.contact_rejects(spark, odd).collect():
        ts = times[(r["partition_id"], r["record_offset"])]
        expected[(ts.replace(minute=0, second=0, microsecond=0), r["reason"])] += 1
    got = Counter({(r["hour"], r["reason"]): r["records"] for r in contact_landing.reject_counts_by_hour(spark, odd).collect()})
    assert got == expected
