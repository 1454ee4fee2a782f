"""Files rolled over by size, writers of busy partitions, rows without a time, and SQL over a live view."""

import os
import uuid
from collections import Counter, defaultdict
from datetime import datetime, timezone

from pyspark.sql import functions as F

from landfall.plans import contact_landing, readings


def test_sized_landing_has_the_lines_of_the_plain_one(spark, smallest):
    found = contact_landing.land_contacts_in_sized_files(spark, smallest, max_bytes=1000).collect()
    plain = contact_landing.land_contact_json(spark, smallest).collect()
    assert Counter((r.table_name, r.dt, r.line) for r in found) == Counter(map(tuple, plain))
    files = defaultdict(list)
    for r in found:
        files[r.table_name, r.dt, r.file].append(len(r.line.encode()) + 1)
    assert all(sum(f) < 1000 + max(f) for f in files.values()) and len(files) > len({f[:2] for f in files})


def without_coalescing(write):
    """Small shuffle partitions stay apart, as in a micro-batch."""

    def run(committer, rows, batch_id):
        committer.spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            write(committer, rows, batch_id)
        finally:
            committer.spark.conf.unset("spark.sql.adaptive.enabled")

    return run


def test_live_view_answers_sql_with_both_times(spark, odd):
    lines = {(r.partition_id, r.record_offset): r for r in spark.read.parquet(f"{odd}/reading_lines.parquet").where("topic = 'water_sensor_csv'").collect()}
    hours = defaultdict(list)
    for r in lines.values():
        fields = (r.line or "").split(",")
        try:
            ts, vc = int(fields[1]), int(fields[2])
        except (IndexError, ValueError):
            continue
        if fields[2].endswith("\r") or not 0 <= ts < 253402300800000:
            continue
        arrival = int(r.record_ts.replace(tzinfo=timezone.utc).timestamp()) // 3600
        hours[ts // 3600000, arrival].append((fields[0], vc))
    found = readings.query_live_sensor_view(spark, odd).withColumn("e", F.unix_seconds("event_hour")).withColumn("a", F.unix_seconds("arrival_hour"))
    assert {(r.e // 3600, r.a // 3600): (r.readings, r.sensors, r.max_vc) for r in found.collect()} == {
        h: (len(v), len({i for i, _ in v}), max(c for _, c in v)) for h, v in hours.items()
    }


def test_view_with_lateness_closes_windows(spark, tmp):
    at = datetime(2025, 3, 3)
    rows = [("water_sensor_csv", 0, i, f"s{i % 2},{ts},1", at) for i, ts in enumerate((1_000, 2_000, 70_000, 200_000))]
    spark.createDataFrame(rows, "topic string, partition_id int, record_offset long, line string, record_ts timestamp").write.parquet(f"{tmp}/in")
    stream = spark.readStream.schema(spark.read.parquet(f"{tmp}/in").schema).parquet(f"{tmp}/in")
    name = f"v_{uuid.uuid4().hex[:8]}"
    readings.live_sensor_view(stream, name, lateness="10 seconds")
    counts = spark.sql(f"SELECT window.start AS start, n FROM (SELECT window(event_time, '1 minute') AS window, count(*) AS n FROM {name} GROUP BY 1)")
    query = counts.writeStream.option("checkpointLocation", f"{tmp}/ckpt").trigger(availableNow=True).format("parquet").start(f"{tmp}/out")
    query.awaitTermination()
    assert sorted(r.n for r in spark.read.parquet(f"{tmp}/out").collect()) == [1, 2]
