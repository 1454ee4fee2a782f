"""Rejected records are kept unchanged: with the loaded rows they make up every distinct source record."""

import pytest
from pyspark.sql import functions as F

from landfall.plans import orders, readings
from landfall.plans.quarantine import quarantine_load_rejects


@pytest.fixture(scope="module")
def rejects(spark, odd):
    return [r.asDict() for r in quarantine_load_rejects(spark, odd).collect()]


def of(rejects, job):
    return [r for r in rejects if r["job"] == job]


LINE_JOBS = {
    "reformat_vehicle_daily_files": ("vehicle_txt", readings.reformat_vehicle_daily_files),
    "load_scenario_events_table": ("scenario_txt", readings.load_scenario_events_table),
    "named_ids_csv_table": ("named_ids_csv", readings.named_ids_csv_table),
}


@pytest.mark.parametrize("job", LINE_JOBS)
def test_lines_load_or_are_kept(spark, odd, rejects, job):
    topic, load = LINE_JOBS[job]
    stored = spark.read.parquet(f"{odd}/reading_lines.parquet").where(F.col("topic") == topic)
    lines = {f"{r.partition_id}:{r.record_offset}": r.line for r in stored.collect()}
    found = of(rejects, job)
    assert found and len({r["source_id"] for r in found}) == len(found)
    assert len(found) + load(spark, odd).count() == len(lines)
    for r in found:
        line = lines[r["source_id"]]
        assert r["reason"] and r["rule_id"] == 0 and r["content"] == (None if line is None else line.encode())


def test_orders_load_or_are_kept(spark, odd, rejects):
    stored = spark.read.parquet(f"{odd}/order_msgs.parquet").collect()
    values = {f"{r.partition_id}:{r.record_offset}": r.record_value for r in stored}
    found = of(rejects, "load_order_log_hourly")
    assert len(found) + orders.load_order_log_hourly(spark, odd).count() == len(values)
    assert all(r["content"] == (None if values[r["source_id"]] is None else values[r["source_id"]].encode()) for r in found)
