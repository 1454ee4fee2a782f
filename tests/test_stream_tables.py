"""One table per registered stream, against plain Python, and landing that replays with its own registry version."""

import json
import os

import pytest
from pyspark.sql import functions as F

from landfall.plans import multiplexed as mux


def text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, float):
        return repr(value).removesuffix(".0")
    return json.dumps(value, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_equal_plain_python(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    versions = []
    for r in sorted(spark.read.parquet(f"{root}/stream_registry.parquet").collect(), key=lambda r: r.loaded_at):
        tables = json.loads(r.config)["tableMap"]
        versions.append((r.loaded_at, {s: [c["colName"] for c in t["colums"]] for s, t in tables.items()}))
    expected = {}
    for r in spark.read.parquet(f"{root}/mux_msgs.parquet").collect():
        try:
            record = json.loads(r.record_value or "")
        except ValueError:
            continue
        in_force = [streams for at, streams in versions if at <= r.record_ts]
        stream = text(record.get("streamId")) if isinstance(record, dict) else None
        if in_force and stream in in_force[-1]:
            listed = in_force[-1][stream]
            names = sorted({c for _, streams in versions for c in streams.get(stream, [])}, key=str.encode)
            fields = [(c, text(record.get(c)) if c in listed else None) for c in names]
            other = {k: v for k, v in record.items() if k not in (*listed, *mux.CONTROL_KEYS) and v is not None}
            expected[r.partition_id, r.record_offset] = stream, fields, other
    found = mux.load_streams_as_tables(spark, root).collect()
    assert len(found) == len(expected)
    assert {(r.partition_id, r.record_offset): (r.stream_id, [tuple(f) for f in r.fields], json.loads(r.other)) for r in found} == expected


def test_new_columns_reach_tables_with_rows(spark, smallest, tmp):
    registry = mux.read_registry(spark, smallest)
    records = mux.with_registry(spark, smallest, mux.mux_records(spark, smallest)).where("stream_id = '7003'")
    first = registry.agg(F.min("version")).first()[0]
    name = f"growing_{os.path.basename(tmp).replace('-', '_')}"
    tables, _ = mux.load_streams(records.where(F.col("registry_version") == first), registry.where(F.col("version") == first), name, f"{tmp}/t")
    before = spark.table(tables["7003"])
    n, columns = before.count(), before.columns
    tables, _ = mux.load_streams(records.where(F.col("registry_version") != first), registry, name, f"{tmp}/t")
    after = spark.table(tables["7003"])
    assert "merchant" in after.columns and "merchant" not in columns
    assert n and after.count() == records.where("registered").count() > n
