"""Delimited reading jobs against plain-Python parsing of the same lines."""

import csv
import datetime as dt
import io
import re
from collections import Counter

from landfall.plans import readings

INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def lines_of(spark, root, topic):
    seen, out = set(), []
    for r in spark.read.parquet(f"{root}/reading_lines.parquet").collect():
        key = (r["topic"], r["partition_id"], r["record_offset"])
        if r["topic"] == topic and key not in seen:
            seen.add(key)
            out.append(r)
    return sorted(out, key=lambda r: (r["record_ts"], r["partition_id"], r["record_offset"]))


def int_in(text, bits):
    if text is None or not INTEGER.fullmatch(text):
        return None
    n = int(text)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def sensor(line, sep):
    if not line:
        return "empty", None
    f = line.split(sep)
    if len(f) < 3:
        return "too_few_fields", None
    ts, vc = int_in(f[1], 64), int_in(f[2], 32)
    if ts is None or vc is None:
        return "bad_number", None
    return None, (f[0], ts, vc)


def vehicle(line):
    if not line:
        return "empty", None
    f = line.split(" ")
    if len(f) < 3:
        return "too_few_fields", None
    speed = float(f[1]) if DECIMAL.fullmatch(f[1]) else None
    ts = int_in(f[2], 64)
    if speed is None or ts is None:
        return "bad_number", None
    return None, (f[0], speed, ts)


def local(ts, fmt):
    return (ts.replace(tzinfo=None) + dt.timedelta(hours=8)).strftime(fmt)


def test_sensor_tables(spark, odd):
    txt = Counter(row for _, row in (sensor(r["line"], " ") for r in lines_of(spark, odd, "water_sensor_txt")) if row)
    assert Counter(tuple(r) for r in readings.load_sensor_table(spark, odd).collect()) == txt
    daily = Counter()
    for r in lines_of(spark, odd, "water_sensor_csv"):
        why, row = sensor(r["line"], ",")
        if row:
            daily[(*row, local(r["record_ts"], "%Y-%m-%d"))] += 1
    assert Counter(tuple(r) for r in readings.load_sensor_daily_by_arrival(spark, odd).collect()) == daily


def test_reject_counts(spark, odd):
    expected = Counter()
    for topic, parse in (("water_sensor_csv", lambda s: sensor(s, ",")), ("water_sensor_txt", lambda s: sensor(s, " ")),
                         ("vehicle_txt", vehicle),
                         ("scenario_txt", lambda s: ("empty", None) if not s else
                          (("too_few_fields", None) if len(s.split(" ")) < 17 else (None, s)))):
        for r in lines_of(spark, odd, topic):
            why, _ = parse(r["line"])
            if why:
                expected[(topic, why)] += 1
    got = Counter({(r["topic"], r["reason"]): r["lines"] for r in readings.reading_reject_counts(spark, odd).collect()})
    assert got == expected


def test_vehicle_lines_and_watermark(spark, odd):
    lines, behind, best = Counter(), {}, None
    for r in lines_of(spark, odd, "vehicle_txt"):
        _, row = vehicle(r["line"])
        if not row:
            continue
        car, speed, ts = row
        lines[(local(r["record_ts"], "%Y%m%d"), f"{car},{speed!r},{ts}")] += 1
        if best is not None and ts < best:
            behind[(r["partition_id"], r["record_offset"])] = (car, ts, best)
        best = ts if best is None else max(best, ts)
    assert Counter(tuple(r) for r in readings.reformat_vehicle_daily_files(spark, odd).collect()) == lines
    got = {(r["partition_id"], r["record_offset"]): (r["car_no"], r["ts"], r["watermark_ms"])
           for r in readings.vehicle_readings_behind_watermark(spark, odd).collect()}
    assert got == behind


def test_scenario_named_ids_and_city_files(spark, odd):
    scenario = Counter()
    for r in lines_of(spark, odd, "scenario_txt"):
        f = (r["line"] or "").split(" ")
        if r["line"] and len(f) >= 17:
            scenario[tuple(f[:17])] += 1
    assert Counter(tuple(r) for r in readings.load_scenario_events_table(spark, odd).collect()) == scenario
    named = {}
    for r in lines_of(spark, odd, "named_ids_csv"):
        text = (r["line"] or "")
        text = text[:-1] if text.endswith("\r") else text
        if not text:
            continue
        fields = next(csv.reader(io.StringIO(text), delimiter=",", quotechar='"'))
        if len(fields) >= 2 and int_in(fields[0], 64) is not None:
            named[(r["partition_id"], r["record_offset"])] = (int(fields[0]), fields[1])
    got = {(r["partition_id"], r["record_offset"]): (r["id"], r["name"])
           for r in readings.named_ids_csv_table(spark, odd).collect()}
    assert got == named
    city = Counter((local(r["record_ts"], "%Y-%m-%d"), r["line"]) for r in lines_of(spark, odd, "city_product_csv")
                   if r["line"] is not None)
    assert Counter(tuple(r) for r in readings.city_product_daily_files(spark, odd).collect()) == city
