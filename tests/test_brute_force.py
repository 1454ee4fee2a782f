"""Whole-table checks of window, commit-time and multiplexed jobs against plain-Python versions."""

import datetime as dt
import json
import re
from collections import Counter

import pytest

from landfall.plans import keyed_windows, multiplexed

INTEGER = re.compile(r"[+-]?[0-9]+")


def envelope_rows(spark, root, table):
    rows = spark.read.parquet(f"{root}/{table}.parquet").collect()
    seen, out = set(), []
    for r in rows:
        if (r["partition_id"], r["record_offset"]) in seen:
            continue
        seen.add((r["partition_id"], r["record_offset"]))
        out.append(r)
    return sorted(out, key=lambda r: (r["record_ts"], r["partition_id"], r["record_offset"]))


def json_object(text):
    if text is None or not text.strip(" \t\r\n").endswith("}"):
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def utc_ms(ts):
    return int(ts.replace(tzinfo=ts.tzinfo or dt.timezone.utc).timestamp() * 1000)


@pytest.mark.parametrize("folder", ["odd", "smallest"])
def test_sliding_keyed_counts(spark, request, folder):
    root = request.getfixturevalue(folder)
    best, counts = None, Counter()
    for r in envelope_rows(spark, root, "keyed_msgs"):
        doc = json_object(r["record_value"])
        if doc is None or not isinstance(doc.get("id"), str) or type(doc.get("ts")) is not int:
            continue
        ts = doc["ts"]
        last = ts // 10_000 * 10_000
        for start in (last - 20_000, last - 10_000, last):
            if best is None or start + 30_000 + 2_000 > best:
                counts[(start, doc["id"])] += 1
        best = ts if best is None else max(best, ts)
    got = Counter({(utc_ms(r["window_start"]), r["id"]): r["count"]
                   for r in keyed_windows.sliding_keyed_counts(spark, root).collect()})
    assert got == counts


def test_multiplexed_lines(spark, odd):
    registry = sorted(spark.read.parquet(f"{odd}/stream_registry.parquet").collect(), key=lambda r: r["loaded_at"])
    tables = [(r["loaded_at"], {sid: [c["colName"] for c in spec.get("colums", []) if "colName" in c]
                                for sid, spec in json.loads(r["config"])["tableMap"].items()}) for r in registry]

    def text(v):
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (dict, list)):
            return json.dumps(v, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
        if isinstance(v, float):
            return repr(v)
        return str(v)

    def clean(s):
        return s.replace("|", ",").replace("\r", "").replace("\n", "")

    control = {"streamId", "sink_dir", "once_filter", "sync_count"}
    expected = Counter()
    for r in envelope_rows(spark, odd, "mux_msgs"):
        doc = json_object(r["record_value"])
        if doc is None or doc.get("streamId") is None or doc.get("sink_dir") is None:
            continue
        current = [t for at, t in tables if at <= r["record_ts"]]
        cols = current[-1].get(text(doc["streamId"])) if current else None
        if cols is None:
            continue
        rest = {k: v for k, v in doc.items() if k not in control and k not in cols and v is not None}
        residual = json.dumps(rest, sort_keys=True, separators=(",", ":"), ensure_ascii=False) if rest else "{}"
        values = ["" if doc.get(c) is None else clean(text(doc[c])) for c in cols]
        local = r["record_ts"] + dt.timedelta(hours=8)
        expected[(text(doc["sink_dir"]), local.strftime("%Y%m%d"), "|".join([clean(residual), *values]))] += 1
    got = Counter(tuple(r) for r in multiplexed.land_multiplexed_streams(spark, odd).collect())
    assert got == expected


def java_split_columns(text):
    if text == "":
        return [""]
    parts = text.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def value_text(v):
    if v is None:
        return ""
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return repr(v) if isinstance(v, float) else str(v)


def test_order_totals(spark, odd):
    from landfall.plans import orders

    pattern = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}")
    number = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")

    def as_number(v):
        if v is None or isinstance(v, bool) or isinstance(v, (dict, list)):
            return None
        text = value_text(v)
        return float(text) if number.fullmatch(text) else None

    best, groups = None, {}
    for r in envelope_rows(spark, odd, "order_msgs"):
        doc = json_object(r["record_value"])
        if doc is None or not isinstance(doc.get("log_ts"), str) or not pattern.fullmatch(doc["log_ts"]):
            continue
        try:
            log_ts = dt.datetime.strptime(doc["log_ts"], "%Y-%m-%d %H:%M:%S.%f")
        except ValueError:
            continue
        start = log_ts.replace(minute=0, second=0, microsecond=0)
        late = best is not None and start + dt.timedelta(hours=1) <= best - dt.timedelta(seconds=5)
        best = log_ts if best is None else max(best, log_ts)
        if late:
            continue
        user = None if doc.get("user_id") is None else value_text(doc.get("user_id"))
        g = groups.setdefault((start, user), [0, [], []])
        g[0] += 1
        g[1].append(as_number(doc.get("order_amount")))
        g[2].append(as_number(doc.get("order_total_amount")))

    def total(values):
        vs = [v for v in values if v is not None]
        return round(sum(vs), 6) if vs else None

    expected = {k: (n, total(a), total(t)) for k, (n, a, t) in groups.items()}
    got = {(r["window_start"], r["user_id"]): (r["orders"], None if r["amount"] is None else round(r["amount"], 6),
                                               None if r["total_amount"] is None else round(r["total_amount"], 6))
           for r in orders.order_totals_per_user_hourly(spark, odd).collect()}
    assert got == expected
