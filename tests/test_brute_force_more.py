"""More whole-table checks against plain-Python versions, and approximate results within their bounds."""

import datetime as dt
import json
import math
import re
from collections import Counter

from landfall.plans import  keyed_windows

INTEGER = re.compile(r"[+-]?[0-9]+")


def rows_of(spark, root, table):
    return spark.read.parquet(f"{root}/{table}.parquet").collect()


def unique(rows):
    seen, out = set(), []
    for r in rows:
        if (r["partition_id"], r["record_offset"]) not in seen:
            seen.add((r["partition_id"], r["record_offset"]))
            out.append(r)
    return sorted(out, key=lambda r: (r["record_ts"], r["partition_id"], r["record_offset"]))


def as_object(text):
    if text is None or not text.strip(" \t\r\n").endswith("}") or not text.lstrip(" \t\r\n").startswith("{"):
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def scalar_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return repr(v) if isinstance(v, float) else str(v)


def integer(v, bits):
    text = scalar_text(v)
    if text is None or not INTEGER.fullmatch(text):
        return None
    n = int(text)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def keyed_events(spark, root):
    best, out = None, []
    for r in unique(rows_of(spark, root, "keyed_msgs")):
        doc = as_object(r["record_value"])
        if doc is None or not isinstance(doc.get("id"), str) or type(doc.get("ts")) is not int:
            continue
        out.append((r, doc["id"], doc["ts"], best))
        best = doc["ts"] if best is None else max(best, doc["ts"])
    return out


def test_late_and_tumbling(spark, odd):
    events = keyed_events(spark, odd)
    late = {(r["partition_id"], r["record_offset"]): (i, ts, m) for r, i, ts, m in events
            if m is not None and ts // 10_000 * 10_000 + 32_000 <= m}
    got = {(r["partition_id"], r["record_offset"]): (r["id"], r["ts"], r["max_earlier_ts"])
           for r in keyed_windows.late_keyed_records(spark, odd).collect()}
    assert got == late
    tumbling = Counter()
    for _, i, ts, m in events:
        start = ts // 30_000 * 30_000
        if m is None or start + 32_000 > m:
            tumbling[(start, i)] += 1
    got_t = Counter({(int(r["window_start"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000), r["id"]): r["count"]
                     for r in keyed_windows.keyed_tumbling_counts(spark, odd).collect()})
    assert got_t == tumbling


def access_events(spark, root):
    out = []
    for r in unique(rows_of(spark, root, "access_msgs")):
        doc = as_object(r["record_value"])
        if doc is None:
            continue
        out.append((r, doc, integer(doc.get("ts"), 64)))
    return out
