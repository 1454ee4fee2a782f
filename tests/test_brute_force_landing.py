"""Every contact rule, rejects, late partitions, volumes and coverage against plain Python."""

import datetime as dt
import json
import re
from collections import Counter

from landfall.plans import contact_landing
from tests.test_brute_force_more import as_object, rows_of, unique
from tests.test_brute_force import java_split_columns, value_text

INTEGER = re.compile(r"[+-]?[0-9]+")


def contact_rules(spark, root):
    return sorted(((r["id"], r["sink_table"], java_split_columns(r["sink_columns"]))
                   for r in rows_of(spark, root, "routing_config")
                   if r["source_table"] == "contact_info" and r["sink_columns"] is not None))


def land(doc, offset, cols):
    """(reason, dt, line) of one message under one rule."""
    if doc is None:
        return "not_json_object", None, None
    doc = dict(doc, offset=offset)
    day = ""
    if "event_time" in cols:
        raw = doc.get("event_time")
        if raw is None:
            return "no_event_time", None, None
        text = value_text(raw)
        if isinstance(raw, (bool, float, dict, list)) or not INTEGER.fullmatch(text):
            return "bad_event_time", None, None
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(text) + 8 * 3600 * 1000)).strftime("%Y%m%d")
    used, parts = set(), []
    for c in cols:
        v = "" if c in used else value_text(doc.get(c))
        used.add(c)
        parts.append(v.replace("|", ",").replace("\r", "").replace("\n", ""))
    line = "^".join(parts)
    return (None, day, line) if line else ("empty_line", None, None)


def test_all_rules_rejects_and_reports(spark, odd):
    rules = contact_rules(spark, odd)
    records = unique(rows_of(spark, odd, "contact_msgs"))
    lines, rejects, late, volume = Counter(), {}, {}, Counter()
    flagship = [r for r in rules if r[0] == 1][0]
    for r in records:
        doc = as_object(r["record_value"])
        for rule_id, table, cols in rules:
            why, day, line = land(doc, r["record_offset"], cols)
            if r["record_value"] is None:
                why = "tombstone"
            if why is None:
                lines[(table, day, line)] += 1
                volume[(table, day)] += len(line.encode("utf-8")) + 1
                if rule_id == 1:
                    arrival = (r["record_ts"].replace(tzinfo=None) + dt.timedelta(hours=8)).strftime("%Y%m%d")
                    total, n_late, last = late.get((table, day), (0, 0, None))
                    is_late = arrival > day
                    late[(table, day)] = (total + 1, n_late + is_late,
                                          max(filter(None, [last, r["record_ts"] if is_late else None]), default=None))
            elif rule_id == flagship[0]:
                rejects[(r["partition_id"], r["record_offset"])] = (why, r["record_value"])
    got_lines = Counter(tuple(x) for x in contact_landing.land_contact_all_rules(spark, odd).collect())
    assert got_lines == lines
    got_rejects = {(x["partition_id"], x["record_offset"]): (x["reason"], x["record_value"])
                   for x in contact_landing.contact_rejects(spark, odd).collect()}
    assert got_rejects == rejects
    got_volume = Counter({(x["table_name"], x["dt"]): x["bytes"] for x in contact_landing.landing_volume_by_day(spark, odd).collect()})
    assert got_volume == volume
    got_late = {(x["table_name"], x["dt"]): (x["lines"], x["late_lines"], x["last_arrival"])
                for x in contact_landing.late_contact_partitions(spark, odd).collect()}
    assert got_late == {k: v for k, v in late.items() if v[1] > 0}


def test_column_coverage(spark, odd):
    docs = [as_object(r["record_value"]) for r in unique(rows_of(spark, odd, "contact_msgs"))]
    docs = [d for d in docs if d is not None]
    expected = {}
    for rule_id, _, cols in contact_rules(spark, odd):
        for pos, name in enumerate(cols, start=1):
            present = len(docs) if name == "offset" else sum(1 for d in docs if d.get(name) is not None)
            expected[(rule_id, pos)] = (name, present, len(docs))
    got = {(r["rule_id"], r["position"]): (r["column_name"], r["present"], r["total"])
           for r in contact_landing.routing_column_coverage(spark, odd).collect()}
    assert got == expected
