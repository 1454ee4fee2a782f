"""Landing lines: worked rule cases and a plain-Python reimplementation on whole tables."""

import datetime as dt
import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from landfall.operators.landing import LandingRule, land_all
from landfall.plans import contact_landing
from landfall.session import scratch_path
from landfall.sources.config import split_column_list

RULE_CASES = [
    ("a,b,c", '{"a":1,"b":null,"z":9}', "", "1^^"),
    ("a,b,c", "{}", "", "^^"),
    ("a", "{}", None, None),
    ("a,b", '{"a":"x|y\\r\\nz","b":true}', "", "x,yz^true"),
    ("a,b", '{"a":"x^y","b":2}', "", "x^y^2"),
    ("a,a", '{"a":1}', "", "1^"),
    ("a,b", '{"A":1,"b":{"k":[1, 2]}}', "", '^{"k":[1,2]}'),
    ("a,b", '{"a":1,"a":2,"b":3}', "", "2^3"),
    ("id,event_time", '{"id":4,"event_time":"1766387454000"}', "20251222", "4^1766387454000"),
    ("id,event_time", '{"id":4,"event_time":1754997551}', "19700121", "4^1754997551"),
    ("id,event_time", '{"id":4}', None, None),
    ("a,b", "{bad", None, None),
]


@pytest.mark.parametrize("columns,message,dt_,line", RULE_CASES)
def test_rule_cases(spark, columns, message, dt_, line):
    rule = LandingRule(1, "t", split_column_list(columns))
    df = spark.createDataFrame([(0, 0, message)], "partition_id int, record_offset bigint, record_value string")
    row = land_all(df, [rule]).first()
    if line is None:
        assert row["reject_reason"] is not None
    else:
        assert (row["reject_reason"], row["dt"], row["line"]) == (None, dt_, line)


def test_trailer_cases(spark):
    df = spark.createDataFrame([("m1", 5, '{"a":1}')], "mid string, pt bigint, record_value string")
    overrides = {"messageId": F.col("mid"), "publishTime": F.col("pt").cast("string")}
    for columns, expected in [("a,b", "1^^m1^5"), ("a,publishTime", "1^5^m1^null")]:
        rule = LandingRule(1, "t", split_column_list(columns))
        trailer = [F.lit("null") if k in rule.columns else v for k, v in overrides.items()]
        row = land_all(df, [rule], keep=("mid",), overrides=overrides, trailer=trailer).first()
        assert row["line"] == expected


def test_column_list_split():
    assert split_column_list("a,b,") == ("a", "b")
    assert split_column_list("a,,b") == ("a", "", "b")
    assert split_column_list("id, name") == ("id", " name")


# A plain-Python statement of the landing rule, used to check the Spark job row for row.
def text_of(value):
    if value is None:
        return ""
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (dict, list)):
        return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return str(value)


def expected_lines(rows, columns, table):
    out = Counter()
    seen_positions = set()
    for pid, off, value in rows:
        if (pid, off) in seen_positions:
            continue
        seen_positions.add((pid, off))
        if value is None:
            continue
        try:
            doc = json.loads(value)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not value.strip(" \t\r\n").endswith("}"):
            continue
        doc["offset"] = off
        day = ""
        if "event_time" in columns:
            raw = doc.get("event_time")
            text = None if raw is None or isinstance(raw, (bool, float, dict, list)) else str(raw)
            if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
                continue
            local = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(text), hours=8)
            day = local.strftime("%Y%m%d")
        used, parts = set(), []
        for name in columns:
            v = "" if name in used else text_of(doc.get(name))
            used.add(name)
            parts.append(v.replace("|", ",").replace("\r", "").replace("\n", ""))
        line = "^".join(parts)
        if line:
            out[(table, day, line)] += 1
    return out


@pytest.mark.parametrize("folder", ["odd", "smallest"])
def test_flagship_matches_plain_python(spark, request, folder):
    root = request.getfixturevalue(folder)
    rule = contact_landing.contact_rules(spark, root, 1)[0]
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/contact_msgs.parquet")
            .select("partition_id", "record_offset", "record_value").collect()]
    expected = expected_lines(rows, rule.columns, rule.sink_table)
    got = Counter(tuple(r) for r in contact_landing.land_contact_json(spark, root).collect())
    assert got == expected


def test_landed_plus_rejected_is_every_record(spark, odd):
    landed = contact_landing.land_contact_json(spark, odd).count()
    rejected = contact_landing.contact_rejects(spark, odd).count()
    distinct = spark.read.parquet(f"{odd}/contact_msgs.parquet").select("partition_id", "record_offset").distinct().count()
    assert landed + rejected == distinct


def test_rejects_name_first_reason(spark):
    rule = LandingRule(1, "t", ("id", "event_time"))
    df = spark.createDataFrame(
        [(0, 1, None), (0, 2, "[1]"), (0, 3, '{"id":1}'), (0, 4, '{"id":1,"event_time":null}'),
         (0, 5, '{"id":1,"event_time":"n/a"}'), (0, 6, '{"id":1,"event_time":1.5}')],
        "partition_id int, record_offset bigint, record_value string",
    )
    got = {r["record_offset"]: r["reject_reason"] for r in land_all(df, [rule]).collect()}
    assert got == {1: "tombstone", 2: "not_json_object", 3: "no_event_time", 4: "no_event_time",
                   5: "bad_event_time", 6: "bad_event_time"}


def test_routing_rule_lookup_fails_without_rule(spark, smallest):
    with pytest.raises(LookupError):
        contact_landing.routing_rule_lookup(spark, smallest, rule_id=999)
    row = contact_landing.routing_rule_lookup(spark, smallest).first().asDict()
    assert set(row) == {"id", "sourceTable", "sourceType", "sinkTable", "sinkType", "sinkColumns"}


def test_scratch_paths_are_fresh(spark):
    assert scratch_path(spark, "x") != scratch_path(spark, "x")


def test_rules_that_share_a_table_each_land_their_lines(spark, smallest):
    from landfall.plans.contact_landing import contact_rules, landed_contacts

    rule = contact_rules(spark, smallest)[0]
    once = landed_contacts(spark, smallest, [rule]).count()
    assert landed_contacts(spark, smallest, [rule, rule]).count() == 2 * once
