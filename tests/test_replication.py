"""Copies of source tables follow their feed: types, new columns, deletes, copies and late events, stops."""

import json

import pytest

from landfall.streaming.replication import Replica, SourceTable

TABLES = [
    SourceTable("users", "id", "id STRING, name STRING, score DOUBLE, born DATE", db="app"),
    SourceTable("items", "n", "n BIGINT, price DECIMAL(10,2), tags STRING"),
]


def message(offset, table, op, pos, before=None, after=None, db="app"):
    source = {"db": db, "table": table, "file": "binlog.000010", "pos": pos}
    return 0, offset, json.dumps({"before": before, "after": after, "source": source, "op": op, "ts_ms": 1})


def user(key, name="é", **more):
    return {"id": key, "name": name, "score": 0.1, "born": "2000-02-29", **more}


FEED = [
    message(0, "users", "r", 0, after=user("a")), message(1, "users", "r", 0, after=user("b")),
    message(2, "items", "r", 0, after={"n": 1, "price": 12.50, "tags": ["x", 1]}),
    message(3, "users", "r", 0, after=user("other database"), db="test"), message(4, "ignored", "r", 0, after={"id": 1}),
    (0, 5, None), (0, 6, "no json"), (0, 7, '{"op": "c"}'),
    message(8, "users", "u", 20, user("a"), user("a", None, level=3)),
    message(9, "users", "d", 30, user("b")), message(10, "users", "u", 10, user("b"), user("b", "late")),
    message(11, "users", "c", 40, after=user("c", level="high")), message(12, "users", "u", 50, user("c"), user("c", "new")),
]


@pytest.mark.parametrize("batches", [[FEED], [FEED[:4], FEED[4:9], FEED[9:], FEED], [[m] for m in FEED]])
def test_copies_equal_the_source(spark, tmp, batches):
    for number, batch in enumerate(batches):
        replica = Replica(spark, f"{tmp}/copy", TABLES, buckets=2)  # as after a restart
        rows = spark.createDataFrame(batch, "partition_id int, record_offset long, record_value string")
        replica.apply(rows, number)
        replica.apply(rows, number)
    users = replica.read("users")
    assert dict(users.dtypes) == {"id": "string", "name": "string", "score": "double", "born": "date", "level": "string"}
    assert sorted((r.id, r.name, r.score, str(r.born), r.level) for r in users.collect()) == [
        ("a", None, 0.1, "2000-02-29", "3"), ("c", "new", 0.1, "2000-02-29", None),
    ]
    assert [(r.n, str(r.price), r.tags) for r in replica.read("items").collect()] == [(1, "12.50", '["x",1]')]


def test_a_table_without_changes_has_no_rows(spark, tmp):
    assert Replica(spark, tmp, TABLES).read("items").collect() == []
