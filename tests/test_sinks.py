"""Partition commit, keyed merges and named file parts: visibility, replays and restarts."""

import datetime as dt
import os
import uuid

import pytest

from landfall.sinks import fs
from landfall.sinks.merge import DELETED, KeyedTable, latest_by


def utc_ms(*args):
    return int(dt.datetime(*args, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_keyed_merge_is_replay_safe_and_keeps_deletes(spark, tmp):
    table = KeyedTable(spark, os.path.join(tmp, "dim"), ["id"], buckets=4)
    combine = latest_by(["id"], "o", ("id", "name", DELETED, "o"))
    schema = f"id int, name string, {DELETED} boolean, o int"
    b0 = spark.createDataFrame([(1, "a", False, 1), (2, "b", False, 1), (1, "a2", False, 2)], schema)
    b1 = spark.createDataFrame([(2, None, True, 3), (3, "c", False, 3), (1, "old", False, 0)], schema)
    table.merge(b0, combine, 0)
    table.merge(b1, combine, 1)
    table.merge(b1, combine, 1)
    table.merge(b0, combine, 0)
    assert sorted(tuple(r) for r in table.read().select("id", "name").collect()) == [(1, "a2"), (3, "c")]
    b2 = spark.createDataFrame([(2, "back-too-old", False, 2)], schema)
    table.merge(b2, combine, 2)
    assert sorted(tuple(r) for r in table.read().select("id", "name").collect()) == [(1, "a2"), (3, "c")]


def test_a_failed_move_is_an_error(spark, tmp):
    with pytest.raises(Exception):
        fs.place(spark, f"{tmp}/missing", f"{tmp}/target")


def test_state_file_survives_a_stop_while_it_is_replaced(spark, tmp):
    path = f"{tmp}/state.json"
    fs.replace_text(spark, path, "old")
    fs.touch(spark, f"{path}.new", "half")
    assert fs.read_replaced(spark, path) == "old"
    fs.replace_text(spark, path, "new")
    fs.rename(spark, path, f"{path}.new")
    assert fs.read_replaced(spark, path) == "new"
    fs.touch(spark, path)
    with pytest.raises(OSError):
        fs.read_replaced(spark, path)
