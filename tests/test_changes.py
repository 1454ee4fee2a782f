"""Change feed: version history and current state against a plain replay of the events."""

from collections import defaultdict

from landfall.operators.changes import file_sequence
from landfall.plans import changes
from pyspark.sql import functions as F


def replay(events):
    by_id = defaultdict(list)
    for e in events:
        rid = e["after_id"] if e["after_id"] is not None else e["before_id"]
        by_id[rid].append(e)
    history, state = {}, {}
    for rid, evs in by_id.items():
        evs.sort(key=lambda e: (e["seq"], e["binlog_pos"], e["partition_id"], e["record_offset"]))
        version = 0
        for i, e in enumerate(evs):
            nxt = evs[i + 1] if i + 1 < len(evs) else None
            if e["op"] != "d":
                version += 1
                history[(rid, version)] = (e["after_name"], e["source_ts_ms"], nxt["source_ts_ms"] if nxt else None,
                                           bool(nxt and nxt["op"] == "d"))
        last = evs[-1]
        if last["op"] != "d":
            state[rid] = (last["after_name"], last["op"], last["source_ts_ms"])
    return history, state


def test_history_and_state_match_replay(spark, odd):
    events = changes.capture_changes(spark, odd).withColumn("seq", file_sequence(F.col("binlog_file"))).collect()
    history, state = replay([e.asDict() for e in events])
    got_history = {
        (r["id"], r["version"]): (r["name"], int(r["valid_from"].timestamp() * 1000),
                                  int(r["valid_to"].timestamp() * 1000) if r["valid_to"] else None, r["deleted"])
        for r in changes.user_change_history(spark, odd).collect()
    }
    assert got_history == history
    got_state = {r["id"]: (r["name"], r["last_op"], int(r["changed_at"].timestamp() * 1000))
                 for r in changes.apply_user_changes(spark, odd).collect()}
    assert got_state == state


def test_capture_filters_tables_and_position(spark, odd):
    captured = changes.capture_config_changes(spark, odd)
    assert captured.where((F.col("db") != "app_config") | (F.col("table_name") != "t_user")).count() == 0
    later = changes.changes_from_position(spark, odd, "binlog.000001", 20000)
    assert later.where(F.col("op") == "r").count() == 0
    bad = later.where((file_sequence(F.col("binlog_file")) == 1) & (F.col("binlog_pos") < 20000)).count()
    assert bad == 0


def test_start_modes(spark):
    from landfall.operators.changes import changes_from
    rows = [("r", "binlog.000001", 0), ("c", "binlog.000001", 100), ("u", "binlog.000002", 5), ("d", "binlog.000002", 50)]
    events = spark.createDataFrame(rows, "op string, binlog_file string, binlog_pos bigint")
    def ops(df):
        return sorted(r["op"] for r in df.collect())

    assert ops(changes_from(events, "initial")) == ["c", "d", "r", "u"]
    assert ops(changes_from(events, "latest")) == ["c", "d", "u"]
    assert ops(changes_from(events, "latest", after=F.col("binlog_pos") > 10)) == ["c", "d"]
    assert ops(changes_from(events, "position", "binlog.000002", 5)) == ["d", "u"]
