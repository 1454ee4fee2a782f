"""Arrival-order maxima, lateness windows, offset gaps and running totals, against brute force."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from landfall.operators.lateness import still_open, too_late_for_all, window_starts
from landfall.operators.offsets import offset_gaps
from landfall.operators.ordering import with_earlier_max
from landfall.operators.panes import distinct, greatest, least, number, sliding_aggregates, total
from landfall.operators.words import running_counts

T0 = dt.datetime(2025, 3, 3)


def arrivals(n, seed):
    rnd = random.Random(seed)
    rows, t = [], T0
    for i in range(n):
        # Several records may share an arrival time; values are out of order now and then.
        t += dt.timedelta(seconds=rnd.choice([0, 1, 7, 90, 400]))
        rows.append((t, rnd.randint(0, 3), i, rnd.choice([None, rnd.randint(0, 10_000)])))
    return rows


@pytest.mark.parametrize("slices", [{}, {"slice_seconds": 3600, "slice_records": 3}])
def test_earlier_max_matches_brute_force(spark, slices):
    rows = arrivals(600, 7)
    df = spark.createDataFrame(rows, "record_ts timestamp, partition_id int, record_offset bigint, v bigint")
    got = {r["record_offset"]: r["m"] for r in with_earlier_max(df, "v", ["record_ts", "partition_id", "record_offset"], "m", **slices).collect()}
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    best, expected = None, {}
    for ts, pid, off, v in ordered:
        expected[off] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == expected



def test_late_cases(spark):
    # Times in seconds: batches [100], [100], [99, 75, 69]; 30 s windows sliding by 10 s, 2 s lateness.
    rows = [(1, 100_000, None), (2, 100_000, 100_000), (3, 99_000, 100_000), (4, 75_000, 100_000), (5, 69_000, 100_000)]
    df = spark.createDataFrame(rows, "i int, ts bigint, m bigint")
    starts = df.select("i", F.explode(window_starts(F.col("ts"), 30_000, 10_000)).alias("s"), "m")
    open_ = starts.where(still_open(F.col("s"), 30_000, 2_000, F.col("m")))
    counted = defaultdict(set)
    for r in open_.collect():
        counted[r["i"]].add(r["s"] // 1000)
    assert counted[3] == {70, 80, 90}
    assert counted[4] == {70}
    assert 5 not in counted
    late = {r["i"] for r in df.where(too_late_for_all(F.col("ts"), 30_000, 10_000, 2_000, F.col("m"))).collect()}
    assert late == {5}


@pytest.mark.parametrize(("size", "slide"), [(30, 10), (25, 10), (10, 10), (10, 25)])
def test_sliding_aggregates_match_brute_force(spark, size, slide):
    rnd = random.Random(size + slide)
    rows = [(rnd.choice("aab"), rnd.choice([None, rnd.randint(-200, 200)]), rnd.choice([None, rnd.randint(-9, 9)])) for _ in range(400)]
    aggs = {"n": number(), "sum": total(F.col("v")), "min": least(F.col("v")), "max": greatest(F.col("v")), "kinds": distinct(F.col("v"))}
    events = spark.createDataFrame(rows, "key string, ts long, v long")
    # A record counts only in windows that start after ten times its value.
    got = sliding_aggregates(events, "ts", ["key"], size, slide, aggs, lambda start: start > 10 * F.col("v"))
    windows = defaultdict(list)
    for key, ts, v in rows:
        for start in range(-300, 300):
            if ts is not None and v is not None and start * slide <= ts < start * slide + size and start * slide > 10 * v:
                windows[key, start * slide].append(v)
    assert {(r.key, r.window_start_ms): tuple(r)[2:] for r in got.collect()} == {
        w: (len(v), sum(v), min(v), max(v), len(set(v))) for w, v in windows.items()
    }


def test_offset_gaps_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for pid in range(3):
        offs = sorted(rnd.sample(range(0, 3000), 1800))
        rows += [(pid, o) for o in offs] + [(pid, offs[5])]
    df = spark.createDataFrame(rows, "partition_id int, record_offset bigint")
    got = sorted(tuple(r) for r in offset_gaps(df, "partition_id", "record_offset", range_size=256).collect())
    expected = []
    for pid in range(3):
        present = sorted({o for p, o in rows if p == pid})
        for a, b in zip(present, present[1:]):
            if b - a > 1:
                expected.append((pid, a + 1, b - 1, b - a - 1))
    assert got == sorted(expected)


def test_running_counts_match_brute_force(spark):
    rnd = random.Random(11)
    words = ["a", "b", "lorvan", ""]
    rows = []
    t = T0
    for i in range(500):
        t += dt.timedelta(seconds=rnd.choice([0, 5, 200]))
        rows.append((t, rnd.randint(0, 2), i, rnd.randint(0, 3), rnd.choice(words)))
    df = spark.createDataFrame(rows, "arrival_ts timestamp, partition_id int, record_offset bigint, pos int, word string")
    got = {(r["record_offset"], r["pos"]): r["running_total"]
           for r in running_counts(df, ["arrival_ts", "partition_id", "record_offset", "pos"]).collect()}
    seen, expected = Counter(), {}
    for ts, pid, off, pos, w in sorted(rows, key=lambda r: r[:4]):
        seen[w] += 1
        expected[(off, pos)] = seen[w]
    assert got == expected
