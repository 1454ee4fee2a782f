"""Aggregates over sliding windows that read each record once.

A record is in several overlapping windows. Records are first aggregated by
pane, the longest stretch of time that no window cuts, and windows are
put together from their panes. So records are shuffled once, however many windows
hold them, and a very frequent key is aggregated before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Mergeable:
    """An aggregate in two steps: over the records of a pane that meet a condition, and over such results."""

    of_pane: Callable[[Column], Column]
    merge: Callable[[Column], Column]


def number() -> Mergeable:
    """How many records there are."""
    return Mergeable(F.count_if, F.sum)


def total(value: Column) -> Mergeable:
    return Mergeable(lambda counts: F.sum(F.when(counts, value)), F.sum)


def least(value: Column) -> Mergeable:
    return Mergeable(lambda counts: F.min(F.when(counts, value)), F.min)


def greatest(value: Column) -> Mergeable:
    return Mergeable(lambda counts: F.max(F.when(counts, value)), F.max)


def distinct(value: Column) -> Mergeable:
    """How many different values there are, exactly. The values of one key and window are held in memory."""
    return Mergeable(
        lambda counts: F.collect_set(F.when(counts, value)),
        lambda sets: F.size(F.array_distinct(F.flatten(F.collect_list(sets)))).cast("long"),
    )


def sliding_aggregates(
    events: DataFrame,
    time_ms: str,
    keys: Sequence[str],
    size_ms: int,
    slide_ms: int,
    aggs: Mapping[str, Mergeable],
    counts_in: Callable[[Column], Column] = lambda start_ms: F.lit(True),
) -> DataFrame:
    """``aggs`` for each key and window ``[start, start + size_ms)`` that holds a record; starts are multiples of ``slide_ms``.

    Returns ``keys``, ``window_start_ms`` and one column for each aggregate.
    ``counts_in`` may say, from a window's start, whether a record counts in it,
    such as :func:`landfall.operators.lateness.still_open`.
    """
    pane_ms = math.gcd(size_ms, slide_ms)
    pane = F.floor(F.col(time_ms) / pane_ms) * pane_ms

    def start(pane: Column, back: int | Column) -> Column:
        return F.floor(pane / slide_ms) * slide_ms - back * slide_ms

    parts = []
    for back in range(-(-size_ms // slide_ms)):
        counts = F.coalesce((start(pane, back) + size_ms > pane) & counts_in(start(pane, back)), F.lit(False))
        parts.append(F.struct(F.count_if(counts).alias("_records"), *(a.of_pane(counts).alias(name) for name, a in aggs.items())))
    panes = events.where(F.col(time_ms).isNotNull()).groupBy(*keys, pane.alias("_pane")).agg(F.array(*parts).alias("_parts"))
    windows = panes.select(*keys, "_pane", F.posexplode("_parts").alias("_back", "_part")).where("_part._records > 0")
    return (
        windows.select(*keys, start(F.col("_pane"), F.col("_back")).alias("window_start_ms"), "_part.*")
        .groupBy(*keys, "window_start_ms").agg(*(a.merge(F.col(name)).alias(name) for name, a in aggs.items()))
    )
