"""Event-time windows with allowed lateness, decided per record over arrival history.

A streaming window aggregation with a zero-delay watermark and allowed
lateness ``L`` still accepts a record into a window while the window's end
plus ``L`` is beyond the greatest event time seen before the record. Over a
stored history that rule is applied per record with the greatest earlier
event time (see :mod:`landfall.operators.ordering`), which makes the result
independent of micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def window_starts(ts_ms: Column, size_ms: int, slide_ms: int) -> Column:
    """Starts (epoch ms) of every sliding window of ``size_ms`` holding ``ts_ms``, latest last."""
    last = F.floor(ts_ms / slide_ms) * slide_ms
    count = -(-size_ms // slide_ms)
    return F.array(*[last - (count - 1 - i) * slide_ms for i in range(count)])


def still_open(window_start_ms: Column, size_ms: int, lateness_ms: int, max_earlier_ms: Column) -> Column:
    """True when a window accepts a record: its end plus the lateness is beyond the greatest earlier time."""
    return max_earlier_ms.isNull() | (window_start_ms + size_ms + lateness_ms > max_earlier_ms)


def too_late_for_all(ts_ms: Column, size_ms: int, slide_ms: int, lateness_ms: int, max_earlier_ms: Column) -> Column:
    """True when even the latest window holding the record has closed."""
    latest = F.floor(ts_ms / slide_ms) * slide_ms
    return ~still_open(latest, size_ms, lateness_ms, max_earlier_ms)
