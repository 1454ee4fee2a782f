"""Time conversions that do not depend on the session time zone.

Epoch values are turned into zone-less local times with an explicit zone, so a
job gives the same partition values wherever it runs.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landing partitions are cut in China Standard Time (UTC+8).
CHINA_ZONE = "+08:00"



def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")

# Epoch milliseconds from 0001-01-01 to 9999-12-31, the range a timestamp holds.
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999


def processing_time(clock: Column | None = None) -> Column:
    """Wall-clock processing time: ``clock`` when given (tests pass a column), else the
    query's current time, which is constant within a micro-batch."""
    return clock if clock is not None else F.current_timestamp()


def utc_wall_time(epoch_ms: Column) -> Column:
    """Epoch milliseconds as a zone-less UTC time; null when out of range."""
    return F.when(epoch_ms.between(_MIN_MS, _MAX_MS), F.timestamp_add("MILLISECOND", epoch_ms, _epoch_ntz()))


def fixed_offset_ms(zone: str) -> int | None:
    """Offset of a fixed-offset zone such as ``+08:00`` or ``UTC``, in ms; None for region zones."""
    if zone in ("UTC", "Z", "+00:00"):
        return 0
    m = re.fullmatch(r"(?:UTC)?([+-])(\d{1,2})(?::?(\d{2}))?", zone)
    if not m:
        return None
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3) or 0) * 60) * 1000


def local_time(epoch_ms: Column, zone: str) -> Column:
    """Epoch milliseconds as zone-less wall-clock time in ``zone``.

    A fixed offset is plain arithmetic; a region zone goes through its rules."""
    offset = fixed_offset_ms(zone)
    if offset is not None:
        return F.when(epoch_ms.between(_MIN_MS, _MAX_MS), F.timestamp_add("MILLISECOND", epoch_ms + offset, _epoch_ntz()))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_time(epoch_ms))


def local_time_of(ts: Column, zone: str) -> Column:
    """A TIMESTAMP as zone-less wall-clock time in ``zone``."""
    return local_time(F.unix_millis(ts), zone)


def local_text(epoch_ms: Column, zone: str, pattern: str) -> Column:
    """Format epoch milliseconds in ``zone`` with a datetime pattern such as ``yyyyMMdd``."""
    return F.date_format(local_time(epoch_ms, zone), pattern)


# The calendar repeats every 400 years.
_CYCLE_YEARS, _CYCLE_MS = 400, 146_097 * 86_400_000


def local_day_text(epoch_ms: Column, zone: str) -> Column:
    """``yyyyMMdd`` in ``zone`` of any whole number of epoch milliseconds.

    Times that a timestamp cannot hold, such as an epoch written in microseconds, are
    moved by whole calendar cycles first; years past 9999 are written with more digits.
    """
    cycles = F.floor(epoch_ms / _CYCLE_MS)
    moved = local_time(epoch_ms - cycles * _CYCLE_MS, zone)
    far = F.concat(F.format_string("%04d", F.year(moved) + cycles * _CYCLE_YEARS), F.date_format(moved, "MMdd"))
    return F.when(epoch_ms.between(0, _MAX_MS - 86_400_000), local_text(epoch_ms, zone, "yyyyMMdd")).otherwise(far)


def local_text_of(ts: Column, zone: str, pattern: str) -> Column:
    """Format a TIMESTAMP in ``zone`` with a datetime pattern."""
    return F.date_format(local_time_of(ts, zone), pattern)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP."""
    return F.to_date(utc_wall_time(F.unix_millis(ts)))


def local_day(ts: Column, zone: str) -> Column:
    """Calendar date of a TIMESTAMP in ``zone``."""
    return F.to_date(local_time_of(ts, zone))


def utc_hour(ts: Column) -> Column:
    """A TIMESTAMP truncated to the whole UTC hour."""
    return F.timestamp_millis(F.floor(F.unix_millis(ts) / 3600000) * 3600000)


def epoch_micros_of_wall_time(ntz: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less time, read as UTC."""
    # Built from the parts of the time: a difference of timestamps would go through the session's zone.
    minutes = (F.unix_date(F.to_date(ntz)).cast("bigint") * 24 + F.hour(ntz)) * 60 + F.minute(ntz)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), ntz) * 1_000_000).cast("bigint")


def wall_time_from_micros(micros: Column) -> Column:
    """Zone-less time that many microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz())


# yyyy-MM-dd HH:mm:ss.SSS exactly.
_DATETIME_MILLIS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"


def parse_wall_time_millis(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss.SSS`` into a zone-less time; null for any other text or an impossible date."""
    def part(start: int, length: int, type_name: str = "int") -> Column:
        return F.substring(text, start, length).try_cast(type_name)

    made = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                    part(18, 6, "decimal(8,6)"))
    return F.when(text.rlike(_DATETIME_MILLIS), made)


def partition_start_ms(day: Column, hour: Column, zone_offset_ms: int) -> Column:
    """Epoch ms of the start of a ``yyyy-MM-dd`` day and ``HH`` hour partition in a fixed-offset zone."""
    def num(text: Column) -> Column:
        return text.try_cast("int")

    wall = F.try_make_timestamp_ntz(num(F.substring(day, 1, 4)), num(F.substring(day, 6, 2)), num(F.substring(day, 9, 2)),
                                    num(hour), F.lit(0), F.lit(0))
    return F.floor(epoch_micros_of_wall_time(wall) / 1000) - zone_offset_ms
