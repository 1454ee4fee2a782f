"""Landing lines for a topic that multiplexes many streams.

A message names its stream and target folder in control keys. The stream's
registered columns are written after a residual JSON object that keeps every
other non-null key, so no payload data is lost when a stream sends keys the
registry does not know yet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions import json as J
from landfall.functions.text import sanitize

STREAM_KEY = "streamId"
TARGET_KEY = "sink_dir"
CONTROL_KEYS = ("streamId", "sink_dir", "once_filter", "sync_count")
FIELD_SEPARATOR = "|"

NO_STREAM = "no_stream_id"
UNREGISTERED = "unregistered_stream"
NO_TARGET = "no_target"


def residual_keys(payload: Column, columns: Column, control: Sequence[str] = CONTROL_KEYS) -> Column:
    """Entries of ``payload`` (map of variants) that are neither control keys nor configured."""
    return F.map_filter(
        payload,
        lambda k, v: ~k.isin(*control) & ~F.coalesce(F.array_contains(columns, k), F.lit(False)),
    )


def residual_line(payload: Column, columns: Column, control: Sequence[str] = CONTROL_KEYS) -> Column:
    """Residual JSON (sorted keys, nulls omitted) then ``|value`` per configured column, sanitised."""
    rest = F.map_filter(residual_keys(payload, columns, control), lambda k, v: ~F.is_variant_null(v))
    residual = sanitize(F.to_json(rest))
    values = F.transform(F.coalesce(columns, F.array().cast("array<string>")),
                         lambda c: sanitize(J.variant_text(payload[c])))
    return F.array_join(F.concat(F.array(residual), values), FIELD_SEPARATOR)


def reject_reason(stream_id: Column, registered: Column, target: Column) -> Column:
    """Why a multiplexed record cannot land, or null when it can."""
    return (
        F.when(stream_id.isNull(), F.lit(NO_STREAM))
        .when(~F.coalesce(registered, F.lit(False)), F.lit(UNREGISTERED))
        .when(target.isNull(), F.lit(NO_TARGET))
    )
