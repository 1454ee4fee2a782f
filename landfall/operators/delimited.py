"""Parsing delimited reading lines into typed rows, with a reject reason per line.

Lines are split on a literal separator without trimming, so two separators
in a row give an empty field. Numbers must be plain decimal text; anything
else rejects the line rather than failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.text import field_at, fields, plain_integer

EMPTY = "empty"
TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"
# A decimal number without exponent: digits with an optional fraction, or a fraction alone.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Field names of the 17-field scenario event line, in order.
SCENARIO_FIELDS = (
    "customerId", "cardNumber", "accountNumber", "scenarioCode", "eventCode", "eventTime", "activities",
    "activityCode", "childActivities", "childActivityCode", "activityRefuseCode", "lables", "lableCode",
    "ruleExpStr", "LableResult", "errCode", "errMsg",
)


def decimal_double(text: Column) -> Column:
    """A decimal number as a double, null when the text is not one."""
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def reason(line: Column, parts: Column, min_fields: int, numbers_ok: Column | None = None) -> Column:
    """First reason that applies: empty line, too few fields, then a bad number."""
    out = F.when(line.isNull() | (line == ""), F.lit(EMPTY)).when(F.size(parts) < min_fields, F.lit(TOO_FEW_FIELDS))
    if numbers_ok is not None:
        out = out.when(~numbers_ok, F.lit(BAD_NUMBER))
    return out


def sensor_reading(line: Column, separator: str) -> list[Column]:
    """``id, ts, vc, reject_reason`` of a sensor line (id text, ts BIGINT, vc INT)."""
    parts = fields(line, separator)
    ts = plain_integer(field_at(parts, 2), "bigint")
    vc = plain_integer(field_at(parts, 3), "int")
    why = reason(line, parts, 3, ts.isNotNull() & vc.isNotNull())
    return [field_at(parts, 1).alias("id"), ts.alias("ts"), vc.alias("vc"), why.alias("reject_reason")]


def vehicle_reading(line: Column) -> list[Column]:
    """``car_no, speed, ts, reject_reason`` of a space-separated vehicle line."""
    parts = fields(line, " ")
    speed = decimal_double(field_at(parts, 2))
    ts = plain_integer(field_at(parts, 3), "bigint")
    why = reason(line, parts, 3, speed.isNotNull() & ts.isNotNull())
    return [field_at(parts, 1).alias("car_no"), speed.alias("speed"), ts.alias("ts"), why.alias("reject_reason")]


def scenario_event(line: Column, names: Sequence[str] = SCENARIO_FIELDS) -> list[Column]:
    """The named string fields of a space-separated scenario line, plus its reject reason."""
    parts = fields(line, " ")
    cols = [field_at(parts, i + 1).alias(n) for i, n in enumerate(names)]
    return [*cols, reason(line, parts, len(names)).alias("reject_reason")]


# A quoted CSV field: quotes around text in which a quote is doubled.
_QUOTED_FIELD = r'"(?:[^"]|"")*"'


def csv_field_count(text: Column) -> Column:
    """Number of CSV fields: separators outside quoted sections, plus one."""
    return F.size(F.split(F.regexp_replace(text, _QUOTED_FIELD, ""), ",", -1))


def named_id(line: Column) -> list[Column]:
    """``id, name, reject_reason`` of a CSV line honouring '"' quoting; a trailing CR is removed."""
    text = F.regexp_replace(line, r"\r\z", "")
    rec = F.from_csv(text, "id STRING, name STRING", {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    id_ = plain_integer(rec.getField("id"), "bigint")
    enough = csv_field_count(text) >= 2
    name = F.when(enough, F.coalesce(rec.getField("name"), F.lit("")))
    why = (
        F.when(line.isNull() | (text == ""), F.lit(EMPTY))
        .when(~enough, F.lit(TOO_FEW_FIELDS))
        .when(id_.isNull(), F.lit(BAD_NUMBER))
    )
    return [id_.alias("id"), name.alias("name"), why.alias("reject_reason")]

