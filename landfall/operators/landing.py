"""Flatten JSON messages into delimited landing lines.

A landing rule names a target table and an ordered list of top-level keys.
Each message becomes one line: the listed values, sanitised and joined by a
separator, plus the event day that routes it to a partition folder. Records
that cannot become a line carry a reject reason instead of being lost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from landfall.functions import json as J
from landfall.functions.text import sanitize
from landfall.functions.time import CHINA_ZONE, local_day_text
from landfall.sources.config import split_column_list

LINE_SEPARATOR = "^"
EVENT_TIME_KEY = "event_time"

# Reject reasons, in the order they are tested.
TOMBSTONE = "tombstone"
NOT_JSON_OBJECT = "not_json_object"
NO_EVENT_TIME = "no_event_time"
BAD_EVENT_TIME = "bad_event_time"
EMPTY_LINE = "empty_line"


@dataclass(frozen=True)
class LandingRule:
    """One routing rule: which keys to land, in which order, into which table."""

    rule_id: int
    sink_table: str
    columns: tuple[str, ...]

    @classmethod
    def from_row(cls, row: Row) -> LandingRule:
        return cls(int(row["id"]), row["sink_table"], split_column_list(row["sink_columns"]))


def rules_from(df: DataFrame) -> list[LandingRule]:
    """Collect rule rows (a small configuration table) into rule objects, ordered by id."""
    rows = df.where(F.col("sink_columns").isNotNull()).orderBy("id").collect()
    return [LandingRule.from_row(r) for r in rows]


@dataclass(frozen=True)
class Landed:
    """Column expressions of one rule applied to one parsed message."""

    line: Column
    dt: Column
    reason: Column


def land(
    value: Column,
    obj: Column,
    rule: LandingRule,
    overrides: Mapping[str, Column] | None = None,
    trailer: Sequence[Column] = (),
    zone: str = CHINA_ZONE,
    time_key: str = EVENT_TIME_KEY,
    texts: Mapping[str, Column] | None = None,
    replace_separator: bool = False,
) -> Landed:
    """Build the line, event day and reject reason of ``rule`` for a message.

    ``obj`` is the parsed object of ``value`` (null when not an object). The
    day is the ``yyyyMMdd`` of ``time_key`` read as epoch milliseconds in
    ``zone``, and '' when the rule does not list that key. ``trailer`` values
    are appended unsanitised after the listed ones. ``texts`` may supply
    already extracted key texts, so a key is read once for all rules. With
    ``replace_separator`` a separator inside a value becomes ',', so every
    line has one field per listed key.
    """
    overrides = dict(overrides or {})
    texts = dict(texts or {})

    def text(name: str) -> Column:
        return texts.get(name, J.field_text(obj, name))

    seen: set[str] = set()
    parts = []
    for name in rule.columns:
        if name in seen:
            part = F.lit("")
        elif name in overrides:
            part = overrides[name]
        else:
            part = text(name)
        seen.add(name)
        parts.append(sanitize(part, LINE_SEPARATOR if replace_separator else ""))
    trailer_parts = [F.coalesce(t, F.lit("null")) for t in trailer]
    line = F.concat_ws(LINE_SEPARATOR, *parts, *trailer_parts)
    if time_key in rule.columns:
        raw = overrides.get(time_key, text(time_key))
        millis = J.integer_from_text(raw)
        dt = local_day_text(millis, zone)
        time_reason = F.when(raw.isNull(), F.lit(NO_EVENT_TIME)).when(millis.isNull(), F.lit(BAD_EVENT_TIME))
    else:
        dt = F.lit("")
        time_reason = F.lit(None).cast("string")
    reason = (
        F.when(value.isNull(), F.lit(TOMBSTONE))
        .when(obj.isNull(), F.lit(NOT_JSON_OBJECT))
        .otherwise(F.coalesce(time_reason, F.when(line == "", F.lit(EMPTY_LINE))))
    )
    return Landed(line, dt, reason)


def land_all(
    records: DataFrame,
    rules: Sequence[LandingRule],
    value_col: str = "record_value",
    keep: Sequence[str] = ("partition_id", "record_offset"),
    overrides: Mapping[str, Column] | None = None,
    trailer: Sequence[Column | str] = (),
    zone: str = CHINA_ZONE,
    distinct_by: Sequence[str] = (),
    replace_separator: bool = False,
) -> DataFrame:
    """Apply every rule to every record with one JSON parse per record.

    Returns ``keep`` columns plus ``rule_id``, ``table_name``, ``dt``, ``line`` and
    ``reject_reason`` (null for a landed line), one row per record and rule.
    ``overrides`` and ``trailer`` may refer to ``records`` columns. A name in
    ``trailer`` stands for that override, or for ``null`` in rules that list it.
    ``distinct_by`` names the ``keep`` columns that tell source records apart:
    of redelivered copies one is landed, once for each rule. For
    ``replace_separator`` see :func:`land`.

    The work is staged as projections so whole-stage code generation covers
    it: the message is parsed once, each listed key is read once into its
    own column, and lines are assembled from those columns. Several rules
    are then unrolled into rows from finished columns.
    """
    overrides = dict(overrides or {})
    names = sorted({n for r in rules for n in r.columns if n not in overrides})
    key_cols = {n: f"_k{i}" for i, n in enumerate(names)}
    override_cols = {n: f"_o{i}" for i, n in enumerate(sorted(overrides))}
    trailer_cols = {f"_tr{i}": c for i, c in enumerate(trailer) if isinstance(c, Column)}
    parsed = J.with_parsed_object(records.select(
        *keep, F.col(value_col).alias("_value"),
        *[c.alias(override_cols[n]) for n, c in sorted(overrides.items())],
        *[c.alias(n) for n, c in trailer_cols.items()],
    ), "_value", "_obj")
    extracted = parsed.select(
        *keep, "_value", "_obj", *override_cols.values(), *trailer_cols,
        *[J.field_text(F.col("_obj"), n).alias(c) for n, c in key_cols.items()],
    )
    texts = {n: F.col(c) for n, c in key_cols.items()}
    over = {n: F.col(c) for n, c in override_cols.items()}
    outputs = []
    for i, rule in enumerate(rules):
        trailer_for_rule = [
            F.col(f"_tr{j}") if isinstance(c, Column) else F.lit("null") if c in rule.columns else over[c] for j, c in enumerate(trailer)
        ]
        landed = land(F.col("_value"), F.col("_obj"), rule, over, trailer_for_rule, zone, texts=texts,
                      replace_separator=replace_separator)
        outputs.append((rule, landed, i))
    built = extracted.select(
        *keep,
        *[c for rule, landed, i in outputs for c in (
            landed.dt.alias(f"_dt{i}"), landed.line.alias(f"_line{i}"), landed.reason.alias(f"_why{i}"))],
    )
    if distinct_by:
        built = built.dropDuplicates(list(distinct_by))
    per_rule = [
        F.struct(
            F.lit(rule.rule_id).alias("rule_id"),
            F.lit(rule.sink_table).alias("table_name"),
            F.col(f"_dt{i}").alias("dt"),
            F.when(F.col(f"_why{i}").isNull(), F.col(f"_line{i}")).alias("line"),
            F.col(f"_why{i}").alias("reject_reason"),
        )
        for rule, _, i in outputs
    ]
    # Rules are unrolled by a generator, which also keeps filters on the
    # result (such as on the reject reason) from being copied below it.
    return built.select(*keep, F.inline(F.array(*per_rule)))
