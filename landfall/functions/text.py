"""Column expressions for delimited text lines and landed line formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal integer with an optional sign (no spaces, no fraction).
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"


def sanitize(value: Column, replaced: str = "") -> Column:
    """Landed field rule: null becomes '', '|' and each character of ``replaced`` become ',', CR and LF are deleted."""
    return F.translate(F.coalesce(value, F.lit("")), f"|{replaced}\r\n", "," * (1 + len(replaced)))


def plain_decimal(number: Column) -> Column:
    """A double in shortest decimal form without an exponent: ``12345678.5``, not ``1.23456785E7``."""
    text = number.cast("string")
    written_out = F.regexp_replace(F.format_string("%.340f", number), r"(\.[0-9]+?)0+$", "$1")
    return F.when(text.contains("E"), written_out).otherwise(text)


def java_split(line: Column, separator_regex: str) -> Column:
    """Split like ``String.split``: leading and inner empty tokens are kept,
    trailing empty tokens dropped; an empty string gives one empty token."""
    parts = F.split(line, separator_regex)
    # Keep the array up to its last non-empty token.
    last = F.array_max(F.transform(parts, lambda t, i: F.when(t != "", i + 1).otherwise(0)))
    kept = F.when(last > 0, F.slice(parts, 1, last)).otherwise(F.array().cast("array<string>"))
    return F.when(line == "", F.array(F.lit(""))).otherwise(kept)


def space_tokens(line: Column) -> Column:
    """Tokens of a line split on single spaces after removing trailing spaces.

    'a  b  ' gives ['a', '', 'b']; ' a' gives ['', 'a']; '' gives ['']; '   '
    gives []."""
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def fields(line: Column, separator: str) -> Column:
    """Split on every occurrence of a literal separator, keeping all empty fields."""
    return F.split(line, _quote_regex(separator))


def field_at(parts: Column, position: int) -> Column:
    """1-based field of a split line, null when the line is shorter."""
    return F.try_element_at(parts, F.lit(position))


def plain_integer(text: Column, type_name: str) -> Column:
    """A plain decimal integer as ``type_name``, null when not one or out of range."""
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast(type_name))


def join_fields(values: Sequence[Column], separator: str, null_text: str = "null") -> Column:
    """Join values as text; nulls print as ``null_text`` and nothing is escaped."""
    return F.concat_ws(separator, *[F.coalesce(v.cast("string"), F.lit(null_text)) for v in values])


def utf8_length(text: Column) -> Column:
    """Length of the text in UTF-8 bytes."""
    return F.octet_length(text)


def _quote_regex(literal: str) -> str:
    special = set(r"\.[]{}()<>*+-=!?^$|")
    return "".join("\\" + c if c in special else c for c in literal)
