"""Column expressions for schemaless JSON messages.

Messages are parsed once into a VARIANT. With duplicate keys allowed by the
session (see :func:`landfall.session.prepare`) the parser keeps the last value
of a repeated key, and nested objects are rendered with sorted keys, which is
the text form the landing jobs write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON white space is space, tab, CR and LF.
_OBJECT_START = r"^[ \t\r\n]*\{"
# A whole string holding a decimal integer with an optional sign.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def key_path(name: str) -> str:
    """Variant path selecting one top-level key, whatever characters it holds."""
    escaped = name.replace("\\", "\\\\").replace('"', '\\"')
    return f'$["{escaped}"]'


def parse_object(text: Column) -> Column:
    """Parse message text into a VARIANT object; null unless it is one complete JSON object.

    Leading and trailing JSON white space is allowed. Arrays, scalars, ``null``,
    empty, cut or malformed text and text with content before or after the
    object all give null.
    """
    return _whole_object(text, _parse_wrapped(text))


def _parse_wrapped(text: Column) -> Column:
    """The message inside an outer object. The parser stops after the first complete value; here,
    content after the message is either malformed or hides the outer object's last key."""
    return F.try_parse_json(F.concat(F.lit('{"message":'), text, F.lit(',"landfall.end":0}')))


def _whole_object(text: Column, wrapped: Column) -> Column:
    whole = F.try_variant_get(wrapped, '$["landfall.end"]', "int").isNotNull()
    return F.when(text.rlike(_OBJECT_START) & whole, F.try_variant_get(wrapped, "$.message", "variant"))


def field(obj: Column, name: str) -> Column:
    """The variant value of a top-level key (null when the key is absent)."""
    return F.try_variant_get(obj, key_path(name), "variant")


def field_text(obj: Column, name: str) -> Column:
    """Text of a top-level key: strings as they are, integers exactly, numbers with a
    fraction in shortest double form, booleans as ``true``/``false``, objects and
    arrays as compact JSON with sorted keys. Absent keys and JSON null give null."""
    return variant_text(field(obj, name))


# Variant types of JSON numbers written with a fraction or exponent. The parser stores a decimal
# fraction as a decimal with trailing zeros dropped (67.00 becomes 67), and an exponent form as a
# double; a scale-0 decimal wider than 18 digits is an integer too large for 64 bits.
_DECIMAL_FRACTION = r"^DECIMAL\(([0-9]+,[1-9][0-9]*|([1-9]|1[0-8]),0)\)\z"
_DOUBLE = r"^(DOUBLE|FLOAT)\z"


def variant_text(value: Column) -> Column:
    """Text of a variant value: strings as they are, integers exactly, numbers written with a
    fraction in shortest decimal form with at least one fraction digit (``50.10`` gives ``50.1``,
    ``67.00`` gives ``67.0``), objects and arrays as compact JSON with sorted keys; JSON null
    gives null."""
    kind = F.schema_of_variant(value)
    text = value.cast("string")
    decimal = F.when(text.contains("."), text).otherwise(F.concat(text, F.lit(".0")))
    return (F.when(kind.rlike(_DECIMAL_FRACTION), decimal)
            .when(kind.rlike(_DOUBLE), value.cast("double").cast("string"))
            .otherwise(text))


def has_key(obj: Column, name: str) -> Column:
    """True when the object holds the key, even with a JSON null value."""
    return field(obj, name).isNotNull()


def integer_from_text(text: Column, type_name: str = "bigint") -> Column:
    """A whole-string decimal integer as ``type_name``; null when not one or out of range."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def field_integer(obj: Column, name: str, type_name: str = "bigint") -> Column:
    """Lenient integer read: a JSON integer or a string of decimal digits.

    Fractions, exponents, booleans and out-of-range values give null."""
    return integer_from_text(field_text(obj, name), type_name)


def object_map(obj: Column) -> Column:
    """The object as ``map<string, variant>`` for lookups by runtime key names."""
    return obj.cast("map<string,variant>")


# Variant type names of JSON integers: whole numbers, or decimals with no fraction digits.
_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))\z"
_NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_json_string(obj: Column, name: str) -> Column:
    """True when the key holds a JSON string."""
    return F.schema_of_variant(field(obj, name)) == "STRING"


def is_json_integer(obj: Column, name: str) -> Column:
    """True when the key holds a JSON number without a fraction."""
    return F.schema_of_variant(field(obj, name)).rlike(_INTEGER_TYPES)


def field_number(obj: Column, name: str) -> Column:
    """A JSON number or a numeric string as a double; null for anything else."""
    text = field_text(obj, name)
    return F.when(text.rlike(_NUMBER_TEXT), text.try_cast("double"))


def with_parsed_object(df: DataFrame, text_col: str, name: str = "obj") -> DataFrame:
    """Add the parsed object of ``text_col`` as column ``name``, parsed exactly once per row.

    The parse runs inside a generator. A filter written later on anything
    derived from the object cannot be pushed below a generator, so the
    optimizer never copies the parse into such a filter.
    """
    parsed = df.select("*", F.inline(F.array(F.struct(_parse_wrapped(F.col(text_col)).alias("_wrapped")))))
    found = _whole_object(F.col(text_col), F.col("_wrapped"))
    return parsed.select(*df.columns, F.inline(F.array(F.struct(found.alias(name)))))
