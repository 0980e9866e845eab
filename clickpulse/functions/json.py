"""Typed reads of JSON payloads through Spark's variant type.

Payload fields are parsed as ``VARIANT`` so the JSON type of each field stays
visible (string, integer, decimal, object, null...), which a plain typed
``from_json`` would coerce away. Unknown fields are skipped by the parser, a
repeated field keeps its last value and text after the first complete object
is ignored; single quotes are refused.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpulse.functions.time import col_of

CORRUPT = "_corrupt_record"

_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": CORRUPT,
    "mode": "PERMISSIVE",
}

INTEGRAL_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse_fields(payload: str | Column, fields: list[str]) -> Column:
    """Parse a UTF-8 JSON payload (binary or string) into a struct of variant
    fields plus the corrupt-record column. The struct is null for an empty
    payload, and ``_corrupt_record`` is set when the text is not one object."""
    text = col_of(payload).cast("string")
    schema = ", ".join([f"`{f}` VARIANT" for f in fields] + [f"`{CORRUPT}` STRING"])
    return F.from_json(text, schema, _PARSE_OPTIONS)


def is_malformed(parsed: Column, payload: str | Column) -> Column:
    """True when a non-null payload is not valid UTF-8 or not one JSON object."""
    raw = col_of(payload)
    return (
        ~F.is_valid_utf8(raw.cast("binary"))
        | parsed.isNull()
        | parsed.getField(CORRUPT).isNotNull()
    )


def json_type(field: Column) -> Column:
    """The JSON type of a variant field: ``STRING``, ``BIGINT``, ``DECIMAL(p,s)``,
    ``DOUBLE``, ``BOOLEAN``, ``OBJECT<..>``, ``ARRAY<..>``, ``VOID`` for a JSON
    null, or SQL null when the field is missing."""
    return F.schema_of_variant(field)


def is_integral(field: Column) -> Column:
    return json_type(field).isin(INTEGRAL_TYPES)


def is_numeric(field: Column) -> Column:
    t = json_type(field)
    return t.isin(INTEGRAL_TYPES + ["DOUBLE", "FLOAT"]) | t.startswith("DECIMAL")


def is_container(field: Column) -> Column:
    t = json_type(field)
    return t.startswith("OBJECT") | t.startswith("ARRAY")


def is_absent(field: Column) -> Column:
    """Missing or JSON null."""
    t = json_type(field)
    return t.isNull() | (t == F.lit("VOID"))


def as_long(field: Column) -> Column:
    """The field as a 64-bit integer, or null when it does not fit."""
    return F.try_variant_get(field, "$", "bigint")


def as_text(field: Column) -> Column:
    """A string field as its decoded text, any other scalar as its JSON text."""
    return field.cast("string")


#: What stands between the numbers of a payload (strings included), then a number.
_NUMBERS = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-(?![0-9]))*+)(-?[0-9][0-9.eE+-]*+)'


def number_text(payload: str | Column, field: str) -> Column:
    """A numeric field exactly as it is written in the payload.

    The parser would read ``1.10`` as ``1.1`` and round long numbers, so all
    numbers are put in quotes first and read as text.
    """
    quoted = F.regexp_replace(col_of(payload).cast("string"), _NUMBERS, '$1"$2"')
    return F.from_json(quoted, f"`{field}` STRING", {"allowSingleQuotes": "false"}).getField(field)


def integer_millis(field: Column, field_type: Column | None = None) -> Column:
    """Epoch ms from a JSON number (fraction truncated toward zero) or from a
    string holding an integer; null for anything else or beyond 64 bits.

    ``field_type`` is the field's :func:`json_type` when already computed.
    """
    t = json_type(field) if field_type is None else field_type
    text = as_text(field)
    numeric = t.isin(INTEGRAL_TYPES + ["DOUBLE", "FLOAT"]) | t.startswith("DECIMAL")
    from_string = F.when(
        (t == F.lit("STRING")) & text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint")
    )
    return F.when(numeric, as_long(field)).otherwise(from_string)
