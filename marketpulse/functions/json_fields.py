"""Typed access to fields of JSON topic messages.

Messages are parsed once into a VARIANT, which keeps each field's JSON type,
so "mid is a non-empty string" and "ts is an integer or a digit string" can be
checked exactly. ``from_json`` would silently turn a number into text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON object starts with ``{`` after optional JSON whitespace.
_OBJECT_START = r"^[ \t\n\r]*\{"
_END = "end of message"


def parse_message(value: Column) -> Column:
    """VARIANT of an array with the message and an end mark, NULL when it does
    not parse. The parser ignores what follows a complete value, so a mark that
    is missing shows text after the message."""
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{_END}"]')))


def is_object(value: Column, parsed: Column) -> Column:
    """True when ``value`` is a well-formed JSON object."""
    return (parsed.isNotNull() & value.rlike(_OBJECT_START)
            & F.try_variant_get(parsed, "$[1]", "string").eqNullSafe(F.lit(_END)))


def field_type(parsed: Column, name: str) -> Column:
    """JSON type of a top-level field (``STRING``, ``BIGINT``, ...); NULL if absent."""
    return F.schema_of_variant(F.try_variant_get(parsed, f"$[0]['{name}']", "variant"))


def field_text(parsed: Column, name: str) -> Column:
    """A top-level field as text: strings as given, other scalars as JSON text,
    JSON null or a missing field as NULL."""
    return F.try_variant_get(parsed, f"$[0]['{name}']", "string")


def epoch_field(parsed: Column, name: str) -> Column:
    """A JSON integer, or a string of ASCII digits, as BIGINT; otherwise NULL."""
    kind = field_type(parsed, name)
    text = field_text(parsed, name)
    return (F.when(kind == F.lit("BIGINT"), F.try_variant_get(parsed, f"$[0]['{name}']", "bigint"))
            .when((kind == F.lit("STRING")) & text.rlike(r"^[0-9]+\z"), text.try_cast("bigint")))


def nonempty_string_field(parsed: Column, name: str) -> Column:
    """The field when it is a non-empty JSON string, else NULL."""
    text = field_text(parsed, name)
    return F.when((field_type(parsed, name) == F.lit("STRING")) & (F.length(text) > 0), text)
