"""Access to the named after-image columns of a captured row change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def after_field(after: Column, name: str) -> Column:
    """Value of the pair called ``name`` (exact); the last one when repeated;
    NULL when absent."""
    matches = F.filter(after, lambda pair: pair["name"] == F.lit(name))
    return F.try_element_at(matches, F.lit(-1))["value"]


def _json_scalar(text: Column) -> Column:
    """JSON literal of a string (escaped and quoted), or ``null``."""
    in_brackets = F.to_json(F.array(text))
    return F.substring(in_brackets, F.lit(2), F.length(in_brackets) - 2)


def after_json(after: Column) -> Column:
    """The after-image as one JSON object: a member per pair, in pair order,
    names and values as given, NULL values as JSON null. Repeated names stay
    repeated, which a map could not express."""
    members = F.transform(after, lambda pair: F.concat(
        _json_scalar(pair["name"]), F.lit(":"), _json_scalar(pair["value"])))
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))
