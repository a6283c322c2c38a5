"""Order-insensitive comparison of query results, for checking a Spark query
against a reference result computed another way."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from typing import Any, Iterable


def _norm(v: Any, digits: int) -> Any:
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}") if v == v else None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((str(k), _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalise(rows: Iterable[Iterable[Any]], digits: int = 9) -> Counter:
    """Multiset of rows with values in a comparable form (timestamps as UTC
    text, decimals and doubles to ``digits`` significant digits, lists and
    structs as tuples, maps as sorted item tuples)."""
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    """Readable description of the difference of two normalised results."""
    only_l = list((left - right).elements())[:limit]
    only_r = list((right - left).elements())[:limit]
    return (f"{sum(left.values())} vs {sum(right.values())} rows; "
            f"only left: {only_l}; only right: {only_r}")
