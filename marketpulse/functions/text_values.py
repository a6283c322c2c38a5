"""Strict parsing of numbers, dates and times held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def money(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Signed decimal text rounded half-up to ``scale`` places; NULL otherwise."""
    wide = text.try_cast("decimal(38,18)")
    return F.when(text.rlike(DECIMAL_TEXT),
                  F.round(wide, scale).try_cast(f"decimal({precision},{scale})"))


def integer(text: Column, sql_type: str = "int") -> Column:
    """Signed integer text within the range of ``sql_type``; NULL otherwise."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(sql_type))


def strict_date(text: Column) -> Column:
    """A valid ``yyyy-MM-dd`` date; NULL for other text or impossible dates."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))).cast("date")


def strict_datetime(text: Column) -> Column:
    """A valid ``yyyy-MM-dd HH:mm:ss`` time; NULL otherwise."""
    return F.when(text.rlike(DATETIME_TEXT),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def utc_datetime(text: Column) -> Column:
    """As :func:`strict_datetime`, read as UTC whatever the session zone."""
    return F.when(text.rlike(DATETIME_TEXT),
                  F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))


def epoch_ms_time(ms: Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP (UTC instant)."""
    return F.timestamp_millis(ms)


DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def utc_date_of_ms(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, whatever the session zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))


def utc_hour_of_ms(ms: Column) -> Column:
    """Two-digit UTC hour of epoch milliseconds, whatever the session zone."""
    return F.lpad(F.floor(F.pmod(ms, F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("string"), 2, "0")


def utc_instant(text: str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text read as a UTC instant, whatever the
    session zone."""
    import datetime as dt
    return F.lit(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc))
