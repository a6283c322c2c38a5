"""Decoding of app-log topic messages, with quarantine of undecodable ones.

A message is valid when its value is a JSON object whose ``mid`` is a
non-empty string and whose ``ts`` is a JSON integer or a string of ASCII
digits. Equal values are one message delivered several times: it is kept
once, with the smallest ``seq`` and that offset's arrival time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.functions import json_fields as J
from marketpulse.functions import text_values as V

LAUNCH_FIELDS = ("mid", "uid", "appid", "area", "os", "ch", "type", "vs")
ACTION_FIELDS = ("mid", "uid", "appid", "area", "os", "type", "evid", "pgid", "npgid", "itemid")

# Epoch milliseconds outside this range do not fit a TIMESTAMP.
_MAX_EPOCH_MS = 9_000_000_000_000_000


def _valid(v: Column) -> Column:
    return F.coalesce(J.is_object(F.col("value"), v)
                      & J.nonempty_string_field(v, "mid").isNotNull()
                      & J.epoch_field(v, "ts").isNotNull(), F.lit(False))


def _checked(raw: DataFrame, fields: tuple[str, ...], keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns, ``valid`` and the decoded ``fields`` and ``ts``, in one
    projection, so the JSON text is parsed once per row (shared by every
    check and field).

    ``valid`` also tests the task's partition id (always true), which makes it
    non-deterministic: a later filter on it then stays above this projection
    instead of being pushed below it with the parse copied into each check.
    """
    v = J.parse_message(F.col("value"))
    valid = _valid(v) & (F.spark_partition_id() >= 0)
    cols = [F.col(c) for c in keep] + [valid.alias("valid")]
    cols += [J.field_text(v, name).alias(name) for name in fields]
    if fields:
        cols.append(J.epoch_field(v, "ts").alias("ts"))
    return raw.select(*cols)


def mark_valid(raw: DataFrame, fields: tuple[str, ...] = ()) -> DataFrame:
    """Add ``valid`` (never NULL) and the decoded ``fields`` to topic rows
    ``(seq, arrival_time, value)``, ready to be filtered (used on micro-batches)."""
    return _checked(raw, fields, ("seq", "arrival_time", "value"))


def valid_messages(marked: DataFrame) -> DataFrame:
    """The valid ones of messages that :func:`mark_valid` has decoded."""
    return with_time_fields(marked.where("valid").drop("valid"))


def _with_valid(raw: DataFrame) -> DataFrame:
    """Deterministic form of :func:`mark_valid` for batch plans: one
    projection (the parse shared by all checks), so identical sub-plans, and
    their shuffles, are reused. Callers filter on ``valid`` only after an
    aggregate, where the filter cannot be pushed below the parse."""
    v = J.parse_message(F.col("value"))
    return raw.select("seq", "arrival_time", "value", _valid(v).alias("valid"))


def with_time_fields(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``event_time``, ``log_date`` and two-digit ``log_hour`` (UTC) from epoch ms."""
    ms = F.col(ts)
    in_range = ms.between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS)
    return df.select("*", F.when(in_range, V.epoch_ms_time(ms)).alias("event_time"),
                     F.when(in_range, V.utc_date_of_ms(ms)).alias("log_date"),
                     F.when(in_range, V.utc_hour_of_ms(ms)).alias("log_hour"))


def decode_messages(raw: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Valid messages, one row per distinct value, with typed fields and UTC
    day and hour.

    The validity check is computed before the shuffle, with the partial
    aggregate, and only ``value``, the envelope and the flag cross it; the JSON
    is parsed again on the far side rather than shipping every decoded field.
    """
    messages = (_with_valid(raw)
                .groupBy("value")
                .agg(F.min("seq").alias("seq"),
                     F.min_by("arrival_time", "seq").alias("arrival_time"),
                     F.bool_or("valid").alias("valid"))
                .where("valid"))
    v = J.parse_message(F.col("value"))
    decoded = messages.select("seq", "arrival_time",
                              *[J.field_text(v, name).alias(name) for name in fields],
                              J.epoch_field(v, "ts").alias("ts"))
    return with_time_fields(decoded)


def decode_batch(raw: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """As :func:`decode_messages` for one micro-batch whose value-level
    de-duplication is left to a keyed sink (no shuffle here); ``value`` is kept
    as the message key."""
    return valid_messages(mark_valid(raw, fields))


def reject_messages(raw: DataFrame) -> DataFrame:
    """Undecodable messages, one row per distinct ``seq``, value exactly as landed."""
    # Rows with one seq are identical copies. Only the rejects are shuffled.
    return (mark_valid(raw).where(~F.col("valid")).select("seq", "arrival_time", "value")
            .dropDuplicates(["seq"]))


def decode_launches(launch_log: DataFrame) -> DataFrame:
    """Start-up messages as typed launches."""
    return decode_messages(launch_log, LAUNCH_FIELDS)


def decode_actions(action_log: DataFrame) -> DataFrame:
    """In-app event messages as typed actions."""
    return decode_messages(action_log, ACTION_FIELDS)
