"""Water-level sensor readings: parsing, quarantine and rolling aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.operators import rolling


def with_parsed(lines: DataFrame) -> DataFrame:
    """Add ``id``, ``ts``, ``vc`` and ``valid`` to ``(line_no, value)``.

    A line is valid with exactly three comma-separated fields which, after
    removing spaces at both ends, are a non-empty id, an integer epoch-second
    time (BIGINT) and an integer level (INT).
    """
    parts = F.split(F.col("value"), ",", -1)

    def part(i):
        return F.trim(F.try_element_at(parts, F.lit(i)))

    sid, ts_txt, vc_txt = part(1), part(2), part(3)
    ts = F.when(ts_txt.rlike(r"^-?[0-9]+\z"), ts_txt.try_cast("bigint"))
    vc = F.when(vc_txt.rlike(r"^-?[0-9]+\z"), vc_txt.try_cast("int"))
    valid = ((F.size(parts) == 3) & (F.length(sid) > 0) & ts.isNotNull() & vc.isNotNull())
    return lines.select("line_no", "value", sid.alias("id"), ts.alias("ts"), vc.alias("vc"),
                        F.coalesce(valid, F.lit(False)).alias("valid"))


def parse_readings(lines: DataFrame) -> DataFrame:
    """Valid lines as readings ``(line_no, id, ts, vc)``."""
    return with_parsed(lines).where("valid").select("line_no", "id", "ts", "vc")


def reject_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, exactly as read."""
    return with_parsed(lines).where(~F.col("valid")).select("line_no", "value")


def running_sum(readings: DataFrame, chunk: int = rolling.DEFAULT_CHUNK) -> DataFrame:
    """Running total of ``vc`` per sensor in line order."""
    return rolling.running_sum(readings, "id", "line_no", "vc", "running_sum", chunk).select(
        "line_no", "id", "ts", "vc", "running_sum")


def running_max(readings: DataFrame, chunk: int = rolling.DEFAULT_CHUNK) -> DataFrame:
    """Running maximum ``vc`` per sensor; ``ts`` stays the sensor's first reading's."""
    firsts = rolling.first_value_per_key(readings, "id", "line_no", "ts", "first_ts")
    out = rolling.running_max(firsts, "id", "line_no", "vc", "max_vc", chunk)
    return out.select("line_no", "id", F.col("first_ts").alias("ts"), "max_vc")


def max_record(readings: DataFrame, latest_wins: bool,
               chunk: int = rolling.DEFAULT_CHUNK) -> DataFrame:
    """Per reading, the ts and vc of the sensor's highest reading so far."""
    out = rolling.running_max_record(readings, "id", "line_no", "vc", ["ts"], latest_wins,
                                     "_best", chunk)
    return out.select("line_no", "id", F.col("_best.ts").alias("max_ts"),
                      F.col("_best._m").alias("max_vc"))


def level_square(readings: DataFrame) -> DataFrame:
    """Each reading's level squared, computed in 64 bits."""
    return readings.select("line_no", "id", "vc",
                           (F.col("vc").cast("bigint") * F.col("vc").cast("bigint")).alias("vc_square"))
