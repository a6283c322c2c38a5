"""Daily active devices: first launch per device and day, and what derives from it.

The unit is the device (``mid``), not the user. A device's launch of a day is
its earliest by ``(ts, seq)``, so batch and streaming agree however late a
launch arrives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.text_values import utc_instant

FIRST_LAUNCH_COLUMNS = ("mid", "log_date", "log_hour", "uid", "appid", "area", "os",
                        "ch", "type", "vs", "ts", "seq")


def as_date(value) -> Column:
    """A date parameter (``date`` or ``yyyy-MM-dd`` text) as a DATE literal."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def first_launch(launches: DataFrame) -> DataFrame:
    """Earliest launch per ``(mid, log_date)``, ties to the smallest ``seq``.

    Planned as a per-group top-1: Spark keeps only each partition's local
    winner before the shuffle (``WindowGroupLimit``), so a chatty device costs
    one row per map task, not all its launches.
    """
    rank = Window.partitionBy("mid", "log_date").orderBy("ts", "seq")
    return (launches.withColumn("_rn", F.row_number().over(rank))
            .where(F.col("_rn") == 1)
            .select(*FIRST_LAUNCH_COLUMNS))


def dau_total(first: DataFrame, day) -> DataFrame:
    """``dau``: devices active on ``day`` (0 when none)."""
    return (first.where(F.col("log_date") == as_date(day))
            .agg(F.count(F.lit(1)).alias("dau")))


def dau_hourly(first: DataFrame, day) -> DataFrame:
    """Devices of ``day`` by the hour of their first launch; hours sum to the total."""
    return (first.where(F.col("log_date") == as_date(day))
            .groupBy(F.col("log_hour").alias("hour"))
            .agg(F.count(F.lit(1)).alias("dau")))


def hour_map(hourly: DataFrame, value: str, value_type: str) -> DataFrame:
    """Fold ``(hour, value)`` rows into one sparse map; NULL values are left out."""
    entries = F.collect_list(F.when(F.col(value).isNotNull(),
                                    F.struct(F.col("hour"), F.col(value).cast(value_type))))
    return hourly.agg(F.map_from_entries(F.array_sort(entries)).alias("hours"))


def days_compare(df: DataFrame, day, date_col: str, hour_col: str,
                 measure: Column, present: Column | None = None) -> DataFrame:
    """Per hour present on ``day`` or the day before: ``today`` and ``yesterday``.

    One scan covers both days; ``measure`` is aggregated per (day, hour) and the
    two days are folded side by side. An hour counts as present when
    ``present`` holds for its aggregate (default: any row).
    """
    today = as_date(day)
    both = df.where(F.col(date_col).isin(today, F.date_sub(today, 1)))
    per_day = both.groupBy(F.col(date_col).alias("_d"), F.col(hour_col).alias("hour")).agg(
        measure.alias("_m"))
    if present is not None:
        per_day = per_day.where(present)
    return per_day.groupBy("hour").agg(
        F.coalesce(F.sum(F.when(F.col("_d") == today, F.col("_m"))), F.lit(0)).cast("double").alias("today"),
        F.coalesce(F.sum(F.when(F.col("_d") != today, F.col("_m"))), F.lit(0)).cast("double").alias("yesterday"))


def dense_hours(compare: DataFrame) -> DataFrame:
    """24 rows ``00``..``23``; hours missing from ``compare`` are 0 on both days."""
    spark = compare.sparkSession
    hours = spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))
    # The left side is a fixed 24-row table; the compare side has at most 24 rows.
    return (hours.join(F.broadcast(compare), "hour", "left")
            .select("hour",
                    F.coalesce("today", F.lit(0.0)).alias("today"),
                    F.coalesce("yesterday", F.lit(0.0)).alias("yesterday")))


def dashboard_report(hourly: DataFrame, metrics: list[str], day) -> DataFrame:
    """For each metric its 24 hours and their total (hour ``all``), on ``day``
    and the day before; 0 where there is nothing. ``hourly`` holds
    ``(metric, day, hour, value)``."""
    today = as_date(day)
    hours = [f"{h:02d}" for h in range(24)] + ["all"]
    grid = hourly.sparkSession.createDataFrame([(m, h) for m in metrics for h in hours], "metric string, hour string")
    per_hour = (hourly.where(F.col("day").isin(today, F.date_sub(today, 1)))
                .select("metric", "day", F.explode(F.array("hour", F.lit("all"))).alias("hour"), "value")
                .groupBy("metric", "hour")
                .agg(F.sum(F.when(F.col("day") == today, F.col("value"))).alias("today"),
                     F.sum(F.when(F.col("day") != today, F.col("value"))).alias("yesterday")))
    return grid.join(per_hour, ["metric", "hour"], "left").select(
        "metric", "hour", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("today", "yesterday")])


def _instant(value) -> Column:
    """A UTC ``yyyy-MM-dd HH:mm:ss`` text, a datetime or a Column as an instant."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return utc_instant(value)
    return F.lit(value)


def launches_between(launches: DataFrame, start, end) -> DataFrame:
    """Launches whose arrival time lies in ``[start, end)`` (``end`` may be None)."""
    cond = F.col("arrival_time") >= _instant(start) if start is not None else F.lit(True)
    if end is not None:
        cond = cond & (F.col("arrival_time") < _instant(end))
    return launches.where(cond)


def seen_devices(launches: DataFrame, until) -> DataFrame:
    """Distinct ``(log_date, mid)`` of launches that arrived before ``until``."""
    return (launches.where(F.col("arrival_time") < _instant(until))
            .select("log_date", "mid").distinct())


def unseen_devices(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Launches of ``batch`` whose ``(log_date, mid)`` is not in ``seen``.

    ``seen`` is first narrowed to the days the batch touches, so a day-
    partitioned seen table is pruned to a few partitions.
    """
    days = batch.select("log_date").distinct()
    relevant = seen.join(days, "log_date", "left_semi")
    return (batch.join(relevant, ["log_date", "mid"], "left_anti")
            .select("seq", "mid", "log_date", "ts"))


def new_devices(launches: DataFrame) -> DataFrame:
    """Per day, devices whose first-ever launch day it is."""
    first_day = launches.groupBy("mid").agg(F.min("log_date").alias("log_date"))
    return first_day.groupBy("log_date").agg(F.count(F.lit(1)).alias("new_mid"))


def device_retention(launches: DataFrame) -> DataFrame:
    """Per day of first launch, how many of its devices launched on each later
    day, also as a percentage of them. One shuffle of launches, combined to the
    distinct days of each device beforehand."""
    days = launches.groupBy("mid").agg(F.collect_set("log_date").alias("days"))
    active = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("log_date"))
    counts = active.groupBy("first_day", "log_date").agg(F.count(F.lit(1)).alias("devices"))
    # On its first day every device of the group is active.
    group = F.max("devices").over(Window.partitionBy("first_day"))
    return counts.withColumn("pct", F.lit(100.0) * F.col("devices") / group)


def late_launches(launches: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Per day, launches that landed more than ``delay`` after they happened."""
    late = launches.where(F.col("arrival_time") > F.col("event_time") + F.expr(f"INTERVAL {delay}"))
    return late.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("late_launches"),
        F.count_distinct("mid").alias("late_devices"))


def activity_tiles(launches: DataFrame, first: DataFrame, day, hour: str) -> DataFrame:
    """Three tiles for ``day`` up to ``hour`` against the day before:
    launches, cumulative active devices and devices active in that hour."""
    today = as_date(day)
    two_days = F.col("log_date").isin(today, F.date_sub(today, 1))
    is_today = F.col("log_date") == today

    def split(df: DataFrame, name: str, cond: Column, measure_today: Column, measure_yday: Column):
        return (df.where(two_days & cond)
                .agg(measure_today.alias("today"), measure_yday.alias("yesterday"))
                .select(F.lit(name).alias("metric"), "today", "yesterday"))

    upto = F.col("log_hour") <= F.lit(hour)
    launches_tile = split(launches, "launches", upto,
                          F.count(F.when(is_today, 1)), F.count(F.when(~is_today, 1)))
    cumulative = split(first, "cumulative_dau", upto,
                       F.count(F.when(is_today, 1)), F.count(F.when(~is_today, 1)))
    hourly = split(launches, "hourly_active", F.col("log_hour") == F.lit(hour),
                   F.count_distinct(F.when(is_today, F.col("mid"))),
                   F.count_distinct(F.when(~is_today, F.col("mid"))))
    tiles = launches_tile.unionByName(cumulative).unionByName(hourly)
    return tiles.select(
        "metric", F.col("today").cast("bigint").alias("today"),
        F.col("yesterday").cast("bigint").alias("yesterday"),
        F.when(F.col("yesterday") != 0,
               F.lit(100.0) * (F.col("today") - F.col("yesterday")) / F.col("yesterday"))
        .alias("change_pct"))


SKETCH_BITS = 14


def _estimate(column: str) -> Column:
    """Distinct values from a sketch; exact while they are few."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS)).cast("double")


def approx_dau_by_day(launches: DataFrame) -> DataFrame:
    """Estimated distinct devices per day."""
    return launches.groupBy("log_date").agg(
        _estimate("mid").alias("approx_dau"))


def approx_hourly_actives(launches: DataFrame) -> DataFrame:
    """Estimated distinct devices launching per day and hour."""
    return launches.groupBy("log_date", "log_hour").agg(
        _estimate("mid").alias("approx_active"))


def day_device_counts(launches: DataFrame, day) -> DataFrame:
    """``dau`` (devices active on ``day``) and ``new_mid`` (devices whose first
    day ever is ``day``) from one per-device aggregate: a single shuffle,
    combined partially before it, and insensitive to redelivered copies."""
    d = as_date(day)
    per_device = launches.groupBy("mid").agg(
        F.min("log_date").alias("first_day"),
        F.coalesce(F.bool_or(F.col("log_date") == d), F.lit(False)).alias("active"))
    return per_device.agg(F.count_if(F.col("active")).alias("dau"),
                          F.count_if(F.col("first_day") == d).alias("new_mid"))
