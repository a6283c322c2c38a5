"""Queries over the start-up log: decoding, daily active devices and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.operators import activity as A
from marketpulse.operators import topics
from marketpulse.functions.text_values import utc_instant
from marketpulse.plans import defaults as D
from marketpulse.sources.tables import read_table


def launches(spark: SparkSession, base_dir: str) -> DataFrame:
    return topics.decode_launches(read_table(spark, base_dir, "launch_log"))


def launch_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid launch message, redelivered copies included (no shuffle).

    For results that copies cannot change: a copy has the same device, time
    and day as its original, and the original's smaller ``seq`` still wins.
    """
    return topics.decode_batch(read_table(spark, base_dir, "launch_log"), topics.LAUNCH_FIELDS)


def first_launches(spark: SparkSession, base_dir: str) -> DataFrame:
    """First launches in one shuffle: the per-(device, day) top-1 absorbs
    redelivered copies, so the value de-duplication is not needed."""
    return A.first_launch(launch_messages(spark, base_dir))


def launch_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed launches, one per distinct message."""
    return launches(spark, base_dir).select(
        "seq", "arrival_time", *topics.LAUNCH_FIELDS, "ts", "event_time", "log_date", "log_hour")


def launch_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start-up messages that cannot be decoded."""
    return topics.reject_messages(read_table(spark, base_dir, "launch_log"))


def first_launch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's earliest launch of each UTC day."""
    return first_launches(spark, base_dir)


def dau_total(spark: SparkSession, base_dir: str, day: str = D.REPORT_DAY) -> DataFrame:
    return A.dau_total(first_launches(spark, base_dir), day)


def dau_hourly(spark: SparkSession, base_dir: str, day: str = D.REPORT_DAY) -> DataFrame:
    return A.dau_hourly(first_launches(spark, base_dir), day)


def dau_hour_map(spark: SparkSession, base_dir: str, day: str = D.REPORT_DAY) -> DataFrame:
    return A.hour_map(dau_hourly(spark, base_dir, day), "dau", "bigint")


def dau_hours_compare(spark: SparkSession, base_dir: str, day: str = D.REPORT_DAY) -> DataFrame:
    return A.days_compare(first_launches(spark, base_dir), day, "log_date", "log_hour",
                          F.count(F.lit(1)))


def dau_hours_dense(spark: SparkSession, base_dir: str, day: str = D.REPORT_DAY) -> DataFrame:
    return A.dense_hours(dau_hours_compare(spark, base_dir, day))


def unseen_devices(spark: SparkSession, base_dir: str, start: str = D.BATCH_START,
                   length: str = D.BATCH_LENGTH) -> DataFrame:
    """Launches of one micro-batch from devices not yet seen on their day."""
    ls = launches(spark, base_dir)
    end = utc_instant(start) + F.expr(f"INTERVAL {length}")
    batch = ls.where((F.col("arrival_time") >= utc_instant(start)) & (F.col("arrival_time") < end))
    history = ls.where(F.col("arrival_time") < utc_instant(start)).select("log_date", "mid")
    return A.unseen_devices(batch, history)


def seen_devices(spark: SparkSession, base_dir: str, start: str = D.BATCH_START,
                 length: str = D.BATCH_LENGTH) -> DataFrame:
    """Per-day set of devices seen up to the end of one micro-batch."""
    ls = launches(spark, base_dir)
    end = utc_instant(start) + F.expr(f"INTERVAL {length}")
    return ls.where(F.col("arrival_time") < end).select("log_date", "mid").distinct()


def new_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.new_devices(launch_messages(spark, base_dir))


def device_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.device_retention(launch_messages(spark, base_dir))


def late_launches(spark: SparkSession, base_dir: str, delay: str = D.LATE_DELAY) -> DataFrame:
    return A.late_launches(launches(spark, base_dir), delay)


def activity_tiles(spark: SparkSession, base_dir: str, day: str = D.REPORT_DAY,
                   hour: str = D.TILE_HOUR) -> DataFrame:
    from marketpulse.session import materialize
    ls = materialize(launches(spark, base_dir).where(
        F.col("log_date").isin(A.as_date(day), F.date_sub(A.as_date(day), 1))))
    return A.activity_tiles(ls, A.first_launch(ls), day, hour)


def approx_dau_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.approx_dau_by_day(launch_messages(spark, base_dir))


def approx_hourly_actives(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.approx_hourly_actives(launch_messages(spark, base_dir))


def dau_backfill(spark: SparkSession, base_dir: str, first_day: str = "2024-02-28",
                 last_day: str = D.REPORT_DAY) -> DataFrame:
    """First launches of the days in ``[first_day, last_day]`` from the raw log."""
    ls = launch_messages(spark, base_dir).where(
        F.col("log_date").between(A.as_date(first_day), A.as_date(last_day)))
    return A.first_launch(ls)
