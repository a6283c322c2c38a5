"""Queries over the in-app event log: decoding and coupon-abuse alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpulse.operators import alerts, rings, topics
from marketpulse.plans import commerce
from marketpulse.session import materialize
from marketpulse.sources.tables import read_table


def actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return topics.decode_actions(read_table(spark, base_dir, "action_log"))


def action_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    return actions(spark, base_dir).select(
        "seq", "arrival_time", *topics.ACTION_FIELDS, "ts", "event_time", "log_date", "log_hour")


def action_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return topics.reject_messages(read_table(spark, base_dir, "action_log"))


def device_window_behaviour(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.device_window_behaviour(actions(spark, base_dir))


def alert_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The decoded actions the alert rules read, materialised once: the rule
    reads them in several branches (devices, crowded windows, panes)."""
    return materialize(actions(spark, base_dir).select("mid", "uid", "evid", "itemid", "ts", "seq"))


def coupon_alert_windows(spark: SparkSession, base_dir: str, min_users: int = 3) -> DataFrame:
    return alerts.coupon_alert_windows(alert_inputs(spark, base_dir), min_users)


def coupon_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.coupon_alerts(alert_inputs(spark, base_dir))


def alert_devices_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.alert_devices_daily(coupon_alerts(spark, base_dir))


def coupon_rings(spark: SparkSession, base_dir: str) -> DataFrame:
    return rings.coupon_rings(coupon_alerts(spark, base_dir))


def alert_account_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.alert_account_orders(coupon_alerts(spark, base_dir), commerce.orders(spark, base_dir))
