"""Queries over sensor lines, word lines and behaviour records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpulse.operators import behaviour, lifecycle, sensors, text
from marketpulse.sources.tables import read_table


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensors.parse_readings(read_table(spark, base_dir, "sensor_lines"))


def sensor_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings(spark, base_dir)


def sensor_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensors.reject_lines(read_table(spark, base_dir, "sensor_lines"))


def sensor_running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensors.running_sum(readings(spark, base_dir))


def sensor_running_max(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensors.running_max(readings(spark, base_dir))


def sensor_max_record_first(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensors.max_record(readings(spark, base_dir), latest_wins=False)


def sensor_max_record_last(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensors.max_record(readings(spark, base_dir), latest_wins=True)


def sensor_level_square(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensors.level_square(readings(spark, base_dir))


def sensor_level_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.classify_levels(readings(spark, base_dir))


def line_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.tokens(read_table(spark, base_dir, "word_lines"))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.word_count(line_tokens(spark, base_dir))


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.running_word_count(line_tokens(spark, base_dir))


def page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    return behaviour.page_views(read_table(spark, base_dir, "user_behavior"))


def hot_items_daily(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return behaviour.hot_items_daily(read_table(spark, base_dir, "user_behavior"), n)


def purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return behaviour.purchase_funnel(read_table(spark, base_dir, "user_behavior"))
