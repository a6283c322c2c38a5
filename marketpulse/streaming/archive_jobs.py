"""Keeping a topic's raw messages for longer than the topic does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.functions.text_values import utc_date_of_ms
from marketpulse.sinks import keyed_table as K
from marketpulse.streaming.runner import Trigger, start_foreach_batch

MESSAGE_SCHEMA = "partition int, offset bigint, arrival_time timestamp, day date, value string"


def topic_archive_job(spark: SparkSession, messages: DataFrame, out_dir: str, trigger: Trigger = Trigger()):
    """Archive the messages ``(partition, offset, arrival_time, value)`` of all
    partitions as they are, readable or not, by UTC day of arrival."""

    def handle(batch: DataFrame, batch_name: str) -> None:
        day = utc_date_of_ms(F.unix_millis("arrival_time"))
        K.append(batch.withColumn("day", day), f"{out_dir}/messages", ["day"], batch_name)

    return start_foreach_batch(messages, handle, f"{out_dir}/_checkpoint", trigger, "topic_archive_job")


def archived_messages(spark: SparkSession, out_dir: str, days=None) -> DataFrame:
    """Each message once, however often it was delivered; with ``days`` only the
    folders of these days are opened. Offsets repeat between partitions, so both
    together name a message."""
    return K.read_keyed(spark, f"{out_dir}/messages", MESSAGE_SCHEMA, ["partition", "offset"], [F.col("arrival_time")],
                        day="day", days=days)
