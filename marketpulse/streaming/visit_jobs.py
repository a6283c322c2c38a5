"""Visits from the in-app event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.operators import topics, visits
from marketpulse.sinks import keyed_table as K
from marketpulse.streaming.activity_jobs import quarantine
from marketpulse.streaming.runner import Trigger, start_foreach_batch

ACTION_SCHEMA = ("message string, mid string, uid string, evid string, pgid string, itemid string, ts bigint, "
                 "seq bigint, log_date date")


def device_session_job(spark: SparkSession, actions: DataFrame, out_dir: str, trigger: Trigger = Trigger()):
    """Keep the readable events of a stream ``(seq, arrival_time, value)`` by day,
    and the others in ``rejects``. Where visits begin and end is settled on reading,
    as a late event may still extend one or join two."""
    columns = [c.split()[0] for c in ACTION_SCHEMA.split(", ")]

    def handle(batch: DataFrame, batch_name: str) -> None:
        marked = topics.mark_valid(batch, topics.ACTION_FIELDS).persist()
        quarantine(marked, f"{out_dir}/rejects", batch_name)
        decoded = topics.valid_messages(marked).withColumn("message", F.sha2("value", 256))
        K.append(decoded.select(columns), f"{out_dir}/actions", ["log_date"], batch_name)
        marked.unpersist()

    return start_foreach_batch(actions, handle, f"{out_dir}/_checkpoint", trigger, "device_session_job")


def visit_table(spark: SparkSession, out_dir: str, gap_ms: int = visits.GAP_MS) -> DataFrame:
    """The visits of all devices as far as the stream has been read; an event that
    was delivered again counts once."""
    return visits.device_visits(K.read_keyed(spark, f"{out_dir}/actions", ACTION_SCHEMA, ["message"], [F.col("seq")]), gap_ms)
