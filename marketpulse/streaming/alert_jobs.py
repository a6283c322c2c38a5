"""The coupon-abuse alert job on the in-app event stream.

Windows use event time and no action is dropped for lateness, so the job keeps
the decoded actions in a table partitioned by event hour (keyed by message
value, so a redelivered message counts once). Each micro-batch then:

1. adds its actions to that table;
2. finds the devices it touched and the alert hours their windows can reach
   (the action's hour and, for windows crossing the hour, the next one);
3. recomputes those devices' alerts for those hours from the stored actions
   of the same and the previous hour, with the batch operators;
4. replaces those devices' alerts in those hours of the alert table, keyed by
   (mid, minute); other devices' alerts stay.

Work per batch is bounded by the touched devices' actions in a few hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.operators import alerts, topics
from marketpulse.sinks import keyed_table as K
from marketpulse.streaming.activity_jobs import quarantine
from marketpulse.streaming.runner import Trigger, start_foreach_batch

HOUR_MS = 3_600_000

ALERT_SCHEMA = ("mid string, minute bigint, ts bigint, uids array<string>, item_ids array<string>, "
                "events array<string>, slot bigint")


def _slot(ms_col) -> F.Column:
    return F.floor(ms_col / F.lit(HOUR_MS)).cast("bigint")


def coupon_alert_job(spark: SparkSession, actions: DataFrame, out_dir: str,
                     trigger: Trigger = Trigger(), min_users: int = 3):
    """Start the alert job on an event stream ``(seq, arrival_time, value)``.

    Tables under ``out_dir``: ``alerts`` (one document per mid and minute),
    ``actions`` (decoded actions by event hour) and ``rejects``.
    """
    actions_path, alerts_path = f"{out_dir}/actions", f"{out_dir}/alerts"

    def handle(batch: DataFrame, batch_name: str) -> None:
        marked = topics.mark_valid(batch, topics.ACTION_FIELDS).persist()
        quarantine(marked, f"{out_dir}/rejects", batch_name)
        decoded = topics.valid_messages(marked).withColumn("slot", _slot(F.col("ts")))
        K.append(decoded, actions_path, ["slot"], batch_name)
        # Alert hours a batch action can reach, and the action hours they read.
        reach = decoded.select("mid", F.explode(F.array_distinct(F.array(
            F.col("slot"), _slot(F.col("ts") + F.lit(alerts.WINDOW_MS))))).alias("slot"))
        alert_slots = reach.select("slot").distinct()
        # Hours touched by one batch: a short list, used to prune the store's
        # hour folders in the scan itself.
        hours = sorted({r.slot for r in alert_slots.collect()})
        read_hours = sorted(set(hours) | {h - 1 for h in hours})
        devices = decoded.select("mid").distinct()
        # Copies of a message have equal fields. Kept, since the rule reads them twice.
        stored = (K.read_all(spark, actions_path, decoded.schema)
                  .where(F.col("slot").isin(read_hours)).join(devices, "mid", "left_semi")
                  .groupBy("value", "mid", "uid", "evid", "itemid", "ts").agg(F.min("seq").alias("seq"))
                  .drop("value").persist())
        fresh = (alerts.coupon_alerts(stored, min_users)
                 .withColumn("slot", _slot(F.col("ts")))
                 .join(reach, ["mid", "slot"], "left_semi"))
        K.append_groups(fresh, reach, alerts_path, ["slot"], batch_name)
        stored.unpersist()
        marked.unpersist()

    return start_foreach_batch(actions, handle, f"{out_dir}/_checkpoint", trigger, "coupon_alert_job")


def alert_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Stored alerts: ``(mid, minute, ts, uids, item_ids, events)``."""
    return K.read_groups(spark, f"{out_dir}/alerts", ALERT_SCHEMA, ["mid", "slot"]).select(
        "mid", "minute", "ts", "uids", "item_ids", "events")
