"""Daily-active-devices jobs on the start-up stream.

Every micro-batch: undecodable messages go to a quarantine table; decoded
launches are reduced to the batch's earliest launch per (day, device) and
added to the DAU table, partitioned by day and keyed by (log_date, mid), of
which the earliest (ts, seq) counts. The table itself is the state, so a launch
that arrives days late still replaces a later launch of its device and day,
and no state store grows with the number of devices. Optionally the hourly
counts of the days a batch touched are recomputed from the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.operators import activity as A
from marketpulse.operators import topics
from marketpulse.sinks import keyed_table as K
from marketpulse.streaming.runner import Trigger, start_foreach_batch


DAU_KEY, EARLIEST = ("log_date", "mid"), ("ts", "seq")


def quarantine(marked: DataFrame, path: str, batch_name: str) -> None:
    """Store the undecodable ones of a batch's marked messages, keyed by seq, by
    landing day."""
    rejects = (marked.where(~F.col("valid"))
               .select("seq", "arrival_time", "value",
                       F.to_date("arrival_time").alias("arrival_date")))
    K.append(rejects, path, ["arrival_date"], batch_name)


def dau_job(spark: SparkSession, launches: DataFrame, out_dir: str,
            trigger: Trigger = Trigger(), hourly: bool = False):
    """Start the DAU job on a launch stream ``(seq, arrival_time, value)``.

    Tables under ``out_dir``: ``dau`` (and ``dau_hourly`` with ``hourly``),
    ``rejects``; ``_checkpoint`` holds progress.
    """
    dau_path, hourly_path = f"{out_dir}/dau", f"{out_dir}/dau_hourly"
    rejects_path = f"{out_dir}/rejects"

    def handle(batch: DataFrame, batch_name: str) -> None:
        marked = topics.mark_valid(batch, topics.LAUNCH_FIELDS).persist()
        quarantine(marked, rejects_path, batch_name)
        decoded = topics.valid_messages(marked)
        firsts = A.first_launch(decoded)
        K.append(firsts, dau_path, ["log_date"], batch_name)
        if hourly:
            days = firsts.select("log_date").distinct()
            touched = [r[0] for r in days.collect()]  # a batch holds launches of a few days
            table = K.read_keyed(spark, dau_path, firsts.schema, DAU_KEY, EARLIEST, ["log_date"], "log_date", touched)
            counts = (table.join(days, "log_date", "left_semi")
                      .groupBy("log_date", F.col("log_hour").alias("hour"))
                      .agg(F.count(F.lit(1)).alias("dau")))
            K.append_groups(counts, days, hourly_path, ["log_date"], batch_name)
        marked.unpersist()

    return start_foreach_batch(launches, handle, f"{out_dir}/_checkpoint", trigger, "dau_job")


DAU_SCHEMA = ("mid string, log_date date, log_hour string, uid string, appid string, area string, "
              "os string, ch string, type string, vs string, ts bigint, seq bigint")


def dau_table(spark: SparkSession, out_dir: str, days=None) -> DataFrame:
    """The DAU table written by :func:`dau_job`, in first-launch columns; of all
    days, or only of ``days``."""
    return K.read_keyed(spark, f"{out_dir}/dau", DAU_SCHEMA, DAU_KEY, EARLIEST, ["log_date"], "log_date", days).select(
        *A.FIRST_LAUNCH_COLUMNS)


def merge_dau(spark: SparkSession, out_dir: str, before: str) -> None:
    """Merge the files of the DAU table's days before ``before``."""
    K.merge_days(spark, f"{out_dir}/dau", DAU_SCHEMA, DAU_KEY, EARLIEST, "log_date", before, ["log_date"])


def dau_hourly_table(spark: SparkSession, out_dir: str, days=None) -> DataFrame:
    return K.read_groups(spark, f"{out_dir}/dau_hourly", "log_date date, hour string, dau bigint", ["log_date"], "log_date", days)


def dau_backfill(launches: DataFrame, first_day, last_day, table_path: str) -> DataFrame:
    """Restate the DAU table for the days ``[first_day, last_day]`` from the raw
    log: what was stored for them no longer counts; other days stay untouched.
    Returns the restated rows."""
    decoded = topics.decode_launches(launches).where(
        F.col("log_date").between(A.as_date(first_day), A.as_date(last_day)))
    firsts = A.first_launch(decoded)
    days = launches.sparkSession.range(1).select(
        F.explode(F.sequence(A.as_date(first_day), A.as_date(last_day))).alias("log_date"))
    K.append_groups(firsts, days, table_path, ["log_date"], f"query=restated-{uuid.uuid4().hex}/batch=0")
    return firsts
