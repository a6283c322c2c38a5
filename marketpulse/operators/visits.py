"""Visits: a device's in-app events without a long pause between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions import text_values as V

BLOCK_MS = 2 * V.HOUR_MS
GAP_MS = V.HOUR_MS // 2


def _begins(start: str, end: str, window, gap_ms: int) -> Column:
    """``start`` where it lies more than ``gap_ms`` after the ``end`` before it, or
    nothing does. A difference beyond 64 bits is a pause as well."""
    pause = F.try_subtract(F.col(start), F.lag(end).over(window))
    return F.when(F.coalesce(pause > gap_ms, F.lit(True)), F.col(start))


def device_visits(actions: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """One row per visit of a device; a pause of more than ``gap_ms`` ends one.

    Visits are first found within blocks of time, so a busy device is dealt out
    over many tasks, and then joined across blocks. That step sees only where the
    pieces begin and end: a few rows per device and block, however many events."""
    rows = actions.select("mid", "ts", "seq", "uid", "pgid", F.when(F.col("evid") == "clickItem", F.col("itemid")).alias("item"),
                          F.expr(f"ts div {BLOCK_MS}").alias("_block"))
    in_block = Window.partitionBy("mid", "_block").orderBy("ts", "seq")
    rows = (rows.withColumn("_begins", _begins("ts", "ts", in_block, gap_ms))
            .withColumn("_piece", F.max("_begins").over(in_block)).drop("_begins", "_block"))
    by_time = Window.partitionBy("mid").orderBy("_piece")
    pieces = (rows.groupBy("mid", "_piece").agg(F.max("ts").alias("_end"))
              .withColumn("_begins", _begins("_piece", "_end", by_time, gap_ms))
              .select("mid", "_piece", F.max("_begins").over(by_time).alias("_visit")))
    at = F.struct("ts", "seq")
    return (rows.join(pieces, ["mid", "_piece"]).groupBy("mid", "_visit")
            .agg(F.max("ts").alias("_end"), F.count(F.lit(1)).alias("actions"), F.count_distinct("uid").alias("accounts"),
                 F.count_distinct("item").alias("items_viewed"), F.min_by("pgid", at).alias("entry_page"),
                 F.max_by("pgid", at).alias("exit_page"))
            .select("mid", V.epoch_ms_time(F.col("_visit")).alias("session_start"), V.epoch_ms_time(F.col("_end")).alias("session_end"),
                    "actions", "accounts", "items_viewed", "entry_page", "exit_page"))
