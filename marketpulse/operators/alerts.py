"""Coupon-abuse alerts over five-minute windows sliding by five seconds.

A device alerts in a window when at least ``min_users`` distinct accounts
took coupons there and nobody clicked an item. Windows are ``[s, s + 5 min)``
on event time for every ``s`` that is a multiple of 5 s, so each action lies in
60 windows. Actions are never copied into all of them:

- Behaviour in every window: neighbouring windows mostly hold the same actions.
  Their content is worked out once for each range of such windows.
- Alerts: an account's coupons, and each click, cover a range of window starts.
  Running counts over the ends of these ranges tell where a device alerts, and
  details are collected only for the windows that are stored.

Both deal a device's actions out by chunks of time, so a busy device is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PANE_MS = 5_000
WINDOW_MS = 300_000
PANES = WINDOW_MS // PANE_MS       # in a window, and in a block
BLOCKS = 24                        # in a chunk: two hours
CHUNK = BLOCKS * PANES


def _is(evid: str):
    return F.col("evid").eqNullSafe(F.lit(evid))


def _pane(ts: str | Column = "ts") -> Column:
    return F.floor((F.col(ts) if isinstance(ts, str) else ts) / F.lit(PANE_MS)).cast("bigint")


def by_time_chunk(rows: DataFrame) -> DataFrame:
    """``rows`` (mid, pane) with the ``chunk`` whose windows they lie in, dealt
    out by device and chunk. Only panes of a chunk's first block are copied: they
    also lie in windows that start in the chunk before."""
    chunk = F.floor(F.col("pane") / F.lit(CHUNK)).cast("bigint")
    both = F.when(F.pmod("pane", F.lit(CHUNK)) < PANES, F.array(chunk, chunk - 1)).otherwise(F.array(chunk))
    return rows.withColumn("chunk", F.explode(both)).repartition("mid", "chunk")


def device_window_behaviour(actions: DataFrame) -> DataFrame:
    """One row per (device, window) holding at least one action.

    Windows are handled by the five-minute block in which they start. Their
    content is worked out once for each range of starts with the same actions,
    and then repeated for every window of the range."""
    coupon = lambda name: F.when(_is("coupon"), F.col(name)).alias(name)
    dealt = by_time_chunk(actions.select("mid", "ts", "seq", "evid", coupon("uid"), coupon("itemid"),
                                         _is("clickItem").alias("clicked"), _pane().alias("pane")))
    # Windows that hold an action start in its own block or in the one before.
    own, first = F.floor(F.col("pane") / F.lit(PANES)).cast("bigint"), F.col("chunk") * BLOCKS
    blocks = (dealt.withColumn("sides", F.array(own - 1, own)).withColumn("block", F.explode("sides"))
              .where(F.col("block").between(first, first + BLOCKS - 1)).groupBy("mid", "chunk", "block")
              .agg(F.sort_array(F.collect_list(F.struct("ts", "seq", "evid", "uid", "itemid", "clicked", "pane"))).alias("held")))
    low, high = F.col("block") * PANES, (F.col("block") + 1) * PANES
    # Starts at which a pane leaves the window or another one enters it.
    turns = F.transform("held.pane", lambda pane: F.when(pane < high, pane + 1).otherwise(pane - PANES + 1))
    turns = F.sort_array(F.array_distinct(F.concat(F.array(low), turns, F.array(high))))
    ranges = F.transform(F.slice("turns", 1, F.size("turns") - 1),
                         lambda start, i: F.struct(start.alias("first"), (F.get("turns", i + 1) - 1).alias("last")))
    held = F.filter("held", lambda action: action["pane"].between(F.col("range.first"), F.col("range.first") + PANES - 1))
    distinct = lambda name: F.sort_array(F.array_except(f"held.{name}", F.array(F.lit(None).cast("string")))).alias(name)
    contents = (blocks.withColumn("turns", turns).select("mid", "held", F.explode(ranges).alias("range"))
                .select("mid", "range", held.alias("held")).where(F.size("held") > 0)
                .select("mid", "range", distinct("uid"), distinct("itemid"), F.array_compact("held.evid").alias("events"),
                        F.array_contains("held.clicked", True).alias("clicked")))
    begin = F.col("start") * PANE_MS
    return (contents.select("*", F.explode(F.sequence("range.first", "range.last")).alias("start"))
            .select("mid", F.timestamp_millis(begin).alias("window_start"), F.timestamp_millis(begin + WINDOW_MS).alias("window_end"),
                    F.col("uid").alias("uids"), F.col("itemid").alias("item_ids"), "events", "clicked"))


def alert_ranges(actions: DataFrame, min_users: int = 3) -> DataFrame:
    """(mid, first, last): ranges of window starts, in panes, in which a device
    alerts. Only changes are sorted: two for each pane in which an account took
    coupons or somebody clicked, however many windows lie between."""
    coupon = _is("coupon") & F.col("uid").isNotNull()
    seen = by_time_chunk(actions.where(coupon | _is("clickItem"))
                         .select("mid", F.when(coupon, F.col("uid")).alias("uid"), _pane().alias("pane"))).distinct()
    low, high = F.col("chunk") * CHUNK, F.col("chunk") * CHUNK + CHUNK
    before = F.lag("pane").over(Window.partitionBy("mid", "chunk", "uid").orderBy("pane"))
    # Starts at which this pane is the account's first in the window, up to the chunk's end.
    begin = F.greatest(F.col("pane") - PANES + 1, before + 1, low)
    end = F.least(F.col("pane") + 1, high)
    edge = lambda at, by: F.struct(at.alias("first"), F.when(F.col("uid").isNotNull(), by).otherwise(0).alias("users"),
                                   F.when(F.col("uid").isNull(), by).otherwise(0).alias("clicks"))
    edges = (seen.select("mid", "chunk", "uid", begin.alias("begin"), end.alias("end")).where("begin < end")
             .select("mid", "chunk", F.explode(F.array(edge(F.col("begin"), F.lit(1)), edge(F.col("end"), F.lit(-1)))).alias("edge"))
             .groupBy("mid", "chunk", "edge.first").agg(F.sum("edge.users").alias("users"), F.sum("edge.clicks").alias("clicks")))
    order = Window.partitionBy("mid", "chunk").orderBy("first")
    return (edges.select("mid", "first", (F.lead("first").over(order) - 1).alias("last"),
                         F.sum("users").over(order).alias("users"), F.sum("clicks").over(order).alias("clicks"))
            .where((F.col("users") >= min_users) & (F.col("clicks") == 0)).select("mid", "first", "last"))


def coupon_alert_windows(actions: DataFrame, min_users: int = 3) -> DataFrame:
    """Windows in which a device shows coupon abuse. Behaviour is worked out only
    for the five-minute blocks that such windows touch."""
    block = lambda pane: F.floor(pane / F.lit(PANES)).cast("bigint")
    ranges = alert_ranges(actions, min_users)
    touched = ranges.select("mid", F.explode(F.sequence(block(F.col("first")), block(F.col("last")) + 1)).alias("_block")).distinct()
    near = actions.withColumn("_block", block(_pane())).join(touched, ["mid", "_block"], "left_semi")
    alerting = ranges.select("mid", F.explode(F.sequence("first", "last")).alias("_start"))
    return (device_window_behaviour(near).withColumn("_start", F.floor(F.unix_millis("window_start") / F.lit(PANE_MS)).cast("bigint"))
            .join(alerting, ["mid", "_start"], "left_semi")
            .select("mid", "window_end",
                    (F.unix_millis("window_end") - 1).alias("ts"),
                    "uids", "item_ids", "events"))


def stored_windows(ranges: DataFrame) -> DataFrame:
    """(mid, minute, start): the latest alerting window of each device and minute."""
    step = 60_000 // PANE_MS
    # A minute's last window starts on a full minute, unless the range ends before.
    full = F.ceil(F.col("first") / F.lit(step)) * step
    starts = F.concat(F.array("last"), F.when(full <= F.col("last"), F.sequence(full, F.col("last"), F.lit(step).cast("bigint")))
                      .otherwise(F.array().cast("array<bigint>")))
    start = F.col("start") * PANE_MS
    return (ranges.select("mid", F.explode(starts).alias("start"))
            .groupBy("mid", F.floor((start + WINDOW_MS - 1) / F.lit(60_000)).cast("bigint").alias("minute"))
            .agg(F.max("start").alias("start")))


def coupon_alerts(actions: DataFrame, min_users: int = 3) -> DataFrame:
    """Stored coupon-abuse alerts: at most one per device and minute, the latest
    window of the minute. An action meets the few stored windows that hold it."""
    block = F.floor(F.col("ts") / F.lit(WINDOW_MS)).cast("bigint")
    begin = F.col("start") * PANE_MS
    first = F.floor(begin / F.lit(WINDOW_MS)).cast("bigint")
    windows = stored_windows(alert_ranges(actions, min_users)).select(
        "mid", "minute", begin.alias("begin"), F.explode(F.array(first, first + 1)).alias("_block"))
    held = (actions.select("mid", "uid", "evid", "itemid", "ts", "seq", block.alias("_block")).join(windows, ["mid", "_block"])
            .where((F.col("ts") >= F.col("begin")) & (F.col("ts") < F.col("begin") + WINDOW_MS)))
    coupon = lambda name: F.array_sort(F.collect_set(F.when(_is("coupon"), F.col(name))))
    return held.groupBy("mid", "minute", "begin").agg(
        coupon("uid").alias("uids"), coupon("itemid").alias("item_ids"),
        F.array_sort(F.collect_list(F.when(F.col("evid").isNotNull(), F.struct("ts", "seq", "evid"))))["evid"].alias("events"),
    ).select("mid", "minute", (F.col("begin") + WINDOW_MS - 1).alias("ts"), "uids", "item_ids", "events")


def alert_devices_daily(stored_alerts: DataFrame) -> DataFrame:
    """Per UTC day of the alert time: devices with at least one stored alert
    and the number of stored alerts, to follow coupon abuse over time."""
    from marketpulse.functions.text_values import utc_date_of_ms
    return (stored_alerts.groupBy(utc_date_of_ms(F.col("ts")).alias("alert_date"))
            .agg(F.count_distinct("mid").alias("devices"), F.count(F.lit(1)).alias("alerts")))


def alert_account_orders(stored_alerts: DataFrame, orders: DataFrame) -> DataFrame:
    """The accounts that alerts name, with the number of their alerts and
    devices, and how many orders they placed for what amount. Both sides are
    reduced to one row per account before they meet."""
    accounts = (stored_alerts.select("mid", F.explode("uids").alias("uid")).groupBy("uid")
                .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("mid").alias("devices")))
    bought = (orders.groupBy(F.col("user_id").alias("uid"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(28,2)").alias("amount")))
    return accounts.join(bought, "uid", "left").select(
        "uid", "alerts", "devices", F.coalesce("orders", F.lit(0)).alias("orders"), "amount")
