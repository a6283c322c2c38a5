"""Rings of accounts that coupon alerts name together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.session import materialize


def _to_smallest(links: DataFrame) -> DataFrame:
    """One round: every node's larger neighbours are linked to the smallest node it
    knows, and then its smaller neighbours and the node itself. Links lead from the
    larger to the smaller node, and no path is cut."""
    both = links.union(links.select("b", "a"))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    up = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    low = up.groupBy("a").agg(F.min("b").alias("low"))
    down = up.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low)
    return materialize(down.where("a != b").distinct())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(a, b)``: for each node of ``links`` but the smallest of its component,
    that smallest one. The rounds end when every link leads straight to it; their
    number grows slowly with the length of chains."""
    links = materialize(links.where("a != b").distinct())
    while True:
        onward = links.join(links.select(F.col("a").alias("b")), "b", "left_semi")
        several = links.groupBy("a").count().where("count > 1")
        if onward.isEmpty() and several.isEmpty():
            return links
        links = _to_smallest(links)


def coupon_rings(stored_alerts: DataFrame) -> DataFrame:
    """Each account that an alert names, with its ring: the accounts that alerts
    connect it with, directly or through others, named after the smallest, and how
    many accounts and devices the ring has. An alert links its accounts to its
    smallest one, not to each other."""
    named = materialize(stored_alerts.select("mid", F.array_min("uids").alias("first"), F.explode("uids").alias("uid")).distinct())
    smallest = smallest_reachable(named.select(F.col("uid").alias("a"), F.col("first").alias("b")))
    accounts = named.select("uid").distinct().join(smallest.withColumnsRenamed({"a": "uid", "b": "ring"}), "uid", "left").select(
        "uid", F.coalesce("ring", "uid").alias("ring"))
    sizes = (named.join(accounts, "uid").groupBy("ring")
             .agg(F.count_distinct("uid").alias("accounts"), F.count_distinct("mid").alias("devices")))
    return accounts.join(sizes, "ring").select("uid", "ring", "accounts", "devices")
