"""Shop behaviour records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def page_views(behaviour: DataFrame) -> DataFrame:
    """``pv``: rows whose behaviour is exactly ``pv`` (repeats included)."""
    return behaviour.where(F.col("behavior") == "pv").agg(F.count(F.lit(1)).alias("pv"))


def hot_items_daily(behaviour: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed items of each UTC day; of equally viewed items the
    smaller id comes first. Spark cuts each task's items to ``n`` per day before
    they are shuffled by day."""
    day = F.date_from_unix_date(F.expr("(ts - pmod(ts, 86400)) div 86400").cast("int"))
    views = (behaviour.where(F.col("behavior") == "pv").groupBy(day.alias("day"), "item_id")
             .agg(F.count(F.lit(1)).alias("pv")))
    most_first = Window.partitionBy("day").orderBy(F.col("pv").desc(), "item_id")
    return (views.withColumn("rank", F.row_number().over(most_first)).where(F.col("rank") <= n)
            .select("day", "rank", "item_id", "pv"))


def purchase_funnel(behaviour: DataFrame) -> DataFrame:
    """Per UTC day, the pairs of a user and an item first viewed then, and how
    many of them led to a cart and to a purchase at or after that view. One
    aggregate per pair: the last cart and purchase tell whether there is one
    after the first view."""
    at = lambda kind: F.when(F.col("behavior") == kind, F.col("ts"))
    pairs = (behaviour.where(F.col("behavior").isin("pv", "cart", "buy")).groupBy("user_id", "item_id")
             .agg(F.min(at("pv")).alias("seen"), F.max(at("cart")).alias("cart"), F.max(at("buy")).alias("buy"))
             .where("seen is not null"))
    day = F.date_from_unix_date(F.expr("(seen - pmod(seen, 86400)) div 86400").cast("int"))
    return pairs.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("viewed"), F.count_if(F.col("cart") >= F.col("seen")).alias("carted"),
        F.count_if(F.col("buy") >= F.col("seen")).alias("bought"))
