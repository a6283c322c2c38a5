"""Queries over the captured change log: orders, lines, users, sales and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.operators import activity as A
from marketpulse.operators import changelog as C
from marketpulse.operators import sales as S
from marketpulse.plans import defaults as D
from marketpulse.sources.tables import read_table

# Headline names shown on the dashboard tiles: daily actives, new devices,
# order amount (the dashboard's own labels).
HEADLINE_NAMES = {"dau": "新增日活", "new_mid": "新增设备", "order_amount": "新增交易额"}


def changes(spark: SparkSession, base_dir: str, tables=None, events=C.ROW_EVENTS,
            dedupe: bool = True) -> DataFrame:
    return C.row_changes(read_table(spark, base_dir, "binlog_entries"), tables=tables, events=events,
                         dedupe=dedupe)


# Orders, lines and users are reduced to one row per id (or per log
# position), ranked by log position: a redelivered entry is an identical
# copy at the same position and cannot change the result, so these skip the
# entry-level de-duplication shuffle.

def orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.decode_orders(changes(spark, base_dir, tables=("order_info",), events=("INSERT",),
                                   dedupe=False))


def details(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.decode_details(changes(spark, base_dir, tables=("order_detail",), events=("INSERT",),
                                    dedupe=False))


def versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every captured user version; a redelivered copy gets an empty validity
    interval (its twin at the same position follows it), so it never wins."""
    return C.user_versions(changes(spark, base_dir, tables=("user_info",),
                                   events=("INSERT", "UPDATE"), dedupe=False))


def cdc_row_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes(spark, base_dir)


def cdc_route(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.route_summary(read_table(spark, base_dir, "binlog_entries"))


def cdc_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.fan_out(changes(spark, base_dir)).select(
        "log_file", "log_pos", "row_index", "topic", "value")


def order_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders(spark, base_dir)


def detail_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    return details(spark, base_dir)


def users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current user dimension."""
    return C.current_users(changes(spark, base_dir, tables=("user_info",), events=("INSERT", "UPDATE"),
                                   dedupe=False))


def user_age(spark: SparkSession, base_dir: str, as_of: str = D.AS_OF) -> DataFrame:
    return S.users_with_age(users(spark, base_dir), as_of)


def order_detail_full_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.order_detail_full_join(orders(spark, base_dir), details(spark, base_dir))


def order_detail_interval_join(spark: SparkSession, base_dir: str,
                               within: str = D.JOIN_WITHIN) -> DataFrame:
    return S.interval_join(orders(spark, base_dir), details(spark, base_dir), within)


def late_order_lines(spark: SparkSession, base_dir: str, within: str = D.JOIN_WITHIN) -> DataFrame:
    return S.late_order_lines(orders(spark, base_dir), details(spark, base_dir), within)


def sale_detail(spark: SparkSession, base_dir: str, as_of: str = D.AS_OF,
                within: str | None = None) -> DataFrame:
    """Sale-detail rows; ``within`` keeps only pairs captured that close together."""
    return S.sale_details(orders(spark, base_dir), details(spark, base_dir),
                          versions(spark, base_dir), as_of, within)


def sale_detail_backfill(spark: SparkSession, base_dir: str, as_of: str = D.AS_OF) -> DataFrame:
    return sale_detail(spark, base_dir, as_of)


def sale_search(spark: SparkSession, base_dir: str, day: str = D.REPORT_DAY,
                keyword: str = D.SEARCH_KEYWORD, as_of: str = D.AS_OF) -> DataFrame:
    return S.search_sales(sale_detail(spark, base_dir, as_of), day, keyword)


def sale_page(spark: SparkSession, base_dir: str, day: str = D.REPORT_DAY,
              keyword: str = D.SEARCH_KEYWORD, as_of: str = D.AS_OF,
              page: int = D.PAGE, size: int = D.PAGE_SIZE) -> DataFrame:
    """One page of hits plus the hit count. The hits (one day's matches) are
    materialised once, as both the count and the page read them."""
    from marketpulse.session import materialize
    hits = materialize(sale_search(spark, base_dir, day, keyword, as_of))
    return S.sale_page(hits, page, size)


def age_shares(spark: SparkSession, base_dir: str, day: str = D.REPORT_DAY,
               keyword: str = D.SEARCH_KEYWORD, as_of: str = D.AS_OF) -> DataFrame:
    return S.age_shares(sale_search(spark, base_dir, day, keyword, as_of))


def gender_shares(spark: SparkSession, base_dir: str, day: str = D.REPORT_DAY,
                  keyword: str = D.SEARCH_KEYWORD, as_of: str = D.AS_OF) -> DataFrame:
    return S.gender_shares(sale_search(spark, base_dir, day, keyword, as_of))


def province_sales(spark: SparkSession, base_dir: str, day: str = D.REPORT_DAY) -> DataFrame:
    return S.province_sales(orders(spark, base_dir), read_table(spark, base_dir, "province_dim"), day)


def region_sales(spark: SparkSession, base_dir: str, day: str = D.REPORT_DAY) -> DataFrame:
    return S.region_sales(orders(spark, base_dir), read_table(spark, base_dir, "province_dim"), day)


def sale_detail_gaps(spark: SparkSession, base_dir: str, within: str = D.JOIN_WITHIN) -> DataFrame:
    return S.sale_detail_gaps(orders(spark, base_dir), details(spark, base_dir), within)


def user_level_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.user_level_revenue(S.sale_details(
        orders(spark, base_dir), details(spark, base_dir), versions(spark, base_dir), D.AS_OF, keep=("sku_num",)))


def user_sku_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.user_sku_daily(orders(spark, base_dir), details(spark, base_dir))


def gmv_total(spark: SparkSession, base_dir: str, day: str = D.REPORT_DAY) -> DataFrame:
    return S.gmv_total(orders(spark, base_dir), day)


def gmv_hourly(spark: SparkSession, base_dir: str, day: str = D.REPORT_DAY) -> DataFrame:
    return S.gmv_hourly(orders(spark, base_dir), day)


def gmv_hour_map(spark: SparkSession, base_dir: str, day: str = D.REPORT_DAY) -> DataFrame:
    return A.hour_map(gmv_hourly(spark, base_dir, day), "amount", "double")


def gmv_hours_compare(spark: SparkSession, base_dir: str, day: str = D.REPORT_DAY) -> DataFrame:
    return A.days_compare(orders(spark, base_dir), day, "create_date", "create_hour",
                          F.sum("total_amount").cast("double"), present=F.col("_m").isNotNull())


def gmv_hours_dense(spark: SparkSession, base_dir: str, day: str = D.REPORT_DAY) -> DataFrame:
    return A.dense_hours(gmv_hours_compare(spark, base_dir, day))


def realtime_total(spark: SparkSession, base_dir: str, day: str = D.REPORT_DAY) -> DataFrame:
    """Three headline rows for ``day``: daily actives, new devices, order amount."""
    from marketpulse.plans import activity as PA
    devices = A.day_device_counts(PA.launch_messages(spark, base_dir), day)
    device_rows = devices.select(F.inline(F.array(
        F.struct(F.lit("dau").alias("id"), F.lit(HEADLINE_NAMES["dau"]).alias("name"),
                 F.col("dau").cast("double").alias("value")),
        F.struct(F.lit("new_mid").alias("id"), F.lit(HEADLINE_NAMES["new_mid"]).alias("name"),
                 F.col("new_mid").cast("double").alias("value")))))
    amount = S.gmv_total(orders(spark, base_dir), day).select(
        F.lit("order_amount").alias("id"), F.lit(HEADLINE_NAMES["order_amount"]).alias("name"),
        F.col("amount").cast("double").alias("value"))
    return device_rows.unionByName(amount)


def bought_together(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return S.bought_together(details(spark, base_dir), n)
