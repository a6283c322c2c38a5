"""Streaming jobs run over a folder of input tables until the input is drained.

Each function reads one input table as a stream, runs the job with an
``availableNow`` trigger into a fresh folder under the session's checkpoint
folder (``spark.checkpoint.dir``), and returns the job's result table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.operators import activity as A
from marketpulse.plans import defaults as D
from marketpulse.session import new_run_dir
from marketpulse.sinks import keyed_table, search_index
from marketpulse.sources.tables import read_stream, read_table, table_path
from marketpulse.streaming import activity_jobs, alert_jobs, changelog_jobs, document_jobs, text_jobs, visit_jobs
from marketpulse.streaming.runner import run_to_end


def _stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_stream(spark, table_path(base_dir, name), name)


def dau_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "dau_job")
    run_to_end(activity_jobs.dau_job(spark, _stream(spark, base_dir, "launch_log"), out))
    return activity_jobs.dau_table(spark, out)


def dau_hourly_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "dau_hourly_stream")
    run_to_end(activity_jobs.dau_job(spark, _stream(spark, base_dir, "launch_log"), out, hourly=True))
    return activity_jobs.dau_hourly_table(spark, out)


def dau_backfill_job(spark: SparkSession, base_dir: str, first_day: str = "2024-02-28",
                     last_day: str = D.REPORT_DAY) -> DataFrame:
    out = new_run_dir(spark, "dau_backfill")
    activity_jobs.dau_backfill(read_table(spark, base_dir, "launch_log"), first_day, last_day,
                               f"{out}/dau")
    return activity_jobs.dau_table(spark, out)


def coupon_alert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "coupon_alert_job")
    run_to_end(alert_jobs.coupon_alert_job(spark, _stream(spark, base_dir, "action_log"), out))
    return alert_jobs.alert_table(spark, out)


def cdc_fanout_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "cdc_fanout_job")
    run_to_end(changelog_jobs.cdc_fanout_job(spark, _stream(spark, base_dir, "binlog_entries"), out))
    return changelog_jobs.topic_table(spark, out).select(
        "log_file", "log_pos", "row_index", "topic", "value")


def user_dimension_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "user_dimension_job")
    run_to_end(changelog_jobs.user_dimension_job(spark, _stream(spark, base_dir, "binlog_entries"), out))
    return changelog_jobs.user_table(spark, out)


def gmv_order_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "gmv_order_job")
    run_to_end(changelog_jobs.gmv_order_job(spark, _stream(spark, base_dir, "binlog_entries"), out))
    return changelog_jobs.order_table(spark, out)


def gmv_hourly_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "gmv_hourly_stream")
    run_to_end(changelog_jobs.gmv_order_job(spark, _stream(spark, base_dir, "binlog_entries"), out,
                                            hourly=True))
    return changelog_jobs.gmv_hourly_table(spark, out)


def sale_detail_job(spark: SparkSession, base_dir: str, as_of: str = D.AS_OF) -> DataFrame:
    """Pair orders and lines while another job keeps the users; both at once."""
    out, users_out = new_run_dir(spark, "sale_detail_job"), new_run_dir(spark, "sale_detail_users")
    entries = lambda: _stream(spark, base_dir, "binlog_entries")
    run_to_end(*changelog_jobs.sale_detail_job(spark, entries(), entries(), out),
               changelog_jobs.user_dimension_job(spark, entries(), users_out))
    return changelog_jobs.sale_table(spark, out, users_out, as_of)


def batch_word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "batch_word_count_job")
    text_jobs.batch_word_count_job(read_table(spark, base_dir, "word_lines"), f"{out}/counts")
    return spark.read.schema("word string, count bigint").parquet(f"{out}/counts")


def stream_word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_word_count_job")
    run_to_end(text_jobs.stream_word_count_job(spark, _stream(spark, base_dir, "word_lines"), out))
    return text_jobs.word_count_table(spark, out)


def running_word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "running_word_count_job")
    run_to_end(text_jobs.running_word_count_job(spark, _stream(spark, base_dir, "word_lines"), out))
    return text_jobs.running_word_table(spark, out)


def sensor_max_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "sensor_max_job")
    run_to_end(*text_jobs.sensor_max_job(spark, _stream(spark, base_dir, "sensor_lines"), out))
    return text_jobs.sensor_max_table(spark, out)


def sale_detail_backfill_job(spark: SparkSession, base_dir: str, as_of: str = D.AS_OF) -> DataFrame:
    """Rebuild the sale-detail table in batch, partitioned by ``dt``."""
    from marketpulse.plans import commerce
    out = new_run_dir(spark, "sale_detail_backfill")
    rows = commerce.sale_detail_backfill(spark, base_dir, as_of)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt").parquet(f"{out}/sale_detail"))
    from marketpulse.operators.sales import SALE_DETAIL_COLUMNS
    schema = ("order_detail_id string, order_id string, order_status string, create_time string, "
              "user_id string, sku_id string, user_gender string, user_age int, user_level string, "
              "sku_price decimal(18,2), sku_name string, dt date")
    return spark.read.schema(schema).parquet(f"{out}/sale_detail").select(*SALE_DETAIL_COLUMNS)


def order_lifecycle_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "order_lifecycle_job")
    run_to_end(changelog_jobs.order_lifecycle_job(spark, _stream(spark, base_dir, "binlog_entries"), out))
    return changelog_jobs.order_lifecycle_table(spark, out)


def device_session_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "device_session_job")
    run_to_end(visit_jobs.device_session_job(spark, _stream(spark, base_dir, "action_log"), out))
    return visit_jobs.visit_table(spark, out)


def order_timeout_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "order_timeout_job")
    run_to_end(changelog_jobs.order_timeout_job(spark, _stream(spark, base_dir, "binlog_entries"), out))
    return changelog_jobs.overdue_order_table(spark, out)


def user_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "user_history_job")
    run_to_end(changelog_jobs.user_dimension_job(spark, _stream(spark, base_dir, "binlog_entries"), out))
    return changelog_jobs.user_history_table(spark, out)


def document_index_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "document_index_job")
    run_to_end(document_jobs.document_index_job(spark, _stream(spark, base_dir, "launch_log"), out))
    return document_jobs.document_index(spark, out)


def dashboard_report(spark: SparkSession, devices_dir: str, orders_dir: str, day) -> DataFrame:
    """Active devices and order amount of ``day`` and the day before, by hour and
    in total, from the hourly tables that the two jobs keep. Reads only the
    folders of these two days."""
    last = dt.date.fromisoformat(str(day))
    days = [last - dt.timedelta(1), last]
    devices = activity_jobs.dau_hourly_table(spark, devices_dir, days).select(
        F.lit("dau").alias("metric"), F.col("log_date").alias("day"), "hour", F.col("dau").cast("decimal(28,2)").alias("value"))
    amounts = changelog_jobs.gmv_hourly_table(spark, orders_dir, days).select(
        F.lit("order_amount").alias("metric"), F.col("create_date").alias("day"), "hour", F.col("amount").alias("value"))
    return A.dashboard_report(devices.unionByName(amounts), ["dau", "order_amount"], day)


def dashboard_report_job(spark: SparkSession, base_dir: str, day: str = D.REPORT_DAY) -> DataFrame:
    """Bring the stored tables up to date, then report from them."""
    devices, orders = new_run_dir(spark, "report_devices"), new_run_dir(spark, "report_orders")
    run_to_end(activity_jobs.dau_job(spark, _stream(spark, base_dir, "launch_log"), devices, hourly=True),
               changelog_jobs.gmv_order_job(spark, _stream(spark, base_dir, "binlog_entries"), orders, hourly=True))
    return dashboard_report(spark, devices, orders, day)


def merge_finished_days(spark: SparkSession, devices_dir: str, orders_dir: str, before: str) -> DataFrame:
    """Merge the files of all days before ``before`` in the tables of active
    devices and of orders; returns (table_name, day, rows, files) of these days."""
    activity_jobs.merge_dau(spark, devices_dir, before)
    changelog_jobs.merge_orders(spark, orders_dir, before)
    reports = []
    for name, path, day, table in (("dau", f"{devices_dir}/dau", "log_date", activity_jobs.dau_table(spark, devices_dir)),
                                   ("order_info", f"{orders_dir}/orders", "create_date", changelog_jobs.order_table(spark, orders_dir))):
        keyed_table.remove_replaced(spark, path)
        rows = table.where(F.col(day) < F.lit(before).cast("date")).groupBy(F.col(day).alias("day")).agg(F.count("*").alias("rows"))
        reports.append(rows.join(keyed_table.files_by_day(spark, path, day), "day")
                       .select(F.lit(name).alias("table_name"), "day", "rows", "files"))
    return reports[0].union(reports[1])


def search_index_job(spark: SparkSession, base_dir: str, keywords: tuple[str, ...] = D.SEARCH_KEYWORDS) -> DataFrame:
    """Write the search table of all sales and answer ``keywords`` from it."""
    from marketpulse.plans import commerce
    out = new_run_dir(spark, "search_index_job")
    search_index.add_sales(spark, commerce.sale_detail(spark, base_dir, D.AS_OF), out, "query=sales/batch=0")
    return search_index.number_hits(search_index.search(spark, out, keywords)).select(
        "keyword", "dt", "order_detail_id", "sku_name", "rn")
