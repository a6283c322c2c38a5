"""Pairs of (Spark query, reference SQL) that must return the same rows."""

from marketpulse.plans import activity as PA
from marketpulse.plans import actions as PX
from marketpulse.plans import commerce as PC
from marketpulse.plans import jobs as PJ
from marketpulse.plans import reference_sql as R
from marketpulse.plans import streams_batch as PS

BATCH_PAIRS = {
    "launch_decode": (PA.launch_decode, R.LAUNCH_DECODE),
    "launch_rejects": (PA.launch_rejects, R.LAUNCH_REJECTS),
    "action_decode": (PX.action_decode, R.ACTION_DECODE),
    "action_rejects": (PX.action_rejects, R.ACTION_REJECTS),
    "first_launch": (PA.first_launch, R.FIRST_LAUNCH),
    "dau_total": (PA.dau_total, R.DAU_TOTAL),
    "dau_hourly": (PA.dau_hourly, R.DAU_HOURLY),
    "dau_hour_map": (PA.dau_hour_map, R.DAU_HOUR_MAP),
    "dau_hours_compare": (PA.dau_hours_compare, R.DAU_HOURS_COMPARE),
    "dau_hours_dense": (PA.dau_hours_dense, R.DAU_HOURS_DENSE),
    "unseen_devices": (PA.unseen_devices, R.UNSEEN_DEVICES),
    "seen_devices": (PA.seen_devices, R.SEEN_DEVICES),
    "new_devices": (PA.new_devices, R.NEW_DEVICES),
    "late_launches": (PA.late_launches, R.LATE_LAUNCHES),
    "activity_tiles": (PA.activity_tiles, R.ACTIVITY_TILES),
    "dau_backfill": (PA.dau_backfill, R.DAU_BACKFILL),
    "device_window_behaviour": (PX.device_window_behaviour, R.DEVICE_WINDOW_BEHAVIOUR),
    "coupon_alert_windows": (PX.coupon_alert_windows, R.COUPON_ALERT_WINDOWS),
    "coupon_alerts": (PX.coupon_alerts, R.COUPON_ALERTS),
    "cdc_row_changes": (PC.cdc_row_changes, R.CDC_ROW_CHANGES),
    "cdc_route": (PC.cdc_route, R.CDC_ROUTE),
    "cdc_fanout": (PC.cdc_fanout, R.CDC_FANOUT),
    "order_decode": (PC.order_decode, R.ORDER_DECODE),
    "detail_decode": (PC.detail_decode, R.DETAIL_DECODE),
    "users": (PC.users, R.USER_DIMENSION),
    "user_age": (PC.user_age, R.USER_AGE),
    "order_detail_full_join": (PC.order_detail_full_join, R.ORDER_DETAIL_FULL_JOIN),
    "order_detail_interval_join": (PC.order_detail_interval_join, R.ORDER_DETAIL_INTERVAL_JOIN),
    "late_order_lines": (PC.late_order_lines, R.LATE_ORDER_LINES),
    "sale_detail_backfill": (PC.sale_detail_backfill, R.SALE_DETAIL_BACKFILL),
    "sale_search": (PC.sale_search, R.SALE_SEARCH),
    "sale_page": (PC.sale_page, R.SALE_PAGE),
    "age_shares": (PC.age_shares, R.AGE_SHARES),
    "gender_shares": (PC.gender_shares, R.GENDER_SHARES),
    "province_sales": (PC.province_sales, R.PROVINCE_SALES),
    "user_sku_daily": (PC.user_sku_daily, R.USER_SKU_DAILY),
    "region_sales": (PC.region_sales, R.REGION_SALES),
    "alert_devices_daily": (PX.alert_devices_daily, R.ALERT_DEVICES_DAILY),
    "gmv_total": (PC.gmv_total, R.GMV_TOTAL),
    "gmv_hourly": (PC.gmv_hourly, R.GMV_HOURLY),
    "gmv_hour_map": (PC.gmv_hour_map, R.GMV_HOUR_MAP),
    "gmv_hours_compare": (PC.gmv_hours_compare, R.GMV_HOURS_COMPARE),
    "gmv_hours_dense": (PC.gmv_hours_dense, R.GMV_HOURS_DENSE),
    "realtime_total": (PC.realtime_total, R.REALTIME_TOTAL),
    "sensor_parse": (PS.sensor_parse, R.SENSOR_PARSE),
    "sensor_rejects": (PS.sensor_rejects, R.SENSOR_REJECTS),
    "sensor_running_sum": (PS.sensor_running_sum, R.SENSOR_RUNNING_SUM),
    "sensor_running_max": (PS.sensor_running_max, R.SENSOR_RUNNING_MAX),
    "sensor_max_record_first": (PS.sensor_max_record_first, R.SENSOR_MAX_RECORD_FIRST),
    "sensor_max_record_last": (PS.sensor_max_record_last, R.SENSOR_MAX_RECORD_LAST),
    "sensor_level_square": (PS.sensor_level_square, R.SENSOR_LEVEL_SQUARE),
    "line_tokens": (PS.line_tokens, R.LINE_TOKENS),
    "word_count": (PS.word_count, R.WORD_COUNT),
    "running_word_count": (PS.running_word_count, R.RUNNING_WORD_COUNT),
    "page_views": (PS.page_views, R.PAGE_VIEWS),
    "device_retention": (PA.device_retention, R.DEVICE_RETENTION),
    "sale_detail_gaps": (PC.sale_detail_gaps, R.SALE_DETAIL_GAPS),
    "user_level_revenue": (PC.user_level_revenue, R.USER_LEVEL_REVENUE),
    "coupon_rings": (PX.coupon_rings, R.COUPON_RINGS),
    "alert_account_orders": (PX.alert_account_orders, R.ALERT_ACCOUNT_ORDERS),
    "hot_items_daily": (PS.hot_items_daily, R.HOT_ITEMS_DAILY),
    "purchase_funnel": (PS.purchase_funnel, R.PURCHASE_FUNNEL),
    "bought_together": (PC.bought_together, R.BOUGHT_TOGETHER),
}

JOB_PAIRS = {
    "dau_job": (PJ.dau_job, R.FIRST_LAUNCH),
    "dau_hourly_stream": (PJ.dau_hourly_stream, R.DAU_HOURLY_STREAM),
    "dau_backfill_job": (PJ.dau_backfill_job, R.DAU_BACKFILL),
    "coupon_alert_job": (PJ.coupon_alert_job, R.COUPON_ALERTS),
    "cdc_fanout_job": (PJ.cdc_fanout_job, R.CDC_FANOUT),
    "user_dimension_job": (PJ.user_dimension_job, R.USER_DIMENSION),
    "gmv_order_job": (PJ.gmv_order_job, R.GMV_ORDER_TABLE),
    "gmv_hourly_stream": (PJ.gmv_hourly_stream, R.GMV_HOURLY_STREAM),
    "sale_detail_job": (PJ.sale_detail_job, R.SALE_DETAIL_STREAMED),
    "sale_detail_backfill_job": (PJ.sale_detail_backfill_job, R.SALE_DETAIL_BACKFILL),
    "batch_word_count_job": (PJ.batch_word_count_job, R.WORD_COUNT),
    "stream_word_count_job": (PJ.stream_word_count_job, R.WORD_COUNT),
    "running_word_count_job": (PJ.running_word_count_job, R.RUNNING_WORD_COUNT),
    "sensor_max_job": (PJ.sensor_max_job, R.SENSOR_MAX_RECORD_LAST),
    "dashboard_report_job": (PJ.dashboard_report_job, R.DASHBOARD_REPORT),
    "order_lifecycle_job": (PJ.order_lifecycle_job, R.ORDER_LIFECYCLE),
    "device_session_job": (PJ.device_session_job, R.DEVICE_VISITS),
    "order_timeout_job": (PJ.order_timeout_job, R.ORDER_TIMEOUTS),
    "user_history_job": (PJ.user_history_job, R.USER_HISTORY),
    "search_index_job": (PJ.search_index_job, R.SEARCH_INDEX),
    "document_index_job": (PJ.document_index_job, R.DOCUMENT_INDEX),
}

TABLES = ("launch_log", "action_log", "binlog_entries", "sensor_lines", "word_lines",
          "user_behavior", "province_dim")


def duckdb_rows(base_dir: str, sql: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()
