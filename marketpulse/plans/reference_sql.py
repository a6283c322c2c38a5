"""Reference SQL (DuckDB dialect) stating what each named query returns.

Each constant is one self-contained query over views named after the input
tables (``launch_log``, ``action_log``, ``binlog_entries``, ``sensor_lines``,
``word_lines``, ``user_behavior``, ``province_dim``). The tests run them with
DuckDB and compare against the Spark queries; they are brute-force statements
of the rules, not the way the Spark jobs compute. Parameters are the report
defaults of ``marketpulse.plans.defaults``.
"""

from marketpulse.operators.changelog import DETAIL_FIELDS, ORDER_FIELDS, USER_FIELDS

# --- topic messages -------------------------------------------------------

def _topic_ctes(table: str, fields: tuple[str, ...], name: str) -> str:
    cols = ",\n    ".join(f"value ->> '$.{f}' AS {f}" for f in fields)
    return f"""
{name}_obj AS (
  SELECT seq, arrival_time, value, CASE WHEN json_valid(value) THEN value END AS j FROM {table}),
{name}_chk AS (
  SELECT seq, arrival_time, value,
    coalesce(j IS NOT NULL AND json_type(j) = 'OBJECT'
      AND json_type(j, '$.mid') = 'VARCHAR' AND length(j ->> '$.mid') > 0
      AND (json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
           OR (json_type(j, '$.ts') = 'VARCHAR' AND regexp_full_match(j ->> '$.ts', '[0-9]+')))
      AND TRY_CAST(j ->> '$.ts' AS BIGINT) IS NOT NULL, false) AS valid
  FROM {name}_obj),
{name}_msg AS (
  SELECT value, min(seq) AS seq, arg_min(arrival_time, seq) AS arrival_time
  FROM {name}_chk WHERE valid GROUP BY value),
{name} AS (
  SELECT seq, timezone('UTC', arrival_time) AS arrival_time,
    {cols},
    CAST(value ->> '$.ts' AS BIGINT) AS ts,
    epoch_ms(CAST(value ->> '$.ts' AS BIGINT)) AS event_time,
    CAST(epoch_ms(CAST(value ->> '$.ts' AS BIGINT)) AS DATE) AS log_date,
    strftime(epoch_ms(CAST(value ->> '$.ts' AS BIGINT)), '%H') AS log_hour
  FROM {name}_msg)"""


LAUNCH_FIELDS = ("mid", "uid", "appid", "area", "os", "ch", "type", "vs")
ACTION_FIELDS = ("mid", "uid", "appid", "area", "os", "type", "evid", "pgid", "npgid", "itemid")

LAUNCHES = "WITH" + _topic_ctes("launch_log", LAUNCH_FIELDS, "launches")
ACTIONS = "WITH" + _topic_ctes("action_log", ACTION_FIELDS, "actions")

FIRST_LAUNCH_CTE = LAUNCHES + """,
first AS (
  SELECT mid, log_date, log_hour, uid, appid, area, os, ch, type, vs, ts, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY mid, log_date ORDER BY ts, seq) AS rn FROM launches)
  WHERE rn = 1)"""

LAUNCH_DECODE = LAUNCHES + """
SELECT seq, arrival_time, mid, uid, appid, area, os, ch, type, vs, ts, event_time, log_date, log_hour
FROM launches"""

LAUNCH_REJECTS = LAUNCHES + """
SELECT seq, timezone('UTC', any_value(arrival_time)) AS arrival_time, any_value(value) AS value
FROM launches_chk WHERE NOT valid GROUP BY seq"""

ACTION_DECODE = ACTIONS + """
SELECT seq, arrival_time, mid, uid, appid, area, os, type, evid, pgid, npgid, itemid, ts,
       event_time, log_date, log_hour
FROM actions"""

DEVICE_VISITS = ACTIONS + """,
marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, seq) <= 1800000 THEN 0 ELSE 1 END AS opens
  FROM actions),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY mid ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT mid, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS actions,
  count(DISTINCT uid) AS accounts, count(DISTINCT itemid) FILTER (WHERE evid = 'clickItem') AS items_viewed,
  first(pgid ORDER BY ts, seq) AS entry_page, last(pgid ORDER BY ts, seq) AS exit_page
FROM numbered GROUP BY mid, visit"""

ACTION_REJECTS = ACTIONS + """
SELECT seq, timezone('UTC', any_value(arrival_time)) AS arrival_time, any_value(value) AS value
FROM actions_chk WHERE NOT valid GROUP BY seq"""

FIRST_LAUNCH = FIRST_LAUNCH_CTE + "\nSELECT * FROM first"

DAU_TOTAL = FIRST_LAUNCH_CTE + "\nSELECT count(*) AS dau FROM first WHERE log_date = DATE '2024-03-01'"

DAU_HOURLY = FIRST_LAUNCH_CTE + """
SELECT log_hour AS hour, count(*) AS dau FROM first WHERE log_date = DATE '2024-03-01'
GROUP BY log_hour"""

DAU_HOUR_MAP = FIRST_LAUNCH_CTE + """,
h AS (SELECT log_hour AS hour, count(*) AS dau FROM first WHERE log_date = DATE '2024-03-01'
      GROUP BY log_hour)
SELECT CASE WHEN count(*) = 0 THEN MAP {} ELSE map(list(hour ORDER BY hour), list(dau ORDER BY hour)) END
       AS hours
FROM h"""

DAU_HOURS_COMPARE = FIRST_LAUNCH_CTE + """
SELECT log_hour AS hour,
  CAST(count(*) FILTER (WHERE log_date = DATE '2024-03-01') AS DOUBLE) AS today,
  CAST(count(*) FILTER (WHERE log_date = DATE '2024-02-29') AS DOUBLE) AS yesterday
FROM first WHERE log_date IN (DATE '2024-03-01', DATE '2024-02-29')
GROUP BY log_hour"""

DAU_HOURS_DENSE = FIRST_LAUNCH_CTE + """,
c AS (
  SELECT log_hour AS hour,
    CAST(count(*) FILTER (WHERE log_date = DATE '2024-03-01') AS DOUBLE) AS today,
    CAST(count(*) FILTER (WHERE log_date = DATE '2024-02-29') AS DOUBLE) AS yesterday
  FROM first WHERE log_date IN (DATE '2024-03-01', DATE '2024-02-29') GROUP BY log_hour)
SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour, coalesce(c.today, 0.0) AS today,
       coalesce(c.yesterday, 0.0) AS yesterday
FROM range(24) t(h) LEFT JOIN c ON c.hour = lpad(CAST(h AS VARCHAR), 2, '0')"""

UNSEEN_DEVICES = LAUNCHES + """
SELECT b.seq, b.mid, b.log_date, b.ts FROM launches b
WHERE b.arrival_time >= TIMESTAMP '2024-03-01 00:00:00'
  AND b.arrival_time < TIMESTAMP '2024-03-01 00:00:05'
  AND NOT EXISTS (SELECT 1 FROM launches h WHERE h.arrival_time < TIMESTAMP '2024-03-01 00:00:00'
                  AND h.log_date = b.log_date AND h.mid = b.mid)"""

SEEN_DEVICES = LAUNCHES + """
SELECT DISTINCT log_date, mid FROM launches WHERE arrival_time < TIMESTAMP '2024-03-01 00:00:05'"""

NEW_DEVICES = LAUNCHES + """
SELECT log_date, count(*) AS new_mid FROM (SELECT mid, min(log_date) AS log_date FROM launches GROUP BY mid)
GROUP BY log_date"""

LATE_LAUNCHES = LAUNCHES + """
SELECT log_date, count(*) AS late_launches, count(DISTINCT mid) AS late_devices
FROM launches WHERE arrival_time > event_time + INTERVAL 10 MINUTE GROUP BY log_date"""

ACTIVITY_TILES = FIRST_LAUNCH_CTE + """,
t AS (
  SELECT 'launches' AS metric,
    count(*) FILTER (WHERE log_date = DATE '2024-03-01' AND log_hour <= '12') AS today,
    count(*) FILTER (WHERE log_date = DATE '2024-02-29' AND log_hour <= '12') AS yesterday
  FROM launches
  UNION ALL
  SELECT 'cumulative_dau',
    count(*) FILTER (WHERE log_date = DATE '2024-03-01' AND log_hour <= '12'),
    count(*) FILTER (WHERE log_date = DATE '2024-02-29' AND log_hour <= '12')
  FROM first
  UNION ALL
  SELECT 'hourly_active',
    count(DISTINCT mid) FILTER (WHERE log_date = DATE '2024-03-01' AND log_hour = '12'),
    count(DISTINCT mid) FILTER (WHERE log_date = DATE '2024-02-29' AND log_hour = '12')
  FROM launches)
SELECT metric, today, yesterday,
  CASE WHEN yesterday <> 0 THEN 100.0 * (today - yesterday) / yesterday END AS change_pct
FROM t"""

DAU_BACKFILL = FIRST_LAUNCH_CTE + """
SELECT * FROM first WHERE log_date BETWEEN DATE '2024-02-28' AND DATE '2024-03-01'"""

DAU_HOURLY_STREAM = FIRST_LAUNCH_CTE + """
SELECT log_date, log_hour AS hour, count(*) AS dau FROM first GROUP BY log_date, log_hour"""

# --- coupon alerts --------------------------------------------------------

WINDOWS_CTE = ACTIONS + """,
panes AS (SELECT mid, uid, evid, itemid, ts, seq, ts - ((ts % 5000) + 5000) % 5000 AS pane FROM actions),
win AS (
  SELECT mid, pane - k * 5000 AS start_ms, uid, evid, itemid, ts, seq
  FROM panes CROSS JOIN range(60) t(k)),
behaviour AS (
  SELECT mid, epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + 300000) AS window_end,
    coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))), [])
      AS uids,
    coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))), [])
      AS item_ids,
    coalesce(list(evid ORDER BY ts, seq) FILTER (WHERE evid IS NOT NULL), []) AS events,
    coalesce(bool_or(evid = 'clickItem'), false) AS clicked
  FROM win GROUP BY mid, start_ms),
alert_windows AS (
  SELECT mid, window_end, epoch_ms(window_end) - 1 AS ts, uids, item_ids, events
  FROM behaviour WHERE len(uids) >= 3 AND NOT clicked)"""

DEVICE_WINDOW_BEHAVIOUR = WINDOWS_CTE + "\nSELECT * FROM behaviour"

COUPON_ALERT_WINDOWS = WINDOWS_CTE + "\nSELECT * FROM alert_windows"

COUPON_ALERTS = WINDOWS_CTE + """
SELECT mid, minute, ts, uids, item_ids, events FROM (
  SELECT *, CAST(floor(ts / 60000) AS BIGINT) AS minute,
    row_number() OVER (PARTITION BY mid, CAST(floor(ts / 60000) AS BIGINT) ORDER BY window_end DESC) AS rn
  FROM alert_windows)
WHERE rn = 1"""

COUPON_RINGS = "WITH RECURSIVE" + WINDOWS_CTE.removeprefix("WITH") + """,
stored AS (
  SELECT mid, uids FROM alert_windows
  QUALIFY row_number() OVER (PARTITION BY mid, CAST(floor(ts / 60000) AS BIGINT) ORDER BY window_end DESC) = 1),
named AS (SELECT DISTINCT mid, uids[1] AS hub, unnest(uids) AS uid FROM stored),
links AS (SELECT uid AS a, hub AS b FROM named UNION SELECT hub, uid FROM named),
reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a),
rings AS (SELECT a AS uid, min(b) AS ring FROM reach GROUP BY a)
SELECT uid, ring, accounts, devices FROM rings JOIN (
  SELECT ring, count(DISTINCT uid) AS accounts, count(DISTINCT mid) AS devices
  FROM named JOIN rings USING (uid) GROUP BY ring) USING (ring)"""

ALERT_DEVICES_DAILY = WINDOWS_CTE + """,
stored AS (
  SELECT mid, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY mid, CAST(floor(ts / 60000) AS BIGINT)
                                 ORDER BY window_end DESC) AS rn
    FROM alert_windows)
  WHERE rn = 1)
SELECT CAST(epoch_ms(ts) AS DATE) AS alert_date, count(DISTINCT mid) AS devices, count(*) AS alerts
FROM stored GROUP BY 1"""

# --- change log -----------------------------------------------------------

CHANGES_CTE = """WITH
entries AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY log_file, log_pos) AS dup FROM binlog_entries
    WHERE entry_type = 'ROWDATA' AND database = 'shop_db'
      AND event_type IN ('INSERT', 'UPDATE', 'DELETE') AND rows IS NOT NULL)
  WHERE dup = 1),
idx AS (SELECT *, unnest(generate_series(1, len(rows))) AS i FROM entries),
changes AS (
  SELECT log_file, log_pos, CAST(i - 1 AS INTEGER) AS row_index, execute_time,
         table_name, event_type, rows[i].after AS after
  FROM idx)"""


def _field(name: str) -> str:
    return f"struct_extract(list_filter(after, lambda p: p.name = '{name}')[-1], 'value')"


_MONEY = ("CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+(\\.[0-9]+)?') "
          "THEN TRY_CAST(round(TRY_CAST({v} AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END")
_CREATED_OK = ("(regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
               "AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")

ORDERS_CTE = CHANGES_CTE + """,
order_raw AS (
  SELECT log_file, log_pos, row_index, execute_time,
    """ + ",\n    ".join(f"{_field(f)} AS {f}" for f in ORDER_FIELDS) + """
  FROM changes WHERE table_name = 'order_info' AND event_type = 'INSERT'),
orders AS (
  SELECT """ + ", ".join(f for f in ORDER_FIELDS if f != "total_amount") + """,
    """ + _MONEY.format(v="total_amount") + """ AS total_amount,
    CASE WHEN """ + _CREATED_OK + """ THEN CAST(try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS DATE) END
      AS create_date,
    CASE WHEN """ + _CREATED_OK + """ THEN substr(create_time, 12, 2) END AS create_hour,
    timezone('UTC', execute_time) AS arrival_time
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY log_file DESC, log_pos DESC, row_index DESC)
        AS rn FROM order_raw WHERE id IS NOT NULL)
  WHERE rn = 1),
detail_raw AS (
  SELECT log_file, log_pos, row_index, execute_time,
    """ + ",\n    ".join(f"{_field(f)} AS {f}" for f in DETAIL_FIELDS) + """
  FROM changes WHERE table_name = 'order_detail' AND event_type = 'INSERT'),
details AS (
  SELECT id, order_id, sku_name, sku_id, """ + _MONEY.format(v="order_price") + """ AS order_price,
    img_url,
    CASE WHEN regexp_full_match(sku_num, '[+-]?[0-9]+') THEN TRY_CAST(sku_num AS INTEGER) END AS sku_num,
    timezone('UTC', execute_time) AS arrival_time
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY log_file DESC, log_pos DESC, row_index DESC)
        AS rn FROM detail_raw WHERE id IS NOT NULL)
  WHERE rn = 1),
user_versions AS (
  SELECT log_file, log_pos, row_index, timezone('UTC', execute_time) AS execute_time,
    """ + ",\n    ".join(f"{_field(f)} AS {f}" for f in USER_FIELDS if f != "birthday") + """,
    CASE WHEN regexp_full_match(""" + _field("birthday") + """, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN CAST(try_strptime(""" + _field("birthday") + """, '%Y-%m-%d') AS DATE) END AS birthday
  FROM changes WHERE table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE')),
users AS (
  SELECT id, login_name, user_level, birthday, gender FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY log_file DESC, log_pos DESC, row_index DESC) AS rn
    FROM user_versions WHERE id IS NOT NULL)
  WHERE rn = 1),
pairs AS (
  SELECT d.id AS order_detail_id, o.id AS order_id, o.order_status, o.create_time, o.user_id, d.sku_id,
    d.order_price, d.sku_num, d.sku_name, o.create_date, o.arrival_time AS order_arrival,
    d.arrival_time AS detail_arrival, greatest(o.arrival_time, d.arrival_time) AS at
  FROM details d JOIN orders o ON d.order_id = o.id),
buyer AS (
  SELECT * FROM (
    SELECT p.order_detail_id, v.gender, v.user_level, v.birthday,
      row_number() OVER (PARTITION BY p.order_detail_id
                         ORDER BY v.log_file DESC, v.log_pos DESC, v.row_index DESC) AS rn
    FROM pairs p JOIN user_versions v ON v.id = p.user_id AND v.execute_time <= p.at)
  WHERE rn = 1),
sales AS (
  SELECT p.order_detail_id, p.order_id, p.order_status, p.create_time, p.user_id, p.sku_id,
    b.gender AS user_gender,
    CAST(floor(date_diff('day', b.birthday, DATE '2024-03-10') / 365.0) AS INTEGER) AS user_age,
    b.user_level, p.order_price AS sku_price, p.sku_name, p.create_date AS dt,
    p.order_arrival, p.detail_arrival
  FROM pairs p LEFT JOIN buyer b ON b.order_detail_id = p.order_detail_id),
hits AS (
  SELECT * FROM sales WHERE dt = DATE '2024-03-01' AND contains(lower(sku_name), 'toaster'))"""

_SALE_COLUMNS = ("order_detail_id, order_id, order_status, create_time, user_id, sku_id, user_gender, "
                 "user_age, user_level, sku_price, sku_name, dt")

CDC_ROW_CHANGES = CHANGES_CTE + """
SELECT log_file, log_pos, row_index, timezone('UTC', execute_time) AS execute_time, table_name,
       event_type, after FROM changes"""

_TOPIC = """CASE WHEN table_name = 'order_info' AND event_type = 'INSERT' THEN 'TOPIC_ORDER_INFO'
       WHEN table_name = 'order_detail' AND event_type = 'INSERT' THEN 'TOPIC_ORDER_DETAIL'
       WHEN table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE') THEN 'TOPIC_USER_INFO' END"""

CDC_ROUTE = CHANGES_CTE + """
SELECT table_name, event_type, """ + _TOPIC + """ AS topic, count(*) AS rows
FROM changes GROUP BY table_name, event_type"""

CDC_FANOUT = CHANGES_CTE + """
SELECT log_file, log_pos, row_index, topic,
  '{' || array_to_string(list_transform(after,
      lambda p: CAST(to_json(p.name) AS VARCHAR) || ':' || coalesce(CAST(to_json(p.value) AS VARCHAR), 'null')),
    ',') || '}' AS value
FROM (SELECT *, """ + _TOPIC + """ AS topic FROM changes)
WHERE topic IS NOT NULL"""

ORDER_DECODE = ORDERS_CTE + "\nSELECT " + ", ".join(ORDER_FIELDS) + \
    ", create_date, create_hour, arrival_time FROM orders"

GMV_ORDER_TABLE = ORDERS_CTE + """
SELECT id, province_id, order_status, user_id, total_amount, create_time, create_date, create_hour,
       arrival_time FROM orders"""

DETAIL_DECODE = ORDERS_CTE + "\nSELECT " + ", ".join(DETAIL_FIELDS) + ", arrival_time FROM details"

USER_DIMENSION = ORDERS_CTE + "\nSELECT id, login_name, user_level, birthday, gender FROM users"

USER_AGE = ORDERS_CTE + """
SELECT id, birthday, CAST(floor(date_diff('day', birthday, DATE '2024-03-10') / 365.0) AS INTEGER) AS user_age
FROM users"""

ORDER_DETAIL_FULL_JOIN = ORDERS_CTE + """
SELECT coalesce(o.id, d.order_id) AS order_id, d.id AS order_detail_id,
  CASE WHEN o.id IS NOT NULL AND d.id IS NOT NULL THEN 'matched'
       WHEN o.id IS NOT NULL THEN 'order_only' ELSE 'detail_only' END AS match_state
FROM orders o FULL OUTER JOIN details d ON d.order_id = o.id"""

ORDER_DETAIL_INTERVAL_JOIN = ORDERS_CTE + """
SELECT order_id, order_detail_id, order_arrival, detail_arrival FROM pairs
WHERE abs(epoch_ms(detail_arrival) - epoch_ms(order_arrival)) <= 20000"""

LATE_ORDER_LINES = ORDERS_CTE + """
SELECT order_detail_id, order_id, create_date AS dt,
  epoch_ms(detail_arrival) - epoch_ms(order_arrival) AS gap_ms
FROM pairs WHERE abs(epoch_ms(detail_arrival) - epoch_ms(order_arrival)) > 20000"""

SALE_DETAIL_BACKFILL = ORDERS_CTE + f"\nSELECT {_SALE_COLUMNS} FROM sales"

SALE_DETAIL_STREAMED = ORDERS_CTE + f"""
SELECT {_SALE_COLUMNS} FROM sales
WHERE abs(epoch_ms(detail_arrival) - epoch_ms(order_arrival)) <= 20000"""

SALE_SEARCH = ORDERS_CTE + f"\nSELECT {_SALE_COLUMNS} FROM hits"

SALE_PAGE = ORDERS_CTE + """
SELECT order_detail_id, sku_name, user_id, sku_price, rn, total FROM (
  SELECT *, row_number() OVER (ORDER BY order_detail_id) AS rn, count(*) OVER () AS total FROM hits)
WHERE rn BETWEEN 11 AND 20"""

SEARCH_INDEX = ORDERS_CTE + """,
keywords AS (SELECT unnest(['toaster', 'TOASTER grey', 'lamp white', 'go', '', 'no such product']) AS keyword)
SELECT keyword, dt, order_detail_id, sku_name,
  row_number() OVER (PARTITION BY keyword, dt ORDER BY order_detail_id) AS rn
FROM sales JOIN keywords ON len(list_filter(string_split(lower(keyword), ' '),
  lambda t: t <> '' AND NOT coalesce(contains(lower(sku_name), t), false))) = 0"""

AGE_SHARES = ORDERS_CTE + """
SELECT band, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM hits) AS pct FROM (
  SELECT CASE WHEN user_age IS NULL THEN 'unknown' WHEN user_age < 20 THEN '<20'
              WHEN user_age < 30 THEN '20..29' ELSE '>=30' END AS band FROM hits)
GROUP BY band"""

GENDER_SHARES = ORDERS_CTE + """
SELECT gender, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM hits) AS pct FROM (
  SELECT CASE WHEN user_gender IN ('M', 'F') THEN user_gender ELSE 'unknown' END AS gender FROM hits)
GROUP BY gender"""

PROVINCE_SALES = ORDERS_CTE + """,
per AS (
  SELECT CASE WHEN regexp_full_match(province_id, '[0-9]+') THEN TRY_CAST(province_id AS INTEGER) END AS pid,
    count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount
  FROM orders WHERE create_date = DATE '2024-03-01' GROUP BY 1)
SELECT per.pid AS province_id, p.province_name, per.orders, per.amount
FROM per LEFT JOIN province_dim p ON p.province_id = per.pid"""

REGION_SALES = ORDERS_CTE + """,
per AS (
  SELECT CASE WHEN regexp_full_match(province_id, '[0-9]+') THEN TRY_CAST(province_id AS INTEGER) END AS pid,
    total_amount
  FROM orders WHERE create_date = DATE '2024-03-01')
SELECT p.region_id, p.region_name, count(*) AS orders, CAST(sum(per.total_amount) AS DECIMAL(28,2)) AS amount
FROM per LEFT JOIN province_dim p ON p.province_id = per.pid
GROUP BY p.region_id, p.region_name"""

USER_SKU_DAILY = ORDERS_CTE + """
SELECT user_id, sku_id, create_date AS dt, CAST(sum(sku_num) AS BIGINT) AS sku_num,
  count(DISTINCT order_id) AS order_count,
  CAST(sum(order_price * sku_num) AS DECIMAL(38,2)) AS order_amount
FROM pairs GROUP BY user_id, sku_id, create_date"""

GMV_TOTAL = ORDERS_CTE + """
SELECT CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount FROM orders WHERE create_date = DATE '2024-03-01'"""

GMV_HOURLY = ORDERS_CTE + """
SELECT create_hour AS hour, CAST(sum(total_amount) AS DOUBLE) AS amount FROM orders
WHERE create_date = DATE '2024-03-01' GROUP BY create_hour"""

GMV_HOUR_MAP = ORDERS_CTE + """,
h AS (SELECT create_hour AS hour, CAST(sum(total_amount) AS DOUBLE) AS amount FROM orders
      WHERE create_date = DATE '2024-03-01' GROUP BY create_hour HAVING sum(total_amount) IS NOT NULL)
SELECT CASE WHEN count(*) = 0 THEN MAP {} ELSE map(list(hour ORDER BY hour), list(amount ORDER BY hour)) END
       AS hours
FROM h"""

_GMV_COMPARE = """,
per_day AS (
  SELECT create_date AS d, create_hour AS hour, CAST(sum(total_amount) AS DOUBLE) AS amount FROM orders
  WHERE create_date IN (DATE '2024-03-01', DATE '2024-02-29') GROUP BY create_date, create_hour
  HAVING sum(total_amount) IS NOT NULL),
c AS (
  SELECT hour, coalesce(sum(amount) FILTER (WHERE d = DATE '2024-03-01'), 0.0) AS today,
    coalesce(sum(amount) FILTER (WHERE d = DATE '2024-02-29'), 0.0) AS yesterday
  FROM per_day GROUP BY hour)"""

GMV_HOURS_COMPARE = ORDERS_CTE + _GMV_COMPARE + "\nSELECT hour, today, yesterday FROM c"

GMV_HOURS_DENSE = ORDERS_CTE + _GMV_COMPARE + """
SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour, coalesce(c.today, 0.0) AS today,
       coalesce(c.yesterday, 0.0) AS yesterday
FROM range(24) t(h) LEFT JOIN c ON c.hour = lpad(CAST(h AS VARCHAR), 2, '0')"""

GMV_HOURLY_STREAM = ORDERS_CTE + """
SELECT create_date, create_hour AS hour, count(*) AS orders,
  CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount
FROM orders WHERE create_date IS NOT NULL GROUP BY create_date, create_hour"""

# Headline figures: the dashboard labels are daily actives, new devices, order amount.
REALTIME_TOTAL = ORDERS_CTE + "," + _topic_ctes("launch_log", LAUNCH_FIELDS, "launches") + """,
first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mid, log_date ORDER BY ts, seq) AS rn
                 FROM launches) WHERE rn = 1),
firstday AS (SELECT mid, min(log_date) AS d FROM launches GROUP BY mid)
SELECT 'dau' AS id, '新增日活' AS name,
  CAST((SELECT count(*) FROM first WHERE log_date = DATE '2024-03-01') AS DOUBLE) AS value
UNION ALL
SELECT 'new_mid', '新增设备', CAST((SELECT count(*) FROM firstday WHERE d = DATE '2024-03-01') AS DOUBLE)
UNION ALL
SELECT 'order_amount', '新增交易额',
  CAST((SELECT sum(total_amount) FROM orders WHERE create_date = DATE '2024-03-01') AS DOUBLE)"""

# --- sensors, words, behaviour -------------------------------------------

READINGS_CTE = """WITH
parts AS (SELECT line_no, value, string_split(value, ',') AS p FROM sensor_lines),
parsed AS (
  SELECT line_no, value, len(p) AS n, trim(p[1], ' ') AS id, trim(p[2], ' ') AS ts_t,
         trim(p[3], ' ') AS vc_t FROM parts),
checked AS (
  SELECT line_no, value, id,
    CASE WHEN regexp_full_match(ts_t, '-?[0-9]+') THEN TRY_CAST(ts_t AS BIGINT) END AS ts,
    CASE WHEN regexp_full_match(vc_t, '-?[0-9]+') THEN TRY_CAST(vc_t AS INTEGER) END AS vc,
    n FROM parsed),
readings AS (
  SELECT line_no, id, ts, vc FROM checked
  WHERE n = 3 AND length(id) > 0 AND ts IS NOT NULL AND vc IS NOT NULL)"""

SENSOR_PARSE = READINGS_CTE + "\nSELECT * FROM readings"

SENSOR_REJECTS = READINGS_CTE + """
SELECT line_no, value FROM sensor_lines WHERE line_no NOT IN (SELECT line_no FROM readings)"""

SENSOR_RUNNING_SUM = READINGS_CTE + """
SELECT line_no, id, ts, vc,
  CAST(sum(vc) OVER (PARTITION BY id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_sum
FROM readings"""

SENSOR_RUNNING_MAX = READINGS_CTE + """
SELECT line_no, id, first_value(ts) OVER (PARTITION BY id ORDER BY line_no) AS ts,
  max(vc) OVER (PARTITION BY id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS max_vc
FROM readings"""

SENSOR_MAX_RECORD_FIRST = READINGS_CTE + """
SELECT line_no, id, best.ts AS max_ts, best.vc AS max_vc FROM (
  SELECT line_no, id, max({'vc': vc, 'tie': -line_no, 'ts': ts})
    OVER (PARTITION BY id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS best
  FROM readings)"""

SENSOR_MAX_RECORD_LAST = READINGS_CTE + """
SELECT line_no, id, best.ts AS max_ts, best.vc AS max_vc FROM (
  SELECT line_no, id, max({'vc': vc, 'tie': line_no, 'ts': ts})
    OVER (PARTITION BY id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS best
  FROM readings)"""

SENSOR_LEVEL_SQUARE = READINGS_CTE + """
SELECT line_no, id, vc, CAST(vc AS BIGINT) * CAST(vc AS BIGINT) AS vc_square FROM readings"""

TOKENS_CTE = """WITH
split_lines AS (
  SELECT line_id, string_split(rtrim(value, ' '), ' ') AS parts FROM word_lines
  WHERE value IS NOT NULL AND NOT regexp_full_match(value, ' +')),
tokens AS (
  SELECT line_id, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos, unnest(parts) AS word
  FROM split_lines)"""

LINE_TOKENS = TOKENS_CTE + "\nSELECT * FROM tokens"

WORD_COUNT = TOKENS_CTE + "\nSELECT word, count(*) AS count FROM tokens GROUP BY word"

RUNNING_WORD_COUNT = TOKENS_CTE + """
SELECT line_id, pos, word,
  count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS count
FROM tokens"""

PAGE_VIEWS = "SELECT count(*) AS pv FROM user_behavior WHERE behavior = 'pv'"

HOT_ITEMS_DAILY = """
SELECT day, rank, item_id, pv FROM (
  SELECT CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day, item_id, count(*) AS pv,
    row_number() OVER (PARTITION BY CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE)
                       ORDER BY count(*) DESC, item_id) AS rank
  FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2)
WHERE rank <= 10"""

# --- reports over several inputs and kept histories ------------------------

DEVICE_RETENTION = LAUNCHES + """,
firstday AS (SELECT mid, min(log_date) AS first_day FROM launches GROUP BY mid),
sizes AS (SELECT first_day, count(*) AS n FROM firstday GROUP BY first_day)
SELECT first_day, log_date, count(DISTINCT mid) AS devices, 100.0 * count(DISTINCT mid) / any_value(n) AS pct
FROM launches JOIN firstday USING (mid) JOIN sizes USING (first_day) GROUP BY first_day, log_date"""

DOCUMENT_INDEX = LAUNCHES + """
SELECT uid AS doc_id, seq, mid, area, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY seq DESC) AS rn FROM launches)
WHERE rn = 1 OR uid IS NULL"""

SALE_DETAIL_GAPS = ORDERS_CTE + """
SELECT CAST(d.arrival_time AS DATE) AS day, count(*) AS missing_lines, count(*) FILTER (WHERE o.id IS NULL) AS no_order_lines
FROM details d LEFT JOIN orders o ON d.order_id = o.id
WHERE o.id IS NULL OR abs(epoch_us(d.arrival_time) - epoch_us(o.arrival_time)) > 20000000
GROUP BY 1"""

USER_LEVEL_REVENUE = ORDERS_CTE + """
SELECT s.dt, s.user_level, CAST(sum(p.order_price * p.sku_num) AS DECIMAL(38,2)) AS amount,
  count(DISTINCT s.order_id) AS orders
FROM sales s JOIN pairs p ON p.order_detail_id = s.order_detail_id GROUP BY s.dt, s.user_level"""

ALERT_ACCOUNT_ORDERS = ORDERS_CTE + "," + WINDOWS_CTE.removeprefix("WITH") + """,
stored AS (
  SELECT mid, unnest(uids) AS uid FROM (
    SELECT *, row_number() OVER (PARTITION BY mid, CAST(floor(ts / 60000) AS BIGINT)
                                 ORDER BY window_end DESC) AS rn
    FROM alert_windows)
  WHERE rn = 1)
SELECT uid, count(*) AS alerts, count(DISTINCT mid) AS devices,
  (SELECT count(*) FROM orders WHERE user_id = uid) AS orders,
  (SELECT CAST(sum(total_amount) AS DECIMAL(28,2)) FROM orders WHERE user_id = uid) AS amount
FROM stored GROUP BY uid"""

DASHBOARD_REPORT = ORDERS_CTE + "," + FIRST_LAUNCH_CTE.removeprefix("WITH") + """,
facts AS (
  SELECT 'dau' AS metric, log_date AS day, log_hour AS hour, 1.0 AS value FROM first
  UNION ALL SELECT 'order_amount', create_date, create_hour, CAST(total_amount AS DOUBLE) FROM orders),
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h) UNION ALL SELECT 'all'),
cells AS (SELECT metric, hour FROM (VALUES ('dau'), ('order_amount')) m(metric), hours)
SELECT c.metric, c.hour,
  coalesce(sum(value) FILTER (WHERE day = DATE '2024-03-01'), 0.0) AS today,
  coalesce(sum(value) FILTER (WHERE day = DATE '2024-02-29'), 0.0) AS yesterday
FROM cells c LEFT JOIN facts f ON f.metric = c.metric AND c.hour IN (f.hour, 'all')
GROUP BY c.metric, c.hour"""

ORDER_LIFECYCLE = CHANGES_CTE + """,
steps AS (
  SELECT """ + ", ".join(f"{_field(f)} AS {f}" for f in ("id", "user_id", "order_status", "total_amount")) + """,
    timezone('UTC', execute_time) AS captured,
    row_number() OVER (ORDER BY log_file, log_pos, row_index) AS pos
  FROM changes WHERE table_name = 'order_info' AND event_type IN ('INSERT', 'UPDATE'))
SELECT l.id, l.user_id, l.order_status, """ + _MONEY.format(v="l.total_amount") + """ AS total_amount,
  f.first_at, f.paid_at, f.cancelled_at
FROM steps l JOIN (
  SELECT id, max(pos) AS pos, arg_min(captured, pos) AS first_at,
    arg_min(captured, pos) FILTER (WHERE order_status = '1002') AS paid_at,
    arg_min(captured, pos) FILTER (WHERE order_status = '1003') AS cancelled_at
  FROM steps WHERE id IS NOT NULL GROUP BY id) f ON l.id = f.id AND l.pos = f.pos"""

ORDER_TIMEOUTS = ORDERS_CTE + """,
steps AS (
  SELECT """ + _field("id") + """ AS id, """ + _field("order_status") + """ AS order_status,
    timezone('UTC', execute_time) AS captured, row_number() OVER (ORDER BY log_file, log_pos, row_index) AS pos
  FROM changes WHERE table_name = 'order_info' AND event_type IN ('INSERT', 'UPDATE')),
ends AS (
  SELECT id, arg_min(captured, pos) FILTER (WHERE order_status = '1002') AS paid_at,
    arg_min(captured, pos) FILTER (WHERE order_status = '1003') AS cancelled_at
  FROM steps GROUP BY id),
terms AS (
  SELECT id, user_id, total_amount, try_strptime(expire_time, '%Y-%m-%d %H:%M:%S') AS expire_at FROM orders
  WHERE regexp_full_match(expire_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'))
SELECT id, user_id, total_amount, expire_at, paid_at, cancelled_at FROM terms JOIN ends USING (id)
WHERE expire_at < (SELECT max(timezone('UTC', execute_time)) FROM binlog_entries)
  AND NOT coalesce(paid_at <= expire_at, false) AND NOT coalesce(cancelled_at <= expire_at, false)"""

USER_HISTORY = ORDERS_CTE + """,
per_entry AS (
  SELECT * FROM user_versions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, log_file, log_pos ORDER BY row_index DESC) = 1),
changed AS (
  SELECT *, lag(id) OVER w IS NULL
    OR lag(login_name) OVER w IS DISTINCT FROM login_name OR lag(user_level) OVER w IS DISTINCT FROM user_level
    OR lag(birthday) OVER w IS DISTINCT FROM birthday OR lag(gender) OVER w IS DISTINCT FROM gender AS opens
  FROM per_entry WINDOW w AS (PARTITION BY id ORDER BY log_file, log_pos))
SELECT id, row_number() OVER w AS version, login_name, user_level, birthday, gender,
  execute_time AS valid_from, lead(execute_time) OVER w AS valid_to
FROM changed WHERE opens WINDOW w AS (PARTITION BY id ORDER BY log_file, log_pos)"""

PURCHASE_FUNNEL = """
SELECT CAST(to_timestamp(seen) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS viewed,
  count(*) FILTER (WHERE cart >= seen) AS carted, count(*) FILTER (WHERE buy >= seen) AS bought
FROM (SELECT min(ts) FILTER (WHERE behavior = 'pv') AS seen, max(ts) FILTER (WHERE behavior = 'cart') AS cart,
        max(ts) FILTER (WHERE behavior = 'buy') AS buy
      FROM user_behavior GROUP BY user_id, item_id)
WHERE seen IS NOT NULL GROUP BY 1"""

BOUGHT_TOGETHER = ORDERS_CTE + """,
held AS (SELECT DISTINCT order_id, sku_id FROM details WHERE order_id IS NOT NULL AND sku_id IS NOT NULL),
together AS (
  SELECT a.sku_id, b.sku_id AS also_sku_id, count(*) AS orders
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id GROUP BY 1, 2),
ranked_pairs AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY sku_id ORDER BY orders DESC, also_sku_id) AS INTEGER) AS rank FROM together)
SELECT r.sku_id, rank, also_sku_id, orders, 100.0 * orders / total AS pct
FROM ranked_pairs r JOIN (SELECT sku_id, count(*) AS total FROM held GROUP BY 1) t ON r.sku_id = t.sku_id WHERE rank <= 10"""
