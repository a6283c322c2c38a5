"""Hand-made cases for boundaries, ties and the rules of each operator.

All messages, users and orders below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from marketpulse.operators import activity as A
from marketpulse.operators import alerts, changelog as C, sales as S, sensors, text, topics
from tests.helpers import binlog, entry, topic


def test_decode_accepts_digit_strings_and_rejects_bad_messages(spark):
    raw = topic(spark, [
        (1, 10, {"mid": "m1", "ts": 1000, "uid": 7}),
        (2, 11, {"mid": "m1", "ts": 1000, "uid": 7}),          # retry of seq 1
        (3, 12, {"mid": "m2", "ts": "0002000"}),                # digit string
        (4, 13, {"mid": 5, "ts": 1}),                           # mid not a string
        (5, 14, {"mid": "", "ts": 1}),                          # empty mid
        (6, 15, {"mid": "m3", "ts": 1.5}),                      # not an integer
        (7, 16, "{broken"),
        (8, 17, None),
        (9, 18, "[1,2]"),
        (9, 18, "[1,2]"),                                       # landed twice
        (10, 19, {"mid": "m4", "ts": "-5"}),                    # sign in a string
    ])
    good = topics.decode_launches(raw).orderBy("seq").collect()
    assert [(r.seq, r.mid, r.uid, r.ts) for r in good] == [(1, "m1", "7", 1000), (3, "m2", None, 2000)]
    assert good[0].log_date == dt.date(1970, 1, 1) and good[0].log_hour == "00"
    bad = sorted(r.seq for r in topics.reject_messages(raw).collect())
    assert bad == [4, 5, 6, 7, 8, 9, 10]


def test_first_launch_keeps_earliest_whatever_the_arrival(spark):
    day = 86_400_000
    raw = topic(spark, [
        (1, 0, {"mid": "d", "ts": 10 * 3600_000 + 30 * 60_000}),
        (2, 1, {"mid": "d", "ts": 9 * 3600_000 + 15 * 60_000}),
        (3, 2, {"mid": "d", "ts": 8 * 3600_000}),
        (4, 3, {"mid": "d", "ts": day}),
    ])
    rows = A.first_launch(topics.decode_launches(raw)).orderBy("log_date").collect()
    assert [r.log_hour for r in rows] == ["08", "00"]


def test_empty_day_totals(spark):
    raw = topic(spark, [(1, 0, {"mid": "d", "ts": 0})])
    first = A.first_launch(topics.decode_launches(raw))
    assert A.dau_total(first, "2024-01-15").collect()[0].dau == 0
    orders = spark.createDataFrame([], "create_date date, create_hour string, total_amount decimal(18,2)")
    assert S.gmv_total(orders, "2024-01-15").collect()[0].amount is None


def test_compare_uses_calendar_day_before(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 3, 1), "01"), (dt.date(2024, 2, 29), "01"), (dt.date(2024, 2, 28), "02")],
        "log_date date, log_hour string")
    rows = A.days_compare(df, "2024-03-01", "log_date", "log_hour", F.count(F.lit(1))).collect()
    assert [(r.hour, r.today, r.yesterday) for r in rows] == [("01", 1.0, 1.0)]
    dense = A.dense_hours(A.days_compare(df, "2024-03-01", "log_date", "log_hour", F.count(F.lit(1))))
    assert dense.count() == 24


def _actions(spark, events):
    return spark.createDataFrame(
        [(mid, uid, evid, item, int(ts_s * 1000), seq) for seq, (mid, uid, evid, item, ts_s)
         in enumerate(events)],
        "mid string, uid string, evid string, itemid string, ts bigint, seq bigint")


def test_alert_needs_three_distinct_users_and_no_click(spark):
    three = [("m", u, "coupon", "i", 100 + k) for k, u in enumerate(["u1", "u2", "u3"])]
    assert alerts.coupon_alert_windows(_actions(spark, three)).count() > 0
    dup = [("m", "u1", "coupon", "i", 100), ("m", "u1", "coupon", "i", 101),
           ("m", "u2", "coupon", "i", 102), ("m", None, "coupon", "i", 103)]
    assert alerts.coupon_alert_windows(_actions(spark, dup)).count() == 0
    clicked = three + [("m", "u4", "clickItem", "i", 104)]
    assert alerts.coupon_alert_windows(_actions(spark, clicked)).count() == 0
    # Case variants of the event name are neither coupons nor clicks.
    cased = three + [("m", "u4", "ClickItem", "i", 104)]
    assert alerts.coupon_alert_windows(_actions(spark, cased)).count() > 0


def test_window_end_is_exclusive(spark):
    spread = [("m", "u1", "coupon", "i", 0), ("m", "u2", "coupon", "i", 1), ("m", "u3", "coupon", "i", 300)]
    assert alerts.coupon_alert_windows(_actions(spark, spread)).count() == 0


def test_throttle_keeps_latest_window_per_minute(spark):
    midnight = 19_737 * 86_400
    burst = [("m", u, "coupon", "i", midnight + k + 1) for k, u in enumerate(["u1", "u2", "u3"])]
    acts = _actions(spark, burst)
    assert alerts.coupon_alert_windows(acts).count() == 60
    stored = alerts.coupon_alerts(acts).orderBy("minute").collect()
    assert len(stored) == 5
    assert [r.minute - stored[0].minute for r in stored] == [0, 1, 2, 3, 4]
    assert stored[0].uids == ["u1", "u2", "u3"]
    behaviour = alerts.device_window_behaviour(acts).collect()
    assert all(r.events == ["coupon"] * len(r.events) for r in behaviour)


def test_routing_keeps_inserts_and_user_updates_only(spark):
    entries = []
    pos = 1
    for table in ("order_info", "order_detail", "user_info"):
        for event in ("INSERT", "UPDATE", "DELETE"):
            entries.append(entry(pos, table, event, [{"id": "7"}] if event != "DELETE" else [{}]))
            pos += 1
    entries.append(entry(pos, None, None, None, database="", entry_type="TRANSACTIONEND"))
    entries.append(entry(1, "order_info", "INSERT", [{"id": "7"}]))  # delivered twice
    routed = C.fan_out(C.row_changes(binlog(spark, entries))).collect()
    assert sorted(r.topic for r in routed) == ["TOPIC_ORDER_DETAIL", "TOPIC_ORDER_INFO",
                                               "TOPIC_USER_INFO", "TOPIC_USER_INFO"]
    assert all(r.value == '{"id":"7"}' for r in routed)


def test_after_json_keeps_order_nulls_and_escapes(spark):
    df = binlog(spark, [entry(1, "user_info", "INSERT",
                              [{"id": "1", "nick": 'a"b\\c', "gender": None, "note": "雨 🌧"}])])
    import json
    value = C.fan_out(C.row_changes(df)).collect()[0].value
    assert json.loads(value) == {"id": "1", "nick": 'a"b\\c', "gender": None, "note": "雨 🌧"}
    assert list(json.loads(value)) == ["id", "nick", "gender", "note"]


def test_order_decode_amounts_and_times(spark):
    df = binlog(spark, [
        entry(1, "order_info", "INSERT", [{"id": "1", "total_amount": "12.505", "create_time": "2024-01-15 09:05:07"}]),
        entry(2, "order_info", "INSERT", [{"id": "2", "total_amount": "abc", "create_time": "2024-01-15T09:05:07"}]),
        entry(3, "order_info", "INSERT", [{"id": "3", "total_amount": "", "create_time": None}]),
        entry(4, "order_info", "UPDATE", [{"id": "1", "total_amount": "99"}]),
    ])
    rows = {r.id: r for r in C.decode_orders(C.row_changes(df)).collect()}
    assert str(rows["1"].total_amount) == "12.51"
    assert rows["1"].create_date == dt.date(2024, 1, 15) and rows["1"].create_hour == "09"
    assert rows["2"].total_amount is None and rows["2"].create_date is None
    assert rows["3"].total_amount is None and rows["3"].create_hour is None


def test_user_age_uses_365_day_periods(spark):
    df = spark.createDataFrame([(dt.date(2004, 1, 20),), (None,), (dt.date(2024, 3, 1),)], "b date")
    ages = [r.a for r in df.select(S.user_age(F.col("b"), "2024-01-15").alias("a")).collect()]
    assert ages == [20, None, -1]


def test_latest_user_wins_whatever_the_delivery_order(spark):
    df = binlog(spark, [
        entry(2, "user_info", "UPDATE", [{"id": "1", "user_level": "2"}]),
        entry(1, "user_info", "INSERT", [{"id": "1", "user_level": "1"}]),
        entry(3, "order_info", "UPDATE", [{"id": "1", "user_level": "9"}]),
    ])
    users = C.current_users(C.row_changes(df)).collect()
    assert [(u.id, u.user_level) for u in users] == [("1", "2")]


def test_interval_join_is_inclusive_and_each_pair_once(spark):
    order = entry(1, "order_info", "INSERT", [{"id": "o", "user_id": "u"}], execute_s=100)
    lines = [entry(10 + i, "order_detail", "INSERT", [{"id": f"d{s}", "order_id": "o"}], execute_s=s)
             for i, s in enumerate([79, 80, 100, 120, 121])]
    changes = C.row_changes(binlog(spark, [order] + lines))
    pairs = S.interval_join(C.decode_orders(changes), C.decode_details(changes)).collect()
    assert sorted(p.order_detail_id for p in pairs) == ["d100", "d120", "d80"]


def test_enrichment_keeps_unknown_buyers(spark):
    df = binlog(spark, [
        entry(1, "user_info", "INSERT", [{"id": "u1", "gender": "F", "user_level": "3", "birthday": "2000-01-01"}], 1),
        entry(2, "order_info", "INSERT", [{"id": "o1", "user_id": "u1", "create_time": "2024-01-15 10:00:00"}], 2),
        entry(3, "order_info", "INSERT", [{"id": "o2", "user_id": "nobody", "create_time": "2024-01-15 10:00:00"}], 3),
        entry(4, "order_detail", "INSERT", [{"id": "d1", "order_id": "o1", "order_price": "5"},
                                            {"id": "d2", "order_id": "o2", "order_price": "6"}], 4),
    ])
    ch = C.row_changes(df)
    rows = {r.order_detail_id: r for r in
            S.sale_details(C.decode_orders(ch), C.decode_details(ch), C.user_versions(ch), "2024-01-15").collect()}
    assert (rows["d1"].user_gender, rows["d1"].user_level, rows["d1"].user_age) == ("F", "3", 24)
    assert (rows["d2"].user_gender, rows["d2"].user_level, rows["d2"].user_age) == (None, None, None)


def test_buyer_is_taken_as_of_the_pair(spark):
    df = binlog(spark, [
        entry(1, "user_info", "INSERT", [{"id": "u1", "user_level": "1"}], 1),
        entry(2, "order_info", "INSERT", [{"id": "o1", "user_id": "u1"}], 2),
        entry(3, "order_detail", "INSERT", [{"id": "d1", "order_id": "o1"}], 3),
        entry(4, "user_info", "UPDATE", [{"id": "u1", "user_level": "2"}], 4),
    ])
    ch = C.row_changes(df)
    row = S.sale_details(C.decode_orders(ch), C.decode_details(ch), C.user_versions(ch), "2024-01-15").collect()[0]
    assert row.user_level == "1"


def test_age_bands(spark):
    df = spark.createDataFrame([(19,), (20,), (29,), (30,), (None,)], "user_age int")
    got = {r.band: r.n for r in S.age_shares(df).collect()}
    assert got == {"<20": 1, "20..29": 2, ">=30": 1, "unknown": 1}


def test_search_ignores_case_and_needs_every_term(spark):
    df = spark.createDataFrame(
        [("1", "  Big TOASTER red "), ("2", "toaster"), ("3", None), ("4", "Red lamp")],
        "order_detail_id string, sku_name string").withColumn("dt", F.lit("2024-01-15").cast("date"))
    for c in ("order_id", "order_status", "create_time", "user_id", "sku_id", "user_gender",
              "user_level"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("user_age", F.lit(None).cast("int")).withColumn(
        "sku_price", F.lit(None).cast("decimal(18,2)"))
    ids = lambda kw: sorted(r.order_detail_id for r in S.search_sales(df, "2024-01-15", kw).collect())
    assert ids("toaster RED") == ["1"]
    assert ids("") == ["1", "2", "3", "4"]
    assert ids("  ") == ["1", "2", "3", "4"]
    page = S.sale_page(S.search_sales(df, "2024-01-15", ""), 2, 3).collect()
    assert [(r.order_detail_id, r.rn, r.total) for r in page] == [("4", 4, 4)]


def test_tokens_follow_single_space_split(spark):
    lines = spark.createDataFrame([(1, " a  b  "), (2, ""), (3, "  "), (4, "x\ty,")],
                                  "line_id bigint, value string")
    got = [(r.line_id, r.pos, r.word) for r in text.tokens(lines).orderBy("line_id", "pos").collect()]
    assert got == [(1, 0, ""), (1, 1, "a"), (1, 2, ""), (1, 3, "b"), (2, 0, ""), (4, 0, "x\ty,")]


def test_rolling_aggregates_and_ties(spark):
    lines = spark.createDataFrame([(1, "s,1,5"), (2, "s,2,9"), (3, " s , 3 , 9 "), (4, "s,4,2"),
                                   (5, "s,5"), (6, ""), (7, "S,6,1"), (8, "s,7,x")],
                                  "line_no bigint, value string")
    r = sensors.parse_readings(lines)
    assert sorted(x.line_no for x in sensors.reject_lines(lines).collect()) == [5, 6, 8]
    s = sensors.running_sum(r, chunk=2).where("id = 's'").orderBy("line_no").collect()
    assert [x.running_sum for x in s] == [5, 14, 23, 25]
    m = sensors.running_max(r, chunk=2).where("id = 's'").orderBy("line_no").collect()
    assert [(x.ts, x.max_vc) for x in m] == [(1, 5), (1, 9), (1, 9), (1, 9)]
    f = sensors.max_record(r, latest_wins=False, chunk=2).where("id = 's'").orderBy("line_no").collect()
    assert [(x.max_ts, x.max_vc) for x in f] == [(1, 5), (2, 9), (2, 9), (2, 9)]
    last = sensors.max_record(r, latest_wins=True, chunk=2).where("id = 's'").orderBy("line_no").collect()
    assert [(x.max_ts, x.max_vc) for x in last] == [(1, 5), (2, 9), (3, 9), (3, 9)]


def test_running_word_count_across_chunks(spark):
    lines = spark.createDataFrame([(i, "a b a") for i in range(7)], "line_id bigint, value string")
    out = text.running_word_count(text.tokens(lines), lines_per_chunk=2).where("word = 'a'")
    counts = [r["count"] for r in out.orderBy("line_id", "pos").collect()]
    assert counts == list(range(1, 15))


def test_gender_shares_count_other_text_as_unknown(spark):
    df = spark.createDataFrame([("M",), ("F",), ("m",), (None,), ("F",)], "user_gender string")
    got = {r.gender: (r.n, round(r.pct, 6)) for r in S.gender_shares(df).collect()}
    assert got == {"M": (1, 20.0), "F": (2, 40.0), "unknown": (2, 40.0)}


def test_province_sales_groups_bad_ids_and_unknown_provinces(spark):
    orders = spark.createDataFrame(
        [("1", "10.00"), ("1", None), ("x", "5.50"), ("99", "1.00"), ("2", "3.00")],
        "province_id string, total_amount string").select(
        "province_id", F.col("total_amount").cast("decimal(18,2)").alias("total_amount"),
        F.lit("2024-01-15").cast("date").alias("create_date"))
    provinces = spark.createDataFrame([(1, "One"), (2, "Two")], "province_id int, province_name string")
    got = {r.province_id: (r.province_name, r.orders, None if r.amount is None else str(r.amount))
           for r in S.province_sales(orders, provinces, "2024-01-15").collect()}
    assert got == {1: ("One", 2, "10.00"), 2: ("Two", 1, "3.00"), 99: (None, 1, "1.00"),
                   None: (None, 1, "5.50")}
