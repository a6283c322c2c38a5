"""Orders' life cycles, users' histories, the document index and the reports over
several inputs, on entries and messages made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from marketpulse.operators import activity as A, alerts, behaviour, changelog as C, sales as S, topics
from marketpulse.plans import jobs
from marketpulse.sources.tables import read_stream
from marketpulse.streaming import activity_jobs, changelog_jobs, document_jobs
from marketpulse.streaming.runner import run_to_end
from tests.helpers import at, binlog, entry, topic


def feed(spark, batches, table, folder, start):
    """Run a job once for each batch, from the same checkpoint."""
    for number, rows in enumerate(batches):
        rows.coalesce(1).write.parquet(f"{folder}/in/{number}.parquet")
        run_to_end(start(read_stream(spark, f"{folder}/in/*", table)))


def order(pos, event, **fields):
    return entry(pos, "order_info", event, [fields], execute_s=pos)


@pytest.mark.parametrize("cut", [1, 3, 5])
def test_order_life_does_not_depend_on_batches(spark, scratch, cut):
    log = [order(1, "INSERT", id="a", order_status="1001", total_amount="5"),
           order(2, "UPDATE", id="b", order_status="1002", total_amount="x"),  # before its insert
           order(3, "UPDATE", id="a", order_status="1002", total_amount="5"),
           order(3, "UPDATE", id="a", order_status="1002", total_amount="5"),  # delivered twice
           order(4, "UPDATE", id="a", order_status="1002", total_amount="6"),
           order(5, "UPDATE", id="a", order_status="1003", total_amount=None),
           order(6, "INSERT", id="b", order_status="1001", total_amount="7"),
           order(7, "INSERT", id=None, order_status="1001")]
    feed(spark, [binlog(spark, log[:cut]), binlog(spark, log[cut:])], "binlog_entries", scratch,
         lambda s: changelog_jobs.order_lifecycle_job(spark, s, f"{scratch}/out"))
    rows = {r.id: r for r in changelog_jobs.order_lifecycle_table(spark, f"{scratch}/out").collect()}
    assert set(rows) == {"a", "b"}
    a, b = rows["a"], rows["b"]
    assert (a.order_status, a.total_amount, a.first_at, a.paid_at, a.cancelled_at) == ("1003", None, at(1), at(3), at(5))
    assert (b.order_status, float(b.total_amount), b.first_at, b.paid_at, b.cancelled_at) == ("1001", 7, at(2), at(2), None)


def test_user_history_opens_a_version_only_for_changed_attributes(spark):
    def user(pos, *rows):
        return entry(pos, "user_info", "UPDATE", list(rows), execute_s=pos)
    log = [user(1, {"id": "u", "user_level": "1"}), user(2, {"id": "u", "user_level": "1", "nick_name": "new"}),
           user(3, {"id": "u", "user_level": "2"}, {"id": "u", "user_level": "3"}), user(3, {"id": "u", "user_level": "2"}, {"id": "u", "user_level": "3"}),
           user(4, {"id": "u", "user_level": None}), user(5, {"id": "u", "user_level": "1"})]
    rows = C.user_history(C.user_versions(C.row_changes(binlog(spark, log), dedupe=False))).orderBy("version").collect()
    assert [(r.version, r.user_level, r.valid_from, r.valid_to) for r in rows] == [
        (1, "1", at(1), at(3)), (2, "3", at(3), at(4)), (3, None, at(4), at(5)), (4, "1", at(5), None)]


def test_document_index_keeps_documents_without_an_id(spark, scratch):
    first = topic(spark, [(1, 0, {"mid": "m", "ts": 1, "uid": None}), (2, 0, {"mid": "m", "ts": 2, "uid": "u"}),
                          (3, 0, {"mid": "n", "ts": 1, "uid": ""})])
    second = topic(spark, [(4, 0, {"mid": "m", "ts": 1, "uid": None}),  # delivered again
                           (5, 0, {"mid": "m", "ts": 1, "uid": None, "area": "x"}), (6, 0, {"mid": "m", "ts": 3, "uid": "u"}),
                           (7, 0, {"mid": "m", "ts": 2, "uid": "u"})])  # an older document delivered again
    feed(spark, [first, second, topic(spark, [(8, 0, None)])], "launch_log", scratch,
         lambda s: document_jobs.document_index_job(spark, s, f"{scratch}/out"))
    rows = document_jobs.document_index(spark, f"{scratch}/out").orderBy("seq").collect()
    assert [(r.seq, r.doc_id) for r in rows] == [(1, None), (3, ""), (5, None), (6, "u")]


def test_report_reads_two_days_and_follows_new_batches(spark, scratch):
    hour = 3_600_000
    launches = [topic(spark, [(1, 0, {"mid": "a", "ts": 30 * hour}), (2, 0, {"mid": "a", "ts": 5 * hour})]),
                topic(spark, [(3, 0, {"mid": "b", "ts": 30 * hour})])]
    feed(spark, launches, "launch_log", f"{scratch}/l",
         lambda s: activity_jobs.dau_job(spark, s, f"{scratch}/dau", hourly=True))
    orders = [order(1, "INSERT", id="o", total_amount="5.5", create_time="1970-01-02 07:00:00"),
              order(2, "INSERT", id="o", total_amount="4.5", create_time="1970-01-01 08:00:00")]  # moved to another day
    feed(spark, [binlog(spark, [o]) for o in orders], "binlog_entries", f"{scratch}/o",
         lambda s: changelog_jobs.gmv_order_job(spark, s, f"{scratch}/orders", hourly=True))
    report = jobs.dashboard_report(spark, f"{scratch}/dau", f"{scratch}/orders", "1970-01-02")
    rows = {(r.metric, r.hour): (r.today, r.yesterday) for r in report.collect()}
    assert len(rows) == 50
    assert {k: v for k, v in rows.items() if any(v)} == {
        ("dau", "06"): (2, 0), ("dau", "05"): (0, 1), ("dau", "all"): (2, 1),
        ("order_amount", "08"): (0, 4.5), ("order_amount", "all"): (0, 4.5)}
    plan = report._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in plan.splitlines() if "PartitionFilters: [" in line]
    assert filters and all("PartitionFilters: []" not in line for line in filters)


def test_retention_counts_a_device_once_a_day(spark):
    day = 86_400_000
    raw = topic(spark, [(n, 0, {"mid": m, "ts": d * day + n}) for n, (m, d) in enumerate(
        [("a", 0), ("a", 0), ("a", 2), ("a", 2), ("b", 0), ("c", 2)])])
    rows = A.device_retention(topics.decode_launches(raw)).collect()
    assert sorted((r.first_day.day, r.log_date.day, r.devices, r.pct) for r in rows) == [
        (1, 1, 2, 100.0), (1, 3, 1, 50.0), (3, 3, 1, 100.0)]


def test_hot_items_prefer_the_smaller_id_on_ties(spark):
    rows = [(1, i, 1, b, ts) for i, b, ts in [(7, "pv", 0), (5, "pv", 1), (9, "pv", 2), (9, "pv", 2), (3, "PV", 3), (4, "pv", -1)]]
    df = spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, ts long")
    got = behaviour.hot_items_daily(df, 2).orderBy("day", "rank").collect()
    assert [(r.day, r.rank, r.item_id, r.pv) for r in got] == [
        (dt.date(1969, 12, 31), 1, 4, 1), (dt.date(1970, 1, 1), 1, 9, 2), (dt.date(1970, 1, 1), 2, 5, 1)]


def test_gaps_revenue_and_accounts(spark):
    orders = spark.createDataFrame([("o", "u1", Decimal(5), at(100)), ("p", "u1", None, at(100))],
                                   "id string, user_id string, total_amount decimal(18,2), arrival_time timestamp")
    lines = spark.createDataFrame([("o", at(120)), ("o", at(79)), ("x", at(0)), (None, at(90_000))], "order_id string, arrival_time timestamp")
    assert sorted(map(tuple, S.sale_detail_gaps(orders, lines).collect())) == [
        (dt.date(1970, 1, 1), 2, 1), (dt.date(1970, 1, 2), 1, 1)]
    sales = spark.createDataFrame([(None, "1", "o", Decimal(2), 3), (None, "1", "o", None, 3), (None, None, "o", Decimal(2), None)],
                                  "dt date, user_level string, order_id string, sku_price decimal(18,2), sku_num int")
    assert {(r.user_level, r.amount and int(r.amount), r.orders) for r in S.user_level_revenue(sales).collect()} == {("1", 6, 1), (None, None, 1)}
    stored = spark.createDataFrame([("m", ["u1", "u2"]), ("m", ["u1"]), ("n", ["u1"])], "mid string, uids array<string>")
    assert {(r.uid, r.alerts, r.devices, r.orders, r.amount and int(r.amount)) for r in alerts.alert_account_orders(stored, orders).collect()} == {
        ("u1", 3, 2, 2, 5), ("u2", 1, 1, 0, None)}
