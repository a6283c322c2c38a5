"""Visits and overdue orders while the stream goes on, on events and entries made
up for the tests."""

from marketpulse.sources.tables import read_stream
from marketpulse.streaming import changelog_jobs, visit_jobs
from marketpulse.streaming.runner import run_to_end
from tests.helpers import binlog, entry, topic

MINUTE = 60_000


def _read(spark, rows, name, folder, start):
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/in.parquet")
    run_to_end(start(read_stream(spark, f"{folder}/in.parquet", name)))


def test_a_late_event_joins_two_visits(spark, scratch):
    event = lambda seq, minute, **more: (seq, 0, {"mid": "m", "ts": minute * MINUTE, **more})
    start = lambda s: visit_jobs.device_session_job(spark, s, scratch)
    visits = lambda: sorted((r.session_start.timestamp() / 60, r.session_end.timestamp() / 60, r.actions, r.accounts, r.items_viewed,
                             r.entry_page, r.exit_page) for r in visit_jobs.visit_table(spark, scratch).collect())
    click = {"evid": "clickItem", "itemid": "i"}
    # Exactly 30 minutes apart is one visit, also across a block's end at 120 minutes.
    _read(spark, topic(spark, [event(1, 95, uid="u", pgid="home"), event(2, 125, uid="u", **click), event(3, 170, uid="v", pgid="cart"),
                               (4, 0, "no event")]), "action_log", scratch, start)
    assert visits() == [(95, 125, 2, 1, 1, "home", None), (170, 170, 1, 1, 0, "cart", "cart")]
    late = [event(5, 150, uid=None, itemid="j"), event(6, 125, uid="u", **click)]  # the second is delivered again
    _read(spark, topic(spark, late), "action_log", scratch, start)
    assert visits() == [(95, 170, 4, 2, 1, "home", "cart")]


def test_an_order_is_overdue_until_a_payment_in_time_is_read(spark, scratch):
    def order(pos, event, at, **fields):
        return entry(pos, "order_info", event, [{"id": "a", "user_id": "u", "total_amount": "5", **fields}], execute_s=at)

    start = lambda s: changelog_jobs.order_timeout_job(spark, s, scratch)
    overdue = lambda: [(r.id, r.expire_at.timestamp(), r.paid_at and r.paid_at.timestamp())
                       for r in changelog_jobs.overdue_order_table(spark, scratch).collect()]
    _read(spark, binlog(spark, [order(1, "INSERT", 0, order_status="1001", expire_time="1970-01-01 00:01:00")]), "binlog_entries", scratch, start)
    assert overdue() == []
    # An entry of another table moves the time on.
    _read(spark, binlog(spark, [entry(9, "user_info", "INSERT", [{"id": "u"}], execute_s=61)]), "binlog_entries", scratch, start)
    assert overdue() == [("a", 60, None)]
    _read(spark, binlog(spark, [order(8, "UPDATE", 61, order_status="1002")]), "binlog_entries", scratch, start)
    assert overdue() == [("a", 60, 61)]
    _read(spark, binlog(spark, [order(7, "UPDATE", 60, order_status="1002")]), "binlog_entries", scratch, start)
    assert overdue() == []
