"""Streaming jobs equal their batch queries however the input is cut, across
restarts from the checkpoint, and replays of a batch change nothing."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from marketpulse.operators import alerts, changelog as C, sensors, text, topics
from marketpulse.operators import activity as A
from marketpulse.operators import sales as S
from marketpulse.plans.compare import diff, normalise
from marketpulse.sinks import keyed_table as K
from marketpulse.sources.tables import read_stream, read_table
from marketpulse.streaming import activity_jobs, alert_jobs, changelog_jobs, text_jobs
from marketpulse.streaming.runner import run_to_end
from tests.helpers import binlog, entry

PIECES = 4


def _cut(spark, df, order_col, folder, pieces=PIECES):
    """Write ``df`` as ``pieces`` files in ``order_col`` order."""
    if dict(df.dtypes)[order_col] == "timestamp":
        df = df.withColumn("_cut", F.unix_micros(order_col))
        paths = _cut(spark, df, "_cut", folder, pieces)
        return paths
    bounds = df.select(F.percentile_approx(order_col, [i / pieces for i in range(1, pieces)])).first()[0]
    edges = [None] + list(bounds) + [None]
    paths = []
    for i in range(pieces):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order_col) <= edges[i + 1])
        path = f"{folder}/part-{i:03d}"
        part.drop("_cut").coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _drive(spark, make_query, table, name, pieces_paths, inbox):
    """Feed the pieces one by one into ``inbox``; stop and restart the job
    after the first half."""
    import shutil
    os.makedirs(inbox, exist_ok=True)
    import time
    half = len(pieces_paths) // 2
    stamp = int(time.time()) - 1000
    for stage in (pieces_paths[:half], pieces_paths[half:]):
        for p in stage:
            for f in os.listdir(p):
                if f.endswith(".parquet"):
                    target = os.path.join(inbox, f"{os.path.basename(p)}-{f}")
                    shutil.copy(os.path.join(p, f), target)
                    # The file source takes new files in modification-time order.
                    stamp += 10
                    os.utime(target, (stamp, stamp))
        stream = read_stream(spark, inbox, table, max_files_per_trigger=1)
        queries = make_query(stream)
        run_to_end(*(queries if isinstance(queries, tuple) else (queries,)))


@pytest.fixture()
def odd(data_root):
    return f"{data_root}/odd"


def test_dau_job_equals_batch_across_cuts_and_restart(spark, odd, scratch):
    raw = read_table(spark, odd, "launch_log")
    pieces = _cut(spark, raw, "seq", f"{scratch}/pieces")
    out = f"{scratch}/out"
    _drive(spark, lambda s: activity_jobs.dau_job(spark, s, out, hourly=True), "launch_log", "dau",
           pieces, f"{scratch}/inbox")
    got = normalise(activity_jobs.dau_table(spark, out).collect())
    want = normalise(A.first_launch(topics.decode_launches(raw)).collect())
    assert got == want, diff(got, want)
    hourly = {(r.log_date, r.hour): r.dau for r in activity_jobs.dau_hourly_table(spark, out).collect()}
    batch_hourly = (A.first_launch(topics.decode_launches(raw))
                    .groupBy("log_date", "log_hour").count().collect())
    assert hourly == {(r.log_date, r.log_hour): r["count"] for r in batch_hourly}
    rejects = sorted(r.seq for r in K.read_keyed(spark, f"{out}/rejects",
                                                  "seq bigint, arrival_time timestamp, value string, "
                                                  "arrival_date date", ["seq"], ["arrival_time"]).collect())
    assert rejects == sorted(r.seq for r in topics.reject_messages(raw).collect())


def test_alert_job_equals_batch_across_cuts_and_restart(spark, odd, scratch):
    raw = read_table(spark, odd, "action_log")
    pieces = _cut(spark, raw, "seq", f"{scratch}/pieces")
    out = f"{scratch}/out"
    _drive(spark, lambda s: alert_jobs.coupon_alert_job(spark, s, out), "action_log", "alerts",
           pieces, f"{scratch}/inbox")
    got = normalise(alert_jobs.alert_table(spark, out).collect())
    want = normalise(alerts.coupon_alerts(topics.decode_actions(raw)).collect())
    assert got == want, diff(got, want)


def test_change_log_jobs_equal_batch_across_cuts_and_restart(spark, odd, scratch):
    raw = read_table(spark, odd, "binlog_entries")
    pieces = _cut(spark, raw.withColumn("_o", F.col("log_pos")), "_o", f"{scratch}/pieces")
    out_users, out_orders, out_fan = f"{scratch}/users", f"{scratch}/orders", f"{scratch}/fan"

    def start(stream):
        return (changelog_jobs.user_dimension_job(spark, stream.drop("_o"), out_users),
                changelog_jobs.gmv_order_job(spark, stream.drop("_o"), out_orders, hourly=True),
                changelog_jobs.cdc_fanout_job(spark, stream.drop("_o"), out_fan))

    for p in pieces:  # the stream reads the declared schema; drop the cut column
        df = spark.read.parquet(p).drop("_o")
        df.coalesce(1).write.mode("overwrite").parquet(p + "-clean")
    clean = [p + "-clean" for p in pieces]
    _drive(spark, lambda s: start(s.withColumn("_o", F.lit(0))), "binlog_entries", "x",
           clean, f"{scratch}/inbox")
    changes = C.row_changes(raw)
    assert normalise(changelog_jobs.user_table(spark, out_users).collect()) == \
        normalise(C.current_users(changes).collect())
    cols = changelog_jobs.ORDER_TABLE_COLUMNS
    assert normalise(changelog_jobs.order_table(spark, out_orders).collect()) == \
        normalise(C.decode_orders(changes).select(*cols).collect())
    fan = changelog_jobs.topic_table(spark, out_fan).select("log_file", "log_pos", "row_index", "topic", "value")
    assert normalise(fan.collect()) == normalise(
        C.fan_out(changes).select("log_file", "log_pos", "row_index", "topic", "value").collect())
    per_hour = (C.decode_orders(changes).where("create_date is not null").groupBy("create_date", "create_hour")
                .agg(F.count("*"), F.sum("total_amount").cast("decimal(28,2)")))
    assert normalise(changelog_jobs.gmv_hourly_table(spark, out_orders).collect()) == normalise(per_hour.collect())


def test_sensor_and_word_jobs_equal_batch_across_cuts(spark, odd, scratch):
    lines = read_table(spark, odd, "sensor_lines")
    pieces = _cut(spark, lines, "line_no", f"{scratch}/sp")
    out = f"{scratch}/sensor"
    _drive(spark, lambda s: text_jobs.sensor_max_job(spark, s, out), "sensor_lines", "x",
           pieces, f"{scratch}/sin")
    got = normalise(text_jobs.sensor_max_table(spark, out).collect())
    want = normalise(sensors.max_record(sensors.parse_readings(lines), latest_wins=True).collect())
    assert got == want, diff(got, want)

    words = read_table(spark, odd, "word_lines")
    wpieces = _cut(spark, words, "line_id", f"{scratch}/wp")
    wout, cout = f"{scratch}/words", f"{scratch}/counts"
    _drive(spark, lambda s: (text_jobs.running_word_count_job(spark, s, wout),
                             text_jobs.stream_word_count_job(spark, s, cout)),
           "word_lines", "x", wpieces, f"{scratch}/win")
    toks = text.tokens(words)
    assert normalise(text_jobs.running_word_table(spark, wout).collect()) == \
        normalise(text.running_word_count(toks).collect())
    assert normalise(text_jobs.word_count_table(spark, cout).collect()) == \
        normalise(text.word_count(toks).collect())


@pytest.mark.parametrize("users_first", [True, False])
def test_sale_detail_job_equals_batch_pairs_across_cuts_and_restart(spark, odd, scratch, users_first):
    raw = read_table(spark, odd, "binlog_entries")
    pieces = _cut(spark, raw, "execute_time", f"{scratch}/pieces")
    users_out, out = f"{scratch}/users", f"{scratch}/sales"
    users = lambda: run_to_end(changelog_jobs.user_dimension_job(
        spark, read_stream(spark, f"{odd}/binlog_entries.parquet", "binlog_entries"), users_out))
    if users_first:
        users()
    _drive(spark, lambda s: changelog_jobs.sale_detail_job(spark, s, s, out), "binlog_entries", "x", pieces, f"{scratch}/inbox")
    table = lambda: normalise(changelog_jobs.sale_table(spark, out, users_out, "2024-03-10").collect())
    if not users_first:
        assert all(dict(zip(S.SALE_DETAIL_COLUMNS, r))["user_level"] is None for r in table())
        users()
    changes = C.row_changes(raw)
    want = normalise(S.sale_details(C.decode_orders(changes), C.decode_details(changes), C.user_versions(changes),
                                    "2024-03-10", within="20 seconds").collect())
    assert table() == want, diff(table(), want)


def test_a_pair_is_withdrawn_when_its_order_is_captured_again(spark, scratch):
    order = {"id": "1", "user_id": "7", "create_time": "2024-03-01 00:00:00"}
    line = lambda id: {"id": id, "order_id": "1", "sku_name": "mug"}
    first = [entry(1, "order_info", "INSERT", [order], 0), entry(2, "order_detail", "INSERT", [line("a"), line("b")], 1)]
    again = [entry(3, "order_info", "INSERT", [order], 50), entry(4, "order_detail", "INSERT", [line("b")], 60)]
    paths = []
    for i, entries in enumerate((first, again)):
        paths.append(f"{scratch}/piece{i}")
        binlog(spark, entries).coalesce(1).write.parquet(paths[-1])
    _drive(spark, lambda s: changelog_jobs.sale_detail_job(spark, s, s, f"{scratch}/out"), "binlog_entries", "x", paths, f"{scratch}/inbox")
    rows = changelog_jobs.sale_table(spark, f"{scratch}/out", f"{scratch}/none", "2024-03-10").collect()
    assert [r.order_detail_id for r in rows] == ["b"]  # "a" now lies 49 seconds from its order


def test_backfill_overwrites_only_its_days(spark, odd, scratch):
    raw = read_table(spark, odd, "launch_log")
    out = f"{scratch}/out"
    run_to_end(activity_jobs.dau_job(spark, read_stream(spark, f"{odd}/launch_log.parquet", "launch_log"), out))
    table = f"{out}/dau"
    outside = sorted(glob.glob(f"{table}/log_date=2024-02-21/*/*/*"))
    before = [os.path.getmtime(f) for f in outside]
    stale = spark.createDataFrame([("gone", "2024-02-29", 1, 1)], "mid string, log_date string, ts bigint, seq bigint")
    K.append(stale.withColumn("log_date", F.to_date("log_date")), table, ["log_date"], "query=old/batch=0")
    activity_jobs.dau_backfill(raw, "2024-02-28", "2024-03-01", table)
    assert outside and [os.path.getmtime(f) for f in outside] == before
    got = normalise(activity_jobs.dau_table(spark, out).collect())
    want = normalise(A.first_launch(topics.decode_launches(raw)).collect())
    assert got == want, diff(got, want)
