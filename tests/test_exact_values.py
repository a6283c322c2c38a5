"""Texts at the edge of what parses. All values are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from marketpulse.functions import text_values as V
from marketpulse.functions.changelog import after_json
from marketpulse.operators import activity, changelog, sensors, text, topics
from tests.helpers import binlog, entry, topic


def test_text_after_a_message_or_a_line_end_in_a_number_is_rejected(spark):
    good = {"mid": "m", "ts": "12"}
    raw = topic(spark, [(1, 0, good), (2, 0, json.dumps(good) + " junk"), (3, 0, json.dumps(good) * 2),
                        (4, 0, {"mid": "m", "ts": "12\n"}), (5, 0, json.dumps(good) + "] junk"), (6, 0, None)])
    assert [r.seq for r in topics.decode_launches(raw).collect()] == [1]
    assert sorted(r.seq for r in topics.reject_messages(raw).collect()) == [2, 3, 4, 5, 6]


def test_sensor_lines_with_a_line_end_do_not_parse(spark):
    lines = spark.createDataFrame([(1, "ws_1,1,5"), (2, "ws_1,1,5\r"), (3, "ws_1,1,5\n"), (4, " ws_1 , 1 , -5 ")], "line_no long, value string")
    assert [r.line_no for r in sensors.parse_readings(lines).orderBy("line_no").collect()] == [1, 4]


def test_amounts_with_a_line_end_are_null(spark):
    row = spark.range(1).select(V.money(F.lit("12.5")).alias("a"), V.money(F.lit("12.5\n")).alias("b")).first()
    assert (str(row.a), row.b) == ("12.50", None)


def test_only_spaces_at_the_end_of_a_line_are_dropped(spark):
    lines = spark.createDataFrame([(1, "a b  \r"), (2, "a  "), (3, "   "), (4, "")], "line_id long, value string")
    got = [(r.line_id, r.word) for r in text.tokens(lines).orderBy("line_id", "pos").collect()]
    assert got == [(1, "a"), (1, "b"), (1, ""), (1, "\r"), (2, "a"), (4, "")]


@pytest.mark.parametrize("value", ["x y", "\u0085", "[a]", '"', "", None])
def test_after_images_are_valid_json(spark, value):
    rows = spark.createDataFrame([([("n", value)],)], "after array<struct<name: string, value: string>>")
    assert json.loads(rows.select(after_json(F.col("after"))).first()[0]) == {"n": value}


def test_estimates_are_exact_for_few_devices(spark):
    rows = spark.createDataFrame([("d", "03", f"m{i % 11}") for i in range(40)], "log_date string, log_hour string, mid string")
    assert activity.approx_hourly_actives(rows).first().approx_active == pytest.approx(11, abs=0.01)
    assert activity.approx_dau_by_day(rows).first().approx_dau == pytest.approx(11, abs=0.01)


def test_routes_count_rows_of_entries_delivered_once(spark):
    two = entry(1, "order_info", "INSERT", [{"id": "1"}, {"id": "2"}])
    got = changelog.route_summary(binlog(spark, [two, two, entry(2, "cart_info", "UPDATE", [{"id": "3"}])]))
    assert sorted((r.table_name, r.rows) for r in got.collect()) == [("cart_info", 1), ("order_info", 2)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "rows#" not in "".join(line for line in plan.split("\n") if "Exchange" in line)
