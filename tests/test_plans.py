"""Properties of the plans and results: pushdown, JVM-only evaluation,
estimate accuracy, and totals that agree."""

import pytest
from pyspark.sql import functions as F

from marketpulse.operators import alerts
from marketpulse.plans import activity as PA
from marketpulse.plans import actions as PX
from marketpulse.plans import commerce as PC
from marketpulse.plans import streams_batch as PS


def plan_text(df):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_change_log_filters_reach_the_scan(spark, sf):
    plan = plan_text(PC.order_decode(spark, sf))
    assert "PushedFilters" in plan and "EqualTo(entry_type,ROWDATA)" in plan
    assert "EqualTo(database,shop_db)" in plan


def test_scan_reads_only_needed_columns(spark, sf):
    plan = plan_text(PS.page_views(spark, sf))
    assert "ReadSchema: struct<behavior:string>" in plan


@pytest.mark.parametrize("query", [PA.first_launch, PX.coupon_alerts, PC.sale_detail_backfill,
                                   PS.sensor_running_sum, PS.running_word_count, PC.cdc_fanout])
def test_no_python_evaluation(spark, sf, query):
    plan = plan_text(query(spark, sf))
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_per_task_mapping_uses_arrow_batches(spark, sf):
    assert "MapInPandas" in plan_text(PS.sensor_level_bands(spark, sf))


def test_province_table_is_broadcast(spark, sf):
    assert "BroadcastHashJoin" in plan_text(PC.province_sales(spark, sf)) or \
        "BroadcastExchange" in plan_text(PC.province_sales(spark, sf))


def test_first_launch_limits_each_group_before_the_shuffle(spark, sf):
    plan = plan_text(PA.first_launch(spark, sf))
    assert "WindowGroupLimit" in plan


def test_estimates_within_five_percent(spark, sf):
    launches = PA.launches(spark, sf)
    exact = launches.groupBy("log_date").agg(F.count_distinct("mid").alias("n"))
    est = PA.approx_dau_by_day(spark, sf).join(exact, "log_date", "full_outer").collect()
    assert est and all(r.n is not None and r.approx_dau is not None for r in est)
    assert all(abs(r.approx_dau - r.n) <= 0.05 * r.n for r in est)
    exact_h = launches.groupBy("log_date", "log_hour").agg(F.count_distinct("mid").alias("n"))
    est_h = PA.approx_hourly_actives(spark, sf).join(exact_h, ["log_date", "log_hour"], "full_outer").collect()
    assert all(r.n is not None and abs(r.approx_active - r.n) <= 0.05 * r.n for r in est_h)


def test_hours_sum_to_totals(spark, sf):
    for day in ("2024-02-25", "2024-03-01"):
        total = PA.dau_total(spark, sf, day).collect()[0].dau
        hours = sum(r.dau for r in PA.dau_hourly(spark, sf, day).collect())
        assert total == hours
        amount = PC.gmv_total(spark, sf, day).collect()[0].amount
        hourly = sum(r.amount or 0 for r in PC.gmv_hourly(spark, sf, day).collect())
        assert abs(float(amount or 0) - hourly) < 0.01


def test_new_devices_sum_to_distinct_devices(spark, sf):
    launches = PA.launches(spark, sf)
    total = sum(r.new_mid for r in PA.new_devices(spark, sf).collect())
    assert total == launches.select("mid").distinct().count()


def test_running_max_never_falls(spark, sf):
    rows = PS.sensor_running_max(spark, sf).orderBy("id", "line_no").collect()
    last = {}
    for r in rows:
        assert r.max_vc >= last.get(r.id, r.max_vc)
        last[r.id] = r.max_vc


def test_windows_are_made_after_the_last_shuffle(spark, sf):
    """Panes are dealt out once; only then do they become windows."""
    above = plan_text(PX.device_window_behaviour(spark, sf)).split("Exchange")[0]
    assert "Generate explode(side" in above
    below = plan_text(PX.device_window_behaviour(spark, sf)).split("Exchange", 1)[1]
    assert "sequence(" not in below


def test_windows_are_not_grouped_or_sorted(spark, sf):
    """There are up to 60 windows per action; each is complete when it is made."""
    after = plan_text(PX.device_window_behaviour(spark, sf)).split("Generate explode(")[0]
    assert not any(step in after for step in ("Aggregate", "Sort", "Window [", "Join"))


def test_busy_devices_are_dealt_out_by_time_with_few_copies(spark, sf):
    actions = PX.actions(spark, sf).select("mid", alerts._pane().alias("pane"))
    dealt = alerts.by_time_chunk(actions)
    assert dealt.count() < 1.1 * actions.count()
    assert dealt.where("mid = 'mid_7'").select("chunk").distinct().count() > 20
