"""The search table answers like a search through all sales, after every change."""

import pytest

from marketpulse.operators import sales as S
from marketpulse.plans.compare import normalise
from marketpulse.sinks import search_index as I

SCHEMA = "order_detail_id string, sku_name string, user_id string, sku_price decimal(18,2), dt date"
KEYWORDS = ["mug", "MUG red", "é", "g r", "ab", "abab", "", "  ", "%", "none"]


def _sales(spark, rows):
    import datetime
    import decimal
    day = lambda d: d and datetime.date(2024, 3, d)
    return spark.createDataFrame([(i, name, "7", decimal.Decimal(price), day(d)) for i, name, price, d in rows], SCHEMA)


def _plain(rows, keyword):
    terms = [t.lower() for t in keyword.split(" ") if t]
    return [r for r in rows if all(r[1] is not None and t in r[1].lower() for t in terms)]


def _hits(spark, path, day=None):
    return {(r.keyword, r.order_detail_id, r.sku_name, int(r.sku_price), r.dt and r.dt.day)
            for r in I.search(spark, path, KEYWORDS, day).collect()}


def test_searches_follow_added_and_changed_sales(spark, scratch):
    first = [("1", "Red mug", 5, 1), ("2", " MUG  blue", 5, 1), ("3", None, 5, 1), ("4", "Café É", 5, None),
             ("5", "ab ba", 5, 2), ("6", "ababab", 5, 2), ("7", "100% mug red", 5, 2), ("8", "", 5, 2)]
    # 1 gets another name and day, 2 another price, 3 a name; 5 comes again unchanged.
    second = [("1", "Red jug", 5, 3), ("2", " MUG  blue", 6, 1), ("3", "mug", 5, 1), ("5", "ab ba", 5, 2), ("9", "mug", 1, 1)]
    I.add_sales(spark, _sales(spark, first), scratch, "query=q/batch=0")
    assert _hits(spark, scratch) == {(k, *r) for k in KEYWORDS for r in _plain(first, k)}
    now = list(({r[0]: r for r in first} | {r[0]: r for r in second}).values())
    for _ in range(2):  # the second time as after a stop before the batch was noted as done
        I.add_sales(spark, _sales(spark, second), scratch, "query=q/batch=1")
        assert _hits(spark, scratch) == {(k, *r) for k in KEYWORDS for r in _plain(now, k)}
    assert _hits(spark, scratch, "2024-03-01") == {(k, *r) for k in KEYWORDS for r in _plain(now, k) if r[3] == 1}


def test_pages_equal_those_of_the_sorted_hits(spark, scratch):
    rows = [(str(i * 37), "mug" if i % 3 else "jug", i, 1 + i % 2) for i in range(400)]
    sales = _sales(spark, rows)
    I.add_sales(spark, sales, scratch, "query=q/batch=0")
    day = sales.where("dt = date'2024-03-01'")
    for keyword, page, size in [("mug", 1, 10), ("mug", 7, 10), ("MUG", 14, 10), ("", 3, 50), ("mug", 15, 10), ("none", 1, 5)]:
        hits = day.where("sku_name = 'mug'") if keyword.lower() == "mug" else day.where("false") if keyword else day
        got = I.search_page(spark, scratch, "2024-03-01", keyword, page, size, id_chars=2)
        assert normalise(got.collect()) == normalise(S.sale_page(hits, page, size).collect()), (keyword, page)
    with pytest.raises(ValueError):
        I.search_page(spark, scratch, "2024-03-01", "mug", 0, 10)


def test_a_search_opens_only_the_folders_of_matching_names(spark, scratch):
    rows = [(str(i), f"product {i:03d}", 1, 1) for i in range(200)]
    I.add_sales(spark, _sales(spark, rows), scratch, "query=q/batch=0")
    hits = I.search(spark, scratch, ["product 017"], "2024-03-01")
    assert [r.order_detail_id for r in hits.collect()] == ["17"]
    plan = hits._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "/rows" in line)
    filters = scan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "dt" in filters and "part" in filters
