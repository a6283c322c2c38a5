"""Orders, order lines and buyers: joins, the sale-detail wide table and revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.text_values import utc_date_of_ms, utc_instant
from marketpulse.operators.activity import as_date

SALE_DETAIL_COLUMNS = ("order_detail_id", "order_id", "order_status", "create_time", "user_id",
                       "sku_id", "user_gender", "user_age", "user_level", "sku_price",
                       "sku_name", "dt")


def order_detail_full_join(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Every order with its lines, plus orders without lines and lines without
    an order (``match_state`` matched / order_only / detail_only)."""
    o = orders.select(F.col("id").alias("_oid"))
    d = details.select(F.col("id").alias("order_detail_id"), F.col("order_id").alias("_doid"))
    joined = o.join(d, o["_oid"] == d["_doid"], "full_outer")
    state = (F.when(F.col("_oid").isNotNull() & F.col("order_detail_id").isNotNull(), "matched")
             .when(F.col("_oid").isNotNull(), "order_only")
             .otherwise("detail_only"))
    return joined.select(F.coalesce("_oid", "_doid").alias("order_id"), "order_detail_id",
                         state.alias("match_state"))


def _pairs(orders: DataFrame, details: DataFrame, order_cols: list[str]) -> DataFrame:
    o = orders.select(F.col("id").alias("order_id"),
                      F.col("arrival_time").alias("order_arrival"), *order_cols)
    d = details.select(F.col("id").alias("order_detail_id"), "order_id", "sku_id", "sku_name",
                       "order_price", "sku_num", F.col("arrival_time").alias("detail_arrival"))
    return d.join(o, "order_id")


def interval_join(orders: DataFrame, details: DataFrame, within: str = "20 seconds") -> DataFrame:
    """Order/line pairs whose capture times lie at most ``within`` apart
    (inclusive), whichever came first. Each pair once."""
    span = F.expr(f"INTERVAL {within}")
    o = orders.select(F.col("id").alias("order_id"), F.col("arrival_time").alias("order_arrival"))
    d = details.select(F.col("id").alias("order_detail_id"), F.col("order_id").alias("_doid"),
                       F.col("arrival_time").alias("detail_arrival"))
    cond = ((o["order_id"] == d["_doid"])
            & (d["detail_arrival"] >= o["order_arrival"] - span)
            & (d["detail_arrival"] <= o["order_arrival"] + span))
    return o.join(d, cond).select("order_id", "order_detail_id", "order_arrival", "detail_arrival")


def gap_ms(a: Column, b: Column) -> Column:
    """``b - a`` in milliseconds."""
    return F.unix_millis(b) - F.unix_millis(a)


def late_order_lines(orders: DataFrame, details: DataFrame, within: str = "20 seconds") -> DataFrame:
    """Lines whose order was captured more than ``within`` away from them."""
    limit_ms = F.unix_millis(utc_instant("1970-01-01 00:00:00") + F.expr(f"INTERVAL {within}"))
    pairs = _pairs(orders, details, ["create_date"])
    gap = gap_ms(F.col("order_arrival"), F.col("detail_arrival"))
    return (pairs.withColumn("gap_ms", gap).where(F.abs("gap_ms") > limit_ms)
            .select("order_detail_id", "order_id", F.col("create_date").alias("dt"), "gap_ms"))


def sale_detail_gaps(orders: DataFrame, details: DataFrame, within: str = "20 seconds") -> DataFrame:
    """Per capture day, the lines that the continuous sale-detail table lacks:
    their order came more than ``within`` before or after them, or never
    (``no_order_lines``). The others can be restated from the log."""
    span = F.expr(f"INTERVAL {within}")
    o = orders.select(F.col("id").alias("order_id"), F.col("arrival_time").alias("order_arrival"))
    lines = details.select("order_id", "arrival_time").join(o, "order_id", "left")
    no_order = F.col("order_arrival").isNull()
    near = F.col("arrival_time").between(F.col("order_arrival") - span, F.col("order_arrival") + span)
    return (lines.where(no_order | ~near)
            .groupBy(utc_date_of_ms(F.unix_millis("arrival_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("missing_lines"), F.count_if(no_order).alias("no_order_lines")))


def user_age(birthday: Column, as_of) -> Column:
    """Whole 365-day periods from ``birthday`` to ``as_of`` (leap days ignored,
    floored, negative before birth); NULL without a birthday."""
    days = F.datediff(as_date(as_of), birthday)
    return ((days - F.pmod(days, F.lit(365))) / F.lit(365)).cast("int")


def users_with_age(users: DataFrame, as_of) -> DataFrame:
    """``(id, birthday, user_age)`` of each current user."""
    return users.select("id", "birthday", user_age(F.col("birthday"), as_of).alias("user_age"))


def version_intervals(versions: DataFrame) -> DataFrame:
    """Each user version with the capture-time interval ``[valid_from, valid_to)``
    in which it is the latest one; ``valid_to`` is NULL for the current one."""
    order = Window.partitionBy("id").orderBy("log_file", "log_pos", "row_index")
    return versions.select(
        "id", "user_level", "birthday", "gender",
        F.col("execute_time").alias("valid_from"),
        F.lead("execute_time").over(order).alias("valid_to"))


def enrich_pairs(pairs: DataFrame, versions: DataFrame, as_of,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Sale-detail rows from order/line pairs plus the buyer as of the pair's
    later capture time (``keep`` columns of ``pairs`` are carried along).

    The buyer lookup is an as-of join written as an equi-join on the user id
    plus a range predicate over version intervals: each line meets exactly one
    version, so nothing fans out however many orders a user has.
    """
    pairs = pairs.withColumn("_at", F.greatest("order_arrival", "detail_arrival"))
    iv = version_intervals(versions).alias("u")
    cond = ((F.col("user_id") == F.col("u.id")) & (F.col("u.valid_from") <= F.col("_at"))
            & (F.col("u.valid_to").isNull() | (F.col("_at") < F.col("u.valid_to"))))
    joined = pairs.join(iv, cond, "left")
    return joined.select(
        "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
        F.col("u.gender").alias("user_gender"),
        user_age(F.col("u.birthday"), as_of).alias("user_age"),
        F.col("u.user_level").alias("user_level"),
        F.col("order_price").alias("sku_price"), "sku_name", F.col("create_date").alias("dt"),
        *keep)


def sale_details(orders: DataFrame, details: DataFrame, versions: DataFrame, as_of,
                 within: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """The sale-detail wide table: each line with its order's fields and the
    buyer's gender, age and level as of the pair's later capture time. With
    ``within`` only pairs captured at most that far apart are kept; ``keep``
    adds columns of the line."""
    pairs = _pairs(orders, details, ["order_status", "create_time", "user_id", "create_date"])
    if within is not None:
        span = F.expr(f"INTERVAL {within}")
        pairs = pairs.where(F.col("detail_arrival").between(F.col("order_arrival") - span,
                                                            F.col("order_arrival") + span))
    return enrich_pairs(pairs, versions, as_of, keep)


def search_sales(sales: DataFrame, day, keyword: str) -> DataFrame:
    """Sale rows of ``day`` whose product name contains every space-separated
    term of ``keyword``, ignoring case; an empty keyword matches all."""
    rows = sales.where(F.col("dt") == as_date(day))
    for term in [t for t in (keyword or "").split(" ") if t]:
        # Both sides lower-cased by the same (Spark) rule.
        rows = rows.where(F.lower(F.col("sku_name")).contains(F.lower(F.lit(term))))
    return rows.select(*SALE_DETAIL_COLUMNS)


def sale_page(hits: DataFrame, page: int, size: int) -> DataFrame:
    """Hits ``(page-1)*size+1 .. page*size`` in ``order_detail_id`` order, each
    with its position ``rn`` and ``total`` hits.

    The page is a bounded top-k (``TakeOrderedAndProject``); the total is a
    scalar subquery, so neither side is joined against the other.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size must be at least 1")
    offset = (page - 1) * size
    total = hits.select(F.count(F.lit(1))).scalar()
    top = (hits.select("order_detail_id", "sku_name", "user_id", "sku_price")
           .orderBy("order_detail_id").offset(offset).limit(size))
    # The page holds at most ``size`` rows, so numbering it in one task is bounded.
    rn = F.row_number().over(Window.orderBy("order_detail_id")) + F.lit(offset)
    return top.select("order_detail_id", "sku_name", "user_id", "sku_price",
                      rn.cast("bigint").alias("rn"), total.alias("total"))


def _shares(labelled: DataFrame, label: str) -> DataFrame:
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # At most four labels, so the total over the grouped rows is a tiny window.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(label, "n", (F.lit(100.0) * F.col("n") / total).alias("pct"))


def age_band(age: Column) -> Column:
    return (F.when(age.isNull(), "unknown").when(age < 20, "<20")
            .when(age < 30, "20..29").otherwise(">=30"))


def age_shares(hits: DataFrame) -> DataFrame:
    """Hits per buyer age band and their percentage."""
    return _shares(hits.select(age_band(F.col("user_age")).alias("band")), "band")


def gender_shares(hits: DataFrame) -> DataFrame:
    """Hits per buyer gender (M, F, unknown) and their percentage."""
    g = F.when(F.col("user_gender").isin("M", "F"), F.col("user_gender")).otherwise("unknown")
    return _shares(hits.select(g.alias("gender")), "gender")


def gmv_total(orders: DataFrame, day) -> DataFrame:
    """Sum of order amounts created on ``day`` over all statuses (NULL if none)."""
    return (orders.where(F.col("create_date") == as_date(day))
            .agg(F.sum("total_amount").cast("decimal(28,2)").alias("amount")))


def gmv_hourly(orders: DataFrame, day) -> DataFrame:
    """Order amount created on ``day`` per creation hour, as a double."""
    return (orders.where(F.col("create_date") == as_date(day))
            .groupBy(F.col("create_hour").alias("hour"))
            .agg(F.sum("total_amount").cast("double").alias("amount")))


def province_sales(orders: DataFrame, provinces: DataFrame, day) -> DataFrame:
    """Order count and amount per province on ``day``, with the province name.

    The province table is a fixed reference list (34 rows), far below the size
    up to which Spark broadcasts a table by itself.
    """
    pid = F.when(F.col("province_id").rlike(r"^[0-9]+\z"), F.col("province_id").try_cast("int"))
    per = (orders.where(F.col("create_date") == as_date(day))
           .groupBy(pid.alias("province_id"))
           .agg(F.count(F.lit(1)).alias("orders"),
                F.sum("total_amount").cast("decimal(28,2)").alias("amount")))
    names = provinces.select("province_id", "province_name")
    return (per.join(names, "province_id", "left")
            .select("province_id", "province_name", "orders", "amount"))


def user_sku_daily(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Per buyer, product and day: quantity, distinct orders and amount."""
    pairs = _pairs(orders, details, ["user_id", "create_date"])
    return (pairs.groupBy("user_id", "sku_id", F.col("create_date").alias("dt"))
            .agg(F.sum("sku_num").cast("bigint").alias("sku_num"),
                 F.count_distinct("order_id").alias("order_count"),
                 F.sum(F.col("order_price") * F.col("sku_num")).cast("decimal(38,2)")
                 .alias("order_amount")))


def user_level_revenue(sales: DataFrame) -> DataFrame:
    """Amount and distinct orders per day and buyer level, from sale-detail rows
    with their ``sku_num``. The level is the buyer's at the time of the sale;
    unknown buyers and orders without a day form groups of their own."""
    return (sales.groupBy("dt", "user_level")
            .agg(F.sum(F.col("sku_price") * F.col("sku_num")).cast("decimal(38,2)").alias("amount"),
                 F.count_distinct("order_id").alias("orders")))


def region_sales(orders: DataFrame, provinces: DataFrame, day) -> DataFrame:
    """Order count and amount per sales region on ``day``: provinces rolled up
    through the province table; orders of unknown provinces form a NULL region."""
    per_province = province_sales(orders, provinces, day)
    regions = provinces.select("province_id", "region_id", "region_name")
    return (per_province.join(regions, "province_id", "left")
            .groupBy("region_id", "region_name")
            .agg(F.sum("orders").alias("orders"),
                 F.sum("amount").cast("decimal(28,2)").alias("amount")))


def bought_together(details: DataFrame, n: int = 10) -> DataFrame:
    """For each product the ``n`` products most often bought in the same order,
    and in how many per cent of its own orders. Products are paired within an
    order, so the work follows the length of orders, not their number."""
    held = details.where("order_id is not null and sku_id is not null").select("order_id", "sku_id").distinct()
    total = held.groupBy("sku_id").agg(F.count(F.lit(1)).alias("total"))
    both = (held.join(held.select("order_id", F.col("sku_id").alias("also_sku_id")), "order_id")
            .where("sku_id != also_sku_id").groupBy("sku_id", "also_sku_id").agg(F.count(F.lit(1)).alias("orders")))
    order = Window.partitionBy("sku_id").orderBy(F.col("orders").desc(), "also_sku_id")
    return (both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).join(total, "sku_id")
            .select("sku_id", "rank", "also_sku_id", "orders", (100.0 * F.col("orders") / F.col("total")).alias("pct")))
