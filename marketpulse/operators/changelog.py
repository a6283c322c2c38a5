"""The shop database's captured change log: unnesting, routing and decoding.

Entries delivered twice share ``(log_file, log_pos)`` and count once. Entry
order is ``log_file`` as text, then ``log_pos``; within an entry, row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.changelog import after_field, after_json
from marketpulse.functions import text_values as V

SUBSCRIBED_DATABASE = "shop_db"
ROW_EVENTS = ("INSERT", "UPDATE", "DELETE")

# Topic names of the fan-out.
TOPIC_ORDER_INFO = "TOPIC_ORDER_INFO"
TOPIC_ORDER_DETAIL = "TOPIC_ORDER_DETAIL"
TOPIC_USER_INFO = "TOPIC_USER_INFO"

ORDER_FIELDS = ("id", "province_id", "consignee", "order_comment", "consignee_tel",
                "order_status", "payment_way", "user_id", "img_url", "total_amount",
                "expire_time", "delivery_address", "create_time", "operate_time",
                "tracking_no", "parent_order_id", "out_trade_no", "trade_body")
DETAIL_FIELDS = ("id", "order_id", "sku_name", "sku_id", "order_price", "img_url", "sku_num")
USER_FIELDS = ("id", "login_name", "user_level", "birthday", "gender")

# Values of order_status.
ORDER_PAID, ORDER_CANCELLED = "1002", "1003"

ENTRY_ORDER = ("log_file", "log_pos", "row_index")


def row_entries(database: str = SUBSCRIBED_DATABASE, events: tuple[str, ...] = ROW_EVENTS) -> Column:
    """Whether an entry holds changed rows of ``database``."""
    return ((F.col("entry_type") == "ROWDATA") & (F.col("database") == database)
            & F.col("event_type").isin(*events) & F.col("rows").isNotNull())


def row_changes(entries: DataFrame, database: str = SUBSCRIBED_DATABASE,
                tables: tuple[str, ...] | None = None,
                events: tuple[str, ...] = ROW_EVENTS, dedupe: bool = True) -> DataFrame:
    """One row per changed row of ``database``: entry position, ``row_index``,
    ``execute_time``, ``table_name``, ``event_type`` and ``after``.

    The entry filters are plain column predicates, so they reach the Parquet
    scan; redelivered entries collapse before the rows are unnested.
    """
    cond = row_entries(database, events)
    if tables is not None:
        cond = cond & F.col("table_name").isin(*tables)
    picked = entries.where(cond).select("log_file", "log_pos", "execute_time",
                                        "table_name", "event_type", "rows")
    if dedupe:
        picked = picked.dropDuplicates(["log_file", "log_pos"])
    return picked.select("log_file", "log_pos", "execute_time", "table_name", "event_type",
                         F.posexplode("rows").alias("row_index", "_row")).select(
        "log_file", "log_pos", F.col("row_index").cast("int").alias("row_index"),
        "execute_time", "table_name", "event_type", F.col("_row.after").alias("after"))


def topic_of(table: Column, event: Column) -> Column:
    """Routing rule: order and detail inserts, user inserts and updates;
    anything else has no topic (dropped)."""
    return (F.when((table == "order_info") & (event == "INSERT"), F.lit(TOPIC_ORDER_INFO))
            .when((table == "order_detail") & (event == "INSERT"), F.lit(TOPIC_ORDER_DETAIL))
            .when((table == "user_info") & event.isin("INSERT", "UPDATE"), F.lit(TOPIC_USER_INFO)))


def route_summary(entries: DataFrame) -> DataFrame:
    """Changed rows per (table, change kind) and the topic they go to. Only the
    number of rows of each entry is shuffled, not the rows."""
    once = (entries.where(row_entries()).select("log_file", "log_pos", "table_name", "event_type", F.size("rows").alias("n"))
            .dropDuplicates(["log_file", "log_pos"]))
    return (once.where("n > 0").groupBy("table_name", "event_type")
            .agg(F.sum("n").alias("rows"))
            .select("table_name", "event_type",
                    topic_of(F.col("table_name"), F.col("event_type")).alias("topic"), "rows"))


def fan_out(changes: DataFrame, extra: tuple = ()) -> DataFrame:
    """Routed rows as ``(log_file, log_pos, row_index, topic, key, value)``:
    ``value`` is the after-image as a JSON object and ``key`` the row's id,
    which keeps each id's changes in one topic partition, in order."""
    routed = changes.withColumn("topic", topic_of(F.col("table_name"), F.col("event_type")))
    return (routed.where(F.col("topic").isNotNull())
            .select("log_file", "log_pos", "row_index", "topic",
                    after_field(F.col("after"), "id").alias("key"),
                    after_json(F.col("after")).alias("value"), *extra))


def _fields(changes: DataFrame, names: tuple[str, ...]) -> DataFrame:
    cols = [after_field(F.col("after"), n).alias(n) for n in names]
    return changes.select(*ENTRY_ORDER, "execute_time", *cols)


def latest_per_id(rows: DataFrame) -> DataFrame:
    """Keep each id's row from the latest entry (and the last row within it)."""
    latest = Window.partitionBy("id").orderBy(*[F.col(c).desc() for c in ENTRY_ORDER])
    return (rows.where(F.col("id").isNotNull())
            .withColumn("_rn", F.row_number().over(latest))
            .where(F.col("_rn") == 1).drop("_rn"))


def order_rows(changes: DataFrame) -> DataFrame:
    """Typed order rows of every captured order insert (not yet one per id)."""
    inserts = changes.where((F.col("table_name") == "order_info") & (F.col("event_type") == "INSERT"))
    rows = _fields(inserts, ORDER_FIELDS)
    created = V.strict_datetime(F.col("create_time"))
    return (rows.withColumn("total_amount", V.money(F.col("total_amount")))
            .withColumn("create_date", F.to_date(created))
            .withColumn("create_hour", F.when(created.isNotNull(), F.substring("create_time", 12, 2)))
            .withColumn("arrival_time", F.col("execute_time")))


def decode_orders(changes: DataFrame) -> DataFrame:
    """One typed order per id, from its latest insert."""
    return latest_per_id(order_rows(changes)).select(
        *ORDER_FIELDS, "create_date", "create_hour", "arrival_time")


def detail_rows(changes: DataFrame) -> DataFrame:
    """Typed order-line rows of every captured order-line insert."""
    inserts = changes.where((F.col("table_name") == "order_detail") & (F.col("event_type") == "INSERT"))
    return (_fields(inserts, DETAIL_FIELDS)
            .withColumn("order_price", V.money(F.col("order_price")))
            .withColumn("sku_num", V.integer(F.col("sku_num")))
            .withColumn("arrival_time", F.col("execute_time")))


def decode_details(changes: DataFrame) -> DataFrame:
    """One typed order line per id, from its latest insert."""
    return latest_per_id(detail_rows(changes)).select(*DETAIL_FIELDS, "arrival_time")


def user_versions(changes: DataFrame) -> DataFrame:
    """Every captured user insert or update, typed, with its entry position."""
    rows = changes.where((F.col("table_name") == "user_info")
                         & F.col("event_type").isin("INSERT", "UPDATE"))
    return (_fields(rows, USER_FIELDS)
            .where(F.col("id").isNotNull())
            .withColumn("birthday", V.strict_date(F.col("birthday"))))


def current_users(changes: DataFrame) -> DataFrame:
    """The user dimension: the latest record per user id."""
    return latest_per_id(user_versions(changes)).select(*USER_FIELDS)


def order_marks(changes: DataFrame) -> DataFrame:
    """What each captured order row says about its order's life: its fields, and
    the time if it is a payment or a cancellation, each with the log position.
    :func:`merge_order_marks` folds them, in any order and in any portions."""
    rows = changes.where((F.col("table_name") == "order_info") & F.col("event_type").isin("INSERT", "UPDATE"))
    at = F.struct(*ENTRY_ORDER, F.col("execute_time").alias("at"))
    return (_fields(rows, ("id", "user_id", "order_status", "total_amount")).where(F.col("id").isNotNull())
            .select("id", F.struct(*ENTRY_ORDER, "user_id", "order_status",
                                   V.money(F.col("total_amount")).alias("total_amount")).alias("last"),
                    at.alias("first"),
                    F.when(F.col("order_status") == ORDER_PAID, at).alias("paid"),
                    F.when(F.col("order_status") == ORDER_CANCELLED, at).alias("cancelled")))


def merge_order_marks(marks: DataFrame) -> DataFrame:
    """One row of marks per order: the last fields, the first time of each kind."""
    return marks.groupBy("id").agg(F.max("last").alias("last"), *[F.min(c).alias(c) for c in ("first", "paid", "cancelled")])


def order_lifecycle(marks: DataFrame) -> DataFrame:
    """Each order's current status and when it was first seen, paid and cancelled."""
    return merge_order_marks(marks).select(
        "id", "last.user_id", "last.order_status", "last.total_amount", F.col("first.at").alias("first_at"),
        F.col("paid.at").alias("paid_at"), F.col("cancelled.at").alias("cancelled_at"))


def order_deadlines(changes: DataFrame) -> DataFrame:
    """``(id, term)``: the latest insert of each order with its time of expiry.
    It may be taken of portions, whose greatest ``term`` per order counts."""
    rows = order_rows(changes).where(F.col("id").isNotNull())
    return rows.groupBy("id").agg(F.max(F.struct(
        *ENTRY_ORDER, "user_id", "total_amount", V.utc_datetime(F.col("expire_time")).alias("expire_at"))).alias("term"))


def overdue_orders(deadlines: DataFrame, marks: DataFrame, now: Column) -> DataFrame:
    """Orders whose time of expiry lies before ``now`` and which were neither paid
    nor cancelled by then. Later payments and cancellations are shown."""
    in_time = lambda at: F.coalesce(F.col(at) <= F.col("expire_at"), F.lit(False))
    terms = deadlines.groupBy("id").agg(F.max("term").alias("term")).select(
        "id", "term.user_id", "term.total_amount", "term.expire_at")
    steps = order_lifecycle(marks).select("id", "paid_at", "cancelled_at")
    return terms.where(F.col("expire_at") < now).join(steps, "id").where(~in_time("paid_at") & ~in_time("cancelled_at")).select(
        "id", "user_id", "total_amount", "expire_at", "paid_at", "cancelled_at")


def user_history(versions: DataFrame) -> DataFrame:
    """Each user's attributes over time, from :func:`user_versions`: a captured
    row that changes one of them ends the version before it. Of an entry's rows
    for a user the last counts. All steps share one shuffle and sort by user."""
    in_order = Window.partitionBy("id").orderBy(*ENTRY_ORDER)
    by_time = Window.partitionBy("id").orderBy("log_file", "log_pos")
    entry, attributes = F.struct("log_file", "log_pos"), F.struct(*USER_FIELDS[1:])
    return (versions.withColumn("_next", F.lead(entry).over(in_order)).where(~F.col("_next").eqNullSafe(entry))
            .withColumn("_before", F.lag(attributes).over(by_time)).where(~F.col("_before").eqNullSafe(attributes))
            .select("id", F.row_number().over(by_time).alias("version"), *USER_FIELDS[1:],
                    F.col("execute_time").alias("valid_from"), F.lead("execute_time").over(by_time).alias("valid_to")))
