"""Jobs on the captured change-log stream: fan-out, orders, users, sale detail.

Redelivered entries share ``(log_file, log_pos)``; every sink is keyed so a
second copy (or a replayed batch) changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.functions.changelog import after_field
from marketpulse.operators import changelog as C
from marketpulse.operators import sales as S
from marketpulse.sinks import keyed_table as K
from marketpulse.streaming.runner import Trigger, start_foreach_batch


def _latest_first():
    """Ranking of change rows: latest position in the log first."""
    return [F.col("log_file").desc(), F.col("log_pos").desc(), F.col("row_index").desc()]


POSITION = ("log_file", "log_pos", "row_index")


def cdc_fanout_job(spark: SparkSession, entries: DataFrame, out_dir: str,
                   trigger: Trigger = Trigger(), brokers: str | None = None):
    """Fan change-log rows out to topics.

    Routed rows go to ``out_dir/topics``, keyed by
    (log_file, log_pos, row_index), partitioned by topic and capture day; with
    ``brokers`` each batch is also published to Kafka, keyed by the row id so
    one id's changes stay in one partition, in order.
    """
    path = f"{out_dir}/topics"

    def handle(batch: DataFrame, batch_name: str) -> None:
        changes = C.row_changes(batch, dedupe=False)
        routed = C.fan_out(changes, extra=(F.to_date("execute_time").alias("day"),))
        routed = routed.persist()
        K.append(routed, path, ["topic", "day"], batch_name)
        if brokers:
            # Entries once, and each id's changes in one task, in order.
            ordered = (routed.dropDuplicates(POSITION).repartition("topic", "key")
                       .sortWithinPartitions("topic", "key", *POSITION))
            (ordered.select("topic", "key", "value").write.format("kafka")
             .option("kafka.bootstrap.servers", brokers).save())
        routed.unpersist()

    return start_foreach_batch(entries, handle, f"{out_dir}/_checkpoint", trigger, "cdc_fanout_job")


def topic_table(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = ("log_file string, log_pos bigint, row_index int, topic string, key string, "
              "value string, day date")
    return K.read_keyed(spark, f"{out_dir}/topics", schema, POSITION, ["key"])


def user_dimension_job(spark: SparkSession, entries: DataFrame, out_dir: str,
                       trigger: Trigger = Trigger()):
    """Maintain ``users`` (latest record per id) and ``user_versions`` (every
    captured version, for as-of lookups).
    An older change arriving later never overwrites a newer one: rows are
    ranked by their position in the log, not by arrival."""

    def handle(batch: DataFrame, batch_name: str) -> None:
        changes = C.row_changes(batch, tables=("user_info",), events=("INSERT", "UPDATE"),
                                dedupe=False)
        K.append(C.user_versions(changes), f"{out_dir}/user_versions", [], batch_name)

    return start_foreach_batch(entries, handle, f"{out_dir}/_checkpoint", trigger, "user_dimension_job")


VERSION_SCHEMA = ("log_file string, log_pos bigint, row_index int, execute_time timestamp, "
                  "id string, login_name string, user_level string, birthday date, gender string")


def user_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return K.read_keyed(spark, f"{out_dir}/user_versions", VERSION_SCHEMA, ["id"], _latest_first()).select(*C.USER_FIELDS)


def user_version_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return K.read_keyed(spark, f"{out_dir}/user_versions", VERSION_SCHEMA, POSITION, ["id"])


def user_history_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every version of each user with its period of validity."""
    return C.user_history(K.read_all(spark, f"{out_dir}/user_versions", VERSION_SCHEMA))


_AT = "struct<log_file:string,log_pos:bigint,row_index:int,at:timestamp>"
ORDER_MARK_SCHEMA = ("id string, last struct<log_file:string,log_pos:bigint,row_index:int,user_id:string,"
                     f"order_status:string,total_amount:decimal(18,2)>, first {_AT}, paid {_AT}, cancelled {_AT}")


def order_lifecycle_job(spark: SparkSession, entries: DataFrame, out_dir: str,
                        trigger: Trigger = Trigger()):
    """Maintain each order's status and its times of payment and cancellation.

    A batch adds one row of marks per order it touched; reading folds them by
    log position, so neither late, repeated nor replayed entries matter."""

    def handle(batch: DataFrame, batch_name: str) -> None:
        changes = C.row_changes(batch, tables=("order_info",), events=("INSERT", "UPDATE"), dedupe=False)
        K.append(C.merge_order_marks(C.order_marks(changes)), f"{out_dir}/order_marks", [], batch_name)

    return start_foreach_batch(entries, handle, f"{out_dir}/_checkpoint", trigger, "order_lifecycle_job")


def order_lifecycle_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return C.order_lifecycle(K.read_all(spark, f"{out_dir}/order_marks", ORDER_MARK_SCHEMA))


DEADLINE_SCHEMA = ("id string, term struct<log_file:string,log_pos:bigint,row_index:int,user_id:string,"
                   "total_amount:decimal(18,2),expire_at:timestamp>")


def order_timeout_job(spark: SparkSession, entries: DataFrame, out_dir: str, trigger: Trigger = Trigger()):
    """Keep what tells overdue orders: their times of expiry, payment and
    cancellation, and the latest time in the log, which any entry moves on."""

    def handle(batch: DataFrame, batch_name: str) -> None:
        changes = C.row_changes(batch, tables=("order_info",), events=("INSERT", "UPDATE"), dedupe=False)
        K.append(C.merge_order_marks(C.order_marks(changes)), f"{out_dir}/order_marks", [], batch_name)
        K.append(C.order_deadlines(changes), f"{out_dir}/deadlines", [], batch_name)
        K.append(batch.agg(F.max("execute_time").alias("now")), f"{out_dir}/clock", [], batch_name)

    return start_foreach_batch(entries, handle, f"{out_dir}/_checkpoint", trigger, "order_timeout_job")


def overdue_order_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The orders that are overdue by now. One leaves the table when a payment made
    in time is read late."""
    now = K.read_all(spark, f"{out_dir}/clock", "now timestamp").agg(F.max("now")).scalar()
    return C.overdue_orders(K.read_all(spark, f"{out_dir}/deadlines", DEADLINE_SCHEMA),
                            K.read_all(spark, f"{out_dir}/order_marks", ORDER_MARK_SCHEMA), now)


ORDER_TABLE_COLUMNS = ("id", "province_id", "order_status", "user_id", "total_amount", "create_time",
                       "create_date", "create_hour", "arrival_time")


def gmv_order_job(spark: SparkSession, entries: DataFrame, out_dir: str,
                  trigger: Trigger = Trigger(), hourly: bool = False):
    """Maintain the order table (one row per id from its latest insert),
    partitioned by creation day; rows whose creation time does not parse sit
    in the NULL-day partition. With ``hourly``, also keep per (day, hour) order
    counts and amounts, recomputed for the days each batch touched."""
    orders_path = f"{out_dir}/orders"

    def handle(batch: DataFrame, batch_name: str) -> None:
        changes = C.row_changes(batch, tables=("order_info",), events=("INSERT",), dedupe=False)
        rows = C.order_rows(changes).select(*ORDER_TABLE_COLUMNS, "log_file", "log_pos", "row_index")
        rows = rows.where(F.col("id").isNotNull()).persist()
        K.append(rows, orders_path, ["create_date"], batch_name)
        if hourly:
            # An order captured again may have left another day, which then has less.
            days = (K.read_all(spark, orders_path, rows.schema).join(rows.select("id").distinct(), "id", "left_semi")
                    .select("create_date").where(F.col("create_date").isNotNull()).distinct())
            table = K.read_keyed(spark, orders_path, rows.schema, ["id"], _latest_first())
            per_hour = (table.join(days, "create_date", "left_semi")
                        .groupBy("create_date", F.col("create_hour").alias("hour"))
                        .agg(F.count(F.lit(1)).alias("orders"),
                             F.sum("total_amount").cast("decimal(28,2)").alias("amount")))
            K.append_groups(per_hour, days, f"{out_dir}/gmv_hourly", ["create_date"], batch_name)
        rows.unpersist()

    return start_foreach_batch(entries, handle, f"{out_dir}/_checkpoint", trigger, "gmv_order_job")


ORDER_TABLE_SCHEMA = ("id string, province_id string, order_status string, user_id string, "
                      "total_amount decimal(18,2), create_time string, create_date date, "
                      "create_hour string, arrival_time timestamp, log_file string, log_pos bigint, "
                      "row_index int")


def order_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return K.read_keyed(spark, f"{out_dir}/orders", ORDER_TABLE_SCHEMA, ["id"], _latest_first(), day="create_date").select(
        *ORDER_TABLE_COLUMNS)


def merge_orders(spark: SparkSession, out_dir: str, before: str) -> None:
    """Merge the files of the order table's days before ``before``. An order that
    has moved to another day stays in both; the later row counts, as ever."""
    K.merge_days(spark, f"{out_dir}/orders", ORDER_TABLE_SCHEMA, ["id"], _latest_first(), "create_date", before)


def gmv_hourly_table(spark: SparkSession, out_dir: str, days=None) -> DataFrame:
    return K.read_groups(spark, f"{out_dir}/gmv_hourly",
                         "create_date date, hour string, orders bigint, amount decimal(28,2)", ["create_date"],
                         "create_date", days)


CAPTURES = {"order_info": "order", "order_detail": "line"}
_POS = "struct<log_file:string,log_pos:bigint,row_index:int>"
CAPTURE_SCHEMA = f"kind string, id string, pos {_POS}"
PAIR_SCHEMA = ("order_detail_id string, order_id string, order_status string, create_time string, user_id string, "
               "sku_id string, order_price decimal(18,2), sku_name string, create_date date, order_arrival timestamp, "
               f"detail_arrival timestamp, o_pos {_POS}, d_pos {_POS}")


def capture_job(spark: SparkSession, entries: DataFrame, out_dir: str, trigger: Trigger = Trigger()):
    """Keep the log positions at which orders and order lines were captured."""
    def handle(batch: DataFrame, batch_name: str) -> None:
        changes = C.row_changes(batch, tables=tuple(CAPTURES), events=("INSERT",), dedupe=False)
        kind = F.when(F.col("table_name") == "order_info", "order").otherwise("line")
        rows = (changes.select(kind.alias("kind"), after_field(F.col("after"), "id").alias("id"), F.struct(*POSITION).alias("pos"))
                .where("id is not null").groupBy("kind", "id").agg(F.max("pos").alias("pos")))
        K.append(rows, f"{out_dir}/captures", ["kind"], batch_name)

    return start_foreach_batch(entries, handle, f"{out_dir}/_captures", trigger, "sale_capture_job")


def sale_detail_job(spark: SparkSession, order_entries: DataFrame, detail_entries: DataFrame, out_dir: str,
                    within: str = "20 seconds", delay: str = "1 minute", trigger: Trigger = Trigger()):
    """Pair orders with their lines continuously; returns the queries it starts.

    Orders and lines are two streams of the change log, joined on the order id
    within ``within`` of each other's capture time; watermarks (``delay``
    behind the capture time) bound the join state. Pairs go, with both log
    positions, to ``out_dir/pairs``, partitioned by the order's day. Nothing that
    may still change is settled here: who the buyer was, and whether order and
    line have been captured again since, is looked up by :func:`sale_table`.

    Entries more than ``delay`` out of log order are left out; each query reports
    their number as ``numRowsDroppedByWatermark`` in its progress.
    """
    span = F.expr(f"INTERVAL {within}")
    o_changes = C.row_changes(order_entries, tables=("order_info",), events=("INSERT",), dedupe=False)
    orders = (C.order_rows(o_changes).where(F.col("id").isNotNull())
              .select(F.col("id").alias("o_id"), F.col("arrival_time").alias("order_arrival"),
                      "order_status", "create_time", "user_id", "create_date",
                      F.struct(*POSITION).alias("o_pos"))
              .withWatermark("order_arrival", delay))
    d_changes = C.row_changes(detail_entries, tables=("order_detail",), events=("INSERT",), dedupe=False)
    details = (C.detail_rows(d_changes).where(F.col("id").isNotNull())
               .select(F.col("id").alias("order_detail_id"), "order_id", "sku_id", "sku_name",
                       "order_price", F.col("arrival_time").alias("detail_arrival"),
                       F.struct(*POSITION).alias("d_pos"))
               .withWatermark("detail_arrival", delay))
    pairs = details.join(orders, (F.col("order_id") == F.col("o_id"))
                         & (F.col("detail_arrival") >= F.col("order_arrival") - span)
                         & (F.col("detail_arrival") <= F.col("order_arrival") + span)).drop("o_id")

    def handle(batch: DataFrame, batch_name: str) -> None:
        K.append(batch, f"{out_dir}/pairs", ["create_date"], batch_name)

    return (start_foreach_batch(pairs, handle, f"{out_dir}/_checkpoint", trigger, "sale_detail_job"),
            capture_job(spark, order_entries, out_dir, trigger))


def sale_table(spark: SparkSession, out_dir: str, users_dir: str, as_of) -> DataFrame:
    """The sale-detail rows as of now: pairs whose order and line haven't been
    captured again since, each with the buyer as of its capture time, from the
    versions that :func:`user_dimension_job` keeps under ``users_dir``. It
    doesn't matter which of the jobs is ahead."""
    latest = K.read_all(spark, f"{out_dir}/captures", CAPTURE_SCHEMA).groupBy("kind", "id").agg(F.max("pos").alias("pos"))
    last = lambda kind, id, pos: latest.where(F.col("kind") == kind).select(F.col("id").alias(id), F.col("pos").alias(pos))
    pairs = (K.read_all(spark, f"{out_dir}/pairs", PAIR_SCHEMA).dropDuplicates(["order_detail_id", "o_pos", "d_pos"])
             .join(last("line", "order_detail_id", "d_pos"), ["order_detail_id", "d_pos"], "left_semi")
             .join(last("order", "order_id", "o_pos"), ["order_id", "o_pos"], "left_semi"))
    return S.enrich_pairs(pairs, user_version_table(spark, users_dir), as_of).select(*S.SALE_DETAIL_COLUMNS)
