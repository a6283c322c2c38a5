"""Declared schemas of the raw inputs and readers for them.

Schemas are declared, never inferred, so a streaming read and a batch read of
the same input agree, and a scan reads only the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Envelope of an app-log topic: offset, landing time and the raw JSON text.
TOPIC_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

AFTER_PAIR = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])

# One captured change-log entry; ``rows`` holds the after-image of each row.
BINLOG_SCHEMA = T.StructType([
    T.StructField("log_pos", T.LongType()),
    T.StructField("log_file", T.StringType()),
    T.StructField("execute_time", T.TimestampType()),
    T.StructField("database", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("entry_type", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("after", T.ArrayType(AFTER_PAIR)),
    ]))),
])

SENSOR_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

WORD_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("value", T.StringType()),
])

USER_BEHAVIOR_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.LongType()),
])

PROVINCE_SCHEMA = T.StructType([
    T.StructField("province_id", T.IntegerType()),
    T.StructField("province_name", T.StringType()),
    T.StructField("area_code", T.StringType()),
    T.StructField("iso_code", T.StringType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("region_name", T.StringType()),
])

MAX_PARTITIONS = 4096  # of a topic

SCHEMAS = {
    "launch_log": TOPIC_SCHEMA,
    "action_log": TOPIC_SCHEMA,
    "binlog_entries": BINLOG_SCHEMA,
    "sensor_lines": SENSOR_LINES_SCHEMA,
    "word_lines": WORD_LINES_SCHEMA,
    "user_behavior": USER_BEHAVIOR_SCHEMA,
    "province_dim": PROVINCE_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<base>/<name>.parquet``)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def stream_path(path: str) -> str:
    """Streaming file sources list a folder; a single file is addressed by a
    one-file glob so the same path works for files and folders."""
    if path.endswith(".parquet") and not any(ch in path for ch in "*?["):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder (or file) of Parquet input of table ``name`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def read_topic_messages(spark: SparkSession, brokers: str, topic: str,
                        starting_offsets: str = "latest") -> DataFrame:
    """A Kafka topic's messages as ``(partition, offset, arrival_time, value)``,
    with the broker's timestamp. Needs the Kafka connector on the classpath."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", brokers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.selectExpr("partition", "offset", "timestamp AS arrival_time", "CAST(value AS STRING) AS value")


def with_positions(messages: DataFrame) -> DataFrame:
    """Messages as app-log rows ``(seq, arrival_time, value)``.

    Offsets repeat between partitions, so ``seq`` is made of both: the offset,
    then the partition in the last 12 bits. It orders a partition's messages,
    and no two messages share it (up to 4,096 partitions)."""
    return messages.selectExpr(f"offset * {MAX_PARTITIONS} + partition AS seq", "arrival_time", "value")


def read_topic_stream(spark: SparkSession, brokers: str, topic: str,
                      starting_offsets: str = "latest") -> DataFrame:
    """Read an app-log topic from Kafka as ``(seq, arrival_time, value)``."""
    return with_positions(read_topic_messages(spark, brokers, topic, starting_offsets))


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file: ``(line_id, value)``.

    Line ids follow file order; they come from the monotonically increasing id,
    which is ordered within and across partitions of the scan.
    """
    from pyspark.sql import functions as F
    return (spark.read.text(path)
            .select(F.monotonically_increasing_id().alias("line_id"), "value"))


def read_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files as a stream of lines ``(value)``; with an ``availableNow``
    trigger a folder of files is processed as a bounded stream."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def day_scan(spark: SparkSession, path: str, day_column: str, day, schema=None) -> DataFrame:
    """One day of a day-partitioned result table; the predicate on the
    partition column prunes the scan to that day's folder."""
    from pyspark.sql import functions as F
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).where(F.col(day_column) == F.lit(str(day)).cast("date"))
