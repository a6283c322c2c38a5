"""Small inputs built by the tests."""

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from marketpulse.sources.tables import BINLOG_SCHEMA, TOPIC_SCHEMA

EPOCH = dt.datetime(1970, 1, 1)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def topic(spark: SparkSession, messages) -> DataFrame:
    """Topic rows from (seq, arrival seconds, value) where value is a dict
    (serialised to JSON) or raw text."""
    rows = [(seq, at(arr), v if (v is None or isinstance(v, str)) else json.dumps(v))
            for seq, arr, v in messages]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def entry(log_pos, table, event, rows, execute_s=0.0, log_file="binlog.000001",
          database="shop_db", entry_type="ROWDATA"):
    """A change-log entry; ``rows`` is a list of dicts (the after-images)."""
    after_rows = None if rows is None else [
        {"after": [{"name": k, "value": v} for k, v in r.items()]} for r in rows]
    return (log_pos, log_file, at(execute_s), database, table, entry_type, event, after_rows)


def binlog(spark: SparkSession, entries) -> DataFrame:
    return spark.createDataFrame(entries, BINLOG_SCHEMA)
