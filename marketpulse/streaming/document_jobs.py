"""Keeping an index of documents up to date from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.operators import topics
from marketpulse.sinks import keyed_table as K
from marketpulse.streaming.runner import Trigger, start_foreach_batch

INDEX_SCHEMA = "doc_id string, seq bigint, mid string, area string, ts bigint, message string"


def document_index_job(spark: SparkSession, launches: DataFrame, out_dir: str, trigger: Trigger = Trigger()):
    """Index the launches of a stream ``(seq, arrival_time, value)`` as documents
    with the user as their id. A document replaces the stored one with its id;
    those without an id are all kept. ``message`` tells a document that was
    delivered again from another one with the same fields."""

    def handle(batch: DataFrame, batch_name: str) -> None:
        documents = (topics.decode_batch(batch, topics.LAUNCH_FIELDS)
                     .select(F.col("uid").alias("doc_id"), "seq", "mid", "area", "ts", F.sha2("value", 256).alias("message")))
        if not batch.isEmpty():
            K.append(documents, f"{out_dir}/index", [], batch_name)

    return start_foreach_batch(launches, handle, f"{out_dir}/_checkpoint", trigger, "document_index_job")


def document_index(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest document of each id, and every document without one."""
    once = K.best_per_key(K.read_all(spark, f"{out_dir}/index", INDEX_SCHEMA), ["message"], ["seq"])
    return K.best_per_key(once, ["doc_id"], [F.col("seq").desc()]).drop("message")
