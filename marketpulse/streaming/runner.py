"""Starting a streaming job: checkpoint, trigger and sink wiring."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


@dataclass
class Trigger:
    """How often a job runs: ``available_now`` drains what is there and stops
    (backfills, tests); otherwise a micro-batch every ``interval``."""

    available_now: bool = True
    interval: str = "5 seconds"

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the query when it made the checkpoint."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def start_foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, str], None],
                        checkpoint: str, trigger: Trigger, name: str | None = None,
                        output_mode: str = "append") -> StreamingQuery:
    """Run ``handler(batch_df, batch_name)`` per micro-batch. Offsets are
    committed to ``checkpoint`` only after the handler returns, so a failed
    write fails the batch and a restart replays it, under the same name. A new
    checkpoint gives new names."""
    names = []

    def handle(batch: DataFrame, number: int) -> None:
        if not names:
            names.append(query_id(stream.sparkSession, checkpoint))
        handler(batch, f"query={names[0]}/batch={number}")

    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(handle))
    if name:
        writer = writer.queryName(name)
    return trigger.apply(writer).start()


def start_files(stream: DataFrame, path: str, checkpoint: str, trigger: Trigger,
                partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream to Parquet files; the file sink's log makes it exactly-once."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return trigger.apply(writer).start()


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for ``available_now`` queries to drain their input; raise on failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
