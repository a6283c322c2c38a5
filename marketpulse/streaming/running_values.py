"""Running values per key on streams, one output row per input row.

Each micro-batch goes through the batch operator, which deals a busy key out over
several tasks by ranges of its order. What came before a batch enters as one more
row per key, at the very front: a row that stands for all earlier ones, made from
the key's last output.

The last outputs are kept in notes, one per batch. Note ``n`` holds the last
``n & -n`` batches, so a batch reads a number of notes that grows with the
logarithm of the number of batches, and rewrites a key as rarely. A replayed batch
reads the same notes and overwrites its own output and note.
"""

from __future__ import annotations

from functools import partial
from typing import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketpulse.operators import sensors, text
from marketpulse.streaming.runner import Trigger, start_foreach_batch

FRONT = -(1 << 62)  # line number of rows that stand for earlier batches


def notes_for(last: int, after: int = 0) -> list[int]:
    """The notes that together hold batches ``after + 1`` to ``last``, counted from 1."""
    found = []
    while last > after:
        found.append(last)
        last &= last - 1
    return found


def start_running(rows: DataFrame, key: str, order: Sequence[str], operator: Callable[[DataFrame], DataFrame],
                  stand_in: dict[str, str], out_dir: str, name: str, trigger: Trigger) -> StreamingQuery:
    """Write ``operator(rows)`` to ``out_dir/name`` as if the stream were one table.

    Rows must arrive in ``order``, whose first column is a line number. ``stand_in``
    says, for each other column of ``rows`` but the key, which expression of a key's
    last output takes its place in the row at the front."""
    front = {order[0]: f"{FRONT}L", **{c: "0" for c in order[1:]}, key: key, **stand_in}

    def handle(batch: DataFrame, batch_name: str) -> None:
        query, number = batch_name.split("/")
        done = int(number.split("=")[1])
        notes, out = f"{out_dir}/_last_{name}/{query}", f"{out_dir}/{name}/{batch_name}"
        read = batch.sparkSession.read

        def noted(numbers: list[int]) -> DataFrame:
            return read.schema(shape).parquet(*[f"{notes}/{n}" for n in numbers])

        def last(outputs: DataFrame) -> DataFrame:
            row = F.max_by(F.struct(*outputs.columns), F.struct(*order))
            return outputs.groupBy(F.col(key).alias("_key")).agg(row.alias("_row")).select("_row.*")

        shape = operator(batch).schema
        if done:
            before = last(noted(notes_for(done))).join(batch.select(key).distinct(), key, "left_semi")
            types = dict(batch.dtypes)
            batch = batch.unionByName(before.select(*[F.expr(e).cast(types[c]).alias(c) for c, e in front.items()]))
        operator(batch).where(F.col(order[0]) > FRONT).write.mode("overwrite").parquet(out)
        outputs, merged = read.schema(shape).parquet(out), notes_for(done, done & (done + 1))
        (last(outputs.unionByName(noted(merged)) if merged else outputs)
         .write.mode("overwrite").parquet(f"{notes}/{done + 1}"))

    return start_foreach_batch(rows, handle, f"{out_dir}/_checkpoint_{name}", trigger)


def start_running_words(tokens: DataFrame, out_dir: str, name: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Per token, how often its word has come so far."""
    return start_running(tokens.withColumn("times", F.lit(1).cast("bigint")), "word", ["line_id", "pos"],
                         partial(text.running_word_count, times="times"), {"times": "count"}, out_dir, name, trigger)


def start_running_levels(readings: DataFrame, kind: str, out_dir: str, name: str,
                         trigger: Trigger = Trigger()) -> StreamingQuery:
    """Per reading, one value of its sensor so far: ``sum`` (total level), ``max``
    (highest level, with the time of the first reading), ``max_by_first`` or
    ``max_by_last`` (time and level of the highest reading, the earliest or latest
    on ties). The columns are those of the batch operator of :mod:`sensors`."""
    record = {"ts": "max_ts", "vc": "max_vc"}
    operator, stand_in = {
        "sum": (sensors.running_sum, {"ts": "ts", "vc": "running_sum"}),
        "max": (sensors.running_max, {"ts": "ts", "vc": "max_vc"}),
        "max_by_first": (partial(sensors.max_record, latest_wins=False), record),
        "max_by_last": (partial(sensors.max_record, latest_wins=True), record),
    }[kind]
    if kind == "sum":
        readings = readings.withColumn("vc", F.col("vc").cast("bigint"))
    return start_running(readings, "id", ["line_no"], operator, stand_in, out_dir, name, trigger)
