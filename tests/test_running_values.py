"""Running values on streams equal the batch operators, however the input is cut."""

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from marketpulse.operators import sensors, text
from marketpulse.plans.compare import diff, normalise
from marketpulse.streaming import running_values as R
from marketpulse.streaming.runner import run_to_end

OPERATORS = {
    "sum": sensors.running_sum,
    "max": sensors.running_max,
    "max_by_first": lambda r: sensors.max_record(r, latest_wins=False),
    "max_by_last": lambda r: sensors.max_record(r, latest_wins=True),
}


def _arrive(rows, inbox, pieces):
    """Add ``rows`` to the folder ``inbox`` as files that a stream reads in turn."""
    os.makedirs(inbox, exist_ok=True)
    for piece in pieces:
        rows.where(F.col("piece") == piece).drop("piece").coalesce(1).write.parquet(f"{inbox}-{piece}")
        name = next(f for f in os.listdir(f"{inbox}-{piece}") if f.endswith(".parquet"))
        target = f"{inbox}/{piece:03d}.parquet"
        shutil.copy(f"{inbox}-{piece}/{name}", target)
        stamp = time.time() - 10_000 + 10 * piece
        os.utime(target, (stamp, stamp))


def _stream(spark, inbox, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)


@pytest.mark.parametrize("kind", OPERATORS)
def test_levels_equal_the_batch_operator_across_cuts_and_a_restart(spark, scratch, kind):
    # Sensor b is silent in most pieces; levels repeat, so ties cross the cuts.
    readings = spark.range(60).select(
        F.col("id").alias("line_no"), F.when(F.col("id") % 17 == 3, "b").otherwise("a").alias("id"),
        (1000 + F.col("id")).alias("ts"), (F.col("id") * 7 % 11 - 20).cast("int").alias("vc"))
    pieces = readings.withColumn("piece", F.floor(F.col("line_no") / 10).cast("int"))
    for stage in (range(0, 3), range(3, 6)):
        _arrive(pieces, f"{scratch}/in", stage)
        run_to_end(R.start_running_levels(_stream(spark, f"{scratch}/in", readings.schema), kind, f"{scratch}/out", "levels"))
    want = OPERATORS[kind](readings)
    got = spark.read.parquet(f"{scratch}/out/levels").select(want.columns)
    assert normalise(got.collect()) == normalise(want.collect()), diff(normalise(got.collect()), normalise(want.collect()))


def test_a_replayed_batch_changes_nothing(spark, scratch, monkeypatch):
    tokens = spark.createDataFrame([(i, 0, "a" if i % 3 else "") for i in range(12)], "line_id bigint, pos int, word string")
    handlers = []
    monkeypatch.setattr(R, "start_foreach_batch", lambda rows, handle, *_: handlers.append(handle))
    times = tokens.withColumn("times", F.lit(1).cast("bigint"))
    R.start_running_words(tokens, scratch, "words")
    for number in (0, 1, 1, 2, 2, 3):  # batches 1 and 2 come twice, as after a stop before their commit
        part = times.where(F.floor(F.col("line_id") / 3) == number)
        handlers[0](part, f"query=q/batch={number}")
    got = spark.read.parquet(f"{scratch}/words").select("line_id", "pos", "word", "count")
    assert normalise(got.collect()) == normalise(text.running_word_count(tokens).collect())


def test_notes_cover_every_batch_once():
    held = {n: set(range(n - (n & -n) + 1, n + 1)) for n in range(1, 201)}
    for last in range(200):
        notes = R.notes_for(last)
        assert sorted(b for n in notes for b in held[n]) == list(range(1, last + 1))
        assert len(notes) <= 8
        # The note that the next batch writes: its own rows and those of these notes.
        merged = R.notes_for(last, last & (last + 1))
        assert {last + 1}.union(*[held[n] for n in merged]) == held[last + 1]


def test_running_levels_are_sorted_by_ranges_of_lines_not_by_sensor(spark):
    readings = spark.range(10).selectExpr("id as line_no", "string(id % 2) as id", "id as ts", "1 as vc")
    plan = sensors.max_record(readings, latest_wins=True)._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line and "_in" in line]
    assert windows and all("_chunk" in line.split("windowspecdefinition(")[1].split(" ASC")[0] for line in windows)
    assert "Python" not in plan and "Pandas" not in plan
