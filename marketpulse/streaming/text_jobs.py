"""Word-count and sensor jobs on line streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpulse.operators import sensors, text
from marketpulse.sinks import keyed_table as K
from marketpulse.streaming.runner import Trigger, start_files, start_foreach_batch
from marketpulse.streaming.running_values import start_running_levels, start_running_words


def batch_word_count_job(lines: DataFrame, out_path: str) -> DataFrame:
    """Count every word of the lines and write the counts as a Parquet table."""
    counts = text.word_count(text.tokens(lines))
    counts.write.mode("overwrite").parquet(out_path)
    return counts


def stream_word_count_job(spark: SparkSession, lines: DataFrame, out_dir: str,
                          trigger: Trigger = Trigger()):
    """Keep word counts current: a streaming aggregate (state in the
    checkpoint) emits the changed words each batch, which go to
    ``out_dir/counts``; a word's last count is the one that counts."""
    counts = text.word_count(text.tokens(lines))

    def handle(batch: DataFrame, batch_name: str) -> None:
        K.append_groups(batch, batch.select("word"), f"{out_dir}/counts", [], batch_name)

    return start_foreach_batch(counts, handle, f"{out_dir}/_checkpoint", trigger,
                               "stream_word_count_job", output_mode="update")


def word_count_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return K.read_groups(spark, f"{out_dir}/counts", "word string, count bigint", ["word"])


def running_word_count_job(spark: SparkSession, lines: DataFrame, out_dir: str,
                           trigger: Trigger = Trigger()):
    """Emit, per token, the number of equal tokens so far in line order, to
    ``out_dir/running``. Lines must arrive in line order."""
    return start_running_words(text.tokens(lines), out_dir, "running", trigger)


def running_word_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return K.read_all(spark, f"{out_dir}/running", "line_id long, pos int, word string, count long")


def sensor_max_job(spark: SparkSession, lines: DataFrame, out_dir: str,
                   trigger: Trigger = Trigger()):
    """Per sensor reading, the reading with the sensor's highest level so far
    (latest on ties), to ``out_dir/max``. Lines must arrive in line order. Bad ones
    are appended to ``out_dir/rejects``. Returns both streaming queries."""
    rejects = start_files(sensors.reject_lines(lines), f"{out_dir}/rejects", f"{out_dir}/_checkpoint_rejects", trigger)
    return start_running_levels(sensors.parse_readings(lines), "max_by_last", out_dir, "max", trigger), rejects


def sensor_max_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return K.read_all(spark, f"{out_dir}/max", "line_no long, id string, max_ts long, max_vc int")
