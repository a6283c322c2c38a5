"""Topics with several partitions, whose offsets repeat between them."""

import datetime as dt

from marketpulse.operators import topics
from marketpulse.sources.tables import with_positions
from marketpulse.streaming import archive_jobs
from marketpulse.streaming.runner import run_to_end

SCHEMA = "partition int, offset bigint, arrival_time timestamp, value string"


def _at(day, second):
    return dt.datetime(2024, 3, day, 0, 0, second)


def test_equal_offsets_of_two_partitions_lose_no_row(spark):
    good = '{{"mid":"{}","ts":1709251200000}}'.format
    messages = spark.createDataFrame([(0, 5, _at(1, 0), good("a")), (1, 5, _at(1, 1), good("b")), (0, 6, _at(1, 2), "bad"),
                                      (1, 6, _at(1, 2), "worse"), (1, 6, _at(1, 2), "worse")], SCHEMA)
    rows = with_positions(messages)
    assert [(r.mid, r.seq) for r in topics.decode_launches(rows).orderBy("seq").collect()] == [("a", 5 * 4096), ("b", 5 * 4096 + 1)]
    assert sorted(r.value for r in topics.reject_messages(rows).collect()) == ["bad", "worse"]


def test_archive_keeps_each_message_once_across_restarts(spark, scratch):
    first = [(0, 0, _at(1, 0), "x"), (1, 0, _at(1, 1), None), (0, 1, _at(2, 0), "")]
    again = [(0, 0, _at(1, 0), "x"), (1, 0, _at(1, 1), None), (1, 1, _at(2, 5), "x")]  # two come again, and one is retried
    for rows in (first, again):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        run_to_end(archive_jobs.topic_archive_job(spark, spark.readStream.schema(SCHEMA).parquet(f"{scratch}/topic"), f"{scratch}/out"))
    kept = archive_jobs.archived_messages(spark, f"{scratch}/out")
    assert sorted((r.partition, r.offset, r.day.day, r.value) for r in kept.collect()) == [
        (0, 0, 1, "x"), (0, 1, 2, ""), (1, 0, 1, None), (1, 1, 2, "x")]
    second = archive_jobs.archived_messages(spark, f"{scratch}/out", ["2024-03-02"])
    assert {(r.partition, r.offset) for r in second.collect()} == {(0, 1), (1, 1)}
    assert all("day=2024-03-02" in f for f in second.inputFiles())
