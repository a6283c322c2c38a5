"""Text sources, day scans, streaming rolling aggregates and UDF hooks."""

import os

from pyspark.sql import functions as F

from marketpulse.functions import udfs
from marketpulse.operators import text
from marketpulse.plans.compare import normalise
from marketpulse.sources.tables import day_scan, read_text, read_text_stream
from marketpulse.streaming.runner import Trigger, start_files, run_to_end


def test_text_scan_and_stream(spark, scratch):
    os.makedirs(f"{scratch}/txt")
    with open(f"{scratch}/txt/a.txt", "w") as f:
        f.write("hello world\n hello  spark \n\n")
    lines = read_text(spark, f"{scratch}/txt")
    words = {r.word: r["count"] for r in text.word_count(text.tokens(lines)).collect()}
    assert words == {"hello": 2, "world": 1, "": 3, "spark": 1}
    stream = read_text_stream(spark, f"{scratch}/txt")
    q = start_files(stream, f"{scratch}/out", f"{scratch}/ck", Trigger())
    run_to_end(q)
    assert spark.read.parquet(f"{scratch}/out").count() == 3


def test_day_scan_prunes_partitions(spark, scratch):
    df = spark.createDataFrame([("2024-01-01", 1), ("2024-01-02", 2)], "d string, v int")
    df.withColumn("d", F.col("d").cast("date")).write.partitionBy("d").parquet(f"{scratch}/t")
    one = day_scan(spark, f"{scratch}/t", "d", "2024-01-02", "v int, d date")
    assert [r.v for r in one.collect()] == [2]
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(d" in plan


def test_pandas_udf_and_udtf_match_builtins(spark):
    lines = spark.createDataFrame([(1, " a  b  "), (2, ""), (3, "  "), (4, "x y")],
                                  "line_id bigint, value string")
    assert normalise(udfs.flat_map_words(lines).collect()) == normalise(text.tokens(lines).collect())
    nums = spark.createDataFrame([(1,), (3,), (5,), (7,), (65536,)], "x int")
    got = [r.s for r in nums.select(udfs.map_values(F.col("x"), udfs.square).alias("s")).collect()]
    assert got == [1, 9, 25, 49, 65536 * 65536]
