"""Small helpers on DataFrames shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.session import new_run_dir


PART = 64 << 20  # bytes of text that one task handles at once


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table(spark, sf_dir, "documents")


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def part_count(spark: SparkSession) -> int:
    """Parts into which work is dealt by a hash: two for each shuffle partition,
    which evens them out. Packed messages between all parts stay few."""
    return 2 * shuffle_width(spark)


def parts_for(docs: DataFrame, text: str, size: int) -> int:
    """Parts of about ``size`` bytes of text; no fewer than ``part_count``."""
    total = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    return max(part_count(docs.sparkSession), -(-total // size))


def share_of(n: int, *columns: str | Column) -> Column:
    """A number from 0 to n - 1 that depends on the row's values alone, so that
    a recomputed task deals its rows out as before."""
    return F.pmod(F.xxhash64(*columns), F.lit(n)).cast("int")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns that the caller is about to add."""
    return df.drop(*names)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, for results
    that several steps use. Its size is then known to the planner, which sends
    small ones to every task instead of shuffling the other side of a join."""
    path = new_run_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
