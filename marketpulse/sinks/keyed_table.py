"""A Parquet table with one row per key, fed by micro-batches.

Each batch only adds files, in folders named by the partition (such as the day),
the query and the batch. A replayed batch overwrites its own folders and nothing
else, so a stop at any moment loses no stored row, and neither does a new
checkpoint on an old table. Which row of a key counts is decided when the table
is read.

``merge_days`` writes the rows that count of finished days once more, in few
files, and then notes which folders these replace, for readers to skip. Rows
that are there twice count once, so it may stop anywhere, and jobs and readers
go on meanwhile.

On a catalog with a table format, ``MERGE INTO`` does the same job; this sink is
for plain Parquet folders.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITTEN, MARK = "_written", "_mark"
REPLACED = "_replaced"  # folder of notes; Spark doesn't read names with an underscore as data
_made: set[tuple[str, str]] = set()  # (table, batch) that this process has written
STAMPS = [T.StructField(MARK, T.BooleanType()), T.StructField(WRITTEN, T.LongType())]


def _files(spark: SparkSession, path: str):
    """The file system of ``path``, and a function that makes its paths."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a batch has written to the table yet."""
    files, make = _files(spark, path)
    return files.exists(make(path))


def batch_folders(spark: SparkSession, path: str, day: str, days: Sequence | None = None) -> dict[str, list[str]]:
    """For each day (or each of ``days``) the folders that hold its rows, under
    ``path``, without those that a merge has replaced."""
    if days is not None and not len(days):
        return {}
    files, make = _files(spark, path)
    wanted = "*" if days is None else "{" + ",".join(map(str, days)) + "}"
    found = [s.getPath() for s in files.globStatus(make(f"{path}/{day}={wanted}/query=*/batch=*")) or []]
    gone = {r[0] for r in spark.read.text(f"{path}/{REPLACED}").collect()} if files.exists(make(f"{path}/{REPLACED}")) else set()
    out: dict[str, list[str]] = {}
    for folder in found:
        name = "/".join(folder.toString().split("/")[-3:])
        if name not in gone:
            out.setdefault(name.split("/")[0].split("=", 1)[1], []).append(name)
    return out


def best_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order``. Rows without any key all stay."""
    keyed = reduce(lambda a, b: a | b, [F.col(k).isNotNull() for k in keys])
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.where(keyed).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    return ranked.unionByName(df.where(~keyed))


def append(batch: DataFrame, path: str, partition_by: Sequence[str], batch_name: str) -> None:
    """Add a batch to the table at ``path``. ``batch_name``, as given to the
    batch's handler, is the same when the batch is replayed. Partitions are cut
    to an even size, so a busy day is written by several tasks."""
    stamped = batch if WRITTEN in batch.columns else batch.withColumn(WRITTEN, F.lit(time.time_ns()))
    names = dict(part.split("=", 1) for part in batch_name.split("/"))
    (stamped.hint("rebalance", *partition_by).withColumns({k: F.lit(v) for k, v in names.items()})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, *names).parquet(path))
    _made.add((path, batch_name))


def append_groups(rows: DataFrame, groups: DataFrame, path: str, partition_by: Sequence[str], batch_name: str) -> None:
    """Add recomputed ``rows`` of whole ``groups``; they replace all that earlier
    batches wrote for these groups, also where a group has no row any more."""
    marks = groups.distinct().select("*", F.lit(True).alias(MARK))
    both = rows.withColumn(MARK, F.lit(False)).unionByName(marks, allowMissingColumns=True)
    append(both.withColumn(WRITTEN, F.lit(time.time_ns())), path, partition_by, batch_name)


def _stored(spark: SparkSession, path: str, schema: T.StructType, day: str | None = None, days: Sequence | None = None) -> DataFrame:
    """The table's rows; with ``day``, its first partition column, replaced
    folders are skipped and only those of ``days`` are looked at."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    read = spark.read.schema(schema)
    if day is None:
        return read.parquet(path).select(schema.fieldNames())
    folders = [f"{path}/{name}" for names in batch_folders(spark, path, day, days).values() for name in names]
    return read.option("basePath", path).parquet(*folders).select(schema.fieldNames()) if folders else spark.createDataFrame([], schema)


def read_keyed(spark: SparkSession, path: str, schema: str | T.StructType, keys: Sequence[str],
               order: Sequence[Column], groups: Sequence[str] = (), day: str | None = None, days: Sequence | None = None) -> DataFrame:
    """The table's rows: of each key the first in ``order``. With ``groups``,
    what was written before a group was last restated doesn't count. ``day``
    names the first partition column of a table that is merged; with ``days``
    only these days' files are listed and read."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not groups:
        return best_per_key(_stored(spark, path, schema, day, days), keys, order)
    rows = _stored(spark, path, T.StructType([*schema, *STAMPS]), day, days)
    restated = rows.where(F.col(MARK)).groupBy(*groups).agg(F.max(WRITTEN).alias("_since"))
    rows = rows.where(~F.coalesce(MARK, F.lit(False))).join(restated, list(groups), "left").where(
        F.col("_since").isNull() | (F.col(WRITTEN) >= F.col("_since")))
    return best_per_key(rows.select(schema.fieldNames()), keys, order)


def read_all(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """Every row ever written, earlier versions included."""
    return _stored(spark, path, T.StructType.fromDDL(schema) if isinstance(schema, str) else schema)


def read_groups(spark: SparkSession, path: str, schema: str, groups: Sequence[str], day: str | None = None,
                days: Sequence | None = None) -> DataFrame:
    """The rows of each group that the last batch with that group wrote."""
    schema = T.StructType.fromDDL(schema)
    rows = _stored(spark, path, T.StructType([*schema, *STAMPS]), day, days)
    last = F.max(WRITTEN).over(Window.partitionBy(*groups))
    return rows.withColumn("_last", last).where(~F.col(MARK) & (F.col(WRITTEN) == F.col("_last"))).select(schema.fieldNames())


def files_by_day(spark: SparkSession, path: str, day: str) -> DataFrame:
    """(day, files): how many files readers open for each day."""
    folders = [f"{path}/{name}" for names in batch_folders(spark, path, day).values() for name in names]
    if not folders:
        return spark.createDataFrame([], "day date, files bigint")
    return (spark.read.schema(f"{day} date").option("basePath", path).parquet(*folders)
            .groupBy(F.col(day).alias("day")).agg(F.count_distinct("_metadata.file_path").alias("files")))


def merge_days(spark: SparkSession, path: str, schema: str, keys: Sequence[str], order: Sequence[Column], day: str, before: str,
               groups: Sequence[str] = ()) -> None:
    """Bring the rows that count of each day before ``before`` (yyyy-MM-dd) into
    few files. Days that lie in one folder already stay as they are. Batches that
    arrive while it runs keep their own folders until the next merge."""
    known = batch_folders(spark, path, day)
    old = {d: names for d, names in known.items() if d < before and len(names) > 1}
    if not old:
        return
    started, name = time.time_ns(), f"query=merged-{uuid.uuid4().hex}/batch=0"
    rows = read_keyed(spark, path, schema, keys, order, groups, day, list(old))
    append(rows.withColumn(WRITTEN, F.lit(started)), path, [day], name)
    replaced = [(folder,) for names in old.values() for folder in names]
    spark.createDataFrame(replaced, "folder string").coalesce(1).write.mode("append").text(f"{path}/{REPLACED}")


def remove_replaced(spark: SparkSession, path: str) -> None:
    """Remove folders that merges have replaced, as soon as no reader that began
    before the merge is left. Only what this process has written is touched;
    older folders are skipped by readers, and named in the table's notes."""
    files, make = _files(spark, path)
    if files.exists(make(f"{path}/{REPLACED}")):
        for folder in {r[0] for r in spark.read.text(f"{path}/{REPLACED}").collect()}:
            if (path, folder.split("/", 1)[1]) in _made:
                files.delete(make(f"{path}/{folder}"), True)
