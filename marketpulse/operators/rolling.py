"""Running (prefix) aggregates per key, one output per input row.

A running aggregate per key is sequential by nature, and the plain form
``agg(...).over(partitionBy(key).orderBy(order))`` puts all of a key's rows in
one task. With a hot key holding a large share of the rows that task becomes
the whole job. The scan here splits each key's rows into chunks by ranges of
the order column:

1. within each ``(key, chunk)`` the running value is a bounded window;
2. each chunk's total is a partial aggregate, and the totals of earlier chunks
   are combined with a small window over chunks;
3. the carry is joined back on ``(key, chunk)`` and combined with the
   within-chunk value.

It is exact for any associative combine (sum, count, max, max of a struct).
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 16


def prefix_scan(df: DataFrame, key: str, order: list[str], chunk_of: Column,
                value: Column, agg: Callable[[Column], Column],
                combine: Callable[[Column, Column], Column], out: str) -> DataFrame:
    """Add ``out`` = running ``agg(value)`` per ``key`` in ``order``.

    ``chunk_of`` maps a row to its chunk: non-decreasing along ``order``.
    ``agg`` aggregates a column (as a window or group aggregate) and
    ``combine(carry, current)`` merges an earlier-chunks value into a row's
    within-chunk value (``carry`` may be NULL).
    """
    base = df.withColumn("_chunk", chunk_of).withColumn("_val", value)
    within = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = base.withColumn("_in", agg(F.col("_val")).over(within))
    totals = base.groupBy(key, "_chunk").agg(agg(F.col("_val")).alias("_tot"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(key, "_chunk", agg(F.col("_tot")).over(before).alias("_carry"))
    joined = running.join(carry, [key, "_chunk"], "left")
    return joined.withColumn(out, combine(F.col("_carry"), F.col("_in"))).drop(
        "_chunk", "_val", "_in", "_carry")


def _sum_combine(carry: Column, cur: Column) -> Column:
    return F.coalesce(carry, F.lit(0)) + cur


def _max_combine(carry: Column, cur: Column) -> Column:
    return F.when(carry.isNull(), cur).otherwise(F.greatest(carry, cur))


def running_sum(df: DataFrame, key: str, order: str, col: str, out: str,
                chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Running sum of ``col`` per ``key`` ordered by the integer column ``order``."""
    return prefix_scan(df, key, [order], F.floor(F.col(order) / F.lit(chunk)),
                       F.col(col).cast("bigint"), F.sum, _sum_combine, out)


def running_max(df: DataFrame, key: str, order: str, col: str, out: str,
                chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Running maximum of ``col`` per ``key``."""
    return prefix_scan(df, key, [order], F.floor(F.col(order) / F.lit(chunk)),
                       F.col(col), F.max, _max_combine, out)


def running_max_record(df: DataFrame, key: str, order: str, col: str, fields: list[str],
                       latest_wins: bool, out: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Per row, the record with the largest ``col`` so far as a struct ``out``
    of ``(col, tie, *fields)``; ties go to the earliest row, or the latest when
    ``latest_wins``."""
    tie = F.col(order) if latest_wins else -F.col(order)
    record = F.struct(F.col(col).alias("_m"), tie.alias("_t"), *[F.col(f) for f in fields])
    return prefix_scan(df, key, [order], F.floor(F.col(order) / F.lit(chunk)),
                       record, F.max, _max_combine, out)


def first_value_per_key(df: DataFrame, key: str, order: str, col: str, out: str) -> DataFrame:
    """Add ``out`` = ``col`` of each key's first row in ``order``.

    A grouped ``min_by`` combines partially before the shuffle, so a hot key
    costs one row per map task."""
    firsts = df.groupBy(key).agg(F.min_by(col, order).alias(out))
    return df.join(firsts, key)
