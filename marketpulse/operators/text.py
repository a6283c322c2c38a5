"""Word tokens and word counts over text lines.

Lines split at every single space after trailing spaces are removed, so leading
and doubled spaces give empty tokens; an empty line gives one empty token and a
line of only spaces gives none. Case, punctuation, tabs and Unicode stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.operators import rolling

LINES_PER_CHUNK = 1 << 14


def tokens(lines: DataFrame) -> DataFrame:
    """One row per token: ``(line_id, pos, word)``."""
    body = F.rtrim("value")
    keep = F.col("value").isNotNull() & ~F.col("value").rlike(r"^ +\z")
    return (lines.where(keep)
            .select("line_id", F.posexplode(F.split(body, " ", -1)).alias("pos", "word"))
            .select("line_id", F.col("pos").cast("int").alias("pos"), "word"))


def word_count(toks: DataFrame) -> DataFrame:
    """Occurrences per exact token text (partial counts combine before the shuffle)."""
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(toks: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK,
                       times: str | None = None) -> DataFrame:
    """Per token in (line_id, pos) order, the number of equal tokens so far. A row
    counts once, or as often as its column ``times`` says.

    Frequent words would put most tokens in one window partition; the chunked
    prefix scan keeps every task bounded by ``lines_per_chunk`` lines."""
    out = rolling.prefix_scan(
        toks, "word", ["line_id", "pos"],
        F.floor(F.col("line_id") / F.lit(lines_per_chunk)),
        F.col(times) if times else F.lit(1).cast("bigint"), F.sum,
        lambda carry, cur: F.coalesce(carry, F.lit(0)) + cur, "count")
    return out.select("line_id", "pos", "word", "count")
