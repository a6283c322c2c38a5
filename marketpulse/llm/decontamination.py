"""Benchmark passages inside documents, also with a few characters changed.

An item of m characters that occurs with at most k edits shares at least
m - q + 1 - k * q of its q-grams with that place, and all of them lie on
neighbouring diagonals (position in the text less position in the item). So
shared q-grams are counted in overlapping bands of diagonals, and only bands
that reach the bound are aligned. The benchmark is a query set that is laid
against all documents in blocks of ``BLOCK_CHARS`` characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from marketpulse.llm.frames import documents, table
from marketpulse.llm.words import pieces, rolling_hash

Q = 12              # characters
EDIT_SHARE = 0.05   # edits allowed for each character of an item
BLOCK_CHARS = 1 << 20
FILTER_BITS = 20


class Items(NamedTuple):
    """A block of benchmark items and the sorted hashes of their q-grams."""
    ids: list
    codes: list[np.ndarray]
    grams: np.ndarray
    item: np.ndarray
    at: np.ndarray
    edits: np.ndarray
    present: np.ndarray


def characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' code points with A-Z in lower case and white space as blanks,
    and the bounds of each text's."""
    texts = [t or "" for t in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    upper = (codes >= 65) & (codes <= 90)
    codes = codes + 32 * upper.astype(np.uint32)
    codes[(codes >= 9) & (codes <= 13)] = 32
    return codes, np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)]).astype(np.int64)


def edit_budget(length: int) -> int:
    """Edits allowed in an item; at least one shared q-gram stays certain."""
    return max(min(int(EDIT_SHARE * length), (length - Q) // Q), 0)


def prepare(rows: list[tuple]) -> Items:
    ids, codes, grams, item, at = [], [], [], [], []
    for id, text in rows:
        own, _ = characters([text.strip()])
        ids.append(id)
        codes.append(own)
        own = rolling_hash(own, Q)
        grams.append(own)
        item.append(np.full(len(own), len(ids) - 1))
        at.append(np.arange(len(own)))
    grams, item, at = np.concatenate(grams), np.concatenate(item), np.concatenate(at)
    order = np.argsort(grams, kind="stable")
    present = np.zeros(1 << FILTER_BITS, bool)
    present[grams >> np.uint64(64 - FILTER_BITS)] = True
    return Items(ids, codes, grams[order], item[order], at[order], np.array([edit_budget(len(c)) for c in codes]), present)


def blocks(benchmark: DataFrame, id: str, text: str) -> Iterator[Items]:
    """The benchmark in blocks; items shorter than a q-gram are no evidence."""
    rows, size = [], 0
    for row in benchmark.select(id, text).filter(F.length(F.trim(text)) >= Q).distinct().toLocalIterator():
        if len(row[1].strip()) < Q:
            continue
        rows.append(tuple(row))
        size += len(row[1])
        if size >= BLOCK_CHARS:
            yield prepare(rows)
            rows, size = [], 0
    if rows:
        yield prepare(rows)


def align(item: np.ndarray, text: np.ndarray, first: int, width: int) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a part of ``text`` whose alignment
    stays on the diagonals ``first`` to ``first + width - 1``, and its end."""
    padded = np.full(len(item) + width, 0xFFFFFFFF, np.uint32)
    low, high = max(first, 0), min(first + len(padded), len(text))
    padded[low - first:max(high, low) - first] = text[low:max(high, low)]
    steps, cost = np.arange(width), np.zeros(width, np.int64)
    for i, code in enumerate(item):
        change = cost + (padded[i:i + width] != code)
        change[:-1] = np.minimum(change[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(change - steps) + steps
    best = int(np.argmin(cost))
    return int(cost[best]), min(first + len(item) + best, len(text))


def regions(texts: list[str | None], items: Items) -> list[tuple[int, int, int, int, int]]:
    """(row, item, start, end, edits) of each place that holds an item."""
    codes, bounds = characters(texts)
    grams = rolling_hash(codes, Q)
    hits = np.flatnonzero(items.present[grams >> np.uint64(64 - FILTER_BITS)])
    low, high = (np.searchsorted(items.grams, grams[hits], side) for side in ("left", "right"))
    rows = np.searchsorted(bounds, hits, "right") - 1
    real = (high > low) & (hits + Q <= bounds[rows + 1])
    hits, rows, low, n = hits[real], rows[real], low[real], (high - low)[real]
    if not len(hits):
        return []
    entry = np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)
    rows, item, at = np.repeat(rows, n), items.item[entry], items.at[entry]
    diagonal = np.repeat(hits, n) - bounds[rows] - at
    width = items.edits[item] + 1
    found = set()
    band = np.floor_divide(diagonal, width)
    keys = np.stack([np.tile(rows, 2), np.tile(item, 2), np.concatenate([band, band - 1]), np.tile(at, 2)], 1)
    keys = keys[np.lexsort(keys.T[::-1])]
    keys = keys[np.concatenate([[True], (keys[1:] != keys[:-1]).any(1)])]
    starts = np.flatnonzero(np.concatenate([[True], (keys[1:, :3] != keys[:-1, :3]).any(1)]))
    for (row, which, band, _), shared in zip(keys[starts], np.diff(np.append(starts, len(keys)))):
        item, k = items.codes[which], int(items.edits[which])
        if shared < len(item) - Q + 1 - k * Q:
            continue
        text = codes[bounds[row]:bounds[row + 1]]
        first, width = int(band) * (k + 1) - k, 4 * k + 2
        edits, end = align(item, text, first, width)
        if edits <= k:
            back = len(text) - end  # the same alignment from its end gives the start
            _, start = align(item[::-1], text[::-1], back - k, 2 * k + 1)
            found.add((int(row), int(which), len(text) - start, end, edits))
    return sorted(found)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(doc_id, item_id, start, end, edits): places, in characters, where
    documents hold a benchmark item with at most ``EDIT_SHARE`` edits.

    Null and empty texts hold nothing; repeated rows and items report each of
    their own; an empty benchmark gives no rows.
    """
    schema = f"doc_id {dict(docs.dtypes)[id]}, item_id {dict(benchmark.dtypes)[item_id]}, start int, end int, edits int"

    def search(items: Items):
        def run(batches):
            for piece in pieces(batches, "text", 4 << 20):
                found = regions(piece["text"].to_pylist(), items)
                row, item, start, end, edits = zip(*found) if found else ([], [], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [piece["id"].take(pa.array(row, pa.int32())), pa.array([items.ids[i] for i in item], kind),
                     *(pa.array(x, pa.int32()) for x in (start, end, edits))], ["doc_id", "item_id", "start", "end", "edits"])
        return run

    from_docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = to_arrow_type(benchmark.schema[item_id].dataType)
    out = docs.sparkSession.createDataFrame([], schema)
    for items in blocks(benchmark, item_id, item_text):
        out = out.union(from_docs.mapInArrow(search(items), schema))
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    def keep(items: Items):
        def run(batches):
            for piece in pieces(batches, text, 4 << 20):
                clean = np.ones(piece.num_rows, bool)
                clean[[r[0] for r in regions(piece[text].to_pylist(), items)]] = False
                yield piece.filter(pa.array(clean))
        return run

    for items in blocks(benchmark, item_id, item_text):
        docs = docs.mapInArrow(keep(items), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every place where a document holds an item of the benchmark."""
    return benchmark_passages(documents(spark, sf_dir), table(spark, sf_dir, "benchmark"))
