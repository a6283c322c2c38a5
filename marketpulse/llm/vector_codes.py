"""Short codes for vectors: each part of a vector is replaced by the number of
the nearest entry in that part's codebook (product quantisation).

Codebooks are improved by Lloyd's rounds that compare only what can have
changed: where a part's entry stayed as it was, its stored distance still holds,
and only entries that moved can beat it. Other parts are compared with all
entries. Components are whole numbers, so results are exact and don't depend on
how the rows are spread.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.llm.frames import free_name, stored, table

PARTS, ENTRIES, ROUNDS = 16, 64, 2
STEPS = 256            # a component is a number of steps of 1 / STEPS
LARGEST = 1 << 24      # steps; components beyond count as this far away
ROWS = 4096            # rows compared at once


def whole_components(vectors: pa.Array, width: int) -> np.ndarray:
    """Components in whole steps, rounded down, as rows of ``PARTS`` parts with
    ``width`` components each; zeros fill up shorter vectors."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    steps = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * STEPS)
    out = np.zeros((len(vectors), PARTS * width), np.int64)
    row = np.repeat(np.arange(len(vectors)), lengths)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.clip(steps, -LARGEST, LARGEST)
    return out.reshape(len(vectors), PARTS, width)


def nearest(part: np.ndarray, entries: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``part`` the nearest of the entries numbered ``among``
    (ascending), and its squared distance; of equal ones the lowest number."""
    chosen = entries[among]
    distance = (part * part).sum(1)[:, None] - 2 * part @ chosen.T + (chosen * chosen).sum(1)
    best = distance.argmin(1)
    return among[best], distance[np.arange(len(part)), best]


def reassign(part: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, error: np.ndarray) -> None:
    """Bring ``code`` and ``error`` of one part up to date after the entries
    marked in ``moved`` have moved. Assignments were exact before."""
    active = np.flatnonzero(moved)
    if not len(active):
        return
    lost = moved[code]
    code[lost], error[lost] = nearest(part[lost], entries, np.arange(len(entries)))
    held = np.flatnonzero(~lost)
    rival, distance = nearest(part[held], entries, active)
    better = (distance < error[held]) | (distance == error[held]) & (rival < code[held])
    code[held[better]], error[held[better]] = rival[better], distance[better]


def _fixed(values: np.ndarray) -> pa.Array:
    """Each row's numbers as bytes."""
    return pa.array([row.tobytes() for row in values], pa.binary())


def _numbers(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    """The numbers of all rows, each row in ``shape``."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, *shape).astype(np.int64)


def encode(vectors: DataFrame, vector: str, id: str, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` without ``vector`` but with ``code``, two hex digits for each
    part, and ``error``, the squared distance in steps; and the codebooks, by
    part, entry and position.

    Codebooks start as the parts of the ``entries`` smallest ids, 256 at most (null
    ids come last; fewer vectors make fewer entries). Each round assigns every
    part to its nearest entry and replaces entries by the mean of their parts,
    rounded down. Vectors that are null or hold nulls, NaN or infinity are left
    out; shorter ones are filled up with zeros. Existing columns named like the
    new ones are replaced.
    """
    usable = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.filter(usable).drop("code", "error")
    length, farthest = kept.agg(F.max(F.size(vector)), F.max(F.aggregate(
        vector, F.lit(0.0), lambda a, x: F.greatest(a, F.abs(x.cast("double")))))).first()
    width = max(-(-(length or 0) // PARTS), 1)
    reach = min(int((farthest or 0) * STEPS) + 1, LARGEST)
    small = np.int16 if reach < 1 << 15 else np.int32  # of components
    wide = np.int32 if 4 * width * reach * reach < 1 << 31 else np.int64  # of distances

    first = kept.select(id, vector).orderBy(F.col(id).asc_nulls_last(), vector).limit(entries).collect()
    books = whole_components(pa.array([r[1] for r in first], pa.list_(pa.float64())), width).swapaxes(0, 1)
    steps, codes, errors = (free_name(kept, n) for n in ("steps", "codes", "errors"))
    others = [f for f in kept.schema if f.name != vector]
    names = [f.name for f in others]

    def assigned(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None, last: bool) -> DataFrame:
        """Rows with the nearest entries and their distances. ``moved`` marks the
        entries that differ from the last time, if there was one."""
        def run(batches):
            for piece in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
                if moved is None:
                    parts = whole_components(piece[vector], width)
                    found = [nearest(parts[:, p], books[p], np.arange(books.shape[1])) for p in range(PARTS)]
                    code, error = (np.stack(x, 1) for x in zip(*found))
                else:
                    parts, code = _numbers(piece[steps], small, PARTS, width), _numbers(piece[codes], np.uint8, PARTS)
                    error = _numbers(piece[errors], wide, PARTS)
                    for p in range(PARTS):
                        reassign(parts[:, p], books[p], moved[p], code[:, p], error[:, p])
                new = [_fixed(code.astype(np.uint8))]
                new += [pa.array(error.sum(1))] if last else [_fixed(error.astype(wide)), _fixed(parts.astype(small))]
                yield pa.RecordBatch.from_arrays([*(piece[n] for n in names), *new], schema.names)

        new = [T.StructField("error", T.LongType())] if last else [T.StructField(n, T.BinaryType()) for n in (errors, steps)]
        schema = T.StructType([*others, T.StructField(codes, T.BinaryType()), *new])
        return stored(rows.mapInArrow(run, schema), "vector-codes")

    def improved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
        """Entries at the mean of their parts; unused ones stay."""
        size = books.shape[1]

        def run(batches):
            sums, counts = np.zeros(books.size, np.int64), np.zeros(PARTS * size, np.int64)
            for batch in batches:
                parts = _numbers(batch[steps], small, PARTS * width)
                cell = _numbers(batch[codes], np.uint8, PARTS) + np.arange(PARTS) * size
                counts += np.bincount(cell.ravel(), minlength=len(counts))
                at = cell[:, :, None] * width + np.arange(width)
                sums += np.bincount(at.ravel(), parts.ravel(), len(sums)).astype(np.int64)
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(sums.reshape(-1, width)[used]), pa.list_(pa.int64()))],
                                             ["cell", "n", "sums"])

        total = (rows.select(steps, codes).mapInArrow(run, "cell long, n long, sums array<long>")
                 .select("cell", "n", F.posexplode("sums")).groupBy("cell", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total")))
        new = books.reshape(-1, width).copy()
        for cell, place, n, total in total.collect():  # a row for each component of the codebooks
            new[cell, place] = total // n
        return new.reshape(books.shape)

    rows, moved = kept, None
    for _ in range(rounds):
        rows = assigned(rows, books, moved, False)
        new = improved(rows, books)
        books, moved = new, (new != books).any(2)
    rows = assigned(rows, books, moved, True)
    return rows.select(*names, F.lower(F.hex(codes)).alias("code"), "error"), books


def fingerprint(books: np.ndarray) -> str:
    """SHA-256 of the codebooks' components in order, as text."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The code of each embedding and its error, with the error of all that share its label."""
    coded, books = encode(table(spark, sf_dir, "embeddings").select("vec_id", "embedding", "label"), "embedding", "vec_id")
    # Written once, so that the planner knows how small it is.
    by_label = stored(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(fingerprint(books)).alias("codebooks_sha256"))
