"""Which hashes occur more than once in a whole corpus, told to the documents
that hold them.

Documents are dealt into parts by a hash of their values. Each task sorts the
hashes of a few megabytes of text and sends each distinct one, packed with the
part it came from, to the bucket that owns it. The bucket answers with the
repeated ones, and each part gets the answers for its own documents. A hash
that a task has already seen twice is sent once, so a passage that a third of
all documents share costs a bucket one value for each task, not for each copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketpulse.llm.words import pieces

ONCE, KNOWN, ANSWER = 0, 1, 2
MESSAGE = "bucket int, kind int, parts binary, sizes binary, hashes binary"


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
    return starts, np.diff(np.append(starts, len(values)))


def _messages(buckets, kind, parts, hashes) -> Iterator[tuple]:
    """One row for each bucket: hashes in order of part, and each part's run."""
    order = np.lexsort((parts, buckets))
    buckets, parts, hashes = buckets[order], parts[order], hashes[order]
    for start, size in zip(*_runs(buckets)):
        own = parts[start:start + size]
        at, sizes = _runs(own)
        yield (int(buckets[start]), kind, own[at].astype(np.int32).tobytes(), sizes.astype(np.int32).tobytes(),
               hashes[start:start + size].tobytes())


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def repeated_hashes(docs: DataFrame, text: str, part: str, parts: int,
                    hashes_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """For each part, the hashes of its documents that occur at least twice in
    ``docs``, as rows (part, hashes) of packed unsigned 64-bit integers.

    ``hashes_of`` gets texts and returns hashes with the row number of each.
    """
    buckets = parts

    def ask(batches):
        for piece in pieces(batches, text):
            hashes, rows = hashes_of(piece[text])
            own = piece[part].to_numpy()[rows]
            order = np.argsort(hashes)
            hashes, own = hashes[order], own[order]
            starts, sizes = _runs(hashes)
            once = np.repeat(sizes == 1, sizes)
            home = lambda h: ((h >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32)
            many, known = hashes[starts[sizes > 1]], ~once
            out = [*_messages(home(hashes[once]), ONCE, own[once], hashes[once]),
                   *_messages(home(many), KNOWN, np.zeros(len(many), np.int32), many),
                   *_messages(own[known] % buckets, ANSWER, own[known], hashes[known])]
            yield _batch(out, ["bucket", "kind", "parts", "sizes", "hashes"],
                         [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()])

    def unpack(table: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
        rows = [r for r in zip(*(table[c].to_pylist() for c in ("kind", "parts", "sizes", "hashes"))) if r[0] == kind]
        join = lambda i, t: np.frombuffer(b"".join(r[i] for r in rows), t)
        return join(3, np.uint64), np.repeat(join(1, np.int32), join(2, np.int32))

    def answer(table: pa.Table) -> pa.Table:
        hashes, own = unpack(table, ONCE)
        order = np.argsort(hashes)
        hashes, own = hashes[order], own[order]
        _, sizes = _runs(hashes)
        hit = np.repeat(sizes > 1, sizes) | np.isin(hashes, unpack(table, KNOWN)[0])
        told, to = unpack(table, ANSWER)
        hashes, own = np.concatenate([hashes[hit], told]), np.concatenate([own[hit], to])
        order = np.argsort(own, kind="stable")
        hashes, own = hashes[order], own[order]
        rows = [(int(own[s]), np.unique(hashes[s:s + n]).tobytes()) for s, n in zip(*_runs(own))]
        return pa.Table.from_batches([_batch(rows, ["part", "hashes"], [pa.int32(), pa.binary()])])

    return (docs.select(text, part).mapInArrow(ask, MESSAGE)
            .groupBy("bucket").applyInArrow(answer, "part int, hashes binary"))


def unpacked(answers: pa.Table) -> np.ndarray:
    """All hashes in a part's answers, in order, each once."""
    return np.unique(np.frombuffer(b"".join(answers["hashes"].to_pylist()), np.uint64))


def is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are among ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values
