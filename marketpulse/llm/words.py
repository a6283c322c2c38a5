"""Words of many texts as flat numpy arrays, for functions inside Spark's Arrow maps.

A word is a run of characters other than space and the control characters
0x09 to 0x0D. All rows' words lie in one array; ``bounds[i]:bounds[i + 1]``
are those of row ``i``. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15  # odd base of the rolling hashes, modulo 2**64


def hash_words(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each string, the same in every process."""
    return pd.util.hash_array(words, categorize=False) if len(words) else np.zeros(0, np.uint64)


class Words(NamedTuple):
    strings: pa.Array
    bounds: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash for each word; each distinct word is hashed once.
        ``lower`` takes A-Z for a-z."""
        coded = self.strings.dictionary_encode()
        distinct = pc.ascii_lower(coded.dictionary) if lower else coded.dictionary
        distinct = distinct.to_numpy(zero_copy_only=False).astype(object)
        return hash_words(distinct)[coded.indices.to_numpy()]

    def rows(self) -> np.ndarray:
        """The row number of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: pa.Array) -> Words:
    """Words of each text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = pc.ascii_split_whitespace(texts)
    strings = lists.flatten()
    full = pc.greater(pc.binary_length(strings), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(full)])
    at = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return Words(strings.filter(pa.array(full)), before[at])


def rolling_hash(codes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` codes, by doubling.

    The hash of a run of a + b codes is hash(first a) * BASE**b + hash(last b).
    """
    codes = codes.astype(np.uint64, copy=False)
    if len(codes) < width:
        return np.zeros(0, np.uint64)
    size, run = 1, codes
    done, out = 0, None
    while True:
        if width & size:
            if out is None:
                out = run
            else:
                n = min(len(out), len(run) - done)
                out = out[:n] * np.uint64(pow(BASE, size, 1 << 64)) + run[done:done + n]
            done += size
        if done == width:
            break
        run = run[:-size] * np.uint64(pow(BASE, size, 1 << 64)) + run[size:]
        size *= 2
    return mix(out[:len(codes) - width + 1])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Positions at which a run of ``width`` words of one row starts."""
    lengths = np.maximum(np.diff(bounds) - width + 1, 0)
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[:-1] - (ends - lengths), lengths)


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a run of ``width`` from one of ``starts``."""
    edges = np.zeros(size + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return np.cumsum(edges[:-1]) > 0


def pieces(batches: Iterable[pa.RecordBatch | pa.Table], text: str,
           limit: int = 4 << 20) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut batches so that each piece holds about ``limit`` bytes of text (a
    longer text is a piece of its own), which bounds a task's memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        number = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(number)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
