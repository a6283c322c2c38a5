"""Counters of 64-bit keys that lose nothing: counting quotient filters.

A key is permuted one to one, which spreads the keys evenly. Its first 16 bits,
the quotient, number a slot; only the other 48, the remainder, are stored, with
the count. As all bits of the remainder are kept, counts are exact and the keys
can be read back. Slots are in order, so filters of many texts can be dealt out
by ranges of slots and merged like sorted lists.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from marketpulse.llm.language_scores import packed, unpacked
from marketpulse.llm.words import mix

SLOTS = 1 << 16
REST = np.uint64(48)


def unmix(x: np.ndarray) -> np.ndarray:
    """The keys that ``mix`` permuted to ``x``."""
    undo = lambda x, shift: x ^ (x >> np.uint64(shift)) ^ (x >> np.uint64(2 * shift))
    x = undo(x, 31) * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = undo(x, 27) * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return undo(x, 30)


class Filter(NamedTuple):
    """A run of slots: the number of keys in each, and the keys' remainders and counts."""

    start: int
    runs: bytes
    remainders: bytes
    counts: bytes

    def read(self) -> tuple[np.ndarray, np.ndarray]:
        """Permuted keys, in order, and their counts."""
        runs = unpacked(self.runs, np.uint32)
        slots = np.repeat(np.arange(self.start, self.start + len(runs), dtype=np.uint64), runs)
        low = np.frombuffer(self.remainders, np.uint8).reshape(6, -1)
        rest = np.zeros((len(slots), 8), np.uint8)
        rest[:, :6] = low.T
        return slots << REST | rest.view(np.uint64)[:, 0], unpacked(self.counts, np.uint32).astype(np.int64)


def count(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct permuted keys, in order, and how often each occurs in ``keys``."""
    return np.unique(mix(keys.astype(np.uint64)), return_counts=True)


def split(keys: np.ndarray, counts: np.ndarray, buckets: int) -> list[Filter]:
    """One filter for each of ``buckets`` equal ranges of slots."""
    slots = (keys >> REST).astype(np.int64)
    borders = np.arange(buckets + 1) * SLOTS // buckets
    cuts = np.searchsorted(slots, borders)
    runs = np.bincount(slots, minlength=SLOTS).astype(np.uint32)
    low = keys.view(np.uint8).reshape(-1, 8)[:, :6]
    counts = counts.astype(np.uint32)
    return [Filter(int(first), packed(runs[first:last]), low[i:j].T.tobytes(), packed(counts[i:j]))
            for first, last, i, j in zip(borders, borders[1:], cuts, cuts[1:])]


def merge(filters: list[Filter]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct permuted keys of all filters, in order, the sums of their counts,
    and for each filter where its keys are among them."""
    read = [f.read() for f in filters]
    keys = np.concatenate([k for k, _ in read])
    order = np.argsort(keys, kind="stable")  # merges the runs, which are in order
    ordered = keys[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]]) if len(keys) else np.zeros(0, bool)
    at = np.empty(len(keys), np.int64)
    at[order] = np.cumsum(new) - 1
    sums = np.add.reduceat(np.concatenate([c for _, c in read])[order], np.flatnonzero(new)) if len(keys) else np.zeros(0, np.int64)
    return ordered[new], sums, np.split(at, np.cumsum([len(k) for k, _ in read])[:-1])
