"""Passages that documents share, by a sparse suffix array.

A suffix array of a corpus has an entry for each word. Here only suffixes that
start at minimisers are kept: the position with the smallest hash of ``ANCHOR``
words among ``SHIFTS`` neighbouring ones. The text alone decides that, so every
passage of ``LEAST`` words has one, at the same place in each copy. Suffixes
with a repeated start are sorted by their words, and neighbours that agree in
enough words match; each match is extended to the left as well, so that both
directions together reach ``LEAST`` words. Matches merge into the longest
passages, as if every window of ``LEAST`` words had been compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.llm.frames import PART, documents, parts_for, share_of
from marketpulse.llm.recurrence import is_in, repeated_hashes, unpacked
from marketpulse.llm.words import Words, mix, pieces, rolling_hash, split_words, window_starts

LEAST = 50    # words of a shared passage
ANCHOR = 20   # words whose hash selects a suffix
SHIFTS = LEAST - ANCHOR + 1


def anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the minimisers of all windows of ``LEAST`` words, and the
    hashes of the words there; of equal hashes in a window the first counts."""
    starts = window_starts(words.bounds, LEAST)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    hashes = rolling_hash(words.hashes(), ANCHOR)
    least, at = hashes.copy(), np.arange(len(hashes))
    span = 1
    while span < SHIFTS:  # least hash of the next `span` positions, by doubling
        step = min(span, SHIFTS - span)
        lower = least[step:] < least[:-step]
        at = np.where(lower, at[step:], at[:-step])
        least = np.where(lower, least[step:], least[:-step])
        span += step
    chosen = np.unique(at[starts])
    return chosen, hashes[chosen]


def contexts(words: Words, at: np.ndarray) -> np.ndarray:
    """For each position, codes of the ``SHIFTS - 1`` words before it and the
    ``LEAST`` words from it on; 0 beyond the document."""
    codes = (words.hashes() >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    row = words.rows()[at]
    index = at[:, None] + np.arange(1 - SHIFTS, LEAST)
    inside = (index >= words.bounds[row][:, None]) & (index < words.bounds[row + 1][:, None])
    return np.where(inside, codes[np.clip(index, 0, max(len(codes) - 1, 0))], np.uint32(0))


def match_neighbours(context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix, how many words before it the first and the last matching
    passage of ``LEAST`` words start; -1 without a match."""
    right = np.ascontiguousarray(context[:, SHIFTS - 1:].astype(">u4"))
    order = np.argsort(right.view(f"S{4 * LEAST}")[:, 0], kind="stable")
    context = context[order]
    right = context[:, SHIFTS - 1:]
    differs = np.concatenate([right[1:] != right[:-1], np.ones((max(len(right) - 1, 0), 1), bool)], 1)
    common = np.concatenate([[0], differs.argmax(1)])  # words shared with the suffix before
    far, near = np.full(len(context), -1), np.full(len(context), -1)
    left = np.zeros(len(context), np.uint64)
    for shift in range(SHIFTS):
        if shift:
            left = mix(left + context[:, SHIFTS - 1 - shift])
        whole = np.flatnonzero((context[:, SHIFTS - 1 - shift] > 0) & (right[:, LEAST - shift - 1] > 0))
        run = np.cumsum(common < LEAST - shift).astype(np.uint64)
        key = mix(left[whole] ^ mix(run[whole]))
        _, which, count = np.unique(key, return_inverse=True, return_counts=True)
        match = whole[count[which] > 1]
        far[match] = shift
        near[match] = np.where(near[match] < 0, shift, near[match])
    back = np.argsort(order)
    return far[back], near[back]


def shared_passages(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, start, end): the longest runs of words, counted from 0, that are
    covered by passages of ``LEAST`` words occurring elsewhere too.

    Null, empty and shorter texts have none. Repeated rows share all they have;
    the passages of rows with one id are reported together.
    """
    parts = parts_for(docs, text, PART)
    dealt = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"), share_of(parts, id, text).alias("part"))
    names = ["task", "doc_id", "at", "far", "near", "context"]

    def hashes_of(texts):
        words = split_words(texts)
        at, hashes = anchors(words)
        return hashes, words.rows()[at]

    def suffixes(own: pa.Table, answers: pa.Table) -> pa.Table:
        """Suffixes at repeated anchors. Copies with the same surroundings in
        one part match at once; one of them goes on to meet those of others."""
        known, found = unpacked(answers), []
        for piece in pieces([own], "text"):
            words = split_words(piece["text"])
            at, hashes = anchors(words)
            hit = is_in(hashes, known)
            at, hashes = at[hit], hashes[hit]
            if len(at):
                row = words.rows()[at]
                found.append((piece["doc_id"].take(pa.array(row)), at - words.bounds[row], hashes, contexts(words, at)))
        doc = pa.chunked_array([c for f in found for c in f[0].chunks], own.schema.field("doc_id").type)
        if not found:
            return pa.table([pa.array([], t) for t in (pa.int32(), doc.type, *[pa.int64()] * 3, pa.binary())], names)
        at, hashes, context = (np.concatenate([f[i] for f in found]) for i in (1, 2, 3))
        packed = pa.array([c.tobytes() for c in context], pa.binary())
        codes = packed.dictionary_encode().indices.to_numpy()
        _, first, count = np.unique(codes, return_index=True, return_counts=True)
        far, near = np.full(len(at), -1), np.full(len(at), -1)
        copies = np.flatnonzero(count[codes] > 1)
        far[copies], near[copies] = whole_matches(context[copies])
        sent = np.zeros(len(at), bool)
        sent[first] = True
        tasks = pa.array((hashes % np.uint64(parts)).astype(np.int32))
        out = pa.table([tasks, doc, pa.array(at), pa.array(far), pa.array(near), pa.array(packed)], names)
        told = out.filter(pa.array(far >= 0)).set_column(5, "context", pa.nulls(int((far >= 0).sum()), pa.binary()))
        told = told.set_column(0, "task", pa.array((told["at"].to_numpy() % parts).astype(np.int32)))
        return pa.concat_tables([out.filter(pa.array(sent)), told])

    def matches(table: pa.Table) -> pa.Table:
        met = table.filter(pc.is_valid(table["context"]))
        far, near = match_neighbours(np.frombuffer(b"".join(met["context"].to_pylist()), np.uint32).reshape(-1, SHIFTS - 1 + LEAST))
        met = met.set_column(3, "far", pa.array(far)).set_column(4, "near", pa.array(near))
        both = pa.concat_tables([met, table.filter(pc.is_null(table["context"]))])
        both = both.filter(pc.greater_equal(both["far"], 0))
        return pa.table({"doc_id": both["doc_id"], "start": pc.subtract(both["at"], both["far"]),
                         "end": pc.add(pc.subtract(both["at"], both["near"]), LEAST)})

    kind = dict(dealt.dtypes)["doc_id"]
    answers = repeated_hashes(dealt, "text", "part", parts, hashes_of)
    found = (dealt.groupBy("part").cogroup(answers.groupBy("part"))
             .applyInArrow(suffixes, f"task int, doc_id {kind}, at long, far long, near long, context binary")
             .groupBy("task").applyInArrow(matches, f"doc_id {kind}, start long, end long").distinct())
    before = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run"))


def whole_matches(context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``match_neighbours`` for suffixes that all have an equal one: what fits
    into the document matches."""
    shifts = np.arange(SHIFTS)
    fits = (context[:, SHIFTS - 1 - shifts] > 0) & (context[:, SHIFTS - 2 + LEAST - shifts] > 0)
    return (np.where(fits.any(1), SHIFTS - 1 - fits[:, ::-1].argmax(1), -1), np.where(fits.any(1), fits.argmax(1), -1))


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's passages of 50 words or more that others hold too."""
    return shared_passages(documents(spark, sf_dir))
