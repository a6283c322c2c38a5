"""The language of a text, by high-dimensional random vectors.

Each letter has a random vector of +1 and -1. A run of three letters is bound
into one vector: the letters' vectors, rotated by their place in the run, are
multiplied. All runs of a text, bundled into a sum, are its profile, and so are
those of all texts of a language. A text gets the language whose profile has
the smallest angle to its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.llm.frames import documents
from marketpulse.llm.words import pieces

SIZE = 512             # numbers in a vector
RUN = 3                # letters; the border of a word counts as one
UNKNOWN = "und"
SLICE = 1 << 20        # characters read at once
BLOCK = 1 << 10        # distinct runs bound at once


class Letters:
    """Numbers for the letters met so far in this process, from 1, and their
    vectors rotated for each place of a run. The border of a word has number 0."""

    def __init__(self):
        self.number = np.full(0x110000, -1, np.int64)
        self.count = 0
        self.vectors = np.zeros((RUN, 64, SIZE), np.int8)
        self._add(0)

    def _add(self, letter: int) -> int:
        if self.count == self.vectors.shape[1]:
            self.vectors = np.concatenate([self.vectors, np.zeros_like(self.vectors)], 1)
        for place in range(RUN):
            self.vectors[place, self.count] = np.roll(letter_vector(letter), place)
        self.count += 1
        return self.count - 1

    def numbers(self, text: str) -> np.ndarray:
        """Each character's number. Capitals count as small letters."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        numbers = self.number[codes]
        if len(numbers) and numbers.min() < 0:
            for code in np.unique(codes[numbers < 0]).tolist():
                small = ord(chr(code).lower()[0])
                if not chr(code).isalpha():
                    self.number[code] = 0
                elif self.number[small] < 0:
                    self.number[small] = self._add(small)
                self.number[code] = max(self.number[small], 0)
            numbers = self.number[codes]
        return numbers


letters = cache(Letters)


def letter_vector(letter: int) -> np.ndarray:
    """A letter's +1 and -1, the same in every process."""
    return np.random.default_rng(letter).choice(np.array([-1, 1], np.int8), SIZE)


def letter_runs(text: str) -> Iterator[np.ndarray]:
    """Packed runs of ``RUN`` letters within each word and its borders, in slices
    of the text. All that isn't a letter is a border."""
    last = np.zeros(1, np.int64)
    for at in range(0, len(text), SLICE):
        end = np.zeros(int(at + SLICE >= len(text)), np.int64)
        codes = np.concatenate([last, letters().numbers(text[at:at + SLICE]), end])
        codes = codes[np.append(True, (codes[1:] | codes[:-1]) > 0)]
        last = codes[1 - RUN:]
        runs, inner = codes[:len(codes) - RUN + 1], True
        for place in range(1, RUN):
            letter = codes[place:len(codes) - RUN + 1 + place]
            runs = runs << 21 | letter
            inner = inner & (letter > 0) if place < RUN - 1 else inner  # no run reaches into the next word
        yield runs[inner]


def profile(text: str) -> np.ndarray:
    """The sum of the vectors of all letter runs of a text; whole numbers, so it
    doesn't depend on their order."""
    total = np.zeros(SIZE)
    for runs in letter_runs(text):
        runs, counts = np.unique(runs, return_counts=True)
        vectors = letters().vectors
        for at in range(0, len(runs), BLOCK):
            own = runs[at:at + BLOCK]
            bound = vectors[0][own >> 21 * (RUN - 1)]
            for place in range(1, RUN):
                bound *= vectors[place][own >> 21 * (RUN - 1 - place) & 0x1FFFFF]
            total += np.einsum("i,ij->j", counts[at:at + BLOCK].astype(np.float32), bound.astype(np.float32))
    return total


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """The profile of each language, over all texts of ``docs`` with a language.
    Only one profile for each language reaches the driver."""
    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for piece in pieces(batches, "text"):
            for own in pc.unique(piece["lang"]).to_pylist():
                # No run of letters reaches over a blank, so joined texts have the sum of their profiles.
                joined = " ".join(piece.filter(pc.equal(piece["lang"], own))["text"].to_pylist())
                sums[own] = sums.get(own, 0) + profile(joined)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([s.astype(np.int64) for s in sums.values()], pa.list_(pa.int64()))],
                                         ["lang", "sums"])

    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter("text is not null and lang is not null")
    total = (known.mapInArrow(run, "lang string, sums array<long>").select("lang", F.posexplode("sums"))
             .groupBy("lang", "pos").agg(F.sum("col").alias("total"))
             .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "total")))["total"].alias("sums")))
    return {r[0]: np.array(r[1], float) for r in total.orderBy("lang").collect()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score, the cosine between the profiles of text
    and language (0 at least). A text that is null or has no letter gets ``und``
    and 0; of equal languages the first by name counts. Existing columns with
    these names are replaced."""
    docs = docs.drop(*({"lang_pred", "score"} - {text}))
    names = sorted(name for name, own in profiles.items() if own.any())
    unit = np.array([profiles[n] / np.linalg.norm(profiles[n]) for n in names]).reshape(-1, SIZE)

    def run(batches):
        for piece in pieces(batches, text):
            found = []
            for own in map(profile, (t or "" for t in piece[text].to_pylist())):
                length = np.linalg.norm(own)
                if not length or not names:
                    found.append((UNKNOWN, 0.0))
                    continue
                near = unit @ own / length
                found.append((names[near.argmax()], float(np.clip(near.max(), 0, 1))))
            languages, scores = zip(*found)
            yield piece.append_column("lang_pred", pa.array(languages, pa.string())).append_column("score", pa.array(scores, pa.float64()))

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, by profiles of four fifths of those whose
    language is given; the other fifth is held out, to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = documents(spark, sf_dir)
    profiles = learn(docs.filter(~held_out))
    return identify(docs.select("doc_id", "text"), profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
