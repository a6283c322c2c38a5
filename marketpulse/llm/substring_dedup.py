"""Removal of word sequences that occur more than once in a corpus.

Every window of ``width`` consecutive words gets a Rabin-Karp hash. Spark
counts the hashes over the whole corpus, overlapping repeated windows merge
into the longest intervals, and the words inside them go, in every copy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marketpulse.llm.frames import PART, documents, free_name, parts_for, share_of, without
from marketpulse.llm.recurrence import is_in, repeated_hashes, unpacked
from marketpulse.llm.words import covered, pieces, rolling_hash, split_words, window_starts

WIDTH = 35  # words


def cut_repeats(docs: DataFrame, width: int = WIDTH, text: str = "text") -> DataFrame:
    """``docs`` with ``kept_text``, ``n_words`` and ``n_removed``.

    A word goes if a window over it has a word sequence that also starts
    anywhere else, in the same row or another; windows are judged on the input.
    ``kept_text`` joins the other words by single spaces. Null or empty texts,
    and those shorter than a window, lose nothing; a null text has the kept
    text "". Repeated rows are copies of each other. Existing columns with the
    new names are replaced.
    """
    docs = without(docs, *({"kept_text", "n_words", "n_removed"} - {text}))
    part = free_name(docs, "part")
    parts = parts_for(docs, text, PART)
    dealt = docs.withColumn(part, share_of(parts, *[c for c, t in docs.dtypes if t in ("bigint", "int", "string")]))

    def hashes_of(texts):
        words = split_words(texts)
        starts = window_starts(words.bounds, width)
        if not len(starts):
            return np.zeros(0, np.uint64), starts
        return rolling_hash(words.hashes(), width)[starts], words.rows()[starts]

    def cut(own: pa.Table, answers: pa.Table) -> pa.Table:
        known, out = unpacked(answers), []
        for piece in pieces([own], text):
            words = split_words(piece[text])
            starts = window_starts(words.bounds, width)
            gone = np.zeros(len(words.strings), bool)
            if len(starts) and len(known):
                gone = covered(starts[is_in(rolling_hash(words.hashes(), width)[starts], known)], width, len(gone))
            kept = np.concatenate([[0], np.cumsum(~gone)])[words.bounds]
            lists = pa.ListArray.from_arrays(kept.astype(np.int32), words.strings.filter(pa.array(~gone)))
            n = np.diff(words.bounds)
            piece = piece.drop_columns([part])
            for name, values in (("kept_text", pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())), ("n_words", pa.array(n)),
                                 ("n_removed", pa.array(n - np.diff(kept)))):
                piece = piece.append_column(name, values)
            out.append(piece)
        return pa.concat_tables(out) if out else shape.empty_table()

    schema = T.StructType([*docs.schema, T.StructField("kept_text", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    shape = to_arrow_schema(schema)
    answers = repeated_hashes(dealt, text, part, parts, hashes_of)
    return dealt.groupBy(part).cogroup(answers.groupBy("part")).applyInArrow(cut, schema)


def without_repeats(docs: DataFrame, width: int = WIDTH, text: str = "text") -> DataFrame:
    """``docs`` with repeated word sequences cut from their texts; other texts
    stay as they are, white space included, and so do all other columns."""
    aside = {name: free_name(docs, name) for name in docs.columns if name in ("kept_text", "n_words", "n_removed")}
    body = aside.get(text, text)
    cut = cut_repeats(docs.withColumnsRenamed(aside), width, body)
    kept = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col(body))
    return cut.select(*[(kept if c == text else F.col(aside.get(c, c))).alias(c) for c in docs.columns])


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, those removed, and the SHA-256 of what stays."""
    return (cut_repeats(documents(spark, sf_dir).select("doc_id", "text"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))
