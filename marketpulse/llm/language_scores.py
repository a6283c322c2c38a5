"""How much more a document resembles a target corpus than the corpus at large.

Two bigram models, one of the target and one of all other documents, share a
vocabulary, their order and their smoothing. A document's score is the mean
over its words of the loss under the background model less that under the
target model; the higher, the more it resembles the target.

Each text is scored with the counts of the whole corpus less its own, so that it
isn't judged by its own words. Every word and pair of words is counted, known
by a 64-bit hash. Documents are dealt into parts; a part sends each of its
distinct hashes once to the bucket that owns it, and the bucket answers with
their counts in the whole corpus. A word that all documents hold thus costs a
bucket one value for each part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.frames import PART, documents, parts_for, table
from marketpulse.llm.words import BASE, Words, mix, pieces, split_words

SMOOTHING = 8.0        # weight of the unigram estimate, in words


def keys_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The key of each word, which is odd, that of each pair of neighbouring
    words in a text, which is even, and the positions of the pairs' second words."""
    word = words.hashes() | np.uint64(1)
    row = words.rows()
    second = np.flatnonzero(row[1:] == row[:-1]) + 1
    return word, mix(word[second - 1] * np.uint64(BASE) + word[second]) & ~np.uint64(1), second


def packed(values: np.ndarray) -> bytes:
    """Numbers with all their first bytes together, then all second ones and so
    on, which compresses well where they are small or in order."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(np.frombuffer(data, np.uint8).reshape(size, -1).T.tobytes(), kind)


def count_keys(texts: pa.Table, target: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys of ``texts``, by bucket and in order; how often each occurs
    outside and inside the target; and where each bucket but the first begins."""
    found, done = [np.zeros(0, np.uint64)], 0
    counts = [np.zeros(0, np.int64)]
    for piece in pieces([texts], "text"):
        words = split_words(piece["text"])
        word, pair, second = keys_of(words)
        own = target[done:done + piece.num_rows][words.rows()]
        done += piece.num_rows
        keys, at = np.unique(np.concatenate([word, pair]), return_inverse=True)
        found.append(keys)
        counts.append(np.bincount(at * 2 + np.concatenate([own, own[second]]), minlength=2 * len(keys)))
    keys, at = np.unique(np.concatenate(found), return_inverse=True)
    at = (at[:, None] * 2 + [0, 1]).ravel()
    counts = np.bincount(at, np.concatenate(counts), 2 * len(keys)).astype(np.uint32).reshape(-1, 2)
    bucket = ((keys >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    return keys[order], counts[order], np.cumsum(np.bincount(bucket, minlength=buckets))[:-1]


def split_targets(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The texts of a part, and which (1) are of the target, whose ids come as
    rows of their own."""
    wanted = rows["wanted"].to_numpy()
    texts = rows.filter(pa.array(~wanted))
    return texts, np.isin(texts["doc"].to_numpy(), rows["doc"].to_numpy()[wanted]).astype(np.int64)


def own_counts(rows: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
    """For each key (below ``size``), how often its row holds it."""
    _, at, counts = np.unique(rows * size + keys, return_inverse=True, return_counts=True)
    return counts[at]


def target_scores(docs: DataFrame, targets: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, score) for each row of ``docs``; ``targets`` holds the
    ids of the target corpus.

    A text without words scores 0. Rows that share an id get the score of their
    texts together; rows without an id aren't part of the target.
    """
    buckets = parts_for(docs, text, PART)
    part = lambda *of: F.pmod(F.xxhash64(*of, F.lit(1)), F.lit(buckets)).cast("int").alias("part")
    own = docs.select(F.col(id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    ids = targets.select(F.col(id).cast(docs.schema[id].dataType).alias("doc_id")).filter("doc_id is not null").distinct()
    # Ids of the target go to the parts of their documents, which spares a join that moves all texts.
    rows = (own.select("text", F.xxhash64("doc_id").alias("doc"), F.lit(False).alias("wanted"),
                       F.when(F.col("doc_id").isNull(), part("text")).otherwise(part("doc_id")).alias("part"))
            .union(ids.select(F.lit(None).cast("string"), F.xxhash64("doc_id"), F.lit(True), part("doc_id"))))

    def ask(texts: pa.Table) -> pa.Table:
        """A message to every bucket, as each also tells its share of the totals."""
        keys, counts, cut = count_keys(*split_targets(texts), buckets)
        columns = [[packed(np.ascontiguousarray(x)) for x in np.split(column, cut)] for column in (keys, *counts.T)]
        return pa.table({"bucket": pa.array(range(buckets), pa.int32()),
                         "part": pa.array([texts["part"][0].as_py()] * buckets, pa.int32()),
                         **{name: pa.array(c, pa.binary()) for name, c in zip(("keys", "counts0", "counts1"), columns)}})

    def answer(asked: pa.Table) -> pa.Table:
        """To each part the counts of its keys in the background (0) and the target
        (1), in the order asked, with the number of distinct and of all words."""
        keys = [unpacked(k, np.uint64) for k in asked["keys"].to_pylist()]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.stack([np.bincount(at, np.concatenate([unpacked(n, np.uint32) for n in asked[c].to_pylist()]), len(distinct))
                           for c in ("counts0", "counts1")], 1).astype(np.uint32)
        is_word = (distinct & np.uint64(1)) == 1
        total = counts[is_word].sum(0, dtype=np.int64)
        out = [(p, asked["bucket"][0].as_py(), int(is_word.sum()), *map(int, total),
                *(packed(np.ascontiguousarray(c)) for c in counts[i].T))
               for p, i in zip(asked["part"].to_pylist(), np.split(at, np.cumsum([len(k) for k in keys])[:-1]))]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int32(), *[pa.int64()] * 3, *[pa.binary()] * 2))],
                        ["part", "bucket", "words", "total0", "total1", "counts0", "counts1"])

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        texts, target = split_targets(texts)
        keys, _, _ = count_keys(texts, target, buckets)
        order = np.argsort(keys)
        keys, answers = keys[order], answers.take(pa.array(np.argsort(answers["bucket"].to_numpy())))
        size = sum(answers["words"].to_pylist()) + 1
        models = []
        for group in ("0", "1"):
            counts = np.concatenate([unpacked(c, np.uint32) for c in answers["counts" + group].to_pylist()])[order].astype(float)
            models.append((counts, sum(answers["total" + group].to_pylist())))
        n_words, gains, done = [np.zeros(0, np.int64)], [np.zeros(0)], 0
        for piece in pieces([texts], "text"):
            words = split_words(piece["text"])
            word, pair, second = keys_of(words)
            word, pair, row = np.searchsorted(keys, word), np.searchsorted(keys, pair), words.rows()
            n_words.append(np.diff(words.bounds))
            own_word, own_pair = own_counts(row, word, len(keys)), own_counts(row[second], pair, len(keys))
            in_target = target[done:done + piece.num_rows][row]
            done += piece.num_rows
            loss = []
            for group, (counts, total) in enumerate(models):
                own = in_target == group
                of_word = counts[word] - own * own_word
                chance = (of_word + 1) / (total - own * n_words[-1][row] + size)
                chance[second] = (counts[pair] - own[second] * own_pair + SMOOTHING * chance[second]) / (of_word[second - 1] + SMOOTHING)
                loss.append(-np.log(chance))
            gains.append(np.bincount(row, loss[0] - loss[1], len(n_words[-1])))
        return pa.table({"doc": texts["doc"], "n_words": pa.array(np.concatenate(n_words).astype(np.int64)),
                         "gain": pa.array(np.concatenate(gains).astype(float))})

    answers = (rows.groupBy("part").applyInArrow(ask, "bucket int, part int, keys binary, counts0 binary, counts1 binary")
               .groupBy("bucket").applyInArrow(answer, "part int, bucket int, words long, total0 long, total1 long, counts0 binary, counts1 binary"))
    sums = (rows.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(score, "doc long, n_words long, gain double")
            .groupBy("doc").agg(F.sum("n_words").alias("n_words"), F.sum("gain").alias("gain")))
    ids = docs.select(F.col(id).alias("doc_id"))
    return ids.join(sums, F.xxhash64("doc_id") == sums.doc).select(
        "doc_id", "n_words", F.when(F.col("n_words") > 0, F.col("gain") / F.col("n_words")).otherwise(0.0).alias("score"))


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document by its resemblance to those labelled as good."""
    good = table(spark, sf_dir, "labels").filter("quality = 1")
    return target_scores(documents(spark, sf_dir), good)
