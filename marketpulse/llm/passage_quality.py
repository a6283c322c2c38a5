"""Document quality from labelled examples, by attention over passages.

Only whole documents have labels, but often a few passages decide. So each
passage of ``PASSAGE`` words is encoded by itself; gated attention weighs the
passages of a document, and the weighted sum of their encodings gives the score
(attention-based multiple-instance learning). The weights of all parts are
learned together from the document labels.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.llm.frames import documents, table
from marketpulse.llm.words import hash_words, mix, pieces, split_words

PASSAGE = 64      # words
WORD_BINS = 192   # hashed words
SHAPE_BINS = 64   # hashed word shapes: letters, digits and marks
SAMPLE = 4000     # labelled documents that the model is fitted to, at most
HIDDEN, GATE = 24, 12
EPOCHS, BATCH, RATE, DECAY = 30, 64, 0.01, 1e-4


def word_shapes(words: np.ndarray) -> np.ndarray:
    """A number for the shape of each word: its marks, the kind of its first and
    last letter, and its length in steps."""
    if not len(words):
        return np.zeros(0, np.uint64)
    lengths = np.array([len(w) for w in words])
    has = lambda test: np.array([test(w) for w in words], bool).astype(np.uint64)
    shape = has(str.isalpha)
    for k, test in enumerate((str.isupper, str.islower, str.istitle, lambda w: w[-1] in ".!?", lambda w: w[-1] in ",;:",
                              lambda w: any(c in "#*$%&|<>=_{}[]/@~^" for c in w), lambda w: any(c.isdigit() for c in w)), 1):
        shape |= has(test) << np.uint64(k)
    return shape | np.minimum(lengths // 4, 7).astype(np.uint64) << np.uint64(8)


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage, and the bounds of each text's
    passages. A text without words has one empty passage."""
    words = split_words(texts)
    lengths = np.diff(words.bounds)
    n = np.maximum(-(-lengths // PASSAGE), 1)
    bounds = np.concatenate([[0], np.cumsum(n)])
    count = int(bounds[-1])
    coded = words.strings.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).astype(object)
    codes = coded.indices.to_numpy()
    row = words.rows()
    passage = bounds[row] + (np.arange(len(codes)) - words.bounds[row]) // PASSAGE
    size = np.bincount(passage, minlength=count).astype(np.float32)
    share = np.maximum(size, 1)[:, None]
    bins = (hash_words(distinct) % np.uint64(WORD_BINS)).astype(np.int64)
    shapes = (mix(word_shapes(distinct) + np.uint64(1)) % np.uint64(SHAPE_BINS)).astype(np.int64)
    spread = lambda b, width: np.bincount(passage * width + b[codes], minlength=count * width).reshape(count, width).astype(np.float32) / share
    again = np.sort(passage.astype(np.int64) << 32 | codes.astype(np.int64))
    repeated = np.bincount(again[1:][again[1:] == again[:-1]] >> 32, minlength=count) if len(again) else np.zeros(count)
    same = (codes[1:] == codes[:-1]) & (passage[1:] == passage[:-1])
    next_same = np.bincount(passage[1:][same], minlength=count) if len(codes) else np.zeros(count)
    plain = np.stack([repeated / share[:, 0], next_same / share[:, 0], size / PASSAGE, np.ones(count)], 1)
    return np.concatenate([np.sqrt(spread(bins, WORD_BINS)), np.sqrt(spread(shapes, SHAPE_BINS)), plain], 1).astype(np.float32), bounds


class Model(NamedTuple):
    encoder: np.ndarray   # features x HIDDEN
    content: np.ndarray   # HIDDEN x GATE
    gate: np.ndarray      # HIDDEN x GATE
    weigh: np.ndarray     # GATE
    judge: np.ndarray     # HIDDEN + 1


def forward(model: Model, x: np.ndarray, starts: np.ndarray) -> tuple:
    """Scores of the documents whose passages start at ``starts``, and what the
    gradient needs."""
    h = np.tanh(x @ model.encoder)
    t, g = np.tanh(h @ model.content), 1 / (1 + np.exp(-(h @ model.gate)))
    a = (t * g) @ model.weigh
    doc = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
    a = np.exp(a - np.maximum.reduceat(a, starts)[doc])
    a /= np.add.reduceat(a, starts)[doc]
    z = np.add.reduceat(a[:, None] * h, starts)
    score = 1 / (1 + np.exp(-np.clip(z @ model.judge[:-1] + model.judge[-1], -30, 30)))
    return score, h, t, g, a, z, doc


def gradient(model: Model, x: np.ndarray, starts: np.ndarray, label: np.ndarray, weight: np.ndarray) -> Model:
    """Derivative of the weighted cross-entropy by each part of the model."""
    score, h, t, g, a, z, doc = forward(model, x, starts)
    error = (score - label) * weight / weight.sum()
    dz = (error[:, None] * model.judge[:-1])[doc]
    value = (dz * h).sum(1)
    da = a * (value - np.add.reduceat(a * value, starts)[doc])
    dt, dg = da[:, None] * model.weigh * g * (1 - t * t), da[:, None] * model.weigh * t * g * (1 - g)
    dh = (a[:, None] * dz + dt @ model.content.T + dg @ model.gate.T) * (1 - h * h)
    return Model(x.T @ dh, h.T @ dt, h.T @ dg, (t * g).T @ da, np.append(error @ z, error.sum()))


def fit(texts: list[str | None], labels: list[int], seed: int = 0) -> Model:
    """Fit by Adam; both labels weigh the same. Without examples of both, every
    document gets the score 0.5."""
    random = np.random.default_rng(seed)
    x, bounds = encode_passages(pa.array(texts, pa.string()))
    sizes = [(x.shape[1], HIDDEN), (HIDDEN, GATE), (HIDDEN, GATE), (GATE,), (HIDDEN + 1,)]
    model = Model(*[random.normal(0, size[0] ** -0.5, size) for size in sizes])
    label = np.array(labels, float)
    if len(set(labels)) < 2:
        return model._replace(judge=np.zeros(HIDDEN + 1))
    weight = np.where(label > 0, 0.5 / label.mean(), 0.5 / (1 - label.mean()))
    mean, square, step = [np.zeros(s) for s in sizes], [np.zeros(s) for s in sizes], 0
    for _ in range(EPOCHS):
        order = random.permutation(len(label))
        for batch in np.array_split(order, max(len(order) // BATCH, 1)):
            at = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in batch])
            n = np.diff(bounds)[batch]
            step += 1
            change, parts = gradient(model, x[at], np.cumsum(n) - n, label[batch], weight[batch]), []
            for k, (part, d) in enumerate(zip(model, change)):
                mean[k] = 0.9 * mean[k] + 0.1 * d
                square[k] = 0.999 * square[k] + 0.001 * d * d
                move = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
                parts.append(part - RATE * (move + DECAY * part))
            model = Model(*parts)
    return Model(*[p.astype(np.float32) for p in model])


def score_documents(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with score, from 0 to 1; null and empty texts are scored as an
    empty passage. A column of that name is replaced."""
    docs = docs.drop("score")

    def run(batches):
        for piece in pieces(batches, text, 4 << 20):
            x, bounds = encode_passages(piece[text])
            yield piece.append_column("score", pa.array(forward(model, x, bounds[:-1])[0].astype(np.float64)))

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("score", T.DoubleType())]))


def learn(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality",
          sample: int = SAMPLE) -> Model:
    """Fit a model to at most ``sample`` labelled documents, chosen by a hash of
    their ids. Null labels are left out."""
    chosen = (labels.filter(F.col(label).isin(0, 1)).select(id, F.col(label).alias("_label"))
              .orderBy(F.xxhash64(id), id).limit(sample))
    rows = docs.select(id, text).join(F.broadcast(chosen), id).orderBy(F.xxhash64(id), id).select(text, "_label").collect()
    return fit([r[0] for r in rows], [r[1] for r in rows])


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality with a model fitted to labels of two
    thirds of the ids; the other third is held out, to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = documents(spark, sf_dir).select("doc_id", "text")
    model = learn(docs, table(spark, sf_dir, "labels").filter(~held_out))
    return score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                               (F.col("score") >= 0.5).cast("int").alias("predicted"))
