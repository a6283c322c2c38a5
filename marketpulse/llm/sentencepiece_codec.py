"""Encoding and decoding of texts with the vocabulary of a SentencePiece model.

An Aho-Corasick automaton over all pieces reads a text once. At each position
its output links give the pieces that end there, and each of them may improve
the best score of the position. For a unigram model that is all. In a BPE model
a piece may only follow another if merging wouldn't have joined them otherwise;
exactly one chain of pieces then reaches each position, the one that the merges
give. Token ids equal those of the sentencepiece library for both kinds.

No piece spans the start of a word, so words are encoded one by one and each
task keeps those it has met, up to ``MAX_WORDS``.
"""

from __future__ import annotations

import os
import re
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.llm.frames import documents, without
from marketpulse.llm.words import pieces
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
MAX_WORDS = 1_000_000
UNKNOWN_PENALTY = 10.0


class Codec(dict):
    """Token ids of words, as packed 32-bit integers; computed when first asked for."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = proto.SentencePiece
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that leave the text as it is can be used")
        self.prefix = SPACE if proto.normalizer_spec.add_dummy_prefix else ""
        self.names = [p.piece for p in proto.pieces]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
        self.silent = {i for i, p in enumerate(proto.pieces) if p.type == kinds.CONTROL}
        normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.scores = [p.score for p in proto.pieces]
        self.least = min(self.scores[i] for i in normal.values()) - UNKNOWN_PENALTY
        self.merges = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        self.ids, self.parts, self.follows = normal, {}, {}
        if self.merges:
            self._find_parts()
        self.known = set("".join(self.ids))
        line = "" if "\n" in self.known else "\n"  # no piece spans the end of a line either
        self.words = re.compile(f"{SPACE}*[^{SPACE}{line}]+|{SPACE}+|\n")
        self.shown = np.array([b"" if i in self.silent else " \u2047 ".encode() if i == self.unknown else
                      bytes([self.byte_of[i]]) if i in self.byte_of else name.replace(SPACE, " ").encode()
                      for i, name in enumerate(self.names)], object)
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()

    def _find_parts(self) -> None:
        """The two pieces whose merge makes each piece, best pieces first.
        A piece that no merge makes can't occur."""
        ordered = sorted(self.ids.items(), key=lambda x: -self.scores[x[1]])
        self.ids = {p: i for p, i in ordered if len(p) == 1}
        for piece, i in ordered:
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is not None and right is not None and self._apart(left, right):
                    self.parts[i] = left, right
                    self.ids[piece] = i
                    break

    def _apart(self, left: int, right: int) -> bool:
        """Whether merging makes ``left`` and ``right`` side by side: at no time
        does the best merge join what then lies on both sides of the border."""
        edge = [left]
        while edge[-1] in self.parts:
            edge.append(self.parts[edge[-1]][1])
        start = [right]
        while start[-1] in self.parts:
            start.append(self.parts[start[-1]][0])
        x, y = edge.pop(), start.pop()
        while True:
            across = self.ids.get(self.names[x] + self.names[y])
            before = self.scores[edge[-1]] if edge else -np.inf
            after = self.scores[start[-1]] if start else -np.inf
            if across is not None and (edge or start):
                joint = self.scores[across]
                if joint > before and joint >= after:  # of equal merges the left one comes first
                    return False
            elif across is not None:
                return False
            if not edge and not start:
                return True
            if before >= after:
                x = edge.pop()
            else:
                y = start.pop()

    def _may_follow(self, left: int, right: int) -> bool:
        if (left, right) not in self.follows:
            if len(self.follows) > MAX_WORDS:
                self.follows.clear()
            self.follows[left, right] = self._apart(left, right)
        return self.follows[left, right]

    def _spell(self, char: str) -> list[int]:
        return [self.bytes[b] for b in char.encode("utf-8", "surrogatepass")] if self.bytes else [self.unknown]

    def encode(self, text: str) -> list[int]:
        """The token ids of ``text``, which has its blanks marked. Characters that no
        piece holds are spelt out."""
        if self.known.issuperset(text):
            return self._chain(text)
        out = []
        for known, run in groupby(text, self.known.__contains__):
            out += self._chain("".join(run)) if known else [i for char in run for i in self._spell(char)]
        return out

    def _chain(self, text: str) -> list[int]:
        """The best chain of pieces through a text of known characters."""
        best = [None] * (len(text) + 1)  # score, last piece, where it starts
        best[0] = 0.0, -1, 0
        for last, (size, piece) in self.automaton.iter(text):
            start, end = last + 1 - size, last + 1
            so_far = best[start]
            if so_far is None or self.merges and (best[end] or start and not self._may_follow(so_far[1], piece)):
                continue
            score = so_far[0] + self.scores[piece]
            if best[end] is None or score > best[end][0]:
                best[end] = score, piece, start
        out, end = [], len(text)
        while end:
            _, piece, end = best[end]
            out.append(piece)
        return out[::-1]

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = np.array(self.encode(word), np.int32).tobytes()
        return ids

    def ids_of(self, text: str | None) -> bytes:
        if not text:
            return b""
        if len(self) > MAX_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, self.words.findall(self.prefix + text.replace(" ", SPACE))))

    def text_of(self, ids: np.ndarray) -> str:
        text = b"".join(self.shown[ids].tolist()).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


_codecs: dict[int, Codec] = {}


def codec_of(model: bytes) -> Codec:
    """The codec for a model, made once in each Python process."""
    key = hash(model)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(model)
    return _codecs[key]


def read_model(folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with token_ids, an array of integers. Null and empty texts have
    no tokens; a column of that name is replaced."""
    docs = without(docs, "token_ids")

    def run(batches):
        codec = codec_of(model)
        for piece in pieces(batches, text):
            packed = [codec.ids_of(t) for t in piece[text].to_pylist()]
            bounds = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(packed), np.int32))
            yield piece.append_column("token_ids", pa.ListArray.from_arrays(pa.array(bounds), values))
        codec.clear()  # the process lives on, and later tasks need the memory

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("token_ids", T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, model: bytes, ids: str = "token_ids") -> DataFrame:
    """``encoded`` with decoded, the text of the tokens; null ids give "". The
    word mark U+2581 in a text can't be told from a blank and comes back as one."""
    encoded = without(encoded, "decoded")

    def run(batches):
        codec = codec_of(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                piece = batch.slice(at, 256)
                lists = piece[ids]
                values, ends = lists.flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
                texts = [codec.text_of(own) for own in np.split(values, ends[:-1])]
                yield piece.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))


def sentencepiece_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its text."""
    model = read_model()
    coded = decode(encode(documents(spark, sf_dir).select("doc_id", "text"), model), model)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))
