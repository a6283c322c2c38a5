"""Token ids of a corpus in files that give any token without decoding others.

Ids are stored as directly addressable codes. The low byte of every id lies in
the first level. A bitmap says which ids go on in the next level, and a
directory of the bits set before each block of the bitmap says where. Token i
then takes one look at each level.

A file row holds a segment: whole documents in ascending order of id, of about
``SEGMENT`` tokens.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketpulse.llm.frames import documents, shuffle_width, stored
from marketpulse.llm.words import pieces

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEGMENT = 1 << 20
BLOCK = 64            # bytes of a bitmap between two entries of its directory
MAX_WORDS = 1_000_000
MAGIC = b"DAC1"


class DirectCodes:
    """A sequence of ids below 2**32, packed by ``pack``."""

    def __init__(self, packed: bytes):
        if packed[:4] != MAGIC:
            raise ValueError("not a block of directly addressable codes")
        at, self.levels = 4, []
        while at < len(packed):
            size, = struct.unpack_from("<I", packed, at)
            marks, blocks = -(-size // 8), -(-size // (8 * BLOCK))
            take = lambda start, n, kind: np.frombuffer(packed, kind, n, start)
            at += 4
            self.levels.append((take(at, size, np.uint8), take(at + size, marks, np.uint8),
                                take(at + size + marks, blocks, "<u4")))
            at += size + marks + 4 * blocks

    @staticmethod
    def pack(ids: np.ndarray) -> bytes:
        out, rest = [MAGIC], ids.astype(np.uint32)
        while len(rest):
            more = rest > 0xFF
            marks = np.packbits(more, bitorder="little")
            ones = np.add.reduceat(np.bitwise_count(marks), np.arange(0, len(marks), BLOCK), dtype=np.uint32)
            before = (np.cumsum(ones) - ones).astype("<u4")
            out += [struct.pack("<I", len(rest)), rest.astype(np.uint8).tobytes(), marks.tobytes(), before.tobytes()]
            rest = rest[more] >> 8
        return b"".join(out)

    def __len__(self) -> int:
        return len(self.levels[0][0]) if self.levels else 0

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = shift = 0
        for codes, marks, before in self.levels:
            value |= int(codes[i]) << shift
            byte, bit = divmod(i, 8)
            if not marks[byte] >> bit & 1:
                break
            block = byte // BLOCK
            i = (int(before[block]) + int(np.bitwise_count(marks[block * BLOCK:byte]).sum())
                 + int(marks[byte] & (1 << bit) - 1).bit_count())
            shift += 8
        return value

    def all(self) -> np.ndarray:
        value = np.zeros(0, np.uint32)
        for codes, marks, _ in reversed(self.levels):
            above, value = value, codes.astype(np.uint32)
            if len(above):
                value[np.unpackbits(marks, count=len(codes), bitorder="little").astype(bool)] |= above << np.uint32(8)
        return value


class WordIds(dict):
    """Packed ids of words with the blanks before them. The tokenizer never
    joins characters across the start of such a run of blanks, nor a letter or
    digit with the point or comma after it, so texts are encoded word by word
    and each task keeps the words it has met."""

    WORD = re.compile(r"[ \n]*+[^\W_]++(?=[.,])|[ \n]*+[^ \n]++|[ \n]++")
    OTHER_BLANKS = re.compile(r"[^\S \n]")

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.whole(word)
        return ids

    def ids_of(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.OTHER_BLANKS.search(text):
            return self.whole(text)
        if len(self) > MAX_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, self.WORD.findall(text)))


_encoders: dict[int, WordIds] = {}


def encoder(tokenizer: str) -> WordIds:
    """The encoder for a tokenizer's JSON text, made once in each Python process."""
    key = hash(tokenizer)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordIds(tokenizer)
    return _encoders[key]


def write_tokens(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encode every text, add ``end_id``, and write the ids in ascending order
    of document id; returns the files as a table of segments (part, segment,
    n_tokens, doc_ids, lengths, codes).

    A null or empty text is the end id alone. Rows that share an id are written
    one after the other, those without an id first.
    """
    kind = dict(docs.dtypes)[id]

    def pack(batches):
        words, part, segment = encoder(tokenizer), TaskContext.get().partitionId(), 0
        ids, lengths, packed, size = [], [], [], 0
        end = np.array([end_id], np.uint32).tobytes()

        def row():
            codes = DirectCodes.pack(np.frombuffer(b"".join(packed), np.uint32))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([segment], pa.int32()), pa.array([size], pa.int64()),
                 pa.array([ids], pa.list_(key)), pa.array([lengths], pa.list_(pa.int64())), pa.array([codes], pa.binary())],
                ["part", "segment", "n_tokens", "doc_ids", "lengths", "codes"])

        for piece in pieces(batches, "text"):
            key = piece["id"].type
            for doc, body in zip(piece["id"].to_pylist(), piece["text"].to_pylist()):
                packed.append(words.ids_of(body) + end)
                ids.append(doc)
                lengths.append(len(packed[-1]) // 4)
                size += lengths[-1]
                if size >= SEGMENT:
                    yield row()
                    ids, lengths, packed, size, segment = [], [], [], 0, segment + 1
        if ids:
            yield row()

    ordered = (docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
               .repartitionByRange(2 * shuffle_width(docs.sparkSession), "id").sortWithinPartitions("id"))
    return stored(ordered.mapInArrow(pack, f"part int, segment int, n_tokens long, doc_ids array<{kind}>, "
                                           "lengths array<long>, codes binary"), "tokens")


def with_starts(files: DataFrame) -> DataFrame:
    """``files`` with start, the number of tokens in all segments before."""
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    inside = Window.partitionBy("part").orderBy("segment")
    sizes = files.select("part", "segment", (F.sum("n_tokens").over(inside) - F.col("n_tokens")).alias("inside"))
    starts = sizes.join(parts, "part").select("part", "segment", (F.col("before") + F.col("inside")).alias("start"))
    return files.join(stored(starts, "starts"), ["part", "segment"])


def read_documents(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document in the files."""
    key = files.schema["doc_ids"].dataType.elementType.simpleString()

    def read(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                ids = DirectCodes(batch["codes"][row].as_py()).all()
                lengths = np.array(batch["lengths"][row].as_py(), np.int64)
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[end - n:end].tobytes()) for n, end in zip(lengths, ends)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][row].values, pa.array(batch["start"][row].as_py() + ends - lengths),
                     pa.array(lengths), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (with_starts(files).select("doc_ids", "lengths", "codes", "start")
            .mapInArrow(read, f"doc_id {key}, start long, n_tokens long, ids_crc32 long"))


def tokens_at(files: DataFrame, positions: DataFrame) -> DataFrame:
    """(position, token) for each position in the corpus that ``positions`` lists;
    those past its end give no row."""
    def look(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                codes, at = DirectCodes(batch["codes"][row].as_py()), batch["at"][row].as_py()
                start = batch["start"][row].as_py()
                yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array([codes[i - start] for i in at], pa.int64())],
                                                 ["position", "token"])

    segments = with_starts(files)
    near = F.floor(F.col("start") / SEGMENT)
    spans = segments.select("part", "segment", "start", "n_tokens", F.explode(F.sequence(
        near, F.floor((F.col("start") + F.col("n_tokens") - 1) / SEGMENT))).alias("near"))
    asked = positions.select(F.col("position").cast("long").alias("position"), F.floor(F.col("position") / SEGMENT).alias("near"))
    found = (asked.join(spans, "near").filter("position >= start and position < start + n_tokens")
             .groupBy("part", "segment").agg(F.collect_list("position").alias("at")))
    return segments.join(found, ["part", "segment"]).select("codes", "start", "at").mapInArrow(look, "position long, token long")


def read_tokenizer(folder: str | None = None) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def token_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' tokens and read from the files where each document
    starts, how long it is, and a checksum of its ids."""
    return read_documents(write_tokens(documents(spark, sf_dir), read_tokenizer()))
