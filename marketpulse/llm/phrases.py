"""Phrases of two to four words that occur together more often than their parts suggest.

Texts are read once and kept as blocks of word numbers. Frequent words get ids;
pairs of them are counted as packed ids, and so are longer phrases, whose pairs
all have to be frequent. Each block counts its own phrases in a quotient filter,
whose slots are dealt out to buckets; a bucket merges the filters of all blocks,
and tells each block the ids of its frequent pairs. Nothing is estimated, and a
phrase that all documents hold costs its bucket one counter for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.llm import quotient_filters as Q
from marketpulse.llm.frames import documents, parts_for, stored
from marketpulse.llm.language_scores import packed, unpacked
from marketpulse.llm.words import hash_words, pieces

LEAST = 30             # occurrences of a phrase
INSIDE = 80            # per cent of a phrase's occurrences within a longer one that make it part of that
TOP = 2000             # phrases for each language
UNKNOWN = "und"        # language of documents without one
BLOCK = 8 << 20        # bytes of text
ROW = 1 << 16          # words of a block in a row
BUCKET = 16 << 20      # bytes of text for each bucket

WORD, PAIR, TRIPLE, QUAD = 1, 2, 3, 4
BLOCKS = "block long, place int, text binary, bucket int, codes binary, counts binary, words string"
TOLD = "block long, level int, keys binary, ids binary, counts binary, words string"
FILTERS = "bucket int, block long, level int, start int, runs binary, remainders binary, counts binary"


def _table(schema: dict[str, pa.DataType], rows: list[tuple]) -> pa.Table:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.table([pa.array(c, t) for c, t in zip(columns, schema.values())], list(schema))


_BLOCKS = {"block": pa.int64(), "place": pa.int32(), "text": pa.binary(), "bucket": pa.int32(), "codes": pa.binary(), "counts": pa.binary(), "words": pa.string()}
_TOLD = {"block": pa.int64(), "level": pa.int32(), "keys": pa.binary(), "ids": pa.binary(), "counts": pa.binary(),
         "words": pa.string()}
_FILTERS = {"bucket": pa.int32(), "block": pa.int64(), "level": pa.int32(), "start": pa.int32(), "runs": pa.binary(),
            "remainders": pa.binary(), "counts": pa.binary()}


def numbered_words(texts: pa.Array, lang: str) -> tuple[np.ndarray, pa.Array]:
    """The number of each word, from 1, with 0 at the end of each piece of text,
    and the words by number, each after its language, in hex digits, and a tab."""
    texts = pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    texts = pc.binary_join_element_wise(texts, *pa.array(["\n", ""], texts.type))
    texts = pc.replace_substring_regex(texts, r"[.,;:!?\n\x0b\x0c\r]", " \n ")
    words = pc.split_pattern(pc.replace_substring(texts, "\t", " "), " ").flatten()
    words = words.filter(pc.greater(pc.binary_length(words), 0)).dictionary_encode()
    numbers = words.indices.to_numpy() + 1
    numbers[numbers == pc.index(words.dictionary, "\n").as_py() + 1] = 0
    known = words.dictionary.filter(pc.not_equal(words.dictionary, "\n"))
    numbers[numbers > pc.index(words.dictionary, "\n").as_py()] -= 1
    return numbers, pc.binary_join_element_wise(*pa.array([lang.encode().hex()], texts.type), known, *pa.array(["\t"], texts.type))


def block_rows(block: int, parts: list[tuple[np.ndarray, pa.Array]], buckets: int) -> pa.RecordBatch:
    """The numbers of all words, frequent words first, which packs them well, and
    for each bucket the words that it owns, with their numbers and counts."""
    words = pa.concat_arrays([w for _, w in parts]).dictionary_encode()
    new = np.split(words.indices.to_numpy() + 1, np.cumsum([len(w) for _, w in parts])[:-1])
    codes = np.concatenate([np.append(np.int32(0), own)[numbers] for (numbers, _), own in zip(parts, new)])
    counts = np.bincount(codes, minlength=len(words.dictionary) + 1).astype(np.uint32)
    order = np.append(0, np.argsort(-counts[1:].astype(np.int64), kind="stable") + 1)
    rank = np.zeros(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    bucket = (hash_words(words.dictionary.to_numpy(zero_copy_only=False)) % np.uint64(buckets)).astype(np.int64)
    owned = np.argsort(bucket, kind="stable")
    cuts = np.append(0, np.cumsum(np.bincount(bucket, minlength=buckets)))
    texts = pc.binary_join(pa.LargeListArray.from_arrays(cuts, words.dictionary.take(pa.array(owned))), pa.scalar("\n", words.dictionary.type))
    rows = [(block, i, packed(rank[codes[i:i + ROW]]), None, None, None, None) for i in range(0, len(codes), ROW)]
    rows += [(block, None, None, b, packed(rank[owned[i:j] + 1]), packed(counts[owned[i:j] + 1]), text)
             for b, (i, j, text) in enumerate(zip(cuts, cuts[1:], texts.to_pylist())) if j > i]
    return _table(_BLOCKS, rows).to_batches()[0]


def text_blocks(docs: DataFrame, text: str, lang: str, buckets: int) -> DataFrame:
    """The words of all texts in blocks of about ``BLOCK`` bytes, stored once, with
    what each block asks the buckets."""
    def cut(batches):
        block, parts, size = TaskContext.get().partitionId() << 32, [], 0
        for piece in pieces(batches, "text"):
            for own in pc.unique(piece["lang"]).to_pylist():
                parts.append(numbered_words(piece.filter(pc.equal(piece["lang"], own))["text"], own))
            size += pc.sum(pc.binary_length(piece["text"])).as_py() or 0
            if size >= BLOCK:
                yield block_rows(block, parts, buckets)
                block, parts, size = block + 1, [], 0
        if parts:
            yield block_rows(block, parts, buckets)
        pa.default_memory_pool().release_unused()

    rows = docs.select(F.col(text).cast("string").alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"))
    return stored(rows.mapInArrow(cut, BLOCKS), "blocks")


def frequent_words(blocks: DataFrame, buckets: int, least: int) -> DataFrame:
    """To each block the ids of its frequent words, and, without a block, all
    frequent words with ids and counts, and the number of words of each language."""
    def answer(asked: pa.Table) -> pa.Table:
        bucket = asked["bucket"][0].as_py()
        coded = pc.list_flatten(pc.split_pattern(asked["words"].combine_chunks(), "\n")).dictionary_encode()
        at = coded.indices.to_numpy()
        counts = np.bincount(at, np.concatenate([unpacked(c, np.uint32) for c in asked["counts"].to_pylist()]),
                             len(coded.dictionary)).astype(np.int64)
        often = counts >= least
        ids = np.where(often, np.cumsum(often) * buckets - bucket, 0)
        check_ids(ids)
        codes = [unpacked(c, np.uint32) for c in asked["codes"].to_pylist()]
        rows = [(block, WORD, packed(own[i > 0]), packed(i[i > 0].astype(np.uint32)), None, None)
                for block, own, i in zip(asked["block"].to_pylist(), codes, np.split(ids[at], np.cumsum([len(c) for c in codes])[:-1]))]
        rows.append((None, WORD, None, packed(ids[often]), packed(counts[often]), "\n".join(coded.dictionary.filter(pa.array(often)).to_pylist())))
        langs = pc.replace_substring_regex(coded.dictionary, r"\t.*", "").dictionary_encode()
        totals = np.bincount(langs.indices.to_numpy(), counts, len(langs.dictionary)).astype(np.int64)
        rows.append((None, 0, None, packed(totals * 0), packed(totals), "\n".join(langs.dictionary.to_pylist())))
        return _table(_TOLD, rows)

    asked = blocks.filter("bucket is not null").select("bucket", "block", "codes", "counts", "words")
    return stored(asked.groupBy("bucket").applyInArrow(answer, TOLD), "words")


def check_ids(ids: np.ndarray) -> None:
    if len(ids) and ids.max() >> 32:
        raise ValueError("more than four billion frequent words or pairs")


def word_ids(block: pa.Table, told: pa.Table) -> np.ndarray:
    """The id of each word of a block; 0 for rare ones and between pieces of text."""
    rows = sorted(zip(block["place"].to_pylist(), block["text"].to_pylist()))
    codes = np.concatenate([unpacked(text, np.uint32) for _, text in rows])
    ids = np.zeros(codes.max(initial=0) + 1, np.uint64)
    for level, keys, own in zip(*(told[c].to_pylist() for c in ("level", "keys", "ids"))):
        if level == WORD:
            ids[unpacked(keys, np.uint32)] = unpacked(own, np.uint32)
    return ids[codes]


def pair_keys(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed ids of neighbouring words, and where both are frequent."""
    return ids[:-1] << np.uint64(32) | ids[1:], (ids[:-1] > 0) & (ids[1:] > 0)


def _asked(block: int, level: int, keys: np.ndarray, buckets: int) -> Iterator[tuple]:
    for bucket, own in enumerate(Q.split(*Q.count(keys), buckets)):
        if own.counts:
            yield level * buckets + bucket, block, level, *own


def _merged(asked: pa.Table):
    return Q.merge([Q.Filter(*f) for f in zip(*(asked[c].to_pylist() for c in Q.Filter._fields))])


def frequent_pairs(blocks: DataFrame, words: DataFrame, buckets: int, least: int) -> DataFrame:
    """To each block the ids of its frequent pairs of words, and, without a
    block, all frequent pairs with ids and counts."""
    def ask(block: pa.Table, told: pa.Table) -> pa.Table:
        if not block.num_rows:
            return _table(_FILTERS, [])
        keys, full = pair_keys(word_ids(block, told))
        return _table(_FILTERS, list(_asked(block["block"][0].as_py(), PAIR, keys[full], buckets)))

    def answer(asked: pa.Table) -> pa.Table:
        keys, counts, at = _merged(asked)
        often = counts >= least
        ids = np.where(often, np.cumsum(often) * buckets - asked["bucket"][0].as_py() % buckets, 0)
        check_ids(ids)
        rows = [(block, PAIR, packed(keys[own]), packed(ids[own].astype(np.uint32)), None, None)
                for block, own in zip(asked["block"].to_pylist(), (i[often[i]] for i in at))]
        rows.append((None, PAIR, packed(Q.unmix(keys[often])), packed(ids[often]), packed(counts[often]), None))
        return _table(_TOLD, rows)

    own = words.filter("block is not null").select("block", "level", "keys", "ids")
    asked = blocks.filter("text is not null").select("block", "place", "text").groupBy("block").cogroup(own.groupBy("block")).applyInArrow(ask, FILTERS)
    return stored(asked.groupBy("bucket").applyInArrow(answer, TOLD), "pairs")


def frequent_longer(blocks: DataFrame, words: DataFrame, pairs: DataFrame, buckets: int, least: int) -> DataFrame:
    """All frequent phrases of three words (a pair and a word) and of four (two
    pairs), with counts."""
    def ask(block: pa.Table, told: pa.Table) -> pa.Table:
        if not block.num_rows:
            return _table(_FILTERS, [])
        word = word_ids(block, told)
        known = [(unpacked(k, np.uint64), unpacked(i, np.uint32))
                 for level, k, i in zip(*(told[c].to_pylist() for c in ("level", "keys", "ids"))) if level == PAIR]
        if not known:
            return _table(_FILTERS, [])
        keys, ids = (np.concatenate(x) for x in zip(*known))
        order = np.argsort(keys)
        keys, ids = np.append(keys[order], 0), np.append(ids[order], 0).astype(np.uint64)
        asked, full = pair_keys(word)
        asked = Q.mix(asked)
        at = np.searchsorted(keys[:-1], asked)
        pair = np.where(full & (keys[at] == asked), ids[at], np.uint64(0))
        three = (pair[:-1] > 0) & (pair[1:] > 0)
        four = three[:-1] & three[1:]
        triples = (pair[:-1] << np.uint64(32) | word[2:])[three]
        quads = (pair[:-2] << np.uint64(32) | pair[2:])[four]
        number = block["block"][0].as_py()
        return _table(_FILTERS, [*_asked(number, TRIPLE, triples, buckets), *_asked(number, QUAD, quads, buckets)])

    def answer(asked: pa.Table) -> pa.Table:
        keys, counts, _ = _merged(asked)
        often = counts >= least
        return _table(_TOLD, [(None, asked["level"][0].as_py(), packed(Q.unmix(keys[often])), packed(counts[often] * 0),
                               packed(counts[often]), None)])

    own = words.unionByName(pairs).filter("block is not null").select("block", "level", "keys", "ids")
    asked = blocks.filter("text is not null").select("block", "place", "text").groupBy("block").cogroup(own.groupBy("block")).applyInArrow(ask, FILTERS)
    return asked.groupBy("bucket").applyInArrow(answer, TOLD)


def unpack_rows(found: DataFrame) -> DataFrame:
    """A row for each frequent word or phrase: its own id, count, the ids of its
    two parts, and a word's text."""
    def run(batches):
        for batch in batches:
            for level, keys, ids, counts, words in zip(*(batch[c].to_pylist() for c in ("level", "keys", "ids", "counts", "words"))):
                ids, counts = unpacked(ids, np.int64), unpacked(counts, np.int64)
                keys = unpacked(keys, np.uint64) if keys else np.zeros(len(ids), np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), level, np.int32)), pa.array(ids), pa.array(counts),
                     pa.array((keys >> np.uint64(32)).astype(np.int64)), pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)),
                     pa.array(words.split("\n") if words else [None] * len(ids), pa.string())], ["level", "id", "f", "first", "second", "word"])

    return (found.filter("block is null").select("level", "keys", "ids", "counts", "words")
            .mapInArrow(run, "level int, id long, f long, first long, second long, word string"))


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """How often words and phrases of up to four words occur, as (lang, phrase,
    size, f) for those with at least ``least`` occurrences, and (lang, n), the
    number of all words.

    A-Z count as a-z. Phrases don't reach over ``.,;:!?`` or the end of a line;
    their words are separated by blanks or tabs. Null texts are empty, and a
    null language counts as ``und``.
    """
    buckets = min(parts_for(docs, text, BUCKET), Q.SLOTS)
    blocks = text_blocks(docs, text, lang, buckets)
    words = frequent_words(blocks, buckets, least)
    pairs = frequent_pairs(blocks, words, buckets, least)
    longer = stored(unpack_rows(frequent_longer(blocks, words, pairs, buckets, least)), "longer")
    rows = unpack_rows(words)
    name = lambda hex: F.decode(F.unhex(hex), "utf-8").alias("lang")
    totals = rows.filter("level = 0").groupBy(name("word")).agg(F.sum("f").alias("n"))
    known = stored(rows.filter(F.col("level") == WORD).select(
        "level", "id", "f", name(F.substring_index("word", "\t", 1)), F.substring_index("word", "\t", -1).alias("phrase")), "known")

    def joined(rows: DataFrame, first: DataFrame, second: DataFrame) -> DataFrame:
        first = first.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("_head"))
        second = second.select(F.col("id").alias("second"), F.col("phrase").alias("_tail"))
        return rows.join(first, "first").join(second, "second").select(
            "level", "id", "f", "lang", F.concat_ws(" ", "_head", "_tail").alias("phrase"))

    two = stored(joined(unpack_rows(pairs), known, known), "two")
    phrases = (known.union(two).union(joined(longer.filter(F.col("level") == TRIPLE), two, known))
               .union(joined(longer.filter(F.col("level") == QUAD), two, two)))
    return phrases.select("lang", "phrase", F.col("level").alias("size"), "f"), totals


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, inside: int = INSIDE,
                 top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    ``a`` is the number of a phrase's occurrences. It is cut in two where
    ``score``, floor(2000000 * a / (l + r)), is lowest (of equal cuts the first
    counts); ``l`` and ``r`` are the occurrences of both parts, ``n`` all words of
    the language. A phrase that mostly occurs (``inside`` per cent) within a
    longer one is left out.
    """
    phrases, totals = phrase_counts(docs, text, lang, least)
    phrases = stored(phrases, "phrases")
    whole = phrases.filter("size > 1").withColumnRenamed("f", "a")
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    cuts = (whole.withColumn("words", F.split("phrase", " ")).withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", "a", "k", F.concat_ws(" ", F.slice("words", F.lit(1), F.col("k"))).alias("head"),
                    F.concat_ws(" ", F.slice("words", F.col("k") + 1, F.col("size") - F.col("k"))).alias("tail"))
            .join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
            .withColumn("score", F.expr("2000000BD * cast(a as decimal(20)) div (cast(l as decimal(20)) + cast(r as decimal(20)))")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    spans = F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1),"
                   " i -> array_join(slice(words, i, n), ' '))))")
    held = (whole.filter("size > 2").withColumn("words", F.split("phrase", " "))
            .select("lang", F.explode(spans).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(held, ["lang", "phrase"], "left")
            .filter(F.expr(f"longer is null or 100BD * longer < {inside}BD * a")))
    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    return (kept.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def phrase_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return collocations(documents(spark, sf_dir))
