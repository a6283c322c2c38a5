"""Groups of near-identical documents by a multi-index join of MinHash signatures.

A document is its set of five-word shingles. ``VALUES`` minima of the set under
different hash functions, cut to 16 bits, make its signature; two sets of
similarity s agree in each value with probability s. The signature falls into
``CHUNKS`` chunks of ``CHUNK`` values. By the pigeonhole principle, signatures
that differ in at most 2 * CHUNKS - 1 values have a chunk with at most one
difference, so leaving out each value of each chunk in turn gives a common key
to all such pairs. (At similarity 0.75 a pair without a common key has odds of
about 1.5 in a million.)

Keys only gather candidates: documents are linked if their whole sets overlap
enough. That is tested within groups that the signatures connect, each set
against those that no link has reached yet, so a group of copies is not
expanded into pairs. Groups over ``BLOCK`` sets are compared block by block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.frames import documents, free_name, share_of, shuffle_width, stored
from marketpulse.llm.graphs import components
from marketpulse.llm.words import mix, pieces, rolling_hash, split_words, window_starts
from marketpulse.session import materialize

SHINGLE = 5      # words
PERCENT = 75     # least similarity of a link
CHUNKS, CHUNK = 10, 4
VALUES = CHUNKS * CHUNK
MIN_EQUAL = 16   # signature values that candidates share at least
BLOCK = 4000     # sets compared in one task

_FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts in order of row, and the bounds of
    each row's. A text of fewer words has its whole sequence as one shingle."""
    words = split_words(texts)
    codes, lengths = words.hashes(lower=True), np.diff(words.bounds)
    starts = window_starts(words.bounds, SHINGLE)
    hashes, rows = [rolling_hash(codes, SHINGLE)[starts]], [words.rows()[starts]]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(lengths == n)
        hashes.append(mix(rolling_hash(codes, n)[words.bounds[short]] + np.uint64(n)))
        rows.append(short)
    hashes, rows = np.concatenate(hashes), np.concatenate(rows)
    order = np.argsort(hashes)
    order = order[np.argsort(rows[order].astype(np.min_scalar_type(len(lengths))), kind="stable")]
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(rows[new], minlength=len(lengths)))]).astype(np.int64)


def fingerprints(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """128 bits for each non-empty set; equal sets have equal ones."""
    total = lambda x: np.add.reduceat(mix(x), starts) if len(starts) else np.zeros(0, np.uint64)
    return np.stack([total(hashes), total(~hashes)], 1)


def signatures(docs: DataFrame, id: str, text: str) -> DataFrame:
    """(doc_id, row_key, n_shingles, node, signature); node identifies the set."""
    def sign(batches):
        for piece in pieces(batches, text):
            hashes, bounds = shingles(piece[text])
            full = np.flatnonzero(np.diff(bounds))
            minima = [np.minimum.reduceat(hashes * f, bounds[full]) for f in _FACTORS] if len(full) else []
            signature, node = [None] * len(piece), [None] * len(piece)
            if len(full):
                values = (mix(np.stack(minima, 1)) & np.uint64(0xFFFF)).astype(np.uint16)
                prints = fingerprints(hashes, bounds[full])
                for row, value, p in zip(full, values, prints):
                    signature[row], node[row] = value.tobytes(), p.tobytes()
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"], piece["row_key"], pa.array(np.diff(bounds)), pa.array(node, pa.binary()),
                 pa.array(signature, pa.binary())], ["doc_id", "row_key", "n_shingles", "node", "signature"])

    kind = dict(docs.dtypes)[id]
    return (docs.select(F.col(id).alias("doc_id"), F.col(text).alias(text), F.xxhash64(id, text).alias("row_key"))
            .mapInArrow(sign, f"doc_id {kind}, row_key long, n_shingles long, node binary, signature binary"))


def block_pairs(members: DataFrame, group: str, size: Column) -> DataFrame:
    """Deal each group's members into blocks of about ``BLOCK``, and bring each
    two blocks together once; ``group`` then names the group and its blocks."""
    blocks = F.ceil(size / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int")
    return (members.withColumn("_blocks", blocks).withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn(group, F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
            .drop("_blocks", "_own", "_other"))


def _groups(values: np.ndarray):
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return zip([0, *cuts], [*cuts, len(values)])


def _links(nodes: list[bytes], pairs: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"a": pa.array([nodes[i] for i, _ in pairs], pa.binary()),
                     "b": pa.array([nodes[j] for _, j in pairs], pa.binary())})


def spread_from(left: np.ndarray, alike) -> list[tuple[int, int]]:
    """Links that join all connected items of ``left``. ``alike(x, rest)`` says
    which of ``rest`` are linked with x; only items not reached yet are asked."""
    pairs = []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            x = queue.pop()
            near = alike(x, left)
            pairs += [(x, y) for y in left[near]]
            queue += list(left[near])
            left = left[~near]
    return pairs


def candidate_links(table: pa.Table) -> pa.Table:
    """Links between signatures of a group that share ``MIN_EQUAL`` values."""
    table = table.sort_by("key")
    nodes = table["node"].to_pylist()
    values = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, VALUES)
    keys = table["key"].to_numpy()
    near = np.concatenate([[False], (keys[1:] == keys[:-1]) & ((values[1:] == values[:-1]).sum(1) >= MIN_EQUAL)])
    pairs = [(i - 1, i) for i in np.flatnonzero(near)]
    for start, end in _groups(keys):
        heads = start + np.flatnonzero(~near[start:end])
        if len(heads) > 1:  # the chain of neighbours has gaps
            pairs += spread_from(np.arange(start, end), lambda x, rest: (values[rest] == values[x]).sum(1) >= MIN_EQUAL)
    return _links(nodes, pairs)


def confirmed_links(table: pa.Table) -> pa.Table:
    """Links between whole sets of a group that overlap enough."""
    table = table.sort_by("key")
    nodes, sets = table["node"].to_pylist(), table["hashes"].to_pylist()
    sizes = np.array([len(s) // 8 for s in sets])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    distinct, codes = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
    marked = np.zeros(len(distinct), bool)
    pairs = []

    def alike(x, rest):
        own = codes[bounds[x]:bounds[x + 1]]
        room = (100 * np.minimum(sizes[rest], sizes[x]) >= PERCENT * np.maximum(sizes[rest], sizes[x]))
        near, asked = np.zeros(len(rest), bool), rest[room]
        if len(asked):
            marked[own] = True
            n = sizes[asked]
            ends = np.cumsum(n)
            at = np.arange(ends[-1]) + np.repeat(bounds[asked] - (ends - n), n)
            common = np.add.reduceat(marked[codes[at]].astype(np.int32), ends - n)
            marked[own] = False
            near[room] = 100 * common >= PERCENT * (n + sizes[x] - common)
        return near

    for start, end in _groups(table["key"].to_numpy()):
        pairs += spread_from(np.arange(start, end), alike)
    return _links(nodes, pairs)


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept, row_key) for each row of ``docs``;
    row_key is xxhash64(id, text).

    Documents are linked if their shingle sets have a Jaccard similarity of at
    least ``PERCENT`` / 100; component_id is the smallest id that links reach.
    A null or wordless text has no shingles and links with nothing. Rows without
    an id take part: component_id is null if no row of the group has an id, and
    such a row is kept if its group has none. Rows that share an id and a group
    share the verdict.
    """
    spread = 4 * shuffle_width(docs.sparkSession)
    signed = materialize(signatures(docs, id, text))
    sets = materialize(signed.filter("node is not null").groupBy("node")
                       .agg(F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"),
                            F.min("signature").alias("signature")))

    def keys_of(batches):
        for batch in batches:
            values = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, CHUNKS, CHUNK)
            keys = np.empty((len(values), VALUES), np.int64)
            for number in range(VALUES):
                chunk, left_out = divmod(number, CHUNK)
                rest = np.delete(values[:, chunk], left_out, 1).astype(np.int64)
                keys[:, number] = (rest[:, 0] << 32 | rest[:, 1] << 16 | rest[:, 2]) << 6 | number
            rows = np.repeat(np.arange(len(values)), VALUES)
            yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1)), batch["node"].take(pa.array(rows))], ["key", "node"])

    keys = sets.select("node", "signature").mapInArrow(keys_of, "key long, node binary")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    members = keys.join(shared, "key").join(sets.select("node", "signature"), "node")
    links = (block_pairs(members, "key", F.col("n")).withColumn("task", share_of(spread, "key"))
             .select("task", "key", "node", "signature").groupBy("task").applyInArrow(candidate_links, "a binary, b binary"))
    loose = components(links)

    def sets_of(batches):
        for piece in pieces(batches, text):
            hashes, bounds = shingles(piece[text])
            packed = [hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([piece["key"], piece["node"], pa.array(packed, pa.binary())],
                                             ["key", "node", "hashes"])

    sizes = loose.groupBy("root").agg(F.count("*").alias("n"))
    wanted = (loose.join(sizes, "root").join(sets, loose.node == sets.node)
              .select(loose.node, F.xxhash64("root").alias("key"), "n", "row_key"))
    texts = docs.select(F.col(text).alias(text), F.xxhash64(id, text).alias("row_key"))
    whole = block_pairs(texts.join(wanted, "row_key"), "key", F.col("n")).select("key", "node", text).mapInArrow(
        sets_of, "key long, node binary, hashes binary")
    links = (whole.withColumn("task", share_of(spread, "key")).groupBy("task")
             .applyInArrow(confirmed_links, "a binary, b binary"))
    roots = components(links)
    grouped = sets.select("node", "doc_id").join(roots, "node")
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("least"))
    linked = grouped.join(least, "root").select("node", "least")
    alone = sets.select("node", F.col("doc_id").alias("own"))
    return (signed.join(alone, "node", "left").join(linked, "node", "left")
            .withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.coalesce("least", "own")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "row_key"))


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their group."""
    key = free_name(docs, "row_key")
    gone = stored(near_duplicate_groups(docs, id, text).filter(~F.col("kept")).select(F.col("row_key").alias(key)).distinct(), "copies")
    return docs.join(gone, F.xxhash64(docs[id], docs[text]) == F.col(key), "left_anti")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's near-duplicate group, and whether it is the one to keep."""
    return near_duplicate_groups(documents(spark, sf_dir)).drop("row_key")
