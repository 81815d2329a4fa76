"""Near-duplicate documents: SimHash fingerprints compared through BK-trees.

Two fingerprints that differ in at most d bits agree in two of d + 2 blocks of
bits, so each fingerprint is filed under the values of every two of its blocks.
The fingerprints filed together form a shard, indexed by a BK-tree: a node's
children are keyed by their Hamming distance to it, and a search follows only the
edges that the triangle inequality allows. Trees travel to the tasks that search
them with their shard, since a broadcast of all of them would grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.streams import whole_groups
from tillroll.sources.scratch import materialize

SEED = 42
SHINGLES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 20
#: Fingerprints in a tree. A larger shard is cut into slices, and every two slices share a tree.
TREE_SIZE = 8192


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of the word shingles of an UTF-8 text, A-Z lower-cased; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    count = max(1, len(words) - shingle_words + 1)
    ends = ends[-count:]
    ones = np.zeros(64, np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        spans = map(slice, starts[at:min(count, at + SHINGLES_AT_ONCE)].tolist(), ends[at:at + SHINGLES_AT_ONCE].tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text", others: Sequence[str] = ()) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (the 64 bits as a signed long) and the strings in ``others`` of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (fingerprint(text.as_py(), shingle_words) for text in batch.column(1))
            bits = np.fromiter(found, np.uint64, batch.num_rows).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits), *batch.columns[2:]], ["doc_id", "fingerprint", *others])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"), *others)
    return rows.mapInArrow(hashed, ", ".join(["doc_id long, fingerprint long", *(f"{name} string" for name in others)]))


class BkForest:
    """BK-trees over the fingerprints of several shards, built and searched level by level."""

    def __init__(self, shard: np.ndarray, bits: np.ndarray):
        """``shard`` holds a number for each of ``bits``; equal numbers share a tree."""
        self.bits = bits
        self.root = np.empty(len(bits), np.int64)
        edges, nodes = [], []
        _, first, tree = np.unique(shard, return_index=True, return_inverse=True)
        self.root[:] = first[tree]
        at, items = self.root, np.arange(len(bits))
        while True:
            at, items = at[items != at], items[items != at]
            if not len(items):
                break
            edge = at * 65 + np.bitwise_count(bits[items] ^ bits[at])
            edge, first, child = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(edge)
            nodes.append(items[first])
            at = items[first][child]
        order = np.argsort(np.concatenate(edges)) if edges else []
        self.edges = np.concatenate(edges)[order] if edges else np.empty(0, np.int64)
        self.nodes = np.concatenate(nodes)[order] if edges else np.empty(0, np.int64)

    def near(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pairs of positions in ``bits`` of one shard at most ``radius`` bits apart."""
        everyone = np.arange(len(self.bits))
        waiting = [(everyone, self.root)]
        while waiting:
            asks, at = waiting.pop()
            if len(asks) > PAIRS_AT_ONCE:
                waiting += [(asks[PAIRS_AT_ONCE:], at[PAIRS_AT_ONCE:]), (asks[:PAIRS_AT_ONCE], at[:PAIRS_AT_ONCE])]
                continue
            apart = np.bitwise_count(self.bits[asks] ^ self.bits[at]).astype(np.int64)
            close = (apart <= radius) & (asks < at)
            if close.any():
                yield asks[close], at[close]
            low = np.searchsorted(self.edges, at * 65 + np.maximum(apart - radius, 0))
            many = np.searchsorted(self.edges, at * 65 + np.minimum(apart + radius, 64), "right") - low
            if total := int(many.sum()):
                step = np.arange(total) - np.repeat(np.cumsum(many) - many, many)
                waiting.append((np.repeat(asks, many), self.nodes[np.repeat(low, many) + step]))


def _linked(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` (each position's smallest linked position) with a[i] and b[i] linked too."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return group
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(group, jumped := group[group]):
            group = jumped


def _links(shards: DataFrame, max_distance: int) -> DataFrame:
    """Links that connect, within each shard, the nodes whose fingerprints are near; no more than one a row."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["key", "low", "high"], 1 << 18):
            key, low, high, bits, node = (table.column(i).to_numpy() for i in range(5))
            new = (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
            group = np.arange(len(key))
            for a, b in BkForest(np.append(0, np.cumsum(new)), bits.view(np.uint64)).near(max_distance):
                group = _linked(group, a, b)
            tied = group != np.arange(len(key))
            yield pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[group[tied]])], ["a", "b"])

    # In order of nodes, so that all of a group link to its smallest node and none gathers many smaller ones.
    return (shards.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "node")
            .mapInArrow(search, "a long, b long"))


def _filed(prints: DataFrame, max_distance: int) -> DataFrame:
    """Each fingerprint under every two of its blocks, with the slices that share a tree with its own."""
    blocks = max_distance + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    block = [F.shiftrightunsigned("bits", cuts[i]).bitwiseAND(F.lit((1 << (cuts[i + 1] - cuts[i])) - 1).cast("long"))
             for i in range(blocks)]
    keys = [F.shiftleft(block[i], 32) + block[j] + F.lit(n << 56).cast("long")
            for n, (i, j) in enumerate(combinations(range(blocks), 2))]
    filed = prints.select("bits", "node", F.explode(F.array(*keys)).alias("key"))
    sizes = filed.groupBy("key").count().where("count > 1")
    slices = F.ceil(F.col("count") / TREE_SIZE)
    own = F.pmod(F.xxhash64("bits"), F.col("slices"))
    return (filed.join(sizes, "key").withColumn("slices", slices)
            .select("key", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("other"), "bits", "node")
            .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "bits", "node"))


def _groups(prints: DataFrame, max_distance: int) -> DataFrame:
    """``bits`` and ``group`` of each different fingerprint: equal for those that link, directly or through others."""
    # A fingerprint is its own node: ids may be missing, or shared by different texts.
    nodes = materialize(prints.select(F.col("fingerprint").alias("bits")).distinct().withColumn("node", F.col("bits")), "nodes")
    found = connected_components(_links(_filed(nodes, max_distance), max_distance), "a", "b")
    return nodes.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("group"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (the
    smallest doc_id reachable, itself included), one row for each input row.
    Fingerprints at most ``max_distance`` (up to 14) bits apart link. Null and
    wordless texts have fingerprint zero and link like any other; rows that share a
    text share a component. A row without an id keeps its fingerprint and gets the
    smallest id of its component, or null if none has one. Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    least = prints.groupBy(F.col("fingerprint").alias("bits")).agg(F.min("doc_id").alias("id"))
    groups = materialize(_groups(prints, max_distance).join(least, "bits"), "groups")
    named = groups.join(groups.groupBy("group").agg(F.min("id").alias("component_id")), "group").select("bits", "component_id")
    return (prints.join(named, F.col("fingerprint") == F.col("bits"))
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep exactly one row of each group of :func:`near_duplicates`.

    It is the one with the smallest id; rows without an id come last, and rows that share
    one are told apart by their texts. Of rows equal in both, any one is kept.
    """
    digest = F.md5(F.col(text_col).cast("binary"))
    prints = materialize(fingerprints(docs.select(id_col, text_col, digest.alias("_digest")), shingle_words, id_col, text_col, ["_digest"]), "fingerprints")
    rows = prints.groupBy("fingerprint", "doc_id", "_digest").agg(F.count("*").alias("many"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_digest", "many"))
    least = rows.groupBy(F.col("fingerprint").alias("bits")).agg(first.alias("row"))
    kept = (_groups(prints, max_distance).join(least, "bits").groupBy("group").agg(F.min("row").alias("row"))
            .select(F.col("row.doc_id").alias("id"), F.col("row._digest").alias("text"), F.col("row.many").alias("many")))
    kept = materialize(kept, "kept")
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).cast("long").alias("own"), digest.alias("digest"))
    same = F.col("own").eqNullSafe(F.col("id")) & F.col("digest").eqNullSafe(F.col("text"))
    once, again = rows.join(kept.where("many = 1"), same, "left_semi").select("doc.*"), kept.where("many > 1")
    if again.isEmpty():
        return once
    return once.union(rows.join(again, same).dropDuplicates(["own", "digest"]).select("doc.*"))
