"""Mix sources of documents to target weights.

Each source is cut into blocks of documents by a hash, in number after its size. A
source takes all its blocks as often as its target holds its size, and then blocks in
random order up to the rest. A splitting tree deals the taken blocks out: each node
halves its blocks and draws, from a multivariate hypergeometric distribution, how many
of each source go left. Its leaves are the output shards, each a random sample of the
whole mix with exact quotas; a shard takes the next blocks of every source's random
order and shuffles their documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Blocks of all sources together, besides one for each source. Larger corpora get larger blocks, not more.
MAX_BLOCKS = 20_000
#: Sources are named and weighed by people; the plan for them is made on Spark's driver.
MAX_SOURCES = 200_000


@dataclass(frozen=True)
class Mix:
    """``sources``: size, target and number of blocks of each source. ``draws``: for each taken block, where its copies go."""

    sources: DataFrame
    draws: DataFrame
    shards: int


def fill_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; no target exceeds ``most`` times its size, and what is above is shared again."""
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(total)
    while free:
        share = left / sum(weights[i] for i in free)
        full = {i for i in free if share * weights[i] > most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else share * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def split_quotas(counts: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Deal ``counts`` blocks of each source out to shards by a splitting tree; every block goes to one shard."""
    if shards == 1:
        return [counts]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(counts, int(counts.sum()) * left // shards)
    return split_quotas(drawn, left, rng) + split_quotas(counts - drawn, shards - left, rng)


def measure(docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words, and ``place``, a random number that is the document's for this seed."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), *_measures(seed, id_col, text_col))


def _measures(seed: int, id_col: str, text_col: str) -> list[Column]:
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    return [size.alias("size"), F.xxhash64(F.lit(seed), id_col).alias("place")]


def _block(place: Column, blocks: Column) -> Column:
    return F.pmod(F.shiftright(place, 20), blocks)


def plan_mix(sizes: DataFrame, weights: list[float], total_share: float = 1.5, most: float = 2.0,
             shard_words: int = 20_000_000, seed: int = 0) -> Mix:
    """Plan a mix of what :func:`measure` returns.

    Sources in code point order, null last, take ``weights`` in turn, over and over.
    The targets share ``total_share`` of all words, each at most ``most`` times its
    source's; the words taken equal the targets, rounded. Equal input and seed give
    the same mix.
    """
    spark, rng = sizes.sparkSession, np.random.default_rng(seed)
    rows = sizes.groupBy("source").agg(F.sum("size").alias("size")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources: group them before mixing")
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    whole = sum(r["size"] for r in rows)
    targets = fill_targets([r["size"] for r in rows], [weights[i % len(weights)] for i in range(len(rows))], total_share * whole, most)
    blocks = [1 + r["size"] * MAX_BLOCKS // max(whole, 1) if r["size"] else 1 for r in rows]
    sources = spark.createDataFrame([(r["source"], r["size"], t, b) for r, t, b in zip(rows, targets, blocks)],
                                    "source string, source_size long, target double, blocks long")
    filed = sizes.join(F.broadcast(sources), sizes["source"].eqNullSafe(sources["source"])).select(
        sizes["source"], _block(F.col("place"), F.col("blocks")).alias("block"), "place", "size")
    held: dict = {}
    for r in filed.groupBy("source", "block").agg(F.sum("size").alias("size")).where("size > 0").orderBy("source", "block").toLocalIterator():
        held.setdefault(r["source"], []).append((r["block"], r["size"]))
    order, cuts = [], []
    for r, target in zip(rows, targets):
        own, left, taken = held.get(r["source"], []), round(target), []
        while left > 0:
            for i in rng.permutation(len(own)).tolist():
                block, words = own[i]
                if left > 0:
                    taken.append((block, min(words, left)))
                    if words > left:
                        cuts.append((r["source"], block, left))
                    left -= min(words, left)
        order.append(taken)
    ends = _cut_places(filed, cuts)
    shards = max(1, min(sum(map(len, order)), math.ceil(sum(targets) / shard_words)))
    at, draws = [0] * len(rows), {}
    last = {(s, b): w for s, b, w in cuts}
    for shard, quota in enumerate(split_quotas(np.array([len(t) for t in order] or [0]), shards, rng)):
        for i in np.flatnonzero(quota).tolist():
            for block, words in order[i][at[i]:at[i] + int(quota[i])]:
                at[i] += 1
                key = (rows[i]["source"], block)
                # The cut copy is a source's last; whole copies of the same block come before it.
                cut = key in last and at[i] == len(order[i])
                draws.setdefault(key, []).append((shard, *(ends[key] if cut else (None, None))))
    schema = T.StructType([T.StructField("source", T.StringType()), T.StructField("block", T.LongType()),
                           T.StructField("copies", T.ArrayType(T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("until", T.LongType()), T.StructField("words", T.LongType())])))])
    return Mix(sources, spark.createDataFrame([(*k, v) for k, v in draws.items()], schema), shards)


def _cut_places(filed: DataFrame, cuts: list[tuple]) -> dict:
    """Where to stop in each source's last block: the place of the document that fills it up, and the words it gives."""
    if not cuts:
        return {}
    wanted = filed.sparkSession.createDataFrame(cuts, "source string, block long, quota long")
    inside = filed.join(F.broadcast(wanted), filed["source"].eqNullSafe(wanted["source"]) & (filed["block"] == wanted["block"])).select(
        filed["source"], filed["block"], "place", "size", "quota").where("size > 0")
    before = F.sum("size").over(Window.partitionBy("source", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    ends = inside.withColumn("before", F.coalesce(before, F.lit(0))).where("before < quota and before + size >= quota")
    return {(r["source"], r["block"]): (r["place"], r["quota"] - r["before"]) for r in ends.collect()}


def with_copies(docs: DataFrame, mix: Mix) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (shard and words of each copy taken) to rows with source, size and place.

    Both joined tables have at most ``MAX_BLOCKS`` rows and one for each source.
    """
    sources, draws = mix.sources.withColumnRenamed("source", "_source"), mix.draws.toDF("_of", "_block", "_copies")
    found = docs.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_source")), "left")
    found = found.join(F.broadcast(draws), F.col("source").eqNullSafe(F.col("_of")) & (_block(F.col("place"), F.col("blocks")) == F.col("_block")), "left")
    words = lambda c: (F.when(c["until"].isNull() | (F.col("place") < c["until"]), F.col("size"))
                       .when(F.col("place") == c["until"], c["words"]).otherwise(0))
    copies = F.filter(F.transform(F.coalesce("_copies", F.array().cast(draws.schema["_copies"].dataType)), lambda c: F.struct(c["shard"].alias("shard"), words(c).alias("words"))), lambda c: c["words"] > 0)
    return found.withColumn("copies", copies).drop("_source", "blocks", "_of", "_block", "_copies")


def mixed_sizes(docs: DataFrame, weights: list[float], total_share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """What a mix takes of each document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` words, and ``source``."""
    sizes = materialize(measure(docs, seed), "sizes")
    found = with_copies(sizes, plan_mix(sizes, weights, total_share, most, seed=seed))
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda n, c: n + c["words"])
    return found.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source")


def mix_documents(docs: DataFrame, weights: list[float], total_share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """The mix itself: a row for each copy of a document, with ``docs``' columns and ``shard``, ``copy`` and ``n_words``.

    Needs the columns doc_id, text and source. Rows are dealt to shards and in random
    order inside each. A document appears up to ``most`` times; one document of a
    source may be cut to the words that fill its target, which then stand joined by
    single spaces. Documents without words are never taken; null texts have none.
    Rows that share an id and a source share a place, and are taken or left together.
    """
    sizes = materialize(measure(docs, seed), "sizes")
    mix = plan_mix(sizes, weights, total_share, most, seed=seed)
    own = docs.drop("shard", "copy", "n_words")
    rows = own.select(F.struct("*").alias("doc"), F.col("source").cast("string").alias("source"), *_measures(seed, "doc_id", "text"))
    rows = with_copies(rows, mix).select("doc", "size", "place", F.posexplode("copies").alias("copy", "taken"))
    start = F.array_join(F.slice(F.regexp_extract_all(F.col("doc.text"), F.lit(WORD), F.lit(0)), F.lit(1), F.col("taken.words").cast("int")), " ")
    text = F.when(F.col("taken.words") < F.col("size"), start).otherwise(F.col("doc.text"))
    columns = [text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in own.columns]
    return (rows.withColumn("turn", F.xxhash64(F.lit(seed + 1), "place", "copy"))
            .repartitionByRange(mix.shards, F.col("taken.shard"), "turn").sortWithinPartitions("taken.shard", "turn")
            .select(*columns, F.col("taken.shard").alias("shard"), "copy", F.col("taken.words").alias("n_words")))
