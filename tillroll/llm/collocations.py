"""Find phrases whose words stand together far more often than apart.

Phrases are counted by sorting suffixes: pointers to every place where a phrase can start.
A multikey quicksort splits them by their first word into less, equal and greater, and goes
on with the next word among the equal ones, to the longest phrase. The size of an equal part
is the phrase's count, and a part with fewer pointers than a phrase needs is abandoned.

Suffixes meet in one task by their leading words, in hashed buckets that grow in number with
the corpus. Equal ones are merged before they are sent. Words are counted first, then
pairs of frequent words, then longer phrases made of frequent pairs only: each step sets a
bit for every frequent word or pair, and the next one sends nothing without it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.streams import whole_groups
from tillroll.sources.scratch import materialize

LONGEST = 4
#: Lower case for A-Z, and one mark, a byte that UTF-8 never has, for all characters that end a piece.
BREAK = b"\xff"
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + 10 * BREAK)
BYTES_AT_ONCE = 1 << 24
#: Texts split into words at once; a word of its own takes far more memory than its text.
TEXTS_AT_ONCE = 64
#: Suffixes in a bucket, about. A task gets its bucket in one piece, some 32 bytes a suffix.
BUCKET_SIZE = 1 << 20
#: Parts of the quicksort up to this size are sorted at once.
SMALL = 1 << 12
#: Bits of a filter for each frequent word or pair, and at most (128 MB). Beyond 67 million pairs more infrequent ones get through, to be abandoned later.
BITS_EACH = 16
MOST_BITS = 1 << 30


def frequent_prefixes(words: np.ndarray, weights: np.ndarray, least: int, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prefixes of ``shortest`` or more words that ``least`` suffixes or more begin with.

    ``words`` has a row for each place in a suffix and a column for each suffix, which stands
    for as many as its weight; 0 is no word. Returns a suffix with the prefix, the prefix's
    length, and its count.
    """
    found, parts = [], [(np.arange(words.shape[1]), 0)]
    while parts:
        at, depth = parts.pop()
        if weights[at].sum() < least:
            continue
        if len(at) <= SMALL:
            at = at[np.lexsort(words[depth:, at][::-1])]
            new = np.zeros(len(at), bool)
            new[0] = True
            for length in range(depth + 1, len(words) + 1):
                own = words[length - 1, at]
                new[1:] |= own[1:] != own[:-1]
                heads = np.flatnonzero(new)
                many = np.add.reduceat(weights[at], heads)
                keep = (many >= least) & (own[heads] != 0)
                if length >= shortest:
                    found.append((at[heads[keep]], np.full(keep.sum(), length), many[keep]))
            continue
        own = words[depth, at]
        pivot = np.sort(own[np.linspace(0, len(own) - 1, 9).astype(int)])[4]
        less, equal = own < pivot, own == pivot
        parts += [(at[less], depth), (at[~(less | equal)], depth)]
        same = at[equal]
        many = weights[same].sum()
        if pivot and many >= least:
            if depth + 1 >= shortest:
                found.append((same[:1], np.array([depth + 1]), np.array([many])))
            if depth + 1 < len(words):
                parts.append((same, depth + 1))
    return tuple(np.concatenate([np.empty(0, np.int64), *column]) for column in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def _coded(docs: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """For some texts of a language at a time: the language, its different words, and the texts as their numbers."""
    held: dict[str, list[bytes]] = {}
    size = 0

    def coded() -> Iterator[tuple[str, list[bytes], np.ndarray]]:
        for lang, texts in held.items():
            parts = (BREAK.join([*texts[i:i + TEXTS_AT_ONCE], b""]) for i in range(0, len(texts), TEXTS_AT_ONCE))
            words = [pa.array(part.translate(FOLDED).replace(BREAK, b" \xff ").split(), pa.binary()) for part in parts]
            column = pa.chunked_array(words).dictionary_encode()  # all parts get the same dictionary
            yield lang, column.chunk(0).dictionary.to_pylist(), np.concatenate([part.indices.to_numpy() for part in column.chunks])

    for batch in docs:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            held.setdefault(lang, []).append(text)
            size += len(text)
            if size >= BYTES_AT_ONCE:
                yield from coded()
                held, size = {}, 0
    yield from coded()


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, its count ``f``, and the ``key`` that stands for both."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, codes in _coded(batches):
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), pa.array(words, pa.binary()), pa.array(np.bincount(codes, minlength=len(words)))], ["lang", "word", "f"])

    counts = docs.mapInArrow(counted, "lang string, word binary, f long").where(F.col("word") != F.lit(BREAK))
    return (counts.groupBy("lang", F.col("word").cast("string").alias("word")).agg(F.sum("f").alias("f"))
            .withColumn("key", F.xxhash64(F.concat("lang", F.lit(" "), "word"))))


def _keys(lang: str, words: list[bytes]) -> np.ndarray:
    head = lang.encode() + b" "
    return np.fromiter((xxhash.xxh64_intdigest(head + w, seed=42) for w in words), np.uint64, len(words))


def _bits(rows: DataFrame, key: Column) -> np.ndarray:
    """A bit for each key, at the key's last binary digits; their number follows the number of rows."""
    size = min(MOST_BITS, max(1 << 16, 1 << (BITS_EACH * rows.count() - 1).bit_length()))
    place = key.bitwiseAND(F.lit(size - 1)) + 1
    whole = np.zeros((size >> 15, 1 << 12), np.uint8)
    for row in rows.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toLocalIterator():
        whole[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return whole.ravel()


def _has(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(8 * len(bits) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first ^ (second >> np.uint64(9)) ^ (second << np.uint64(55))


def _pair_key(first: Column, second: Column) -> Column:
    return first.bitwiseXOR(F.shiftrightunsigned(second, 9)).bitwiseXOR(F.shiftleft(second, 55))


def in_buckets(rows: DataFrame, buckets: int) -> DataFrame:
    """``rows`` with each ``bucket``, a number below ``buckets``, in a partition of its own."""
    return rows.repartitionById(buckets, F.col("bucket").cast("int"))


def _count_suffixes(docs: DataFrame, suffixes: Callable, buckets: int, least: int, shortest: int, longest: int) -> DataFrame:
    """``words`` (their keys) and the count ``f`` of frequent phrases.

    ``suffixes`` gives the suffixes of coded texts, a row of word numbers for each place (-1 is
    none). Those that share their first ``shortest`` words meet in one bucket.
    """

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, codes in _coded(batches):
            keys = _keys(lang, words)
            rows = suffixes(words, codes, keys)
            order = np.lexsort(rows[::-1])
            rows = rows[:, order]
            heads = np.flatnonzero(np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))) if len(order) else order
            many = np.diff(np.append(heads, len(order)))
            own = np.append(keys, np.uint64(0))[rows[:, heads]]
            mixed = own[0]
            for other in own[1:shortest]:
                mixed = _pair_keys(mixed * np.uint64(0x9E3779B97F4A7C15), other)
            bucket = (mixed >> np.uint64(20)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            for b in np.flatnonzero(np.diff(cuts)).tolist():
                part = order[cuts[b]:cuts[b + 1]]
                yield pa.RecordBatch.from_arrays([pa.array([b]), pa.array([own[:, part].T.tobytes()]), pa.array([many[part].astype(np.int64).tobytes()])], ["bucket", "suffixes", "many"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket"], 1):
            many = np.concatenate([np.frombuffer(part.as_buffer(), np.int64) for part in table.column("many")])
            own, start = np.empty((longest, len(many)), np.uint64), 0
            for part in table.column("suffixes"):
                part = np.frombuffer(part.as_buffer(), np.uint64).reshape(-1, longest)
                own[:, start:start + len(part)] = part.T
                start += len(part)
            at, length, f = frequent_prefixes(own, many, least, shortest)
            phrases = [own[:n, i].view(np.int64) for i, n in zip(at.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.list_(pa.int64())), pa.array(f, pa.int64())], ["words", "f"])

    return in_buckets(docs.mapInArrow(merged, "bucket long, suffixes binary, many binary"), buckets).mapInArrow(counted, "words array<long>, f long")


def frequent_phrases(docs: DataFrame, words: DataFrame, total: int, least: int) -> DataFrame:
    """``words`` (their keys) and the count ``f`` of every phrase of 2 to 4 words found ``least`` times or more."""
    context, buckets = docs.sparkSession.sparkContext, max(1, total // BUCKET_SIZE)
    known = context.broadcast(_bits(words, F.col("key")))

    def pairs(words: list[bytes], codes: np.ndarray, keys: np.ndarray) -> np.ndarray:
        good = _has(known.value, keys) & np.array([w != BREAK for w in words], bool)
        at = np.flatnonzero(good[codes[:-1]] & good[codes[1:]])
        return np.stack([codes[at], codes[at + 1]])

    two = materialize(_count_suffixes(docs, pairs, buckets, least, 2, 2), "pairs")
    joined = context.broadcast(_bits(two, _pair_key(F.col("words")[0], F.col("words")[1])))

    def longer(words: list[bytes], codes: np.ndarray, keys: np.ndarray) -> np.ndarray:
        good = np.array([w != BREAK for w in words], bool)[codes]
        own = keys[codes]
        pair = np.append(_has(joined.value, _pair_keys(own[:-1], own[1:])) & good[:-1] & good[1:], [False] * 3)
        at = np.flatnonzero(pair[:-2] & pair[1:-1])
        last = np.where(pair[at + 2], np.append(codes, np.full(3, -1, codes.dtype))[at + 3], codes.dtype.type(-1))
        return np.stack([codes[at], codes[at + 1], codes[at + 2], last])

    return two.union(materialize(_count_suffixes(docs, longer, buckets, least, 3, LONGEST), "phrases"))


def _part(words: str, start: Column | int, length: Column | int) -> Column:
    return F.slice(words, start, length)


def scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases with the counts ``l`` and ``r`` of the two parts at their weakest cut, and the ``score`` there."""
    counts = phrases.union(words.select(F.array("key"), "f")).toDF("part", "n")
    cuts = phrases.select("words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    for side, part in (("l", _part("words", 1, F.col("k"))), ("r", _part("words", F.col("k") + 1, F.size("words") - F.col("k")))):
        cuts = cuts.withColumn("part", part).join(counts.withColumnRenamed("n", side), "part").drop("part")
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    return cuts.groupBy("words", "a").agg(weakest.alias("cut")).select("words", "a", "cut.l", "cut.r", "cut.score")


def not_within_longer(candidates: DataFrame, percent: int = 80) -> DataFrame:
    """Drop phrases that mostly stand inside one longer phrase."""
    spans = [(start, length) for length in range(2, LONGEST) for start in range(1, LONGEST - length + 2)]
    inside = F.array(*[F.when(F.size("words") >= max(start + length - 1, length + 1), _part("words", start, length)) for start, length in spans])
    longer = (candidates.where(F.size("words") > 2).select(F.explode(inside).alias("inner"), "a").where("inner is not null")
              .groupBy(F.col("inner").alias("words")).agg(F.max("a").alias("longer")))
    most = F.expr(f"100 * cast(longer as decimal(20, 0)) >= {percent} * cast(a as decimal(20, 0))")
    return candidates.join(longer, "words", "left").where(~F.coalesce(most, F.lit(False))).drop("longer")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language by score.

    Texts are cut into pieces at ASCII punctuation and line ends, and pieces into words at
    spaces and tabs; A-Z count as lower case. A phrase must stand in pieces ``least`` times,
    overlaps included. Its score is 2,000,000 times its count by the sum of its two parts' counts,
    at the cut where that is lowest. Returns ``lang`` ("und" for null), ``rank``, ``phrase``,
    its count ``a``, the parts' ``l`` and ``r``, ``n`` words in the language, and ``score``.
    Null and empty texts hold no words, repeated rows count each time, and other columns don't matter.
    """
    docs = docs.where(F.col(text_col).isNotNull()).select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    counts = materialize(count_words(docs), "words")
    sizes = counts.groupBy("lang").agg(F.sum("f").alias("n"))
    total = counts.agg(F.coalesce(F.sum("f"), F.lit(0))).first()[0]
    words = counts.where(F.col("f") >= least)
    found = materialize(scored(frequent_phrases(docs, words, total, least), words), "scored")
    kept = not_within_longer(found)
    spelled = (kept.select("*", F.posexplode("words").alias("at", "key")).join(words.select("key", "lang", "word"), "key")
               .groupBy("words", "a", "l", "r", "score", "lang")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
