"""Remove passages that occur more than once in a corpus.

Most windows are unique, and a count-min sketch says so cheaply. Of each window only one
stretch is counted, the one whose hash is smallest: equal windows pick equal stretches, and
neighbouring windows mostly the same one, so there are eight times fewer of them. They are
dealt by hash to classes, in number after the corpus, and each class adds the sketches of all
partitions to one of its own. A sketch never counts too low, so a window whose stretch it has
seen once is unique. A second pass groups the others exactly, by 128-bit hashes, and so
discards the few that were overestimated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.streams import whole_groups
from tillroll.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
WINDOWS_AT_ONCE = 1 << 20
STRETCHES_AT_ONCE = 1 << 19
#: Stretches counted by one sketch, about, and the cells in each of its two rows. So one unique window in seventy gets through, at any size of corpus.
CLASS_SIZE = 1 << 19
CELLS = 1 << 22
#: Some 15 MB when broadcast.
LISTED_COPIES = 200_000
BYTES_PER_WORD = 6


def _paired(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring stretches of words from the hashes of each.

    The sum is mixed again, or nested hashes would add up and not tell the order of their parts.
    """
    both = a * np.uint64(0x9E3779B97F4A7C15) + b
    return (both ^ (both >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def window_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Two independent 64-bit hashes, one a row, of every ``size`` consecutive words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty((2, 0), np.uint64)
    part = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64).reshape(-1, 2).T
    whole, done, length = None, 0, 1
    while True:
        if size & length:
            piece = part[:, done:done + count]
            whole = piece if whole is None else _paired(whole, piece)
            done += length
        if 2 * length > size:
            return whole ^ (whole >> np.uint64(29))
        part = _paired(part[:, :-length], part[:, length:])
        length *= 2


def _span(size: int) -> int:
    """How many stretches a window of ``size`` words has to pick from: the largest power of two up to half its words."""
    return 1 << max(0, (size // 2).bit_length() - 1)


def picked_stretches(words: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches that the windows of ``size`` words pick: each one's hash, and the first and number of its windows."""
    if len(words) < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = window_hashes(words, size - _span(size) + 1)[0]
    best, length = np.arange(len(hashes)), 1
    while length < _span(size):
        left, right = best[:-length], best[length:]
        best = np.where(hashes[right] < hashes[left], right, left)
        length *= 2
    first = np.flatnonzero(np.append(True, best[1:] != best[:-1]))
    return hashes[best[first]], first, np.diff(np.append(first, len(best)))


def _print(text_col: str) -> Column:
    """Tells texts apart that share an id, or have none; rows equal in both lose the same words."""
    return F.xxhash64(F.col(text_col).cast("binary"))


def _mark_copies(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text``, a hash ``print`` of it, whether the text has ``copies``, and whether the row is the ``first`` of them.

    Every window of a copied text repeats, so only the first copy's windows need
    comparing with other texts. The ``LISTED_COPIES`` texts with the most copied bytes are
    told apart so; copies of any others are compared like different texts, with the same result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"), _print(text_col).alias("print"))
    copied = materialize(rows.where("text is not null").groupBy(F.md5("text").alias("digest"))
                         .agg(F.min("id").alias("least"), F.count("*").alias("many"), F.max(F.length("text")).alias("length"))
                         .where("many > 1").orderBy(F.desc(F.col("many") * F.col("length")), "digest").limit(LISTED_COPIES).select("digest", "least"), "copied")
    return (rows.join(F.broadcast(copied), F.md5("text") == F.col("digest"), "left")
            .select("id", "text", "print", F.col("digest").isNotNull().alias("copies"), (F.col("digest").isNull() | F.col("id").eqNullSafe(F.col("least"))).alias("first")))


def _estimated(stretches: np.ndarray, weights: np.ndarray, cells: int) -> np.ndarray:
    """How often each stretch occurs at most, by the sum of all partitions' sketches."""
    rows = [stretches & np.uint32(cells - 1), (stretches * np.uint32(2654435761)) >> np.uint32(33 - cells.bit_length())]
    return np.minimum(*[np.bincount(row, weights, cells)[row] for row in rows])


def suspected_windows(marked: DataFrame, size: int, classes: int) -> DataFrame:
    """``print`` and ``runs``: by text, the windows that may occur twice, packed as first start * 2**32 + number.

    A partition asks once for each stretch. Where it has one several times, it knows the answer for the others.
    """

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, many = [], 0
        for batch in batches:
            for mark, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                hashes, first, run = picked_stretches((text.as_py() or b"").split(), size)
                held.append((hashes, (first << 32) + run, np.full(len(first), mark)))
                many += len(first)
                if many >= STRETCHES_AT_ONCE:
                    yield from sent(held)
                    held, many = [], 0
        if many:
            yield from sent(held)

    def sent(held: list) -> Iterator[pa.RecordBatch]:
        hashes, runs, marks = (np.concatenate(c) for c in zip(*held))
        order = np.argsort(hashes, kind="stable")
        new = np.append(True, hashes[order][1:] != hashes[order][:-1])
        weight = np.where(new, np.minimum(2, np.diff(np.append(np.flatnonzero(new), len(order)))[np.cumsum(new) - 1]), 0)  # 0: known to repeat
        own = np.where(new, hashes[order] >> np.uint64(32), marks[order].view(np.uint64) >> np.uint64(32)) % np.uint64(classes)
        order, weight, own = order[(at := np.argsort(own, kind="stable"))], weight[at], own[at]
        cuts = np.append(np.flatnonzero(np.append(True, own[1:] != own[:-1])), len(own))
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            part = order[start:end]
            columns = [hashes[part].astype(np.uint32), weight[start:end].astype(np.uint8), runs[part], marks[part]]
            yield pa.RecordBatch.from_arrays([pa.array([int(own[start])]), *(pa.array([c.tobytes()]) for c in columns)], ["class", "stretches", "weights", "runs", "prints"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["class"], 1):
            stretches, weights, runs, marks = (np.frombuffer(b"".join(table.column(i + 1).to_pylist()), kind) for i, kind in enumerate((np.uint32, np.uint8, np.int64, np.int64)))
            twice = (weights == 0) | (_estimated(stretches, weights, CELLS) > 1)
            yield pa.RecordBatch.from_arrays([pa.array(marks[twice]), pa.array(runs[twice])], ["print", "run"])

    parts = marked.where("first").select("print", "text").mapInArrow(picked, "class long, stretches binary, weights binary, runs binary, prints binary")
    found = parts.repartition(classes, "class").sortWithinPartitions("class").mapInArrow(counted, "print long, run long")
    return found.groupBy("print").agg(F.collect_set("run").alias("runs"))


def _suspects(marked: DataFrame, size: int, classes: int) -> DataFrame:
    """The windows that the sketches have seen twice, and all windows of copied texts.

    A task groups what it holds: of windows that it finds equal, one goes on to be
    compared with other tasks' and the rest are known to repeat, ``run`` consecutive
    starts a row. So a window shared by any number of documents stays one row a task.
    """
    schema = pa.schema([("id", pa.int64()), ("print", pa.int64()), ("start", pa.int32()), ("run", pa.int32()), ("known", pa.bool_()), ("h0", pa.int64()), ("h1", pa.int64()), ("lone", pa.int32())])

    def grouped(held: list) -> pa.RecordBatch:
        ids = np.repeat(np.array([h[0] for h in held], np.int64), [len(h[1]) for h in held])
        none = np.repeat(np.array([h[3] for h in held], bool), [len(h[1]) for h in held])
        prints = np.repeat(np.array([h[4] for h in held], np.int64), [len(h[1]) for h in held])
        starts, hashes = np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held], axis=1)
        doc = np.repeat(np.arange(len(held)), [len(h[1]) for h in held])
        order = np.lexsort((hashes[1], hashes[0]))
        new = np.append(True, (hashes[:, order][:, 1:] != hashes[:, order][:, :-1]).any(axis=0))
        many = np.diff(np.append(np.flatnonzero(new), len(order)))
        known, first = np.empty(len(order), bool), np.zeros(len(order), bool)
        known[order], first[order] = np.repeat(many > 1, many), new
        rest = np.flatnonzero(~first)  # in document order again
        heads = np.flatnonzero(np.append(True, (np.diff(starts[rest]) != 1) | (np.diff(doc[rest]) != 0))) if len(rest) else rest
        runs = np.diff(np.append(heads, len(rest)))
        lead, first = rest[heads] if len(rest) else rest, np.flatnonzero(first)
        take = np.concatenate([first, lead])
        signed = hashes.view(np.int64)
        return pa.RecordBatch.from_arrays([
            pa.array(ids[take], mask=none[take]), pa.array(prints[take]), pa.array(starts[take].astype(np.int32)),
            pa.array(np.concatenate([np.ones(len(first)), runs]).astype(np.int32)), pa.array(known[take]),
            pa.array(signed[0][take]), pa.array(signed[1][take]),
            pa.array(np.concatenate([np.zeros(len(first)), starts[lead] + 1]).astype(np.int32))], schema=schema)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, many = [], 0
        for batch in batches:
            for doc_id, mark, text, runs in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
                hashes = window_hashes(text.as_py().split(), size)
                runs = np.sort(runs.values.to_numpy())
                first, run = runs >> 32, runs & 0xFFFFFFFF
                starts = np.repeat(first - np.cumsum(run) + run, run) + np.arange(run.sum())
                starts = starts[starts < hashes.shape[1]]  # texts that happen to share a hash
                held.append((doc_id or 0, starts, hashes[:, starts], doc_id is None, mark))
                many += len(starts)
                if many >= WINDOWS_AT_ONCE:
                    yield grouped(held)
                    held, many = [], 0
        if many:
            yield grouped(held)

    found = suspected_windows(marked, size, classes).hint("shuffle_hash")
    windows = (marked.where("first and text is not null").join(found, "print").select("id", "print", "text", "runs")
               .mapInArrow(hashed, "id long, print long, start int, run int, known boolean, h0 long, h1 long, lone int"))
    count = F.regexp_count(F.col("text").cast("string"), F.lit(WORD)) - (size - 1)
    copied = marked.where("copies").select("id", "print", F.lit(0).alias("start"), count.cast("int").alias("run"), F.lit(True).alias("known"),
                                           F.coalesce("id", F.lit(0)).alias("h0"), F.col("print").alias("h1"), F.lit(1).alias("lone")).where("run > 0")
    return windows.union(copied)


def repeated_windows(docs: DataFrame, size: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id``, ``print`` and ``starts``: for each id and text with repeated windows, stretches
    of window starts, each packed as first start * 2**32 + number of starts."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    classes = 1 + 2 * total // (BYTES_PER_WORD * (_span(size) + 1) * CLASS_SIZE)
    suspects = _suspects(_mark_copies(docs, id_col, text_col), size, classes)
    same = Window.partitionBy("h0", "h1", "lone")
    found = suspects.withColumn("many", F.count("*").over(same)).where("known or many > 1")
    packed = F.shiftleft(F.col("start").cast("long"), 32) + F.col("run")
    return found.groupBy("id", "print").agg(F.collect_set(packed).alias("starts"))


def keep_unrepeated(text: bytes | None, starts: np.ndarray, size: int) -> tuple[bytes, int, int]:
    """The words of ``text`` outside its repeated windows joined by spaces, how many words it had, and how many went."""
    words = (text or b"").split()
    if not len(starts):
        return b" ".join(words), len(words), 0
    first, run = starts >> 32, starts & 0xFFFFFFFF
    depth = np.zeros(len(words) + 1, np.int32)
    np.add.at(depth, first, 1)
    np.add.at(depth, first + run + size - 1, -1)
    kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
    return b" ".join([words[i] for i in kept.tolist()]), len(words), len(words) - len(kept)


def remove_repeats(docs: DataFrame, size: int = 35, keep_layout: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word inside a window of ``size`` words that starts more than once in the corpus.

    Returns ``docs`` with ``text_col`` changed and with ``n_words`` and ``n_removed``, which
    replace columns of those names; all other columns stay, whatever their names. Kept words
    are joined by single spaces; with ``keep_layout``, texts that lose nothing stay as they are.
    Words are runs of other characters than ASCII white space and are compared as they are. All
    occurrences go, in one document or several, and windows are judged on the input. Null, empty
    and short texts have no window. Ids may be missing or shared by different texts.
    """
    found = repeated_windows(docs, size, id_col, text_col).hint("shuffle_hash")
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).cast("long").alias("own"), _print(text_col).alias("mark"))
    both = rows.join(found, F.col("own").eqNullSafe(F.col("id")) & (F.col("mark") == F.col("print")), "left")

    @F.arrow_udf("struct<text: binary, n_words: long, n_removed: long>")
    def cleaned(texts: pa.Array, starts: pa.Array) -> pa.Array:
        rows = [keep_unrepeated(t.as_py(), np.array(s.as_py() or [], np.int64), size) for t, s in zip(texts, starts)]
        kept = [None if keep_layout and not gone else text for text, _, gone in rows]
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.int64())], ["text", "n_words", "n_removed"])

    text = F.col("doc")[text_col]
    columns = {c: F.col("doc")[c] for c in docs.columns} | {text_col: F.coalesce(F.col("kept.text").cast("string"), text), "n_words": F.col("kept.n_words"), "n_removed": F.col("kept.n_removed")}
    return both.select("doc", cleaned(text.cast("binary"), "starts").alias("kept")).select(*[value.alias(name) for name, value in columns.items()])
