"""Find benchmark passages in training text through a positional inverted index.

The index is cut by document: a segment holds, for some million consecutive words,
every term with the ascending positions at which it stands. To match a phrase, a
segment takes the positions of its rarest term, shifts them to where the phrase
would start, and intersects them with the next rarest term's until none is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.scratch import materialize

SEGMENT_WORDS = 1 << 20
#: Benchmark characters that are broadcast at once; a larger benchmark is matched in blocks.
BLOCK_CHARS = 8_000_000
#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


def _segment(ids: list, counts: list[int], words: list[bytes]) -> pa.RecordBatch:
    coded = pa.array(words, pa.binary()).dictionary_encode()
    order = np.sort(coded.indices.to_numpy().astype(np.int64) << 32 | np.arange(len(words)))
    bounds = np.searchsorted(order, np.arange(len(coded.dictionary) + 1, dtype=np.int64) << 32)
    values = [b" ".join(coded.dictionary.to_pylist()), bounds.astype(np.int32).tobytes(), order.astype(np.uint32).tobytes()]
    return pa.RecordBatch.from_arrays([pa.array([ids], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int64())), *(pa.array([v], pa.binary()) for v in values)],
                                      ["ids", "counts", "terms", "bounds", "positions"])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each segment: its documents with their word counts, its terms, and where each stands."""

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts, words = [], [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = words_of(text.as_py())
                ids.append(doc_id)
                counts.append(len(found))
                words += found
                if len(words) >= SEGMENT_WORDS:
                    yield _segment(ids, counts, words)
                    ids, counts, words = [], [], []
        if ids:
            yield _segment(ids, counts, words)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).mapInArrow(
        indexed, "ids array<long>, counts array<long>, terms binary, bounds binary, positions binary")


class Phrases:
    """Windows of benchmark items, as numbers of terms."""

    def __init__(self, items: list[tuple[object, bytes | None]], size: int):
        numbers: dict[bytes, int] = {}
        self.items, self.windows = [], []
        for item, text in items:
            words = [numbers.setdefault(w, len(numbers)) for w in words_of(text)]
            for at in range(max(1, len(words) - size + 1) if words else 0):
                self.items.append(item)
                self.windows.append(np.array(words[at:at + size]))
        self.terms = list(numbers)


def _matches(phrase: np.ndarray, places: list[np.ndarray], slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a phrase starts, and whether it stands there word by word.

    With ``slop``, each word may stand that many places from where it belongs, as
    counted from the phrase's rarest word.
    """
    order = sorted(range(len(phrase)), key=lambda i: len(places[i]))
    starts = places[order[0]].astype(np.int64) - order[0]
    exact = np.ones(len(starts), bool)
    for i in order[1:]:
        if not len(starts):
            break
        at, due = places[i], starts + i
        after = np.minimum(np.searchsorted(at, due), len(at) - 1)
        apart = np.minimum(np.abs(at[after] - due), np.abs(at[np.maximum(after - 1, 0)] - due))
        near = apart <= slop
        starts, exact = starts[near], exact[near] & (apart[near] == 0)
    return starts, exact


def find_passages(index: DataFrame, benchmark: DataFrame, size: int = 13, slop: int = 0,
                  item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id``, ``item``, ``first``, ``last`` and ``exact`` for the passages of benchmark items in an index.

    An item's windows are every ``size`` consecutive words of it, or all its words if
    it has fewer. A row covers the document's words ``first`` to ``last`` (from 0),
    which touching windows of one item share. ``exact`` tells phrase matches from
    proximity matches, which a ``slop`` above 0 adds. The benchmark is read in blocks
    of a bounded size, each matched with the whole index; item ids are strings.
    """
    found = []
    for block in _blocks(benchmark.select(F.col(item_col).cast("string"), F.col(text_col).cast("binary"))):
        found.append(_find(index, Phrases(block, size), slop))
    if not found:
        found = [_find(index, Phrases([], size), slop)]
    whole = found[0]
    for part in found[1:]:
        whole = whole.union(part)
    return whole


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, bytes | None]]]:
    block, held = [], 0
    for row in benchmark.toLocalIterator():
        block.append((row[0], bytes(row[1]) if row[1] is not None else None))
        held += len(row[1] or b"")
        if held >= BLOCK_CHARS:
            yield block
            block, held = [], 0
    if block:
        yield block


def _find(index: DataFrame, asked: Phrases, slop: int) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("item", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("exact", pa.bool_())])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(list(passages(row)), schema)

    def passages(segment: dict) -> Iterator[dict]:
        number = {t: i for i, t in enumerate(segment["terms"].split(b" "))} if segment["terms"] else {}
        bounds, positions = np.frombuffer(segment["bounds"], np.int32), np.frombuffer(segment["positions"], np.uint32).astype(np.int64)
        here = [number.get(t, -1) for t in asked.terms]
        places = [positions[bounds[i]:bounds[i + 1]] if i >= 0 else positions[:0] for i in here]
        present = np.array([len(p) > 0 for p in places], bool)
        begins = np.append(0, np.cumsum(segment["counts"]))
        runs: dict[tuple, list] = {}
        for item, window in zip(asked.items, asked.windows):
            if not present[window].all():
                continue
            starts, exact = _matches(window, [places[t] for t in window], slop)
            doc = np.searchsorted(begins, np.maximum(starts, 0), "right") - 1
            for d, s, e in zip(doc.tolist(), starts.tolist(), exact.tolist()):
                first, last = s - int(begins[d]), s - int(begins[d]) + len(window) - 1
                if first < 0 or s + len(window) > begins[d + 1]:
                    continue
                ranges = runs.setdefault((d, item, e), [])
                if ranges and ranges[-1][0] <= first <= ranges[-1][1] + 1:
                    ranges[-1][1] = max(last, ranges[-1][1])
                else:
                    ranges.append([first, last])
        for (d, item, e), ranges in runs.items():
            for first, last in ranges:
                yield {"doc_id": segment["ids"][d], "item": item, "first": first, "last": last, "exact": e}

    return index.mapInArrow(searched, "doc_id long, item string, first long, last long, exact boolean")


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 13, one_in: int = 20,
                  id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """How much of each document stands in a benchmark.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence of a window),
    ``items`` (ids of the items found, as sorted strings) and ``contaminated`` (hit words, and
    at least one in ``one_in`` of all), one row for each input row. Words are runs of
    letters, digits and non-ASCII characters, A-Z lower-cased. Null and empty texts
    have no words, on either side, and match nothing. Rows that share an id share
    their hits. Items without an id hit but are not listed. Other columns are ignored.
    """
    index = materialize(build_index(docs, id_col, text_col), "positions")
    found = materialize(find_passages(index, benchmark, size, 0, item_col, text_col), "passages")
    step = lambda acc, x: F.struct(F.greatest(acc["until"], x["last"] + 1).alias("until"),
                                   (acc["n"] + F.greatest(F.lit(0), x["last"] + 1 - F.greatest(acc["until"], x["first"]))).alias("n"))
    none = F.struct(F.lit(0).cast("long").alias("until"), F.lit(0).cast("long").alias("n"))
    hits = found.groupBy(F.col("doc_id").alias("doc")).agg(
        F.aggregate(F.array_sort(F.collect_set(F.struct("first", "last"))), none, step, lambda acc: acc["n"]).alias("hit"),
        F.array_sort(F.collect_set("item")).alias("items"))
    rows = index.select(F.explode(F.arrays_zip("ids", "counts")).alias("d")).select(F.col("d.ids").alias("doc_id"), F.col("d.counts").alias("n_words"))
    hit = F.coalesce("hit", F.lit(0).cast("long"))
    return (rows.join(hits, F.col("doc_id").eqNullSafe(F.col("doc")), "left")
            .select("doc_id", "n_words", hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((hit > 0) & (hit * one_in >= F.col("n_words"))).alias("contaminated")))
