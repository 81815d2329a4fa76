"""Operators on documents against brute-force versions, on given tables and on odd rows."""

import hashlib
import re
from collections import Counter
from zlib import crc32

import pytest
import xxhash
from pyspark.sql import functions as F

from tillroll.llm import contamination, language, mixing, queries, repeats, simhash
from tillroll.llm.components import connected_components

# Made-up rows: nulls, no words, odd white space, repeats, and one very long text.
PASSAGE = " ".join(f"word{i}" for i in range(60))
ODD = [
    (1, None, "en", "a", 0, "x"), (2, "", None, None, 0, "x"), (3, " \t\n\x0b ", "en", "a", 5, "x"), (4, "One", "en", "b", 3, "x"),
    (5, "one", "en", "b", 3, None), (6, f"start {PASSAGE} end", "en", "a", 1, "x"), (7, f"other\u00a0start\n{PASSAGE}\u2003tail more", "de", None, 1, "x"),
    (8, PASSAGE, "en", "", 1, "x"), (9, PASSAGE, "en", "b", 1, "x"), (10, "tick " * 5000, "en", "b", 1, "x"), (11, "Ünïcode \U0001f600 É é 42", "fr", "ü", 1, "x"),
    (12, " ".join(f"long{i}" for i in range(120_000)), "en", "a", 1, "x"),
]
# The extra columns have names that the operators use for results or inside.
COLUMNS = "doc_id long, text string, lang string, source string, size long, score string"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module", params=["odd rows", "sf0.001", "../odd"])
def docs(request, spark, odd, data_root):
    if request.param == "odd rows":
        return odd
    return spark.read.parquet(f"{data_root}/{request.param.replace('../', '')}/documents.parquet").dropDuplicates(["doc_id"]).cache()


def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}


def ascii_words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected_fingerprint(text):
    words = ascii_words(ascii_lower(text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    ones = Counter()
    for shingle in shingles:
        h = xxhash.xxh64_intdigest(shingle.encode(), seed=42)
        ones.update(b for b in range(64) if h >> b & 1)
    return sum(1 << b for b, n in ones.items() if 2 * n > len(shingles))


def test_near_duplicates_match_comparing_all_pairs(docs):
    prints = {d: expected_fingerprint(t) for d, t in texts(docs).items()}
    group = {p: p for p in prints.values()}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p
    distinct = sorted(group)
    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if (a ^ b).bit_count() <= 4:
                group[root(a)] = root(b)
    least = {}
    for d, p in prints.items():
        least[root(p)] = min(d, least.get(root(p), d))
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {d: (f"{p:016x}", least[root(p)]) for d, p in prints.items()}


def test_full_shards_are_sliced(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 4)
    base, rows = 0x0123456789ABCDEF, []
    for i in range(30):  # a chain: each differs from the one before in three bits
        base ^= 0b111 << (2 * i)
        rows.append((base - (1 << 64) if base >> 63 else base, i))
    nodes = spark.createDataFrame(rows, "bits long, node long")
    found = connected_components(simhash._links(simhash._filed(nodes, 4), 4), "a", "b").collect()
    assert {(r["node"], r["component"]) for r in found} == {(i, 0) for i in range(1, 30)}


def test_rows_without_id_still_link(spark):
    rows = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (None, "nobody else says this")], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["component_id"]) for r in simhash.near_duplicates(rows).collect() if r["component_id"])
    assert found == [(0, 7), (7, 7)]


def expected_repeats(docs, size):
    words = {d: ascii_words(t) for d, t in docs.items()}
    seen = Counter(tuple(w[i:i + size]) for w in words.values() for i in range(len(w) - size + 1))
    out = {}
    for d, w in words.items():
        gone = set()
        for i in range(len(w) - size + 1):
            if seen[tuple(w[i:i + size])] > 1:
                gone.update(range(i, i + size))
        out[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def test_repeated_passages_match_counting_all_windows(docs):
    found = repeats.remove_repeats(docs, 35, keep_layout=False)
    assert set(docs.columns) | {"n_words", "n_removed"} == set(found.columns)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in found.collect()} == expected_repeats(texts(docs), 35)


@pytest.mark.parametrize("listed", [0, 100])
def test_texts_that_share_an_id_or_have_none_lose_only_their_own_repeats(spark, monkeypatch, listed):
    monkeypatch.setattr(repeats, "LISTED_COPIES", listed)
    # Made-up rows: clean texts, one of them short, under the id of a text with a repeated passage; and a row that stands twice.
    clean, long = "a b c", " ".join(f"own{i}" for i in range(90))
    rows = [(i, text) for i in (1, None) for text in (f"start {i} {PASSAGE} end", clean, long.replace("own", f"own{i}"))] + [(2, "x y z w v u")] * 2 + [(None, "x y z w v u")]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), 5, keep_layout=False).collect()
    wanted = expected_repeats(dict(enumerate(t for _, t in rows)), 5)
    assert sorted(((r["doc_id"], r["n_words"], r["n_removed"], r["text"]) for r in found), key=str) == sorted(((rows[i][0], *w) for i, w in wanted.items()), key=str)


@pytest.mark.parametrize("size", [5, 20, 35])
def test_the_same_words_in_another_order_are_no_repeat(spark, size):
    words = [f"w{i}" for i in range(size)]
    texts = [" ".join(words)] + [" ".join([*words[:i], words[j], *words[i + 1:j], words[i], *words[j + 1:]]) for i in range(size) for j in range(i + 1, size)]
    assert len({repeats.window_hashes(t.encode().split(), size)[0, 0] for t in texts}) == len(texts)
    found = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size)
    assert found.where("n_removed > 0").count() == 0


def test_an_overfull_sketch_loses_nothing(odd, monkeypatch):
    for name, value in {"CELLS": 64, "CLASS_SIZE": 5000, "STRETCHES_AT_ONCE": 3000, "WINDOWS_AT_ONCE": 1000}.items():
        monkeypatch.setattr(repeats, name, value)
    monkeypatch.setattr(repeats, "LISTED_COPIES", 0)
    found = repeats.remove_repeats(odd, 3)
    given = texts(odd)
    for r in found.collect():
        n, gone, text = expected_repeats(given, 3)[r["doc_id"]] if r["doc_id"] != 12 else (120_000, 0, given[12])
        assert (r["n_words"], r["n_removed"]) == (n, gone)
        assert r["text"] == (text if gone else given[r["doc_id"]])


def test_few_unique_windows_pass_the_sketches_at_any_size(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CELLS", 1 << 13)
    monkeypatch.setattr(repeats, "CLASS_SIZE", 1 << 10)
    for many in (50, 500):  # made-up texts of 2,000 words that occur nowhere else
        words = F.transform(F.sequence(F.lit(0), F.lit(1999)), lambda i: F.concat_ws("x", "id", i))
        docs = spark.range(many).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"))
        classes = many * 1966 * 2 // 17 // repeats.CLASS_SIZE + 1
        found = repeats.suspected_windows(repeats._mark_copies(docs, "doc_id", "text"), 35, classes)
        passed = found.select(F.explode("runs").alias("run")).agg(F.sum(F.col("run").bitwiseAND(F.lit(0xFFFFFFFF)))).first()[0] or 0
        assert passed < 0.05 * many * 1966


def test_equal_windows_pick_equal_stretches():
    words = [str(i * i % 97).encode() for i in range(400)]
    for size in (1, 2, 3, 35):
        hashes, first, run = repeats.picked_stretches(words, size)
        assert first.tolist() == [0, *run.cumsum()[:-1].tolist()] and run.sum() == 401 - size
        of = dict(zip(range(401 - size), (h for h, n in zip(hashes.tolist(), run.tolist()) for _ in range(n))))
        seen = {}
        for i in range(401 - size):
            assert seen.setdefault(tuple(words[i:i + size]), of[i]) == of[i]


def item_words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", ascii_lower(text))


def test_contamination_matches_a_plain_search(spark, docs, data_root):
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").collect()]
    items += [(9001, "WORD3, word4!"), (9002, None), (9003, "..."), (9004, "word5 " + " ".join(f"word{i}" for i in range(6, 30))), (None, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = item_words(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(item)
    expected = {}
    for d, text in texts(docs).items():
        words, hit, found = item_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (w := tuple(words[i:i + size])) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[w]
        expected[d] = (len(words), len(hit), sorted(str(i) for i in found - {None}), bool(hit) and 20 * len(hit) >= len(words))
    result = contamination.contamination(docs, benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in result} == expected


def test_proximity_matches_allow_displaced_words(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 10)
    docs = spark.createDataFrame([(1, "x a b c d e"), (2, "a b extra c d e"), (3, "e d c b a"), (4, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e"), (2, "not here at all")], "item_id long, text string")
    found = contamination.find_passages(contamination.build_index(docs), items, slop=1).collect()
    assert {(r["doc_id"], r["item"], r["exact"]) for r in found} == {(1, "1", True), (2, "1", False)}


def test_languages_are_told_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.document_languages(spark, folder).collect()
    assert {r["doc_id"]: r["held_out"] for r in rows} == {d: crc32(str(d).encode()) % 5 == 0 for d in truth}
    held = [r for r in rows if r["held_out"] and truth[r["doc_id"]]]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held) > 0.95 * len(held)
    assert sum(r["accepted"] for r in rows) > 0.98 * len(rows)


def test_language_of_odd_rows(odd, spark):
    model = language.train(odd)
    found = {r["doc_id"]: r for r in language.identify(odd, model).collect()}
    assert {d for d, r in found.items() if r["lang_pred"] == "und"} == {1, 2, 3}
    assert all(0 <= r["score"] <= 1 for r in found.values()) and not found[1]["accepted"]
    nothing = language.train(odd.where("false"))
    assert {r["lang_pred"] for r in language.identify(odd, nothing).collect()} == {"und"}


def test_mix_meets_its_targets(docs):
    rows = mixing.mixed_sizes(docs, [5, 2, 1]).collect()
    sizes = {d: len(ascii_words(t)) for d, t in texts(docs).items()}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is None, s or ""))
    total = {s: sum(r["size"] for r in rows if r["source"] == s) for s in sources}
    targets = mixing.fill_targets([total[s] for s in sources], [[5, 2, 1][i % 3] for i in range(len(sources))], 1.5 * sum(total.values()), 2)
    assert abs(sum(targets) - 1.5 * sum(total.values())) < 1
    for source, target in zip(sources, targets):
        own = [r for r in rows if r["source"] == source]
        assert all(r["target"] == target and r["source_size"] == total[source] and r["taken"] <= 2 * r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - target) <= 1
    assert sorted(map(tuple, mixing.mixed_sizes(docs, [5, 2, 1]).collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_mixed_documents_are_what_was_planned(docs):
    planned = {r["doc_id"]: r["taken"] for r in mixing.mixed_sizes(docs, [5, 2, 1]).collect() if r["taken"]}
    drawn = Counter()
    for r in mixing.mix_documents(docs, [5, 2, 1]).collect():
        assert len(ascii_words(r["text"])) == r["n_words"]
        drawn[r["doc_id"]] += r["n_words"]
    assert drawn == planned


def test_split_quotas_deal_out_every_block():
    import numpy as np
    counts = np.array([100, 0, 7, 1])
    shards = mixing.split_quotas(counts, 5, np.random.default_rng(1))
    assert (sum(shards) == counts).all() and {int(s.sum()) for s in shards} <= {21, 22}


def test_query_digests(spark, data_root):
    folder = f"{data_root}/sf0.001"
    given = texts(spark.read.parquet(f"{folder}/documents.parquet"))
    wanted = {d: hashlib.sha256(kept.encode()).hexdigest() for d, (_, _, kept) in expected_repeats(given, 35).items()}
    assert {r["doc_id"]: r["kept_sha256"] for r in queries.repeated_passages(spark, folder).collect()} == wanted
    assert all(len(r["items_sha256"]) == 64 for r in queries.benchmark_contamination(spark, folder).collect())
