"""Phrases against a plain count of all of them."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import collocations


def plain_collocations(docs, least, top):
    counts, sizes = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, tuple(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if a >= least and len(p[1]) > 1}
    inside = {}
    for (lang, p), a in frequent.items():
        for n in range(2, len(p)):
            for i in range(len(p) - n + 1):
                inside[lang, p[i:i + n]] = max(a, inside.get((lang, p[i:i + n]), 0))
    rows = {}
    for (lang, p), a in frequent.items():
        if 100 * inside.get((lang, p), 0) >= 80 * a:
            continue
        cuts = [(2000000 * a // (counts[lang, p[:k]] + counts[lang, p[k:]]), k, counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
        score, _, left, right = min(cuts)
        rows.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right))
    return sorted((lang, i + 1, p.decode(), -a, left, right, sizes[lang], -s) for lang, own in rows.items() for i, (s, a, p, left, right) in enumerate(sorted(own)[:top]))


@pytest.mark.parametrize("dataset, least, top", [("sf0.001", 30, 2000), ("odd", 5, 300)])
def test_phrases_match_counting_all(spark, data_root, monkeypatch, dataset, least, top):
    monkeypatch.setattr(collocations, "BUCKET_SIZE", 20_000)
    monkeypatch.setattr(collocations, "SMALL", 50)
    docs = spark.read.parquet(f"{data_root}/{dataset}/documents.parquet")
    wanted = plain_collocations([(r["lang"], r["text"]) for r in docs.collect()], least, top)
    found = sorted(map(tuple, collocations.collocations(docs, least, top).collect()))
    assert found == wanted and len(found) > 30


def test_a_task_counts_one_bucket(spark):
    rows = spark.range(200).select((F.col("id") % 20).alias("bucket"))
    placed = collocations.in_buckets(rows, 20).groupBy(F.spark_partition_id()).agg(F.count_distinct("bucket").alias("buckets"), F.count("*").alias("rows"))
    assert [tuple(r)[1:] for r in placed.collect()] == [(1, 10)] * 20


def test_odd_texts(spark):
    # Made-up rows: overlaps, marks that end pieces, other white space inside words, and names that clash.
    rows = [(None, "a a a a\tA", 1), ("und", "a a a\x1ca. a", 2), ("x", None, 3), ("x", "", 4), ("x", " .,; ", 5), ("É", "Éa éa Éa éa\x00 \U0001f600 \U0001f600 \U0001f600", 6)] * 2
    docs = spark.createDataFrame(rows, "lang string, text string, words int")
    assert sorted(map(tuple, collocations.collocations(docs, 2).collect())) == plain_collocations([r[:2] for r in rows], 2, 2000)
    assert collocations.collocations(docs.where("false")).collect() == []


def test_quicksort_counts_weighted_prefixes(monkeypatch):
    rng = np.random.default_rng(4)
    for small in (1, 30):
        monkeypatch.setattr(collocations, "SMALL", small)
        words, weights = rng.integers(1, 5, (4, 500)).astype(np.uint64), rng.integers(1, 4, 500)
        words[3, ::3] = 0
        wanted = Counter()
        for suffix, weight in zip(words.T.tolist(), weights.tolist()):
            for n in (2, 3, 4):
                if suffix[n - 1]:
                    wanted[tuple(suffix[:n])] += weight
        at, length, many = collocations.frequent_prefixes(words, weights, 8, 2)
        found = [(tuple(words[:n, i].tolist()), m) for i, n, m in zip(at, length, many.tolist())]
        assert len(found) == len(dict(found)) and dict(found) == {p: n for p, n in wanted.items() if n >= 8}
