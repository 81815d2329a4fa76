"""Vectors, URLs, conversations and token files against plain versions."""

import math
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tillroll.llm import neighbours, queries, reputation, threads, token_files


def plain_neighbours(rows, k):
    usable = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    return {q: sorted((math.sqrt(((v - usable[q]) ** 2).sum()), i) for i, v in usable.items() if i != q)[:k] for q in usable if q % 100 == 0}


def test_nearest_vectors_have_high_recall(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    wanted, found = plain_neighbours(rows, 10), {}
    for r in queries.nearest_vectors(spark, folder).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["score"], r["vec_id"]))
    assert found.keys() == wanted.keys()
    hits = 0
    for q, near in found.items():
        near.sort()
        assert [n[0] for n in near] == list(range(1, 11)) and [n[1:] for n in near] == sorted(n[1:] for n in near)
        hits += len({n[2] for n in near} & {i for _, i in wanted[q]})
    assert hits >= 0.95 * 10 * len(wanted)


def test_odd_vectors_and_copies_over_many_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SLICE_ROWS", 40)
    rng = np.random.default_rng(3)
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(150)] + [(i, rng.normal(size=3).tolist()) for i in range(150, 500)]
    rows += [(500, None), (600, [0.0, 0.0, 0.0]), (700, [1.0, None, 2.0]), (800, [float("nan"), 1.0, 1.0]), (900, [float("inf"), 1.0, 1.0]), (1000, []), (1100, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), 10, confidence=0.999999).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    wanted = plain_neighbours([r for r in rows if r[1] is None or len(r[1]) == 3], 10)
    assert {q: [i for _, i in n] for q, n in got.items()} == {q: [i for _, i in n] for q, n in wanted.items()}
    assert neighbours.nearest(vectors.where("false"), vectors, 10).collect() == []
    assert len(neighbours.nearest(vectors.where("vec_id in (0, 200, 201)"), vectors.where("vec_id = 0"), 10).collect()) == 2


def test_chi_square_quantile():
    assert neighbours.chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)


# Made-up addresses: odd forms, upper case, ports, and hosts that only resemble a rule's.
URLS = [None, "", "no scheme", "http://", "HTTP://WWW.Example.NET/en/x?y#z", "http://example.net", "http://notexample.net/en/", "https://a.b.org/fr/", "https://a.b.org/FR/",
        "x://y://z/q", "http://example.com/de/1", "http://m.example.com/den", "http://example.com?u=/de/", "http://a.com:80/p\nq", "http://net/", "http://internet/"]


def test_rules_and_parts_of_urls(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)) + [(4, URLS[4])], "page_id long, url string")
    rules = spark.createDataFrame(queries.URL_RULES, "rule_host string, rule_path string, verdict string")
    outcomes = spark.createDataFrame([(0, True), (4, None), (12, False)], "page long, bad boolean")
    rows = reputation.judge_urls(pages, outcomes, rules, max_bad_rate=0.9).collect()
    assert len(rows) == len(URLS) + 1
    for r in rows:
        url = URLS[r["page_id"]] or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in queries.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, max(fits)[1] if fits else None, max(fits)[2] if fits else "allow"), url


def test_reputation_draws_small_hosts_to_their_domain(spark):
    pages = [("a.bad.com", True)] * 40 + [("b.bad.com", True)] * 2 + [("c.bad.com", None)] + [("www.good.com", False)] * 60 + [("new.good.com", True)] + [("x.org", False)] * 20
    rows = {r["host"]: r for r in reputation.host_reputation(spark.createDataFrame(pages, "host string, bad boolean")).collect()}
    assert len(rows) == 6 and rows["a.bad.com"]["bad_rate_low"] > 0.5 > rows["new.good.com"]["bad_rate_low"]
    assert rows["c.bad.com"]["bad_rate"] > 0.5 > rows["www.good.com"]["bad_rate"]
    assert all(0 < r["bad_rate"] < 1 and r["bad_rate_low"] < r["bad_rate"] for r in rows.values())
    assert reputation.host_reputation(spark.createDataFrame([], "host string, bad boolean")).collect() == []


def test_url_verdicts_run_on_given_pages(spark, data_root):
    assert queries.url_verdicts(spark, f"{data_root}/sf0.001").where("verdict not in ('allow', 'block')").count() == 0


@given(st.lists(st.sampled_from([*threads.CONTROL, *(c[1:] for c in threads.CONTROL), "\\", "<", "[", "|", "a", "\n"]), max_size=8).map("".join))
def test_escaped_text_holds_no_control_string_and_reads_back(text):
    escaped = threads.escape(text)
    assert not any(c in escaped for c in threads.CONTROL)
    assert threads.unescape(escaped) == text


def test_best_branch_of_each_tree(spark):
    # Made-up chat: message 1 has two replies, the second of which goes further.
    rows = [(1, None, 5, "user", "hi", 0.0), (2, 1, 5, "assistant", "first", 3.0), (3, 1, 5, "assistant", "second", 1.0), (4, 3, 5, "user", None, 1.0),
            (9, 99, 6, None, "parent is missing", None), (10, 12, 7, "user", "parent comes later", 0.0), (12, 10, 7, "assistant", "<|end|>", 0.0)]
    messages = spark.createDataFrame(rows, "id long, parent long, thread long, role string, text string, score double")
    found = {(r["thread"], r["branch"]): threads.read_back(r["formatted"]) for r in threads.format_threads(messages, branches=2).collect()}
    assert found == {(5, 1): [("user", "hi"), ("assistant", "first")], (5, 2): [("user", "hi"), ("assistant", "second"), ("user", "")],
                     (6, 1): [("", "parent is missing")], (7, 1): [("user", "parent comes later"), ("assistant", "<|end|>")]}
    assert threads.format_threads(messages.where("false")).collect() == []


def test_replies_may_have_smaller_ids_than_their_parents(spark):
    # Made-up trees with shuffled ids, one long chain, and replies in and below circles.
    rng = np.random.default_rng(5)
    ids = rng.permutation(400).tolist()
    parent = {ids[i]: ids[int(rng.integers(max(0, i - 5), i))] if i % 50 else None for i in range(1, 300)} | {ids[0]: 1000}
    parent |= {ids[i]: ids[i - 1] for i in range(301, 370)} | {ids[300]: None}
    parent |= {ids[i]: ids[i - 1] for i in range(371, 400)} | {ids[370]: ids[376]} | {2000: 2000, 2001: 2000}
    circles = [set(ids[370:377]), {2000}]
    up = {i: None if any(i == min(c) for c in circles) or p not in parent else p for i, p in parent.items()}
    wanted = set()
    for leaf in up.keys() - set(up.values()):
        at, above = leaf, 0
        while at is not None:
            wanted.add((leaf, at, above))
            at, above = up[at], above + 1
    found = threads.reply_paths(spark.createDataFrame(list(parent.items()), "id long, parent long")).collect()
    assert len(found) == len(wanted) and {(r["leaf"], r["id"], r["above"]) for r in found} == wanted


def test_branches_of_a_tree_share_its_root_whatever_the_ids(spark):
    # Made-up chat: the root has the largest id.
    rows = [(9, None, 5, "user", "hi", 0.0), (2, 9, 5, "assistant", "first", 3.0), (3, 9, 5, "assistant", "second", 1.0)]
    messages = spark.createDataFrame(rows, "id long, parent long, thread long, role string, text string, score double")
    assert [threads.read_back(r["formatted"]) for r in threads.format_threads(messages).collect()] == [[("user", "hi"), ("assistant", "first")]]


@pytest.fixture
def small_ranges(spark):
    """Tasks read 500 bytes of a file at most, and no whole file above that fits in a row."""
    limits = {"spark.sql.files.maxPartitionBytes": "500", "spark.sql.sources.binaryFile.maxLength": "500"}
    before = {name: spark.conf.get(name) for name in limits}
    for name, value in limits.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("width", [2, 4])
def test_documents_in_token_files(spark, small_ranges, tmp_path, width):
    rng = np.random.default_rng(width)
    wanted = {}
    for name, tokens in {"a": rng.integers(0, 9, 1000), "b": np.array([7, 7, 3]), "c": np.array([1, 7]), "d": np.array([2] * 50), "e": np.array([], int)}.items():
        (tmp_path / f"{name}.bin").write_bytes(tokens.astype(f"<u{width}").tobytes())
        start = 0
        for i, end in enumerate([*np.flatnonzero(tokens == 7).tolist(), *([len(tokens)] if len(tokens) and tokens[-1] != 7 else [])]):
            wanted[name, i] = (start, end - start)
            start = end + 1
    found = token_files.count_tokens(spark, str(tmp_path), 7, width).collect()
    assert {(r["file"][-5], r["document"]): (r["start"], r["n_tokens"]) for r in found} == wanted


@pytest.mark.parametrize("width, separator", [(2, 0), (2, 0xBBEF), (2, 0x7575), (4, 0), (4, 0x75000075)])
def test_many_tasks_share_a_token_file(spark, small_ranges, tmp_path, width, separator):
    # Made-up ids of few different bytes, so that separators seem to stand between tokens too; the first bytes are a byte order mark.
    rng = np.random.default_rng(width)
    data = b"\xef\xbb\xbf\x00" + rng.choice(np.frombuffer(b"\0\0\0uv\xef\xbb", np.uint8), 20_000).tobytes() + separator.to_bytes(width, "little") * 2 + b"v" * (width + 1)
    (tmp_path / "tokens.bin").write_bytes(data)
    tokens = np.frombuffer(data[:len(data) // width * width], f"<u{width}")
    ends = [-1, *np.flatnonzero(tokens == separator).tolist(), len(tokens)]
    found = token_files.count_tokens(spark, str(tmp_path), separator, width).collect()
    assert sorted((r["document"], r["start"], r["n_tokens"]) for r in found) == [(i, a + 1, b - a - 1) for i, (a, b) in enumerate(zip(ends, ends[1:]))]
