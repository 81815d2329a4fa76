"""Jobs whose results no single SQL statement states: checked against brute
force, against exact counts within their error bounds, or for held-out accuracy."""

import itertools
import math
import os
from collections import Counter

import pandas as pd
import pytest

from compare import duckdb_for
from tillroll.operators import grading
from tillroll.plans import grading as grading_jobs
from tillroll.plans import market_basket as mb
from tillroll.plans import patterns
from tillroll.plans.etl_sql import CLEAN_POS_LINES_SQL, FACT_TRANSACTIONS_SQL
from tillroll.plans.market_basket_sql import BASKET_LISTS_SQL, PAIR_COUNTS_SQL


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_frequent_itemsets_and_rules_match_brute_force(spark, small):
    baskets = [frozenset(r.names) for r in mb.basket_lists(spark, small).collect()]
    n = len(baskets)
    m = math.ceil(0.01 * n)
    counts = Counter()
    for b in baskets:
        for size in range(1, len(b) + 1):
            for combo in itertools.combinations(sorted(b), size):
                counts[combo] += 1
    expected = {k: v for k, v in counts.items() if v >= m}
    got = {tuple(r["items"]): (r["size"], r["support_count"], r["support"])
           for r in patterns.frequent_itemsets(spark, small).collect()}
    assert set(got) == set(expected)
    for k, (size, count, support) in got.items():
        assert size == len(k) and count == expected[k]
        assert support == pytest.approx(count / n)
    rules = {(tuple(r.antecedent), r.consequent): r for r in patterns.association_rules(spark, small).collect()}
    want = {}
    for items, count in expected.items():
        if len(items) < 2:
            continue
        for x in items:
            ante = tuple(i for i in items if i != x)
            conf = count / expected[ante]
            if conf >= 0.2:
                want[(ante, x)] = (count / n, conf, conf / (expected[(x,)] / n))
    assert set(rules) == set(want)
    for key, (support, conf, lift) in want.items():
        r = rules[key]
        assert (r.support, r.confidence, r.lift) == (pytest.approx(support), pytest.approx(conf),
                                                     pytest.approx(lift))


def test_approx_item_reach_within_five_percent(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    exact = duckdb_for(tables).sql(f"""
        SELECT item_name, count(DISTINCT check_id) AS n FROM ({CLEAN_POS_LINES_SQL})
        WHERE item_name IS NOT NULL GROUP BY item_name""").df()
    got = {r.item_name: r.est_checks for r in patterns.approx_item_reach(spark, tables).collect()}
    assert set(got) == set(exact.item_name)
    for name, n in zip(exact.item_name, exact.n):
        assert abs(got[name] - n) <= 0.05 * n, (name, got[name], n)


def test_approx_quantiles_meet_rank_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    tx = duckdb_for(tables).sql(FACT_TRANSACTIONS_SQL).df()
    got = patterns.approx_check_value_quantiles(spark, tables).collect()
    assert len(got) == 3 * tx.transaction_cost_center.nunique()
    for r in got:
        totals = tx.loc[tx.transaction_cost_center == r.cost_center, "total_amount"]
        n = len(totals)
        assert (totals < r.value - 1e-9).sum() <= (r.q + 0.01) * n
        assert (totals <= r.value + 1e-9).sum() >= (r.q - 0.01) * n


def test_approx_top_pairs_within_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    con = duckdb_for(tables)
    exact = con.sql(PAIR_COUNTS_SQL).df()
    n = con.sql(f"SELECT count(*) FROM ({BASKET_LISTS_SQL})").fetchall()[0][0]
    e = 0.001 * n
    freq = {(a, b): f for a, b, f in zip(exact.item_a, exact.item_b, exact.frequency)}
    tenth = sorted(freq.values(), reverse=True)[9]
    got = patterns.approx_top_pairs(spark, tables).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1)) and len(got) <= 10
    returned = set()
    for r in got:
        assert r.item_a < r.item_b
        assert abs(r.est_frequency - freq[(r.item_a, r.item_b)]) <= e
        returned.add((r.item_a, r.item_b))
    for pair, f in freq.items():
        if f > tenth + 2 * e:
            assert pair in returned


def test_grade_classifier_quality_and_repeatability(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    first = {r.item_id: r.nutri_score for r in grading_jobs.grade_classifier(spark, tables).collect()}
    items = duckdb_for(tables).sql("SELECT count(*) FROM ({})".format(
        __import__("tillroll.plans.etl_sql", fromlist=["x"]).DIM_ITEMS_SQL)).fetchall()[0][0]
    assert len(first) == items and set(first.values()) <= set("ABCDE")
    again = {r.item_id: r.nutri_score for r in grading_jobs.grade_classifier(spark, tables).collect()}
    assert first == again
    agreement = grading_jobs.grade_classifier_agreement(spark, tables).first()
    assert agreement.pairs > 0 and agreement.agreement >= 0.35


def test_scorer_failures_fall_back(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    calls = []

    # Made-up model replies for the test: padded letters, prose, and a failing call.
    def flaky(prompt: str) -> str:
        calls.append(prompt)
        if "Salad" in prompt:
            raise RuntimeError("made-up failure")
        if "Coffee" in prompt:
            return " b\n"
        return "The grade is D."

    out = grading_jobs.score_items_model(spark, tables, scorer=grading.completion_scorer(flaky))
    rows = out.collect()
    assert all(r.nutri_score in "ABCDE" for r in rows)
    for r in rows:
        if "Salad" in r.item_name or "Salad" in (r.sub_category or ""):
            assert (r.nutri_score, r.is_fallback) == ("C", True)
        elif "Coffee" in r.item_name or "Coffee" in (r.sub_category or ""):
            assert (r.nutri_score, r.is_fallback) == ("B", False)
    distinct = out.select("item_name", "category", "sub_category").distinct().count()
    assert distinct <= len(rows)


def test_keyword_scorer_matches_rule_expression(spark):
    # Made-up menu rows, including odd text, to compare the two keyword scorers.
    items = pd.DataFrame({
        "item_name": ["Diet Cola 20oz", "Garden Salad", "Sweet Tea", "Café Crème", None, "Fries!", "teapot"],
        "category": ["Beverage", "Food", "Beverage", "Beverage", "Food", None, "Retail"],
        "sub_category": ["Soda", "Salads", "Tea", "Hot Coffee", "Fruit", "Sides", "Gift"],
    })
    df = spark.createDataFrame(items)
    jvm = [r[0] for r in df.select(grading.rule_grade(df.item_name, df.category, df.sub_category)).collect()]
    assert jvm == list(grading.keyword_scorer(items))
    assert jvm == ["E", "A", "E", "A", "A", "E", "C"]
