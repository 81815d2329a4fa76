"""Greedy menu plans, against making one choice after another."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.operators import menu_plans
from tillroll.plans import market_basket, menus


def drop_one_by_one(baskets, keep_percent=95):
    """Name -> (baskets, drop order, baskets lost), by recounting after each name."""
    held = Counter(name for b in baskets for name in b)
    plan, menu, served = {}, set(held), list(baskets)
    while menu:
        now = Counter(name for b in served for name in b)
        name = min(menu, key=lambda n: (now[n], n))
        if 100 * (len(served) - now[name]) < keep_percent * len(baskets):
            break
        menu.remove(name)
        served = [b for b in served if name not in b]
        plan[name] = (len(plan) + 1, now[name])
    return {name: (count, *plan.get(name, (None, None))) for name, count in held.items()}


def combos_one_by_one(pairs):
    taken, found = set(), []
    for p in sorted(pairs, key=lambda p: (-p["frequency"], p["first_transaction_id"], p["item_a"], p["item_b"])):
        if not taken & {p["item_a"], p["item_b"]}:
            taken |= {p["item_a"], p["item_b"]}
            found.append((len(found) + 1, p["item_a"], p["item_b"], p["frequency"]))
    return found


@pytest.mark.parametrize("steps", [(100_000, 1000), (25, 8)])
def test_items_leave_as_if_one_by_one(spark, steps):
    # Made-up baskets: few common and many rare names, some always sold together.
    chance = random.Random(5)
    baskets = [sorted({f"n{int(chance.paretovariate(0.7)) % 40:02}" for _ in range(chance.randint(1, 4))} | ({"x", "y"} if i % 150 == 0 else set())) for i in range(900)]
    given = spark.createDataFrame([(b,) for b in baskets], "names array<string>")
    found = menu_plans.droppable_items(given, 0.8, *steps).collect()
    want = drop_one_by_one(baskets, 80)
    assert {r[0]: tuple(r)[1:] for r in found} == want and len(found) == len(want)
    assert sum(r["drop_order"] is not None for r in found) > 8


def test_no_baskets_no_menu(spark):
    assert menu_plans.droppable_items(spark.createDataFrame([], "names array<string>")).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_plans_over_the_tables(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    found = menus.streamline_menu(spark, tables).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == drop_one_by_one([r["names"] for r in market_basket.basket_lists(spark, tables).collect()])

    combos = menus.plan_combo_menu(spark, tables).orderBy("combo").collect()
    assert [tuple(r)[:4] for r in combos] == combos_one_by_one(market_basket.pair_counts(spark, tables).collect())
    solo = Counter(r["item_name"] for r in market_basket.single_baskets(spark, tables).collect())
    profit = {r["item_name"]: r["unit_profit"] for r in market_basket.unit_profit(spark, tables).collect()}
    for r in combos:
        a, b = r["item_a"], r["item_b"]
        assert (r["solo_a"], r["solo_b"]) == (solo[a], solo[b])
        assert r["total_lift"] == pytest.approx((solo[a] * profit.get(b, 0) + solo[b] * profit.get(a, 0)) * 0.85 * 0.5 * 1.2)


def test_pairs_that_wait_for_each_other(spark):
    # A chain a-b-c-d-e-f, each pair rarer than the one before.
    rows = [("a", "b", 5, 1), ("b", "c", 4, 1), ("c", "d", 3, 1), ("d", "e", 2, 1), ("e", "f", 2, 2)]
    pairs = spark.createDataFrame(rows, "item_a string, item_b string, frequency long, first_check_id long")
    kept = menu_plans.disjoint_pairs(pairs, [-F.col("frequency"), "first_check_id", "item_a", "item_b"]).collect()
    assert sorted(r["item_a"] + r["item_b"] for r in kept) == ["ab", "cd", "ef"]
