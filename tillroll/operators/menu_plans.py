"""Plans for a joint menu that build on each other's choices: combos that share no item,
and items that can go while nearly all baskets can still be bought.

Both are greedy: each choice depends on the earlier ones. They are computed in steps that
settle many choices at once and give the same result as one choice after another.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from decimal import ROUND_CEILING, Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ids import number_rows
from tillroll.sources.scratch import materialize


def disjoint_pairs(pairs: DataFrame, order: list) -> DataFrame:
    """Go through ``pairs`` by ``order`` and keep each whose items are in no earlier kept pair.

    ``order`` must tell all pairs apart. A pair that comes first for both of its items can be
    kept whatever happens elsewhere, so each step keeps all such pairs and drops those that
    share an item with them. There are as many steps as the longest chain of pairs that wait
    for each other, usually a handful.
    """
    left = materialize(pairs.withColumn("_place", F.struct(*order)), "pairs")
    kept = []
    while True:
        first = left.select(F.explode(F.array("item_a", "item_b")).alias("item"), "_place").groupBy("item").agg(F.min("_place").alias("_place"))
        agreed = first.groupBy("_place").count().where("count = 2").select("_place")
        found = materialize(left.join(agreed, "_place", "left_semi"), "kept-pairs")
        if found.isEmpty():
            return reduce(DataFrame.unionByName, kept, found).drop("_place")
        kept.append(found)
        taken = found.select(F.explode(F.array("item_a", "item_b")).alias("item"))
        for side in ("item_a", "item_b"):
            left = left.join(taken.withColumnRenamed("item", side), side, "left_anti")
        left = materialize(left, "pairs-left")


def combo_menu(pair_aggs: DataFrame, singles: DataFrame, profits: DataFrame, rate: float = 0.5, discount: float = 0.85, uplift: float = 1.2) -> DataFrame:
    """Combos that share no item, the most frequent pairs first, with the profit each adds.

    An item is in one combo at most, so each guest who buys a single item is counted once and
    the profits can be added up. ``rate`` of them take the combo, at ``discount`` of the profit.
    """
    order = [(-F.col("frequency")).alias("rarity"), F.col("first_check_id"), F.col("item_a"), F.col("item_b")]
    found = number_rows(disjoint_pairs(pair_aggs, order), [F.desc("frequency"), "first_check_id", "item_a", "item_b"], "combo").frame
    solo = singles.groupBy("item_name").agg(F.count("*").alias("solo"))
    items = profits.join(solo, "item_name", "full")
    for side in ("a", "b"):
        own = items.select(F.col("item_name").alias(f"item_{side}"), F.coalesce("solo", F.lit(0)).alias(f"solo_{side}"),
                           F.coalesce("unit_profit", F.lit(0.0)).alias(f"profit_{side}"))
        found = found.join(own, f"item_{side}", "left")
    lift = (F.col("solo_a") * F.col("profit_b") + F.col("solo_b") * F.col("profit_a")) * discount * rate * uplift
    return found.select(F.col("combo").cast("int").alias("combo"), "item_a", "item_b", "frequency", "solo_a", "solo_b", lift.alias("total_lift"))


def _leave(served: dict[str, int], baskets: list[tuple[list[str], int]], known: set[str], beyond: tuple[int, str] | None,
           spare: int) -> tuple[list[tuple[str, int]], bool]:
    """Names that leave one after another, with the baskets each loses, and whether the plan ends there.

    ``baskets`` (names and count) are all served ones that hold any of the ``known`` names, and
    ``served`` counts the served baskets of every name in them. It goes on as long as the next name
    is known or in no served basket, and comes before ``beyond``, the first name not looked at.
    """
    holding = defaultdict(list)
    for i, (names, _) in enumerate(baskets):
        for name in names:
            holding[name].append(i)
    waiting = [(count, name) for name, count in served.items()]
    heapq.heapify(waiting)
    left, gone, lost = [], set(), set()
    while waiting:
        count, name = heapq.heappop(waiting)
        if name in gone or count != served[name]:
            continue  # an outdated count
        if (beyond and (count, name) >= beyond) or (count and name not in known):
            return left, False
        if count > spare:
            return left, True
        spare -= count
        gone.add(name)
        left.append((name, count))
        for i in holding[name]:
            if i not in lost:
                lost.add(i)
                for other in baskets[i][0]:
                    served[other] -= baskets[i][1]
                    if other not in gone:
                        heapq.heappush(waiting, (served[other], other))
    return left, False


def droppable_items(baskets: DataFrame, keep: float = 0.95, step_baskets: int = 100_000, step_names: int = 1000) -> DataFrame:
    """Which items can leave the menu while a share ``keep`` of baskets can still be bought in full.

    ``baskets`` has the distinct ``names`` of each. Names leave one at a time, always the one in the
    fewest baskets still served, ties to the smallest; the plan ends before one that would cost too
    many. Returns ``item_name``, ``baskets``, ``drop_order`` (from 1) and ``baskets_lost``, both NULL if it stays.

    Equal baskets are counted together first. A step takes the rarest names, up to ``step_names``
    of them and ``step_baskets`` different baskets, and settles on the driver those that leave next.
    A name in more baskets than that is a step of its own, for which no basket is gathered.
    """
    spark = baskets.sparkSession
    left = materialize(baskets.groupBy("names").agg(F.count("*").alias("n")), "basket-kinds")
    held = materialize(left.select(F.explode("names").alias("item_name"), "n").groupBy("item_name").agg(F.sum("n").alias("baskets")), "item-baskets")
    total = left.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    spare = total - int((total * Decimal(str(keep))).to_integral_value(ROUND_CEILING))
    schema = "item_name string, drop_order int, baskets_lost long"
    dropped, order, menu, ended = [spark.createDataFrame([], schema)], 0, held.select("item_name"), False
    while not ended:
        now = left.select(F.explode("names").alias("item_name"), "n").groupBy("item_name").agg(F.sum("n").alias("served"), F.count("*").alias("kinds"))
        now = materialize(menu.join(now, "item_name", "left").fillna(0), "items-served")
        rarest = now.orderBy("served", "item_name").limit(step_names + 1).collect()
        if not rarest:
            break
        size, kinds = 0, 0
        while size < min(len(rarest), step_names) and (not size or kinds + rarest[size]["kinds"] <= step_baskets):
            kinds += rarest[size]["kinds"]
            size += 1
        chosen = {r["item_name"]: r["served"] for r in rarest[:size]}
        if kinds > step_baskets:  # one name alone
            (name, count), = chosen.items()
            gone, ended = ([], True) if count > spare else ([(name, count)], False)
        else:
            names = spark.createDataFrame([(n,) for n in chosen], "item_name string").agg(F.collect_list("item_name").alias("chosen"))
            touched = materialize(left.join(F.broadcast(names), F.arrays_overlap("names", "chosen")).drop("chosen"), "touched-baskets")
            others = touched.select(F.explode("names").alias("item_name")).distinct().join(now, "item_name")
            served = chosen | {r["item_name"]: r["served"] for r in others.collect()}
            beyond = (rarest[size]["served"], rarest[size]["item_name"]) if size < len(rarest) else None
            gone, ended = _leave(served, [(r["names"], r["n"]) for r in touched.collect()], set(chosen), beyond, spare)
        spare -= sum(count for _, count in gone)
        dropped.append(spark.createDataFrame([(name, order + i, count) for i, (name, count) in enumerate(gone, 1)], schema))
        order += len(gone)
        if not ended:
            menu = now.select("item_name").join(dropped[-1], "item_name", "left_anti")
            names = dropped[-1].agg(F.collect_list("item_name").alias("gone"))
            left = materialize(left.join(F.broadcast(names), ~F.arrays_overlap("names", "gone")).drop("gone"), "baskets-left")
    return held.join(reduce(DataFrame.unionByName, dropped), "item_name", "left")
