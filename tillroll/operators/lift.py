"""Combo lift: profit gained if solo purchases of a top pair's items became the pair.

For a pair (a, b): lift_a = solo(a) * profit(b) * rate, lift_b mirrors it. A solo
purchase counts again in every pair its item belongs to. All frames here are
derived from a top-k list, so their sizes are bounded by k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.aggs import exact_mean, exact_sum

# Uptake scenarios: name and conversion rate.
SCENARIOS = [("Low", 0.3), ("Base", 0.5), ("High", 0.8)]


def unit_profit(dim_items: DataFrame) -> DataFrame:
    """Per item name: mean price times mean margin over its rows; 0 when the mean price is 0."""
    means = dim_items.groupBy("item_name").agg(exact_mean(F.col("price")).alias("p"), exact_mean(F.col("margin")).alias("m"))
    value = F.when(F.col("p") == 0, F.lit(0.0)).otherwise(F.col("p") * F.col("m"))
    return means.select("item_name", value.alias("unit_profit"))


def _pair_inputs(pairs: DataFrame, solo: DataFrame, profits: DataFrame, discount: float) -> DataFrame:
    """Attach solo counts and discounted unit profits (0 when absent) to both sides."""
    members = pairs.select(F.explode(F.array("item_a", "item_b")).alias("item_name")).distinct()
    scoped_profit = profits.join(F.broadcast(members), "item_name", "left_semi")
    out = pairs
    for side in ("a", "b"):
        s = solo.select(F.col("item").alias(f"item_{side}"),
                        F.col("single_frequency").alias(f"solo_{side}"))
        p = scoped_profit.select(F.col("item_name").alias(f"item_{side}"),
                                 F.col("unit_profit").alias(f"profit_{side}"))
        out = out.join(F.broadcast(s), f"item_{side}", "left").join(F.broadcast(p), f"item_{side}", "left")
    return out.select(
        "rank", "item_a", "item_b",
        F.coalesce(F.col("solo_a"), F.lit(0)).cast("long").alias("solo_a"),
        F.coalesce(F.col("solo_b"), F.lit(0)).cast("long").alias("solo_b"),
        (F.coalesce(F.col("profit_a"), F.lit(0.0)) * discount).alias("profit_a"),
        (F.coalesce(F.col("profit_b"), F.lit(0.0)) * discount).alias("profit_b"))


def combo_lift(pairs: DataFrame, solo: DataFrame, profits: DataFrame,
               rate: float = 0.5, discount: float = 1.0) -> DataFrame:
    base = _pair_inputs(pairs, solo, profits, discount)
    lift_a = F.col("solo_a") * F.col("profit_b") * rate
    lift_b = F.col("solo_b") * F.col("profit_a") * rate
    return base.select("rank", "item_a", "item_b", "solo_a", "solo_b", "profit_a", "profit_b",
                       lift_a.alias("lift_a"), lift_b.alias("lift_b"),
                       (lift_a + lift_b).alias("total_lift")).orderBy("rank")


def break_even(pairs: DataFrame, solo: DataFrame, dim_items: DataFrame, discount: float = 0.85, uplift: float = 1.2) -> DataFrame:
    """Per pair, what a combo price gives away to guests who buy both items anyway, what it
    gains if every solo buyer takes the pair, and the uptake at which the two are equal.

    ``discount`` is the share of the price still paid. An uptake above 1 can't be reached.
    """
    members = pairs.select(F.explode(F.array("item_a", "item_b")).alias("item_name")).distinct()
    # Both sides come from the top pairs.
    prices = (dim_items.join(F.broadcast(members), "item_name", "left_semi").groupBy("item_name")
              .agg(exact_mean(F.col("price")).alias("price")))
    found = _pair_inputs(pairs, solo, unit_profit(dim_items), discount).join(pairs.select("rank", "frequency"), "rank")
    for side in ("a", "b"):
        found = found.join(F.broadcast(prices.select(F.col("item_name").alias(f"item_{side}"), F.col("price").alias(f"price_{side}"))), f"item_{side}")
    given_away = F.col("frequency") * (F.col("price_a") + F.col("price_b")) * (1 - discount)
    full_gain = (F.col("solo_a") * F.col("profit_b") + F.col("solo_b") * F.col("profit_a")) * uplift
    return found.select("rank", "item_a", "item_b", "frequency", "solo_a", "solo_b", given_away.alias("given_away"), full_gain.alias("full_gain"),
                        F.when(full_gain != 0, given_away / full_gain).alias("break_even_uptake"))


def overall_lift(lift: DataFrame) -> DataFrame:
    return lift.agg(F.coalesce(exact_sum(F.col("total_lift")), F.lit(0.0)).alias("overall_lift"))


def _scenario_array(scenarios) -> F.Column:
    return F.array(*[F.struct(F.lit(n).alias("scenario"), F.lit(float(r)).alias("rate"))
                     for n, r in scenarios])


def lift_scenarios(pairs: DataFrame, solo: DataFrame, profits: DataFrame,
                   discount: float = 0.85, uplift: float = 1.2, scenarios=SCENARIOS) -> DataFrame:
    """Each pair under each uptake scenario (expanded in place, no join)."""
    base = _pair_inputs(pairs, solo, profits, discount)
    expanded = base.select("*", F.explode(_scenario_array(scenarios)).alias("s"))
    total = ((F.col("solo_a") * F.col("profit_b") + F.col("solo_b") * F.col("profit_a"))
             * F.col("s.rate") * uplift)
    return expanded.select(F.col("s.scenario").alias("scenario"), F.col("s.rate").alias("rate"),
                           "rank", "item_a", "item_b", "solo_a", "solo_b",
                           total.alias("total_lift"))


def scenario_totals(lift: DataFrame, scenarios=SCENARIOS) -> DataFrame:
    """Total lift per scenario, every scenario present (0 when there are no pairs)."""
    sums = {n: F.coalesce(exact_sum(F.when(F.col("scenario") == n, F.col("total_lift"))), F.lit(0.0))
            for n, _ in scenarios}
    row = lift.agg(*[v.alias(f"_{i}") for i, v in enumerate(sums.values())])
    per = F.array(*[F.struct(F.lit(n).alias("scenario"), F.col(f"_{i}").alias("total_lift"))
                    for i, (n, _) in enumerate(scenarios)])
    return row.select(F.inline(per))
