"""Approximate answers for very large volumes, each with a stated error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.baskets import basket_pairs

QUANTILES = [0.5, 0.9, 0.99]


def approx_item_reach(clean: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Distinct checks per item name by HyperLogLog sketches of 2**``log_buckets`` buckets.

    The standard error is about 0.8 / sqrt(buckets); rare items are counted nearly
    exactly, in sketches that stay small.
    """
    sketch = F.hll_sketch_agg("check_id", log_buckets)
    return clean.where(F.col("item_name").isNotNull()).groupBy("item_name").agg(
        F.hll_sketch_estimate(sketch).alias("est_checks"))


def approx_check_value_quantiles(tx: DataFrame, quantiles=QUANTILES,
                                 accuracy: int = 10_000) -> DataFrame:
    """Per site, approximate quantiles of check totals (rank error about 1/accuracy)."""
    agg = tx.groupBy(F.col("transaction_cost_center").alias("cost_center")).agg(
        F.percentile_approx("total_amount", quantiles, accuracy).alias("_values"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return agg.select("cost_center", F.inline(F.arrays_zip(qs.alias("q"), F.col("_values").alias("value"))))


def approx_top_pairs(items_per_basket: DataFrame, k: int = 10, leaders: int = 30) -> DataFrame:
    """The k pairs of items found together in the most baskets, without counting every pair.

    A pair is never in more baskets than its rarer item. The pairs among the
    ``leaders`` most frequent items therefore set a floor, their k-th best count, and
    only items in at least that many baskets can be part of the answer. The counts
    returned are exact.
    """
    reach = items_per_basket.groupBy("item_name").agg(F.count(F.lit(1)).alias("reach"))

    def counts(items: DataFrame) -> DataFrame:
        own = items_per_basket.join(items, "item_name", "left_semi")
        return basket_pairs(own).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("est_frequency"))

    first = counts(reach.orderBy(F.col("reach").desc(), "item_name").limit(leaders))
    best = first.orderBy(F.col("est_frequency").desc()).limit(k).select("est_frequency").collect()
    floor = min(r["est_frequency"] for r in best) if len(best) == k else 0
    order = [F.col("est_frequency").desc(), F.col("item_a"), F.col("item_b")]
    top = counts(reach.where(F.col("reach") >= floor)).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "item_a", "item_b", F.col("est_frequency").cast("long"))
