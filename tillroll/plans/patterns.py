"""Approximate reach, quantiles and top pairs, frequent item sets and association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import approx, itemsets
from tillroll.plans.warehouse import PosWarehouse


def approx_item_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct checks per item name."""
    return approx.approx_item_reach(PosWarehouse.for_input(spark, tables_dir).clean_lines)


def approx_check_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of check totals per site."""
    return approx.approx_check_value_quantiles(
        PosWarehouse.for_input(spark, tables_dir).fact_transactions.frame)


def approx_top_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate ten most frequent pairs, counting only items that can be part of one."""
    wh = PosWarehouse.for_input(spark, tables_dir)
    return approx.approx_top_pairs(wh.basket_items)


def _fp_model(wh: PosWarehouse):
    names = wh.baskets.select(F.transform("entries", lambda e: e["item_name"]).alias("names"))
    return itemsets.fit_fp_growth(names)


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item sets of any size found in at least 1% of baskets."""
    wh = PosWarehouse.for_input(spark, tables_dir)
    return itemsets.frequent_itemsets(_fp_model(wh), wh.baskets.count())


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules with confidence at least 0.2 from the 1%-frequent item sets."""
    return itemsets.association_rules(_fp_model(PosWarehouse.for_input(spark, tables_dir)))
