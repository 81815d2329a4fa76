"""Menu and pricing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import menu_plans, menus, reports
from tillroll.plans.grading import rule_graded_items
from tillroll.plans.warehouse import PosWarehouse


def harmonize_site_menus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item at every site, with price gaps and the items a site lacks, to plan a joint menu."""
    return menus.site_menus(PosWarehouse.for_input(spark, tables_dir).clean_lines)


def price_change_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How an item's share of sales moved each time its price changed."""
    return menus.price_changes(reports.item_price_history(PosWarehouse.for_input(spark, tables_dir).clean_lines))


def healthy_price_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Healthy items dearer than the unhealthy ones around them, with the price cut needed and its cost."""
    return menus.healthy_price_cuts(rule_graded_items(spark, tables_dir), PosWarehouse.for_input(spark, tables_dir).priced_lines)


def plan_combo_menu(spark: SparkSession, tables_dir: str, rate: float = 0.5, discount: float = 0.85, uplift: float = 1.2) -> DataFrame:
    """Combos for the menu, each item in one at most, so that their profits can be added up."""
    wh = PosWarehouse.for_input(spark, tables_dir)
    return menu_plans.combo_menu(wh.pair_aggregates, wh.single_baskets, wh.unit_profit, rate, discount, uplift)


def streamline_menu(spark: SparkSession, tables_dir: str, keep: float = 0.95) -> DataFrame:
    """Items that can leave the joint menu while a share ``keep`` of baskets can still be bought in full."""
    baskets = PosWarehouse.for_input(spark, tables_dir).baskets
    return menu_plans.droppable_items(baskets.select(F.transform("entries", lambda e: e["item_name"]).alias("names")), keep)
