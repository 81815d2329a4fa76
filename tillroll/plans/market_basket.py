"""Market-basket jobs: baskets, pairs, solo purchases, pair revenue and lift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets as bk
from tillroll.operators import lift
from tillroll.plans.landing import published_star
from tillroll.plans.warehouse import PosWarehouse
from tillroll.sources.scratch import materialize


def basket_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction: sorted distinct item names, named lines and distinct names."""
    wh = PosWarehouse.for_input(spark, tables_dir)
    return bk.basket_lists(wh.baskets, wh.fact_transactions)


def pair_counts(spark: SparkSession, tables_dir: str, transaction_key: str = "check_id") -> DataFrame:
    """Baskets containing each pair of items, with the first transaction holding it."""
    wh = PosWarehouse.for_input(spark, tables_dir, transaction_key)
    return bk.pair_counts(wh.pair_aggregates, wh.fact_transactions)


def top_pairs(spark: SparkSession, tables_dir: str, pairs: int = 10, transaction_key: str = "check_id") -> DataFrame:
    """The ``pairs`` pairs bought together most often."""
    return PosWarehouse.for_input(spark, tables_dir, transaction_key).top_pairs(pairs)


def top_items_in_multi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten items found in the most multi-line baskets."""
    return bk.top_items_in_multi(PosWarehouse.for_input(spark, tables_dir).baskets, 10)


def single_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with exactly one matched line, and that line's item."""
    wh = PosWarehouse.for_input(spark, tables_dir)
    return bk.with_transaction_id(wh.single_baskets, wh.fact_transactions).select(
        "transaction_id", "item_name")


def pair_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct items of the ten top pairs."""
    return bk.pair_members(PosWarehouse.for_input(spark, tables_dir).top_pairs(10))


def solo_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each item of the ten top pairs is bought alone."""
    return PosWarehouse.for_input(spark, tables_dir).solo_counts(10)


def basket_item_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and line count of each item within each multi-line basket."""
    wh = PosWarehouse.for_input(spark, tables_dir)
    baskets = bk.with_transaction_id(wh.baskets, wh.fact_transactions)
    return bk.basket_item_revenue(baskets, "transaction_id").select("transaction_id", "item_name", "revenue", "n_lines")


def basket_pair_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined revenue of each pair of items within each multi-line basket."""
    wh = PosWarehouse.for_input(spark, tables_dir)
    return bk.basket_pairs(bk.with_transaction_id(wh.basket_items, wh.fact_transactions), "transaction_id")


def pair_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pairs with positive combined revenue, by frequency."""
    return bk.pair_revenue(PosWarehouse.for_input(spark, tables_dir).pair_aggregates)


def item_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site of each item name, from its last item row."""
    return PosWarehouse.for_input(spark, tables_dir).item_site


def same_site_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose items belong to one site, with frequency and revenue, by revenue."""
    wh = PosWarehouse.for_input(spark, tables_dir)
    return bk.same_site_pairs(wh.pair_aggregates, wh.item_site, wh.dim_items.rows)


def item_revenue_in_multi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: multi-line baskets holding it, its revenue there and its site."""
    wh = PosWarehouse.for_input(spark, tables_dir)
    return bk.item_revenue_in_multi(bk.basket_item_revenue(wh.baskets), wh.item_site,
                                    wh.dim_items.rows)


def unit_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit profit per item name: mean price times mean margin."""
    return PosWarehouse.for_input(spark, tables_dir).unit_profit


def combo_lift(spark: SparkSession, tables_dir: str, pairs: int = 10, uptake: float = 0.5,
               price_factor: float = 1.0) -> DataFrame:
    """Lift of the top pairs if a share ``uptake`` of solo buyers takes the pair at ``price_factor`` of the profit."""
    wh = PosWarehouse.for_input(spark, tables_dir)
    return lift.combo_lift(wh.top_pairs(pairs), wh.solo_counts(pairs), wh.unit_profit, uptake, price_factor)


def overall_lift(spark: SparkSession, tables_dir: str, pairs: int = 10, uptake: float = 0.5,
                 price_factor: float = 1.0) -> DataFrame:
    """Total lift over the top pairs."""
    return lift.overall_lift(combo_lift(spark, tables_dir, pairs, uptake, price_factor))


def lift_scenarios(spark: SparkSession, tables_dir: str, pairs: int = 50, solo_pairs: int = 10,
                   price_factor: float = 0.85, uplift: float = 1.2) -> DataFrame:
    """Top pairs under Low/Base/High uptake, solo counts scoped to the first ``solo_pairs``."""
    wh = PosWarehouse.for_input(spark, tables_dir)
    return lift.lift_scenarios(wh.top_pairs(pairs), wh.solo_counts(solo_pairs), wh.unit_profit, price_factor, uplift)


def scenario_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total lift per uptake scenario."""
    return lift.scenario_totals(lift_scenarios(spark, tables_dir))


def lift_scenarios_full_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top fifty pairs under each scenario, solo counts taken for all their items."""
    wh = PosWarehouse.for_input(spark, tables_dir)
    top = wh.top_pairs(50)
    return lift.lift_scenarios(top, wh.solo_counts(50), wh.unit_profit)


def combo_break_even(spark: SparkSession, tables_dir: str, store_root: str | None = None, pairs: int = 50,
                     price_factor: float = 0.85, uplift: float = 1.2) -> DataFrame:
    """The uptake at which a combo price earns back what it gives away, for the ``pairs`` top pairs.

    Starts from the published star tables, and publishes them if need be.
    """
    star = published_star(spark, tables_dir, store_root)
    named = star["fact_line_items"].join(star["dim_items"].select("item_id", "item_name"), "item_id")
    items = materialize(bk.basket_items(named.withColumnRenamed("transaction_id", "check_id")), "basket-items")
    top = materialize(bk.top_pairs(bk.pair_aggregates(bk.basket_pairs(items)), pairs), "top-pairs")
    solo = bk.solo_counts(bk.single_baskets(items), bk.pair_members(top))
    return lift.break_even(top, solo, star["dim_items"], price_factor, uplift)
