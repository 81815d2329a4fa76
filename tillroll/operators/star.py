"""Star schema: category and item dimensions, transaction and line facts.

Surrogate keys follow a global sort order (see :mod:`tillroll.operators.ids`), so
they are identical on every run over the same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.aggs import exact_sum, first_non_null, modal
from tillroll.operators.ids import Numbered
from tillroll.operators.joins import broadcast_limit, collect_small, join_sized
from tillroll.schemas import (DIM_ITEMS_COLUMNS, FACT_LINE_ITEMS_COLUMNS,
                              FACT_TRANSACTIONS_COLUMNS, ITEM_KEY, LINE_KEY)

# Margin rate of each margin group; any other group (other case, padded, NULL) has none.
MARGIN_RATES = {"Beverage": 0.6, "Food": 0.4, "Snacks": 0.3}

# Order that decides which line of a check gives its timestamp, site, meal period
# and beverage flag: the deduplication key after check_id, not the sale time.
CHECK_FIRST_ORDER = LINE_KEY[1:]


def margin_of(group_col) -> F.Column:
    expr = None
    for name, rate in MARGIN_RATES.items():
        expr = (F.when(group_col == name, F.lit(rate)) if expr is None
                else expr.when(group_col == name, F.lit(rate)))
    return expr


def dim_categories(categories: DataFrame) -> DataFrame:
    """The curated category sheet with a margin rate per margin group; duplicates kept."""
    return categories.select("category_id", "cat_level1", "cat_level2", "cat_cost_center",
                             "margin_group", margin_of(F.col("margin_group")).alias("margin"))


def item_variants(clean: DataFrame) -> DataFrame:
    """Distinct (name, group, category, sub-category, site) sold at a positive
    revenue, priced at their most frequent revenue (ties to the lowest).

    Equal prices are counted first, which leaves few rows to choose from."""
    cond = F.col("gross_revenue") > 0
    for name in ITEM_KEY:
        cond = cond & F.col(name).isNotNull()
    sold = clean.where(cond).groupBy(*ITEM_KEY, F.col("gross_revenue").alias("price")).agg(F.count("*").alias("_sold"))
    return sold.groupBy(*ITEM_KEY).agg(F.min_by("price", F.struct(-F.col("_sold"), "price")).alias("price"))


def category_lookup(dim_cats: DataFrame) -> DataFrame:
    """One sheet row per join key; when a key repeats, the smallest category_id wins."""
    keys = ["cat_level1", "cat_level2", "cat_cost_center"]
    best = F.min_by(F.struct("category_id", "margin"), "category_id")
    return (dim_cats.where(F.col("cat_level1").isNotNull() & F.col("cat_level2").isNotNull()
                           & F.col("cat_cost_center").isNotNull())
            .groupBy(*keys).agg(best.alias("_best"))
            .select(*keys, F.col("_best.category_id").alias("category_id"),
                    F.col("_best.margin").alias("_sheet_margin")))


def dim_items(variants: Numbered, dim_cats: DataFrame) -> Numbered:
    """Item dimension: numbered variants with their category link, margin and unit cost."""
    lookup, lookup_rows = collect_small(category_lookup(dim_cats), broadcast_limit(dim_cats))
    if lookup is None:
        lookup = category_lookup(dim_cats)
    items = variants.frame.withColumnsRenamed(
        {"category_main": "category", "cost_center": "item_cost_center"})
    cond = [items["category"] == lookup["cat_level1"],
            items["sub_category"] == lookup["cat_level2"],
            items["item_cost_center"] == lookup["cat_cost_center"]]
    joined = join_sized(items, lookup, cond, "left", lookup_rows)
    matched = F.col("category_id").isNotNull()
    sheet_margin = F.col("_sheet_margin")
    out = joined.select(
        "item_id", "item_name", "group", "category", "sub_category", "price",
        "item_cost_center", "cat_level1", "cat_level2", "cat_cost_center",
        F.when(matched, F.coalesce(sheet_margin, F.lit(0.0))).otherwise(F.lit(0.0)).alias("margin"),
        F.coalesce(F.col("category_id"), F.lit(0)).cast("long").alias("category_id"),
        F.when(matched & sheet_margin.isNotNull(), F.col("price") * (1 - sheet_margin))
         .otherwise(F.lit(0.0)).alias("est_cost"),
    ).select(*DIM_ITEMS_COLUMNS)
    return Numbered(out, variants.rows)


def check_rollup(clean: DataFrame, *by: str, place: str | None = None) -> DataFrame:
    """One row per check_id, and value of the columns ``by``: totals, line count, voted group and first values.

    ``place`` names a column that sorts a check's lines as the deduplication key does. The
    key's texts, most of a line, then needn't be shuffled.
    """
    order = [F.col(c) for c in ([place] if place else CHECK_FIRST_ORDER)]
    return clean.groupBy("check_id", *by).agg(
        first_non_null(F.col("ts"), *order).alias("timestamp"),
        F.coalesce(exact_sum(F.col("gross_revenue")), F.lit(0.0)).alias("total_amount"),
        F.count(F.lit(1)).alias("num_items"),
        first_non_null(F.col("cost_center"), *order).alias("transaction_cost_center"),
        modal(F.col("group")).alias("top_group"),
        first_non_null(F.col("has_beverage"), *order).alias("has_beverage"),
        first_non_null(F.col("day_part"), *order).alias("day_part"),
    )


def fact_transactions(checks: Numbered) -> Numbered:
    """Transaction fact: check rollups numbered in check_id order."""
    return Numbered(checks.frame.select(*FACT_TRANSACTIONS_COLUMNS), checks.rows)


def line_measures(lines: DataFrame) -> DataFrame:
    """Cost, profit and inferred quantity of lines already joined to their item.

    Unmatched lines (no item) carry margin 0, NULL price, and zero cost and
    profit; a NULL revenue counts as 0. Quantity is revenue over unit price,
    rounded half to even, so refunds give negative quantities.
    """
    matched = F.col("item_id").isNotNull()
    revenue = F.coalesce(F.col("gross_revenue"), F.lit(0.0))
    margin = F.when(matched, F.col("margin")).otherwise(F.lit(0.0))
    est_cost = F.when(matched, revenue * (1 - F.col("margin"))).otherwise(F.lit(0.0))
    quantity = F.coalesce(F.bround(F.try_divide(F.col("gross_revenue"), F.col("price")), 0),
                          F.lit(0.0)).cast("int")
    return lines.select(
        "line_item_id", "check_id",
        F.coalesce(F.col("item_id"), F.lit(0)).cast("long").alias("item_id"),
        revenue.alias("gross_revenue"), margin.alias("margin"), "price",
        est_cost.alias("est_cost"),
        F.when(matched, revenue - est_cost).otherwise(F.lit(0.0)).alias("est_profit"),
        quantity.alias("quantity"))


def priced_lines(lines: DataFrame, items: Numbered) -> DataFrame:
    """Each cleaned line, numbered in deduplication-key order, with its item and measures."""
    item_keys = items.frame.select(
        "item_id", "item_name", "group", F.col("category").alias("category_main"),
        "sub_category", F.col("item_cost_center").alias("cost_center"), "margin", "price")
    return line_measures(join_sized(lines, item_keys, ITEM_KEY, "left", items.rows))


def fact_line_items(priced: DataFrame, transactions: Numbered) -> DataFrame:
    """Line fact: the priced lines keyed to their transaction."""
    tx_keys = transactions.frame.select("check_id", "transaction_id")
    return priced.join(tx_keys, "check_id", "left").select(*FACT_LINE_ITEMS_COLUMNS)


def quantity_audit(fact_lines: DataFrame) -> DataFrame:
    """How many positive-revenue lines have a whole quantity, after and before rounding."""
    positive = fact_lines.where(F.col("gross_revenue") > 0)
    ratio = F.try_divide(F.col("gross_revenue"), F.col("price"))
    whole_before = F.col("price").isNotNull() & (F.abs(ratio - F.round(ratio, 0)) <= 1e-9)
    totals = positive.agg(
        F.count(F.lit(1)).alias("positive_lines"),
        F.count_if(F.col("quantity") == F.col("quantity").cast("long")).alias("whole_after_rounding"),
        F.count_if(whole_before).alias("whole_before_rounding"))

    def pct(col: str) -> F.Column:
        return F.coalesce(F.try_divide(F.col(col) * 100.0, F.col("positive_lines")), F.lit(0.0))

    return totals.select("positive_lines", "whole_after_rounding",
                         pct("whole_after_rounding").alias("whole_after_pct"),
                         "whole_before_rounding",
                         pct("whole_before_rounding").alias("whole_before_pct"))
