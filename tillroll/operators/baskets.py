"""Market-basket analytics: baskets, item pairs, solo purchases and pair revenue.

A basket is a check's lines that matched an item. Everything is keyed by
check_id while it is computed (transaction ids follow check_id order, so
"first seen" and ordering are the same either way) and mapped to
transaction_id only where a result shows it.

Pairs come from a self-join of the basket items on their basket, which adaptive
execution splits when one basket is very large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.aggs import exact_sum
from tillroll.operators.ids import Numbered, ranges_needed
from tillroll.operators.joins import join_sized
from tillroll.schemas import ITEM_KEY


def named_lines(clean: DataFrame, items: Numbered) -> DataFrame:
    """Cleaned lines that matched an item: (check_id, item_name, gross_revenue).

    A NULL revenue counts as 0, as in the line fact.
    """
    keys = items.frame.select(
        "item_name", "group", F.col("category").alias("category_main"), "sub_category",
        F.col("item_cost_center").alias("cost_center"))
    lines = clean.select("check_id", *ITEM_KEY, "gross_revenue")
    named = join_sized(lines, keys, ITEM_KEY, "left_semi", items.rows)
    return named.select("check_id", "item_name",
                        F.coalesce(F.col("gross_revenue"), F.lit(0.0)).alias("gross_revenue"))


def basket_items(named: DataFrame) -> DataFrame:
    """Per check and item name: revenue and line count (partially aggregated per map task)."""
    return named.groupBy("check_id", "item_name").agg(
        exact_sum(F.col("gross_revenue")).alias("revenue"), F.count(F.lit(1)).alias("n_lines"))


def baskets(items_per_basket: DataFrame) -> DataFrame:
    """One row per basket: name-sorted entries (item_name, revenue, n_lines),
    total lines and distinct names."""
    entry = F.struct("item_name", "revenue", "n_lines")
    return items_per_basket.groupBy("check_id").agg(
        F.array_sort(F.collect_list(entry)).alias("entries"),
        F.sum("n_lines").alias("n_lines"),
        F.count(F.lit(1)).alias("n_names"))


def with_transaction_id(df: DataFrame, transactions: Numbered) -> DataFrame:
    """Replace check_id by transaction_id."""
    keys = transactions.frame.select("check_id", "transaction_id")
    return df.join(keys, "check_id").drop("check_id")


def basket_lists(bask: DataFrame, transactions: Numbered) -> DataFrame:
    out = bask.select("check_id", F.transform("entries", lambda e: e["item_name"]).alias("names"),
                      "n_lines", "n_names")
    return with_transaction_id(out, transactions).select(
        "transaction_id", "names", F.col("n_lines").cast("long"), F.col("n_names").cast("long"))


def basket_pairs(items_per_basket: DataFrame, key: str = "check_id") -> DataFrame:
    """Every unordered pair of distinct names within each basket, item_a < item_b,
    with the combined revenue of the two items in that basket.

    A self-join on the basket, so a basket of any size is spread like any other
    skewed join key instead of being held in one row. Both sides have the same columns,
    so that they are shuffled once.
    """
    items = items_per_basket.select(key, "item_name", "revenue")
    a, b = items.alias("a"), items.alias("b")
    return a.join(b, key).where(F.col("a.item_name") < F.col("b.item_name")).select(
        key, F.col("a.item_name").alias("item_a"), F.col("b.item_name").alias("item_b"),
        (F.col("a.revenue") + F.col("b.revenue")).alias("pair_revenue"))


def pair_aggregates(pairs: DataFrame) -> DataFrame:
    """Per pair: baskets holding it, summed pair revenue and the first check."""
    return pairs.groupBy("item_a", "item_b").agg(
        F.count(F.lit(1)).alias("frequency"),
        exact_sum(F.col("pair_revenue")).alias("total_revenue"),
        F.min("check_id").alias("first_check_id"))


def pair_counts(pair_aggs: DataFrame, transactions: Numbered) -> DataFrame:
    out = pair_aggs.select("item_a", "item_b", "frequency",
                           F.col("first_check_id").alias("check_id"))
    return with_transaction_id(out, transactions).select(
        "item_a", "item_b", "frequency", F.col("transaction_id").alias("first_transaction_id"))


def top_pairs(pair_aggs: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent pairs; ties go to the pair seen first, then by names."""
    order = [F.col("frequency").desc(), F.col("first_check_id").asc(),
             F.col("item_a").asc(), F.col("item_b").asc()]
    top = pair_aggs.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "item_a", "item_b", "frequency")


def top_items_in_multi(bask: DataFrame, k: int = 10) -> DataFrame:
    """The k items found in the most multi-line baskets, once per basket."""
    names = bask.where(F.col("n_lines") > 1).select(
        F.explode(F.transform("entries", lambda e: e["item_name"])).alias("item"))
    counts = names.groupBy("item").agg(F.count(F.lit(1)).alias("frequency"))
    order = [F.col("frequency").desc(), F.col("item").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "item", "frequency")


def single_baskets(items_per_basket: DataFrame) -> DataFrame:
    """Baskets of exactly one matched line: (check_id, item_name).

    Rows are cut by basket before they are grouped, so that only few are sorted at once.
    """
    items = items_per_basket.select("check_id", "item_name", "n_lines").repartition(ranges_needed(items_per_basket), "check_id")
    whole = items.groupBy("check_id").agg(F.sum("n_lines").alias("n_lines"), F.min("item_name").alias("item_name"))
    return whole.where(F.col("n_lines") == 1).select("check_id", "item_name")


def pair_members(top: DataFrame) -> DataFrame:
    """Distinct names on either side of the given top pairs."""
    return top.select(F.explode(F.array("item_a", "item_b")).alias("item")).distinct()


def solo_counts(singles: DataFrame, members: DataFrame) -> DataFrame:
    """Single-line baskets per item, for the given items only. ``members`` is a
    top-k derived list, so its size is bounded by 2k and it is broadcast."""
    scoped = singles.join(F.broadcast(members), singles["item_name"] == members["item"], "left_semi")
    return scoped.groupBy(F.col("item_name").alias("item")).agg(
        F.count(F.lit(1)).alias("single_frequency"))


def basket_item_revenue(bask: DataFrame, key: str = "check_id") -> DataFrame:
    """Per multi-line basket and item: revenue (refunds included) and line count."""
    return bask.where(F.col("n_lines") > 1).select(
        key, F.explode("entries").alias("e")).select(
        key, F.col("e.item_name").alias("item_name"), F.col("e.revenue").alias("revenue"),
        F.col("e.n_lines").cast("long").alias("n_lines"))


def item_site(dim_items: DataFrame) -> DataFrame:
    """Site of each item name: that of its highest item_id."""
    return dim_items.groupBy("item_name").agg(
        F.max_by("item_cost_center", "item_id").alias("cost_center"))


def pair_revenue(pair_aggs: DataFrame) -> DataFrame:
    """Pairs with basket count and combined revenue, positive revenue only,
    in report order (frequency descending, then names)."""
    return (pair_aggs.where(F.col("total_revenue") > 0)
            .select("item_a", "item_b", "frequency", "total_revenue")
            .orderBy(F.col("frequency").desc(), "item_a", "item_b"))


def same_site_pairs(pair_aggs: DataFrame, sites: DataFrame, sites_rows: int | None) -> DataFrame:
    """Pairs whose two names map to the same site, positive revenue, by revenue."""
    site_a = sites.select(F.col("item_name").alias("item_a"), F.col("cost_center").alias("site_a"))
    site_b = sites.select(F.col("item_name").alias("item_b"), F.col("cost_center").alias("site_b"))
    joined = join_sized(pair_aggs, site_a, "item_a", "inner", sites_rows)
    joined = join_sized(joined, site_b, "item_b", "inner", sites_rows)
    return (joined.where((F.col("site_a") == F.col("site_b")) & (F.col("total_revenue") > 0))
            .select(F.col("site_a").alias("cost_center"), "item_a", "item_b", "frequency",
                    "total_revenue")
            .orderBy(F.col("total_revenue").desc(), "item_a", "item_b"))


def item_revenue_in_multi(bir: DataFrame, sites: DataFrame, sites_rows: int | None) -> DataFrame:
    """Per item: multi-line baskets holding it and its revenue there, with its site."""
    per_item = bir.groupBy(F.col("item_name").alias("item")).agg(
        F.count(F.lit(1)).alias("frequency"), exact_sum(F.col("revenue")).alias("total_revenue"))
    site = sites.select(F.col("item_name").alias("item"), "cost_center")
    joined = join_sized(per_item.where(F.col("total_revenue") > 0), site, "item", "left", sites_rows)
    return (joined.select("item", "cost_center", "frequency", "total_revenue")
            .orderBy(F.col("total_revenue").desc(), "item"))
