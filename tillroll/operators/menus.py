"""Menus and prices: sites compared item by item, how sales follow a price, and what
healthy items cost beside the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.aggs import exact_mean, exact_sum, modal
from tillroll.functions.text import strip_ws

HEALTHY, UNHEALTHY = ["A", "B"], ["D", "E"]


def site_menus(clean: DataFrame) -> DataFrame:
    """Every item at every site, with its sales there and how its price compares with other sites.

    Case and padding don't tell items apart. Sites of one item meet in one row, which holds
    as many entries as there are sites. The lowest price elsewhere is the item's lowest, or
    its second lowest where this site has the lowest.
    """
    sold = clean.where(F.col("gross_revenue") > 0).select(
        F.lower(strip_ws(F.col("group"))).alias("group_key"), F.lower(strip_ws(F.col("item_name"))).alias("item_key"),
        strip_ws(F.col("cost_center")).alias("site"), "gross_revenue")
    per_site = sold.groupBy("group_key", "item_key", "site").agg(
        F.count("*").alias("lines"), exact_sum(F.col("gross_revenue")).alias("revenue"), modal(F.col("gross_revenue")).alias("price"))
    items = per_site.groupBy("group_key", "item_key").agg(
        F.map_from_entries(F.collect_list(F.struct("site", F.struct("lines", "revenue", "price")))).alias("at"),
        F.slice(F.array_sort(F.collect_list(F.struct("price", "site"))), 1, 2).alias("cheapest"))
    sites = sold.agg(F.array_sort(F.collect_set("site"))).scalar()
    here = F.try_element_at("at", F.col("site"))
    first, second = F.try_element_at("cheapest", F.lit(1)), F.try_element_at("cheapest", F.lit(2))
    elsewhere = F.when(first["site"] == F.col("site"), second["price"]).otherwise(first["price"])
    return items.select("*", F.explode(sites).alias("site")).select(
        "group_key", "item_key", "site", F.coalesce(here["lines"], F.lit(0)).alias("lines"),
        F.coalesce(here["revenue"], F.lit(0.0)).alias("revenue"), here["price"].alias("price"),
        (here["price"] - elsewhere).alias("price_gap"))


def price_changes(history: DataFrame) -> DataFrame:
    """Each change of an item's monthly price, with the item's share of its site's lines before and after.

    A month is compared with the item's last month that has sales.
    """
    site_lines = history.groupBy("cost_center", "month").agg(F.sum("lines").alias("_all"))
    shares = history.join(site_lines, ["cost_center", "month"]).withColumn("share", F.col("lines") / F.col("_all"))
    months = Window.partitionBy("item_name", "group", "cost_center").orderBy("month")
    before = {"prev_month": "month", "old_price": "modal_price", "lines_before": "lines", "share_before": "share"}
    changed = shares.withColumns({new: F.lag(old).over(months) for new, old in before.items()}).where("modal_price != old_price")
    price_change = F.col("modal_price") / F.col("old_price") - 1
    share_change = F.col("share") / F.col("share_before") - 1
    return changed.select(
        "item_name", "group", "cost_center", "month", "prev_month", "old_price", F.col("modal_price").alias("new_price"),
        "lines_before", F.col("lines").alias("lines_after"), "share_before", F.col("share").alias("share_after"),
        price_change.alias("price_change"), share_change.alias("share_change"), (share_change / price_change).alias("elasticity"))


def healthy_price_cuts(graded_items: DataFrame, lines: DataFrame, least_cut: float = 0.000001) -> DataFrame:
    """Healthy items dearer than the mean unhealthy item of their site and category: the cut
    that would bring them level, and what it costs at today's sales, refunds taken off."""
    around = ["item_cost_center", "category"]
    target = (graded_items.where(F.col("nutri_score").isin(UNHEALTHY)).groupBy(*around)
              .agg(exact_mean(F.col("price")).alias("target_price")))
    dear = (graded_items.where(F.col("nutri_score").isin(HEALTHY)).join(target, around)
            .withColumn("price_cut", F.col("price") - F.col("target_price")).where(F.col("price_cut") > least_cut))
    sold = lines.groupBy("item_id").agg(F.sum("quantity").alias("units"))
    units = F.coalesce("units", F.lit(0)).cast("long")
    return dear.join(sold, "item_id", "left").select(
        "item_id", "item_name", "category", "item_cost_center", "nutri_score", "price", "target_price", "price_cut",
        units.alias("units"), (units * F.col("price_cut")).alias("revenue_cost"))
