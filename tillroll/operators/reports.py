"""Sales reports over the star schema: time of day, meal period, season, sites,
product mix, menu ranking, refunds, beverage attach and basket sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.aggs import exact_sum, modal
from tillroll.sources.scratch import materialize


def _tx_measures(with_items: bool = True) -> list:
    out = [F.count(F.lit(1)).alias("transactions"), exact_sum(F.col("total_amount")).alias("revenue")]
    if with_items:
        out.append(F.sum("num_items").alias("items"))
    return out


def _avg_check() -> F.Column:
    return (F.col("revenue") / F.col("transactions")).alias("avg_check")


def sales_by(tx: DataFrame, key: F.Column, key_name: str, with_items: bool = True) -> DataFrame:
    """Transactions, revenue (and items) with the average check per site and ``key``."""
    agg = tx.groupBy(F.col("transaction_cost_center").alias("cost_center"),
                     key.alias(key_name)).agg(*_tx_measures(with_items))
    cols = ["cost_center", key_name, "transactions", "revenue"] + (["items"] if with_items else [])
    return agg.select(*cols, _avg_check())


def sales_by_hour(tx: DataFrame) -> DataFrame:
    return sales_by(tx, F.hour("timestamp"), "hour")


def sales_by_day_part(tx: DataFrame) -> DataFrame:
    return sales_by(tx, F.col("day_part"), "day_part")


def sales_by_month(tx: DataFrame) -> DataFrame:
    return sales_by(tx, F.date_format("timestamp", "yyyy-MM"), "month")


def sales_by_weekday(tx: DataFrame) -> DataFrame:
    """Weekday 1 = Monday .. 7 = Sunday."""
    weekday = (F.weekday("timestamp") + 1).cast("int")
    return sales_by(tx, weekday, "weekday", with_items=False)


def site_kpis(tx: DataFrame) -> DataFrame:
    agg = tx.groupBy(F.col("transaction_cost_center").alias("cost_center")).agg(
        exact_sum(F.col("total_amount")).alias("revenue"), F.count(F.lit(1)).alias("transactions"),
        F.sum("num_items").alias("_items"),
        F.min(F.to_date("timestamp")).alias("first_day"),
        F.max(F.to_date("timestamp")).alias("last_day"))
    return agg.select("cost_center", "revenue", "transactions",
                      (F.col("revenue") / F.col("transactions")).alias("check_average"),
                      (F.col("_items") / F.col("transactions")).alias("items_per_transaction"),
                      "first_day", "last_day")


def site_monthly_growth(monthly: DataFrame) -> DataFrame:
    """Revenue against the same site's previous calendar month (NULL when that
    month has no sales). The previous month is looked up by key, so a gap month
    is not mistaken for the previous one; the lookup is a self-join on
    (site, month), as the per-site row count grows with the months covered."""
    cur = monthly.where(F.col("month").isNotNull()).select("cost_center", "month", "revenue")
    prev_key = F.date_format(F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), -1),
                             "yyyy-MM")
    prev = cur.select("cost_center", F.col("month").alias("_prev_month"),
                      F.col("revenue").alias("prev_revenue"))
    joined = cur.withColumn("_prev_month", prev_key).join(prev, ["cost_center", "_prev_month"], "left")
    growth = F.when(F.col("prev_revenue") != 0,
                    (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"))
    return joined.select("cost_center", "month", "revenue", "prev_revenue", growth.alias("growth"))


def product_mix_by_site(clean: DataFrame) -> DataFrame:
    """Lines and revenue per site and main category, with the share of the site's revenue."""
    per = clean.groupBy("cost_center", "category_main").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(exact_sum(F.col("gross_revenue")), F.lit(0.0)).alias("revenue"))
    site = per.groupBy("cost_center").agg(exact_sum(F.col("revenue")).alias("_site_revenue"))
    joined = per.join(site, "cost_center")
    share = F.when(F.col("_site_revenue") != 0, F.col("revenue") / F.col("_site_revenue"))
    return joined.select("cost_center", "category_main", "lines", "revenue",
                         share.alias("revenue_share"))


def menu_ranking(items: DataFrame, lines: DataFrame) -> DataFrame:
    """Items ranked within their site by units sold and by estimated profit; ties share a rank.

    Profit is summed as a decimal with 9 places, so equal profits tie whatever
    the order lines are added in.
    """
    per_item = lines.groupBy("item_id").agg(
        F.sum("quantity").alias("units"), exact_sum(F.col("gross_revenue")).alias("revenue"),
        F.sum(F.col("est_profit").cast("decimal(38,9)")).alias("profit"))
    joined = items.select("item_id", "item_name", "item_cost_center").join(per_item, "item_id", "left")
    filled = materialize(joined.select("item_id", "item_name", "item_cost_center",
                           F.coalesce("units", F.lit(0)).cast("long").alias("units"),
                           F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                           F.coalesce("profit", F.lit(0).cast("decimal(38,9)")).alias("profit")), "menu")
    ranked = rank_desc_within(filled, "item_cost_center", "units", "rank_units")
    ranked = rank_desc_within(ranked, "item_cost_center", "profit", "rank_profit")
    return ranked.select("item_id", "item_name", "item_cost_center", "units", "revenue",
                         F.col("profit").cast("double").alias("profit"), "rank_units", "rank_profit")


def rank_desc_within(df: DataFrame, part: str, value: str, name: str) -> DataFrame:
    """Add ``name`` = 1 + rows of the same ``part`` with a larger ``value`` (ties share).

    The distinct (part, value) counts are cut into slices of consecutive values. A
    row's rank is the rows of earlier slices of its part, one total a slice, and those
    before it in its own slice, so a large part is ranked by many tasks.
    """
    counts = df.groupBy(part, value).agg(F.count(F.lit(1)).alias("_n"))
    sliced = materialize(counts.repartitionByRange(F.col(part), F.col(value).desc())
                         .withColumn("_slice", F.spark_partition_id()), name)

    def before(order: F.Column, *within: str) -> F.Column:
        rows = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_n").over(rows), F.lit(0))

    earlier = (sliced.groupBy(part, "_slice").agg(F.sum("_n").alias("_n"))
               .select(part, "_slice", before(F.col("_slice"), part).alias("_earlier")))
    ranks = (sliced.withColumn("_before", before(F.col(value).desc(), part, "_slice"))
             .join(earlier, [part, "_slice"])
             .select(part, value, (F.lit(1) + F.col("_earlier") + F.col("_before")).cast("int").alias(name)))
    return df.join(ranks, [part, value])


def refund_summary(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("gross_revenue") < 0).groupBy("cost_center", "item_name").agg(
        F.count(F.lit(1)).alias("refund_lines"), exact_sum(F.col("gross_revenue")).alias("refund_amount"))


def beverage_attach_rate(tx: DataFrame) -> DataFrame:
    agg = tx.groupBy(F.col("transaction_cost_center").alias("cost_center"), "day_part").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("has_beverage")).alias("with_beverage"))
    return agg.withColumn("attach_rate", F.col("with_beverage") / F.col("transactions"))


def basket_size_distribution(tx: DataFrame) -> DataFrame:
    per = tx.groupBy(F.col("transaction_cost_center").alias("cost_center"), "num_items").agg(
        F.count(F.lit(1)).alias("transactions"))
    site = per.groupBy("cost_center").agg(F.sum("transactions").alias("_site"))
    return per.join(site, "cost_center").select(
        "cost_center", "num_items", "transactions",
        (F.col("transactions") / F.col("_site")).alias("share"))


def item_price_history(clean: DataFrame) -> DataFrame:
    """Modal selling price per item, group, site and month (ties to the lower price)."""
    sold = clean.where((F.col("gross_revenue") > 0) & F.col("ts").isNotNull()
                       & F.col("item_name").isNotNull())
    return sold.groupBy("item_name", "group", "cost_center",
                        F.date_format("ts", "yyyy-MM").alias("month")).agg(
        modal(F.col("gross_revenue")).alias("modal_price"), F.count(F.lit(1)).alias("lines"))


def healthy_share_by_site(lines: DataFrame, graded_items: DataFrame, tx: DataFrame) -> DataFrame:
    """Per site and month: lines and revenue of matched items, and the share
    from items graded A or B. Months come from the transaction's timestamp;
    lines of transactions without one form month NULL."""
    items = graded_items.select("item_id", F.col("item_cost_center").alias("cost_center"),
                                F.col("nutri_score").isin("A", "B").alias("_healthy"))
    months = tx.select("transaction_id", F.date_format("timestamp", "yyyy-MM").alias("month"))
    matched = lines.where(F.col("item_id") != 0).select("item_id", "transaction_id", "gross_revenue")
    joined = matched.join(items, "item_id").join(months, "transaction_id")
    agg = joined.groupBy("cost_center", "month").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum(F.col("gross_revenue")).alias("revenue"),
        F.count_if(F.col("_healthy")).alias("healthy_lines"),
        F.coalesce(exact_sum(F.when(F.col("_healthy"), F.col("gross_revenue"))), F.lit(0.0))
         .alias("healthy_revenue"))
    share = F.when(F.col("revenue") != 0, F.col("healthy_revenue") / F.col("revenue"))
    return agg.select("cost_center", "month", "lines", "revenue", "healthy_lines", "healthy_revenue",
                      share.alias("healthy_revenue_share"))


def item_mix_by_day_part(lines: DataFrame, items: DataFrame, tx: DataFrame) -> DataFrame:
    """Per site, meal period and item name: matched lines and revenue, and the
    item's share of the lines of that site and meal period (NULL meal periods
    form their own group). Shares within a site and meal period sum to 1.

    ``lines`` and ``tx`` meet on their check_id."""
    names = items.select("item_id", "item_name", F.col("item_cost_center").alias("cost_center"))
    periods = tx.select("check_id", "day_part")
    matched = lines.where(F.col("item_id") != 0).select("item_id", "check_id", "gross_revenue")
    joined = matched.join(names, "item_id").join(periods, "check_id")
    per = joined.groupBy("cost_center", "day_part", "item_name").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum(F.col("gross_revenue")).alias("revenue"))
    period_lines = F.sum("lines").over(Window.partitionBy("cost_center", "day_part"))
    return per.select("cost_center", "day_part", "item_name", "lines", "revenue", (F.col("lines") / period_lines).alias("line_share"))
