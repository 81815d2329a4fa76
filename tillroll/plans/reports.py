"""Sales, site, menu and data-quality report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import audits, forecast, reports
from tillroll.plans.warehouse import PosWarehouse
from tillroll.sources.tables import Tables


def _tx(spark, tables_dir):
    return PosWarehouse.for_input(spark, tables_dir).fact_transactions.frame


def sales_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, revenue and items per site and hour of day."""
    return reports.sales_by_hour(_tx(spark, tables_dir))


def sales_by_day_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, revenue, items and average check per site and meal period."""
    return reports.sales_by_day_part(_tx(spark, tables_dir))


def sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonality: transactions, revenue and items per site and calendar month."""
    return reports.sales_by_month(_tx(spark, tables_dir))


def forecast_site_revenue(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """Each site's daily revenue forecast for the next ``days`` days, and for the last ones to prove it on."""
    return forecast.forecast_revenue(forecast.daily_revenue(PosWarehouse.for_input(spark, tables_dir).clean_lines), days)


def sales_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and revenue per site and day of week (1 = Monday)."""
    return reports.sales_by_weekday(_tx(spark, tables_dir))


def site_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, transactions, check average and items per transaction per site."""
    return reports.site_kpis(_tx(spark, tables_dir))


def site_monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month revenue growth per site."""
    return reports.site_monthly_growth(reports.sales_by_month(_tx(spark, tables_dir)))


def product_mix_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, revenue and revenue share of each main category per site."""
    return reports.product_mix_by_site(PosWarehouse.for_input(spark, tables_dir).clean_lines)


def menu_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items ranked within their site by units sold and by estimated profit."""
    wh = PosWarehouse.for_input(spark, tables_dir)
    return reports.menu_ranking(wh.dim_items.frame, wh.priced_lines)


def refund_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunded lines and amounts per site and item."""
    return reports.refund_summary(PosWarehouse.for_input(spark, tables_dir).clean_lines)


def beverage_attach_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of transactions with a beverage per site and meal period."""
    return reports.beverage_attach_rate(_tx(spark, tables_dir))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per line count and site, with the share of the site."""
    return reports.basket_size_distribution(_tx(spark, tables_dir))


def item_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modal selling price per item, site and month."""
    return reports.item_price_history(PosWarehouse.for_input(spark, tables_dir).clean_lines)


def items_without_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items missing from the category sheet, with their lines and revenue."""
    wh = PosWarehouse.for_input(spark, tables_dir)
    return audits.items_without_category(wh.dim_items.frame, wh.priced_lines)


def unmatched_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines that got no item, by item attributes, with the reason."""
    wh = PosWarehouse.for_input(spark, tables_dir)
    keys = wh.dim_items.frame.select(
        "item_name", "group", F.col("category").alias("category_main"), "sub_category",
        F.col("item_cost_center").alias("cost_center"))
    return audits.unmatched_lines_report(wh.clean_lines, keys, wh.dim_items.rows)


def check_id_reuse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt numbers that appear on more than one date or site."""
    return audits.check_id_reuse_audit(PosWarehouse.for_input(spark, tables_dir).clean_lines)


def item_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw item names differing only in case or surrounding whitespace."""
    return audits.item_name_variants(Tables(spark, tables_dir).pos_lines)


def validate_category_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems in the curated category sheet."""
    return audits.validate_category_sheet(Tables(spark, tables_dir).pos_categories)


def healthy_share_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and month, the share of lines and revenue from A/B-graded items,
    to follow the goal of steering staff toward healthy choices."""
    from tillroll.operators.grading import rule_grade
    wh = PosWarehouse.for_input(spark, tables_dir)
    items = wh.dim_items.frame
    graded = items.withColumn("nutri_score", rule_grade(F.col("item_name"), F.col("category"),
                                                        F.col("sub_category")))
    return reports.healthy_share_by_site(wh.fact_line_items, graded,
                                         wh.fact_transactions.frame)


def item_mix_by_day_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's share of the lines sold in each site's meal periods, for
    planning the menu by time of day."""
    wh = PosWarehouse.for_input(spark, tables_dir)
    return reports.item_mix_by_day_part(wh.priced_lines, wh.dim_items.frame,
                                        wh.fact_transactions.frame)
