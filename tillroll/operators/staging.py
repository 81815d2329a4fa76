"""Staging load of raw lines, without deduplication: every line with a leaf
category split and a strict timestamp, then per-receipt totals, the observed
item variants and the categories seen. Ids are 1-based for lines and
0-based ``idx`` positions elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.aggs import exact_sum, first_non_null, modal, null_if_nan
from tillroll.functions.text import split_first, strip_ws
from tillroll.functions.time import strict_sale_timestamp
from tillroll.operators.ids import Numbered, number_rows


def staging_lines(raw: DataFrame, order: str = "src_row") -> DataFrame:
    """Every raw line in its staging shape, with the column ``order`` that keeps source order."""
    group, name = split_first(F.col("item_name"), " - ")
    return raw.select(
        order, F.col("check_id").cast("string").alias("check_id"),
        name.alias("item_name"), group.alias("group"),
        F.substring_index("category", ">", 1).alias("category"),
        F.substring_index("category", ">", -1).alias("sub_category"),
        strict_sale_timestamp(F.col("date"), F.col("sale_time_exact")).alias("timestamp"),
        F.coalesce(F.lower(strip_ws(F.col("is_beverage_on_check"))) == "yes",
                   F.lit(False)).alias("is_beverage_on_check"),
        "cost_center", "day_part", null_if_nan(F.col("gross_revenue")).alias("gross_revenue"))


def staging_line_items(raw: DataFrame, partitions: int | None = None) -> Numbered:
    """Every raw line numbered by src_row. Lines are numbered first and shaped
    afterwards, so the range sampling reads only the scan."""
    numbered = number_rows(raw, ["src_row"], "line_item_id", partitions)
    out = staging_lines(numbered.frame, "line_item_id").select(
        (F.col("line_item_id") - 1).alias("idx"), "line_item_id", "check_id", "item_name", "group",
        "category", "sub_category", "timestamp", "is_beverage_on_check", "cost_center", "day_part",
        "gross_revenue")
    return Numbered(out, numbered.rows)


def staging_transactions(lines: DataFrame) -> DataFrame:
    order = F.col("src_row")
    tx = lines.groupBy("check_id").agg(
        first_non_null(F.col("timestamp"), order).alias("timestamp"),
        F.coalesce(exact_sum(F.col("gross_revenue")), F.lit(0.0)).alias("total_amount"),
        F.count("item_name").alias("num_items"),
        first_non_null(F.col("cost_center"), order).alias("cost_center"),
        first_non_null(F.col("day_part"), order).alias("day_part"),
        modal(F.col("group")).alias("top_group"),
        first_non_null(F.col("is_beverage_on_check"), order).alias("is_beverage_on_check"))
    numbered = number_rows(tx, ["check_id"], "idx", start=0)
    return numbered.frame.select("idx", "check_id", "timestamp", "total_amount", "num_items",
                                 "cost_center", "day_part", "top_group", "is_beverage_on_check")


def staging_items(lines: DataFrame) -> DataFrame:
    cols = ["item_name", "group", "category", "sub_category", "price", "cost_center"]
    distinct = lines.select("item_name", "group", "category", "sub_category",
                            F.col("gross_revenue").alias("price"), "cost_center").distinct()
    numbered = number_rows(distinct, [F.col(c).asc_nulls_last() for c in cols], "idx", start=0)
    return numbered.frame.select("idx", *cols)


def staging_categories(lines: DataFrame) -> DataFrame:
    cols = ["category", "sub_category", "cost_center"]
    distinct = lines.select(*cols).distinct()
    numbered = number_rows(distinct, [F.col(c).asc_nulls_last() for c in cols], "idx", start=0)
    return numbered.frame.select("idx", *cols)
