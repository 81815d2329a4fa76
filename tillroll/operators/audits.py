"""Data-quality audits of the inputs and of how lines map to the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.aggs import exact_sum, null_if_nan
from tillroll.functions.text import strip_ws
from tillroll.functions.time import sale_timestamp
from tillroll.operators.ids import ranges_needed
from tillroll.operators.star import MARGIN_RATES
from tillroll.schemas import ITEM_KEY


def items_without_category(items: DataFrame, lines: DataFrame) -> DataFrame:
    """Items with no category-sheet row, with the lines and revenue they carry."""
    missing = items.where(F.col("category_id") == 0).select(
        "item_id", "item_name", "category", "sub_category", "item_cost_center")
    per_item = lines.join(missing.select("item_id"), "item_id", "left_semi").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_lines"), exact_sum(F.col("gross_revenue")).alias("revenue"))
    return missing.join(per_item, "item_id", "left").select(
        "item_id", "item_name", "category", "sub_category", "item_cost_center",
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def unmatched_lines_report(clean: DataFrame, item_keys: DataFrame, item_rows: int | None) -> DataFrame:
    """Cleaned lines with no item, grouped by their item attributes, with the reason."""
    from tillroll.operators.joins import join_sized
    lines = clean.select(*ITEM_KEY, "gross_revenue")
    unmatched = join_sized(lines, item_keys, ITEM_KEY, "left_anti", item_rows)
    any_null = None
    for c in ITEM_KEY:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    agg = unmatched.groupBy(*ITEM_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(exact_sum(F.col("gross_revenue")), F.lit(0.0)).alias("revenue"))
    reason = F.when(any_null, F.lit("null_attribute")).otherwise(F.lit("no_positive_sale"))
    return agg.select(*ITEM_KEY, reason.alias("reason"), "n_lines", "revenue")


def check_id_reuse_audit(clean: DataFrame) -> DataFrame:
    """Receipt numbers seen on more than one date or site.

    Lines are cut by receipt first, so that they are shuffled once and a task never counts more
    than its share of them. Equal lines are counted together before dates and sites are told apart.
    """
    lines = clean.select("check_id", "date", "cost_center").repartition(ranges_needed(clean), "check_id")
    equal = lines.groupBy("check_id", "date", "cost_center").agg(F.count(F.lit(1)).alias("_n"))
    agg = equal.groupBy("check_id").agg(
        F.size(F.collect_set("date")).cast("long").alias("n_dates"), F.size(F.collect_set("cost_center")).cast("long").alias("n_sites"),
        F.sum("_n").alias("n_lines"))
    return agg.where((F.col("n_dates") > 1) | (F.col("n_sites") > 1))


def item_name_variants(raw: DataFrame) -> DataFrame:
    """Raw item names that differ only in case or surrounding whitespace."""
    named = raw.where(F.col("item_name").isNotNull()).select(
        F.lower(strip_ws(F.col("item_name"))).alias("name_key"), "item_name")
    per_name = named.groupBy("name_key", "item_name").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_name.groupBy("name_key").agg(
        F.array_sort(F.collect_list("item_name")).alias("variants"),
        F.sum("_n").alias("n_rows"))
    return agg.where(F.size("variants") >= 2)


def validate_category_sheet(categories: DataFrame) -> DataFrame:
    """One row per sheet row and problem: duplicate_key, no_margin, padded_text."""
    keys = ["cat_level1", "cat_level2", "cat_cost_center"]
    dup_keys = (categories.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).drop("_n"))
    dup = categories.join(dup_keys, [categories[k].eqNullSafe(dup_keys[k]) for k in keys], "left_semi")
    problems = [dup.select("category_id", F.lit("duplicate_key").alias("problem"))]
    no_margin = ~F.coalesce(F.col("margin_group").isin(*MARGIN_RATES), F.lit(False))
    problems.append(categories.where(no_margin).select("category_id",
                                                       F.lit("no_margin").alias("problem")))
    padded = None
    for k in keys:
        cond = F.coalesce(F.col(k) != strip_ws(F.col(k)), F.lit(False))
        padded = cond if padded is None else padded | cond
    problems.append(categories.where(padded).select("category_id",
                                                    F.lit("padded_text").alias("problem")))
    out = problems[0]
    for p in problems[1:]:
        out = out.unionByName(p)
    return out


def quarantine_invalid_lines(raw: DataFrame) -> DataFrame:
    """Raw lines the cleaning cannot use, with the first rule each breaks."""
    null_key = None
    for c in ["check_id", "item_name", "date", "sale_time_exact", "is_beverage_on_check",
              "cost_center"]:
        null_key = F.col(c).isNull() if null_key is None else null_key | F.col(c).isNull()
    bad_ts = sale_timestamp(F.col("date"), F.col("sale_time_exact")).isNull()
    bad_rev = null_if_nan(F.col("gross_revenue")).isNull()
    reason = (F.when(null_key, F.lit("null_key")).when(bad_ts, F.lit("bad_timestamp"))
              .when(bad_rev, F.lit("bad_revenue")))
    return raw.select("src_row", "src_file", reason.alias("reason")).where(F.col("reason").isNotNull())
