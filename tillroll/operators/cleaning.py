"""Cleaning stage: deduplicate raw till lines and derive typed columns.

A till export repeats lines (double posts, re-sent files) and near-repeats one
sale with a different meal period, an accent variant of the category or a void.
One cleaned line is kept per sale key; the largest revenue wins, the category
and meal period are voted, and the item group comes from the earliest line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.aggs import exact_sum, modal, null_if_nan
from tillroll.functions.text import fold_accents_udf, is_ascii, split_first, strip_ws
from tillroll.functions.time import sale_timestamp
from tillroll.operators.ids import ranges_needed
from tillroll.operators.joins import collect_small, join_sized
from tillroll.schemas import CLEAN_LINE_COLUMNS, LINE_KEY

# Raw columns that must all be present for a line to be kept.
REQUIRED_RAW = ["check_id", "item_name", "date", "sale_time_exact", "is_beverage_on_check",
                "cost_center"]


def with_category_key(lines: DataFrame, fold_table_max_rows: int = 100_000) -> DataFrame:
    """Add ``category_key``: category NFKD-folded to ASCII, NULL as 'nan'.

    Only the distinct non-ASCII categories go through Python: they are folded
    once and joined back, gathered and broadcast if there are at most
    ``fold_table_max_rows`` of them.
    """
    text = F.coalesce(F.col("category"), F.lit("nan"))
    lines = lines.withColumn("_category_text", text)
    accented = (lines.where(~is_ascii(F.col("_category_text")))
                .select("_category_text").distinct()
                .withColumn("_folded", fold_accents_udf(F.col("_category_text"))))
    small, n = collect_small(accented, fold_table_max_rows)
    joined = (join_sized(lines, small, "_category_text", "left", n) if small is not None
              else lines.join(accented, "_category_text", "left"))
    key = F.coalesce(F.col("_folded"), F.col("_category_text"))
    return joined.withColumn("category_key", key).drop("_category_text", "_folded")


def prepare_lines(raw: DataFrame, *more: str) -> DataFrame:
    """Drop lines missing a key field, split the item group off, and key the category.

    The columns ``more`` of ``raw`` follow unchanged.
    """
    keep = None
    for name in REQUIRED_RAW:
        cond = F.col(name).isNotNull()
        keep = cond if keep is None else keep & cond
    group, name = split_first(F.col("item_name"), " - ")
    lines = raw.where(keep).select(
        "src_row", "check_id", name.alias("item_name"), group.alias("group"), "date",
        "sale_time_exact", F.col("is_beverage_on_check").alias("beverage_flag_raw"),
        "cost_center", "category", "day_part",
        null_if_nan(F.col("gross_revenue")).alias("gross_revenue"), *more)
    return with_category_key(lines)


def derive_columns(deduped: DataFrame, *more: str) -> DataFrame:
    """Category levels, sale timestamp and beverage flag of deduplicated lines.

    The columns ``more`` of ``deduped`` follow unchanged.
    """
    main, sub = split_first(F.col("category"), ">")
    flag = F.lower(strip_ws(F.col("beverage_flag_raw")))
    return deduped.select(
        *[c for c in CLEAN_LINE_COLUMNS if c not in
          ("category_main", "sub_category", "ts", "has_beverage")],
        strip_ws(main).alias("category_main"),
        strip_ws(sub).alias("sub_category"),
        sale_timestamp(F.col("date"), F.col("sale_time_exact")).alias("ts"),
        F.coalesce(flag == "yes", F.lit(False)).alias("has_beverage"),
        *more,
    ).select(*CLEAN_LINE_COLUMNS, *more)


def clean_pos_lines(raw: DataFrame) -> DataFrame:
    """One row per sale key with voted category and meal period and maximum revenue.

    Lines are cut into ranges of the sale key first, and the result keeps these partitions.
    Few lines repeat, so grouping each task's input before the shuffle would mostly spill.
    """
    lines = prepare_lines(raw).repartitionByRange(ranges_needed(raw), *LINE_KEY)
    deduped = lines.groupBy(*LINE_KEY).agg(
        F.max("gross_revenue").alias("gross_revenue"),
        modal(F.col("category")).alias("category"),
        modal(F.col("day_part")).alias("day_part"),
        F.min_by("group", "src_row").alias("group"),
    )
    return derive_columns(deduped)


def dedupe_audit(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows and revenue before and after deduplication, in one row.

    Rows dropped for a missing key count as removed. Both sides are summed in a
    single aggregate over their union instead of joining two one-row results.
    """
    before = raw.select(F.lit(True).alias("_before"),
                        null_if_nan(F.col("gross_revenue")).alias("_rev"))
    after = clean.select(F.lit(False).alias("_before"), F.col("gross_revenue").alias("_rev"))
    totals = before.unionByName(after).agg(
        F.count_if(F.col("_before")).alias("rows_before"),
        F.count_if(~F.col("_before")).alias("rows_after"),
        F.coalesce(exact_sum(F.when(F.col("_before"), F.col("_rev"))), F.lit(0.0)).alias("revenue_before"),
        F.coalesce(exact_sum(F.when(~F.col("_before"), F.col("_rev"))), F.lit(0.0)).alias("revenue_after"),
    )
    rows_removed = F.col("rows_before") - F.col("rows_after")
    revenue_removed = F.col("revenue_before") - F.col("revenue_after")
    return totals.select(
        "rows_before", "rows_after", rows_removed.alias("rows_removed"),
        F.try_divide(rows_removed * 100.0, F.col("rows_before")).alias("rows_removed_pct"),
        "revenue_before", "revenue_after", revenue_removed.alias("revenue_removed"),
        F.when(F.col("revenue_before") != 0,
               revenue_removed * 100.0 / F.col("revenue_before")).alias("revenue_removed_pct"),
    )
