"""Incremental upkeep of pair basket counts as cleaned lines change.

A basket is a check's lines that match an item variant, and a variant exists
while at least one cleaned line of it has a positive revenue. When a unit of
lines is merged, only these baskets can change:

* the checks of the merged lines, and
* checks holding lines of a variant that gained or lost its last positive line.

The second set is found from a stored count of positive lines per variant
(``item_support``), updated from the merged lines alone. For the affected
baskets, pair counts change by (pairs after - pairs before); the first check
holding a pair can only move down, except when a pair leaves the basket that
was its first, which triggers an exact recount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import baskets as bk
from tillroll.schemas import ITEM_KEY, LINE_KEY

SUPPORT_TABLE = "item_support"
PAIRS_TABLE = "pair_counts"


def _positive_keys(rows: DataFrame, sign: int) -> DataFrame:
    cond = F.col("gross_revenue") > 0
    for c in ITEM_KEY:
        cond = cond & F.col(c).isNotNull()
    return rows.where(cond).groupBy(*ITEM_KEY).agg((F.count(F.lit(1)) * sign).alias("support"))


def _baskets_of(lines: DataFrame, checks: DataFrame, support: DataFrame) -> DataFrame:
    """(check_id, item_name) of lines of ``checks`` whose variant has support."""
    mine = lines.join(checks, "check_id", "left_semi")
    items = support.where(F.col("support") > 0).select(*ITEM_KEY)
    return mine.join(items, ITEM_KEY, "left_semi").select("check_id", "item_name").distinct()


def _pairs(names: DataFrame) -> DataFrame:
    """Pairs of distinct names per check (check_id, item_a, item_b)."""
    items = names.withColumn("revenue", F.lit(0.0))
    return bk.basket_pairs(items).select("check_id", "item_a", "item_b")


def recount(cleaned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Item support and pair counts computed from scratch over cleaned lines."""
    support = _positive_keys(cleaned, 1)
    checks = cleaned.select("check_id").distinct()
    pairs = _pairs(_baskets_of(cleaned, checks, support))
    counts = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("frequency"),
                                                   F.min("check_id").alias("first_check_id"))
    return support, counts


def update(before: DataFrame, after: DataFrame, merged_keys: DataFrame,
           support_before: DataFrame | None, counts_before: DataFrame | None
           ) -> tuple[DataFrame, DataFrame]:
    """New (item_support, pair_counts) after the lines with ``merged_keys`` changed
    from their ``before`` to their ``after`` cleaned rows."""
    if support_before is None or counts_before is None:
        return recount(after)
    old_rows = before.join(merged_keys, LINE_KEY, "left_semi")
    new_rows = after.join(merged_keys, LINE_KEY, "left_semi")
    delta = _positive_keys(new_rows, 1).unionByName(_positive_keys(old_rows, -1))
    delta = delta.groupBy(*ITEM_KEY).agg(F.sum("support").alias("support"))
    support_after = (support_before.unionByName(delta).groupBy(*ITEM_KEY)
                     .agg(F.sum("support").alias("support")).where(F.col("support") != 0))
    was = support_before.select(*ITEM_KEY, (F.col("support") > 0).alias("_was"))
    now = support_after.select(*ITEM_KEY, (F.col("support") > 0).alias("_now"))
    changed = (delta.select(*ITEM_KEY).join(was, ITEM_KEY, "left").join(now, ITEM_KEY, "left")
               .where(F.coalesce("_was", F.lit(False)) != F.coalesce("_now", F.lit(False)))
               .select(*ITEM_KEY))
    checks = (merged_keys.select("check_id")
              .unionByName(after.join(changed, ITEM_KEY, "left_semi").select("check_id"))
              .distinct())
    pairs_before = _pairs(_baskets_of(before, checks, support_before))
    pairs_after = _pairs(_baskets_of(after, checks, support_after))
    lost = pairs_before.join(pairs_after, ["check_id", "item_a", "item_b"], "left_anti")
    lost_first = lost.join(counts_before.withColumnRenamed("first_check_id", "check_id"),
                           ["check_id", "item_a", "item_b"], "left_semi")
    if not lost_first.isEmpty():
        return recount(after)
    change = (pairs_after.select("item_a", "item_b", F.lit(1).alias("d"), "check_id")
              .unionByName(pairs_before.select("item_a", "item_b", F.lit(-1).alias("d"),
                                               F.lit(None).cast("long").alias("check_id"))))
    change = change.groupBy("item_a", "item_b").agg(F.sum("d").alias("d"),
                                                    F.min("check_id").alias("c"))
    merged = counts_before.join(change, ["item_a", "item_b"], "full_outer")
    counts_after = merged.select(
        "item_a", "item_b",
        (F.coalesce("frequency", F.lit(0)) + F.coalesce("d", F.lit(0))).alias("frequency"),
        F.least("first_check_id", "c").alias("first_check_id")).where(F.col("frequency") > 0)
    return support_after, counts_after
