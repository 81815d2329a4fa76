"""Frequent item sets and association rules over baskets, by Spark ML's
parallel FP-growth."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ids import ROWS_PER_RANGE


def fit_fp_growth(baskets: DataFrame, min_support: float = 0.01,
                  min_confidence: float = 0.2) -> FPGrowthModel:
    """``baskets`` has one row per basket with its distinct names in ``names``.
    Sets need ceil(min_support * baskets) baskets.

    Baskets are held in memory between the passes over them. They take many times their
    room on disk there, so if files are split into few parts, they are dealt out by their number."""
    names, parts = baskets.select("names"), math.ceil(baskets.count() / ROWS_PER_RANGE)
    if names.rdd.getNumPartitions() < parts:
        names = names.repartition(parts)
    fp = FPGrowth(itemsCol="names", minSupport=min_support, minConfidence=min_confidence)
    return fp.fit(names)


def frequent_itemsets(model: FPGrowthModel, n_baskets: int) -> DataFrame:
    sets = model.freqItemsets
    return sets.select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                       F.col("freq").alias("support_count"),
                       (F.col("freq") / F.lit(float(n_baskets))).alias("support"))


def association_rules(model: FPGrowthModel) -> DataFrame:
    """'Baskets with the antecedent also hold the consequent', with support,
    confidence and lift; only rules at or above the model's minimum confidence."""
    rules = model.associationRules
    return rules.select(F.array_sort("antecedent").alias("antecedent"),
                        F.col("consequent")[0].alias("consequent"), "support", "confidence", "lift")
