"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.scratch import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Move each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select("lower", "upper")).toDF("node", "near")
    # Written first, so that Spark can split a node with very many neighbours in the join below.
    least = materialize(both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least")), "least")
    return (both.where("near > node").join(least, "node")
            .select(F.col("near").alias("upper"), F.col("least").alias("lower")))


def _small_star(links: DataFrame) -> DataFrame:
    """Move each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("upper").agg(F.min("lower").alias("least"))
    moved = (links.join(least, "upper").where("lower > least")
             .select(F.col("lower").alias("upper"), F.col("least").alias("lower")))
    return moved.union(least.select("upper", "least")).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return ``node`` and ``component``, the smallest node reachable, of every linked node.

    Links ``(a, b)`` join two integers; direction, repeats and self-links don't
    matter, and nulls link nothing. A component's smallest node itself is left
    out. Each round moves links toward the smallest nodes and writes them to the
    shared folder, so no task, nor Spark's driver, ever holds a component.
    """
    upper, lower = F.greatest(a, b), F.least(a, b)
    now = materialize(links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                      .select(upper.alias("upper"), lower.alias("lower")).distinct(), "links")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("upper", "lower"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("upper").alias("node"), F.col("lower").alias("component"))
        seen = state
        now = materialize(_small_star(_large_star(now)), "links")
