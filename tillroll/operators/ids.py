"""Dense surrogate keys numbered in a global sort order, without a single-task window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
task. Instead rows are range-partitioned on the sort key and sorted within each
partition, and each row's partition and position are recorded. The result is
written to the shared folder, which fixes the sampled range boundaries and the
positions once; per-partition row counts (one number per partition, read from
the position column alone) then give each partition its offset.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.scratch import materialize

_POSITION_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33
POSITION = "_pos"
#: Most rows in a range, about: some 100 MB of till lines while they are sorted.
ROWS_PER_RANGE = 250_000


@dataclass
class Numbered:
    """A DataFrame with a dense id column, and how many rows it has."""

    frame: DataFrame
    rows: int


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ranges_needed(rows: DataFrame) -> int:
    """Ranges to cut ``rows`` into: the shuffle setting, or more if they would hold over ``ROWS_PER_RANGE`` each.

    Files' sizes don't tell, as repetitive rows take a few bytes each there.
    """
    return max(_partition_count(rows, None), math.ceil(rows.count() / ROWS_PER_RANGE))


def in_order(df: DataFrame, order: list[str | Column], partitions: int | None = None) -> DataFrame:
    """``df`` cut into sorted ranges of ``order``, with each row's range and position in ``POSITION``.

    The positions hold only once written; :func:`numbered` then turns them into ids.
    """
    return positioned(df.repartitionByRange(_partition_count(df, partitions), *order), order)


def positioned(ranges: DataFrame, order: list[str | Column]) -> DataFrame:
    """:func:`in_order` for partitions that are ranges of ``order`` already.

    Rows cut into ranges of a key before they are grouped by it stay so, and are shuffled once.
    """
    return ranges.sortWithinPartitions(*order).withColumn(POSITION, F.monotonically_increasing_id())


def number_rows(df: DataFrame, order: list[str | Column], id_col: str,
                partitions: int | None = None, start: int = 1) -> Numbered:
    """Add ``id_col`` = start, start+1, ... following ascending ``order``.

    ``order`` should make rows unique; equal keys get distinct ids in an
    unspecified order. The returned frame reads from the written positions, so
    its ids are stable across recomputation and executor loss.
    """
    return numbered(materialize(in_order(df, order, partitions), f"numbered-{id_col}"), id_col, start)


def numbered(written: DataFrame, id_col: str, start: int = 1) -> Numbered:
    """Ids for a table written from what :func:`in_order` returned."""
    spark = written.sparkSession
    staged = written.withColumn("_part", F.shiftright(POSITION, _POSITION_BITS))
    counts = staged.groupBy("_part").count().collect()  # one small row per partition
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((row["_part"], running))
        running += row["count"]
    offsets_df = spark.createDataFrame(
        offsets, T.StructType([T.StructField("_part", T.LongType()),
                               T.StructField("_offset", T.LongType())]))
    local = F.col(POSITION) - F.shiftleft(F.col("_part"), _POSITION_BITS)
    found = (staged.join(F.broadcast(offsets_df), "_part")
             .withColumn(id_col, F.col("_offset") + local + F.lit(start)))
    return Numbered(found.select(id_col, *[c for c in written.columns if c != POSITION]), running)
