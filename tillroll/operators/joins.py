"""Join helpers that broadcast a side only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a side may have to be broadcast (an item or lookup row is about a
# hundred bytes, so about 50 MB). Override per session with
# ``spark.tillroll.broadcast.maxRows``. Larger sides are joined by shuffle, where
# adaptive execution may still broadcast them if their measured size is small.
DEFAULT_BROADCAST_MAX_ROWS = 500_000


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.tillroll.broadcast.maxRows", None)
    return int(value) if value else DEFAULT_BROADCAST_MAX_ROWS


def join_sized(big: DataFrame, small: DataFrame, on, how: str, small_rows: int | None) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` when ``small_rows`` is
    known and within the limit; otherwise a shuffled join, where adaptive
    execution can still split skewed keys or switch strategy from measured sizes."""
    if small_rows is not None and small_rows <= broadcast_limit(big):
        small = F.broadcast(small)
    return big.join(small, on, how)


def collect_small(df: DataFrame, max_rows: int) -> tuple[DataFrame | None, int]:
    """Gather a frame expected to be small (a curated sheet, a few distinct
    labels) into a local table, reading at most ``max_rows + 1`` rows.

    Returns (local frame, rows), or (None, rows seen) when it has more than
    ``max_rows`` rows, so the caller can take a distributed path instead.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None, len(rows)
    return df.sparkSession.createDataFrame(rows, df.schema), len(rows)
