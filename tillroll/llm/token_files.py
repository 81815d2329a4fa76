"""Count the documents and tokens of flat token files.

Such a file holds nothing but token ids of a fixed width, with a separator id after
each document and no index. Spark splits it at a byte that the separator doesn't hold,
so that any number of tasks can read one file, each its own range, and none cuts a
separator. Each task reports where separators may stand in its stretches, and a running
scan over the stretches tells their places in the file, how many documents ended before
and where the open one began.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.scratch import materialize

#: What Spark's text reader leaves out at the start of a file; here it can be tokens.
BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def count_tokens(spark: SparkSession, path: str, separator: int, token_bytes: int = 2) -> DataFrame:
    """Return ``file``, ``document`` (from 0), ``start`` (its first token's place) and ``n_tokens``, without the separator.

    Ids are unsigned little-endian integers of ``token_bytes`` (2 or 4). Two separators in a
    row enclose an empty document; tokens after the last one are a document too. A file
    whose size is no multiple of the width is cut to one; an empty file has no document.
    Files are read through Spark, uncompressed and of any size. They are split at one of
    the bytes "u" to "y", which ids of ordinary text hold every few hundred tokens.
    """
    kind = {2: np.dtype("<u2"), 4: np.dtype("<u4")}[token_bytes]
    cut = next(c.encode() for c in "uvwxy" if c.encode() not in separator.to_bytes(token_bytes, "little"))
    lines = (spark.read.option("lineSep", cut.decode()).text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
                     F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("line")))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, last = 0, None
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns))
            for place, found in groupby(rows, lambda r: r[:3]):
                data = cut.join([r[3] for r in found] + [b""])
                # The reader may have left out a mark before the file's first bytes.
                ahead = BYTE_ORDER_MARK if place[2] == 0 and place != last else b""
                whole = ahead + data
                ends = [at + token_bytes * np.flatnonzero(np.frombuffer(whole, kind, (len(whole) - at) // token_bytes, at) == separator)
                        for at in range(min(token_bytes, len(whole)))]
                ends = np.sort(np.concatenate(ends)) - len(ahead)
                yield pa.RecordBatch.from_arrays([*(pa.array([v]) for v in place), pa.array([seen]), pa.array([len(data)]), pa.array([ends.tolist()], pa.list_(pa.int64()))],
                                                 ["file", "size", "block", "part", "bytes", "found"])
                seen, last = seen + 1, place

    parts = materialize(lines.mapInArrow(scanned, "file string, size long, block long, part long, bytes long, found array<long>"), "token-stretches")
    stretch, file = ["file", "block", "part"], Window.partitionBy("file")
    order = file.orderBy("block", "part")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # The scans over a file see one short row a stretch; its separators stay where they are.
    mark = F.when(F.sum("bytes").over(file) < F.col("size"), len(BYTE_ORDER_MARK)).otherwise(0)
    places = parts.select(*stretch, (mark + F.coalesce(F.sum("bytes").over(before), F.lit(0))).alias("at"), F.lead("part").over(order).isNull().alias("final"))
    aligned = F.filter(F.transform("found", lambda f: f + F.col("at")), lambda f: (f >= 0) & (f % token_bytes == 0))
    placed = materialize(parts.join(places, stretch).select(*stretch, "size", "final", F.transform(aligned, lambda f: F.floor(f / token_bytes)).alias("ends")), "separators")
    last = F.when(F.size("ends") > 0, F.element_at("ends", -1) + 1)
    counts = placed.select(*stretch, F.size("ends").alias("n"), last.alias("next"))
    so_far = counts.select(*stretch, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ended"), F.coalesce(F.last("next", ignorenulls=True).over(before), F.lit(0)).alias("open"))
    tokens = F.floor(F.col("size") / token_bytes)
    closed = F.when(F.col("final") & (F.coalesce(last, "open") < tokens), F.concat("ends", F.array(tokens))).otherwise(F.col("ends"))
    start = F.when(F.col("n") == 0, F.col("open")).otherwise(F.get("ends", F.col("n") - 1) + 1)
    return (placed.join(so_far, stretch).withColumn("ends", closed).select("file", "ended", "open", "ends", F.posexplode("ends").alias("n", "end"))
            .select("file", (F.col("ended") + F.col("n")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens")))
