"""Streaming upkeep of cleaned lines, hourly site revenue and pair counts.

Raw lines are read as a file stream. Every job checkpoints its progress, so a
restart continues from the last committed micro-batch. Sinks are idempotent:
the cleaned-line state records which batches it has merged and skips a batch
it has already seen, and the hourly table is replaced by the complete
aggregate each batch. No watermark is set, because a late line must still
count in its own hour or key, whatever its date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.aggs import exact_sum, null_if_nan
from tillroll.functions.time import clock_hour, sale_timestamp
from tillroll.operators.cleaning import prepare_lines
from tillroll.operators.ids import number_rows
from tillroll.plans.incremental import LineStateStore
from tillroll.schemas import LINE_KEY
from tillroll.sources.store import TableStore, default_store_root, state_for_files
from tillroll.sources.tables import input_fingerprint
from tillroll.streaming import pair_upkeep as upkeep


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_lines_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Raw lines as a stream: the files of ``pos_lines.parquet`` when it is a
    folder that exports land in, or that single file when it is one."""
    reader = spark.readStream.schema(schemas.POS_LINES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{tables_dir.rstrip('/')}/pos_lines.parquet"
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", "pos_lines.parquet").parquet(tables_dir.rstrip("/"))


def _state_root(spark: SparkSession, root: str, tables_dir: str) -> str:
    """Where state and progress for the line files as they are now belong."""
    found = input_fingerprint(spark, tables_dir)
    return state_for_files(spark, root, [f[1:] for f in found if f[0] == "pos_lines" and len(f) == 4])


def _run(query_builder, checkpoint: str):
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_clean_lines(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge arriving lines into the stored cleaned-line state; return the table."""
    root = _state_root(spark, store_root or default_store_root(spark, "stream_clean_lines", tables_dir), tables_dir)
    state = LineStateStore(spark, f"{root}/state")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        state.apply(f"batch:{batch_id}", prepare_lines(batch))

    _run(read_lines_stream(spark, tables_dir, max_files_per_trigger).writeStream
         .foreachBatch(merge_batch), f"{root}/checkpoint")
    return state.cleaned()


def stream_site_hourly_revenue(spark: SparkSession, tables_dir: str,
                               store_root: str | None = None) -> DataFrame:
    """Running revenue and lines per site and clock hour; late lines update their hour."""
    root = _state_root(spark, store_root or default_store_root(spark, "stream_site_hourly", tables_dir), tables_dir)
    store = TableStore(spark, f"{root}/table")
    lines = read_lines_stream(spark, tables_dir)
    ts = sale_timestamp(F.col("date"), F.col("sale_time_exact"))
    hourly = (lines.select("cost_center", clock_hour(ts).alias("hour_start"),
                           null_if_nan(F.col("gross_revenue")).alias("rev"))
              .where(F.col("hour_start").isNotNull() & F.col("cost_center").isNotNull())
              .groupBy("cost_center", "hour_start")
              .agg(F.count(F.lit(1)).alias("lines"), exact_sum(F.col("rev")).alias("revenue")))

    def replace(batch: DataFrame, batch_id: int) -> None:
        store.publish({"site_hourly": batch.select(
            "cost_center", F.col("hour_start").cast("timestamp_ntz").alias("hour_start"), "lines",
            F.coalesce("revenue", F.lit(0.0)).alias("revenue"))})

    _run(hourly.writeStream.outputMode("complete").foreachBatch(replace), f"{root}/checkpoint")
    return store.read("site_hourly")


def stream_pair_counts(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Pair basket counts kept current as lines arrive.

    Each micro-batch is merged into the cleaned-line state; in the same commit
    the pair counts are updated from the baskets the batch can have changed
    (see :mod:`tillroll.streaming.pair_upkeep`), so a batch is counted exactly
    once even across restarts.
    """
    root = _state_root(spark, store_root or default_store_root(spark, "stream_pair_counts", tables_dir), tables_dir)
    state = LineStateStore(spark, f"{root}/state")

    def derived(before: dict, after: dict, partial: DataFrame) -> dict:
        support = spark.read.parquet(before[upkeep.SUPPORT_TABLE]) \
            if upkeep.SUPPORT_TABLE in before else None
        counts = spark.read.parquet(before[upkeep.PAIRS_TABLE]) \
            if upkeep.PAIRS_TABLE in before else None
        new_support, new_counts = upkeep.update(
            state.cleaned_at(before), state.cleaned_at(after), partial.select(*LINE_KEY),
            support, counts)
        return {upkeep.SUPPORT_TABLE: new_support, upkeep.PAIRS_TABLE: new_counts}

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        state.apply(f"batch:{batch_id}", prepare_lines(batch), derived)

    _run(read_lines_stream(spark, tables_dir, max_files_per_trigger).writeStream
         .foreachBatch(merge_batch), f"{root}/checkpoint")
    paths = state.store.current()
    cleaned = state.cleaned()
    if upkeep.PAIRS_TABLE in paths:
        counts = spark.read.parquet(paths[upkeep.PAIRS_TABLE])
    else:
        counts = upkeep.recount(cleaned)[1]
    tx = number_rows(cleaned.select("check_id").distinct(), ["check_id"], "transaction_id")
    firsts = tx.frame.select(F.col("check_id").alias("first_check_id"),
                             F.col("transaction_id").alias("first_transaction_id"))
    return counts.join(firsts, "first_check_id").select("item_a", "item_b", "frequency",
                                                        "first_transaction_id")
