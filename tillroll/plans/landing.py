"""Landing, staging and publishing jobs: export validation, quarantine, the
staging load, the star-schema load and the BI report export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.operators import audits, staging
from tillroll.operators import baskets as bk
from tillroll.plans.warehouse import PosWarehouse
from tillroll.sources import exports
from tillroll.sources.store import TableStore, default_store_root
from tillroll.sources.tables import Tables


def normalize_export_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snake_case column name of every raw header of every export file."""
    return exports.normalize_export_headers(Tables(spark, tables_dir).export_files)


def ingest_pos_exports(spark: SparkSession, tables_dir: str,
                       store_root: str | None = None) -> DataFrame:
    """Land the lines of every usable export file, list rejected files with the
    reason, publish both, and return the landed lines as stored."""
    t = Tables(spark, tables_dir)
    landed = exports.ingest_pos_exports(t.pos_lines, t.export_files)
    rejected = exports.rejected_export_files(t.export_files)
    store = TableStore(spark, store_root or default_store_root(spark, "landing", tables_dir))
    store.publish({"pos_lines": landed, "rejected_files": rejected})
    return store.read("pos_lines")


def rejected_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files the landing refuses, with the reason (sheet name or missing columns)."""
    return exports.rejected_export_files(Tables(spark, tables_dir).export_files)


def reconcile_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared against landed rows per export file."""
    t = Tables(spark, tables_dir)
    return exports.reconcile_export_files(t.export_files, t.pos_lines)


def late_arriving_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dated before their file's period, per export file."""
    t = Tables(spark, tables_dir)
    return exports.late_arriving_lines(t.export_files, t.pos_lines)


def quarantine_invalid_lines(spark: SparkSession, tables_dir: str,
                             store_root: str | None = None) -> DataFrame:
    """Set aside raw lines the cleaning cannot use, with the first broken rule,
    publish them as the quarantine table and return it as stored."""
    bad = audits.quarantine_invalid_lines(Tables(spark, tables_dir).pos_lines)
    store = TableStore(spark, store_root or default_store_root(spark, "landing", tables_dir))
    store.publish({"quarantine": bad})
    return store.read("quarantine")


def _staging_publish(spark, tables_dir: str, name: str, df: DataFrame,
                     store_root: str | None) -> DataFrame:
    store = TableStore(spark, store_root or default_store_root(spark, "staging", tables_dir))
    store.publish({name: df})
    return store.read(name)


def staging_line_items(spark: SparkSession, tables_dir: str,
                       store_root: str | None = None) -> DataFrame:
    """Every raw line, numbered by source order, published as staging line_items."""
    lines = PosWarehouse.for_input(spark, tables_dir).staging_line_items.frame
    return _staging_publish(spark, tables_dir, "line_items", lines, store_root)


def staging_transactions(spark: SparkSession, tables_dir: str,
                         store_root: str | None = None) -> DataFrame:
    """Per receipt number text: totals and first values, published as staging transactions."""
    lines = PosWarehouse.for_input(spark, tables_dir).staging_lines
    tx = staging.staging_transactions(lines)
    return _staging_publish(spark, tables_dir, "transactions", tx, store_root)


def staging_items(spark: SparkSession, tables_dir: str,
                  store_root: str | None = None) -> DataFrame:
    """Distinct item variants and observed revenues, published as staging items."""
    lines = PosWarehouse.for_input(spark, tables_dir).staging_lines
    items = staging.staging_items(lines)
    return _staging_publish(spark, tables_dir, "items", items, store_root)


def staging_categories(spark: SparkSession, tables_dir: str,
                       store_root: str | None = None) -> DataFrame:
    """Distinct category, sub-category and site, published as staging categories."""
    lines = PosWarehouse.for_input(spark, tables_dir).staging_lines
    categories = staging.staging_categories(lines)
    return _staging_publish(spark, tables_dir, "categories", categories, store_root)


_COUNTS = T.StructType([T.StructField("table_name", T.StringType()),
                        T.StructField("row_count", T.LongType())])


#: What the published star tables were built from, and where they lie.
_STAR_SOURCE = "source string, table_name string, path string"


def load_star_schema(spark: SparkSession, tables_dir: str,
                     store_root: str | None = None, transaction_key: str = "check_id") -> DataFrame:
    """Build the four star tables over the whole input, publish them together,
    and report the loaded row counts. Ids are deterministic, so a rerun (or a
    rerun after a stop) publishes identical tables. Grades are added by the
    separate scoring step."""
    wh = PosWarehouse.for_input(spark, tables_dir, transaction_key)
    tables = {
        "dim_categories": wh.dim_categories,
        "dim_items": wh.dim_items.frame,
        "fact_transactions": wh.transactions_table,
        "fact_line_items": wh.fact_line_items,
    }
    store = TableStore(spark, store_root or default_store_root(spark, "warehouse", tables_dir))
    paths = store.publish(tables)
    source = [(f"{wh.source} by {transaction_key}", name, paths[name]) for name in tables]
    store.publish({"star_source": spark.createDataFrame(source, _STAR_SOURCE)})
    counts = [(name, store.read(name).count()) for name in tables]
    return spark.createDataFrame(counts, _COUNTS)


def published_star(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> dict[str, DataFrame]:
    """The four star tables as published by :func:`load_star_schema`, by name.

    They are published first if they are missing or were built from another state of the input.
    """
    source = f"{PosWarehouse.for_input(spark, tables_dir).source} by check_id"
    store = TableStore(spark, store_root or default_store_root(spark, "warehouse", tables_dir))

    def found() -> dict[str, str]:
        if "star_source" not in store.current():
            return {}
        return {r["table_name"]: r["path"] for r in store.read("star_source").collect() if r["source"] == source}

    paths = found()
    if not paths:
        load_star_schema(spark, tables_dir, store_root)
        paths = found()
    return {name: spark.read.parquet(path) for name, path in paths.items()}


# Header text of the two BI report files.
SAME_SITE_PAIRS_HEADERS = ["Cost Center", "Item1", "Item2", "Frequency", "Total Revenue"]
ITEM_REVENUE_IN_MULTI_HEADERS = ["Item", "Cost Center", "Frequency", "Total Revenue"]

# Padding in names is data, so it is neither trimmed on writing nor on reading.
CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

_REPORT_COUNTS = T.StructType([T.StructField("report", T.StringType()),
                               T.StructField("rows", T.LongType())])


def export_bi_reports(spark: SparkSession, tables_dir: str,
                      store_root: str | None = None) -> DataFrame:
    """Write the same-site pair report and the item-in-multi-basket report as
    CSV with headers, each sorted in report order, replacing earlier outputs;
    return the data rows written per report."""
    wh = PosWarehouse.for_input(spark, tables_dir)
    same = bk.same_site_pairs(wh.pair_aggregates, wh.item_site, wh.dim_items.rows)
    multi = bk.item_revenue_in_multi(bk.basket_item_revenue(wh.baskets), wh.item_site,
                                     wh.dim_items.rows)
    reports = {
        "same_site_pairs": same.toDF(*SAME_SITE_PAIRS_HEADERS),
        "item_revenue_in_multi": multi.toDF(*ITEM_REVENUE_IN_MULTI_HEADERS),
    }
    store = TableStore(spark, store_root or default_store_root(spark, "bi_reports", tables_dir))
    paths = store.publish(reports, fmt="csv", options=CSV_OPTIONS)
    counts = [(name, spark.read.options(**CSV_OPTIONS, multiLine="true").csv(paths[name]).count())
              for name in reports]
    return spark.createDataFrame(counts, _REPORT_COUNTS)
