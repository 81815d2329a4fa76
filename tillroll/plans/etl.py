"""Extract-transform jobs: cleaning, the star schema and their audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, star
from tillroll.plans.warehouse import PosWarehouse
from tillroll.schemas import CLEAN_LINE_COLUMNS
from tillroll.sources.store import TableStore, default_store_root


def clean_pos_lines(spark: SparkSession, tables_dir: str,
                    store_root: str | None = None) -> DataFrame:
    """Deduplicated, typed POS lines (one row per sale key), published as the
    cleaned lines table together with the deduplication audit."""
    wh = PosWarehouse.for_input(spark, tables_dir)
    store = TableStore(spark, store_root or default_store_root(spark, "warehouse", tables_dir))
    audit = cleaning.dedupe_audit(wh.raw_lines, wh.clean_lines)
    store.publish({"dedupe_audit": audit}, written={"clean_lines": wh.store.current()["clean_lines"]})
    return store.read("clean_lines").select(*CLEAN_LINE_COLUMNS)


def dedupe_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and revenue removed by deduplication, including rows with a missing key."""
    wh = PosWarehouse.for_input(spark, tables_dir)
    return cleaning.dedupe_audit(wh.raw_lines, wh.clean_lines)


def build_dim_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category sheet with margin rates."""
    return PosWarehouse.for_input(spark, tables_dir).dim_categories


def build_dim_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item dimension with modal price, category link, margin and unit cost."""
    return PosWarehouse.for_input(spark, tables_dir).dim_items.frame


def build_fact_transactions(spark: SparkSession, tables_dir: str, transaction_key: str = "check_id") -> DataFrame:
    """Transaction fact, one row per receipt number, or per ``transaction_key`` such as "check_id,date"."""
    return PosWarehouse.for_input(spark, tables_dir, transaction_key).transactions_table


def build_fact_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction fact by visit: a receipt number used on another day or at another site is another sale."""
    visits = PosWarehouse.for_input(spark, tables_dir, "check_id,sale_day,site").fact_transactions.frame
    return visits.select("check_id.*", "timestamp", "total_amount", "num_items", "top_group", "has_beverage", "day_part")


def build_fact_line_items(spark: SparkSession, tables_dir: str, transaction_key: str = "check_id") -> DataFrame:
    """Line fact with transaction and item keys, cost, profit and quantity."""
    return PosWarehouse.for_input(spark, tables_dir, transaction_key).fact_line_items


def quantity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of positive-revenue lines whose quantity is whole, after and before rounding."""
    return star.quantity_audit(PosWarehouse.for_input(spark, tables_dir).priced_lines)
