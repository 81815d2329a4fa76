"""The shared build graph of every job: cleaned lines, the star schema and baskets.

A :class:`PosWarehouse` builds each stage once, lazily, and reuses it for every
result asked of it. Stages read by several later stages (the cleaned lines,
items, checks, baskets and pairs) are published in the shared folder, which fixes
their ids and cuts their lineage. Later sessions over the same input start from them.
"""

from __future__ import annotations

import hashlib
import inspect
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import aggs, text, time
from tillroll.operators import baskets as bk
from tillroll.operators import cleaning, ids, joins, lift, staging, star
from tillroll.operators.ids import POSITION, Numbered, in_order, numbered, positioned, ranges_needed
from tillroll.session import shared_dir
from tillroll.sources.scratch import materialize
from tillroll.sources.store import TableStore, default_store_root
from tillroll.sources.tables import Tables, input_fingerprint

#: Modules that decide what the published stages hold; stages of other code are not reused.
_STAGE_CODE = [schemas, aggs, text, time, bk, cleaning, ids, joins, star]

#: What a transaction key may name besides the raw columns of :data:`schemas.LINE_KEY`.
KEY_EXPRESSIONS = {"sale_day": lambda: time.sale_day(F.col("date")), "site": lambda: text.strip_ws(F.col("cost_center"))}


class PosWarehouse:
    """Lazily built stages over the input tables in ``tables_dir``.

    Use :meth:`for_input` to share one build among all jobs a session runs over
    the same, unchanged landing folder.
    """

    _shared: dict = {}

    @classmethod
    def for_input(cls, spark: SparkSession, tables_dir: str, transaction_key: str = "check_id") -> "PosWarehouse":
        """The session's warehouse for ``tables_dir``, rebuilt when its files change."""
        key = (spark.sparkContext.applicationId, shared_dir(spark), tables_dir.rstrip("/"), transaction_key)
        fingerprint = input_fingerprint(spark, tables_dir)
        cached = cls._shared.get(key)
        if cached is None or cached[0] != fingerprint:
            made_from = repr((fingerprint, [inspect.getsource(m) for m in _STAGE_CODE]))
            source = hashlib.sha1(made_from.encode()).hexdigest()[:16]
            store = TableStore(spark, f"{default_store_root(spark, 'stages', tables_dir)}/{source}")
            cached = (fingerprint, cls(spark, tables_dir, store, transaction_key))
            cached[1].source = source
            cls._shared[key] = cached
        return cached[1]

    def __init__(self, spark: SparkSession, tables_dir: str, store: TableStore | None = None,
                 transaction_key: str = "check_id"):
        """``store`` keeps the stages for later sessions; without one they are scratch tables.

        ``transaction_key`` names the columns of the cleaned lines, comma-separated, that
        tell transactions apart. Tills reuse receipt numbers, so "check_id,sale_day,site"
        splits what the number alone merges; ``sale_day`` is the day that the date text
        means, whatever its shape, and ``site`` the cost center without padding.
        """
        self.transaction_key = [c.strip() for c in transaction_key.split(",")]
        if self.transaction_key[0] != "check_id" or not set(self.transaction_key) <= {*schemas.LINE_KEY, *KEY_EXPRESSIONS}:
            raise ValueError(f"transaction_key takes check_id first, then any of {', '.join([*schemas.LINE_KEY[1:], *KEY_EXPRESSIONS])}")
        self.spark = spark
        self.tables_dir = tables_dir
        self.tables = Tables(spark, tables_dir)
        self.store = store
        self.source = ""  # names the input and the code that the stages are built from

    def _stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The written stage ``name``, built unless the store has it."""
        if self.store is None:
            return materialize(build(), name)
        if name not in self.store.current():
            self.store.publish({name: build()})
        return self.store.read(name)

    @cached_property
    def fact_partitions(self) -> int:
        """Range partitions for grouping and numbering facts."""
        return ranges_needed(self.tables.pos_lines)

    # -- cleaning -------------------------------------------------------------
    @cached_property
    def raw_lines(self) -> DataFrame:
        """Raw lines; an input with fewer splits than the session has cores (a
        few large row groups) is spread by src_row first, so the cleaning work
        uses every core. Inputs of many files are left as scanned."""
        raw = self.tables.pos_lines
        cores = self.spark.sparkContext.defaultParallelism
        if raw.rdd.getNumPartitions() < cores:
            raw = raw.repartition(cores, "src_row")
        return raw

    @cached_property
    def _ordered_lines(self) -> DataFrame:
        return self._stage("clean_lines", lambda: positioned(
            cleaning.clean_pos_lines(self.raw_lines), schemas.LINE_KEY))

    @cached_property
    def clean_lines(self) -> DataFrame:
        """Deduplicated lines, written once in key order: the star schema, baskets
        and most reports start from them."""
        return self._ordered_lines.select(*schemas.CLEAN_LINE_COLUMNS)

    @cached_property
    def staging_lines(self) -> DataFrame:
        """Every raw line in its staging shape; the staging summaries need no line numbers."""
        return staging.staging_lines(self.raw_lines)

    @cached_property
    def staging_line_items(self) -> Numbered:
        """Every raw line numbered in source order, for the staging load."""
        return staging.staging_line_items(self.raw_lines, self.fact_partitions)

    def _keyed(self, lines: DataFrame) -> DataFrame:
        """``lines`` whose check_id holds the whole transaction key."""
        if self.transaction_key == ["check_id"]:
            return lines
        return lines.withColumn("check_id", F.struct(*[KEY_EXPRESSIONS[c]().alias(c) if c in KEY_EXPRESSIONS else c for c in self.transaction_key]))

    def _keyed_stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return self._stage("_".join([name, *self.transaction_key[1:]]), build)

    # -- star schema ------------------------------------------------------------
    @cached_property
    def dim_categories(self) -> DataFrame:
        return star.dim_categories(self.tables.pos_categories)

    @cached_property
    def dim_items(self) -> Numbered:
        variants = self._stage("items", lambda: in_order(star.item_variants(self.clean_lines), schemas.ITEM_KEY))
        return star.dim_items(numbered(variants, "item_id"), self.dim_categories)

    @cached_property
    def fact_transactions(self) -> Numbered:
        checks = self._keyed_stage("checks", lambda: positioned(star.check_rollup(
            self._keyed(self._ordered_lines).repartitionByRange(self.fact_partitions, "check_id"), place=POSITION), ["check_id"]))
        return star.fact_transactions(numbered(checks, "transaction_id"))

    @property
    def transactions_table(self) -> DataFrame:
        """The transaction fact as published: check_id is the receipt number whatever the key."""
        tx = self.fact_transactions.frame
        return tx if self.transaction_key == ["check_id"] else tx.withColumn("check_id", F.col("check_id.check_id"))

    @cached_property
    def _numbered_lines(self) -> DataFrame:
        return numbered(self._ordered_lines, "line_item_id").frame

    @cached_property
    def priced_lines(self) -> DataFrame:
        """The line fact without its transactions, which most line reports don't need."""
        return star.priced_lines(self._numbered_lines, self.dim_items)

    @cached_property
    def fact_line_items(self) -> DataFrame:
        priced = star.priced_lines(self._keyed(self._numbered_lines), self.dim_items)
        return star.fact_line_items(priced, self.fact_transactions)

    # -- baskets ----------------------------------------------------------------
    @property
    def named_lines(self) -> DataFrame:
        return bk.named_lines(self._keyed(self.clean_lines), self.dim_items)

    @cached_property
    def basket_items(self) -> DataFrame:
        """Revenue and lines of each item in each basket; written once, as pairs join it with itself."""
        return self._keyed_stage("basket_items", lambda: bk.basket_items(self.named_lines))

    @cached_property
    def baskets(self) -> DataFrame:
        """One row per basket; written once, as most basket results start here."""
        return self._keyed_stage("baskets", lambda: bk.baskets(self.basket_items))

    @cached_property
    def pair_aggregates(self) -> DataFrame:
        """Per pair: frequency, combined revenue, first check; written once."""
        return self._keyed_stage("pairs", lambda: bk.pair_aggregates(bk.basket_pairs(self.basket_items)))

    def top_pairs(self, k: int = 10) -> DataFrame:
        return bk.top_pairs(self.pair_aggregates, k)

    @cached_property
    def single_baskets(self) -> DataFrame:
        return bk.single_baskets(self.basket_items)

    def solo_counts(self, scope_k: int = 10) -> DataFrame:
        return bk.solo_counts(self.single_baskets, bk.pair_members(self.top_pairs(scope_k)))

    @cached_property
    def item_site(self) -> DataFrame:
        return bk.item_site(self.dim_items.frame)

    @cached_property
    def unit_profit(self) -> DataFrame:
        return lift.unit_profit(self.dim_items.frame)
