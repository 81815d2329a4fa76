"""Physical plans of the main jobs: work stays distributed and in the JVM, and
scans read only what they need."""

import contextlib
import io
import os

import pytest

from tillroll.plans.warehouse import PosWarehouse


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def warehouse(spark, data_root):
    return PosWarehouse.for_input(spark, os.path.join(data_root, "sf0.001"))


def test_cleaning_scan_is_pruned_and_pushed(warehouse):
    from tillroll.operators.cleaning import clean_pos_lines
    text = plan_text(clean_pos_lines(warehouse.raw_lines))
    assert "PushedFilters: [IsNotNull(check_id)" in text
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "src_file" not in read_schema
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


@pytest.mark.parametrize("stage", ["dim_items", "fact_transactions", "fact_line_items"])
def test_star_tables_have_no_single_partition_step(warehouse, stage):
    table = getattr(warehouse, stage)
    text = plan_text(getattr(table, "frame", table))
    assert "SinglePartition" not in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_pairs_stay_distributed(warehouse):
    text = plan_text(warehouse.pair_aggregates)
    assert "SinglePartition" not in text and "CartesianProduct" not in text
    from tillroll.operators import baskets as bk
    pairs = bk.basket_pairs(warehouse.basket_items)
    text = plan_text(bk.pair_aggregates(pairs))
    assert "SinglePartition" not in text and "CartesianProduct" not in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_top_k_uses_take_ordered(warehouse):
    text = plan_text(warehouse.top_pairs(10))
    assert "TakeOrderedAndProject" in text


def test_lines_and_checks_are_shuffled_once_in_bounded_ranges(spark, data_root, monkeypatch):
    from tillroll.operators import ids, star
    from tillroll.operators.cleaning import clean_pos_lines
    monkeypatch.setattr(ids, "ROWS_PER_RANGE", 100)
    wh = PosWarehouse(spark, os.path.join(data_root, "sf0.001"))
    raw = wh.tables.pos_lines
    clean = clean_pos_lines(raw)
    assert clean.rdd.getNumPartitions() == wh.fact_partitions >= raw.count() / 100
    checks = star.check_rollup(wh.clean_lines.repartitionByRange(wh.fact_partitions, "check_id"))
    for table in (ids.positioned(clean, ["check_id"]), ids.positioned(checks, ["check_id"])):
        assert plan_text(table).split("\n\n")[0].count(" Exchange") == 1
    found = wh.fact_transactions.frame.orderBy("transaction_id").select("check_id").collect()
    assert found == sorted(found)


def read_columns(df):
    """The columns read by each table scan."""
    return [line for line in plan_text(df).splitlines() if line.startswith("ReadSchema")]


def test_both_sides_of_pairs_share_a_shuffle(spark, warehouse):
    from tillroll.operators import baskets as bk
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert "ReusedExchange" in plan_text(bk.basket_pairs(warehouse.basket_items))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_checks_by_place_equal_those_by_key_and_read_less(warehouse):
    from tillroll.operators import ids, star
    lines = warehouse._ordered_lines
    by_place = star.check_rollup(lines, place=ids.POSITION)
    assert "sale_time_exact" not in "".join(read_columns(by_place))
    by_key = star.check_rollup(lines)
    assert by_place.exceptAll(by_key).isEmpty() and by_key.exceptAll(by_place).isEmpty()


def test_single_baskets_need_no_lists_of_items(spark, data_root):
    wh = PosWarehouse(spark, os.path.join(data_root, "sf0.001"))
    assert wh.single_baskets.count() == wh.baskets.where("n_lines = 1").count() > 0
    other = PosWarehouse(spark, os.path.join(data_root, "sf0.001"))
    other.single_baskets.count()
    assert "baskets" not in vars(other)


def test_item_mix_reads_the_lines_once(warehouse):
    from tillroll.operators import reports
    mix = reports.item_mix_by_day_part(warehouse.priced_lines, warehouse.dim_items.frame, warehouse.fact_transactions.frame)
    assert sum("gross_revenue" in columns for columns in read_columns(mix)) == 1


def test_receipt_reuse_takes_one_shuffle(warehouse):
    from tillroll.operators import audits
    text = plan_text(audits.check_id_reuse_audit(warehouse.clean_lines)).split("\n\n")[0]
    assert text.count(" Exchange") == 1 and "Expand" not in text


def test_baskets_for_item_sets_are_dealt_out_by_their_number(spark, monkeypatch):
    from tillroll.operators import itemsets
    monkeypatch.setattr(itemsets, "ROWS_PER_RANGE", 10)
    monkeypatch.setattr(itemsets.FPGrowth, "fit", lambda self, baskets: baskets)
    baskets = spark.range(200).selectExpr("array(concat('item ', id % 7)) AS names").coalesce(1)
    assert itemsets.fit_fp_growth(baskets).rdd.getNumPartitions() == 20
