import os

import pytest

from tillroll.__main__ import preview, settings
from tillroll.operators.reports import rank_desc_within
from tillroll.plans import etl
from tillroll.plans import market_basket as mb


def test_settings_take_the_type_of_their_default():
    assert settings(mb.combo_lift, ["pairs=3", "uptake=0.25"]) == {"pairs": 3, "uptake": 0.25}
    with pytest.raises(ValueError, match="no parameter 'colour'"):
        settings(mb.combo_lift, ["colour=red"])


def test_lift_follows_its_parameters(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    base = {r["rank"]: r["total_lift"] for r in mb.combo_lift(spark, tables).collect()}
    half = {r["rank"]: r["total_lift"] for r in mb.combo_lift(spark, tables, uptake=0.25).collect()}
    assert any(base.values()) and half == pytest.approx({k: v / 2 for k, v in base.items()})
    assert mb.top_pairs(spark, tables, pairs=3).count() == 3


def test_ranks_of_a_site_over_many_slices(spark):
    rows = [("big", i * 7919 % 1000 // 3) for i in range(1000)] + [("small", 5), ("small", 5), ("small", 1)]
    found = rank_desc_within(spark.createDataFrame(rows, "site string, value int"), "site", "value", "place").collect()
    assert len(found) == len(rows)
    for site, value, place in found:
        assert place == 1 + sum(s == site and v > value for s, v in rows)


def test_transactions_by_number_and_day(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    clean = etl.clean_pos_lines(spark, tables)
    merged = etl.build_fact_transactions(spark, tables)
    split = etl.build_fact_transactions(spark, tables, transaction_key="check_id,date")
    assert split.dtypes == merged.dtypes
    assert split.count() == clean.select("check_id", "date").distinct().count() > merged.count()
    lines = etl.build_fact_line_items(spark, tables, transaction_key="check_id,date")
    sizes = {r[0]: r[1] for r in lines.groupBy("transaction_id").count().collect()}
    assert sizes == {r["transaction_id"]: r["num_items"] for r in split.collect()}
    pairs = [mb.pair_counts(spark, tables, key).agg({"frequency": "sum"}).first()[0] for key in ("check_id,date", "check_id")]
    assert 0 < pairs[0] < pairs[1]
    with pytest.raises(ValueError, match="check_id first"):
        mb.top_pairs(spark, tables, transaction_key="date")


def test_preview_shows_the_same_rows_every_time(spark):
    rows = spark.range(1000).selectExpr("id % 7 as a", "id", "map('k', id) as m")
    assert preview(rows.repartition(3), 5).collect() == preview(rows.repartition(8, "id"), 5).collect()
    assert [r["id"] for r in preview(rows, 3).collect()] == [0, 7, 14]
