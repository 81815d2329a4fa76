"""Exact sums, the revenue forecast, and published tables that later jobs start from."""

import os
import shutil

from pyspark.sql import functions as F

from tillroll.functions.aggs import exact_sum
from tillroll.functions.time import sale_day
from tillroll.operators import baskets as bk
from tillroll.operators import forecast
from tillroll.plans import etl, landing, market_basket
from tillroll.plans.warehouse import PosWarehouse


def test_revenues_that_cancel_out_earn_nothing(spark):
    # Made-up baskets: the pair's revenues are 0.1, 0.2 and -0.3, which is above 0 when added as doubles.
    rows = [(1, "a", 0.1, 1), (1, "b", 0.0, 1), (2, "a", 0.2, 1), (2, "b", 0.0, 1), (3, "a", -0.3, 1), (3, "b", 0.0, 1), (4, "a", 1.0, 1), (4, "c", 1.0, 1)]
    items = spark.createDataFrame(rows, "check_id long, item_name string, revenue double, n_lines long")
    pairs = bk.pair_revenue(bk.pair_aggregates(bk.basket_pairs(items))).collect()
    assert [(r["item_a"], r["item_b"], r["total_revenue"]) for r in pairs] == [("a", "c", 2.0)]


def test_exact_sums_leave_out_what_is_not_a_number(spark):
    rows = spark.createDataFrame([(0.1,), (0.2,), (None,), (float("inf"),), (float("nan"),)], "x double")
    assert rows.agg(exact_sum(F.col("x"))).first()[0] == 0.3
    assert rows.where("x is null").agg(exact_sum(F.col("x"))).first()[0] is None


def test_sale_days_in_every_shape(spark):
    texts = {"2025-03-04": "2025-03-04", "2025-03-04 00:00:00": "2025-03-04", "3/4/2025": "2025-03-04", "03/14/2025": "2025-03-14",
             "13/1/2025": None, "2025-02-30": None, "2025-03-04 10:00:00": None, "": None, "3/4/25": None, "2025-03-04\n": None}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", sale_day(F.col("t")).cast("string").alias("day")).collect()
    assert {r["t"]: r["day"] for r in found} == texts


def test_visits_add_up_to_receipts(spark, data_root):
    tables = os.path.join(data_root, "odd")
    visits = etl.build_fact_visits(spark, tables).groupBy("check_id").agg(F.sum("num_items"), exact_sum(F.col("total_amount")))
    receipts = etl.build_fact_transactions(spark, tables).select("check_id", "num_items", "total_amount")
    assert sorted(visits.collect()) == sorted(receipts.collect())
    assert etl.build_fact_visits(spark, tables).count() > receipts.count()


def test_forecast_beats_the_mean_and_looks_only_back(spark, data_root):
    daily = forecast.daily_revenue(PosWarehouse.for_input(spark, os.path.join(data_root, "sf0.1")).clean_lines)
    last = daily.agg(F.max("day")).first()[0]
    found = forecast.forecast_revenue(daily).toPandas()
    sites = daily.select("site").distinct().count()
    assert len(found) == 56 * sites == len(found[["site", "day"]].drop_duplicates()) and found.forecast.notna().all()
    tested = found[found.day <= last]
    assert len(tested) == 28 * sites and tested.actual.notna().all() and found[found.day > last].actual.isna().all()
    history = daily.where(F.col("day") <= F.date_sub(F.lit(last), 28))
    mean = history.groupBy("site").agg((F.sum("revenue") / (F.datediff(F.date_sub(F.lit(last), 28), F.min("day")) + 1)).alias("mean")).toPandas().set_index("site")["mean"]
    assert (tested.forecast - tested.actual).abs().sum() <= 0.8 * (tested.actual - tested.site.map(mean)).abs().sum()
    other = daily.withColumn("revenue", F.when(F.col("day") > F.date_sub(F.lit(last), 28), 7.0).otherwise(F.col("revenue")))
    again = forecast.forecast_revenue(other).toPandas()
    key = ["site", "day"]
    assert again[again.day <= last].sort_values(key).forecast.tolist() == tested.sort_values(key).forecast.tolist()


def test_forecast_of_short_histories(spark):
    # Made-up sites: one opened within the last four weeks, one sold on a single day long ago.
    rows = [("new", "2025-03-20", 5.0), ("old", "2025-01-06", 7.0), ("old", "2025-03-01", 0.0)]
    daily = spark.createDataFrame(rows, "site string, day string, revenue double").withColumn("day", F.to_date("day"))
    found = forecast.forecast_revenue(daily).collect()
    assert len(found) == 112 and all(r["forecast"] >= 0 for r in found)
    assert forecast.forecast_revenue(daily.where("false")).collect() == []


def test_combos_start_from_published_tables(spark, data_root, tmp_path, monkeypatch):
    folder = tmp_path / "landing"
    shutil.copytree(os.path.join(data_root, "sf0.001"), folder, ignore=lambda d, names: [n for n in names if not n.startswith(("pos_", "export_files", "grade_"))])
    built, load = [], landing.load_star_schema
    monkeypatch.setattr(landing, "load_star_schema", lambda *a: built.append(1) or load(*a))
    first = market_basket.combo_break_even(spark, str(folder)).collect()
    monkeypatch.setattr(PosWarehouse, "_shared", {})  # as in a new process
    again = market_basket.combo_break_even(spark, str(folder))
    assert again.collect() == first and len(built) == 1
    lines = spark.read.parquet(f"{folder}/pos_lines.parquet").where("src_row % 2 = 0").toPandas()
    os.chmod(f"{folder}/pos_lines.parquet", 0o644)
    lines.to_parquet(f"{folder}/pos_lines.parquet")
    assert market_basket.combo_break_even(spark, str(folder)).collect() != first and len(built) == 2
